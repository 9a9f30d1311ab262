"""Hubs: one row per business key, with the load timestamp of the first run that contained it."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import clean_name, hash_key, name_key
from strongroom.operators.constraints import LengthLimit
from strongroom.operators.relations import union_all
from strongroom.vault.model import (
    LOAD_TIMESTAMP,
    RECORD_SOURCE,
    ScreeningResult,
    SourceLengthLimit,
    Sources,
    VaultTable,
)


@dataclass(frozen=True)
class Hub(VaultTable):
    """A business entity, and the columns of each source that contain its business key.

    By default, keys are used as is and nulls are dropped. A ``by_name`` hub treats keys as free-text
    names instead: matching ignores case and surrounding spaces, null and blank map to 'unknown',
    and the hub stores the lexicographically smallest variant from the first run containing the name.
    """

    entity: str
    feeds: Mapping[str, tuple[str, ...]]
    by_name: bool = False
    max_length: int | None = None

    @property
    def name(self) -> str:
        return f"hub_{self.entity}"

    @property
    def hash_column(self) -> str:
        return f"{self.entity}_hash_key"

    @property
    def key_column(self) -> str:
        """The name of the stored business key column."""
        return f"{self.entity}_business_key"

    @property
    def identity_column(self) -> str:
        """The name of the ``identities`` column that contains the hash input."""
        return f"{self.entity}_identity"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.hash_column, self.key_column, LOAD_TIMESTAMP, RECORD_SOURCE)

    @property
    def unique_columns(self) -> tuple[str, ...]:
        return (self.key_column,)

    @property
    def key_feeds(self) -> Mapping[str, tuple[str, ...]]:
        return self.feeds

    @property
    def mentions_per_row(self) -> Mapping[str, int]:
        return {source: len(columns) for source, columns in self.feeds.items()}

    @property
    def source_limits(self) -> tuple[SourceLengthLimit, ...]:
        return tuple(
            SourceLengthLimit(source, limit)
            for source, columns in self.feeds.items()
            for column in columns
            for limit in self.limits_on(column)
        )

    @property
    def stored_limits(self) -> tuple[LengthLimit, ...]:
        return self.limits_on(self.key_column)

    def limits_on(self, column: str) -> tuple[LengthLimit, ...]:
        """Return the hub's length limit, if any, applied to the given business key column."""
        return (
            (LengthLimit(column, self.max_length, self.by_name),)
            if self.max_length
            else ()
        )

    def identity(self, column: str) -> Column:
        """Return the hash input for a source column, normalized if the hub is ``by_name``."""
        return name_key(column) if self.by_name else F.col(column)

    def identities(self, sources: Sources) -> DataFrame:
        identity = self.identity(self.key_column).alias(self.identity_column)
        return self.spellings(sources).select("load_ts", identity)

    def screened_rows(self, sources: Sources, per_run: bool = False) -> ScreeningResult:
        keys_df = self.spellings(sources)
        for limit in self.stored_limits:
            keys_df = keys_df.filter(~limit.exceeded())
        return ScreeningResult(self._first_sightings(keys_df, per_run))

    def unscreened_rows(self, sources: Sources, per_run: bool = False) -> DataFrame:
        return self._first_sightings(self.spellings(sources), per_run)

    def stored_values(self) -> dict[str, Column]:
        return {
            self.hash_column: hash_key(self.entity, self.identity(self.key_column)),
            self.key_column: F.col(self.key_column),
            LOAD_TIMESTAMP: F.col(LOAD_TIMESTAMP),
        }

    def spellings(self, sources: Sources) -> DataFrame:
        """Return ``load_ts`` and the business key, in stored form, for every occurrence in the sources."""
        to_business_key = clean_name if self.by_name else F.col
        return union_all(
            sources[source].select(
                "load_ts",
                F.explode(F.array(*map(to_business_key, columns))).alias(
                    self.key_column
                ),
            )
            for source, columns in self.feeds.items()
        ).filter(F.isnotnull(self.key_column))

    def _first_sightings(self, keys_df: DataFrame, per_run: bool) -> DataFrame:
        run_cols = ["load_ts"] if per_run else []
        first_seen_df = keys_df.groupBy(self.key_column, *run_cols).agg(
            F.min("load_ts").alias(LOAD_TIMESTAMP)
        )
        if not self.by_name:
            return first_seen_df.select(self.key_column, LOAD_TIMESTAMP)
        # A min over strings needs a sort aggregate, so run it after deduplicating the name variants.
        earliest = F.min(F.struct(LOAD_TIMESTAMP, self.key_column)).alias("earliest")
        by_identity = first_seen_df.groupBy(self.identity(self.key_column), *run_cols)
        return by_identity.agg(earliest).select("earliest.*")
