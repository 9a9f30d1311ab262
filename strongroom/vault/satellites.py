"""Satellites store versions of a hub's attributes, at most one per key and run.

Versions are deduplicated against the full history, so the sequence A, B, A stores two rows and
the latest is still B.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import hash_key, hashdiff, row_digest
from strongroom.functions.values import any_of
from strongroom.operators.constraints import LengthLimit
from strongroom.operators.lineage import Materialized, materialize
from strongroom.operators.ranking import first_per_key
from strongroom.operators.relations import broadcast_if_small, skew_safe_join
from strongroom.vault.hubs import Hub
from strongroom.vault.model import (
    HASHDIFF,
    LOAD_TIMESTAMP,
    RECORD_SOURCE,
    ForeignKey,
    ScreeningResult,
    SourceLengthLimit,
    Sources,
    VaultTable,
)

# Optional source column with a record sequence number; higher values were fetched later.
SEQUENCE_COLUMN = "record_seq"


@dataclass(frozen=True)
class Attribute:
    """A satellite column and the source column it maps from in each of the satellite's roles.

    ``trim`` is an optional function that strips surrounding spaces before the value is stored.
    A ``pooled`` attribute is aggregated with ``max`` over records that match on the non-pooled
    attributes.
    """

    name: str
    columns: tuple[str, ...]
    max_length: int | None = None
    trim: Callable[[str], Column] | None = None
    pooled: bool = False

    def value(self, role_index: int) -> Column:
        """Return the expression that reads the attribute from the source for the given role."""
        return (self.trim or F.col)(self.columns[role_index]).alias(self.name)

    def stored_value(self) -> Column:
        """Return the value with any trailing spaces beyond ``max_length`` removed."""
        if not self.max_length:
            return F.col(self.name)
        target_length = F.greatest(F.length(F.rtrim(self.name)), F.lit(self.max_length))
        truncated = F.when(
            F.octet_length(self.name) > self.max_length,
            F.left(self.name, target_length),
        )
        return truncated.otherwise(F.col(self.name)).alias(self.name)


@dataclass(frozen=True)
class Satellite(VaultTable):
    """Descriptive attributes of a hub. A source row yields one record per ``key_columns`` entry.

    When a run has conflicting records for a key, the one with the highest sequence number is
    kept. If the source has no sequence column, or the satellite has pooled attributes, the record
    with the smallest values is kept instead. In both cases the result is independent of row order.
    """

    hub: Hub
    topic: str
    source: str
    key_columns: tuple[str, ...]
    attributes: tuple[Attribute, ...]

    @property
    def name(self) -> str:
        return f"satellite_{self.hub.entity}_{self.topic}"

    @property
    def hash_column(self) -> str:
        return self.hub.hash_column

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            *self.required_columns,
            *(attribute.name for attribute in self.attributes),
        )

    @property
    def required_columns(self) -> tuple[str, ...]:
        return (self.hash_column, LOAD_TIMESTAMP, RECORD_SOURCE, HASHDIFF)

    @property
    def primary_key(self) -> tuple[str, ...]:
        return (self.hash_column, LOAD_TIMESTAMP)

    @property
    def novelty_key(self) -> tuple[str, ...]:
        return (self.hash_column, HASHDIFF)

    @property
    def foreign_keys(self) -> tuple[ForeignKey, ...]:
        return (ForeignKey(self.hub.entity, self.hub),)

    @property
    def mentions_per_row(self) -> Mapping[str, int]:
        return {self.source: len(self.key_columns)}

    @property
    def source_limits(self) -> tuple[SourceLengthLimit, ...]:
        limits = [
            limit
            for role_index in range(len(self.key_columns))
            for limit in self._limits(role_index)
        ]
        return tuple(SourceLengthLimit(self.source, limit) for limit in limits)

    @property
    def stored_limits(self) -> tuple[LengthLimit, ...]:
        return tuple(
            LengthLimit(a.name, a.max_length) for a in self.attributes if a.max_length
        )

    def identities(self, sources: Sources) -> DataFrame:
        return self._mentions(sources).select(*self._slot)

    def proposals(self, sources: Sources) -> DataFrame:
        """Return each run's candidate rows before conflict resolution, aggregating pooled values."""
        records_df = self._mentions(sources).drop("_too_long", SEQUENCE_COLUMN)
        if not self._pooled:
            return records_df
        max_exprs = [F.max(name).alias(name) for name in self._pooled]
        return records_df.groupBy(*self._slot, *self._plain).agg(*max_exprs)

    def screened_rows(self, sources: Sources, per_run: bool = False) -> ScreeningResult:
        valid_df = self._mentions(sources).filter(~F.col("_too_long")).drop("_too_long")
        resolved = (
            self._pool(valid_df) if self._pooled else self._choose(valid_df, per_run)
        )
        versions_df = resolved.rows
        if not per_run:
            versions_df = versions_df.withColumn(HASHDIFF, self._fingerprint())
            versions_df = first_per_key(versions_df, self._version, ["load_ts"])
        return ScreeningResult(self._dated(versions_df), resolved.outranked)

    def unscreened_rows(self, sources: Sources, per_run: bool = False) -> DataFrame:
        if per_run:
            return self._dated(self.proposals(sources))
        versions_df = self.proposals(sources).withColumn(HASHDIFF, self._fingerprint())
        first_seen_df = versions_df.groupBy(*self._version).agg(
            F.min("load_ts").alias("load_ts")
        )
        return self._dated(
            skew_safe_join(
                versions_df, first_seen_df, [*self._version, "load_ts"], "left_semi"
            )
        )

    def stored_values(self) -> dict[str, Column]:
        return {
            self.hash_column: hash_key(self.hub.entity, self.hub.identity_column),
            LOAD_TIMESTAMP: F.col(LOAD_TIMESTAMP),
            HASHDIFF: self._fingerprint(),
            **{
                attribute.name: attribute.stored_value()
                for attribute in self.attributes
            },
        }

    @property
    def _version(self) -> list[str]:
        return [self.hub.identity_column, HASHDIFF]

    @property
    def _slot(self) -> list[str]:
        return ["load_ts", self.hub.identity_column]

    @property
    def _plain(self) -> list[str]:
        return [attribute.name for attribute in self.attributes if not attribute.pooled]

    @property
    def _pooled(self) -> list[str]:
        return [attribute.name for attribute in self.attributes if attribute.pooled]

    def _limits(self, role_index: int) -> list[LengthLimit]:
        attribute_limits = [
            LengthLimit(
                attribute.columns[role_index],
                attribute.max_length,
                bool(attribute.trim),
            )
            for attribute in self.attributes
            if attribute.max_length
        ]
        return list(
            dict.fromkeys(
                [*self.hub.limits_on(self.key_columns[role_index]), *attribute_limits]
            )
        )

    def _mentions(self, sources: Sources) -> DataFrame:
        source_df = sources[self.source]
        sequence_columns = (
            [SEQUENCE_COLUMN] if SEQUENCE_COLUMN in source_df.columns else []
        )
        columns_by_role = [
            [
                self.hub.identity(column).alias(self.hub.identity_column),
                any_of(limit.exceeded() for limit in self._limits(role_index)).alias(
                    "_too_long"
                ),
                *(attribute.value(role_index) for attribute in self.attributes),
            ]
            for role_index, column in enumerate(self.key_columns)
        ]
        unpivoted_columns = (
            columns_by_role[0]
            if len(columns_by_role) == 1
            else [F.inline(F.array(*map(F.struct, columns_by_role)))]
        )
        records_df = source_df.select("load_ts", *sequence_columns, *unpivoted_columns)
        return records_df.filter(F.isnotnull(self.hub.identity_column))

    def _choose(self, records_df: DataFrame, drop_duplicates: bool) -> ScreeningResult:
        """Resolve conflicting records per key and run, and pass the rest through unchanged.

        Conflicts are rare, so finding their keys first avoids shuffling the full width of all
        other rows. With ``drop_duplicates``, identical records are also treated as conflicts,
        which leaves one row per key and run.
        """
        digest = row_digest(*self._plain)
        has_conflict = (
            F.count("*") > 1 if drop_duplicates else F.min(digest) < F.max(digest)
        )
        conflict_keys = Materialized(
            records_df.groupBy(*self._slot)
            .agg(has_conflict.alias("_disputed"))
            .filter("_disputed")
        )
        if not conflict_keys.count:
            return ScreeningResult(records_df)
        conflict_keys_df = broadcast_if_small(conflict_keys)
        candidates_df = materialize(
            skew_safe_join(
                records_df, conflict_keys_df, self._slot, "left_semi"
            ).distinct()
        )
        selected_df = self._winners(candidates_df)
        non_conflicting_df = records_df.join(conflict_keys_df, self._slot, "left_anti")
        return ScreeningResult(
            non_conflicting_df.unionByName(selected_df),
            self._losers(candidates_df, selected_df),
        )

    def _pool(self, records_df: DataFrame) -> ScreeningResult:
        """Resolve conflicts on distinct values, then look up only the superseded source records."""
        candidates = Materialized(records_df.drop(SEQUENCE_COLUMN).distinct())
        selected_df = materialize(self._winners(candidates.rows))
        join_keys = [*self._slot, *self._plain]
        superseded_keys = Materialized(
            self._losers(candidates.rows, selected_df).select(*join_keys).distinct()
        )
        candidates.discard()
        return ScreeningResult(
            selected_df,
            skew_safe_join(
                records_df, broadcast_if_small(superseded_keys), join_keys, "left_semi"
            ),
        )

    def _winners(self, candidates_df: DataFrame) -> DataFrame:
        order_by = [
            *(
                [F.desc(SEQUENCE_COLUMN)]
                if SEQUENCE_COLUMN in candidates_df.columns
                else []
            ),
            *map(F.asc_nulls_last, self._plain),
            *map(F.desc_nulls_last, self._pooled),
        ]
        return first_per_key(candidates_df, self._slot, order_by)

    def _losers(self, candidates_df: DataFrame, selected_df: DataFrame) -> DataFrame:
        return skew_safe_join(
            candidates_df, selected_df, [*self._slot, *self._plain], "left_anti"
        )

    def _fingerprint(self) -> Column:
        return hashdiff(*(attribute.name for attribute in self.attributes))

    def _dated(self, records_df: DataFrame) -> DataFrame:
        return records_df.select(
            self.hub.identity_column,
            F.col("load_ts").alias(LOAD_TIMESTAMP),
            *(attribute.name for attribute in self.attributes),
        )
