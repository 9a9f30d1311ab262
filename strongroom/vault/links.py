"""Links: one row per distinct combination of hub keys ever loaded. Rows are never end-dated."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import hash_key
from strongroom.functions.values import all_of, any_of
from strongroom.vault.hubs import Hub
from strongroom.vault.model import (
    LOAD_TIMESTAMP,
    RECORD_SOURCE,
    ForeignKey,
    ScreeningResult,
    SourceLengthLimit,
    Sources,
    VaultTable,
)


class LinkEnd(NamedTuple):
    """A hub and the source column with its business key. Set ``role`` to reference a hub twice."""

    hub: Hub
    column: str
    role: str | None = None


@dataclass(frozen=True)
class Link(VaultTable):
    """A relationship between hubs, built from the rows of one source in which all keys are present."""

    relation: str
    source: str
    ends: tuple[LinkEnd, ...]

    @property
    def name(self) -> str:
        return f"link_{self.relation}"

    @property
    def hash_column(self) -> str:
        return f"{self.relation}_hash_key"

    @property
    def columns(self) -> tuple[str, ...]:
        fk_columns = [fk.hash_column for fk in self.foreign_keys]
        return (self.hash_column, *fk_columns, LOAD_TIMESTAMP, RECORD_SOURCE)

    @property
    def foreign_keys(self) -> tuple[ForeignKey, ...]:
        return tuple(
            ForeignKey(end.role or end.hub.entity, end.hub) for end in self.ends
        )

    @property
    def key_feeds(self) -> Mapping[str, tuple[str, ...]]:
        return {self.source: tuple(end.column for end in self.ends)}

    @property
    def mentions_per_row(self) -> Mapping[str, int]:
        return {self.source: 1}

    @property
    def source_limits(self) -> tuple[SourceLengthLimit, ...]:
        return tuple(
            SourceLengthLimit(self.source, limit)
            for end in self.ends
            for limit in end.hub.limits_on(end.column)
        )

    def identities(self, sources: Sources) -> DataFrame:
        key_exprs = {
            fk.identity_column: end.hub.identity(end.column)
            for fk, end in zip(self.foreign_keys, self.ends)
        }
        aliased_keys = [expr.alias(name) for name, expr in key_exprs.items()]
        return (
            sources[self.source]
            .select("load_ts", *aliased_keys)
            .filter(all_of(map(F.isnotnull, key_exprs)))
        )

    def screened_rows(self, sources: Sources, per_run: bool = False) -> ScreeningResult:
        too_long = any_of(limit.exceeded() for _, limit in self.source_limits)
        valid_sources = {self.source: sources[self.source].filter(~too_long)}
        return ScreeningResult(self.unscreened_rows(valid_sources, per_run))

    def unscreened_rows(self, sources: Sources, per_run: bool = False) -> DataFrame:
        key_cols = [fk.identity_column for fk in self.foreign_keys]
        grouped = self.identities(sources).groupBy(
            *key_cols, *(["load_ts"] if per_run else [])
        )
        return grouped.agg(F.min("load_ts").alias(LOAD_TIMESTAMP)).drop("load_ts")

    def stored_values(self) -> dict[str, Column]:
        foreign_keys = self.foreign_keys
        return {
            self.hash_column: hash_key(
                self.relation, *(fk.identity_column for fk in foreign_keys)
            ),
            **{
                fk.hash_column: hash_key(fk.hub.entity, fk.identity_column)
                for fk in foreign_keys
            },
            LOAD_TIMESTAMP: F.col(LOAD_TIMESTAMP),
        }
