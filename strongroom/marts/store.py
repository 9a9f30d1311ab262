"""Persisted marts. Changes to staging do not affect a mart until it is rebuilt."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.marts import definitions
from strongroom.operators.relations import union_with_label
from strongroom.session import map_concurrently
from strongroom.sources.warehouse import MART_LAYER, PendingWrite, Warehouse


@dataclass(frozen=True)
class MartDefinition:
    """A mart's build function, control total columns and optional upstream mart."""

    build: Callable[[DataFrame], DataFrame]
    control_columns: tuple[str, ...]
    built_from: str | None = None


MARTS = {
    "character_distribution": MartDefinition(
        definitions.character_distribution, ("cnt_characters",)
    ),
    "location_population": MartDefinition(
        definitions.location_population, ("cnt_origin_characters",)
    ),
    "top_locations": MartDefinition(
        definitions.top_locations,
        ("total_characters",),
        built_from="location_population",
    ),
    "species_survival": MartDefinition(definitions.species_survival, ("alive_cnt",)),
    "character_migration": MartDefinition(
        definitions.character_migration, ("is_moved",)
    ),
    "data_quality": MartDefinition(
        definitions.data_quality,
        ("missing_origin_cnt", "missing_location_cnt", "missing_type_cnt"),
    ),
}


@dataclass(frozen=True)
class MartStore:
    """The presentation layer of a warehouse."""

    warehouse: Warehouse

    def read(self, name: str) -> DataFrame:
        """Read the latest build of a mart."""
        return self.warehouse.table(MART_LAYER, name).read()

    def read_all(self) -> dict[str, DataFrame]:
        """Read all marts, keyed by name."""
        return dict(
            zip(MARTS, map_concurrently(self.warehouse.spark, self.read, MARTS))
        )

    def rebuild(self, staging: DataFrame, *names: str) -> None:
        """Overwrite the named marts (all by default) and their upstream marts.

        Nothing is published until all writes succeed, so a failed write leaves the old set intact.
        """
        requested_marts = names or tuple(MARTS)

        def stage_writes(name: str, source_df: DataFrame) -> list[PendingWrite]:
            mart_df = MARTS[name].build(source_df)
            mart_write = self.warehouse.table(MART_LAYER, name).draft(
                mart_df, "replace"
            )
            dependents = [
                mart for mart in requested_marts if MARTS[mart].built_from == name
            ]
            return [
                mart_write,
                *(
                    write
                    for mart in dependents
                    for write in stage_writes(mart, mart_write.rows)
                ),
            ]

        root_marts = dict.fromkeys(
            MARTS[name].built_from or name for name in requested_marts
        )
        for pending_writes in map_concurrently(
            self.warehouse.spark, lambda name: stage_writes(name, staging), root_marts
        ):
            for pending_write in pending_writes:
                pending_write.publish()

    def control_totals(self) -> DataFrame:
        """Return ``mart_name``, ``row_count`` and ``control_total`` for each persisted mart.

        The totals can be reconciled against staging as a quick check on a build.
        """
        totals = {}
        for name, mart_df in self.read_all().items():
            row_total = sum(
                F.col(column).cast("long") for column in MARTS[name].control_columns
            )
            totals[name] = mart_df.agg(
                F.count("*").alias("row_count"),
                F.zeroifnull(F.sum(row_total)).alias("control_total"),
            )
        return union_with_label(totals, "mart_name")
