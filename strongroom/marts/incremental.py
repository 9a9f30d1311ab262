"""Incrementally update the distribution mart from full snapshots and maintain a change log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.values import utc_time
from strongroom.history.runs import iter_run_timestamps
from strongroom.marts.definitions import DISTRIBUTION_KEYS
from strongroom.operators.lineage import materialize
from strongroom.operators.relations import union_all
from strongroom.sources.warehouse import MART_LAYER, Warehouse


class IncrementalDistributionMart:
    """Maintains the persisted distribution mart and its change log."""

    def __init__(self, warehouse: Warehouse):
        self.mart = warehouse.table(MART_LAYER, "character_distribution")
        self.log = warehouse.table(MART_LAYER, "character_distribution_changes")

    def apply_runs(self, snapshots: DataFrame) -> None:
        """Apply each run newer than the last applied run, in chronological order.

        All runs are aggregated in a single scan, then each is applied from its counts alone.
        Changes are logged before the mart is updated, so a job that fails between the two writes
        can be safely retried.
        """
        counts = materialize(
            snapshots.groupBy("load_ts", *DISTRIBUTION_KEYS).agg(
                F.count("*").alias("cnt_characters")
            )
        )
        empty_mart = counts.drop("load_ts").limit(0)
        if not self.mart.exists():
            self.mart.replace(empty_mart)
        if not self.log.exists():
            self.log.replace(_compute_deltas(empty_mart, empty_mart, datetime.min))
        last_applied_label = self.mart.last_label()
        for run_ts in iter_run_timestamps(counts):
            label = f"run-{run_ts:%Y%m%dT%H%M%S%f}"
            if label <= last_applied_label:
                continue
            existing = self.mart.read(empty_mart.schema)
            changes = _compute_deltas(
                existing, counts.filter(F.col("load_ts") == utc_time(run_ts)), run_ts
            )
            self.log.append(changes, label)
            self.mart.replace(
                _apply_deltas(existing, self.log.read_labelled(label, changes.schema)),
                label,
            )


def _compute_deltas(before: DataFrame, after: DataFrame, run_ts: datetime) -> DataFrame:
    signed_counts = union_all(
        [
            after.withColumn("delta", F.col("cnt_characters")),
            before.select(
                *DISTRIBUTION_KEYS, (-F.col("cnt_characters")).alias("delta")
            ),
        ]
    )
    return (
        signed_counts.groupBy(*DISTRIBUTION_KEYS)
        .agg(
            F.zeroifnull(F.sum("cnt_characters")).alias("cnt_characters"),
            F.sum("delta").alias("delta"),
        )
        .filter(F.col("delta") != 0)
        .select(utc_time(run_ts).alias("load_ts"), "*")
    )


def _apply_deltas(mart: DataFrame, changes: DataFrame) -> DataFrame:
    deltas = changes.select(*DISTRIBUTION_KEYS, F.col("delta").alias("cnt_characters"))
    return (
        mart.unionByName(deltas)
        .groupBy(*DISTRIBUTION_KEYS)
        .agg(F.sum("cnt_characters").alias("cnt_characters"))
        .filter(F.col("cnt_characters") != 0)
    )
