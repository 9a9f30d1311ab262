"""Load runs and the state of each character per run.

A run is the set of snapshot rows that share a ``load_ts``. Deduplicating to one state per
character and run bounds each history window partition by the number of runs, however often the
source repeated the character.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strongroom.operators.lineage import Materialized
from strongroom.operators.ranking import first_per_key, with_row_index
from strongroom.operators.relations import broadcast_if_small

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)


def is_late() -> Column:
    """Return true for a snapshot row that arrived more than a day after its run started."""
    return F.col("arrived_at") > F.col("load_ts") + F.lit(LATE_ARRIVAL_THRESHOLD)


def get_runs(snapshots: DataFrame) -> DataFrame:
    """Return the ``load_ts`` of every run."""
    return snapshots.select("load_ts").distinct()


def iter_run_timestamps(snapshots: DataFrame) -> Iterator[datetime]:
    """Iterate over run start times, oldest first, for jobs that process one run at a time."""
    return (
        run.load_ts for run in get_runs(snapshots).orderBy("load_ts").toLocalIterator()
    )


def get_run_states(snapshots: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``character_id``, ``load_ts`` and ``columns`` of each character's last row per run."""
    rows = _select_rows_with_id(snapshots, columns)
    order = [F.desc("record_seq")]
    return first_per_key(rows, ["character_id", "load_ts"], order).drop("record_seq")


def get_latest_states(snapshots: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest row per ``character_id``: ``load_ts``, ``record_seq`` and ``columns``."""
    order = [F.desc("load_ts"), F.desc("record_seq")]
    return first_per_key(
        _select_rows_with_id(snapshots, columns), ["character_id"], order
    )


def with_run_order(states: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the run's ``run_no`` and the ``next_load_ts``, which is null for the last run."""
    runs = with_row_index(get_runs(snapshots), ["load_ts"], "run_no")
    next_runs = runs.selectExpr("run_no - 1 AS run_no", "load_ts AS next_load_ts")
    run_lookup = Materialized(runs.join(next_runs, "run_no", "left"))
    return states.join(broadcast_if_small(run_lookup), "load_ts")


def character_history_window() -> WindowSpec:
    """Return a window over each character's states, oldest first."""
    return Window.partitionBy("character_id").orderBy("load_ts")


def _select_rows_with_id(
    snapshots: DataFrame, columns: tuple[Column | str, ...]
) -> DataFrame:
    return snapshots.filter(F.isnotnull("id")).select(
        F.col("id").alias("character_id"), "load_ts", "record_seq", *columns
    )
