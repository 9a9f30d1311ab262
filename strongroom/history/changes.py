"""Change detection for characters across runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import UNKNOWN, name_key
from strongroom.functions.values import is_distinct_from
from strongroom.history.runs import (
    character_history_window,
    get_run_states,
    with_run_order,
)
from strongroom.operators.relations import with_group_share
from strongroom.schemas import ALIVE, DEAD, STAGING

TRACKED_COLUMNS = (
    "name",
    "status",
    "species",
    "type",
    "gender",
    "origin_name",
    "location_name",
)


def build_change_feed(snapshots: DataFrame) -> DataFrame:
    """Build a CDC feed of the inserts, updates and deletes between consecutive runs.

    Updates list their ``changed_columns``. A character that reappears is emitted as a new insert.
    """
    attributes = [name for name in STAGING.names if name != "id"]
    window = character_history_window()
    changed_cols = [
        F.when(is_distinct_from(name, F.lag(name).over(window)), name)
        for name in attributes
    ]
    diff_df = with_run_order(get_run_states(snapshots, *attributes), snapshots).select(
        "character_id",
        "load_ts",
        "next_load_ts",
        is_distinct_from(F.lag("next_load_ts").over(window), "load_ts").alias(
            "appears"
        ),
        is_distinct_from(F.lead("load_ts").over(window), "next_load_ts").alias(
            "vanishes"
        ),
        F.concat_ws(",", *changed_cols).alias("changed"),
    )
    upsert_event = F.when(F.col("appears"), _change_struct("load_ts", "insert")).when(
        F.col("changed") != "", _change_struct("load_ts", "update", F.col("changed"))
    )
    delete_event = F.when(F.col("vanishes"), _change_struct("next_load_ts", "delete"))
    return diff_df.select(
        F.inline(F.array_compact(F.array(upsert_event, delete_event)))
    )


def _change_struct(
    load_ts_col: str, change_type: str, changed_cols: Column | None = None
) -> Column:
    return F.struct(
        F.col(load_ts_col).alias("load_ts"),
        "character_id",
        F.lit(change_type).alias("change"),
        F.lit(changed_cols).cast("string").alias("changed_columns"),
    )


def build_scd2_dimension(
    snapshots: DataFrame, tracked_cols: tuple[str, ...] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 dimension with a new version whenever a tracked column changes.

    Unlike a satellite, it records reverted values, so A, B, A gives three versions. ``valid_to`` is
    exclusive, and null for the current version. Absence from a run does not close a version.
    """
    window = character_history_window()
    tracked_values = F.struct(*tracked_cols)
    version_starts = (
        get_run_states(snapshots, *tracked_cols)
        .withColumn(
            "opens",
            is_distinct_from(tracked_values, F.lag(tracked_values).over(window)),
        )
        .filter("opens")
    )
    return version_starts.select(
        "character_id",
        F.row_number().over(window).alias("version_no"),
        F.col("load_ts").alias("valid_from"),
        F.lead("load_ts").over(window).alias("valid_to"),
        *tracked_cols,
    )


def summarize_presence(snapshots: DataFrame) -> DataFrame:
    """Summarize when each character was in the source, which an insert-only hub does not track.

    ``returns`` counts how often it reappeared after missing a run. ``gone_since`` is the first run
    of its current absence, or null if it is in the latest run.
    """
    presence_df = snapshots.filter(F.isnotnull("id")).select(
        F.col("id").alias("character_id"), "load_ts"
    )
    reappeared = F.lag("next_load_ts").over(character_history_window()) != F.col(
        "load_ts"
    )
    return (
        with_run_order(presence_df.distinct(), snapshots)
        .withColumn("returned", reappeared)
        .groupBy("character_id")
        .agg(
            F.min("load_ts").alias("first_load_ts"),
            F.max("load_ts").alias("last_load_ts"),
            F.count("*").alias("runs_seen"),
            F.count_if("returned").alias("returns"),
            F.max_by("next_load_ts", "load_ts").alias("gone_since"),
        )
    )


def compute_status_transition_rates(snapshots: DataFrame) -> DataFrame:
    """Compute per-species status transition rates between a character's consecutive observations.

    Any status that is not exactly alive, dead or unknown maps to 'other'. ``share`` is the fraction
    of all transitions from that species and status.
    """
    status = F.col("status")
    states = get_run_states(
        snapshots,
        name_key("species").alias("species_key"),
        F.when(status.isin(ALIVE, DEAD, UNKNOWN), status)
        .otherwise("other")
        .alias("from_status"),
    )
    transition_counts = (
        states.withColumn(
            "to_status", F.lead("from_status").over(character_history_window())
        )
        .filter(F.isnotnull("to_status"))
        .groupBy("species_key", "from_status", "to_status")
        .agg(F.count("*").alias("transitions"))
    )
    return with_group_share(
        transition_counts, "transitions", ["species_key", "from_status"], "share"
    )
