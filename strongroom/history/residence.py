"""Character location history. Vault links record that a relationship existed, but not when."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strongroom.functions.keys import name_key
from strongroom.functions.values import is_distinct_from
from strongroom.history.runs import get_run_states, with_run_order
from strongroom.operators.lineage import materialize
from strongroom.operators.ranking import with_count_rank, with_previous_value

# Location observations are sorted in blocks of 2 ** 14 consecutive record numbers.
_BLOCK_BITS = 14


def build_residence_intervals(snapshots: DataFrame) -> DataFrame:
    """Return one interval per sequence of consecutive runs a character spent at one location.

    ``valid_to`` is the first run in which the character is elsewhere or absent, and null while
    the interval is open.
    """
    # Gaps and islands: the run number minus the row number is constant over consecutive runs.
    island_id = F.col("run_no") - F.row_number().over(_visit_window())
    return (
        _get_residents(snapshots)
        .withColumn("stay", island_id)
        .groupBy("character_id", "location_key", "stay")
        .agg(
            F.min("load_ts").alias("valid_from"),
            F.max_by("next_load_ts", "run_no").alias("valid_to"),
            F.count("*").cast("int").alias("runs"),
        )
        .select("character_id", "valid_from", "valid_to", "location_key", "runs")
    )


def compute_population_by_run(snapshots: DataFrame) -> DataFrame:
    """Count residents, arrivals and departures per location and run, and rank by population.

    A location that has just lost its last resident gets one final row, with 0 residents.
    """
    flagged_residents = (
        _get_residents(snapshots)
        .withColumn(
            "arrives",
            is_distinct_from(F.lag("next_load_ts").over(_visit_window()), "load_ts"),
        )
        .withColumn(
            "leaves",
            is_distinct_from(F.lead("load_ts").over(_visit_window()), "next_load_ts"),
        )
    )
    # A resident counts in its own run, and as a departure in the next run if it leaves.
    run_timestamps = F.array("load_ts", F.when(F.col("leaves"), F.col("next_load_ts")))
    is_resident = F.col("runs_later") == 0
    population = (
        flagged_residents.select(
            "location_key",
            "arrives",
            F.posexplode(run_timestamps).alias("runs_later", "load_ts"),
        )
        .filter(F.isnotnull("load_ts"))
        .groupBy("load_ts", "location_key")
        .agg(
            F.count_if(is_resident).alias("residents"),
            F.count_if(is_resident & F.col("arrives")).alias("arrivals"),
            F.count_if(~is_resident).alias("departures"),
        )
    )
    ranked = with_count_rank(
        materialize(population), "residents", "population_rank", ["load_ts"]
    )
    return ranked.withColumn("population_rank", F.col("population_rank").cast("int"))


def sightings(snapshots: DataFrame) -> DataFrame:
    """Return the character location observed in each fetched record, deduplicating redeliveries."""
    return (
        snapshots.filter(F.isnotnull("id"))
        .select(
            "record_seq",
            F.col("id").alias("character_id"),
            "load_ts",
            name_key("location_name").alias("location_key"),
        )
        .distinct()
    )


def moves(observations: DataFrame) -> DataFrame:
    """Return the ``sightings`` whose location differs from the character's previous one."""
    block = F.struct("load_ts", F.shiftright("record_seq", _BLOCK_BITS).alias("block"))
    transitions = with_previous_value(
        observations, "character_id", block, ["record_seq"], "location_key", "from_key"
    )
    return transitions.filter(F.col("from_key") != F.col("location_key")).select(
        "record_seq",
        "character_id",
        "load_ts",
        "from_key",
        F.col("location_key").alias("to_key"),
    )


def _get_residents(snapshots: DataFrame) -> DataFrame:
    states = get_run_states(snapshots, name_key("location_name").alias("location_key"))
    return with_run_order(states, snapshots)


def _visit_window() -> WindowSpec:
    return Window.partitionBy("character_id", "location_key").orderBy("run_no")
