"""Analyses of the migration graph, in which locations are linked by character moves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.keys import UNKNOWN, name_key
from strongroom.operators.graphs import connected_components, pagerank
from strongroom.operators.lineage import materialize
from strongroom.operators.relations import with_group_share

_ROUTE_COLUMNS = ("origin_key", "current_key")


def select_route_keys(df: DataFrame) -> DataFrame:
    """Return the ``id``, ``origin_key`` and ``current_key`` of every row."""
    origin_key = name_key("origin_name")
    current_key = name_key("location_name")
    return df.select(
        "id", origin_key.alias("origin_key"), current_key.alias("current_key")
    )


def compute_migration_flows(staging: DataFrame) -> DataFrame:
    """Count distinct characters per route, with the net flow and share of the origin's outflow."""
    route_counts = materialize(
        _get_known_moves(staging.filter(F.isnotnull("id")))
        .groupBy(*_ROUTE_COLUMNS)
        .agg(F.count_distinct("id").alias("characters"))
    )
    gross_flow = F.sum("characters").over(
        Window.partitionBy(F.least(*_ROUTE_COLUMNS), F.greatest(*_ROUTE_COLUMNS))
    )
    net_flows = route_counts.withColumn(
        "net_characters", 2 * F.col("characters") - gross_flow
    )
    return with_group_share(net_flows, "characters", ["origin_key"], "origin_share")


def find_location_components(staging: DataFrame) -> DataFrame:
    """Assign each known location to its connected ``component`` in the migration graph."""
    locations = (
        select_route_keys(staging)
        .select(F.explode(F.array(*_ROUTE_COLUMNS)).alias("node"))
        .distinct()
    )
    edges = _get_known_moves(staging).select(*_ROUTE_COLUMNS).toDF("source", "target")
    components = connected_components(locations.filter(F.col("node") != UNKNOWN), edges)
    return components.withColumnRenamed("node", "location_key")


def compute_location_pagerank(staging: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank ``score`` of each location with an inbound or outbound move."""
    edges = (
        _get_known_moves(staging)
        .groupBy(*_ROUTE_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )
    return pagerank(edges, iterations).withColumnRenamed("node", "location_key")


def _get_known_moves(staging: DataFrame) -> DataFrame:
    origin_key, current_key = map(F.col, _ROUTE_COLUMNS)
    return select_route_keys(staging).filter(
        (origin_key != current_key) & (origin_key != UNKNOWN) & (current_key != UNKNOWN)
    )
