"""Graph algorithms on edge tables. Every iteration is materialized to shared storage."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.lineage import Materialized, materialize
from strongroom.operators.relations import skew_safe_join, union_all

LINKS_PER_TASK = 500_000
LINKS_PER_SLICE = 100_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node in it) and ``component_size``.

    ``nodes`` must be distinct. ``edges`` holds undirected (``source``, ``target``) pairs.

    The graph is contracted until no edges remain (Boegeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Each iteration relabels every node with whichever of
    itself and its neighbours has the smallest hash. This shrinks any graph by a constant factor,
    including long paths, and never collects a node's adjacency list.
    """
    graph = Materialized(_to_undirected_edges(edges, "source", "target"))
    label_mappings = []
    while graph.count:
        endpoints = F.array("source", "target")
        priority = F.struct(F.xxhash64(F.lit(len(label_mappings)), "leader"), "leader")
        leaders = materialize(
            graph.rows.withColumn("node", F.explode(endpoints))
            .withColumn("leader", F.explode(endpoints))
            .groupBy("node")
            .agg(F.min(priority)["leader"].alias("leader"))
        )
        label_mappings.append(leaders)
        relabelled_edges = graph.rows.join(
            leaders.toDF("source", "left"), "source"
        ).join(leaders.toDF("target", "right"), "target")
        graph = graph.advance(_to_undirected_edges(relabelled_edges, "left", "right"))

    # Compose the mappings in reverse order, so most joins are between small tables.
    composed_mapping = None
    for leaders in reversed(
        [nodes.select("node", F.col("node").alias("leader")), *label_mappings]
    ):
        if composed_mapping is not None:
            leaders = leaders.join(
                composed_mapping.toDF("leader", "later"), "leader", "left"
            ).select("node", F.coalesce("later", "leader").alias("leader"))
        composed_mapping = leaders
    labelled_nodes = materialize(composed_mapping)
    components = labelled_nodes.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return skew_safe_join(labelled_nodes, components, ["leader"]).drop("leader")


def _to_undirected_edges(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    endpoints = F.least(source_col, target_col).alias("source"), F.greatest(
        source_col, target_col
    ).alias("target")
    return (
        edges.filter(F.col(source_col) != F.col(target_col))
        .select(*endpoints)
        .distinct()
    )


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node`` that appears in an edge. Scores sum to 1.

    A ``source`` distributes its score to each ``target`` in proportion to ``weight``. A dangling
    node (one with no outgoing edges) distributes its score across all nodes.

    Any score not propagated along edges is distributed uniformly. Each iteration therefore stores
    only what each node ``received``, and derives the uniform base score from that column's sum,
    which is computed during the write.
    """
    salted_edges = Materialized(_build_salted_edges(materialize(edges)))
    nodes = Materialized(
        salted_edges.rows.select(
            F.explode(F.array("source", "target")).alias("node")
        ).distinct()
    )
    zero_scores = nodes.rows.withColumn("received", F.lit(0.0))
    if not nodes.count:
        return zero_scores.toDF("node", "score")

    # Partition the edges once, so only scores are shuffled. A lost partition is reread from storage.
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(salted_edges.count / LINKS_PER_TASK), parallelism)
    partitioned_edges = salted_edges.rows.repartition(num_partitions, "source", "slice")
    partitioned_edges = partitioned_edges.sortWithinPartitions(
        "source", "slice"
    ).persist()
    state = Materialized(zero_scores.withColumn("slices", F.lit(1)).limit(0))
    total_propagated = 0.0
    try:
        for _ in range(iterations):
            contributions = _propagate_scores(
                partitioned_edges,
                state.rows,
                (1 - total_propagated) / nodes.count,
                damping,
            )
            state = state.advance(contributions, passed=F.sum("received"))
            total_propagated = state.aggregates["passed"]
    finally:
        partitioned_edges.unpersist()
    score = F.sum("received") + (1 - total_propagated) / nodes.count
    return (
        union_all([zero_scores, state.rows]).groupBy("node").agg(score.alias("score"))
    )


def _build_salted_edges(edges: DataFrame) -> DataFrame:
    """Return edges with a normalized weight (``share``) and a salt (``slice``).

    High-degree sources are salted so that no single task holds all of their edges. ``slices`` is
    the number of salt buckets of the edge's target.
    """
    num_salts = F.ceil(F.count("*") / LINKS_PER_SLICE).cast("int").alias("slices")
    source_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("total"), num_salts
    )
    salted_edges = skew_safe_join(edges, source_stats, ["source"]).select(
        "source",
        F.pmod(F.hash("target"), "slices").alias("slice"),
        "target",
        (F.col("weight") / F.col("total")).alias("share"),
    )
    target_salt_counts = source_stats.select(F.col("source").alias("target"), "slices")
    return skew_safe_join(salted_edges, target_salt_counts, ["target"], "left")


def _propagate_scores(
    salted_edges: DataFrame, state: DataFrame, base_score: float, damping: float
) -> DataFrame:
    salt = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    source_scores = state.select(F.col("node").alias("source"), salt, "received")
    score = F.zeroifnull("received") + base_score
    return (
        salted_edges.join(source_scores, ["source", "slice"], "left")
        .groupBy(F.col("target").alias("node"), "slices")
        .agg((damping * F.sum(score * F.col("share"))).alias("received"))
    )
