"""Traverse linked lists of any length in a logarithmic number of joins."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.lineage import Materialized
from strongroom.operators.relations import skew_safe_join, union_all
from strongroom.session import run_concurrently

# A node and the nodes reached from it after one, two and three jumps.
_HOP_COLUMNS = ["node", "stop_1", "stop_2", "stop_3"]


def follow_chains(
    start_nodes: DataFrame, edges: DataFrame, max_length: int | None = None
) -> DataFrame:
    """Return each ``start`` with every ``node`` on its chain and its zero-based ``distance``.

    ``edges`` maps each ``node`` to at most one ``successor``. A chain ends at a node with no
    successor, just before it would revisit a node, or after ``max_length`` nodes.

    Uses pointer jumping: given the first n nodes of every chain and every node's n-th successor,
    an iteration finds the first 4n nodes and the 4n-th successors. A chain of a million nodes
    takes ten iterations, each distributed across all tasks.
    """
    return _walk(
        start_nodes.select("start", F.col("start").alias("node")), edges, max_length
    )


def find_reachable_nodes(
    start_nodes: DataFrame, edges: DataFrame, max_length: int | None = None
) -> DataFrame:
    """Return every ``node`` reachable from any ``start``. Merging chains are traversed as one."""
    combined_starts = start_nodes.select(
        F.lit(0).alias("start"), F.col("start").alias("node")
    )
    return _walk(combined_starts, edges, max_length).select("node").distinct()


def compute_chain_totals(edges: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its chain's ``last`` node and ``measures`` summed over the chain.

    Every ``successor`` must have its own row. Chains end as in ``follow_chains``, but each
    iteration keeps one row per node, regardless of how many chains share it.
    """
    nodes = edges.withColumn("last", F.col("node"))
    acyclic_totals, cyclic_chains = _jump_to_ends(nodes, measures)
    if cyclic_chains is None:
        return acyclic_totals
    # Jumps longer than any chain land on exactly the nodes that lie on cycles. Each of these
    # becomes a terminal node that carries the totals of its whole cycle.
    cycle_nodes = cyclic_chains.select(F.col("successor").alias("node")).distinct()
    cycle_edges = nodes.join(
        cyclic_chains.select("node", "least").join(cycle_nodes, "node"), "node"
    )
    cycle_totals = cycle_edges.groupBy("least").agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )
    cycle_entries = cycle_edges.select(
        F.col("successor").alias("node"), "last", "least"
    )
    terminal_nodes = skew_safe_join(cycle_entries, cycle_totals, ["least"])
    tail_nodes = nodes.join(cyclic_chains, "node", "left_semi").join(
        cycle_nodes, "node", "left_anti"
    )
    return acyclic_totals.unionByName(
        _jump_to_ends(union_all([tail_nodes, terminal_nodes]), measures)[0]
    )


def _jump_to_ends(
    edges: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the totals of acyclic chains, and any cyclic ones with their ``least`` node."""
    columns = ["node", "successor", "last", "least", *measures]
    aggregates = {"unfinished": F.count("successor")}
    state = Materialized(
        edges.withColumn("least", F.col("node")).select(*columns), **aggregates
    )
    has_ended = F.isnull("successor")
    jump_length = 1
    previous_count = None
    # If an iteration ends no chain, all active chains are cyclic and no longer than their count.
    while (active_count := state.aggregates["unfinished"]) and (
        active_count != previous_count or jump_length <= active_count
    ):
        successor_lookup = state.rows.select(
            F.col("node").alias("successor"), F.struct("*").alias("far")
        )
        active_df = state.rows.filter(~has_ended)
        for _ in _HOP_COLUMNS[1:]:
            active_df = active_df.join(
                successor_lookup, "successor", "left"
            ).selectExpr(
                "node",
                "far.successor",
                "coalesce(far.last, last) AS last",
                "least(far.least, least) AS least",
                *(
                    f"{measure} + zeroifnull(far.{measure}) AS {measure}"
                    for measure in measures
                ),
            )
        state = state.advance(
            active_df.union(state.rows.filter(has_ended)), **aggregates
        )
        jump_length = jump_length * len(_HOP_COLUMNS)
        previous_count = active_count
    cyclic_chains = state.rows.filter(~has_ended) if active_count else None
    return state.rows.filter(has_ended).select("node", "last", *measures), cyclic_chains


def _walk(
    start_nodes: DataFrame, edges: DataFrame, max_length: int | None
) -> DataFrame:
    active_paths = start_nodes.withColumn("distance", F.lit(0))
    jumps = Materialized(edges.select("node", "successor"))
    finished_paths = []
    jump_length = 1
    while True:
        extended_paths, longer_jumps = run_concurrently(
            start_nodes.sparkSession,
            partial(
                Materialized,
                _extend_paths(active_paths, jumps.rows, jump_length),
                farthest=F.max("distance"),
            ),
            partial(Materialized, _lengthen_jumps(jumps.rows)),
        )
        jumps.discard()
        jumps = longer_jumps
        jump_length = jump_length * len(_HOP_COLUMNS)
        if extended_paths.aggregates["farthest"] != jump_length - 1 or (
            max_length and jump_length >= max_length
        ):
            break
        # A node whose jump overshot the chain's end has no longer jump; later iterations skip it.
        finished_paths.append(extended_paths.rows.filter(~F.col("open")))
        active_paths = extended_paths.rows.filter("open")
    jumps.discard()
    chains = union_all([*finished_paths, extended_paths.rows]).drop("open")
    return chains.filter(F.col("distance") < max_length) if max_length else chains


def _extend_paths(paths: DataFrame, jumps: DataFrame, jump_length: int) -> DataFrame:
    hops = _join_hops(paths, jumps, "left").select(
        "start",
        "distance",
        F.isnotnull(_HOP_COLUMNS[-1]).alias("open"),
        F.posexplode(F.array(*_HOP_COLUMNS)).alias("jumps", "node"),
    )
    min_distance = F.min(F.col("distance") + F.col("jumps") * jump_length)
    return (
        hops.filter(F.isnotnull("node"))
        .groupBy("start", "node")
        .agg(min_distance.alias("distance"), F.bool_or("open").alias("open"))
    )


def _lengthen_jumps(jumps: DataFrame) -> DataFrame:
    hops = _join_hops(jumps.toDF("origin", "node"), jumps, "inner")
    return hops.select("origin", _HOP_COLUMNS[-1]).toDF("node", "successor")


def _join_hops(df: DataFrame, jumps: DataFrame, how: str) -> DataFrame:
    for source_column, target_column in pairwise(_HOP_COLUMNS):
        df = df.join(jumps.toDF(source_column, target_column), source_column, how)
    return df
