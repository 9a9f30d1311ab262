"""Derive each table's candidate rows from a source batch, whether or not they are already stored."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.operators.lineage import materialize
from strongroom.operators.relations import union_with_label, union_all
from strongroom.session import map_concurrently, run_concurrently
from strongroom.sources.folders import ScratchFolder, exists
from strongroom.sources.parquet import ZSTD_WRITE_OPTIONS
from strongroom.vault import quarantine
from strongroom.vault.model import (
    LOAD_TIMESTAMP,
    RECORD_SOURCE,
    Sources,
    VaultModel,
    VaultTable,
)


@dataclass(frozen=True)
class Offer:
    """A batch's candidate rows by table name. Rejects are under ``quarantine.QUARANTINE_TABLE``.

    ``plain`` holds the unhashed rows, and ``values`` the expressions that derive each table's stored
    columns from them. ``max_rows`` holds an upper bound on each table's row count, where known.
    """

    spark: SparkSession
    plain: Mapping[str, DataFrame]
    values: Mapping[str, Mapping[str, Column]]
    max_rows: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        model: VaultModel,
        sources: Sources,
        strict: bool = False,
        per_run: bool = False,
    ) -> "Offer":
        """Build the candidate rows. Invalid rows become rejects, or are left in place if ``strict``."""
        spark = next(iter(sources.values())).sparkSession
        unhashed_dfs = _build_unhashed_rows(spark, model, sources, strict, per_run)
        return cls(spark, unhashed_dfs, _build_stored_column_expressions(model))

    @classmethod
    def of_history(
        cls, model: VaultModel, sources: Sources, strict: bool = False
    ) -> "Offer":
        """Build the same rows as ``of``, optimized for a batch whose runs mostly share the same keys.

        One scan deduplicates the keys for all hubs and links. Satellites and rejects need every row.
        """
        key_only_model = model.only(
            *(table.name for table in model.tables if table.key_feeds)
        )
        all_candidates, key_candidates = run_concurrently(
            next(iter(sources.values())).sparkSession,
            lambda: cls.of(model, sources, strict),
            lambda: cls.of(
                key_only_model,
                {**sources, **_first_sightings(key_only_model, sources)},
                strict,
            ),
        )
        deduplicated_dfs = {
            name: key_candidates.plain[name] for name in key_only_model.names
        }
        return replace(
            all_candidates, plain={**all_candidates.plain, **deduplicated_dfs}
        )

    @cached_property
    def rows(self) -> dict[str, DataFrame]:
        """All candidate rows, projected to their tables' stored schemas."""
        return {name: self.stored_form(name, df) for name, df in self.plain.items()}

    def stored_form(self, name: str, unhashed_df: DataFrame) -> DataFrame:
        """Project unhashed rows to the named table's stored schema."""
        return unhashed_df.select(
            *(expr.alias(column) for column, expr in self.values[name].items())
        )

    def bounded(self, max_rows: int) -> "Offer":
        """Return a copy with a caller-guaranteed upper bound on every table's candidate row count."""
        return replace(self, max_rows=dict.fromkeys(self.plain, max_rows))

    def only_rejects(self) -> "Offer":
        """Return a copy that contains only the rejected rows."""
        rejects = {
            name: df
            for name, df in self.plain.items()
            if name == quarantine.QUARANTINE_TABLE
        }
        return replace(self, plain=rejects)


def iter_candidates_by_run(
    model: VaultModel, sources: Sources, strict: bool = False
) -> Iterator[tuple[datetime, Offer]]:
    """Yield each run's ``load_ts`` and candidate rows, oldest first, with upper bounds on row counts.

    The rows are computed once and partitioned by table and run, so each load reads only its own
    partitions. A table's bound is derived from the run's source row counts. Only the rejects, which
    are usually few, are counted exactly.
    """
    candidates = Offer.of(model, sources, strict, per_run=True)
    spark = candidates.spark
    unhashed_dfs = candidates.plain
    scratch = ScratchFolder(candidates.spark, "offers")
    partition_col = F.hex(F.col(LOAD_TIMESTAMP).cast("string")).alias("run")

    def write_partitioned(name: str) -> None:
        df = unhashed_dfs[name].select("*", partition_col)
        path = f"{scratch.path}/{name}"
        df.write.parquet(path, partitionBy="run", **ZSTD_WRITE_OPTIONS)

    def get_max_rows(
        name: str, run_id: str, source_counts: Mapping[str, int], reject_count: int
    ) -> int:
        if name == quarantine.QUARANTINE_TABLE:
            return reject_count
        if not exists(spark, f"{scratch.path}/{name}/run={run_id}"):
            return 0
        fan_out = model.table(name).mentions_per_row
        return sum(source_counts[source] * factor for source, factor in fan_out.items())

    def read_partition(name: str, run_id: str, count: int) -> DataFrame:
        paths = [f"{scratch.path}/{name}/run={run_id}"] if count else []
        return spark.read.schema(unhashed_dfs[name].schema).parquet(*paths)

    map_concurrently(spark, write_partitioned, unhashed_dfs)
    load_ts_col = F.col("load_ts").alias(LOAD_TIMESTAMP)
    dfs_to_count = [
        union_with_label(
            {name: df.select(load_ts_col) for name, df in sources.items()}, "source"
        )
    ]
    if quarantine.QUARANTINE_TABLE in unhashed_dfs:
        reader = spark.read.schema(
            unhashed_dfs[quarantine.QUARANTINE_TABLE].select("*", partition_col).schema
        )
        dfs_to_count.append(
            reader.parquet(f"{scratch.path}/{quarantine.QUARANTINE_TABLE}").select(
                LOAD_TIMESTAMP
            )
        )
    count_exprs = [
        F.count_if(F.isnull("source")),
        *(F.count_if(F.col("source") == s) for s in sources),
    ]
    run_counts_df = (
        union_all(dfs_to_count).groupBy(LOAD_TIMESTAMP).agg(partition_col, *count_exprs)
    )
    for load_ts, run_id, reject_count, *source_counts in run_counts_df.orderBy(
        LOAD_TIMESTAMP
    ).toLocalIterator():
        max_rows = {
            name: get_max_rows(
                name, run_id, dict(zip(sources, source_counts)), reject_count
            )
            for name in unhashed_dfs
        }
        run_dfs = {
            name: read_partition(name, run_id, count)
            for name, count in max_rows.items()
        }
        yield load_ts, replace(candidates, plain=run_dfs, max_rows=max_rows)
    scratch.discard()


def _first_sightings(model: VaultModel, sources: Sources) -> Sources:
    """Deduplicate each source on its raw key columns, keeping the earliest ``load_ts``."""
    key_cols_by_source = defaultdict(set)
    for table in model.tables:
        for source, key_cols in table.key_feeds.items():
            key_cols_by_source[source].update(key_cols)
    min_load_ts = F.min("load_ts").alias("load_ts")
    return {
        source: materialize(sources[source].groupBy(*sorted(key_cols)).agg(min_load_ts))
        for source, key_cols in key_cols_by_source.items()
    }


def _build_unhashed_rows(
    spark: SparkSession,
    model: VaultModel,
    sources: Sources,
    strict: bool,
    per_run: bool,
) -> dict[str, DataFrame]:
    """Build each table's unhashed candidate rows, along with any rejects."""

    def build_table_rows(table: VaultTable) -> tuple[DataFrame, list[DataFrame]]:
        if strict:
            return table.unscreened_rows(sources, per_run), []
        valid_df, conflicts_df = table.screened_rows(sources, per_run)
        return valid_df, (
            [quarantine.build_version_conflict_rejects(table.name, conflicts_df)]
            if conflicts_df
            else []
        )

    table_results, reject_dfs = run_concurrently(
        spark,
        lambda: map_concurrently(spark, build_table_rows, model.tables),
        lambda: [] if strict else quarantine.find_overlong_rows(model, sources),
    )
    unhashed_dfs = {name: df for name, (df, _) in zip(model.names, table_results)}
    reject_dfs += [
        df for _, conflict_reject_dfs in table_results for df in conflict_reject_dfs
    ]
    if reject_dfs:
        unhashed_dfs[quarantine.QUARANTINE_TABLE] = union_all(reject_dfs).distinct()
    return unhashed_dfs


def _build_stored_column_expressions(model: VaultModel) -> dict[str, dict[str, Column]]:
    exprs_by_table = {quarantine.QUARANTINE_TABLE: quarantine.stored_values()}
    for table in model.tables:
        column_exprs = {
            **table.stored_values(),
            RECORD_SOURCE: F.lit(model.record_source),
        }
        exprs_by_table[table.name] = {
            column: column_exprs[column] for column in table.columns
        }
    return exprs_by_table
