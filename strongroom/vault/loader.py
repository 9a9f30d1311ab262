"""Load a vault model into a warehouse using write-audit-publish.

A load stages the new rows of all tables concurrently, audits the pending writes, and only then
publishes them, hubs first. If it is interrupted, readers see no orphaned rows or partial writes,
and a rerun adds exactly the missing rows. A rebuild or a strict load is published atomically
across all tables.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strongroom.functions.values import utc_time
from strongroom.operators.relations import (
    should_broadcast_batch,
    row_counts,
    union_with_label,
    union_all,
    unseen,
)
from strongroom.session import map_concurrently, run_concurrently
from strongroom.sources.warehouse import (
    QUARANTINE_LAYER,
    VAULT_LAYER,
    PendingWrite,
    Table,
    Warehouse,
)
from strongroom.vault import audit, quarantine
from strongroom.vault.model import LOAD_TIMESTAMP, Sources, VaultModel, VaultTable
from strongroom.vault.offer import Offer, iter_candidates_by_run

_log = logging.getLogger(__name__)


def with_load_timestamp(
    rows: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Assign rows to a single run by setting ``load_ts`` to its start time, which defaults to now."""
    return rows.withColumn("load_ts", utc_time(load_time))


@dataclass(frozen=True)
class PreparedLoad:
    """A load that has been written and audited, but not yet published."""

    warehouse: Warehouse
    hubs: Sequence[PendingWrite]
    dependents: Sequence[PendingWrite]

    def publish_hubs(self) -> None:
        """Publish only the hubs. Reloading the same batch later adds the remaining rows."""
        for write in self.hubs:
            write.publish()

    def publish(self, at_once: bool = False) -> None:
        """Publish the hubs, then the satellites, links and rejects; or all atomically if ``at_once``."""
        if at_once:
            self.warehouse.publish_together([*self.hubs, *self.dependents])
            return
        for write in (*self.hubs, *self.dependents):
            write.publish()


@dataclass(frozen=True)
class Vault:
    """Loads and reads a model's tables in a warehouse."""

    warehouse: Warehouse
    model: VaultModel

    def table(self, name: str) -> Table:
        """Return the warehouse table that stores one of the model's tables."""
        return self.warehouse.table(VAULT_LAYER, name)

    @property
    def quarantine(self) -> Table:
        """The table of rows rejected by loads."""
        return self.warehouse.table(QUARANTINE_LAYER, quarantine.QUARANTINE_TABLE)

    def read(self, name: str) -> DataFrame:
        """Read a stored table."""
        return self.table(name).read()

    def read_all(self) -> dict[str, DataFrame]:
        """Read all stored tables, keyed by name."""
        names = self.model.names
        return dict(
            zip(names, map_concurrently(self.warehouse.spark, self.read, names))
        )

    def load(
        self, sources: Sources, strict: bool = False, many_runs: bool = False
    ) -> None:
        """Append a batch's new keys and versions. Existing rows are never modified.

        Loading several runs in one batch is equivalent to loading them one by one. Rows that would
        violate a constraint are quarantined; if ``strict``, they raise ``IntegrityError`` instead.
        ``many_runs`` does not affect the result, but reads less for a history of full snapshots.
        """
        build_candidates = Offer.of_history if many_runs else Offer.of
        self.prepare(build_candidates(self.model, sources, strict)).publish(
            at_once=strict
        )

    def rebuild(self, sources: Sources, strict: bool = False) -> None:
        """Overwrite the vault with one batch. A failure or interruption leaves the old vault intact."""
        self.prepare(Offer.of(self.model, sources, strict), reset=True).publish(
            at_once=True
        )

    def load_runs(self, sources: Sources) -> None:
        """Load a history oldest run first, with a separate incremental load for each run.

        The result matches a single ``load`` of all runs, but a failure loses only the affected run.
        Runs are pipelined: while one is audited, the next is staged, excluding that run's rows. Each
        run is audited only after the previous one has been published.
        """
        pending_writes = {}
        for _, candidates in iter_candidates_by_run(self.model, sources):
            pending_writes = self._publish_and_draft(pending_writes, candidates)
        self._audit(pending_writes).publish()
        self.create_tables(sources)

    def attempt_runs(self, sources: Sources) -> Iterator[tuple[datetime, set[str]]]:
        """Load each run of a history atomically, and yield its ``load_ts`` and violated rules.

        Nothing is quarantined. A rejected run modifies no table, and later runs are still attempted.
        """
        self.create_tables(sources)
        for load_ts, candidates in iter_candidates_by_run(
            self.model, sources, strict=True
        ):
            try:
                self.prepare(candidates).publish(at_once=True)
            except audit.IntegrityError as error:
                _log.warning("refused the run of %s: %s", load_ts, error)
                yield load_ts, {rule for _, rule in error.broken}
            else:
                yield load_ts, set()

    def create_tables(self, sources: Sources) -> None:
        """Create any missing tables as empty tables, with schemas derived from the sources."""
        if missing_tables := [
            name for name in self.model.names if not self.table(name).exists()
        ]:
            empty_sources = {name: df.limit(0) for name, df in sources.items()}
            empty_dfs = Offer.of(
                self.model.only(*missing_tables), empty_sources, strict=True
            ).rows
            map_concurrently(
                self.warehouse.spark,
                lambda n: self.table(n).append(empty_dfs[n]),
                missing_tables,
            )

    def prepare(self, candidates: Offer, reset: bool = False) -> PreparedLoad:
        """Stage and audit a load. With ``reset``, existing data is ignored and overwritten on publish."""
        overwrite_tables = self.model.names if reset else ()
        return self._audit(
            self._draft(
                self._unseen(candidates, {}, overwrite_tables), overwrite_tables
            ),
            overwrite_tables,
        )

    def violations(self) -> DataFrame:
        """Run ``audit.violations`` on all stored tables. The result is empty if the vault is valid."""
        return audit.violations(self.model, self.read_all())

    def row_counts(self) -> DataFrame:
        """Return the ``table_name`` and ``row_count`` of every stored table."""
        return row_counts(self.read_all())

    def keys(self, *columns: str) -> DataFrame:
        """Return ``table_name``, ``hash_key`` and ``columns`` for all rows; missing columns are null."""
        table_dfs = self.read_all()
        return union_with_label(
            {
                table.name: table_dfs[table.name].select(
                    F.col(table.hash_column).alias("hash_key"),
                    *(column for column in columns if column in table.columns),
                )
                for table in self.model.tables
            }
        )

    def load_log(self, runs_df: DataFrame) -> DataFrame:
        """Return ``rows_added`` and the cumulative ``row_count`` for each ``load_ts`` and table.

        The log is derived from the stored load timestamps, so it is always consistent with the tables.
        """
        expected_runs_df = runs_df.select(
            F.col("load_ts").alias(LOAD_TIMESTAMP), F.lit(True).alias("listed")
        )
        spine_df = expected_runs_df.withColumn(
            "table_name", F.explode(F.lit(self.model.names))
        )
        cumulative_window = Window.partitionBy("table_name").orderBy("load_ts")
        return (
            union_all([self.keys(LOAD_TIMESTAMP).drop("hash_key"), spine_df])
            .groupBy(F.col(LOAD_TIMESTAMP).alias("load_ts"), "table_name")
            .agg(
                F.count_if(F.isnull("listed")).alias("rows_added"),
                F.bool_or("listed").alias("listed"),
            )
            .withColumn("row_count", F.sum("rows_added").over(cumulative_window))
            .filter("listed")
            .drop("listed")
        )

    def _storage(self, name: str) -> Table:
        return (
            self.quarantine if name == quarantine.QUARANTINE_TABLE else self.table(name)
        )

    def _publish_and_draft(
        self, pending_writes: Mapping[str, PendingWrite], candidates: Offer
    ) -> dict[str, PendingWrite]:
        """Audit and publish ``pending_writes`` while concurrently planning and staging the next run."""
        planning_done = Event()

        def publish_pending() -> None:
            prepared_load = self._audit(pending_writes)
            # The next plan reads the pending rows directly, so it must not also see them published.
            planning_done.wait()
            prepared_load.publish()

        def stage_next_run() -> dict[str, PendingWrite]:
            try:
                new_rows = self._unseen(candidates, pending_writes)
            finally:
                planning_done.set()
            return self._draft(new_rows)

        return run_concurrently(self.warehouse.spark, publish_pending, stage_next_run)[
            1
        ]

    def _unseen(
        self,
        candidates: Offer,
        pending_writes: Mapping[str, PendingWrite],
        overwrite_tables: Sequence[str] = (),
    ) -> dict[str, DataFrame]:
        """Return each table's candidate rows that are neither stored nor in ``pending_writes``."""

        def find_new_rows(name: str) -> DataFrame | None:
            df = candidates.plain[name]
            storage = self._storage(name)
            max_rows = candidates.max_rows.get(name)
            if name in overwrite_tables:
                return candidates.stored_form(name, df)
            if max_rows == 0 and (name in pending_writes or storage.exists()):
                return None
            is_quarantine = name == quarantine.QUARANTINE_TABLE
            dedup_key = (
                [quarantine.REJECT_KEY]
                if is_quarantine
                else self.model.table(name).novelty_key
            )
            hash_exprs = {
                column: candidates.values[name][column] for column in dedup_key
            }
            return candidates.stored_form(
                name,
                unseen(df, storage, hash_exprs, max_rows, pending_writes.get(name)),
            )

        results = zip(
            candidates.plain,
            map_concurrently(self.warehouse.spark, find_new_rows, candidates.plain),
        )
        return {name: df for name, df in results if df is not None}

    def _draft(
        self, rows: Mapping[str, DataFrame], overwrite_tables: Sequence[str] = ()
    ) -> dict[str, PendingWrite]:
        min_load_ts = F.min(LOAD_TIMESTAMP).cast("string")

        def stage_table(name: str) -> PendingWrite:
            mode = "replace" if name in overwrite_tables else "append"
            return self._storage(name).draft(rows[name], mode, earliest=min_load_ts)

        return dict(
            zip(rows, map_concurrently(self.warehouse.spark, stage_table, rows))
        )

    def _audit(
        self,
        pending_writes: Mapping[str, PendingWrite],
        overwrite_tables: Sequence[str] = (),
    ) -> PreparedLoad:
        """Validate pending writes, skipping empty ones unless they create or overwrite a table."""
        writes_to_publish = {
            name: write
            for name, write in pending_writes.items()
            if write.count or name in overwrite_tables or not write.table.exists()
        }
        if vault_writes := {
            name: writes_to_publish[name]
            for name in self.model.names
            if name in writes_to_publish
        }:
            rows = {name: write.rows for name, write in vault_writes.items()}
            audit.enforce_integrity(
                self.model,
                rows,
                trusted=() if overwrite_tables else self._stored_near(vault_writes),
            )
        hub_names = [
            table.name for table in self.model.tables if not table.foreign_keys
        ]
        return PreparedLoad(
            self.warehouse,
            hubs=[
                write for name, write in writes_to_publish.items() if name in hub_names
            ],
            dependents=[
                write
                for name, write in writes_to_publish.items()
                if name not in hub_names
            ],
        )

    def _stored_near(
        self, pending_writes: Mapping[str, PendingWrite]
    ) -> list[audit.StoredKeys]:
        """Return the stored keys that the writes may reference or duplicate, in any hub of the warehouse."""
        stored_keys = []
        hubs = {}
        references = defaultdict(lambda: defaultdict(list))
        for name, write in pending_writes.items():
            table = self.model.table(name)
            for fk in table.foreign_keys:
                hubs[fk.hub.name] = fk.hub
                references[fk.hub.name][fk.hub.hash_column].append(
                    (write, fk.hash_column)
                )
            for column in table.unique_columns:
                hubs[name] = table
                references[name][column].append((write, column))
            if LOAD_TIMESTAMP in table.primary_key and self.table(name).exists():
                is_recent = F.col(LOAD_TIMESTAMP) >= write.aggregates["earliest"]
                versions_df = self.table(name).read(write.rows.schema).filter(is_recent)
                stored_keys.append(
                    audit.StoredKeys(table, [table.hash_column], versions_df)
                )
        for name, hub in hubs.items():
            if self.table(name).exists():
                stored_keys += self._stored_keys(hub, references[name])
        return stored_keys

    def _stored_keys(
        self,
        table: VaultTable,
        references: Mapping[str, Sequence[tuple[PendingWrite, str]]],
    ) -> Iterator[audit.StoredKeys]:
        """Yield the stored key columns from one scan, filtered to the referenced keys for a small load."""
        storage = self.table(table.name)
        schema = StructType()
        full_scan_columns = []
        for column, [(write, write_column), *_] in references.items():
            schema.add(column, write.rows.schema[write_column].dataType)
        keys_df = storage.read(schema)
        stored_row_count = storage.row_count()
        for column, column_refs in references.items():
            if should_broadcast_batch(
                sum(write.count for write, _ in column_refs), stored_row_count
            ):
                lookup_keys_df = union_all(
                    write.rows.select(name).toDF(column) for write, name in column_refs
                )
                matched_df = keys_df.join(
                    F.broadcast(lookup_keys_df), column, "left_semi"
                )
                yield audit.StoredKeys(table, [column], matched_df)
            else:
                full_scan_columns.append(column)
        if full_scan_columns:
            yield audit.StoredKeys(table, full_scan_columns, keys_df)


def build_scratch_vault(model: VaultModel, sources: Sources) -> Vault:
    """Create a vault on scratch storage and load all runs of the sources in one pass."""
    vault = Vault(Warehouse.scratch(next(iter(sources.values())).sparkSession), model)
    vault.load(sources)
    return vault
