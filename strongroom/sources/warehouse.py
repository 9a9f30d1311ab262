"""Layered Parquet tables with atomic write-then-publish semantics.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and an interrupted
append can leave partial output. Each write therefore goes to its own folder, and an empty
marker file publishes it and records its revision number::

    <root>/dv/hub_species/replace.<label>.<id>/_PUBLISHED.1.<rows>
    <root>/dv/hub_species/append.<label>.<id>/_PUBLISHED.2.<rows>

A table consists of its latest published ``replace`` plus subsequent appends, minus rows deleted by
key in a later ``withdraw`` write. Failed writes are invisible to readers, in-flight reads keep
their files, and no files are ever deleted. Each table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import Literal, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from strongroom.sources import folders
from strongroom.sources.parquet import ZSTD_WRITE_OPTIONS, ParquetWriteResult

STAGING_LAYER = "stg"
VAULT_LAYER = "dv"
MART_LAYER = "pres"
LANDING_LAYER = "landing"
QUARANTINE_LAYER = "quarantine"
LAYERS = (LANDING_LAYER, STAGING_LAYER, VAULT_LAYER, MART_LAYER, QUARANTINE_LAYER)

WriteMode = Literal["append", "replace", "withdraw"]

_PUBLISH_MARKER_PREFIX = "_PUBLISHED."
_COMMITS_FOLDER = "_commits"


class MissingTableError(LookupError):
    """Raised when reading a table that has no published writes."""


class _WriteMetadata(NamedTuple):
    number: int
    mode: str
    label: str
    folder: str
    rows: int


class PendingWrite(ParquetWriteResult):
    """Rows that are written and can be validated, but are not yet published to their table."""

    _write_options = ZSTD_WRITE_OPTIONS

    def __init__(
        self, table: "Table", name: str, rows: DataFrame, aggregates: dict[str, Column]
    ):
        super().__init__(rows, f"{table.path}/{name}", aggregates)
        self.table, self._is_marked = table, False

    def publish(self) -> None:
        """Atomically publish the rows as the table's next revision, unless already published."""
        self.mark(self.table.revision() + 1)
        self.table.warehouse.on_publish(self.table)

    def mark(self, revision: int, commit_id: str = "") -> None:
        """Write the publish marker. With a ``commit_id``, it applies once that commit exists."""
        if not self._is_marked:
            marker = (
                f"{_PUBLISH_MARKER_PREFIX}{revision}.{self.count}.{commit_id}".rstrip(
                    "."
                )
            )
            folders.create(self._spark, f"{self.folder}/{marker}")
            self._is_marked = True


@dataclass(frozen=True)
class Table:
    """A stateless handle to a stored table, so any process can resume another's work."""

    warehouse: "Warehouse"
    layer: str
    name: str

    @property
    def spark(self) -> SparkSession:
        """The warehouse's Spark session."""
        return self.warehouse.spark

    @property
    def path(self) -> str:
        """The root folder containing all of the table's writes."""
        return f"{self.warehouse.root.rstrip('/')}/{self.layer}/{self.name}"

    def exists(self) -> bool:
        """Return whether the table has any published writes."""
        return bool(self._published())

    def revision(self) -> int:
        """Return the latest published revision number, or 0 if there is none."""
        return max((write.number for write in self._published()), default=0)

    def last_label(self) -> str:
        """Return the label of the latest labelled write, or '' if there is none."""
        return next(
            (write.label for write in reversed(self._published()) if write.label), ""
        )

    def folders(self) -> list[str]:
        """Return the folders that make up the current revision."""
        return [write.folder for write in self._current()]

    def parts(self) -> list[tuple[bool, list[str]]]:
        """Return consecutive current folders as ``(is_delete, paths)`` groups, oldest first."""
        groups = groupby(self._current(), lambda write: write.mode == "withdraw")
        return [
            (is_delete, [write.folder for write in writes])
            for is_delete, writes in groups
        ]

    def row_count(self) -> int:
        """Return the row count from the publish markers, without scanning any data."""
        return sum(-w.rows if w.mode == "withdraw" else w.rows for w in self._current())

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        (_, base_paths), *later_parts = self.parts() or [(False, [])]
        if not later_parts:
            return self._scan(base_paths, schema)
        df = self._scan(base_paths, None)
        columns = self._scan(base_paths, schema).columns if schema else df.columns
        for is_delete, paths in later_parts:
            part_df = self._scan(paths, None if is_delete else df.schema)
            df = (
                df.join(part_df, part_df.columns, "left_anti")
                if is_delete
                else df.union(part_df)
            )
        return df.select(*columns)

    def read_labelled(self, label: str, schema: StructType | None = None) -> DataFrame:
        """Read the rows of the write published with ``label``."""
        return self._scan(
            [w.folder for w in self._published() if w.label == label], schema
        )

    def draft(
        self, rows: DataFrame, mode: WriteMode, label: str = "", **aggregates: Column
    ) -> PendingWrite:
        """Write rows without publishing them, computing ``aggregates`` in the same pass."""
        if label and not label.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a label takes letters, digits, '-' and '_', not {label!r}"
            )
        return PendingWrite(
            self, f"{mode}.{label}.{uuid4().hex[:12]}", rows, aggregates
        )

    def draft_correction(
        self, delete_keys_df: DataFrame, corrected_df: DataFrame
    ) -> tuple[PendingWrite, PendingWrite]:
        """Stage a delete and an append that replace only the given rows when published together.

        ``delete_keys_df`` has the table's key columns, and each row must match one stored row.
        """
        return self.draft(delete_keys_df, "withdraw"), self.draft(
            corrected_df, "append"
        )

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows. Passing a ``label`` makes the write idempotent."""
        self._write_once(rows, "append", label)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the schema and data. ``rows`` may be derived from the table itself."""
        self._write_once(rows, "replace", label)

    def compact(self) -> None:
        """Compact small appends into a single folder of well-sized files."""
        if len(self.folders()) > 1:
            self.replace(self.read().hint("rebalance"))

    def unused_folders(self) -> list[str]:
        """List superseded and unpublished writes, which can be removed while the table is idle.

        The latest labelled write is excluded so that a restarted job can detect that it completed.
        """
        labelled_folders = [write.folder for write in self._published() if write.label]
        retained_folders = {*self.folders(), *labelled_folders[-1:]}
        return [
            path
            for path in folders.glob_paths(self.spark, f"{self.path}/*")
            if path not in retained_folders
        ]

    def _scan(self, paths: list[str], schema: StructType | str | None) -> DataFrame:
        if not paths:
            raise MissingTableError(f"nothing has been published at {self.path}")
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )

    def _write_once(self, rows: DataFrame, mode: WriteMode, label: str) -> None:
        if not label or all(write.label != label for write in self._published()):
            self.draft(rows, mode, label).publish()

    def _current(self) -> list[_WriteMetadata]:
        writes = self._published()
        base_revision = max(
            (write.number for write in writes if write.mode == "replace"), default=0
        )
        return [write for write in writes if write.number >= base_revision]

    def _published(self) -> list[_WriteMetadata]:
        writes = []
        for marker in folders.glob_paths(
            self.spark, f"{self.path}/*/{_PUBLISH_MARKER_PREFIX}*"
        ):
            folder, _, suffix = marker.rpartition(f"/{_PUBLISH_MARKER_PREFIX}")
            revision, row_count, *commit_ids = suffix.split(".")
            mode, label, _ = folder.rpartition("/")[2].split(".")
            if all(map(self.warehouse.has_commit, commit_ids)):
                writes.append(
                    _WriteMetadata(int(revision), mode, label, folder, int(row_count))
                )
        return sorted(writes)


@dataclass(frozen=True)
class Warehouse:
    """Tables stored as ``<root>/<layer>/<table>``. Calls ``on_publish`` for each changed table."""

    spark: SparkSession
    root: str
    on_publish: Callable[[Table], None] = lambda table: None
    _known_commits: set[str] = field(default_factory=set, init=False, compare=False)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse on shared storage for the application's lifetime."""
        return cls(spark, folders.ScratchFolder(spark, "warehouse").path)

    def table(self, layer: str, name: str) -> Table:
        """Return a table by layer and name. Its first write creates the layer if needed."""
        return Table(self, layer, name)

    def publish_together(self, pending_writes: Sequence[PendingWrite]) -> None:
        """Publish multiple pending writes atomically through a single commit file."""
        commit_id = uuid4().hex
        revisions = {write.table: write.table.revision() for write in pending_writes}
        for write in pending_writes:
            revisions[write.table] += 1
            write.mark(revisions[write.table], commit_id)
        folders.create(self.spark, f"{self.root}/{_COMMITS_FOLDER}/{commit_id}")
        for write in pending_writes:
            self.on_publish(write.table)

    def has_commit(self, commit_id: str) -> bool:
        """Return whether the given ``publish_together`` commit has completed."""
        path = f"{self.root}/{_COMMITS_FOLDER}/{commit_id}"
        if commit_id not in self._known_commits and folders.exists(self.spark, path):
            self._known_commits.add(commit_id)
        return commit_id in self._known_commits

    @property
    def staging(self) -> Table:
        """The flattened source snapshot from which the vault and marts are built."""
        return self.table(STAGING_LAYER, "characters")

    @property
    def staging_rejects(self) -> Table:
        """The pages and records quarantined by the latest ingestion."""
        return self.table(QUARANTINE_LAYER, "characters")

    def table_names(self, layer: str) -> list[str]:
        """Return the names of the published tables in a layer."""
        paths = folders.glob_paths(self.spark, self.table(layer, "*").path)
        names = [path.rpartition("/")[2] for path in paths]
        return [name for name in names if self.table(layer, name).exists()]
