"""Tables with one current row per key, for results that are updated incrementally."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.ranking import first_per_key
from strongroom.operators.relations import skew_safe_join
from strongroom.sources.warehouse import Table

MAX_FOLDERS = 32

# Internal columns. The revision column's metadata lists the table's key columns.
REVISION = "_revision"
DELETED = "_deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Upserts append only changed rows, so cost scales with batch size.

    Reads return the latest row for each key, and the table is compacted periodically.
    """

    table: Table
    keys: tuple[str, ...]

    def upsert(
        self, changes_df: DataFrame, label: str = "", deleted: Column | None = None
    ) -> None:
        """Upsert one changed row per key, deleting the keys whose row matches ``deleted``."""
        revision = F.lit(self.table.revision() + 1).alias(
            REVISION, metadata={"keys": self.keys}
        )
        is_deleted = F.lit(False) if deleted is None else deleted
        self.table.append(
            changes_df.select("*", revision, is_deleted.alias(DELETED)), label
        )
        if len(self.table.folders()) > MAX_FOLDERS:
            self.table.replace(self._current(self.table.read()))

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows. Pass ``only`` to filter by key and avoid sorting other rows."""
        df = self.table.read()
        if only is not None:
            df = skew_safe_join(df, only.distinct(), only.columns, "left_semi")
        return self._current(df).drop(REVISION, DELETED)

    def _current(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self.keys, [F.desc(REVISION)]).filter(
            ~F.col(DELETED)
        )
