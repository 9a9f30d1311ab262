"""Materialize intermediate results as Parquet on shared storage.

Unlike a cache, a materialized table survives executor loss. It also gives the optimizer accurate
size statistics, so Spark broadcasts it only when it is small enough and shuffles it otherwise.
"""

from pyspark.sql import Column, DataFrame

from strongroom.sources.folders import ScratchFolder
from strongroom.sources.parquet import ParquetWriteResult


class Materialized(ParquetWriteResult):
    """A DataFrame written once to scratch storage, with aggregates computed in the same pass."""

    def __init__(self, rows: DataFrame, /, **aggregates: Column):
        self._scratch = ScratchFolder(rows.sparkSession, "rows")
        super().__init__(rows, self._scratch.path, aggregates)

    def discard(self) -> None:
        """Free the scratch storage. The rows cannot be read afterwards."""
        self._scratch.discard()

    def advance(self, rows: DataFrame, /, **aggregates: Column) -> "Materialized":
        """Materialize the next iteration's state, then discard this one."""
        next_state = Materialized(rows, **aggregates)
        self.discard()
        return next_state


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage so downstream steps reuse it without recomputation."""
    return Materialized(rows).rows
