"""Exactly-once sinks that write micro-batches to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from strongroom.operators.lineage import Materialized
from strongroom.sources.keyed import KeyedTable


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, its row count, and the label used as its idempotency key."""

    rows: DataFrame
    count: int
    label: str


def for_each_batch(
    stream_df: DataFrame, write_batch: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    """Return a stream writer that calls ``write_batch`` for each micro-batch.

    A batch retried after a failure keeps its label, so tables that already committed it skip it.
    The label includes the query ID, because batch IDs restart from 0 with a new checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Stateful operators must run exactly once per batch, even if ``write_batch`` rereads it.
        materialized = Materialized(batch_df)
        # The micro-batch session may have AQE, and therefore skew handling, disabled.
        write_batch(
            MicroBatch(
                materialized.read_in(stream_df.sparkSession),
                materialized.count,
                f"{query_id}-{batch_id}",
            )
        )
        materialized.discard()

    return stream_df.writeStream.foreachBatch(process_batch)


def build_upsert_writer(
    aggregated_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregation grouped by the table's keys."""
    writer = for_each_batch(
        aggregated_df, lambda batch: table.upsert(batch.rows, batch.label)
    )
    return writer.outputMode("update")
