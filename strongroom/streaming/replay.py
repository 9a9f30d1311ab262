"""Replaying a stored table through a streaming job, for backfills or restart testing."""

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.slicing import build_period_filters
from strongroom.sources import folders
from strongroom.streaming.jobs import StreamJob


def replay(
    job: StreamJob,
    df: DataFrame,
    time_column: str,
    batches_per_run: tuple[int, ...] = (2, 1),
) -> None:
    """Stream ``df`` through the job in ``time_column`` order, one period per micro-batch.

    Each entry in ``batches_per_run`` is the number of batches to process before stopping the
    query. The next run resumes from the same checkpoint.
    """
    spark = df.sparkSession
    scratch = folders.ScratchFolder(spark, "replay")
    pending_dir = f"{scratch.path}/waiting"
    source_dir = f"{scratch.path}/inbox"
    period_filters = enumerate(
        build_period_filters(df, time_column, sum(batches_per_run))
    )
    period_index = F.coalesce(
        *[F.when(in_period, period) for period, in_period in period_filters]
    )
    input_df = df.select(*job.columns)
    df.select(*job.columns, period_index.alias("period")).write.partitionBy(
        "period"
    ).parquet(pending_dir)
    # Produce one batch even for empty input, so that the job creates its tables.
    if not folders.glob_paths(spark, f"{pending_dir}/period=*"):
        input_df.write.parquet(f"{pending_dir}/period=0")
    folders.make_folder(spark, source_dir)

    periods = iter(range(sum(batches_per_run)))
    for num_batches in batches_per_run:
        stream_df = spark.readStream.schema(input_df.schema).parquet(
            source_dir, recursiveFileLookup=True
        )
        query = (
            job.writer(stream_df)
            .option("checkpointLocation", f"{scratch.path}/progress")
            .start()
        )
        try:
            for period in islice(periods, num_batches):
                for partition_dir in folders.glob_paths(
                    spark, f"{pending_dir}/period={period}"
                ):
                    folders.move_path(spark, partition_dir, f"{source_dir}/{period}")
                query.processAllAvailable()
        finally:
            query.stop()
