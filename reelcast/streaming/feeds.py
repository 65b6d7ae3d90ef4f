"""Streaming helpers for feeds (folders that receive Parquet files), including backfill from stored tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelcast.concurrency import run_concurrently
from reelcast.sources import files
from reelcast.sources.catalog import SCHEMAS, Catalog
from reelcast.sources.scratch import scratch_scope
from reelcast.sources.tables import BatchId, KeyedTable
from reelcast.sources.versions import VersionedFolder

# A backfill runs in three batches, with a query restart before the last one.
BACKFILL_BATCHES_BY_RUN = ((0, 1), (2,))
# Limits the micro-batch size when catching up on a backlog.
MAX_BYTES_PER_BATCH = 2**30


def read_feed(
    spark: SparkSession,
    folder: str,
    table: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the schema of the given raw table."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.option("recursiveFileLookup", True).parquet(folder)


def for_each_batch(
    stream: DataFrame, job_dir: str, handler: Callable[[DataFrame, BatchId], object]
) -> StreamingQuery:
    """Start a query that passes each batch's new or updated rows to ``handler``, then cleans up its scratch data."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with scratch_scope(stream.sparkSession):
            handler(batch_df, BatchId("stream", batch_number))

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{job_dir}/progress"
    )
    return writer.foreachBatch(process_batch).start()


def merge_into(
    aggregates: DataFrame,
    job_dir: str,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a query that applies ``transform`` to a streaming aggregate's updated rows and upserts them into a table."""
    table = table.owned()

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.has_applied(batch_id):
            # Spark commits the state of a replayed batch only if the batch is fully evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(transform(batch_df), batch_id)

    return for_each_batch(aggregates, job_dir, upsert_batch)


def append_batches(
    stream: DataFrame,
    job_dir: str,
    path: str,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Start a query that applies ``transform`` to each batch and appends the result to a Parquet table exactly once."""
    spark = stream.sparkSession

    def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if not files.exists(spark, target := f"{path}/batch={batch_id.number}"):
            with files.short_lived_folder(spark, path, "_draft") as staging_dir:
                transform(batch_df).write.parquet(f"{staging_dir}/rows")
                files.rename(spark, f"{staging_dir}/rows", target)

    files.make_folder(spark, path)
    return for_each_batch(stream, job_dir, append_batch)


def append_stream(
    stream: DataFrame, job_dir: str, path: str, *partition_by: str
) -> StreamingQuery:
    """Start a query that appends each row of a stream to a Parquet table exactly once."""
    writer = stream.writeStream.option("checkpointLocation", f"{job_dir}/progress")
    return writer.partitionBy(*partition_by).start(path, format="parquet")


def backfill(
    catalog: Catalog,
    tables: Sequence[str],
    job_dir: str,
    start_query: Callable[..., StreamingQuery],
) -> None:
    """Replay entire stored tables through a streaming job, in several batches with one query restart.

    ``start_query`` receives one stream for each of ``tables``. Rows are hash-partitioned into batches, so
    they arrive out of order. Rerunning with the same ``job_dir`` resumes the previous backfill.
    """
    spark = catalog.spark
    n_batches = sum(map(len, BACKFILL_BATCHES_BY_RUN))
    staging = VersionedFolder(spark, f"{job_dir}/waiting")

    def stage_batches(table: str, folder: str) -> None:
        df = catalog.read(table)
        batch = F.pmod(F.xxhash64(*df.columns), F.lit(n_batches))
        df.withColumn("batch", batch).write.partitionBy("batch").parquet(
            f"{folder}/{table}"
        )
        files.make_folder(spark, f"{job_dir}/inbox/{table}")

    if staging.latest() is None:
        with staging.publish() as version:
            run_concurrently(
                spark, (partial(stage_batches, table, version.path) for table in tables)
            )
    staging_dir = staging.current().path

    for batches in BACKFILL_BATCHES_BY_RUN:
        query = start_query(
            *(read_feed(spark, f"{job_dir}/inbox/{table}", table) for table in tables)
        )
        try:
            for batch in batches:
                for table in tables:
                    source = f"{staging_dir}/{table}/batch={batch}"
                    if files.exists(spark, source):
                        files.rename(
                            spark, source, f"{job_dir}/inbox/{table}/batch-{batch}"
                        )
                query.processAllAvailable()
        finally:
            query.stop()
