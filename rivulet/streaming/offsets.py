"""Per-feed offsets assigned while records stream in, continuing across micro-batches.

Spark rejects ``row_number`` on a stream, so numbering happens in ``foreachBatch``:
each micro-batch is numbered with :func:`rivulet.operators.offsets.assign_offsets`,
starting after the highest offset that *earlier* batches wrote (kept per feed in a
small table per batch, so a batch never scans the log), and written to its
own ``batch=<id>`` partition of the log with dynamic partition overwrite, sorted by
feed and offset inside.  A
retried micro-batch therefore rewrites exactly its own rows, and a restart on the
checkpoint continues where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rivulet.operators.log_store import partition_numbers
from rivulet.operators.offsets import assign_offsets
from rivulet.session import working_tables

LOG_SCHEMA = ("feed STRING, seq BIGINT, record_id BIGINT, timestamp TIMESTAMP, rsvp STRING, batch BIGINT")
BASES_SCHEMA = "feed STRING, base BIGINT"


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def _create_log(spark: SparkSession, path: str) -> None:
    empty = spark.createDataFrame([], StructType.fromDDL(LOG_SCHEMA))
    empty.write.mode("ignore").partitionBy("batch").parquet(path)


def number_batch(batch: DataFrame, batch_id: int, log_path: str, order_cols: list[str]) -> None:
    """Number one micro-batch of ``(record_id, feed, received_at, rsvp)`` into the log."""
    spark = batch.sparkSession
    # Several jobs read the micro-batch; keep it rather than re-run the stream's plan for each.
    batch = batch.persist()
    try:
        with working_tables(spark):
            _number_into_log(spark, batch, batch_id, log_path, order_cols)
    finally:
        batch.unpersist()


def _number_into_log(spark: SparkSession, batch: DataFrame, batch_id: int, log_path: str,
                     order_cols: list[str]) -> None:
    # Each batch leaves the highest offset of every feed so far in _bases/batch=<id>, a
    # table of one row per feed, so the next batch reads that instead of the whole log.
    bases_root = f"{log_path}/_bases"
    earlier = [b for b in partition_numbers(spark, bases_root, "batch") if b < batch_id]
    bases = (spark.read.schema(BASES_SCHEMA).parquet(f"{bases_root}/batch={earlier[-1]}") if earlier
             else spark.createDataFrame([], BASES_SCHEMA))
    numbered = assign_offsets(batch, order_cols, base=bases)
    rows = numbered.select("feed", "seq", "record_id", F.col("received_at").alias("timestamp"), "rsvp",
                           F.lit(batch_id).cast("bigint").alias("batch"))
    # One partition per micro-batch keeps the file count low however many feeds a batch
    # holds.  The rows arrive range-partitioned by feed and offset, so each file covers a
    # run of feeds in order and a one-feed read skips the rest by row-group statistics.
    (rows.sortWithinPartitions("feed", "seq").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(log_path))
    # A micro-batch of repeated ids writes no folder of its own, so read the log's partition, not its path.
    written = _read_log(spark, log_path).where(F.col("batch") == batch_id)
    latest = (bases.unionByName(written.groupBy("feed").agg(F.max("seq").alias("base")))
              .groupBy("feed").agg(F.max("base").alias("base")))
    # This batch's own folder: a retry replaces what its earlier attempt wrote.
    latest.write.mode("overwrite").parquet(f"{bases_root}/batch={batch_id}")


def start_offset_stream(records: DataFrame, log_path: str, checkpoint: str,
                        order_cols: tuple[str, ...] = ("record_id",), trigger: dict | None = None) -> StreamingQuery:
    """Start numbering a stream of feed records into the log at ``log_path``.

    A record id seen before, in this batch or any earlier one, gets no new offset:
    the stream drops repeated ids with its state store before numbering.
    """
    spark = records.sparkSession
    _create_log(spark, log_path)
    cols = list(order_cols)
    fresh = records.select("record_id", "feed", "received_at", "rsvp").dropDuplicates(["record_id"])
    writer = (fresh.writeStream
              .foreachBatch(lambda df, bid: number_batch(df, bid, log_path, cols))
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def read_offset_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The numbered log: ``(feed, seq, record_id, timestamp, rsvp)``."""
    return _read_log(spark, log_path).select("feed", "seq", "record_id", "timestamp", "rsvp")
