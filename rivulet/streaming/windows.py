"""Per-feed arrival counts in one-minute windows, computed as a running stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

CHANGES_SCHEMA = "feed STRING, window_start TIMESTAMP, window_end TIMESTAMP, records BIGINT, batch BIGINT"


def minute_counts(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """Distinct records per feed and tumbling one-minute window of ``received_at``.

    Copies of a record share its id, feed and time, so dropping repeated ids first
    makes the count a count of distinct records.  With ``watermark`` (for instance
    ``"10 minutes"``) windows are finalized and rows arriving later than the
    watermark are dropped, which bounds the state; without it no row is dropped.
    """
    if watermark:
        records = records.withWatermark("received_at", watermark)
        records = records.dropDuplicatesWithinWatermark(["record_id"])
    else:
        records = records.dropDuplicates(["record_id"])
    counts = records.groupBy("feed", F.window("received_at", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("records"))
    return counts.select("feed", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "records")


def _append_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    (batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def start_minute_counts(records: DataFrame, changes_path: str, checkpoint: str, watermark: str | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Run :func:`minute_counts`, writing each micro-batch's updated counts under ``changes_path``.

    Without a watermark the query runs in update mode: every batch writes the new
    totals of the windows it touched, in its own ``batch=<id>`` partition (a retry
    rewrites it).  With a watermark it runs in append mode and writes each window
    once, when it is final.
    """
    mode = "append" if watermark else "update"
    return (minute_counts(records, watermark).writeStream.outputMode(mode)
            .foreachBatch(lambda df, bid: _append_changes(df, bid, changes_path))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def latest_counts(spark: SparkSession, changes_path: str) -> DataFrame:
    """The current count of each window: its value in the latest batch that updated it."""
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(changes_path)
    latest = changes.groupBy("feed", "window_start", "window_end").agg(
        F.max_by("records", "batch").alias("records"))
    return latest.select("feed", "window_start", "window_end", "records")
