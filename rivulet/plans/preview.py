"""Console preview of the received feed records as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.sinks.console import preview
from rivulet.sources.tables import stream_table


def record_console_preview(spark: SparkSession, base_dir: str, num_rows: int = 20,
                           truncate: bool = True) -> DataFrame:
    """Stream the feed records table and print each micro-batch (at most ``num_rows`` rows each).

    No checkpoint is kept.  Returns ``(batch_id, rows)`` for the batches printed.
    """
    stream = stream_table(spark, base_dir, "feed_records")
    query = preview(stream, num_rows=num_rows, truncate=truncate, trigger={"availableNow": True})
    query.awaitTermination()
    rows = [(int(p.batchId), int(p.numInputRows)) for p in query.recentProgress]
    return spark.createDataFrame(rows, "batch_id BIGINT, rows BIGINT")
