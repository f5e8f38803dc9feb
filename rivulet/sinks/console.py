"""Console preview of a stream's micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_RULE = "-" * 43


def show_batch(batch: DataFrame, batch_id: int, num_rows: int = 20, truncate: bool = True) -> None:
    """Print the first ``num_rows`` rows of a micro-batch under its number.

    Every row of the micro-batch is made, but each task passes on only the rows that may be shown.
    """
    print(f"{_RULE}\nBatch: {batch_id}\n{_RULE}", flush=True)
    first = batch.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")).orderBy("at")
    first.limit(num_rows + 1).select("row.*").show(num_rows, truncate=truncate)


def preview(df: DataFrame, num_rows: int = 20, truncate: bool = True, trigger: dict | None = None,
            query_name: str | None = None) -> StreamingQuery:
    """Print each micro-batch of ``df`` to standard output; no checkpoint location is kept.

    Returns the running query for the caller to await or stop.  Spark's own console sink gathers whole
    micro-batches on the driver; here at most ``num_rows`` rows and one more get there from each task.
    """
    writer = (df.writeStream.outputMode("append")
              .foreachBatch(lambda batch, batch_id: show_batch(batch, batch_id, num_rows, truncate)))
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
