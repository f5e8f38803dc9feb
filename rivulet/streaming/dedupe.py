"""Drop records that landed twice while they stream, so each record id reaches the sink once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def dedupe_stream(records: DataFrame, key: str = "record_id") -> DataFrame:
    """Keep the first row of each ``key`` ever seen.

    The seen keys live in the query's state store, under its checkpoint, so a key
    delivered before a restart is still refused after it.  Without a watermark the
    state keeps every key; on a large, long-running stream use a RocksDB state
    store (``spark.sql.streaming.stateStore.providerClass``).
    """
    return records.dropDuplicates([key])


def start_deduped_sink(records: DataFrame, path: str, checkpoint: str, key: str = "record_id",
                       trigger: dict | None = None) -> StreamingQuery:
    """Write the de-duplicated stream to a Parquet file sink with a checkpoint."""
    return (dedupe_stream(records, key).writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"availableNow": True})).start())
