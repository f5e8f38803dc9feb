"""Readers for the feed tables kept as Parquet files ``<base_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables a feed deployment keeps, with the columns the jobs rely on.
FEED_TABLES = {
    "feeds": "feed STRING, kind STRING, url STRING, landing_dir STRING, len_option STRING, "
    "value_seed BIGINT, rows_per_second INT, num_rows BIGINT, start_at TIMESTAMP, "
    "created_at TIMESTAMP",
    "feed_records": "record_id BIGINT, feed STRING, received_at TIMESTAMP, rsvp STRING, "
    "source STRING, line_no BIGINT",
    "offset_log": "feed STRING, seq BIGINT, timestamp TIMESTAMP, value STRING",
    "feed_commits": "commit_id BIGINT, feed STRING, batch_id BIGINT, committed BIGINT, "
    "committed_at TIMESTAMP",
    "range_requests": "request_id BIGINT, feed STRING, start_offset BIGINT, end_offset BIGINT, "
    "requested_at TIMESTAMP",
    "feed_captures": "capture_id BIGINT, feed STRING, url STRING, attempt INT, "
    "requested_at TIMESTAMP, fetched_ms BIGINT, status INT, content_type STRING, body BINARY",
    "fetch_attempts": "attempt_id BIGINT, fetch_id BIGINT, feed STRING, attempt INT, requested_at TIMESTAMP, status INT",
    "feed_chunks": "connection_id BIGINT, feed STRING, chunk_no BIGINT, received_at TIMESTAMP, data BINARY",
    "reply_changes": "record_id BIGINT, feed STRING, received_at TIMESTAMP, rsvp STRING",
    "landed_files": "file_id BIGINT, feed STRING, path STRING, modified_at TIMESTAMP, "
    "landed_at TIMESTAMP, size_bytes BIGINT, body BINARY",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table as a stream of its files, whether it is kept as one file or as a folder of part files."""
    # A pattern that matches just this name: Spark streams a single file only when it is found by a pattern.
    pattern = table_path(base_dir, name)[:-1] + "[t]"
    return spark.readStream.schema(read_table(spark, base_dir, name).schema).parquet(pattern)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table.  Filters and projections applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))
