"""Typed views and per-row stamps over the feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.random import random_alphanumeric
from rivulet.functions.time import arrival_second, from_epoch_millis
from rivulet.operators.records import as_feed_records, as_random_records, distinct_records
from rivulet.sources.tables import read_table


def typed_random_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The offset log seen as generated records: timestamp as whole epoch seconds."""
    return as_random_records(read_table(spark, base_dir, "offset_log"), keep=("feed", "seq"))


TYPED_RANDOM_LOG_SQL = """
SELECT feed, seq, CAST(floor(epoch_us("timestamp") / 1000000.0) AS BIGINT) AS "timestamp", value
FROM offset_log
"""


def typed_feed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed records seen through the ``(timestamp, rsvp)`` typed view."""
    records = read_table(spark, base_dir, "feed_records").withColumnRenamed("received_at", "timestamp")
    return as_feed_records(records)


TYPED_FEED_RECORDS_SQL = 'SELECT received_at AS "timestamp", rsvp FROM feed_records'


def record_random_strings(spark: SparkSession, base_dir: str, seed: int = 42, length: int = 5) -> DataFrame:
    """A repeatable random 5-character string for every record id."""
    ids = distinct_records(read_table(spark, base_dir, "feed_records").select("record_id"))
    return ids.select("record_id", random_alphanumeric(F.col("record_id"), length, seed).alias("value"))


RECORD_RANDOM_STRINGS_SQL = """
SELECT record_id,
       string_agg(substr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz',
                         (('0x' || substr(md5('42:' || record_id || ':' || p), 1, 8))::BIGINT % 62)::INT + 1, 1),
                  '' ORDER BY p) AS value
FROM (SELECT DISTINCT record_id FROM feed_records) a, range(1, 6) b(p)
GROUP BY record_id
"""


def record_arrival_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed record with its arrival time cut to the whole second."""
    records = read_table(spark, base_dir, "feed_records")
    return records.select("record_id", "received_at", arrival_second(F.col("received_at")).alias("arrival_second"))


RECORD_ARRIVAL_SECONDS_SQL = """
SELECT record_id, received_at, date_trunc('second', received_at) AS arrival_second FROM feed_records
"""


def capture_fetch_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """The capture agent's epoch-millisecond clock readings as timestamps."""
    captures = read_table(spark, base_dir, "feed_captures")
    return captures.select("capture_id", "fetched_ms", from_epoch_millis(F.col("fetched_ms")).alias("fetched_at"))


CAPTURE_FETCH_TIMES_SQL = "SELECT capture_id, fetched_ms, epoch_ms(fetched_ms) AS fetched_at FROM feed_captures"
