"""Typed views and de-duplication of feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.time import arrival_second, epoch_seconds


def as_feed_records(df: DataFrame) -> DataFrame:
    """Typed view ``(timestamp TIMESTAMP, rsvp STRING)``, bound by column name.

    Column order in the input does not matter; a missing column fails analysis.
    """
    return df.select(F.col("timestamp").cast("timestamp").alias("timestamp"),
                     F.col("rsvp").cast("string").alias("rsvp"))


def as_random_records(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed view of generated records: ``timestamp`` as whole epoch seconds, ``value`` as is."""
    return df.select(*keep, epoch_seconds(F.col("timestamp").cast("timestamp")).alias("timestamp"),
                     F.col("value").cast("string").alias("value"))


def stamp_arrival(df: DataFrame, ts_col: str, out_col: str = "timestamp") -> DataFrame:
    """Add the arrival second of ``ts_col``."""
    return df.withColumn(out_col, arrival_second(F.col(ts_col)))


def distinct_records(records: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per record id.

    Rows sharing a record id are copies of one landing, so any one of them stands
    for the record.  Planned as a hash aggregate with a map-side partial step, so a
    record copied many times is collapsed before the shuffle.
    """
    return records.dropDuplicates([key])
