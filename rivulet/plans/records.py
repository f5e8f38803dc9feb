"""Reports over received feed records: duplicates, payloads, quality and arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import arrivals, quality
from rivulet.operators.records import distinct_records
from rivulet.session import run_dir
from rivulet.sources.tables import read_table


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_records")


RECORD_COLUMNS = ["record_id", "feed", "received_at", "rsvp", "source", "line_no"]


def dedupe_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep one row per record id, written as a table; returns the table read back."""
    path = f"{run_dir(spark, 'records')}/distinct_records"
    distinct_records(_records(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path).select(*RECORD_COLUMNS)


DEDUPE_RECORDS_SQL = "SELECT DISTINCT record_id, feed, received_at, rsvp, source, line_no FROM feed_records"


def line_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each exact payload line arrived in each feed."""
    return quality.payload_counts(_records(spark, base_dir))


LINE_DELIVERIES_SQL = """
SELECT feed, rsvp, count(*) AS deliveries FROM (SELECT DISTINCT record_id, feed, rsvp FROM feed_records)
GROUP BY feed, rsvp
"""


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines a feed delivered more than once under different record ids."""
    return quality.redelivered_lines(_records(spark, base_dir))


REPEATED_LINES_SQL = """
SELECT feed, rsvp, count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT DISTINCT record_id, feed, rsvp, received_at FROM feed_records)
WHERE rsvp IS NOT NULL GROUP BY feed, rsvp HAVING count(*) >= 2
"""


def quarantine_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split records into clean and quarantined tables; returns the quarantined ones with reasons."""
    root = run_dir(spark, "quarantine")
    # Classify once (the JSON check is the costly part), then split the written result.
    quality.classify_lines(_records(spark, base_dir)).write.parquet(f"{root}/classified")
    classified = spark.read.parquet(f"{root}/classified")
    classified.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{root}/clean")
    classified.where(F.col("reason").isNotNull()).write.parquet(f"{root}/quarantined")
    return spark.read.parquet(f"{root}/quarantined").select("record_id", "feed", "reason")


def unregistered_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed names used in the data tables that the feed registry does not know."""
    tables = {name: read_table(spark, base_dir, name).select("feed") for name in quality.FEED_TABLES}
    return quality.unknown_feed_references(spark, tables, read_table(spark, base_dir, "feeds"))


UNREGISTERED_FEEDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, feed, count(*) AS rows FROM {t} "
    f"WHERE NOT EXISTS (SELECT 1 FROM feeds f WHERE f.feed = {t}.feed) GROUP BY feed"
    for t in quality.FEED_TABLES)


def feed_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: records, distinct, null and blank lines, first and last arrival."""
    return quality.activity_summary(_records(spark, base_dir))


FEED_ACTIVITY_SQL = r"""
SELECT feed, count(*) AS records, count(DISTINCT rsvp) AS distinct_lines,
       count(*) FILTER (WHERE rsvp IS NULL) AS null_lines,
       count(*) FILTER (WHERE regexp_full_match(rsvp, '[ \t\r\n]*')) AS blank_lines,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT DISTINCT record_id, feed, rsvp, received_at FROM feed_records) GROUP BY feed
"""


def top_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent payload lines of each feed."""
    return quality.top_payloads(_records(spark, base_dir), k=5)


TOP_LINES_SQL = """
SELECT feed, rank, rsvp, deliveries FROM (
  SELECT feed, rsvp, count(*) AS deliveries,
         row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, rsvp ASC) AS rank
  FROM (SELECT DISTINCT record_id, feed, rsvp FROM feed_records) WHERE rsvp IS NOT NULL
  GROUP BY feed, rsvp)
WHERE rank <= 5
"""


def per_second_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records each feed received in each whole second."""
    return arrivals.arrivals_per_second(_records(spark, base_dir))


PER_SECOND_ARRIVALS_SQL = """
SELECT feed, date_trunc('second', received_at) AS second, count(DISTINCT record_id) AS records
FROM feed_records GROUP BY ALL
"""


def arrival_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time between each record's arrival and the previous one of its feed."""
    return arrivals.interarrival_gaps(_records(spark, base_dir))


ARRIVAL_GAPS_SQL = """
SELECT record_id, feed,
       epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY feed ORDER BY received_at, record_id))
         AS gap_us
FROM (SELECT DISTINCT record_id, feed, received_at FROM feed_records)
"""


def arrival_gap_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of each feed's inter-arrival gaps."""
    return arrivals.gap_quantiles(arrivals.interarrival_gaps(_records(spark, base_dir)))


def distinct_lines_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct payload lines per feed and UTC day."""
    return arrivals.approx_distinct_lines(_records(spark, base_dir))


def daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed's daily records and payload bytes."""
    return arrivals.daily_volume(_records(spark, base_dir))


DAILY_VOLUME_SQL = """
SELECT feed, CAST(received_at AS DATE) AS day, count(*) AS records,
       coalesce(sum(coalesce(strlen(rsvp), 0)), 0) AS payload_bytes, max(strlen(rsvp)) AS max_line_bytes
FROM (SELECT DISTINCT record_id, feed, received_at, rsvp FROM feed_records) GROUP BY ALL
"""


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records stamped more than ten minutes before an earlier-landed record of their feed."""
    return arrivals.late_landings(_records(spark, base_dir))


LATE_RECORDS_SQL = """
SELECT record_id, feed, received_at, epoch_us(m) - epoch_us(received_at) AS lateness_us FROM (
  SELECT *, max(received_at) OVER (PARTITION BY feed ORDER BY record_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM (SELECT DISTINCT record_id, feed, received_at FROM feed_records))
WHERE epoch_us(m) - epoch_us(received_at) > 600000000
"""


def key_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level JSON keys of each feed's clean records, counted per UTC day."""
    return quality.payload_keys(_records(spark, base_dir))
