"""Jobs over the offset log: numbering, range reads, commits, trimming and health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import offsets as off
from rivulet.operators.captures import capture_failures, capture_lines
from rivulet.operators.landings import landed_lines
from rivulet.operators.log_store import publish_log, read_log, write_log
from rivulet.functions.time import wall_clock_as_utc
from rivulet.session import run_dir
from rivulet.sources.tables import read_table


def number_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number the shared events per event type, gap-free from 0 in (ts, event_id) order."""
    events = read_table(spark, base_dir, "events").select(
        F.col("event_type").alias("feed"), "event_id", wall_clock_as_utc(F.col("ts")).alias("ts"))
    # An event with no time sorts after every timed one.
    numbered = off.assign_offsets(events, [F.col("ts").asc_nulls_last(), F.col("event_id").asc_nulls_last()])
    return numbered.select("feed", "seq", "event_id", "ts")


NUMBER_EVENTS_SQL = """
SELECT event_type AS feed, row_number() OVER (PARTITION BY event_type ORDER BY ts, event_id) - 1 AS seq,
       event_id, ts
FROM events
"""


def number_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Give every feed record a gap-free offset within its feed, in arrival order."""
    # Rows sharing a record id are identical copies, so equal keys mean one record.
    records = read_table(spark, base_dir, "feed_records").select("record_id", "feed", "received_at", "rsvp")
    numbered = off.assign_offsets(records, ["received_at", "record_id"], distinct=True)
    return numbered.select("feed", "seq", "record_id", F.col("received_at").alias("timestamp"), "rsvp")


NUMBER_RECORDS_SQL = """
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY received_at, record_id) - 1 AS seq,
       record_id, received_at AS "timestamp", rsvp
FROM (SELECT DISTINCT record_id, feed, received_at, rsvp FROM feed_records)
"""


def append_records_to_log(spark: SparkSession, base_dir: str, batch: int = 1) -> DataFrame:
    """Append the feed records to the existing log, continuing each feed after its highest offset.

    The new rows go to their own batch partition of a working log, overwriting
    only that partition, so a retried batch replaces its rows instead of adding
    them again.  Returns the rows the batch wrote.
    """
    log = read_table(spark, base_dir, "offset_log")
    records = read_table(spark, base_dir, "feed_records").select("record_id", "feed", "received_at", "rsvp")
    numbered = off.assign_offsets(records, ["received_at", "record_id"], base=off.log_bases(log), distinct=True)
    rows = numbered.select("feed", "seq", "record_id", F.col("received_at").alias("timestamp"),
                           F.col("rsvp").alias("value"), F.lit(batch).alias("batch"))
    path = run_dir(spark, "offset-log")
    write_log(rows, path, mode="overwrite", extra_partitions=("batch",))
    written = spark.read.schema("feed STRING, seq BIGINT, record_id BIGINT, timestamp TIMESTAMP, value STRING, "
                                "batch INT").parquet(path)
    return written.where(F.col("batch") == batch).select("feed", "seq", "record_id")


APPEND_RECORDS_TO_LOG_SQL = """
WITH base AS (SELECT feed, max(seq) AS b FROM offset_log GROUP BY feed)
SELECT r.feed, coalesce(base.b, -1) + row_number() OVER (PARTITION BY r.feed ORDER BY received_at, record_id) AS seq,
       record_id
FROM (SELECT DISTINCT record_id, feed, received_at FROM feed_records) r LEFT JOIN base ON base.feed = r.feed
"""


def feed_latest_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed's latest offset, surviving a full trim."""
    return off.latest_offsets(read_table(spark, base_dir, "offset_log"), read_table(spark, base_dir, "feed_commits"))


FEED_LATEST_OFFSETS_SQL = """
SELECT coalesce(l.feed, c.feed) AS feed, coalesce(l.mx, CASE WHEN c.cm >= 0 THEN c.cm END) AS latest_offset
FROM (SELECT feed, max(seq) AS mx FROM offset_log GROUP BY feed) l
FULL OUTER JOIN (SELECT feed, max(committed) AS cm FROM feed_commits GROUP BY feed) c ON l.feed = c.feed
"""


def read_offsets_49_to_149(spark: SparkSession, base_dir: str) -> DataFrame:
    """The offset range (49, 149] of every feed."""
    return off.read_range(read_table(spark, base_dir, "offset_log"), 49, 149)


READ_OFFSETS_49_TO_149_SQL = """
SELECT DISTINCT feed, seq, "timestamp", value FROM offset_log WHERE seq > 49 AND seq <= 149
"""


def served_range_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every requested per-feed range read, answered from the log."""
    return off.serve_range_requests(read_table(spark, base_dir, "offset_log"),
                                    read_table(spark, base_dir, "range_requests"))


SERVED_RANGE_REQUESTS_SQL = """
SELECT r.request_id, l.feed, l.seq, l."timestamp", l.value
FROM range_requests r
JOIN (SELECT DISTINCT feed, seq, "timestamp", value FROM offset_log) l
  ON l.feed = r.feed AND l.seq > coalesce(r.start_offset, -1) AND l.seq <= r.end_offset
"""


def range_request_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each range read classified as ok, empty, clipped or for an unknown feed, with its row count."""
    return off.classify_range_requests(read_table(spark, base_dir, "offset_log"),
                                       read_table(spark, base_dir, "range_requests"))


RANGE_REQUEST_STATUS_SQL = """
WITH b AS (SELECT feed, min(seq) AS mn, max(seq) AS mx FROM offset_log GROUP BY feed),
     d AS (SELECT DISTINCT feed, seq FROM offset_log)
SELECT r.request_id, r.feed,
       CASE WHEN b.feed IS NULL THEN 'unknown_feed'
            WHEN r.end_offset <= coalesce(r.start_offset, -1) THEN 'empty'
            WHEN coalesce(r.start_offset, -1) + 1 < b.mn OR r.end_offset > b.mx THEN 'clipped'
            ELSE 'ok' END AS status,
       (SELECT count(*) FROM d WHERE d.feed = r.feed AND d.seq > coalesce(r.start_offset, -1)
                                 AND d.seq <= r.end_offset) AS rows
FROM range_requests r LEFT JOIN b ON b.feed = r.feed
"""


def trim_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trim a working copy of the log by the commits and publish the result as the log's new version.

    Out-of-order commits are written to a side table next to the log and never
    move a feed's committed offset.  Returns the log as it is after the trim.
    """
    root = run_dir(spark, "trim")
    log_path, rejected_path = f"{root}/log", f"{root}/rejected_commits"
    publish_log(read_table(spark, base_dir, "offset_log"), log_path)
    commits = read_table(spark, base_dir, "feed_commits")
    off.commit_order_violations(commits).write.parquet(rejected_path)
    publish_log(off.trim_committed(read_log(spark, log_path), commits), log_path)
    return read_log(spark, log_path).select(*off.LOG_COLUMNS)


TRIM_LOG_SQL = """
SELECT DISTINCT l.feed, l.seq, l."timestamp", l.value FROM offset_log l
LEFT JOIN (SELECT feed, max(committed) AS c FROM feed_commits GROUP BY feed) c ON c.feed = l.feed
WHERE l.seq > coalesce(c.c, -1)
"""


def out_of_order_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits that would move a feed's committed offset backwards."""
    return off.commit_order_violations(read_table(spark, base_dir, "feed_commits"))


OUT_OF_ORDER_COMMITS_SQL = """
SELECT commit_id, feed, batch_id, committed, previous_max FROM (
  SELECT *, max(committed) OVER (PARTITION BY feed ORDER BY batch_id
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
  FROM feed_commits)
WHERE committed < previous_max
"""


def merge_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collapse rows that retried writes repeated, writing the merged log in place of a working copy."""
    log_path = f"{run_dir(spark, 'merge')}/log"
    publish_log(read_table(spark, base_dir, "offset_log"), log_path)
    publish_log(off.distinct_log(read_log(spark, log_path)), log_path)
    return read_log(spark, log_path).select(*off.LOG_COLUMNS)


MERGE_LOG_SQL = 'SELECT DISTINCT feed, seq, "timestamp", value FROM offset_log'


def log_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: offset span, missing offsets and repeated rows."""
    return off.log_integrity(read_table(spark, base_dir, "offset_log"))


LOG_HEALTH_SQL = """
SELECT feed, min(seq) AS min_seq, max(seq) AS max_seq, count(DISTINCT seq) AS offsets,
       max(seq) - min(seq) + 1 - count(DISTINCT seq) AS missing, count(*) - count(DISTINCT seq) AS repeated_rows
FROM offset_log GROUP BY feed
"""


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each feed's consumer lags behind the log."""
    return off.feed_lag(read_table(spark, base_dir, "offset_log"), read_table(spark, base_dir, "feed_commits"))


CONSUMER_LAG_SQL = """
WITH l AS (SELECT feed, max(seq) AS mx FROM offset_log GROUP BY feed),
     c AS (SELECT feed, max(committed) AS cm FROM feed_commits GROUP BY feed),
     f AS (SELECT feed FROM l UNION SELECT feed FROM c),
     d AS (SELECT DISTINCT feed, seq FROM offset_log),
     j AS (SELECT f.feed, coalesce(l.mx, CASE WHEN c.cm >= 0 THEN c.cm END) AS latest_offset,
                  coalesce(c.cm, -1) AS committed
           FROM f LEFT JOIN l ON l.feed = f.feed LEFT JOIN c ON c.feed = f.feed)
SELECT feed, latest_offset, committed,
       CASE WHEN latest_offset IS NULL THEN NULL ELSE greatest(0, latest_offset - committed) END AS pending_offsets,
       (SELECT count(*) FROM d WHERE d.feed = j.feed AND d.seq > j.committed) AS pending_rows
FROM j
"""


def replay_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each log offset, the accepted commit (batch) that delivered it."""
    return off.consume_by_commits(read_table(spark, base_dir, "offset_log"),
                                  read_table(spark, base_dir, "feed_commits"))


REPLAY_COMMITS_SQL = """
WITH pm AS (
  SELECT feed, batch_id, committed,
         max(committed) OVER (PARTITION BY feed ORDER BY batch_id
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM feed_commits),
acc AS (
  SELECT feed, batch_id, committed,
         coalesce(max(committed) OVER (PARTITION BY feed ORDER BY batch_id
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS prev
  FROM pm WHERE earlier IS NULL OR committed >= earlier)
SELECT d.feed, d.seq, acc.batch_id
FROM (SELECT DISTINCT feed, seq FROM offset_log) d
JOIN acc ON acc.feed = d.feed AND d.seq > acc.prev AND d.seq <= acc.committed
"""


def backlog_plan(spark: SparkSession, base_dir: str, batch_size: int = 1000) -> DataFrame:
    """Micro-batches of at most 1000 offsets that drain each feed's backlog."""
    return off.drain_plan(read_table(spark, base_dir, "offset_log"), read_table(spark, base_dir, "feed_commits"),
                          batch_size)


BACKLOG_PLAN_SQL = """
WITH c AS (SELECT feed, max(committed) AS c FROM feed_commits GROUP BY feed),
     t AS (SELECT l.feed, coalesce(c.c, -1) AS c, l.mx AS L
           FROM (SELECT feed, max(seq) AS mx FROM offset_log GROUP BY feed) l LEFT JOIN c ON c.feed = l.feed
           WHERE l.mx > coalesce(c.c, -1)),
     k AS (SELECT feed, c, L, unnest(range(0, CAST(ceil((L - c) / 1000.0) AS BIGINT))) AS batch_no FROM t),
     b AS (SELECT feed, batch_no, c + 1000 * batch_no AS start_offset, least(L, c + 1000 * (batch_no + 1)) AS end_offset
           FROM k)
SELECT feed, batch_no, start_offset, end_offset,
       (SELECT count(DISTINCT seq) FROM offset_log o
        WHERE o.feed = b.feed AND o.seq > b.start_offset AND o.seq <= b.end_offset) AS rows
FROM b
"""


def landed_into_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frame, stamp and number the landed files' lines straight into a log partitioned by feed.

    The rows are published as a new version of the log, so running the job again
    gives the same log instead of adding rows.
    """
    lines = landed_lines(read_table(spark, base_dir, "landed_files"), keep_landed_at=True)
    numbered = off.assign_offsets(lines, ["landed_at", "file_id", "line_no"])
    log_path = f"{run_dir(spark, 'landed-log')}/log"
    publish_log(numbered.select("feed", "seq", "timestamp", F.col("rsvp").alias("value")), log_path)
    return read_log(spark, log_path).select(*off.LOG_COLUMNS)


def http_into_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frame, stamp and number the successful captures' lines into a log partitioned by feed.

    Failed captures are written to a side table with their status and reason
    instead of being ingested.
    """
    captures = read_table(spark, base_dir, "feed_captures")
    root = run_dir(spark, "http-log")
    capture_failures(captures).write.parquet(f"{root}/failed_captures")
    numbered = off.assign_offsets(capture_lines(captures), ["timestamp", "capture_id", "line_no"])
    publish_log(numbered.select("feed", "seq", "timestamp", F.col("rsvp").alias("value")), f"{root}/log")
    return read_log(spark, f"{root}/log").select(*off.LOG_COLUMNS)


def commit_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long records waited in the log before the commit that delivered them."""
    return off.delivery_latency(read_table(spark, base_dir, "offset_log"), read_table(spark, base_dir, "feed_commits"))


COMMIT_LATENCY_SQL = """
WITH pm AS (
  SELECT feed, batch_id, committed, committed_at,
         max(committed) OVER (PARTITION BY feed ORDER BY batch_id
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM feed_commits),
acc AS (
  SELECT feed, batch_id, committed, committed_at,
         coalesce(max(committed) OVER (PARTITION BY feed ORDER BY batch_id
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS prev
  FROM pm WHERE earlier IS NULL OR committed >= earlier),
d AS (SELECT DISTINCT feed, seq, "timestamp" FROM offset_log)
SELECT acc.feed, acc.batch_id, acc.committed_at, count(*) AS offsets, min(d."timestamp") AS first_timestamp,
       epoch_us(acc.committed_at) - epoch_us(min(d."timestamp")) AS max_wait_us
FROM d JOIN acc ON acc.feed = d.feed AND d.seq > acc.prev AND d.seq <= acc.committed
GROUP BY acc.feed, acc.batch_id, acc.committed_at
"""


def maintain_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the new feed records to a working copy of the log and drop what was consumed, published as one version."""
    log_path = f"{run_dir(spark, 'upkeep')}/log"
    publish_log(read_table(spark, base_dir, "offset_log"), log_path)
    log, commits = read_log(spark, log_path), read_table(spark, base_dir, "feed_commits")
    publish_log(off.upkeep(log, read_table(spark, base_dir, "feed_records"), commits), log_path)
    return read_log(spark, log_path).select(*off.LOG_COLUMNS)


MAINTAIN_LOG_SQL = """
WITH c AS (SELECT feed, max(committed) AS c FROM feed_commits GROUP BY feed),
     l AS (SELECT feed, max(seq) AS top FROM offset_log GROUP BY feed),
     r AS (SELECT DISTINCT ON (record_id) * FROM feed_records)
SELECT DISTINCT o.feed, o.seq, o."timestamp", o.value FROM offset_log o LEFT JOIN c ON c.feed = o.feed
WHERE o.seq > coalesce(c.c, -1)
UNION ALL
SELECT r.feed, greatest(coalesce(l.top, c.c, -1), -1) + row_number() OVER (PARTITION BY r.feed ORDER BY received_at, record_id),
       date_trunc('second', received_at), rsvp
FROM r LEFT JOIN l ON l.feed = r.feed LEFT JOIN c ON c.feed = r.feed
"""
