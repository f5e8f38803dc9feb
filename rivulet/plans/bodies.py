"""Raw bodies (HTTP captures, landed files, documents) framed into lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.captures import capture_failures, capture_lines, decoded_bodies, feed_outages, frame_bodies, retry_outcomes
from rivulet.operators.landings import landed_lines, repeated_landings
from rivulet.functions.text import frame_lines
from rivulet.sources.tables import read_table


def capture_body_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every capture body framed into lines, whatever the reply status."""
    captures = read_table(spark, base_dir, "feed_captures").select("capture_id", "body")
    return frame_bodies(captures, ["capture_id"]).select("capture_id", "line_no", "line")


def capture_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every capture body decoded as UTF-8, with the number of replaced byte runs."""
    return decoded_bodies(read_table(spark, base_dir, "feed_captures"))


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents' texts framed into lines with the feed line rules."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    framed = docs.select("doc_id", F.posexplode(frame_lines(F.col("text"))).alias("_p", "line"))
    return framed.select("doc_id", (F.col("_p") + 1).cast("bigint").alias("line_no"), "line")


DOCUMENT_LINES_SQL = r"""
WITH parts AS (
  SELECT doc_id, regexp_split_to_array(text, '\r\n|\r|\n') AS arr FROM documents
  WHERE text IS NOT NULL AND text <> ''
), sized AS (
  SELECT doc_id, arr, len(arr) - CASE WHEN arr[len(arr)] = '' THEN 1 ELSE 0 END AS n FROM parts
), numbered AS (
  SELECT doc_id, arr, unnest(range(1, n + 1)) AS line_no FROM sized
)
SELECT doc_id, line_no, arr[line_no] AS line FROM numbered
"""


def http_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The HTTP captures read as a line source: one stamped row per line of each 2xx reply."""
    return capture_lines(read_table(spark, base_dir, "feed_captures"))


def http_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captures that gave no lines: timed out or not 2xx."""
    return capture_failures(read_table(spark, base_dir, "feed_captures"))


HTTP_FAILURES_SQL = """
SELECT capture_id, feed, url, attempt, status,
       CASE WHEN status IS NULL THEN 'timeout' ELSE 'http_error' END AS reason
FROM feed_captures WHERE status IS NULL OR status NOT BETWEEN 200 AND 299
"""


def landed_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files read as a replayable line source, each path from its first landing."""
    return landed_lines(read_table(spark, base_dir, "landed_files"))


def landed_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths that landed more than once."""
    return repeated_landings(read_table(spark, base_dir, "landed_files"))


LANDED_REPEATS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS r,
         count(*) OVER (PARTITION BY path) AS landings,
         count(DISTINCT body) OVER (PARTITION BY path) AS distinct_bodies
  FROM landed_files
)
SELECT path, feed, landings, distinct_bodies, file_id AS first_file_id FROM ranked
WHERE r = 1 AND landings >= 2
"""


def fetch_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per HTTP feed: fetches that were retried, saved by a retry, or given up."""
    return retry_outcomes(read_table(spark, base_dir, "fetch_attempts"))


FETCH_RETRIES_SQL = """
SELECT feed, count(*) AS fetches, count(*) FILTER (retried) AS retried, count(*) FILTER (recovered) AS recovered,
       count(*) FILTER (NOT fetched) AS given_up
FROM (SELECT feed, fetch_id, bool_or(attempt > 1) AS retried,
             bool_or(attempt > 1 AND coalesce(status, 0) BETWEEN 200 AND 299) AS recovered,
             bool_or(coalesce(status, 0) BETWEEN 200 AND 299) AS fetched
      FROM fetch_attempts GROUP BY feed, fetch_id)
GROUP BY feed
"""


def outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spells in which every fetch of a feed failed, with the success that ended them."""
    return feed_outages(read_table(spark, base_dir, "fetch_attempts"))


OUTAGES_SQL = """
WITH a AS (SELECT *, coalesce(status BETWEEN 200 AND 299, false) AS ok FROM fetch_attempts),
     n AS (SELECT *, count(*) FILTER (WHERE ok) OVER (PARTITION BY feed ORDER BY requested_at, attempt_id
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - ok::int AS spell FROM a)
SELECT arg_min(attempt_id, (requested_at, attempt_id)) FILTER (WHERE NOT ok) AS first_attempt_id, feed,
       min(requested_at) FILTER (WHERE NOT ok) AS started_at, max(requested_at) FILTER (WHERE ok) AS ended_at,
       count(*) FILTER (WHERE NOT ok) AS failed_attempts
FROM n GROUP BY feed, spell HAVING count(*) FILTER (WHERE NOT ok) > 0
"""
