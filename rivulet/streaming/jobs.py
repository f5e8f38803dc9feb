"""End-to-end jobs: preview a generated stream; archive HTTP feeds."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.records import as_feed_records
from rivulet.sinks.console import preview
from rivulet.sources import register_sources
from rivulet.streaming.archive import start_archive


def preview_random(spark: SparkSession, length: int = 5, rows_per_second: int = 500, seed: int = 0,
                   num_rows: int = 20, truncate: bool = True) -> StreamingQuery:
    """Generate random records of ``length`` characters, print the schema and show each micro-batch.

    Runs until the caller stops the returned query.
    """
    register_sources(spark)
    stream = (spark.readStream.format("random_alpha").option("len", length)
              .option("rowsPerSecond", rows_per_second).option("seed", seed).load())
    stream.printSchema()
    return preview(stream, num_rows=num_rows, truncate=truncate)


def archive_http_feed(spark: SparkSession, urls: list[str], path: str, checkpoint: str, fmt: str = "json",
                      follow: bool = False, trigger: dict | None = None, **options: str) -> StreamingQuery:
    """Read HTTP feeds line by line, print the schema and keep ``(timestamp, rsvp)`` in a checkpointed archive.

    Without ``follow`` every URL is read to its end once and the query stops; with
    it the feeds are re-read every micro-batch until the caller stops the query.
    Extra ``options`` go to the ``http_lines`` source (``timeoutSeconds``, ``retries``, ...).
    """
    register_sources(spark)
    reader = spark.readStream.format("http_lines").option("urls", ",".join(urls))
    if follow:
        reader = reader.option("follow", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    records = as_feed_records(reader.load())
    records.printSchema()
    default = {"processingTime": "1 second"} if follow else {"availableNow": True}
    return start_archive(records, path, checkpoint, fmt, trigger=trigger or default)
