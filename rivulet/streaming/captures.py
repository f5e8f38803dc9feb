"""Recorded HTTP captures to a JSON archive of stamped lines, with failed fetches reported."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivulet.operators.captures import capture_failures, capture_lines
from rivulet.operators.records import as_feed_records
from rivulet.streaming.archive import start_archive


def archive_capture_stream(captures: DataFrame, archive: str, failures: str, checkpoint: str,
                           show_schema: bool = True) -> int:
    """Archive the lines of a stream of captures and report the failed ones.

    Lines of 2xx replies go to a JSON archive as ``(timestamp, rsvp)``; timed-out
    and non-2xx captures go to a Parquet table with their status and reason.  The
    two sinks keep separate checkpoints under ``checkpoint``, so a rerun resumes
    both.  Returns the number of captures this run read.
    """
    lines = as_feed_records(capture_lines(captures))
    if show_schema:
        lines.printSchema()
    archived = start_archive(lines, archive, f"{checkpoint}/lines", "json")
    failed = start_archive(capture_failures(captures), failures, f"{checkpoint}/failures", "parquet")
    archived.awaitTermination()
    failed.awaitTermination()
    for q in (archived, failed):
        if q.exception() is not None:
            raise q.exception()
    return sum(int(p.numInputRows) for p in archived.recentProgress)
