"""Fetch the URLs of a table: each once, its lines to one place and its failure to another."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.log_store import is_complete, mark_complete
from rivulet.operators.records import as_feed_records
from rivulet.sinks.archive import archive_options
from rivulet.sources.http_lines import FetchError, fetch_lines

LINES_AT_ONCE = 10_000
_FOUND = pa.schema([("line_no", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")), ("rsvp", pa.string()),
                    ("status", pa.int32()), ("error", pa.string())])


def fetched_lines(targets: DataFrame, timeout: float = 30, retries: int = 2, recorded: bool = False) -> DataFrame:
    """Fetch the ``url`` of every row of a table or stream, in the task that holds the row.

    Returns the row's columns with ``line_no, timestamp, rsvp`` for each line of its reply.  A failed fetch gives one row
    instead, with its ``status`` and ``error`` (``http_error`` or ``no_reply``) and a null ``line_no``.  URLs may hold any characters.
    ``recorded`` is for replies that were saved as received (see :mod:`rivulet.sources.http_lines`).
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, url in enumerate(batch.column("url").to_pylist()):
                try:
                    found = [(n, at, line, None, None) for n, (at, line) in enumerate(fetch_lines(url, timeout, retries, recorded=recorded), 1)]
                except FetchError as err:
                    found = [(None, None, None, err.status, err.kind)]
                for k in range(0, len(found), LINES_AT_ONCE):
                    part = found[k:k + LINES_AT_ONCE]
                    row = batch.take(pa.array([i] * len(part)))
                    columns = [pa.array(c, f.type) for c, f in zip(zip(*part), _FOUND)]
                    yield pa.RecordBatch.from_arrays([*row.columns, *columns], [*batch.schema.names, *_FOUND.names])

    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in targets.schema)
    return targets.mapInArrow(fetch, f"{given}, line_no BIGINT, timestamp TIMESTAMP, rsvp STRING, status INT, error STRING")


def start_http_ingest(targets: DataFrame, archive: str, failures: str, checkpoint: str,
                      trigger: dict | None = None, **settings) -> StreamingQuery:
    """Archive the lines behind a stream of URLs as JSON and report the failed fetches as Parquet.

    A micro-batch is fetched once, into a table under ``checkpoint``; its lines and its failures are then written from there,
    each into a ``batch=<number>`` folder of its own.  A batch that is run again reads what was fetched and
    replaces its own folders, so nothing is fetched or written twice.  ``settings`` go to :func:`fetched_lines`.
    """
    fetched = fetched_lines(targets, **settings)
    as_feed_records(fetched).printSchema()

    def keep(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{checkpoint}/fetched/{batch_id}"
        if not is_complete(spark, folder):
            fetched_lines(batch, **settings).write.mode("overwrite").parquet(folder)
            mark_complete(spark, folder)
        rows = spark.read.schema(fetched.schema).parquet(folder)
        as_feed_records(rows.where(F.col("error").isNull())).write.mode("overwrite").options(**archive_options("json")).json(
            f"{archive}/batch={batch_id}")
        rows.where(F.col("error").isNotNull()).drop("line_no", "timestamp", "rsvp").write.mode("overwrite").parquet(
            f"{failures}/batch={batch_id}")

    return (targets.writeStream.foreachBatch(keep).option("checkpointLocation", f"{checkpoint}/stream")
            .trigger(**(trigger or {"availableNow": True})).start())
