"""The random_alpha and http_lines data sources and the landing-folder reader."""

from __future__ import annotations

import http.client
import io
import json
import os
import time

import pytest
from pyspark.errors import AnalysisException
from rivulet.sources import register_sources


@pytest.fixture(scope="module", autouse=True)
def _registered(spark):
    register_sources(spark)


def test_generator_schema_and_option_errors(spark):
    df = spark.read.format("random_alpha").option("LEN", 5).option("numRows", 3).load()
    assert df.schema.simpleString() == "struct<timestamp:timestamp,value:string>"
    for bad in (None, "abc", "-1", " 7"):
        reader = spark.read.format("random_alpha").option("numRows", 3)
        if bad is not None:
            reader = reader.option("len", bad)
        with pytest.raises(AnalysisException):
            reader.load()
    with pytest.raises(Exception):
        spark.read.format("random_alpha").schema("value STRING").option("len", 5).option("numRows", 3).load().collect()
    same = spark.read.format("random_alpha").schema("timestamp TIMESTAMP, value STRING").option("len", 2) \
                .option("numRows", 3).load()
    assert same.count() == 3
    assert {r.value for r in spark.read.format("random_alpha").option("len", 0).option("numRows", 4).load()
            .collect()} == {""}


def test_generator_stream_restart_keeps_every_row_once(spark, scratch):
    opts = {"len": "4", "seed": "7", "numRows": "600", "rowsPerSecond": "100", "rowId": "true",
            "paceFrom": str(int(time.time() * 1000)), "speedup": "3", "numPartitions": "2"}

    def start(trigger):
        df = spark.readStream.format("random_alpha").options(**opts).load()
        return (df.writeStream.format("parquet").option("path", str(scratch / "out"))
                .option("checkpointLocation", str(scratch / "cp")).trigger(**trigger).start())

    q = start({"processingTime": "100 milliseconds"})
    while not [p for p in q.recentProgress if p.numInputRows > 0]:
        q.awaitTermination(0.1)
    q.stop()
    # Resume with a processing-time trigger until every row is in (an available-now run
    # after a stop that left a planned batch uncommitted ends after re-running that batch).
    q = start({"processingTime": "100 milliseconds"})
    deadline = time.time() + 120
    while time.time() < deadline and spark.read.parquet(str(scratch / "out")).count() < 600:
        q.awaitTermination(0.5)
    q.stop()
    got = spark.read.parquet(str(scratch / "out"))
    assert got.count() == 600 and got.select("row_id").distinct().count() == 600


def test_http_lines_over_files(spark, scratch):
    # Made-up feed bodies with a BOM, mixed line ends and broken UTF-8.
    (scratch / "a.txt").write_bytes(b"\xef\xbb\xbfa\nb\r\nc\rd\n\ne\n")
    (scratch / "b.txt").write_bytes(b"x\xff\xfey\nlast")
    urls = f"file://{scratch}/a.txt,\nfile://{scratch}/b.txt"
    df = spark.read.format("http_lines").option("urls", urls).load()
    assert sorted(r.rsvp for r in df.collect()) == sorted(["a", "b", "c", "d", "", "e", "x\ufffd\ufffdy", "last"])
    stream = spark.readStream.format("http_lines").option("urls", urls).load()
    q = stream.writeStream.format("memory").queryName("http_lines_test").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("http_lines_test").count() == 8
    with pytest.raises(Exception):
        spark.read.format("http_lines").schema("rsvp STRING").option("urls", urls).load().collect()
    with pytest.raises(AnalysisException):
        spark.read.format("http_lines").load()


class _Sock:
    """An in-memory socket holding a made-up HTTP reply, so no server is needed."""

    def __init__(self, data: bytes) -> None:
        self._data = data

    def makefile(self, *_args, **_kwargs):
        return io.BufferedReader(io.BytesIO(self._data))


def _reply(raw: bytes) -> http.client.HTTPResponse:
    response = http.client.HTTPResponse(_Sock(raw))
    response.begin()
    return response


def test_http_feed_job_archives_lines(spark, scratch):
    from rivulet.sinks.archive import read_archive
    from rivulet.streaming.jobs import archive_http_feed

    (scratch / "feed.txt").write_bytes(b'{"a":1}\n\n{"a":\n')
    query = archive_http_feed(spark, [f"file://{scratch}/feed.txt"], str(scratch / "arch"), str(scratch / "cp"))
    query.awaitTermination()
    got = read_archive(spark, str(scratch / "arch"), "timestamp TIMESTAMP, rsvp STRING", "json")
    assert sorted(r.rsvp for r in got.collect()) == ["", '{"a":', '{"a":1}']


def test_preview_random_prints_batches(spark):
    from rivulet.streaming.jobs import preview_random

    query = preview_random(spark, length=5, rows_per_second=200)
    try:
        while not [p for p in query.recentProgress if p.numInputRows > 0]:
            query.awaitTermination(0.5)
    finally:
        query.stop()


def test_recorded_replies_with_details(spark, scratch):
    # Made-up recorded replies: a chunked success, an error page and an empty recording (no reply).
    (scratch / "ok.http").write_bytes(b"HTTP/1.1 200 OK\r\nDate: Mon, 01 Jan 2024 00:00:07 GMT\r\n"
                                      b"Transfer-Encoding: chunked\r\n\r\n3\r\na\n\xc3\r\n5\r\n\xa9\r\n\nb\r\n0\r\n\r\n")
    (scratch / "err.http").write_bytes(b"HTTP/1.1 503 Busy\r\nContent-Length: 12\r\n\r\n<h1>busy</h1>"[:-1])
    (scratch / "none.http").write_bytes(b"")
    urls = ",".join(f"file://{scratch}/{n}.http" for n in ("ok", "err", "none"))
    rows = (spark.read.format("http_lines").option("urls", urls).option("recorded", "true")
            .option("details", "true").load().collect())
    ok = sorted((r.line_no, r.rsvp, r.timestamp.replace(tzinfo=None).isoformat()) for r in rows if r.error is None)
    assert ok == [(1, "a", "2024-01-01T00:00:07"), (2, "é", "2024-01-01T00:00:07"),
                  (3, "", "2024-01-01T00:00:07"), (4, "b", "2024-01-01T00:00:07")]
    failed = {r.url.rsplit("/", 1)[1]: (r.status, r.error, r.rsvp) for r in rows if r.error is not None}
    assert failed == {"err.http": (503, "http_error", None), "none.http": (None, "no_reply", None)}
    with pytest.raises(Exception):
        spark.read.format("http_lines").option("urls", urls).option("recorded", "true").load().collect()
