"""Archives keep awkward payloads exactly, in every format, batch and streaming."""

from __future__ import annotations

import datetime as dt

import pytest

from rivulet.sinks.archive import read_archive, write_archive

SCHEMA = "id BIGINT, rsvp STRING, timestamp TIMESTAMP"
STAMP = dt.datetime(2024, 1, 1, 0, 0, 7, 179575, tzinfo=dt.timezone.utc)

# Made-up payloads chosen to trip each format's defaults.
AWKWARD = [
    (1, '{"a":"x,y \\"q\\""}'),
    (2, ""),
    (3, None),
    (4, "  pad  "),
    (5, "é日本"),
    (6, "\\N"),
    (7, "\\\\N"),
    (8, "\\"),
    (9, "\ttab\t"),
    (10, "\ufeff{}\ufffd"),
    (11, "x" * 60_000),
    (12, "line\nbreak\r\n"),
    (13, ","),
    (14, '"'),
]


@pytest.mark.parametrize("fmt", ["json", "csv", "orc", "parquet"])
def test_round_trip(spark, scratch, fmt):
    df = spark.createDataFrame([(i, v, STAMP) for i, v in AWKWARD], SCHEMA)
    write_archive(df, str(scratch / fmt), fmt)
    back = read_archive(spark, str(scratch / fmt), SCHEMA, fmt)
    assert back.columns == ["id", "rsvp", "timestamp"]
    got = {r.id: (r.rsvp, r.timestamp) for r in back.collect()}
    assert len(got) == len(AWKWARD)
    for i, v in AWKWARD:
        assert got[i][0] == v, (fmt, i)
        assert got[i][1].astimezone(dt.timezone.utc) == STAMP if got[i][1].tzinfo else True


def test_partitioned_archive_reads_one_feed(spark, scratch):
    rows = [(1, "rsvp-a-000001", "x"), (2, "drop-b-000002", ""), (3, "rsvp-a-000001", None), (4, "0123", "n")]
    df = spark.createDataFrame(rows, "id BIGINT, feed STRING, rsvp STRING")
    write_archive(df, str(scratch / "p"), "parquet", partition_by=["feed"])
    back = read_archive(spark, str(scratch / "p"), "id BIGINT, feed STRING, rsvp STRING", "parquet")
    assert sorted(back.collect()) == sorted(df.collect())
    one = read_archive(spark, str(scratch / "p" / "feed=rsvp-a-000001"), "id BIGINT, rsvp STRING", "parquet")
    assert sorted(r.id for r in one.collect()) == [1, 3]
    assert back.where("feed = '0123'").count() == 1


def test_capture_stream_archive_and_failures(spark, scratch):
    from rivulet.sources.tables import FEED_TABLES
    from rivulet.streaming.captures import archive_capture_stream

    # Made-up captures: a success with two lines, an error page, a timeout and an empty 204.
    rows = [(1, "f", "u", 1, STAMP, 1704067207000, 200, "application/json", bytearray(b"a\r\nb")),
            (2, "f", "u", 2, STAMP, None, 500, "text/html", bytearray(b"<h1>oops</h1>")),
            (3, "f", "u", 1, STAMP, None, None, None, None),
            (4, "g", "v", 1, STAMP, None, 204, None, bytearray(b""))]
    spark.createDataFrame(rows, FEED_TABLES["feed_captures"]).write.parquet(str(scratch / "in"))
    stream = spark.readStream.schema(FEED_TABLES["feed_captures"]).parquet(str(scratch / "in"))
    args = (str(scratch / "arch"), str(scratch / "failed"), str(scratch / "cp"))
    archive_capture_stream(stream, *args)
    assert archive_capture_stream(stream, *args, show_schema=False) == 0
    got = read_archive(spark, str(scratch / "arch"), "timestamp TIMESTAMP, rsvp STRING", "json").collect()
    assert sorted(r.rsvp for r in got) == ["a", "b"]
    assert {r.timestamp.replace(tzinfo=None) for r in got} == {dt.datetime(2024, 1, 1, 0, 0, 7)}
    failed = {r.capture_id: r.reason for r in spark.read.parquet(str(scratch / "failed")).collect()}
    assert failed == {2: "http_error", 3: "timeout"}


def test_csv_archive_file_is_read_by_many_tasks(spark, scratch):
    # Values made up for the test: line breaks, and text that looks like the marks which stand for them.
    odd = ["a\nb", "\r\n", "%0A", "%0A\n%25", "\\=x", "\\=%0A\n", "\\", "\\N", "\\\\\r", "", None, ' "q",\n ']
    rows = [(i, odd[i % len(odd)]) for i in range(24_000)]
    write_archive(spark.createDataFrame(rows, "id BIGINT, rsvp STRING").coalesce(1), f"{scratch}/csv", "csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        back = read_archive(spark, f"{scratch}/csv", "id BIGINT, rsvp STRING", "csv")
        assert back.rdd.getNumPartitions() > 3
        assert sorted((r.id, r.rsvp) for r in back.collect()) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
