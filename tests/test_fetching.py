"""URLs from tables: each fetched once, lines and failures kept apart, received lines kept."""

from __future__ import annotations

import io
import urllib.parse
from pathlib import Path

import pytest

from rivulet.sinks.archive import read_archive
from rivulet.sources import register_sources
from rivulet.streaming import fetching

REPLY = "HTTP/1.1 {} Recorded\r\nDate: Fri, 01 Mar 2024 10:00:05 GMT\r\nContent-Length: {}\r\n\r\n{}"


def serve(folder: Path) -> dict[str, tuple[int, str]]:
    """Recorded replies, made up for the test, under names that mean something in URLs: url to (status, body)."""
    folder.mkdir()
    found = {}
    for name, status, body in [("a,b", 200, "one\ntwo\n"), ("50% #1", 204, "kept\n"), ("x?y=é", 404, "no page\n"), ("plain", 206, "")]:
        (folder / name).write_text(REPLY.format(status, len(body.encode()), body), newline="")
        found[f"file://{urllib.parse.quote(str(folder / name))}"] = status, body
    return found


@pytest.fixture
def served(scratch):
    return serve(scratch / "served")


def test_a_table_of_urls_is_read_by_the_tasks(spark, scratch, served):
    register_sources(spark)
    table = str(scratch / "urls")
    spark.createDataFrame([(u,) for u in served] + [(None,)], "url STRING").repartition(3).write.parquet(table)
    for path in (table, f"file://{table}"):
        rows = spark.read.format("http_lines").option("urlTable", path).option("recorded", "true").option("details", "true").load().collect()
        assert sorted(r.rsvp for r in rows if r.error is None) == ["kept", "one", "two"]
        assert [(r.status, r.error) for r in rows if r.error] == [(404, "http_error")]
    with pytest.raises(Exception, match="urlTable"):
        spark.read.format("http_lines").option("urlTable", table).option("urls", "u").load()


def test_each_url_is_fetched_once_for_both_outputs(spark, scratch, served):
    table, paths = str(scratch / "urls"), [str(scratch / p) for p in ("archive", "failures", "checkpoint")]
    spark.createDataFrame([(u,) for u in served], "url STRING").write.parquet(table)
    stream = spark.readStream.schema("url STRING").parquet(table)
    fetches = spark.sparkContext.accumulator(0)
    original = fetching.fetch_lines

    def counted(*args, **kwargs):
        fetches.add(1)
        return original(*args, **kwargs)

    fetching.fetch_lines = counted
    try:
        fetching.start_http_ingest(stream, *paths, recorded=True).awaitTermination()
        assert fetches.value == len(served)
        # The same batch once more, as after a stop before its commit: the stream's record of it is left out.
        again = [paths[0], paths[1], str(scratch / "again")]
        (Path(again[2])).mkdir()
        (Path(paths[2]) / "fetched").rename(Path(again[2]) / "fetched")
        fetching.start_http_ingest(stream, *again, recorded=True).awaitTermination()
        assert fetches.value == len(served)
    finally:
        fetching.fetch_lines = original
    lines = read_archive(spark, paths[0], "timestamp TIMESTAMP, rsvp STRING", "json").collect()
    assert sorted(r.rsvp for r in lines) == ["kept", "one", "two"] and {r.timestamp.second for r in lines} == {5}
    assert [(r.status, r.error) for r in spark.read.parquet(paths[1]).collect()] == [(404, "http_error")]


class Dropped(io.BytesIO):
    """A made-up reply that sends two lines and a half, then loses its connection."""

    status = 200

    def read1(self, _size):
        data = super().read1(8)
        if not data:
            raise ConnectionResetError
        return data
