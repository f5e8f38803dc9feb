"""Streams through odd inputs: repeats, old files, folders of part files, many micro-batches, quiet feeds."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from rivulet.operators.generator import generated_rows
from rivulet.operators.quality import _deep_json_kind, _json_kind
from rivulet.plans.generator import generator_restart_run, generator_runs
from rivulet.streaming.generator import generator_specs, generator_stream
from rivulet.streaming.offsets import read_offset_log, start_offset_stream


def test_streamed_offsets_go_on_after_a_batch_of_repeats(spark, scratch):
    rows = [(i, "f", dt.datetime(2024, 3, 1), "x") for i in range(3)]
    schema = "record_id long, feed string, received_at timestamp, rsvp string"
    for batch in (rows[:2], rows[:2], rows):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(str(scratch / "in"))
        stream = spark.readStream.schema(schema).parquet(str(scratch / "in"))
        start_offset_stream(stream, str(scratch / "log"), str(scratch / "checkpoint")).awaitTermination()
    assert sorted((r.seq, r.record_id) for r in read_offset_log(spark, str(scratch / "log")).collect()) == [(0, 0), (1, 1), (2, 2)]


def test_more_generator_feeds_than_one_source_serves(spark, sf001, monkeypatch):
    whole = sorted(tuple(r) for r in generator_runs(spark, sf001).collect())
    monkeypatch.setattr("rivulet.streaming.generator.MAX_GENERATOR_FEEDS", 1)
    assert len({r[0] for r in whole}) > 1
    assert sorted(tuple(r) for r in generator_runs(spark, sf001).collect()) == whole
    assert sorted(tuple(r) for r in generator_restart_run(spark, sf001).collect()) == whole


def test_generator_stream_starts_at_the_exact_instant(spark, scratch):
    feeds = spark.sql("""SELECT * FROM VALUES
        ('a', 'generated', '3', 7L, 2, 5L, TIMESTAMP '2024-03-01 10:00:00.250'),
        ('b', 'generated', '3', 7L, 2, 5L, CAST(NULL AS TIMESTAMP))
        AS t(feed, kind, len_option, value_seed, rows_per_second, num_rows, start_at)""")
    stream = generator_stream(spark, generator_specs(feeds))
    stream.writeStream.format("parquet").option("path", str(scratch / "out")).option(
        "checkpointLocation", str(scratch / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    columns = ["feed", "row_id", F.unix_micros("timestamp"), "value"]
    got = {tuple(r) for r in spark.read.parquet(str(scratch / "out")).select(*columns).collect()}
    assert len(got) == 10 and got == {tuple(r) for r in generated_rows(feeds).select(*columns).collect()}


def test_long_numbers_and_deep_nesting_are_json():
    assert _json_kind('{"a": %s}' % ("9" * 5000)) == "object"
    assert _json_kind("[" * 20_000 + "]" * 20_000) == "other"
    assert _json_kind('{"a":' * 20_000 + "1" + "}" * 20_000) == "object"
    assert _json_kind("[" * 20_000 + "]" * 19_999) == "invalid"


@pytest.mark.parametrize("text", ['{}', '[]', '[1,]', '{"a":1,}', '{"a" 1}', '[1 2]', '1', '"x"', '', ' ', '{"a":[1,{"b":null}]} ',
                                  '[}', ']', ',', '{"a":1}}', '{1:2}', '[,1]', '01', '"\\x"', '{"a":}', '[1],', 'true false', '-'])
def test_both_json_checks_agree(text):
    try:
        want = "object" if isinstance(json.loads(text), dict) else "other"
    except ValueError:
        want = "invalid"
    assert _deep_json_kind(text) == _json_kind(text) == want
