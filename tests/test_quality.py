"""Record reports: malformed lines, top payloads, approximate statistics, arrivals."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import functions as F

from rivulet.operators import arrivals, quality

RECORDS = "record_id BIGINT, feed STRING, received_at TIMESTAMP, rsvp STRING, source STRING, line_no BIGINT"


def test_line_reasons(spark):
    # Made-up lines covering each reason.
    lines = {
        1: None, 2: "", 3: " \t\r\n", 4: "{}", 5: '{"a": [1, 2], "\\u00e9": "\ufffd"}', 6: '{"a":', 7: "<html>",
        8: "[1, 2]", 9: '"text"', 10: "42", 11: "null", 12: "\ufeff{}", 13: "{} x", 14: '  {"k": 1}\n',
        15: "NaN", 16: '{"k": NaN}', 17: "{'k': 1}", 18: '{"k": 01}', 19: "true",
    }
    df = spark.createDataFrame([(k, "f", None, v, None, None) for k, v in lines.items()], RECORDS)
    got = {r.record_id: r.reason for r in quality.classify_lines(df).collect()}
    want = {1: "null", 2: "blank", 3: "blank", 4: None, 5: None, 6: "not_json", 7: "not_json", 8: "not_object",
            9: "not_object", 10: "not_object", 11: "not_object", 12: "not_json", 13: "not_json", 14: None,
            15: "not_json", 16: "not_json", 17: "not_json", 18: "not_json", 19: "not_object"}
    assert got == want


def test_top_payloads_exact_with_ties(spark):
    rows = []
    rid = 0
    for line, n in [("b", 3), ("a", 3), ("c", 5), ("d", 1), ("e", 2), ("f", 2), ("Z", 2)]:
        for _ in range(n):
            rows.append((rid, "hot", None, line, None, None))
            rid += 1
    rows.append((rid, "hot", None, None, None, None))
    rows.append((0, "hot", None, "b", None, None))  # landed twice
    df = spark.createDataFrame(rows, RECORDS)
    got = [(r.rank, r.rsvp, r.deliveries) for r in quality.top_payloads(df, k=5, spread=3).orderBy("rank").collect()]
    assert got == [(1, "c", 5), (2, "a", 3), (3, "b", 3), (4, "Z", 2), (5, "e", 2)]


def test_approx_distinct_within_bounds(spark):
    rng = random.Random(1)
    rows = [(i, f"f{i % 3}", None, f"line-{rng.randint(0, 20000)}", None, None) for i in range(40000)]
    df = spark.createDataFrame(rows, RECORDS).withColumn("received_at", F.timestamp_seconds(F.lit(1709251200)))
    exact = {r.feed: r.n for r in df.groupBy("feed").agg(F.countDistinct("rsvp").alias("n")).collect()}
    counted = {r.feed: r.distinct_lines for r in arrivals.approx_distinct_lines(df).collect()}
    assert counted == exact  # groups this small are counted exactly
    sketched = {r.feed: r.distinct_lines for r in arrivals.approx_distinct_lines(df, exact_below=1).collect()}
    for feed, n in exact.items():
        assert abs(sketched[feed] - n) <= 0.05 * n


def test_gap_quantiles_rank_error(spark):
    rng = random.Random(2)
    rows = [(i, "a", None, "x", None, None) for i in range(5000)]
    stamps = sorted(rng.randint(0, 10_000_000) for _ in rows)
    df = spark.createDataFrame(rows, RECORDS).drop("received_at")
    times = spark.createDataFrame(list(enumerate(stamps)), "record_id BIGINT, us BIGINT")
    df = df.join(times, "record_id").withColumn("received_at", F.timestamp_micros("us")).drop("us")
    gaps = sorted(r.gap_us for r in arrivals.interarrival_gaps(df).collect() if r.gap_us is not None)
    q = arrivals.gap_quantiles(arrivals.interarrival_gaps(df)).first()
    n = len(gaps)
    for value, p in ((q.p50_us, 0.5), (q.p90_us, 0.9), (q.p99_us, 0.99)):
        target = math.ceil(p * n)
        ranks = [i + 1 for i, g in enumerate(gaps) if g == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_late_landings_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        t = 1_000_000_000 + i * 60_000_000 - (rng.choice([0, 0, 0, 700, 2000]) * 1_000_000)
        rows.append((i, rng.choice(["a", "b"]), t))
    df = spark.createDataFrame(rows, "record_id BIGINT, feed STRING, us BIGINT").select(
        "record_id", "feed", F.timestamp_micros("us").alias("received_at"), F.lit("x").alias("rsvp"))
    got = {r.record_id: r.lateness_us for r in arrivals.late_landings(df).collect()}
    want, top = {}, {}
    for rid, feed, t in sorted(rows):
        m = top.get(feed)
        if m is not None and t < m - 600_000_000:
            want[rid] = m - t
        top[feed] = t if m is None else max(m, t)
    assert got == want


def test_json_reasons_agree_with_python_parser(spark):
    samples = ['{"a":1}', '{"a":1}}', "[]", "{\"a\": 1e400}", '{"a":"\\ud800"}', '{"a": "x"} ', "{\"a\"\x00:1}"]
    df = spark.createDataFrame([(i, "f", None, s, None, None) for i, s in enumerate(samples)], RECORDS)
    got = {r.record_id: r.reason for r in quality.classify_lines(df).collect()}
    for i, s in enumerate(samples):
        try:
            value = json.loads(s, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
            want = None if isinstance(value, dict) else "not_object"
        except ValueError:
            want = "not_json"
        assert got[i] == want, s
