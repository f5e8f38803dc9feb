"""Offset log operators against worked steps and brute-force versions, including odd rows."""

from __future__ import annotations

import random

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rivulet.operators import offsets as off

LOG = "feed STRING, seq BIGINT, timestamp TIMESTAMP, value STRING"
COMMITS = "commit_id BIGINT, feed STRING, batch_id BIGINT, committed BIGINT, committed_at TIMESTAMP"


def _log(spark, rows):
    return spark.createDataFrame([(f, s, None, v) for f, s, v in rows], LOG)


def _commits(spark, rows):
    return spark.createDataFrame([(i, f, b, c, None) for i, (f, b, c) in enumerate(rows)], COMMITS)


def _values(df):
    return [r.value for r in df.orderBy("seq").collect()]


def test_log_walkthrough(spark):
    empty = _log(spark, [])
    assert off.latest_offsets(empty, _commits(spark, [])).count() == 0
    raw = spark.createDataFrame([("f", i, v) for i, v in enumerate("abcde")], "feed STRING, n BIGINT, value STRING")
    log = off.assign_offsets(raw, ["n"]).select("feed", "seq", F.lit(None).cast("timestamp").alias("timestamp"),
                                                "value")
    assert [(r.seq, r.value) for r in log.orderBy("seq").collect()] == list(enumerate("abcde"))
    assert _values(off.read_range(log, None, 2)) == ["a", "b", "c"]
    assert _values(off.read_range(log, 2, 4)) == ["d", "e"]
    assert _values(off.read_range(log, 2, 4)) == ["d", "e"]
    assert off.read_range(log, 4, 4).count() == 0
    commits = _commits(spark, [("f", 0, 2), ("f", 1, 2)])
    trimmed = off.trim_committed(log, commits)
    assert _values(trimmed) == ["d", "e"]
    assert _values(off.read_range(trimmed, None, 4)) == ["d", "e"]
    bad = _commits(spark, [("f", 0, 2), ("f", 1, 2), ("f", 2, 1)])
    assert [(r.committed, r.previous_max) for r in off.commit_order_violations(bad).collect()] == [(1, 2)]
    all_gone = off.trim_committed(log, _commits(spark, [("f", 0, 2), ("f", 1, 4)]))
    assert all_gone.count() == 0
    latest = off.latest_offsets(all_gone, _commits(spark, [("f", 0, 2), ("f", 1, 4)])).first()
    assert latest.latest_offset == 4
    base = off.log_bases(log)
    more = spark.createDataFrame([("f", 9, "f")], "feed STRING, n BIGINT, value STRING")
    assert off.assign_offsets(more, ["n"], base=base).first().seq == 5


def test_trim_twice_equals_once(spark):
    log = _log(spark, [("a", i, str(i)) for i in range(20)] + [("a", 3, "3"), ("b", 1, "x")])
    commits = _commits(spark, [("a", 0, 5), ("a", 1, 3), ("c", 0, 9)])
    once = off.trim_committed(log, commits)
    twice = off.trim_committed(once, commits)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(r.seq for r in once.where("feed = 'a'").collect()) == list(range(6, 20))


def test_adjacent_ranges_tile(spark):
    log = _log(spark, [("a", i, str(i)) for i in range(0, 300, 3)])
    left, right = off.read_range(log, 10, 100), off.read_range(log, 100, 250)
    whole = off.read_range(log, 10, 250)
    assert sorted(left.union(right).collect()) == sorted(whole.collect())


def _brute_numbering(rows):
    by_feed = {}
    for rid, feed, t in rows:
        by_feed.setdefault(feed, set()).add((t, rid))
    return {rid: i for feed, items in by_feed.items() for i, (t, rid) in enumerate(sorted(items))}


def test_numbering_spreads_a_hot_feed_and_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, "hot" if rng.random() < 0.6 else f"f{rng.randint(0, 4)}", rng.randint(0, 50)) for i in range(3000)]
    rows += rows[:40]  # records landed twice
    df = spark.createDataFrame(rows, "record_id BIGINT, feed STRING, t BIGINT").dropDuplicates(["record_id"])
    got = off.assign_offsets(df, ["t", "record_id"], num_runs=7)
    want = _brute_numbering(rows)
    assert {r.record_id: r.seq for r in got.collect()} == want


def _brute_serve(log_rows, requests):
    distinct = set((f, s) for f, s, _ in log_rows)
    out = []
    for rid, feed, start, end in requests:
        lo = -1 if start is None else start
        out += [(rid, feed, s) for f, s in distinct if f == feed and lo < s <= end]
    return sorted(out)


def test_range_requests_match_brute_force(spark):
    rng = random.Random(5)
    log_rows = [("a", s, "v") for s in range(30, 400) if rng.random() < 0.8] + [("b", 5, "v"), ("b", 5, "v")]
    requests = [(1, "a", None, 50), (2, "a", 10, 35), (3, "a", 100, 90), (4, "a", 350, 10_000), (5, "b", None, 5),
                (6, "zz", None, 9), (7, "a", 40, 41), (8, "a", -5, 399)]
    log = _log(spark, log_rows)
    req = spark.createDataFrame([(i, f, s, e, None) for i, f, s, e in requests],
                                "request_id BIGINT, feed STRING, start_offset BIGINT, end_offset BIGINT, "
                                "requested_at TIMESTAMP")
    got = sorted((r.request_id, r.feed, r.seq) for r in off.serve_range_requests(log, req, bucket=16).collect())
    assert got == _brute_serve(log_rows, requests)
    status = {r.request_id: (r.status, r.rows) for r in off.classify_range_requests(log, req).collect()}
    assert status[3][0] == "empty" and status[6] == ("unknown_feed", 0) and status[4][0] == "clipped"
    assert status[7] == ("ok", 1)


def _brute_consume(log_rows, commits):
    out = {}
    for feed in {f for f, _, _ in commits}:
        best = None
        prev = -1
        for b, c in sorted((b, c) for f, b, c in commits if f == feed):
            if best is not None and c < best:
                continue
            for f, s, _ in log_rows:
                if f == feed and prev < s <= c and (f, s) not in out:
                    out[(f, s)] = b
            prev = c if best is None else max(prev, c)
            best = c if best is None else max(best, c)
    return out


@pytest.mark.parametrize("bucket", [4, 64, 4096])
def test_consume_by_commits_matches_brute_force(spark, bucket):
    rng = random.Random(bucket)
    log_rows = [(f, s, "v") for f in ("a", "b") for s in range(0, 200) if rng.random() < 0.7]
    log_rows += log_rows[:10]
    commits = [("a", 0, 3), ("a", 1, 3), ("a", 2, 50), ("a", 3, 20), ("a", 4, 51), ("a", 5, 150),
               ("b", 0, -1), ("b", 1, 0), ("b", 2, 120), ("b", 5, 500), ("c", 0, 7)]
    got = off.consume_by_commits(_log(spark, log_rows), _commits(spark, commits), bucket=bucket)
    assert {(r.feed, r.seq): r.batch_id for r in got.collect()} == _brute_consume(log_rows, commits)


def test_drain_plan_tiles_the_backlog(spark):
    kept = [s for s in range(0, 2500) if s % 7]
    log = _log(spark, [("a", s, "v") for s in kept] + [("b", 1, "v")])
    commits = _commits(spark, [("a", 0, 120), ("b", 0, 5)])
    plan = off.drain_plan(log, commits, 1000).orderBy("batch_no").collect()
    assert [(r.start_offset, r.end_offset) for r in plan] == [(120, 1120), (1120, 2120), (2120, max(kept))]
    assert sum(r.rows for r in plan) == len([s for s in kept if s > 120])
    assert all(r.feed == "a" for r in plan)


def test_log_integrity_counts(spark):
    log = _log(spark, [("a", 3, "x"), ("a", 4, "x"), ("a", 4, "x"), ("a", 7, "x")])
    r = off.log_integrity(log).first()
    assert (r.min_seq, r.max_seq, r.offsets, r.missing, r.repeated_rows) == (3, 7, 3, 2, 1)


def test_working_tables_are_removed_after_the_block(spark):
    import os

    from rivulet.session import run_dir, working_tables

    raw = spark.createDataFrame([("f", i) for i in range(50)], "feed STRING, n BIGINT")
    outside = run_dir(spark, "kept")
    spark.range(3).write.parquet(outside)
    with working_tables(spark) as made:
        n = off.assign_offsets(raw, ["n"]).count()
    assert n == 50 and made and outside not in made

    def local(path):
        return path.split(":", 1)[1] if path.startswith("file:") else path

    assert not any(os.path.exists(local(p)) for p in made)
    assert os.path.exists(local(outside))


def test_empty_inputs(spark):
    from rivulet.operators import arrivals

    empty = spark.createDataFrame([], "record_id BIGINT, feed STRING, received_at TIMESTAMP, rsvp STRING")
    assert off.assign_offsets(empty, ["received_at", "record_id"], distinct=True).count() == 0
    assert arrivals.interarrival_gaps(empty).count() == 0
    assert arrivals.late_landings(empty).count() == 0
    no_log, no_commits = _log(spark, []), _commits(spark, [])
    assert off.consume_by_commits(no_log, no_commits).count() == 0
    assert off.drain_plan(no_log, no_commits).count() == 0
    assert off.feed_lag(no_log, no_commits).count() == 0


def test_run_count_grows_with_input_size(spark, monkeypatch):
    import rivulet.operators.ordered as ordered

    df = spark.range(200_000).selectExpr("id", "repeat('x', 50) AS pad")
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert ordered.suggested_runs(df) == floor
    monkeypatch.setattr(ordered, "TARGET_RUN_BYTES", 100_000)
    assert ordered.suggested_runs(df) > floor
