"""Laws of the offset operators, checked on generated logs against brute-force versions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rivulet.operators import offsets as off
from tests.test_offsets import _brute_consume, _brute_numbering, _brute_serve, _commits, _log

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

FEEDS = st.sampled_from(["a", "b", "c"])
LOG_ROWS = st.lists(st.tuples(FEEDS, st.integers(0, 60)), max_size=80)
COMMITS = st.lists(st.tuples(FEEDS, st.integers(-1, 70)), max_size=12)


@SETTINGS
@given(LOG_ROWS, COMMITS, st.integers(1, 9))
def test_consume_by_commits_law(spark, rows, commits, bucket):
    log_rows = [(f, s, "v") for f, s in rows]
    batched = [(f, b, c) for b, (f, c) in enumerate(commits)]
    got = off.consume_by_commits(_log(spark, log_rows), _commits(spark, batched), bucket=bucket)
    assert {(r.feed, r.seq): r.batch_id for r in got.collect()} == _brute_consume(log_rows, batched)


REQUESTS = st.lists(st.tuples(FEEDS, st.one_of(st.none(), st.integers(-3, 70)), st.integers(-3, 80)), max_size=8)


@SETTINGS
@given(LOG_ROWS, REQUESTS, st.integers(1, 9))
def test_range_requests_law(spark, rows, requests, bucket):
    log_rows = [(f, s, "v") for f, s in rows]
    reqs = [(i, f, s, e) for i, (f, s, e) in enumerate(requests)]
    req = spark.createDataFrame([(i, f, s, e, None) for i, f, s, e in reqs],
                                "request_id BIGINT, feed STRING, start_offset BIGINT, end_offset BIGINT, "
                                "requested_at TIMESTAMP")
    got = off.serve_range_requests(_log(spark, log_rows), req, bucket=bucket)
    assert sorted((r.request_id, r.feed, r.seq) for r in got.collect()) == _brute_serve(log_rows, reqs)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "x", "y"]), st.integers(0, 5)), min_size=1,
                max_size=120), st.integers(1, 9))
def test_numbering_law(spark, rows, runs):
    data = [(i, f, t) for i, (f, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "record_id BIGINT, feed STRING, t BIGINT")
    got = off.assign_offsets(df, ["t", "record_id"], num_runs=runs)
    assert {r.record_id: r.seq for r in got.collect()} == _brute_numbering(data)


@SETTINGS
@given(LOG_ROWS, COMMITS)
def test_trim_laws(spark, rows, commits):
    log = _log(spark, [(f, s, "v") for f, s in rows])
    com = _commits(spark, [(f, b, c) for b, (f, c) in enumerate(commits)])
    once = off.trim_committed(log, com)
    assert sorted(once.collect()) == sorted(off.trim_committed(once, com).collect())
    top = {}
    for f, c in commits:
        top[f] = max(top.get(f, -1), c)
    assert sorted((r.feed, r.seq) for r in once.collect()) == sorted(
        {(f, s) for f, s in rows if s > top.get(f, -1)})
