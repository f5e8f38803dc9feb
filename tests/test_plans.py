"""Jobs over the feed tables, compared with SQL stating the expected result (run in DuckDB) or a brute-force version."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from rivulet.plans import bodies, generator, offset_log, records, views
from tests.conftest import duck
from tests.frames import assert_same_rows

WITH_SQL = [
    (views.typed_random_log, views.TYPED_RANDOM_LOG_SQL),
    (views.typed_feed_records, views.TYPED_FEED_RECORDS_SQL),
    (views.record_random_strings, views.RECORD_RANDOM_STRINGS_SQL),
    (views.record_arrival_seconds, views.RECORD_ARRIVAL_SECONDS_SQL),
    (views.capture_fetch_times, views.CAPTURE_FETCH_TIMES_SQL),
    (bodies.document_lines, bodies.DOCUMENT_LINES_SQL),
    (bodies.http_failures, bodies.HTTP_FAILURES_SQL),
    (bodies.fetch_retries, bodies.FETCH_RETRIES_SQL),
    (bodies.outages, bodies.OUTAGES_SQL),
    (bodies.landed_repeats, bodies.LANDED_REPEATS_SQL),
    (offset_log.number_events, offset_log.NUMBER_EVENTS_SQL),
    (offset_log.number_records, offset_log.NUMBER_RECORDS_SQL),
    (offset_log.append_records_to_log, offset_log.APPEND_RECORDS_TO_LOG_SQL),
    (offset_log.feed_latest_offsets, offset_log.FEED_LATEST_OFFSETS_SQL),
    (offset_log.read_offsets_49_to_149, offset_log.READ_OFFSETS_49_TO_149_SQL),
    (offset_log.served_range_requests, offset_log.SERVED_RANGE_REQUESTS_SQL),
    (offset_log.range_request_status, offset_log.RANGE_REQUEST_STATUS_SQL),
    (offset_log.trim_log, offset_log.TRIM_LOG_SQL),
    (offset_log.out_of_order_commits, offset_log.OUT_OF_ORDER_COMMITS_SQL),
    (offset_log.merge_log, offset_log.MERGE_LOG_SQL),
    (offset_log.maintain_log, offset_log.MAINTAIN_LOG_SQL),
    (offset_log.log_health, offset_log.LOG_HEALTH_SQL),
    (offset_log.consumer_lag, offset_log.CONSUMER_LAG_SQL),
    (offset_log.replay_commits, offset_log.REPLAY_COMMITS_SQL),
    (offset_log.backlog_plan, offset_log.BACKLOG_PLAN_SQL),
    (records.dedupe_records, records.DEDUPE_RECORDS_SQL),
    (records.line_deliveries, records.LINE_DELIVERIES_SQL),
    (records.repeated_lines, records.REPEATED_LINES_SQL),
    (records.unregistered_feeds, records.UNREGISTERED_FEEDS_SQL),
    (records.feed_activity, records.FEED_ACTIVITY_SQL),
    (records.top_lines, records.TOP_LINES_SQL),
    (records.per_second_arrivals, records.PER_SECOND_ARRIVALS_SQL),
    (records.arrival_gaps, records.ARRIVAL_GAPS_SQL),
    (records.daily_volume, records.DAILY_VOLUME_SQL),
    (records.late_records, records.LATE_RECORDS_SQL),
    (generator.generator_runs, generator.GENERATOR_RUNS_SQL),
    (generator.generator_option_checks, generator.GENERATOR_OPTION_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).toPandas(), duck(folder, sql))


def _py_lines(body) -> list[str]:
    text = bytes(body).decode("utf-8", "replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    parts = re.split("\r\n|\r|\n", text)
    return parts[:-1] if parts and parts[-1] == "" else parts


def _captures(folder):
    return pd.read_parquet(f"{folder}/feed_captures.parquet")


def _arrival(row) -> pd.Timestamp:
    if pd.notna(row.fetched_ms):
        t = pd.Timestamp(int(row.fetched_ms), unit="ms", tz="UTC")
    else:
        t = pd.Timestamp(row.requested_at).tz_convert("UTC")
    return t.floor("s")


def _ok(row) -> bool:
    return pd.notna(row.status) and 200 <= row.status <= 299 and row.body is not None


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_capture_lines_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    caps = _captures(folder)
    all_lines, ok_lines = [], []
    for row in caps.itertuples():
        lines = _py_lines(row.body) if row.body is not None else []
        all_lines += [(row.capture_id, i + 1, line) for i, line in enumerate(lines)]
        if _ok(row):
            ok_lines += [(row.capture_id, i + 1, row.feed, _arrival(row), line) for i, line in enumerate(lines)]
    assert_same_rows(bodies.capture_body_lines(spark, folder).toPandas(),
                     pd.DataFrame(all_lines, columns=["capture_id", "line_no", "line"]))
    assert_same_rows(bodies.http_feed_lines(spark, folder).toPandas(),
                     pd.DataFrame(ok_lines, columns=["capture_id", "line_no", "feed", "timestamp", "rsvp"]))


def test_decoded_bodies_brute_force(spark, odd_dir):
    want = []
    for row in _captures(odd_dir).itertuples():
        if row.body is None:
            want.append((row.capture_id, None, None))
        else:
            text = bytes(row.body).decode("utf-8", "replace")
            want.append((row.capture_id, text, text.count("\ufffd") - bytes(row.body).count(b"\xef\xbf\xbd")))
    assert_same_rows(bodies.capture_texts(spark, odd_dir).toPandas(),
                     pd.DataFrame(want, columns=["capture_id", "text", "replaced"]))


def _first_landings(folder):
    landed = pd.read_parquet(f"{folder}/landed_files.parquet").sort_values(["landed_at", "file_id"])
    return landed.drop_duplicates("path", keep="first")


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_landed_lines_and_log_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    want, log = [], {}
    for row in _first_landings(folder).itertuples():
        for i, line in enumerate(_py_lines(row.body)):
            stamp = pd.Timestamp(row.landed_at).tz_convert("UTC").floor("s")
            want.append((row.file_id, i + 1, row.feed, stamp, line))
            log.setdefault(row.feed, []).append(((row.landed_at, row.file_id, i + 1), stamp, line))
    assert_same_rows(bodies.landed_feed_lines(spark, folder).toPandas(),
                     pd.DataFrame(want, columns=["file_id", "line_no", "feed", "timestamp", "rsvp"]))
    rows = [(feed, seq, stamp, line) for feed, items in log.items()
            for seq, (_, stamp, line) in enumerate(sorted(items, key=lambda x: x[0]))]
    assert_same_rows(offset_log.landed_into_log(spark, folder).toPandas(),
                     pd.DataFrame(rows, columns=["feed", "seq", "timestamp", "value"]))


def test_http_log_brute_force(spark, sf001):
    log = {}
    for row in _captures(sf001).itertuples():
        if _ok(row):
            for i, line in enumerate(_py_lines(row.body)):
                log.setdefault(row.feed, []).append(((_arrival(row), row.capture_id, i + 1), line))
    rows = [(feed, seq, key[0], line) for feed, items in log.items()
            for seq, (key, line) in enumerate(sorted(items, key=lambda x: x[0]))]
    assert_same_rows(offset_log.http_into_log(spark, sf001).toPandas(),
                     pd.DataFrame(rows, columns=["feed", "seq", "timestamp", "value"]))


def test_quarantine_matches_line_rules(spark, odd_dir):
    import json

    recs = pd.read_parquet(f"{odd_dir}/feed_records.parquet").drop_duplicates("record_id")

    def reason(line):
        if line is None:
            return "null"
        if re.fullmatch("[ \t\r\n]*", line):
            return "blank"
        try:
            value = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            return "not_json"
        return None if isinstance(value, dict) else "not_object"

    want = [(r.record_id, r.feed, reason(r.rsvp)) for r in recs.itertuples()]
    want = pd.DataFrame([w for w in want if w[2] is not None], columns=["record_id", "feed", "reason"])
    assert_same_rows(records.quarantine_lines(spark, odd_dir).toPandas(), want)


def test_key_drift_brute_force(spark, odd_dir):
    import json

    recs = pd.read_parquet(f"{odd_dir}/feed_records.parquet").drop_duplicates("record_id")
    counts = {}
    for r in recs.itertuples():
        if r.rsvp is None or re.fullmatch("[ \t\r\n]*", r.rsvp):
            continue
        try:
            value = json.loads(r.rsvp, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            continue
        if isinstance(value, dict):
            day = pd.Timestamp(r.received_at).tz_convert("UTC").date()
            for key in set(value):
                counts[(r.feed, day, key)] = counts.get((r.feed, day, key), 0) + 1
    want = pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["feed", "day", "key", "records"])
    assert_same_rows(records.key_drift(spark, odd_dir).toPandas(), want)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_commit_latency_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(offset_log.commit_latency(spark, folder).toPandas(), duck(folder, offset_log.COMMIT_LATENCY_SQL))


def test_generator_source_equals_column_form(spark, sf001):
    from pyspark.sql import functions as F

    from rivulet.operators.generator import generated_rows
    from rivulet.sources.tables import read_table

    via_source = generator.generator_runs(spark, sf001)
    via_columns = generated_rows(read_table(spark, sf001, "feeds"))
    assert via_source.count() == via_columns.count()
    assert via_source.exceptAll(via_columns).count() == 0
    assert via_source.where(F.col("value").isNull()).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_distinct_lines_estimate_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = duck(folder, "SELECT feed, CAST(received_at AS DATE) AS day, count(DISTINCT rsvp) AS n "
                         "FROM feed_records GROUP BY ALL")
    exact = {(r.feed, pd.Timestamp(r.day).date()): r.n for r in exact.itertuples()}
    est = {(r.feed, r.day): r.distinct_lines for r in records.distinct_lines_per_day(spark, folder).collect()}
    assert est.keys() == exact.keys()
    close = 0
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.10 * n
        close += abs(est[key] - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_gap_quantiles_rank_within_one_percent(spark, request, which):
    import math

    folder = request.getfixturevalue(which)
    gaps = duck(folder, records.ARRIVAL_GAPS_SQL)
    by_feed = {f: sorted(int(g) for g in grp["gap_us"].dropna()) for f, grp in gaps.groupby("feed")}
    got = {r.feed: r for r in records.arrival_gap_quantiles(spark, folder).collect()}
    assert set(got) == {f for f, g in by_feed.items() if g}
    for feed, values in by_feed.items():
        if not values:
            continue
        n = len(values)
        for q, v in ((0.5, got[feed].p50_us), (0.9, got[feed].p90_us), (0.99, got[feed].p99_us)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n, (feed, q)
