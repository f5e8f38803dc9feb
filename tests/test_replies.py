"""Headcounts and trending topics against brute force over the same lines."""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd
import pytest

from rivulet.operators.rsvps import event_headcounts, parse_reply
from rivulet.plans import replies
from tests.frames import assert_same_rows


def _headcounts(rows) -> pd.DataFrame:
    latest: dict = {}
    for r in rows:
        p = parse_reply(r.rsvp)
        if None not in (p["rsvp_id"], p["mtime"], p["event_id"]):
            latest[p["rsvp_id"]] = max(latest.get(p["rsvp_id"], ((-1 << 64,), None)), ((p["mtime"], r.record_id), p),
                                       key=lambda s: s[0])
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for _, p in latest.values():
        c = counts[p["event_id"]]
        c[0] += p["response"] == "yes"
        c[1] += (p["guests"] or 0) if p["response"] == "yes" else 0
        c[2] += p["response"] == "no"
        c[3] += p["response"] == "waitlist"
    return pd.DataFrame([(e, *c) for e, c in counts.items()], columns=["event_id", "going", "guests", "declined", "waitlisted"])


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_headcounts(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/reply_changes.parquet").collect()
    assert_same_rows(replies.headcounts(spark, folder).toPandas(), _headcounts(rows))


def test_latest_state_wins_whatever_the_order(spark):
    def line(mtime, response, event="a", **more):  # made-up replies
        return json.dumps({"rsvp_id": 1, "mtime": mtime, "response": response, "event": {"event_id": event}} | more)
    rows = [(3, line(20, "no", "b")), (1, line(10, "yes", guests=2)), (2, line(20, "yes", guests=5)), (4, line(20, "no") + " x")]
    got = event_headcounts(spark.createDataFrame(rows, "record_id long, rsvp string")).collect()
    assert [tuple(r) for r in got] == [("b", 0, 0, 1, 0)]


def test_fields_follow_strict_json():
    deep = '{"rsvp_id": 7, "x": ' + "[" * 200_000 + "]" * 200_000 + ', "response": "yes"}'
    assert parse_reply(deep)["rsvp_id"] == 7 and parse_reply(deep)["response"] == "yes"
    for bad in (None, "", "[1]", '\ufeff{"rsvp_id": 7}', '{"rsvp_id": 7} x', '{"rsvp_id": 7.0}', '{"rsvp_id": true}',
                '{"rsvp_id": 9223372036854775808}', '{"rsvp_id": 7, "x": NaN}'):
        assert parse_reply(bad)["rsvp_id"] is None
    assert parse_reply('{"rsvp_id": 1, "rsvp_id": 2, "response": "\\ud800"}')["response"] == "\ufffd"


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_trending_topics(spark, request, which):
    folder = request.getfixturevalue(which)
    votes = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/feed_records.parquet").selectExpr(
            "unix_seconds(received_at) AS s", "rsvp").collect():
        p = parse_reply(r.rsvp)
        if p["rsvp_id"] is not None and p["response"] == "yes":
            for topic in p["topics"] or []:
                votes[r.s and r.s // 3600 * 3600, topic].add(p["rsvp_id"])
    hours = defaultdict(list)
    for (hour, topic), ids in votes.items():
        hours[hour].append((-len(ids), topic))
    want = [(hour, rank, topic, -n) for hour, found in hours.items() for rank, (n, topic) in enumerate(sorted(found)[:5], 1)]
    got = replies.trending_topics(spark, folder).selectExpr("unix_seconds(hour) AS hour", "rank", "topic", "replies")
    assert want
    assert_same_rows(got.toPandas(), pd.DataFrame(want, columns=["hour", "rank", "topic", "replies"]))
