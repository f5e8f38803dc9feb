"""Replies to events (RSVP lines): who comes to each event, and which topics draw replies."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from rivulet.operators.quality import outline_json

_FIELDS = (StructType().add("rsvp_id", LongType()).add("mtime", LongType()).add("event_id", StringType())
           .add("response", StringType()).add("guests", LongType()).add("topics", ArrayType(StringType())))


def _whole(text: str) -> int | None:
    value = int(text) if len(text) <= 20 else None  # Python refuses very long numbers
    return value if value is not None and -(1 << 63) <= value < 1 << 63 else None


def _refuse(token: str) -> None:
    raise ValueError(token)


def _integer(value) -> int | None:
    return value if type(value) is int else None


def _text(value) -> str | None:
    """Half a surrogate pair, which no string column can hold, becomes U+FFFD."""
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if isinstance(value, str) else None


def _inside(value, key: str):
    return value.get(key) if isinstance(value, dict) else None


def parse_reply(line: str | None) -> dict:
    """The fields of one RSVP line; all null unless the line is one JSON object."""
    try:
        value = json.loads(line or "", parse_int=_whole, parse_constant=_refuse)
    except ValueError:
        value = None
    except RecursionError:
        outline = outline_json(line, depth=8)
        value = outline and json.loads(outline, parse_int=_whole)
    topics = _inside(_inside(value, "group"), "group_topics")
    return {"rsvp_id": _integer(_inside(value, "rsvp_id")), "mtime": _integer(_inside(value, "mtime")),
            "event_id": _text(_inside(_inside(value, "event"), "event_id")), "response": _text(_inside(value, "response")),
            "guests": _integer(_inside(value, "guests")),
            "topics": [_text(t) for t in topics if isinstance(t, str)] if isinstance(topics, list) else None}


@F.pandas_udf(_FIELDS)
def reply_fields(lines: pd.Series) -> pd.DataFrame:
    """Struct of an RSVP line's fields; Spark's own JSON functions accept text after the object, this does not."""
    frame = pd.DataFrame([parse_reply(line) for line in lines], columns=_FIELDS.names, dtype=object)
    return frame.astype({"rsvp_id": "Int64", "mtime": "Int64", "guests": "Int64"})


def event_headcounts(records: DataFrame) -> DataFrame:
    """``(event_id, going, guests, declined, waitlisted)`` from each reply's latest state.

    The latest state has the highest ``mtime``, then ``record_id``; it may belong to another event than
    earlier ones.  Late and repeated lines change nothing.  States reduce before the shuffle.
    """
    replies = (records.select("record_id", reply_fields("rsvp").alias("r"))
               .where("r.rsvp_id IS NOT NULL AND r.mtime IS NOT NULL AND r.event_id IS NOT NULL"))
    latest = replies.groupBy("r.rsvp_id").agg(
        F.max(F.struct("r.mtime", "record_id", "r.event_id", "r.response", "r.guests")).alias("s"))

    def states(response: str):
        return F.count_if(F.coalesce(F.col("s.response") == response, F.lit(False)))
    guests = F.sum(F.when(F.col("s.response") == "yes", F.col("s.guests")))
    return latest.groupBy("s.event_id").agg(
        states("yes").alias("going"), F.coalesce(guests, F.lit(0)).alias("guests"),
        states("no").alias("declined"), states("waitlist").alias("waitlisted"))


def topic_votes(records: DataFrame) -> DataFrame:
    """``(hour, topic, rsvp_id)`` for each topic of each yes reply; works on batches and streams."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    return (records.select(hour.alias("hour"), reply_fields("rsvp").alias("r"))
            .where("r.rsvp_id IS NOT NULL AND r.response = 'yes'")
            .select("hour", F.explode("r.topics").alias("topic"), "r.rsvp_id"))


def top_topics(votes: DataFrame, k: int = 5) -> DataFrame:
    """``(hour, rank, topic, replies)``: the ``k`` topics of each hour with most distinct replies, ties by topic."""
    counts = votes.distinct().groupBy("hour", "topic").agg(F.count("*").alias("replies"))
    order = Window.partitionBy("hour").orderBy(F.desc("replies"), "topic")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("hour", "rank", "topic", "replies"))
