"""Record quality: payload counts, redeliveries, malformed lines, unknown feeds."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rivulet.functions.text import is_blank
from rivulet.operators._util import broadcast_if_small
from rivulet.operators.records import distinct_records

# Tables that name a feed, checked against the feed registry.
FEED_TABLES = ["feed_records", "offset_log", "feed_commits", "range_requests", "feed_captures",
               "landed_files"]


def payload_counts(records: DataFrame) -> DataFrame:
    """``(feed, rsvp, deliveries)``: records per exact payload line; null lines form one group."""
    return (distinct_records(records.select("record_id", "feed", "rsvp"))
            .groupBy("feed", "rsvp").agg(F.count(F.lit(1)).alias("deliveries")))


def redelivered_lines(records: DataFrame) -> DataFrame:
    """Non-null lines a feed delivered under two or more record ids, with first and last arrival."""
    recs = distinct_records(records.select("record_id", "feed", "rsvp", "received_at"))
    agg = recs.where(F.col("rsvp").isNotNull()).groupBy("feed", "rsvp").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return agg.where(F.col("deliveries") >= 2)


def top_payloads(records: DataFrame, k: int = 5, spread: int = 64) -> DataFrame:
    """The ``k`` most delivered lines of each feed, ties broken by the line (code point order).

    Counts per line are ranked first inside ``spread`` hash slices of each feed and
    only the slice winners are ranked per feed, so a feed with very many distinct
    lines is never ranked in one task.  The result is exact.
    """
    counts = payload_counts(records).where(F.col("rsvp").isNotNull())
    # Spark compares strings by their UTF-8 bytes, which is code point order.
    order = [F.col("deliveries").desc(), F.col("rsvp").asc()]
    slice_rank = Window.partitionBy("feed", "_slice").orderBy(*order)
    winners = (counts.withColumn("_slice", F.pmod(F.xxhash64("rsvp"), F.lit(spread)))
               .withColumn("_r", F.row_number().over(slice_rank)).where(F.col("_r") <= k))
    ranked = winners.withColumn("rank", F.row_number().over(Window.partitionBy("feed").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("feed", F.col("rank").cast("int"), "rsvp", "deliveries")


def activity_summary(records: DataFrame) -> DataFrame:
    """Per feed: records, distinct non-null lines, null and blank lines, first and last arrival."""
    recs = distinct_records(records.select("record_id", "feed", "rsvp", "received_at"))
    return recs.groupBy("feed").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("rsvp").alias("distinct_lines"),
        F.count(F.when(F.col("rsvp").isNull(), 1)).alias("null_lines"),
        F.count(F.when(is_blank(F.col("rsvp")), 1)).alias("blank_lines"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


_JSON_TOKEN = re.compile(
    r'[ \t\n\r]*(?:(?P<mark>[\[\]{},:])|(?P<text>"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")'
    r"|(?P<value>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|null))")


def _deep_json_kind(line: str) -> str:
    """As :func:`_json_kind` for texts nested too deeply for the parser: open brackets are kept in a list."""
    at, open_marks, expect, kind = 0, [], "value", None
    line = line.rstrip(" \t\n\r")
    while at < len(line):
        token = _JSON_TOKEN.match(line, at)
        if token is None or expect == "nothing":
            return "invalid"
        at, mark = token.end(), token["mark"]
        kind = kind or ("object" if mark == "{" else "other")
        if expect == "colon":
            if mark != ":":
                return "invalid"
            expect = "value"
        elif mark in ("]", "}"):
            first = expect == "first item" and mark == "]" or expect == "first key" and mark == "}"
            if not open_marks or open_marks.pop() != {"]": "[", "}": "{"}[mark] or not (first or expect == "comma"):
                return "invalid"
            expect = "comma" if open_marks else "nothing"
        elif expect == "comma":
            if mark != ",":
                return "invalid"
            expect = "key" if open_marks[-1] == "{" else "value"
        elif expect in ("key", "first key"):
            if token["text"] is None:
                return "invalid"
            expect = "colon"
        elif mark in ("[", "{"):
            open_marks.append(mark)
            expect = "first item" if mark == "[" else "first key"
        elif mark is not None:
            return "invalid"
        else:
            expect = "comma" if open_marks else "nothing"
    return kind if expect == "nothing" else "invalid"


def outline_json(line: str, depth: int) -> str | None:
    """A deeply nested JSON object with all that lies below ``depth`` levels cut to null; null if it is not one."""
    if _deep_json_kind(line) != "object":
        return None
    level, kept = 0, []
    for token in _JSON_TOKEN.finditer(line.rstrip(" \t\n\r")):
        closing = token["mark"] in ("]", "}")
        level += token["mark"] in ("[", "{")
        if level <= depth:
            kept.append(token[0])
        elif level == depth + 1 and token["mark"] in ("[", "{"):
            kept.append("null")
        level -= closing
    return "".join(kept)


def _json_kind(line: str) -> str:
    def refuse(token):
        raise ValueError(token)
    try:
        value = json.loads(line, parse_constant=refuse, parse_int=str)  # Python refuses very long whole numbers
    except ValueError:
        return "invalid"
    except RecursionError:
        return _deep_json_kind(line)
    return "object" if isinstance(value, dict) else "other"


@F.pandas_udf(StringType())
def json_kind(lines: pd.Series) -> pd.Series:
    """``object``, ``other`` (valid JSON of another type) or ``invalid`` under RFC 8259.

    JSON white space around the text is allowed; a byte-order mark, trailing content,
    NaN and Infinity are not.  Arrow-batched; null in, null out.
    """
    return lines.map(lambda s: None if s is None else _json_kind(s))


def line_problem(line) -> F.Column:
    """Why a line is not a clean record: ``null``, ``blank``, ``not_json``, ``not_object``; null if clean."""
    kind = json_kind(line)
    return (F.when(line.isNull(), F.lit("null"))
             .when(is_blank(line), F.lit("blank"))
             .when(kind == "invalid", F.lit("not_json"))
             .when(kind == "other", F.lit("not_object")))


def classify_lines(records: DataFrame) -> DataFrame:
    """Distinct records with a ``reason`` column (null for clean ones)."""
    return distinct_records(records).withColumn("reason", line_problem(F.col("rsvp")))


def unknown_feed_references(spark, tables: dict[str, DataFrame], feeds: DataFrame) -> DataFrame:
    """``(table_name, feed, rows)`` for feed names the registry does not know.

    Each table is counted per feed first (a map-side partial aggregate), so only
    one small row per table and feed meets the registry.
    """
    parts = [df.groupBy("feed").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name))
             for name, df in tables.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    known = broadcast_if_small(feeds.select("feed").distinct())
    unknown = counts.join(known, "feed", "left_anti")
    return unknown.select("table_name", "feed", F.col("rows").cast("bigint"))


def payload_keys(records: DataFrame) -> DataFrame:
    """``(feed, day, key, records)``: clean JSON-object records per feed and UTC day carrying each top-level key.

    A change in the keys a feed's records carry shows a producer changing its record
    shape.  Only lines that are one JSON object count; a key repeated inside one
    object counts once.
    """
    from rivulet.functions.time import utc_date

    clean = classify_lines(records.select("record_id", "feed", "received_at", "rsvp")).where(F.col("reason").isNull())
    keys = clean.select("feed", utc_date(F.col("received_at")).alias("day"),
                        F.explode(F.array_distinct(F.json_object_keys("rsvp"))).alias("key"))
    return keys.groupBy("feed", "day", "key").agg(F.count(F.lit(1)).alias("records"))
