"""Event replies in the feeds: headcounts and trending topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import rsvps
from rivulet.session import run_dir
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.archive import run_archive


def headcounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who is coming to each event, by the latest state of every reply."""
    return rsvps.event_headcounts(read_table(spark, base_dir, "reply_changes"))


def trending_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five topics with most yes replies in each hour; votes are kept by a checkpointed stream as lines arrive."""
    root = run_dir(spark, "topics")
    votes = rsvps.topic_votes(stream_table(spark, base_dir, "feed_records"))
    run_archive(votes, f"{root}/votes", f"{root}/checkpoint", fmt="parquet")
    return rsvps.top_topics(spark.read.schema(votes.schema).parquet(f"{root}/votes"))
