"""Exact duplicates: frequent digests are settled by a broadcast, all others by an ordinary shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.working import write_table

SPACES = " \t\n\x0b\f\r"
FREQUENT_SHARE = 1e-4  # digests above this share of the rows are settled map-side; at most 1 / share of them


def _winners(digests: DataFrame) -> DataFrame:
    """Per digest the row count and the row that stays: longest text, then smallest id."""
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"), "doc_id"))
    return (digests.groupBy("text_sha256").agg(F.count("*").alias("group_size"), best.alias("best"))
            .select("text_sha256", F.col("best.doc_id").alias("keep_id"), "group_size"))


def exact_duplicates(docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are the same without spaces and the controls tab to carriage return;
    a null text counts as empty.  Of equal texts the one with most characters stays, then the
    smallest ``doc_id``.  A Misra-Gries pass names the digests that may be frequent; their counts
    and winners are computed exactly and broadcast (at most ``1 / FREQUENT_SHARE`` rows), so a text
    that a large part of the rows repeats never meets in one task.  Rows that repeat the winning id are all
    marked kept; a row without an id stays only where its whole group has none.
    """
    text = F.coalesce((F.col(text) if isinstance(text, str) else text).cast("string"), F.lit(""))
    digests = write_table(docs.select(
        F.col("doc_id"), F.length(text).alias("n_chars"),
        F.sha2(F.translate(text, SPACES, ""), 256).alias("text_sha256")), "digests")
    named = digests.freqItems(["text_sha256"], FREQUENT_SHARE)
    named = named.select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    frequent = write_table(_winners(digests.join(F.broadcast(named), "text_sha256")).where("group_size > 1"), "frequent")
    known = digests.join(F.broadcast(frequent), "text_sha256", "left")
    rest = digests.join(F.broadcast(frequent.select("text_sha256")), "text_sha256", "left_anti")
    settled = known.where("group_size IS NOT NULL").unionByName(rest.join(_winners(rest), "text_sha256"))
    return settled.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          "text_sha256")
