"""From raw documents to training sequences: drop toxic texts and copies, cut repeated passages, pack the rest.

Documents have unique ids.  Of rows that share one all the same, a row's text is lost only if each of them is a copy of another
document.  Rows without an id stay, null and empty texts count as equal, and tables may have more columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import copies, packing, passages, shingles, toxicity
from rivulet.llm.queries import END_OF_DOCUMENT, LABEL_CATEGORIES
from rivulet.llm.working import write_table
from rivulet.sources.tables import read_table


def _without(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id ``decisions`` does not reject in each of its rows; rows without an id stay."""
    rejected = decisions.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("NOT kept")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the classifier chain, trained on the labelled ones, does not call toxic."""
    scored = toxicity.score_categories(docs, read_table(spark, base_dir, "labels"), list(LABEL_CATEGORIES.values()))
    return scored.where(~F.element_at("flags", list(LABEL_CATEGORIES).index("toxic") + 1)).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return _without(docs, copies.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, shingles.near_duplicates(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that also stand elsewhere; what is left keeps its lines and indentation."""
    cut = passages.remove_repeats(docs, keep_space=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    values = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(values.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences that hold all remaining text as token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_texts(docs, tokenizer, END_OF_DOCUMENT)


STAGES = [("toxicity", drop_toxic), ("exact duplicates", drop_copies), ("near duplicates", drop_near_copies),
          ("repeated passages", cut_repeats), ("packing", pack)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``base_dir``; each one's result is written and read again."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
