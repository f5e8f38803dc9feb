"""Ready-made corpus jobs over a folder of tables: each is a function ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import alignment, copies, leaks, packing, passages, pieces, shards, shingles, token_files, toxicity, vectors, warc
from rivulet.sources.tables import read_table

END_OF_DOCUMENT = 2
# The labels know one kind of toxicity; how poor a text is comes first in the chain and informs it.
LABEL_CATEGORIES = {"low_quality": "1 - quality", "toxic": "toxic"}


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % similar."""
    return shingles.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=2, similarity_percent=80)


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return vectors.near_vectors(read_table(spark, base_dir, "embeddings"), cosine=0.98)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of poor quality and of toxicity, and whether it counts as toxic."""
    scored = toxicity.score_categories(read_table(spark, base_dir, "documents").select("doc_id", "text"),
                                       read_table(spark, base_dir, "labels"), list(LABEL_CATEGORIES.values()))
    return scored.select("row.doc_id", *(F.col("scores")[i].alias(f"{name}_score") for i, name in enumerate(LABEL_CATEGORIES)),
                         F.col("flags")[1].alias("toxic"), (~F.col("flags")[1]).alias("kept"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document in subword pieces: the best segmentation, the next three, and whether it decodes to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = pieces.encode_pieces(read_table(spark, base_dir, "documents").select("doc_id", "text"), model)
    return found.select("row.doc_id", F.size("ids").cast("long").alias("n_pieces"), "score", "ids", "alternatives", "decodes_back")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to web archives and read back: size, digest and whether it repeats another page."""
    return warc.archive_round_trip(read_table(spark, base_dir, "pages"))


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the windows of 35 words that also stand elsewhere, as counts and a digest."""
    cut = passages.remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"), window_words=35)
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents encoded and packed into training sequences of 1,024 to 8,192 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_texts(read_table(spark, base_dir, "documents"), tokenizer, END_OF_DOCUMENT)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document the one that stays of all with the same text, white space aside."""
    return copies.exact_duplicates(read_table(spark, base_dir, "documents"))


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents encoded into token files, with each one's place and checksum as read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.token_file_digests(read_table(spark, base_dir, "documents"), tokenizer, END_OF_DOCUMENT)


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents dealt into 16 shards of nearly equal bytes; equal texts share a shard."""
    dealt = shards.shard_documents(read_table(spark, base_dir, "documents"), shards=16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's words inside passages of ten words from benchmark items, and a digest of those items' ids."""
    found = leaks.benchmark_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), window_words=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a piece model overlap in each document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.alignment_report(read_table(spark, base_dir, "documents"), *files)
