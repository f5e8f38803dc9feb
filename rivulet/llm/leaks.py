"""Benchmark passages in training documents, found with a prefix-filtered join of word runs.

Each item is cut into windows of consecutive words.  A document holds a window only if it holds every short
run of words (shingle) in it, so looking for one of them is enough: the one that is rarest in the corpus.
Where it stands, its place in the window says where the window would have to begin, and the words there are
compared.  All steps are built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.working import write_table
from rivulet.session import working_tables

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_BYTES = 32 << 20  # windows are broadcast in blocks of about this size, one pass over the documents each

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())
_KEY = ["key_a", "key_b"]


def _words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters above ASCII, A-Z folded; a null text has none."""
    plain = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER + _BETWEEN, _LOWER + " " * len(_BETWEEN))
    return F.array_remove(F.split(plain, " "), "")


def _windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows of all items, each with the sorted ids of the items that hold it."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), _words(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(size))
    starts = words.where(F.size("words") > 0).select(
        "item_id", "words", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("at"))
    found = starts.groupBy(F.slice("words", F.col("at"), F.col("length")).alias("window"))
    return found.agg(F.array_sort(F.collect_set("item_id")).alias("items"))


def _shingles(windows: DataFrame) -> DataFrame:
    """Every shingle of every window with its place there; a window of fewer words is one shingle."""
    size = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    placed = windows.select("window_id", "window", size.alias("size"),
                            F.explode(F.sequence(F.lit(0), F.size("window") - size)).alias("offset"))
    # get() is null behind the window's end, and a hash passes over nulls
    run = [F.when(F.col("size") > i, F.get("window", F.col("offset") + i)) for i in range(SHINGLE_WORDS)]
    return placed.select("window_id", "size", "offset", F.xxhash64(*run).alias("shingle"))


def _places(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Every place of every text with the shingles of the given sizes that begin there."""
    names = [f"w{i}" for i in range(max(sizes))]
    following = [F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(1))).alias(n) for i, n in enumerate(names)]
    runs = (texts.select(*_KEY, "words", *following)
            .select(*_KEY, "words", F.posexplode(F.arrays_zip(*names)).alias("place", "run")))
    hashes = [F.xxhash64(*(F.col("run")[n] for n in names[:size])) for size in sizes]
    if len(hashes) == 1:
        return runs.select(*_KEY, "words", "place", hashes[0].alias("shingle"))
    return runs.select(*_KEY, "words", "place", F.explode(F.array(*hashes)).alias("shingle"))


def _occurrences(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Where each of the windows (few enough to be broadcast) stands in the texts."""
    shingles = write_table(_shingles(windows), "shingles")
    sizes = [row["size"] for row in shingles.select("size").distinct().orderBy("size").collect()]
    places = _places(texts, sizes)
    counts = write_table(places.join(F.broadcast(shingles.select("shingle").distinct()), "shingle")
                         .groupBy("shingle").agg(F.count("*").alias("n")), "shingle-counts")
    # A shingle without a count stands nowhere, and neither does its window.
    rarest = (shingles.join(counts, "shingle", "left").groupBy("window_id")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rare"))
              .where("rare.n > 0").join(windows, "window_id").select("window_id", "window", "rare.shingle", "rare.offset"))
    start = F.col("place") - F.col("offset")
    fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
    return (places.join(F.broadcast(rarest), "shingle").where(fits & same)
            .select(*_KEY, start.alias("start"), (start + F.size("window")).alias("end"), "window_id"))


def benchmark_leaks(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Find the passages of ``items`` (``item_id, text``) in ``docs`` (``doc_id, text``).

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any window of
    ``window_words`` item words, or a whole shorter item), ``spans`` (those words as merged
    ``start, end`` places, from 0, end exclusive) and ``items`` (sorted ids of the items with such a window).

    Null, empty and wordless texts hold nothing, and wordless items are found nowhere.  Items without an id count
    for ``n_hit`` and ``spans`` only; repeated items are listed once.  Repeated documents each get their full result.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    keyed = docs.select("doc_id", F.xxhash64("doc_id", text).alias("key_a"), F.xxhash64(F.lit(1), text, "doc_id").alias("key_b"),
                        _words(F.col("text")).alias("words"))
    with working_tables(spark) as made:
        windows = write_table(_windows(items, window_words).withColumn("window_id", F.monotonically_increasing_id()), "windows")
        width = F.length(F.concat_ws(" ", "window", "items")) + 100
        total = windows.agg(F.coalesce(F.sum(width), F.lit(0))).first()[0]
        blocks = -(-total // BLOCK_BYTES)
        parts = [windows.where(F.pmod("window_id", F.lit(blocks)) == i) for i in range(blocks)]
        found = [write_table(_occurrences(keyed, part).distinct().join(F.broadcast(part.select("window_id", "items")), "window_id"),
                             "occurrences") for part in parts if blocks == 1 or not part.isEmpty()]
        if not found:
            none = "CAST(array() AS array<{}>)"
            return keyed.select("doc_id", F.size("words").cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                                F.expr(none.format("struct<start: int, end: int>")).alias("spans"),
                                F.expr(none.format("string")).alias("items"))
        leaks = write_table(_merged(reduce(DataFrame.unionByName, found)), "leaks", outlives=made)
    rows = keyed.select("doc_id", *_KEY, F.size("words").cast("long").alias("n_words")).join(leaks, _KEY, "left")
    return rows.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                       F.coalesce("spans", F.array()).alias("spans"), F.coalesce("items", F.array()).alias("items"))


def _merged(found: DataFrame) -> DataFrame:
    """Per text its overlapping occurrences joined to spans, and all their items."""
    ordered = Window.partitionBy(*_KEY).orderBy("start", "end", "window_id")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = (F.coalesce(reached, F.lit(-1)) < F.col("start")).cast("long")
    spans = (found.withColumn("opens", opens)
             .withColumn("span", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*_KEY, "span")
             .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.flatten(F.collect_set("items")).alias("items")))
    return spans.groupBy(*_KEY).agg(
        F.sum(F.col("end") - F.col("start")).cast("long").alias("n_hit"),
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
