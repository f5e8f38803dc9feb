"""Near-duplicate documents: MinHash bands propose pairs, parity bitmaps screen them, full sets decide.

A document's set holds its distinct word shingles.  Samples of the set's smallest hashes make
band keys, equal for similar sets with high probability.  Folded into a small parity bitmap (an odd sketch), the samples also
estimate how similar two sets are: likely pairs are compared first, on their whole texts.  Most unlikely
pairs then lie in one group already.  The others are compared, too, unless a second bitmap, of the whole set, rules them out: two of
these never differ in more bits than the sets differ in shingles, so no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.words import hash_words, mix, window_hashes
from rivulet.llm.working import join_groups, write_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS, ROWS = 50, 7  # a pair at 0.8 shares no band with probability 8e-6
PARITY_WORDS = 16  # 1024 bits of the whole set
SKETCH_WORDS = 8  # 512 bits of the samples

_PARITY = [f"p{i}" for i in range(PARITY_WORDS)]
_SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]
_SIGNATURE = ("doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, "
              + ", ".join(f"{c} long" for c in [*_PARITY, *_SKETCH]))


def shingle_sets(texts: pa.ChunkedArray | pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z folded; a shorter text is one shingle."""
    for words in hash_words(texts, fold_case=True):
        runs = window_hashes(words.hashes, size)
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            else:
                yield window_hashes(words.hashes[a:b], b - a) if b > a else np.empty(0, np.uint64)


def _samples(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each hash function, a block of shingles at a time."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    best = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 512):
        np.minimum(best, (short[i:i + 512] * factors + shifts).min(axis=0), out=best)
    return best


def _flipped(positions: np.ndarray, words: int) -> np.ndarray:
    """Bitmap of ``words`` longs in which each position has flipped a bit."""
    flips = np.bincount((positions % np.uint64(64 * words)).astype(np.int64), minlength=64 * words)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(7)
        k = BANDS * ROWS
        factors = rng.integers(0, 1 << 32, k, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
        shifts = rng.integers(0, 1 << 32, k, dtype=np.uint64).astype(np.uint32)
        salts = rng.integers(1, 1 << 63, k, dtype=np.uint64)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            counts, digests = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            bands = np.zeros((n, BANDS), np.uint64)
            bitmaps = np.zeros((n, PARITY_WORDS + SKETCH_WORDS), np.int64)
            for i, s in enumerate(shingle_sets(batch.column("text"), size)):
                if len(s):
                    counts[i] = len(s)
                    digests[i] = s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s))
                    samples = mix(_samples(s, factors, shifts).astype(np.uint64) ^ salts)
                    bands[i] = mix(samples.reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64))
                    bitmaps[i] = np.concatenate([_flipped(s, PARITY_WORDS), _flipped(samples, SKETCH_WORDS)])
            ends = pa.array(np.arange(0, (n + 1) * BANDS, BANDS, dtype=np.int32))
            columns = [batch.column("doc_id"), pa.array(counts), *(pa.array(d) for d in digests.view(np.int64).T.copy()),
                       pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64))),
                       *(pa.array(m) for m in bitmaps.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "bands", *_PARITY, *_SKETCH])
    return run


def _similar(size: int, percent: int):
    """Keep the pairs whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(shingle_sets(batch.column("text_a"), size),
                                           shingle_sets(batch.column("text_b"), size))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = 100 * both >= percent * (len(x) + len(y) - both) and both > 0
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def _differing(columns: list[str]) -> Column:
    return reduce(lambda x, y: x + y, (F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in columns))


def _likely(percent: int) -> Column:
    """Whether the odd sketches of ``x`` and ``y`` estimate at least the similarity.

    Of k samples k * (1 - s) differ; each flips a bit in either sketch, and bits flipped twice are clear again.
    """
    bits, flips = 64 * SKETCH_WORDS, 2 * BANDS * ROWS * (100 - percent) / 100
    return _differing(_SKETCH) <= math.ceil(bits / 2 * (1 - (1 - 2 / bits) ** flips))


def _close(percent: int) -> Column:
    """Whether the bitmaps of ``x`` and ``y`` allow the similarity: sets with n and m shingles may
    differ in (n + m) * (1 - s) / (1 + s) of them."""
    return _differing(_PARITY) * (100 + percent) <= (F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - percent)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked when their shingle sets share at least ``similarity_percent`` of their
    union; ``component_id`` is the smallest id reachable by links and ``kept`` marks that document.

    Equal sets are collapsed first.  In each band's bucket every member is compared with the
    members of lowest and highest id where the sketches call them similar; buckets whose members are then still in several
    components get all their remaining pairs across components compared, so no component is left split by a
    bucket's size or by a poor estimate.  Texts that are null, empty or blank have an empty set and link with nothing.
    Rows repeated with one id count as one document; rows without an id are kept and link with nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = write_table(texts.mapInArrow(_signatures(shingle_words), _SIGNATURE), "signatures")
    named = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    sets = signed.select("doc_id", "n_shingles", "set_a", "set_b")
    members = write_table(
        join_groups(sets.where("n_shingles > 0"), firsts, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", "first_id")
        .union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.lit(None).cast("long"))), "copies")
    heads = write_table(named.join(members.where("doc_id = first_id").select("doc_id").distinct(), "doc_id")
                        .dropDuplicates(["doc_id"]), "heads")

    keys = heads.select("doc_id", F.explode("bands").alias("band"))
    buckets = (keys.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"),
                                        F.max("doc_id").alias("high")).where("n > 1").drop("n"))
    placed = write_table(join_groups(keys, buckets, "band"), "buckets")
    sketches = heads.select("doc_id", *_SKETCH)

    ends = placed.select("doc_id", F.explode(F.array("low", "high")).alias("end")).where("doc_id <> end")
    pairs = ends.select(F.least("doc_id", "end").alias("a"), F.greatest("doc_id", "end").alias("b")).distinct()
    likely = (pairs.join(sketches.alias("x"), F.col("a") == F.col("x.doc_id"))
              .join(sketches.alias("y"), F.col("b") == F.col("y.doc_id"))
              .where(_likely(similarity_percent)).select("a", "b"))
    tested = write_table(likely, "pairs")
    links = _confirm(tested, texts, shingle_words, similarity_percent)
    groups = write_table(connected_components(links), "groups")

    labelled = (placed.select("band", "doc_id").join(groups, F.col("doc_id") == F.col("node"), "left")
                .select("band", "doc_id", F.coalesce("component", "doc_id").alias("group")))
    labelled = write_table(labelled, "labelled")
    split = labelled.groupBy("band").agg(F.min("group").alias("p"), F.max("group").alias("q")).where("p < q")
    open_rows = write_table(join_groups(labelled, split.select("band"), "band").join(heads.drop("set_a", "set_b", *_SKETCH), "doc_id"),
                            "open")
    first_shared = F.element_at(F.array_intersect("x.bands", "y.bands"), 1)  # a pair is met once, not once a band
    across = (open_rows.alias("x").join(open_rows.alias("y"), (F.col("x.band") == F.col("y.band"))
                                        & (F.col("x.group") < F.col("y.group")) & _close(similarity_percent)
                                        & (first_shared == F.col("x.band")))
              .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
              .distinct().join(tested, ["a", "b"], "left_anti"))
    more = _confirm(write_table(across, "pairs"), texts, shingle_words, similarity_percent)
    found = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))  # as good as the links they came from
    groups = connected_components(found.union(more))

    return (members.join(groups, F.col("first_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    sides = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return write_table(sides.select("a", "b", "text_a", "text_b")
                       .mapInArrow(_similar(size, percent), "a long, b long"), "links")
