"""Token files: documents encoded to ids and kept as ORC, ordered by document id.

ORC stores the ids with integer run-length encoding in stripes that can be read in parallel.  Its
row indexes and a Bloom filter on ``doc_id`` let a reader skip stripes and row groups.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.working import shuffle_cleanup
from rivulet.session import run_dir

CACHED_WORDS = 600_000  # encodings a worker process keeps; the first ones met are mostly the frequent ones
ROWS_AT_ONCE = 2_000
WORDS_TO_A_LINE = 100
_ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.row.index.stride": "1000",
                "orc.stripe.size": str(32 << 20), "compression": "zstd"}


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word of a batch at most once.

    Such a tokenizer never makes a token that runs from a visible character into a space, so a text
    cut there encodes piece by piece.  Texts in which white space stands before a space, and texts
    that name a special token, are encoded as they are.  New words go to the tokenizer many to a line; the
    bytes that each token spells tell which ids belong to which word.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.spelled = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes that each id stands for
        self.spelled[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.place: dict[str, int] = {}
        self.ids = np.empty(1 << 20, np.int32)
        self.ends = np.zeros(1 << 16, np.int64)

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The process's encoder for this file: words met by earlier tasks stay known.

        Kept in an attribute that only workers set, as a task's copy of the class brings its own values of all others.
        """
        if getattr(cls, "latest", (None,))[0] != path:
            cls.latest = path, cls(path)
        return cls.latest[1]

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _store(self, at: int, ids: list[list[int]], sizes: np.ndarray) -> int:
        """Keep the ids of some words from place ``at`` on and return the next free place."""
        used, after = int(self.ends[at]), at + len(sizes)
        total = used + int(sizes.sum())
        if total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(max(len(self.ids), total), np.int32)])
        if after >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(max(len(self.ends), len(sizes)), np.int64)])
        self.ids[used:total] = np.fromiter(chain.from_iterable(ids), np.int32, total - used)
        self.ends[at + 1:after + 1] = used + np.cumsum(sizes)
        return after

    def _learn(self, at: int, words: list[str]) -> int:
        """Encode words that follow a space and store them from place ``at`` on."""
        for i in range(0, len(words), 5_000):
            part = words[i:i + 5_000]
            ids = self._encoded([" " + " ".join(part[k:k + WORDS_TO_A_LINE]) for k in range(0, len(part), WORDS_TO_A_LINE)])
            reached = np.cumsum(self.spelled[np.fromiter(chain.from_iterable(ids), np.int64)])
            ends = np.cumsum(np.asarray(pc.binary_length(pa.array(part, pa.string())), np.int64) + 1)
            last = np.searchsorted(reached, ends)
            if last[-1] == len(reached) - 1 and (reached[last] == ends).all():
                sizes = np.diff(last, prepend=-1)
            else:  # a token runs over a word's end
                ids = self._encoded([" " + word for word in part])
                sizes = np.array([len(i) for i in ids])
            at = self._store(at, ids, sizes)
        return at

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null text has none."""
        texts = texts.cast(pa.string()).fill_null("")
        direct = pc.match_substring_regex(texts, r"[\s\x1c-\x1f\x{85}\p{Z}](?: |$)")
        for token in self.special:
            direct = pc.or_(direct, pc.match_substring(texts, token))
        encoded = self._by_words(pc.if_else(direct, "", texts))
        odd = np.flatnonzero(direct.to_numpy(zero_copy_only=False))
        if not len(odd):
            return encoded
        whole = [pa.array(self._encoded(texts.take(pa.array(odd[k:k + 20])).to_pylist()), encoded.type)
                 for k in range(0, len(odd), 20)]  # a few at a time: the tokenizer's own results are large
        order = np.arange(len(texts))
        order[odd] = len(texts) + np.arange(len(odd))
        return pa.concat_arrays([encoded, *whole]).take(pa.array(order))

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        pieces = pc.split_pattern(texts, " ")
        starts = np.concatenate([[0], np.cumsum(np.asarray(pieces.value_lengths()), dtype=np.int64)])
        pieces = pieces.flatten()
        spaced = np.ones(len(pieces), bool)
        spaced[starts[:-1]] = False  # all but a text's first piece follow a space
        coded = pc.dictionary_encode(pieces.filter(pa.array(spaced)))
        words = coded.dictionary.to_pylist()
        where = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        unknown, known = np.flatnonzero(where < 0), len(self.place)
        new = [words[i] for i in unknown.tolist()]
        where[unknown] = known + np.arange(len(new))
        free = self._learn(known, new)
        firsts = self._encoded(pieces.take(pa.array(starts[:-1])).to_pylist())
        self._store(free, firsts, np.array([len(f) for f in firsts], np.int64))
        at = np.empty(len(pieces), np.int64)
        at[spaced], at[~spaced] = where[np.asarray(coded.indices)], free + np.arange(len(firsts))
        kept = new[:max(0, CACHED_WORDS - known)]  # what lies behind them is overwritten by the next batch
        self.place.update(zip(kept, range(known, known + len(kept))))
        sizes = self.ends[at + 1] - self.ends[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(len(sizes) and ends[-1]) + np.repeat(self.ends[at] - ends + sizes, sizes)]
        edges = np.concatenate([[0], ends])[starts]
        return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids))


def encode_documents(batches: Iterator[pa.RecordBatch], tokenizer_file: str,
                     end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For some rows at a time: document ids, the ids of all texts with ``end_id`` after each, and the texts' edges in them."""
    encoder = WordEncoder.of(tokenizer_file)
    for batch in batches:
        for row in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(row, ROWS_AT_ONCE)
            ids = encoder.encode(rows.column("text"))
            edges = np.asarray(ids.offsets).astype(np.int64)
            values = np.insert(np.asarray(ids.values)[edges[0]:edges[-1]], edges[1:] - edges[0], end_id)
            yield rows.column("doc_id"), values, edges - edges[0] + np.arange(len(edges))


def _encode(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for doc_ids, values, edges in encode_documents(batches, tokenizer_file, end_id):
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(np.full(len(doc_ids), part, np.int32)), pa.array(start + edges[:-1]),
                 pa.array(np.diff(edges)), pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values))],
                ["doc_id", "part", "part_start", "n_tokens", "ids"])
            start += int(edges[-1])
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text of ``docs`` (``doc_id, text``), append ``end_id`` and write ORC files under ``path``.

    Rows are in ascending ``doc_id`` order within and across files (column ``part`` gives the order of
    files); rows without an id come first, repeated ids stay side by side, a null text has only the end id.
    """
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    encoded = ordered.mapInArrow(_encode(tokenizer_file, end_id),
                                 "doc_id long, part int, part_start long, n_tokens long, ids array<int>")
    with shuffle_cleanup(docs.sparkSession):
        encoded.write.options(**_ORC_OPTIONS).orc(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        edges, values = np.asarray(ids.offsets), np.asarray(ids.values)
        sums = [zlib.crc32(values[a:b].astype("<u4")) for a, b in zip(edges[:-1], edges[1:])]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")),
                                          pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before this one."""
    rows = spark.read.schema("doc_id long, part int, part_start long, n_tokens long, ids array<int>").orc(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row for each file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    return rows.join(F.broadcast(firsts), "part").select(
        "doc_id", (F.col("first") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def token_file_digests(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write ``docs`` as token files, read them back and return ``doc_id, start, n_tokens, ids_crc32``.

    ``ids_crc32`` is the unsigned checksum of a document's ids as little-endian 32-bit integers.
    """
    path = run_dir(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer_file, end_id)
    return read_token_files(docs.sparkSession, path).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
