"""Alignment of two tokenizers on the same texts, by sparse products of token matrices.

A token is a row of bytes.  The first tokenizer's matrix A (tokens by bytes) times the transposed second one (bytes
by tokens) links the tokens that overlap; each entry says in how many bytes.  Where tokens of both end together a
group ends: the product of the matrices of tokens by groups links all tokens of a group.  Rows
are kept compressed and multiplied row by row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rivulet.llm.token_files import WordEncoder
from rivulet.llm.working import write_table
from rivulet.session import working_tables

SLICE_BYTES = 1 << 20  # text aligned at once; a longer text makes a slice of its own
FREQUENT_PAIRS = 500_000  # id pairs with more than this part of all links are looked up in every task, at most so many

_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]
_ALIGNED = ("doc_id long, row long, " + "".join(f"{c} long, " for c in _COUNTS)
            + "groups_sha256 string, pairs array<long>, times array<long>")


class Rows(NamedTuple):
    """A sparse matrix: the columns of row ``i`` are ``columns[starts[i]:starts[i + 1]]``, in ascending order."""

    starts: np.ndarray
    columns: np.ndarray


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_product(left: Rows, right: Rows) -> tuple[Rows, np.ndarray]:
    """``left`` times ``right`` and the entries' values: each row merges the rows of ``right`` that it names.

    These have to come in ascending order, as they do where both matrices follow the text.
    """
    sizes = np.diff(right.starts)[left.columns]
    ends = _starts(sizes)
    gathered = right.columns[np.arange(ends[-1]) + np.repeat(right.starts[left.columns] - ends[:-1], sizes)]
    edges = ends[left.starts]
    fresh = np.ones(len(gathered) + 1, bool)
    fresh[1:-1] = gathered[1:] != gathered[:-1]
    fresh[edges] = True
    places = np.flatnonzero(fresh)
    return Rows(np.searchsorted(places, edges), gathered[places[:-1]]), np.diff(places)


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible ones for themselves, others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level BPE tokenizer (first) and a piece model (second), with the bytes that their ids stand for."""

    def __init__(self, byte_file: str, piece_file: str):
        self.encoder = WordEncoder(byte_file)
        self.encoder.tokenizer.encode_special_tokens = True  # the names of special tokens in a text are plain text
        self.encoder.special = []
        self.model = SentencePieceProcessor(model_file=piece_file)
        alphabet, vocabulary = _byte_alphabet(), self.encoder.tokenizer.get_vocab()
        first = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            first[i] = bytes(alphabet.get(c, 0) for c in token)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        second = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                  for i, name in enumerate(names)]
        self.spelled = [pa.array(s, pa.large_binary()) for s in (first, second)]
        self.sizes = [np.array([len(x) for x in s]) for s in (first, second)]
        ends = ((first, ",|"), (second, ",;"))  # ids as text, before another id of the group and as its last
        self.written = pa.array([f"{i}{mark}" for ids, marks in ends for i in range(len(ids)) for mark in marks], pa.large_string())

    @classmethod
    def of(cls, *files: str) -> TokenizerPair:
        """The process's pair for these files: words met by earlier tasks stay known.

        Kept in an attribute that only workers set, as a task's copy of the class brings its own values of all others.
        """
        if getattr(cls, "latest", (None,))[0] != files:
            cls.latest = files, cls(*files)
        return cls.latest[1]

    def encode(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both tokenizers' ids of all texts, and the texts' edges in them.

        A text is empty for both where the bytes of either's tokens are not the text after a space.
        """
        spaced = pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type)).cast(pa.large_binary())
        a = self.encoder.encode(spaced.cast(pa.string()))
        b = self.model.encode(texts.to_pylist(), num_threads=1)
        ids = [np.asarray(a.values), np.fromiter(chain.from_iterable(b), np.int32)]
        edges = [np.asarray(a.offsets).astype(np.int64), _starts(np.array([len(x) for x in b], np.int64))]
        ids[0], edges[0] = ids[0][edges[0][0]:edges[0][-1]], edges[0] - edges[0][0]
        same = np.asarray(pc.greater(pc.binary_length(texts), 0)).astype(bool)
        for side in range(2):
            spelled = self.spelled[side].take(pa.array(ids[side]))
            ends = np.frombuffer(spelled.buffers()[1], np.int64)[:len(spelled) + 1] if len(spelled) else np.zeros(1, np.int64)
            joined = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends[edges[side]]), spelled.buffers()[2]])
            same &= np.asarray(pc.equal(joined, spaced)).astype(bool)
        if not same.all():
            sizes = [np.diff(e) for e in edges]
            ids = [i[np.repeat(same, n)] for i, n in zip(ids, sizes)]
            edges = [_starts(n * same) for n in sizes]
        return ids, edges


class Alignment(NamedTuple):
    """Tokens of some texts in one row: per side their ids, the texts' edges in them and each token's group."""

    ids: list[np.ndarray]
    edges: list[np.ndarray]
    groups: list[np.ndarray]
    links: Rows


def align(pair: TokenizerPair, texts: pa.Array) -> Alignment:
    """Encode the texts with both tokenizers, and find groups and overlaps."""
    ids, edges = pair.encode(texts)
    sizes = [size[i] for size, i in zip(pair.sizes, ids)]
    bytes_of = [_starts(s) for s in sizes]
    n = int(bytes_of[0][-1])
    ending = np.zeros((2, n + 1), bool)
    for side in range(2):
        ending[side, bytes_of[side][1:]] = True
    group = np.cumsum(ending[0] & ending[1])  # groups that have ended up to each place between bytes
    groups = [group[b[:-1]] for b in bytes_of]
    owners = Rows(np.arange(n + 1), np.repeat(np.arange(len(ids[1])), sizes[1]))
    links, _ = row_product(Rows(bytes_of[0], np.arange(n)), owners)
    return Alignment(ids, edges, groups, links)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_string()).fill_null("")
        ends = np.cumsum(np.asarray(pc.binary_length(texts)) + 1)
        row = 0
        while row < len(texts):
            done = ends[row - 1] if row else 0
            until = max(row + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
            yield batch.column("doc_id").slice(row, until - row), texts.slice(row, until - row)
            row = until


def _written_groups(pair: TokenizerPair, found: Alignment) -> list[str]:
    """Digest of each text's groups written as ``a,a|b;a|b,b``; an empty string where there are none."""
    sizes = [np.bincount(g, minlength=int(found.groups[0][-1]) + 1 if len(g) else 0) for g in found.groups]
    before = [_starts(s) for s in sizes]
    (a, b), (ga, gb) = found.ids, found.groups
    codes = np.empty(len(a) + len(b), np.int64)
    first = np.arange(len(a)) + before[1][ga]
    codes[first] = 2 * a + (np.arange(1, len(a) + 1) == before[0][ga + 1])
    codes[np.arange(len(b)) + before[0][gb + 1]] = (
        2 * len(pair.sizes[0]) + 2 * b + (np.arange(1, len(b) + 1) == before[1][gb + 1]))
    text = pair.written.take(pa.array(codes))
    if not len(codes):
        return [""] * (len(found.edges[0]) - 1)
    edges = np.frombuffer(text.buffers()[1], np.int64)[found.edges[0] + found.edges[1]]
    data = memoryview(text.buffers()[2])
    return [hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(edges[:-1], edges[1:])]


def _aligned(byte_file: str, piece_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, row = TokenizerPair.of(byte_file, piece_file), TaskContext.get().partitionId() << 40
        for doc_ids, texts in _slices(batches):
            found = align(pair, texts)
            (a, b), (edges, b_edges), (ga, gb) = found.ids, found.edges, found.groups
            n, n_b = len(texts), len(pair.sizes[1])
            link_sizes = np.diff(found.links.starts)
            link_edges = found.links.starts[edges]
            # all tokens of a group are linked; a token's row in that product is as long as the other side of its group
            shared = _starts(np.bincount(gb, minlength=1)[ga])[edges]
            coded = np.repeat(a.astype(np.int64), link_sizes) * n_b + b[found.links.columns]
            text_of = np.repeat(np.arange(n), np.diff(link_edges))
            span = len(pair.sizes[0]) * n_b
            keys, times = np.unique(text_of * span + coded, return_counts=True)
            lists = pa.array(np.searchsorted(keys, np.arange(n + 1) * span).astype(np.int32))
            ends = np.concatenate([[0], ga + 1])
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(row + np.arange(n)), pa.array(np.diff(edges)), pa.array(np.diff(b_edges)),
                 pa.array(np.diff(ends[edges])), pa.array(np.diff(link_edges)), pa.array(np.diff(shared)),
                 pa.array(_written_groups(pair, found), pa.string()),
                 pa.ListArray.from_arrays(lists, pa.array(keys % span)), pa.ListArray.from_arrays(lists, pa.array(times))],
                ["doc_id", "row", *_COUNTS, "groups_sha256", "pairs", "times"])
            row += n
    return run


def _pair_links(aligned: DataFrame) -> DataFrame:
    return (aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("entry"))
            .select("row", F.col("entry.pairs").alias("pair"), F.col("entry.times").alias("times")))


def _counted(aligned: DataFrame, n_second: int) -> DataFrame:
    """Per pair of ids its links in all texts, and whether no other pair with the same second id has more."""
    counts = write_table(_pair_links(aligned).groupBy("pair").agg(F.sum("times").alias("n")), "pair-counts")
    second = (F.col("pair") % n_second).alias("second")
    most = counts.groupBy(second).agg(F.max("n").alias("most"))  # no more rows than the second vocabulary
    return counts.withColumn("second", second).join(F.broadcast(most), "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> tuple[DataFrame, int]:
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    second = SentencePieceProcessor(model_file=piece_file).get_piece_size()
    return write_table(rows.mapInArrow(_aligned(byte_file, piece_file), _ALIGNED), "aligned"), second


def linked_ids(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How often the tokenizers' ids overlap in all of ``docs``: ``a_id, b_id, n_links, best``.

    ``best`` marks the first tokenizer's ids that overlap most often with a second one's, ties included.
    """
    aligned, second = _align_documents(docs, byte_file, piece_file)
    return _counted(aligned, second).select(F.expr(f"CAST(pair DIV {second} AS int)").alias("a_id"),
                                            (F.col("pair") % second).cast("int").alias("b_id"), F.col("n").alias("n_links"), "best")


def alignment_report(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align every text of ``docs`` (``doc_id, text``) as encoded by a byte-level tokenizer and by a piece model.

    Returns one row per row of ``docs``: ``doc_id``; ``n_a``, ``n_b`` (tokens); ``n_groups``; ``n_links`` (pairs of overlapping tokens);
    ``n_best`` (links whose id pair is its second id's most frequent one in the corpus) and ``count_sum`` (the links of the id
    pairs in the corpus, summed over the text's links); ``groups_sha256`` (of ``a,a|b;a|b,b``); and
    ``n_group_links`` (pairs of tokens in one group).

    The first tokenizer reads the text after a space, because the second puts one there itself.  Null and empty texts, and
    those that either tokenizer changes, have no tokens: zeros and an empty string.  Repeated rows count each time.
    """
    with working_tables(docs.sparkSession) as made:
        aligned, second = _align_documents(docs, byte_file, piece_file)
        counts = write_table(_counted(aligned, second), "pair-table")
        total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        frequent = F.broadcast(counts.where(F.col("n") * FREQUENT_PAIRS > total))
        entries = _pair_links(aligned)
        found = [entries.join(frequent, "pair"), entries.join(frequent, "pair", "left_anti").join(counts, "pair")]
        sums = [part.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                        F.sum(F.col("times") * F.col("n")).alias("count_sum")) for part in found]
        sums = sums[0].union(sums[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        report = aligned.drop("pairs", "times").join(sums, "row", "left").select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")),
            "groups_sha256", "n_group_links")
        return write_table(report, "alignment", outlives=made)
