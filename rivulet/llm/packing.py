"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.token_files import encode_documents

CAPACITIES = (1024, 2048, 4096, 8192)
SEQUENCE_COST = 64  # what a sequence costs beside its tokens, in tokens
BLOCK_PIECES = 200_000  # pieces packed together
BLOCK_TOKENS = 4_000_000  # tokens packed together where a task holds the tokens themselves

_SCHEMA = "sequence_id string, capacity int, used int, pieces array<struct<doc_id:long,start:long,length:int>>"
_PIECES = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32())]))


def pack(lengths: Sequence[int], capacities: Sequence[int], sequence_cost: int = SEQUENCE_COST) -> list[tuple[int, list[int]]]:
    """Best-fit decreasing over several bin sizes; returns (capacity, items) of each bin.

    An item goes into the open bin that it fills most tightly.  If none holds it, the bin size of least cost is opened:
    its price less what its free room is worth, which is the lowest price of a token anywhere,
    for as many tokens as are still to be placed.  At the end each bin shrinks to the smallest size that holds its items.
    """
    sizes = sorted(capacities)
    worth = min((c + sequence_cost) / c for c in sizes)
    left, rooms, bins = sum(lengths), [], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[i]
        left -= size
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, no = rooms.pop(at)
        else:
            fitting = [c for c in sizes if c >= size]
            room = min(fitting, key=lambda c: (c + sequence_cost - worth * min(c - size, left), c))
            no = len(bins)
            bins.append([])
        bins[no].append(i)
        if room > size:
            insort(rooms, (room - size, no))
    used = [sum(lengths[i] for i in items) for items in bins]
    return [(sizes[bisect_left(sizes, u)], items) for u, items in zip(used, bins)]


def _pieces(ids: pa.Array, lengths: np.ndarray, most: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut lengths over ``most`` into pieces: document ids, starts and lengths of all pieces."""
    counts = -(-lengths // most)
    row = np.repeat(np.arange(len(lengths)), counts)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * most
    return ids.take(pa.array(row)), start, np.minimum(lengths[row] - start, most)


def _gather(tokens: np.ndarray, length: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The tokens of pieces that lie one after another, with the pieces in another order."""
    first, moved = np.cumsum(length) - length, length[order]
    return tokens[np.arange(len(tokens)) + np.repeat(first[order] - np.cumsum(moved) + moved, moved)]


def _pack_blocks(capacities: Sequence[int], sequence_cost: int, tokenizer_file: str | None = None, end_id: int = 0):
    def sequences(block: list[tuple], name: str) -> pa.RecordBatch:
        ids = pa.concat_arrays([b[0] for b in block])
        start, length = (np.concatenate([b[k] for b in block]) for k in (1, 2))
        bins = pack(length.tolist(), capacities, sequence_cost)
        order = np.array([i for _, items in bins for i in items], np.int64)
        edges = np.concatenate([[0], np.cumsum([len(items) for _, items in bins])]).astype(np.int32)
        used = np.add.reduceat(length[order], edges[:-1])
        pieces = pa.StructArray.from_arrays([ids.take(pa.array(order)), pa.array(start[order]),
                                             pa.array(length[order].astype(np.int32))], fields=list(_PIECES.value_type))
        columns = {"sequence_id": pa.array([f"{name}-{i}" for i in range(len(bins))]),
                   "capacity": pa.array([c for c, _ in bins], pa.int32()), "used": pa.array(used.astype(np.int32)),
                   "pieces": pa.ListArray.from_arrays(pa.array(edges), pieces)}
        if tokenizer_file:
            ids = _gather(np.concatenate([b[3] for b in block]), length, order)
            ends = np.concatenate([[0], np.cumsum(used)]).astype(np.int32)
            columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))
        return pa.RecordBatch.from_pydict(columns)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        if tokenizer_file:
            for doc_ids, tokens, edges in encode_documents(batches, tokenizer_file, end_id):
                yield *_pieces(doc_ids, np.diff(edges), max(capacities)), tokens
        else:
            for batch in batches:
                yield _pieces(batch.column("doc_id"), np.asarray(batch.column("length")).astype(np.int64), max(capacities))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, held, tokens, done = TaskContext.get().partitionId(), [], 0, 0, 0
        for pieces in measured(batches):
            block.append(pieces)
            held += len(pieces[1])
            tokens += len(pieces[3]) if tokenizer_file else 0
            if held >= BLOCK_PIECES or tokens >= BLOCK_TOKENS:
                yield sequences(block, f"{part}-{done}")
                block, held, tokens, done = [], 0, 0, done + 1
        if held:
            yield sequences(block, f"{part}-{done}")
    return run


def pack_documents(docs: DataFrame, length: Column | None = None, capacities: Sequence[int] = CAPACITIES,
                   sequence_cost: int = SEQUENCE_COST) -> DataFrame:
    """Return training sequences that hold every token of ``docs`` once.

    ``length`` gives a document's tokens; by default they are its UTF-8 bytes and an end mark, as byte-level
    models read them.  Each row is a sequence: ``sequence_id``, its permitted length ``capacity``, the tokens ``used``
    and its ``pieces`` (document, first token, tokens).  Documents longer than the longest sequence
    are cut into pieces.  Each task packs its own documents, so nothing is shuffled; an empty or null text has only
    its end mark and a length of null or below one takes no room and no place.
    """
    if length is None:
        length = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 1
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), length.cast("long").alias("length"))
    return measured.where("length > 0").mapInArrow(_pack_blocks(tuple(capacities), sequence_cost), _SCHEMA)


def pack_texts(docs: DataFrame, tokenizer_file: str, end_id: int, capacities: Sequence[int] = CAPACITIES,
               sequence_cost: int = SEQUENCE_COST) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id, text``), add ``end_id`` and pack the tokens as ``pack_documents`` does.

    Each sequence also has its tokens as ``ids``, piece after piece, so it can be trained on as it is.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_pack_blocks(tuple(capacities), sequence_cost, tokenizer_file, end_id), _SCHEMA + ", ids array<int>")
