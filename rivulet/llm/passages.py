"""Removal of passages that repeat anywhere in the corpus.

A window of ``W`` consecutive words repeats when the same words also start at another place.  Only
places whose word number modulo a period lies in a difference cover are hashed at first: for any
two places some shift below the period brings both onto the cover, so two equal windows always
share an equal short anchor there.  Around repeated anchors all full windows are then compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import hash_words, window_hashes
from rivulet.llm.working import write_table
from rivulet.session import working_tables

WINDOW_WORDS = 50
_WORD = re.compile(rb"[^ \t-\r]+")
# Perfect difference sets: every shift modulo the period is a difference of two members.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16], 31: [0, 1, 3, 8, 12, 18]}


def _cover(window: int) -> tuple[int, np.ndarray, int]:
    """Period, cover and anchor length: the longest period that leaves anchors two fifths of the window."""
    period = max(v for v in COVERS if v == 1 or 5 * (window - v + 1) >= 2 * window)
    member = np.zeros(period, bool)
    member[COVERS[period]] = True
    return period, member, window - period + 1


def _batch(keys: np.ndarray, rows: list[np.ndarray], places: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    def join(parts: list[np.ndarray], kind: type) -> np.ndarray:
        return np.concatenate(parts) if parts else np.empty(0, kind)

    return pa.RecordBatch.from_arrays(
        [pa.array(join(hashes, np.uint64).view(np.int64)), pa.array(keys[join(rows, np.int64)]),
         pa.array(join(places, np.int64).astype(np.int32))], ["hash", "key", "place"])


def _anchors(window: int):
    period, member, size = _cover(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column("key"))
            for words in hash_words(batch.column("text")):
                counts = np.diff(words.first)
                row = np.repeat(np.arange(len(counts)), counts)
                place = np.arange(len(row)) - words.first[row]
                keep = np.flatnonzero(member[place % period] & (place + size <= counts[row]) & (counts[row] >= window))
                hashes = window_hashes(words.hashes, size)
                yield _batch(keys, [words.row + row[keep]], [place[keep]], [hashes[keep]])
    return run


def _windows(window: int):
    """Hashes of the windows that hold a repeated anchor."""
    period, _, _ = _cover(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hits = np.asarray(batch.column("key")), batch.column("places")
            edges, values = np.asarray(hits.offsets), np.asarray(hits.values)
            for words in hash_words(batch.column("text")):
                hashes = window_hashes(words.hashes, window)
                rows, places, found = [], [], []
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                    n, row = b - a - window + 1, words.row + i
                    if n > 0:
                        start = _covered(values[edges[row]:edges[row + 1]] - period + 1, period, n)
                        places.append(start)
                        rows.append(np.full(len(start), row))
                        found.append(hashes[a + start])
                yield _batch(keys, rows, places, found)
    return run


def _covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Places below ``n`` that lie in a run of ``size`` from one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.clip(starts, 0, n), 1)
    np.add.at(change, np.clip(starts + size, 0, n), -1)
    return np.flatnonzero(np.cumsum(change[:-1]) > 0)


def _joined(text: bytes, stays: np.ndarray) -> bytes:
    """The words that stay, joined by one space."""
    return b" ".join(compress(text.split(), stays.tolist()))


def _spaced(text: bytes, stays: np.ndarray) -> bytes:
    """``text`` without the words that go and the white space right behind each; all other white space stays."""
    starts = [word.start() for word in _WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(stays, prepend=False, append=False)).tolist()  # where a run of words that stay begins or ends
    return text[:starts[0]] + b"".join(text[starts[a]:starts[b]] for a, b in zip(edges[::2], edges[1::2]))


def _cut(window: int, keep_space: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                text = (text.as_py() or "").encode()
                stays = np.ones(len(text.split()), bool)
                if places.is_valid:
                    stays[_covered(np.asarray(places.values), window, len(stays))] = False
                counts.append(len(stays))
                removed.append(len(stays) - np.count_nonzero(stays))
                kept.append((_spaced if keep_space else _joined)(text, stays).decode())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.string()), pa.array(counts, pa.int64()),
                                              pa.array(removed, pa.int64())], ["row", "kept_text", "n_words", "n_removed"])
    return run


def _repeated(places: DataFrame) -> DataFrame:
    """Per text the places whose hash occurs more than once.

    The repeated hashes are written first: the join then shuffles both sides anew, which lets Spark split
    the tasks of very frequent hashes.
    """
    often = write_table(places.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "often")
    return places.join(often, "hash").groupBy("key").agg(F.collect_list("place").alias("places"))


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS, keep_space: bool = False) -> DataFrame:
    """Cut out every word that lies in a window of ``window_words`` words found at any other place.

    Returns one row per row of ``docs``: ``row`` (a struct of its columns, which may have any
    names beside ``text``), ``kept_text`` (the words left, joined by one space, or with ``keep_space`` with the
    white space that stood before and between them), ``n_words`` and ``n_removed``.  Windows are judged on the texts as given: all copies of a passage go.
    A null or blank text has no words; a row that is there twice repeats itself.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["text"].cast("string").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("row.doc_id", "text") if "doc_id" in docs.columns else F.xxhash64("text"))
    texts = rows.select("key", "text")
    listed = "hash long, key long, place int"
    with working_tables(docs.sparkSession) as made:
        anchors = write_table(texts.mapInArrow(_anchors(window_words), listed), "anchors")
        hits = write_table(_repeated(anchors), "hits")
        windows = write_table(texts.join(hits, "key").mapInArrow(_windows(window_words), listed), "windows")
        repeats = write_table(_repeated(windows), "repeats", outlives=made)
    return rows.join(repeats, "key", "left").select("row", "text", "places").mapInArrow(
        _cut(window_words, keep_space), f"row {rows.schema['row'].dataType.simpleString()}, kept_text string, n_words long, n_removed long")
