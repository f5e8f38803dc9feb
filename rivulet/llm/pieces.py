"""Subword pieces: the n best segmentations of whole texts, and texts from pieces.

A text's pieces form a lattice from its start to its end.  A forward pass gives each place the best
score of any path up to it.  A backward A* search then uses these scores as exact estimates, so it finds
complete paths in order of their score.  No piece runs from a letter into a following space, so the lattice
falls apart into words: each distinct word is searched once and the words' results are combined.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

N_BEST = 4
CACHED_WORDS = 300_000  # words a worker process keeps; beyond it the store starts anew
SLICE_BYTES = 2 << 20  # text segmented at once; a longer text makes a slice of its own
LONG_WORD = 64  # characters
SPACE = "▁"
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_SWAPPED = str.maketrans(f" {SPACE}", f"{SPACE} ")  # in a word, a plain space stands for the mark as a character of the text

_ALTERNATIVES = "array<struct<score:double,changes:array<struct<word:int,ids:array<int>>>>>"


class PieceModel:
    """Pieces and their log-probabilities from a model file.

    A file of merges holds ranks instead of probabilities; these follow Zipf's law then.  Characters that no piece
    covers are written as bytes, each less likely than any piece.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.names = [model.id_to_piece(i) for i in every]
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        scores = {i: model.get_score(i) for i in plain}
        if all(s == int(s) for s in scores.values()):
            total = math.log(sum(1 / (2.7 - s) for s in scores.values()))
            scores = {i: -math.log(2.7 - s) - total for i, s in scores.items()}
        self.pieces = {self.names[i]: (scores[i], (i,)) for i in plain}
        self.prefixes = {name[:k] for name in self.pieces for k in range(1, len(name) + 1)}
        self.bytes = {int(self.names[i][3:5], 16): i for i in every if model.is_byte(i)}
        self.values = {i: b for b, i in self.bytes.items()}
        self.byte_score = min(scores.values()) - 3
        self._grow_tree()
        self._forget()

    @classmethod
    def of(cls, path: str) -> PieceModel:
        """The process's model for this file: words met by earlier tasks stay known.

        Kept in an attribute that only workers set, as a task's copy of the class brings its own values of all others.
        """
        if getattr(cls, "latest", (None,))[0] != path:
            cls.latest = path, cls(path)
        return cls.latest[1]

    def _forget(self) -> None:
        """Start an empty store: a word's number, its ids in one array with all others, its score and gap."""
        self.place: dict[str, int] = {}
        self.ids, self.ends = np.empty(1 << 18, np.int32), np.zeros(1 << 16, np.int64)
        self.rated = np.zeros((2, 1 << 16))

    def _store(self, words: list[str], ids: np.ndarray, sizes: np.ndarray, score: np.ndarray, gap: np.ndarray) -> None:
        known, used = len(self.place), int(self.ends[len(self.place)])
        after, total = known + len(words), used + len(ids)
        if total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(max(len(self.ids), total), np.int32)])
        if after >= len(self.ends):
            more = max(len(self.ends), after)
            self.ends = np.concatenate([self.ends, np.zeros(more, np.int64)])
            self.rated = np.hstack([self.rated, np.zeros((2, more))])
        self.ids[used:total] = ids
        self.ends[known + 1:after + 1] = used + np.cumsum(sizes)
        self.rated[:, known:after] = score, gap
        self.place.update(zip(words, range(known, after)))

    def best(self, word: str) -> tuple[tuple[int, ...], float, float]:
        """A known word's best segmentation, its score and how far the second best falls behind."""
        at = self.place[word]
        return tuple(self.ids[self.ends[at]:self.ends[at + 1]].tolist()), *self.rated[:, at].tolist()

    def _from(self, word: str, i: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """Pieces that start at place ``i``: their end, score and ids."""
        if word[i] not in self.pieces:
            spelled = (SPACE if word[i] == " " else word[i]).encode("utf-8", "surrogatepass")
            yield i + 1, self.byte_score * len(spelled), tuple(self.bytes[b] for b in spelled)
        for j in range(i + 1, len(word) + 1):
            part = word[i:j]
            if part not in self.prefixes:
                return
            found = self.pieces.get(part)
            if found:
                yield j, found[0], found[1]

    def viterbi(self, word: str) -> tuple[tuple[int, ...], float, float]:
        """Best segmentation, its score, and how far the second best falls behind."""
        n = len(word)
        first, second, back = [0.0] + [-math.inf] * n, [-math.inf] * (n + 1), [None] * (n + 1)
        for i in range(n):
            here, other = first[i], second[i]
            for j, score, ids in self._from(word, i):
                if here + score > first[j]:
                    second[j] = max(first[j], other + score)
                    first[j], back[j] = here + score, (i, ids)
                elif here + score > second[j]:
                    second[j] = here + score
        path, at = [], n
        while at:
            at, ids = back[at]
            path.append(ids)
        return tuple(i for ids in reversed(path) for i in ids), first[n], first[n] - second[n]

    def _grow_tree(self) -> None:
        """The prefixes of all pieces as sorted arrays: a step is a prefix's number and the next character.

        Characters written as one byte, such as line ends, count as pieces here.
        """
        spelled = {chr(b): (self.byte_score, (i,)) for b, i in self.bytes.items() if b < 128 and chr(b) != " "}
        known = spelled | self.pieces
        self.covered = {name for name in known if len(name) == 1}
        prefixes = list(self.prefixes | self.covered)
        number = {"": 0} | {prefix: k for k, prefix in enumerate(prefixes, 1)}
        steps = np.array([number[p[:-1]] << 21 | ord(p[-1]) for p in prefixes], np.int64)
        order = np.argsort(steps)
        self.steps, self.leads_to = steps[order], order + 1
        at = np.array([number[piece] for piece in known])
        self.id_at, self.score_at = np.full(len(number), -1), np.full(len(number), -math.inf)
        self.id_at[at] = [ids[0] for _, ids in known.values()]
        self.score_at[at] = [score for score, _ in known.values()]

    def _matches(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece found in a row of characters: start, length and prefix number; ``left`` counts the characters
        from each place to its word's end."""
        place, prefix, k, found = np.flatnonzero(left), np.zeros(np.count_nonzero(left), np.int64), 0, []
        while len(place):
            step = prefix << 21 | codes[place + k]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[at] == step
            place, prefix, k = place[known], self.leads_to[at[known]], k + 1
            piece = self.id_at[prefix] >= 0
            found.append((place[piece], np.full(np.count_nonzero(piece), k), prefix[piece]))
            more = left[place] > k
            place, prefix = place[more], prefix[more]
        return tuple(np.concatenate(part) for part in zip(*found))

    def learn(self, words: list[str]) -> None:
        """Keep the best segmentation of each word: ``viterbi`` for many words at once.

        Very long words and words with characters that take several bytes are searched one by one.
        """
        plain = [w for w in words if len(w) <= LONG_WORD and self.covered.issuperset(w)]
        kept = set(plain) if len(plain) < len(words) else ()
        for word in words if kept != () else ():
            if word not in kept:
                ids, score, gap = self.viterbi(word)
                self._store([word], np.array(ids, np.int32), np.array([len(ids)]), np.array([score]), np.array([gap]))
        if not plain:
            return
        # Each word takes one place more than it has characters: the last is its end.
        codes = np.frombuffer(("\0".join(plain) + "\0").encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, plain), np.int64, len(plain))
        ends = np.cumsum(lengths + 1) - 1
        inside = np.arange(len(codes)) - np.repeat(ends - lengths, lengths + 1)
        start, size, prefix = self._matches(codes, np.repeat(lengths, lengths + 1) - inside)
        first, second = np.where(inside == 0, 0.0, -math.inf), np.full(len(codes), -math.inf)
        back, ids = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
        order = np.argsort(inside[start], kind="stable")
        for k in np.split(order, np.cumsum(np.bincount(inside[start]))[:-1]):  # pieces that start at the same place of their words
            a, b, score = start[k], start[k] + size[k], self.score_at[prefix[k]]
            new, old = first[a] + score, first[b]
            better = new > old
            second[b] = np.where(better, np.maximum(old, second[a] + score), np.maximum(second[b], new))
            first[b] = np.where(better, new, old)
            back[b], ids[b] = np.where(better, size[k], back[b]), np.where(better, self.id_at[prefix[k]], ids[b])
        used, at = np.zeros(len(codes), bool), ends
        while len(at):  # from the ends back to the starts
            used[at] = True
            at = at - back[at]
            at = at[inside[at] > 0]
        cuts = np.cumsum(used)[ends]
        self._store(plain, ids[used], np.diff(cuts, prepend=0), first[ends], first[ends] - second[ends])

    def n_best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations with their scores, best first, by backward A* search."""
        forward, into = [0.0] + [-math.inf] * len(word), [[] for _ in range(len(word) + 1)]
        for i in range(len(word)):
            for j, score, ids in self._from(word, i):
                forward[j] = max(forward[j], forward[i] + score)
                into[j].append((i, score, ids))
        order, found = count(), []
        agenda = [(-forward[-1], next(order), len(word), 0.0, None)]
        while agenda and len(found) < n:
            _, _, at, behind, path = agenda.pop(0)
            if not at:
                ids = []
                while path:
                    own, path = path
                    ids.extend(own)
                found.append((behind, tuple(ids)))
                continue
            agenda += [(-(forward[i] + score + behind), next(order), i, score + behind, (own, path)) for i, score, own in into[at]]
            # An entry counts as much as the best whole path through it, so only as many as are still wanted can matter.
            agenda = heapq.nsmallest(n - len(found), agenda)
        return found

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Each text cut before every run of spaces; a space stands before the first word, too."""
        odd = pc.match_substring_regex(texts, f"  |^ |{SPACE}")
        cut = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        marked = pc.binary_join_element_wise(SPACE, cut.flatten(), "")
        cut = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.asarray(cut.value_lengths()))]), pa.int32()),
                                       marked)
        rows = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        if not len(rows):
            return cut
        order = np.arange(len(texts))
        order[rows] = len(texts) + np.arange(len(rows))
        found = [_WORD.findall(SPACE + t.translate(_SWAPPED)) for t in texts.take(pa.array(rows)).to_pylist()]
        return pa.concat_arrays([cut, pa.array(found, cut.type)]).take(pa.array(order))

    def encode(self, texts: pa.Array, n: int) -> pa.RecordBatch:
        """``ids, score, alternatives`` of each text; a text without characters has no pieces."""
        texts = texts.cast(pa.string()).fill_null("")
        words = self.words(texts)
        starts = np.concatenate([[0], np.cumsum(np.asarray(words.value_lengths()))])
        coded = pc.dictionary_encode(words.flatten())
        names, code = coded.dictionary.to_pylist(), np.asarray(coded.indices)
        new = [name for name in names if name not in self.place]
        if len(self.place) + len(new) > CACHED_WORDS:
            self._forget()
            new = names
        self.learn(new)
        at = np.fromiter(map(self.place.__getitem__, names), np.int64, len(names))
        sizes, gap = self.ends[at + 1] - self.ends[at], self.rated[1, at]
        empty = np.asarray(pc.equal(pc.binary_length(texts), 0))
        used = code[np.repeat(~empty, np.diff(starts))]
        starts = np.concatenate([[0], np.cumsum(np.where(empty, 0, np.diff(starts)))])
        lengths = sizes[used]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        spread = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[at][used] - ends[:-1], lengths)]
        totals = np.concatenate([[0.0], np.cumsum(self.rated[0, at][used])])
        totals = totals[starts[1:]] - totals[starts[:-1]]
        others = [self._others(names, used[a:b], gap[used[a:b]], total, n)
                  for a, b, total in zip(starts[:-1], starts[1:], totals.tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends[starts], pa.int32()), pa.array(spread)), pa.array(totals),
             pa.array(others, pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct(
                 [("word", pa.int32()), ("ids", pa.list_(pa.int32()))])))])))], ["ids", "score", "alternatives"])

    def _others(self, names: list[str], code: np.ndarray, gap: np.ndarray, total: float, n: int) -> list[dict]:
        """The second to n-th best segmentation of a text, as changes to the words of the best one.

        Only the ``n - 1`` words whose second best is closest can change: changing any other word alone is
        already worse than changing each of these.
        """
        near = np.argsort(gap, kind="stable")[:n - 1] if len(gap) < 4 * n else np.argpartition(gap, n - 2)[:n - 1]
        paths = [(0.0, [])]
        for at in near.tolist():
            best, top, _ = self.best(names[code[at]])
            options = [(0.0, [])] + [(top - score, [{"word": at, "ids": ids}]) for score, ids in self.n_best(names[code[at]], n) if ids != best]
            paths = heapq.nsmallest(n, ((loss + more, changes + change) for loss, changes in paths for more, change in options),
                                    key=lambda p: p[0])
        return [{"score": total - loss, "changes": changes} for loss, changes in paths[1:]]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each row of piece ids."""
        edges, values = np.asarray(ids.offsets), np.asarray(ids.values)
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pa.array(self.names).take(pa.array(values))), "")
        texts = pc.utf8_slice_codeunits(pc.replace_substring(joined, SPACE, " "), 1)
        spelled = np.concatenate([[0], np.cumsum(np.isin(values, list(self.values)))])
        rows = np.flatnonzero(spelled[edges[1:]] > spelled[edges[:-1]])
        if not len(rows):
            return texts
        order = np.arange(len(ids))
        order[rows] = len(ids) + np.arange(len(rows))
        found = [b"".join(bytes([self.values[i]]) if i in self.values else self.names[i].replace(SPACE, " ").encode()
                          for i in values[edges[r]:edges[r + 1]].tolist()).decode(errors="replace")[1:] for r in rows]
        return pa.concat_arrays([texts, pa.array(found, pa.string())]).take(pa.array(order))


def _encode(model_file: str, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel.of(model_file)
        for batch in batches:
            ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0), np.int64) + 1)
            row = 0
            while row < batch.num_rows:
                until = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + SLICE_BYTES, "right")))
                rows = batch.slice(row, until - row)
                found = model.encode(rows.column("text"), n)
                same = pc.equal(model.decode(found.column("ids")), rows.column("text").cast(pa.string()).fill_null(""))
                yield pa.RecordBatch.from_arrays([rows.column("row"), *found.columns, same], ["row", *found.schema.names, "decodes_back"])
                row = until
    return run


def encode_pieces(docs: DataFrame, model_file: str, n_best: int = N_BEST) -> DataFrame:
    """Segment every whole text of ``docs`` into pieces.

    Returns ``row`` (a struct of the document's columns, which may have any names beside ``text``), ``ids`` and ``score`` of the
    best segmentation and the next ``n_best - 1`` as ``alternatives``: each with its score and the words whose
    pieces differ; ``decodes_back`` says whether the ids spell the text again.  A null or empty text has no pieces.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(_encode(model_file, max(2, n_best)), f"row {rows.schema['row'].dataType.simpleString()}, "
                                                               f"ids array<int>, score double, alternatives {_ALTERNATIVES}, "
                                                               "decodes_back boolean")


def decode_pieces(ids, model_file: str):
    """Column with the text of a column of piece ids."""
    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        return PieceModel.of(model_file).decode(column)
    return decoded(ids)
