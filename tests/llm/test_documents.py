"""Operators on documents against plain Python forms of what they promise."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rivulet.llm import copies, packing, passages, pieces, queries, shards, shingles, token_files


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(n: int, links: list[tuple[int, int]]) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs_compared(docs, texts, size):
    sets = []
    for _, text, *_ in texts:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 80 * len(a | b)]
    root = components(len(sets), links)
    got = {r.doc_id: r for r in shingles.near_duplicates(docs, size, 80).collect()}
    assert len(got) == len(texts)
    for i, (doc_id, *_) in enumerate(texts):
        assert got[doc_id].n_shingles == len(sets[i])
        assert got[doc_id].component_id == texts[root[i]][0]
        assert got[doc_id].kept == (root[i] == i)


def test_similar_sets_with_unlike_samples_are_linked(spark):
    words = [f"w{i}" for i in range(5530, 5540)]  # of the samples of the two sets unusually many differ
    rows = spark.createDataFrame([(1, " ".join(words[:9])), (2, " ".join(words[1:]))], "doc_id long, text string")
    assert [r.component_id for r in shingles.near_duplicates(rows, 1, 80).collect()] == [1, 1]


def test_white_space_around_cut_words_stays(spark):
    """Made-up code with one passage in common."""
    shared = "x = 1\n    y = 2\n"
    rows = [(1, f" def f():\n    {shared}    return x\n"), (2, f"{shared}\tend  "), (3, "\n\nnothing  shared\n"), (4, None), (5, f"a\n{shared}")]
    found = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 6, keep_space=True).collect()
    assert {r.row.doc_id: r.kept_text for r in found} == {
        1: " def f():\n    return x\n", 2: "end  ", 3: "\n\nnothing  shared\n", 4: "", 5: "a\n"}


def test_the_pipeline_drops_and_cuts_what_it_should(spark, scratch):
    """Made-up documents: toxic ones ("grobble"), copies, near copies and one passage that two others share."""
    rng = np.random.default_rng(6)

    def text(n: int) -> str:
        return " ".join("".join(rng.choice(list("abcdefghijklmnop"), 5)) for _ in range(n))

    rows = [(i, text(60) + (" grobble" if i % 5 == 0 else "")) for i in range(200)]
    passage, base, own = text(70), text(300), text(50)
    rows += [(300, base), (301, base.replace(" ", "\n")), (302, base + " tail"), (303, f"Start\n  {own}\n{passage}"), (304, f"{passage}\nother end"),
             (305, None), (306, ""), (None, "no id but text")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(scratch / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(str(scratch / "labels.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(scratch)).select("doc_id", "text", "lang", "source", "n_chars")
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(left["toxicity"]) == {i for i, _ in rows if i is None or i >= 200 or i % 5}
    assert set(left["toxicity"]) - set(left["exact duplicates"]) == {301, 306}
    assert set(left["exact duplicates"]) - set(left["near duplicates"]) == {302}
    changed = {i: t for i, t in left["repeated passages"].items() if t != left["near duplicates"][i]}
    assert changed == {303: f"Start\n  {own}\n", 304: "other end"}
    assert corpus_pipeline.run(spark, str(scratch)).count() > 0


def test_a_poor_estimate_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_likely", lambda percent: F.lit(False))
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words[:90]), " ".join(words[10:]), " ".join(words[20:] + words[:5])]  # 80 of 100 words are shared
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.component_id for r in shingles.near_duplicates(rows, 1, 80).orderBy("doc_id").collect()] == [0, 0, 0]


def test_a_third_of_all_rows_under_one_key(spark):
    rows = spark.createDataFrame([(i, "one and the same made-up text" if i % 3 == 0 else f"text {i} of {i * 7}" if i % 3 == 1 else " ")
                                  for i in range(3_000)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in shingles.near_duplicates(rows).collect()}
    assert got == {i: 0 if i % 3 == 0 else i for i in range(3_000)}


@pytest.mark.parametrize("sizes", [[7] * 10_000, [500] * 20, [500] * 20 + [3] * 100, [10_000, 40, 30, 20, 10] + [5] * 60, []])
def test_shards_are_filled_by_best_fit_and_evened_out(monkeypatch, sizes):
    packed = []
    best_fit = shards.best_fit_decreasing
    monkeypatch.setattr(shards, "best_fit_decreasing", lambda s, c: packed.append(len(s)) or best_fit(s, c))
    filled = Counter()
    for size, shard in zip(sizes, shards.fill_shards(sizes, 16)):
        filled[shard] += size
    rest = [n for n in (filled[s] for s in range(16)) if n < 10_000]
    assert bool(packed) == bool(sizes) and max(rest, default=0) - min(rest, default=0) <= max((s for s in sizes if s < 10_000), default=0)


def test_rows_without_an_id_are_kept(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (5, "a b c")], "doc_id long, text string")
    got = shingles.near_duplicates(rows, 2).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in got) == [(0, True), (0, True), (4, True), (5, False)]


def test_exact_duplicates_keep_the_longest_then_smallest_id(docs, texts):
    groups = defaultdict(list)
    for doc_id, text, *_ in texts:
        groups["".join(words_of(text))].append((-len(text or ""), doc_id))
    got = {r.doc_id: r for r in copies.exact_duplicates(docs).collect()}
    for plain, members in groups.items():
        for _, doc_id in members:
            row = got[doc_id]
            assert (row.keep_id, row.group_size, row.kept) == (min(members)[1], len(members), doc_id == min(members)[1])
            assert row.text_sha256 == hashlib.sha256(plain.encode()).hexdigest()


@pytest.mark.parametrize("window", [3, 12, 35, 50])
def test_repeated_windows_are_cut(docs, texts, window):
    split = [words_of(t) for _, t, *_ in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    got = {r.row.doc_id: r for r in passages.remove_repeats(docs, window).collect()}
    for (doc_id, *rest), w in zip(texts, split):
        stays = np.ones(len(w), bool)
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                stays[i:i + window] = False
        row = got[doc_id]
        assert (row.n_words, row.n_removed) == (len(w), int((~stays).sum()))
        assert row.kept_text == " ".join(x for x, s in zip(w, stays) if s)
        assert list(row.row)[1:] == rest


def test_covers_align_any_two_places():
    for period, cover in passages.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_shards_are_even_and_keep_equal_texts_together(docs, texts):
    rows = shards.shard_documents(docs, 4).collect()
    by_id, sizes, slots, places = {t[0]: t[1] or "" for t in texts}, Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        text = by_id[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[text].add(r.shard)
    assert len(rows) == len(texts) and all(len(p) == 1 for p in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) <= max(max(sizes.values()) if len(sizes) == 1 else 0, max(len(t) for t in by_id.values()) + 10, sum(sizes.values()) // 3)


@pytest.mark.parametrize("large, rest", [([5000], 10_000), ([1500], 13_500), ([5000, 3000, 900], 6_100), ([], 15_000)])
def test_a_large_group_leaves_the_other_shards_even(large, rest):
    sizes = [10] * (rest // 10) + large
    filled = np.bincount(shards.fill_shards(sizes, 16), sizes, minlength=16)
    assert sorted(filled)[16 - len(large):] == sorted(large)
    assert np.ptp(sorted(filled)[:16 - len(large)]) <= 10


def test_few_large_groups_leave_no_shard_empty():
    filled = np.bincount(shards.fill_shards([50] * 20, 16), minlength=16)
    assert sorted(filled) == [1] * 12 + [2] * 4


def test_a_text_with_a_third_of_all_bytes_leaves_no_shard_empty(spark):
    rows = [(i, "the same text") for i in range(100)] + [(i, f"text no. {i:04}") for i in range(100, 300)]
    found = shards.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 16).groupBy("shard").count()
    counts = sorted(r["count"] for r in found.collect())
    assert len(counts) == 16 and counts[-1] == 100 and counts[-2] - counts[0] <= 4


def test_best_fit_takes_the_tightest_bin():
    sizes = np.random.default_rng(1).integers(1, 60, 300).tolist()
    placed, bins = shards.best_fit_decreasing(sizes, 100)
    room: list[int] = []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        open_rooms = [r for r in room if r >= sizes[i]]
        if open_rooms:
            room[room.index(min(open_rooms))] -= sizes[i]
        else:
            room.append(100 - sizes[i])
    filled = np.bincount(placed, sizes)
    assert bins == len(room) and sorted(100 - filled) == sorted(room)


def test_packing_places_every_token_once(docs, texts):
    lengths, found = {t[0]: len((t[1] or "").encode()) + 1 for t in texts}, defaultdict(list)
    for r in packing.pack_documents(docs, capacities=(64, 256, 1024)).collect():
        assert r.used == sum(p.length for p in r.pieces) <= r.capacity in (64, 256, 1024)
        assert r.capacity == 64 or r.used > {256: 64, 1024: 256}[r.capacity]
        for p in r.pieces:
            found[p.doc_id].append((p.start, p.length))
    for doc_id, length in lengths.items():
        ends = 0
        for start, size in sorted(found[doc_id]):
            assert start == ends
            ends += size
        assert ends == length


def test_packed_texts_hold_the_tokenizer_s_ids(spark, docs, texts, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer, found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), defaultdict(dict)
    for r in queries.packed_documents(spark, str(tmp_path)).collect():
        assert r.used == len(r.ids) == sum(p.length for p in r.pieces) <= r.capacity
        at = 0
        for p in r.pieces:
            found[p.doc_id][p.start] = r.ids[at:at + p.length]
            at += p.length
    for doc_id, text, *_ in texts:
        ids = [i for _, part in sorted(found[doc_id].items()) for i in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [queries.END_OF_DOCUMENT]


def test_the_pipeline_s_sequences_hold_the_remaining_text(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found: list[str] = []
    for r in corpus_pipeline.pack(docs.sparkSession, docs.where("n_words < 10"), "").collect():
        ends = [i for i, token in enumerate(r.ids) if token == queries.END_OF_DOCUMENT]
        found += [tokenizer.decode(r.ids[a:b], skip_special_tokens=False) for a, b in zip([0, *(e + 1 for e in ends)], ends)]
    assert sorted(found) == sorted(t[1] or "" for t in texts if t[3] < 10)


def test_token_files_hold_the_tokenizer_s_ids(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in token_files.token_file_digests(docs, path, 2).collect()}
    for doc_id, text, *_ in sorted(texts, key=lambda t: t[0]):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        row = got[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def _paths(model: pieces.PieceModel, word: str, at: int = 0) -> list[tuple[float, tuple]]:
    if at == len(word):
        return [(0.0, ())]
    return [(s + score, own + ids) for j, s, own in model._from(word, at) for score, ids in _paths(model, word, j)]


def test_pieces_decode_back_and_are_the_best_paths(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = pieces.PieceModel(path)
    rows = pieces.encode_pieces(docs, path, 4)
    for r in rows.select("row.text", pieces.decode_pieces(F.col("ids"), path).alias("decoded")).collect():
        assert r.decoded == (r.text or "")
    text = "the other wordé"
    every = sorted(_paths(model, pieces.SPACE + text.replace(" ", pieces.SPACE)), key=lambda p: -p[0])
    found = rows.sparkSession.createDataFrame([(1, text)], "doc_id long, text string")
    row = pieces.encode_pieces(found, path, 4).first()
    assert tuple(row.ids) == every[0][1]
    assert [row.score, *(a.score for a in row.alternatives)] == pytest.approx([s for s, _ in every[:4]])


def test_empty_tables_give_empty_results(no_docs):
    tokenizer, model = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    for result in (shingles.near_duplicates(no_docs), copies.exact_duplicates(no_docs), passages.remove_repeats(no_docs),
                   shards.shard_documents(no_docs), packing.pack_documents(no_docs),
                   token_files.token_file_digests(no_docs, tokenizer, 2), pieces.encode_pieces(no_docs, model)):
        assert result.count() == 0
