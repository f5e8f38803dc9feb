"""Benchmark passages in documents against a plain search of every window."""

from __future__ import annotations

import re

import pytest

from rivulet.llm import leaks, queries

ITEMS = "item_id int, text string, window string"


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text: str | None, items: list[tuple], size: int) -> tuple:
    words, hit, found = words_of(text), set(), set()
    for item_id, passage, *_ in items:
        asked = words_of(passage)
        n = min(size, len(asked))
        windows = {tuple(asked[i:i + n]) for i in range(len(asked) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found - {"None"}), sorted(hit)


@pytest.fixture(scope="module")
def items(texts):
    long = texts[2][1].split()
    return [(1, " ".join(long[20:45]), ""), (12, " ".join(long[40:60]).upper() + "?!", ""), (2, "two words", ""), (3, "one", ""),
            (4, None, ""), (5, " .,;\x00 ", ""), (None, " ".join(long[100:112]), ""), (1, " ".join(long[20:45]), ""),
            (7, "never seen before in any of these texts at all, not once", ""), (8, "w1 w1 w1 w1", ""), (9, "É ü ß", "")]


@pytest.mark.parametrize(("size", "block"), [(1, 1 << 20), (4, 700), (10, 1 << 20), (10, 900)])
def test_leaks_equal_a_plain_search(spark, docs, texts, items, size, block, monkeypatch):
    monkeypatch.setattr(leaks, "BLOCK_BYTES", block)
    got = {r.doc_id: r for r in leaks.benchmark_leaks(docs, spark.createDataFrame(items, ITEMS), size).collect()}
    assert len(got) == len(texts)
    for doc_id, text, *_ in texts:
        row = got[doc_id]
        places = [p for a, b in row.spans for p in range(a, b)]
        assert (row.n_words, row.n_hit, row["items"], places) == expected(text, items, size)
        assert all(b < c for (_, b), (c, _) in zip(row.spans, row.spans[1:]))


def test_overlapping_and_repeated_places(spark):
    items = [(1, "a b a b a", ""), (2, "b a b", "")]
    rows = [(1, "a b a b a b a x b a b"), (1, "a b a b a b a x b a b"), (None, "A-B.a b a"), (2, "a b a b")]
    got = leaks.benchmark_leaks(spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(items, ITEMS), 5).collect()
    assert sorted(((r.doc_id or 0), r.n_hit, r["items"]) for r in got) == [
        (0, 5, ["1", "2"]), (1, 10, ["1", "2"]), (1, 10, ["1", "2"]), (2, 3, ["2"])]


def test_empty_tables(spark, docs, no_docs, texts, items):
    asked = spark.createDataFrame(items, ITEMS)
    assert leaks.benchmark_leaks(no_docs, asked).count() == 0
    got = leaks.benchmark_leaks(docs, asked.limit(0)).collect()
    assert len(got) == len(texts) and not any(r.n_hit or r["items"] for r in got)


def test_all_steps_run_without_python_workers(spark, docs, items):
    plan = leaks.benchmark_leaks(docs, spark.createDataFrame(items, ITEMS))._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def test_contaminated_documents_of_the_tables(spark, sf001):
    rows = queries.contaminated_documents(spark, sf001).collect()
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    windows = {tuple(w[i:i + 10]) for _, t in items for w in [words_of(t)] for i in range(len(w) - 9)}
    texts = {r.doc_id: words_of(r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        words = texts[r.doc_id]
        hit = {p for i in range(len(words) - 9) if tuple(words[i:i + 10]) in windows for p in range(i, i + 10)}
        assert (r.n_words, r.n_hit, r.contaminated) == (len(words), len(hit), bool(hit))
    assert any(r.contaminated for r in rows)
