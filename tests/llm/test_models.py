"""Toxicity, vectors and web archives."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import toxicity, vectors, warc


def test_chain_finds_toxic_texts_it_was_not_trained_on(spark):
    """Made-up texts: the word "grobble" makes one toxic, "zzz" makes it poor."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(600):
        words = [f"w{k}" for k in rng.choice(300, 40)]
        words = ["".join("abcdefghij"[int(c)] for c in w[1:]) for w in words]
        toxic, poor = i % 7 == 0, i % 5 == 0
        rows.append((i, " ".join(words + ["Grobble!"] * toxic + ["zzz"] * poor), int(toxic), int(poor)))
    rows += [(None, "grobble", 1, 0), (1000, None, None, None), (1001, "", 0, None)]
    every = spark.createDataFrame(rows, "doc_id long, text string, toxic int, poor int")
    labels = every.where("doc_id < 300 OR text IS NULL").select("doc_id", "toxic", "poor")
    got = toxicity.score_categories(every, labels, ["poor", "toxic"]).collect()
    assert len(got) == len(rows)
    held_out = [r for r in got if r.row.doc_id is not None and r.row.doc_id >= 300]
    for i, name in enumerate(("poor", "toxic")):
        assert sum(r.flags[i] != bool(r.row[name]) for r in held_out) <= 0.01 * len(held_out)
    unlabelled = toxicity.score_categories(every, labels.limit(0), ["poor", "toxic"])
    assert unlabelled.where(F.exists("flags", lambda f: f)).count() == 0
    assert toxicity.score_categories(every.limit(0), labels, ["poor", "toxic"]).count() == 0


@pytest.mark.parametrize("labelled", [599, 600, 601])
def test_clean_labels_flag_nothing(spark, labelled):
    """Made-up texts that are all good and harmless."""
    rows = [(i, f"word{i % 17} and others{i % 5}", 0, 0) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, poor int")
    got = toxicity.score_categories(docs, docs.where(F.col("doc_id") < labelled), ["poor", "toxic"])
    assert got.where(F.exists("flags", lambda f: f)).count() == 0


def test_training_does_not_depend_on_the_order_of_rows(spark):
    """Made-up texts in which "grobble" is toxic, often but not always."""
    rows = [(i, f"w{'abcde'[i % 5]} {'grobble' if i % 3 == 0 else 'fine'} {'abcdefg'[i % 7]}x", int(i % 3 == 0 and i % 11 > 0)) for i in range(300)]
    scores = []
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id long, text string, toxic int").repartition(3)
        found = toxicity.score_categories(docs, docs.where("doc_id < 200"), ["toxic"]).collect()
        scores.append({r.row.doc_id: (r.scores, r.flags) for r in found})
    assert scores[0] == scores[1] and any(flags[0] for _, flags in scores[0].values())


def test_linked_vectors_equal_all_pairs_compared(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 24))
    data = [(centres[i % 40] + 0.025 * rng.standard_normal(24) * (i % 4)).tolist() for i in range(400)]
    rows = [(i, v, i % 40 % 3) for i, v in enumerate(data)] + [
        (900, None, 1), (901, [], 1), (902, [0.0] * 24, 1), (903, [1.0, None], 1), (904, [float("nan")] * 24, 1),
        (905, data[0], None), (906, data[0], 1), (907, [1e300, 1e300], 1), (908, [2e300, 2e300], 1)]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(data) / np.linalg.norm(data, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:400]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    root = vectors._roots(400, *np.nonzero(near))
    assert len(got) == len(rows)
    assert [got[i].n_links for i in range(400)] == near.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(400)] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 907))
    assert got[907].n_links == 1 and got[908].component_id == 907


def test_e8_points_are_the_nearest():
    x = np.random.default_rng(1).uniform(-2, 2, (200, 8))
    own = vectors.nearest_e8(x) / 2
    assert (((own * 2) % 2 == 0).all(axis=1) | ((own * 2) % 2 == 1).all(axis=1)).all() and (own.sum(axis=1) % 2 == 0).all()
    roots = np.array([[s if k == i else t if k == j else 0 for k in range(8)] for i in range(8) for j in range(i)
                      for s in (1, -1) for t in (1, -1)], float)
    for root in roots:
        assert (((x - own) ** 2).sum(axis=1) <= ((x - own - root) ** 2).sum(axis=1) + 1e-9).all()


def test_archives_give_the_pages_back(spark, scratch):
    """Made-up pages, one long enough for several segments, one that looks like an archive itself."""
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9000
    rows = [(5, "http://a.example/x y", long), (3, None, "<b>"), (9, "http://b.example/\r\nX: 1", "<b>"), (7, "u", None),
            (8, "u", ""), (11, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(scratch / "warc"))
    read = {r.page_id: r for r in warc.read_archives(spark, str(scratch / "warc")).collect()}
    assert {k: r.record_type for k, r in read.items()} == {
        5: "response", 3: "response", 9: "revisit", 7: "response", 8: "revisit", 11: "revisit"}
    assert bytes(read[5].payload).decode() == long and bytes(read[7].payload) == b""
    trip = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    assert [(trip[i].refers_to, trip[i].payload_bytes) for i in (11, 9, 8, 3)] == [(5, len(long.encode())), (3, 3), (7, 0), (None, 3)]
    assert trip[11].payload_digest == warc.payload_digest(long.encode())
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_a_missing_segment_leaves_no_payload(spark, scratch):
    records = list(warc.page_records(1, "u", b"x" * 100_000, 1))
    (scratch / "part.warc").write_bytes(b"".join(r + b"\r\n\r\n" for r in records[:1] + records[2:]))
    assert warc.read_archives(spark, str(scratch)).first().payload is None
