"""Toxicity scores by a classifier chain over the categories that a label table holds.

Each category has a logistic model on word presence.  Later models also see the probabilities of
all earlier categories.  While training these are out-of-fold predictions, so a later model never learns from
probabilities that were fitted on the very row it looks at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import hash_words
from rivulet.llm.working import write_table

TRAINING_ROWS = 20_000  # labelled documents used for training, the first by hash of their id
WORDS_PER_CATEGORY = 200  # words most telling for each category
LEAST_DOCUMENTS = 3  # labelled documents that a word must be in to count
FOLDS = 3
PENALTY = 0.3


@dataclass
class Link:
    """One category's model: ``weights`` are for the words, then the earlier categories, then the constant."""

    weights: np.ndarray
    threshold: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Ridge logistic regression on some rows by Newton's method; the last column of ``x`` is the constant."""
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], PENALTY)
    ridge[-1] = 1e-6
    for _ in range(30):
        slope, bend = -ridge * weights, np.diag(ridge)
        for i in range(0, len(rows), 1000):  # a block at a time: no second copy of the sample
            part = x[rows[i:i + 1000]].astype(float)
            p = _sigmoid(part @ weights)
            slope += part.T @ (y[rows[i:i + 1000]] - p)
            bend += (part.T * np.maximum(p * (1 - p), 1e-6)) @ part
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def best_threshold(scores: np.ndarray, truth: np.ndarray) -> float:
    """Score from which rows count as positive, halfway between two rows, for the best F1; none does without examples."""
    if not truth.any():
        return np.inf
    order = np.argsort(-scores, kind="stable")
    ranked, hits = scores[order], np.cumsum(truth[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(1, truth.sum()))
    f1[:-1][ranked[:-1] == ranked[1:]] = -1  # equal scores fall on the same side
    at = int(np.argmax(f1))
    return float((ranked[at] + (ranked[at + 1] if at + 1 < len(ranked) else 0)) / 2)


def fit_chain(words: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> list[Link]:
    """Train one model for each column of ``labels`` in turn on ``words`` (rows by words, 0 or 1).

    ``folds`` gives each row's fold, from 0 to ``FOLDS - 1``.
    """
    every, chain = np.arange(len(words)), []
    x = np.hstack([words, np.zeros((len(words), labels.shape[1]), np.float32), np.ones((len(words), 1), np.float32)])
    for i, truth in enumerate(labels.T.astype(float)):
        seen = np.delete(np.arange(x.shape[1]), np.s_[words.shape[1] + i:x.shape[1] - 1])  # not this or later categories
        known, held_out = x[:, seen], np.zeros(len(words))
        for k in range(FOLDS):
            out = folds == k
            held_out[out] = _sigmoid(known[out] @ fit_logistic(known, truth, every[~out]))
        chain.append(Link(fit_logistic(known, truth, every), best_threshold(held_out, truth)))
        x[:, words.shape[1] + i] = held_out
    return chain


def chain_scores(chain: list[Link], words: np.ndarray) -> np.ndarray:
    """Probability of each category (columns) for each row of ``words``."""
    scores = np.empty((len(words), 0))
    for link in chain:
        x = np.hstack([words, scores, np.ones((len(words), 1))])
        scores = np.hstack([scores, _sigmoid(x @ link.weights)[:, None]])
    return scores


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(w.hashes[a:b]).view(np.int64) for w in hash_words(batch.column("text"), True, True)
                 for a, b in zip(w.first[:-1], w.first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("number"), batch.column("truth"), pa.array(found, pa.list_(pa.int64()))],
                                         ["number", "truth", "words"])


def _telling_words(sample: DataFrame, categories: int) -> np.ndarray:
    """Words whose documents are in a category most unlike the average, by standard deviations."""
    rates = [r or 0.0 for r in sample.agg(*(F.avg(F.col("truth")[i]) for i in range(categories))).first()]
    counts = (sample.select("truth", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count("*").alias("n"), *(F.sum(F.col("truth")[i]).alias(f"t{i}") for i in range(categories)))
              .where(F.col("n") >= LEAST_DOCUMENTS))
    chosen: set[int] = set()
    for i, rate in enumerate(rates):
        if 0 < rate < 1:
            unlike = F.pow(F.col(f"t{i}") - F.col("n") * rate, 2) / (F.col("n") * rate * (1 - rate))
            chosen |= {r.word for r in counts.orderBy(unlike.desc(), "word").limit(WORDS_PER_CATEGORY).select("word").collect()}
    return np.sort(np.array(list(chosen), np.int64))


def _presence(rows: int, row: np.ndarray, words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    found = np.zeros((rows, len(vocabulary)), np.float32)
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        known = vocabulary[at] == words
        found[row[known], at[known]] = 1
    return found


def _score(vocabulary: np.ndarray, chain: list[Link]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.array([link.threshold for link in chain])
        for batch in batches:
            parts = []
            for w in hash_words(batch.column("text"), True, True):
                counts = np.diff(w.first)
                row = np.repeat(np.arange(len(counts)), counts)
                parts.append(chain_scores(chain, _presence(len(counts), row, w.hashes.view(np.int64), vocabulary)))
            scores = np.concatenate(parts) if parts else np.empty((0, len(chain)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(list(scores), pa.list_(pa.float64())),
                 pa.array(list(scores > limits), pa.list_(pa.bool_()))], ["row", "scores", "flags"])
    return run


def score_categories(docs: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """Score every row of ``docs`` in each category; ``labels`` holds some ``doc_id`` and their categories.

    ``categories`` are 0/1 SQL expressions over ``labels``, in chain order; rows with a null id or category are not
    trained on.  At most ``TRAINING_ROWS`` labelled documents are used for training, all documents are scored.
    Returns ``row`` (a struct of the document's columns, which may have any names beside ``doc_id`` and
    ``text``), ``scores`` and ``flags``, one entry for each category.  A null or empty text is scored as one without
    words.  Without usable labels nothing is flagged and all scores are 0; a category without a positive example is never flagged.
    """
    truth = F.array(*(F.expr(c).cast("int") for c in categories))
    known = labels.select(F.col("doc_id").alias("labelled"), truth.alias("truth")).where(
        F.col("labelled").isNotNull() & ~F.exists("truth", lambda t: t.isNull()))
    known = known.orderBy(F.xxhash64("labelled"), "labelled").limit(TRAINING_ROWS)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = write_table(texts.join(F.broadcast(known), F.col("doc_id") == F.col("labelled"))
                         .select(F.xxhash64("labelled").alias("number"), "truth", "text")
                         .mapInArrow(_distinct_words, "number long, truth array<int>, words array<long>"), "sample")
    vocabulary = _telling_words(sample, len(categories))
    inside = F.array_intersect("words", F.array(*(F.lit(int(w)) for w in vocabulary)).cast("array<long>"))
    rows = sample.select("number", "truth", inside.alias("words")).toArrow().sort_by("number")  # any order of rows trains the same models
    if len(rows):
        row = np.repeat(np.arange(len(rows)), np.asarray(pc.list_value_length(rows["words"])))
        words = np.asarray(pc.list_flatten(rows["words"])).astype(np.int64)
        truths = np.asarray(pc.list_flatten(rows["truth"])).reshape(len(rows), -1)
        chain = fit_chain(_presence(len(rows), row, words, vocabulary), truths, np.asarray(rows["number"]) % FOLDS)
    else:
        chain = [Link(np.append(np.zeros(i), -np.inf), 0.5) for i in range(len(categories))]
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["text"].cast("string").alias("text"))
    return whole.mapInArrow(_score(vocabulary, chain), f"row {whole.schema['row'].dataType.simpleString()}, "
                                                       "scores array<double>, flags array<boolean>")
