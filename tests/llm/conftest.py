"""Made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest

DOCS = "doc_id long, text string, row string, n_words int"


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """(doc_id, text, two columns whose names the operators use themselves); all text is made up."""
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(words, n)) for n in (90, 120, 200, 60, 75)]
    found = base + [base[0].replace("w1 ", "w1  "), base[1], base[1].upper(), base[2] + " tail",
                    " ".join(base[3].split()[:30] + base[4].split()[:45]), " ".join(rng.choice(words, 5000))]
    for k in (1, 3, 9, 20):  # near copies with ever more words changed
        changed = base[2].split()
        for i in rng.choice(len(changed), k, replace=False):
            changed[i] = f"x{i}"
        found.append(" ".join(changed))
    found += [None, "", " \t\n", "one", "one", "two words", "é ü ß", "<|endoftext|> a  b", "\x1c x", base[0]]
    return [(3 * i + 1, t, "extra", i) for i, t in enumerate(found)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
