"""Small documents that the tests of the text jobs share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, lang string, kept int, size string"


def sentence(rng: random.Random, n: int) -> list[str]:
    """Made-up words."""
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Ordinary texts, exact and near copies, and odd rows: NULL, empty, one
    word, very long, repeated, without id or source; with clashing columns."""
    rng = random.Random(5)
    texts: list[str | None] = []
    for _ in range(30):
        w = sentence(rng, 120)
        texts.append(" ".join(w[:60]) + "\n" + " ".join(w[60:]))
        near = list(w)
        near[rng.randrange(120)] = "changed"
        texts.append(" ".join(near[:60]) + "\n" + " ".join(near[60:]))
    texts += [texts[0], texts[0].upper(), None, "", "  \n\t", "one", "One", "é ü 漢字 \U0001f600", "same words " * 200]
    texts.append(" ".join(sentence(rng, 30_000)))
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, "en", i, "x") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "text without an id", "s1", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
