"""Small tables that the tests of this folder build; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens int"  # n_tokens clashes with results


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, repeated and very long texts, copies, near copies, and rows without a source."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(400)]
    rows = [(0, None, "en", "a", 1), (1, "", "en", None, 1), (2, " \n ", None, "b", None), (3, "one two", "en", "a", 1)]
    for i in range(4, 120):
        words = rng.choices(vocabulary, k=rng.randint(20, 300))
        text = "".join(w + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for w in words)
        rows.append((i, text, "en", rng.choice(["a", "a", "b", "c", None]), i))
        if i % 5 == 0:
            changed = text.split(" ")
            changed[len(changed) // 2] = "Changed"
            rows.append((1000 + i, " ".join(changed), "en", "b", i))
        if i % 9 == 0:
            rows.append((2000 + i, text, "en", "c", i))
    rows.append((5000, "word " * 60_000 + "end", "en", "a", 1))
    rows.append(rows[10])
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
