"""Comparison helpers for tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame


def bag(df: DataFrame, columns=None) -> Counter:
    """The rows of ``df`` (optionally a subset of columns) as a multiset of tuples."""
    if columns is not None:
        df = df.select(*columns)
    return Counter(tuple(r) for r in df.collect())


def as_bag(rows) -> Counter:
    return Counter(tuple(r) for r in rows)
