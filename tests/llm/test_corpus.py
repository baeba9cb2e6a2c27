"""Operators over whole corpora against brute-force versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starling.llm import language_model, mixing, nearest_neighbours, ngram_join


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


@pytest.mark.parametrize("tile", [2048, 2])
def test_links_equal_comparing_all_pairs(odd_docs, odd_rows, no_docs, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "TILE", tile)
    sets = {}
    for r in odd_rows:
        w = words(r[1])
        sets[r[0]] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_documents(odd_docs, 4, 85).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    if tile > 2:
        kept = ngram_join.keep_one_of_each(odd_docs, 4, 85)
        assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
        assert ngram_join.link_documents(no_docs).count() == 0


def test_different_texts_without_or_with_one_id_all_stay(spark, no_docs):
    texts = [" ".join(f"{w}{i}" for i in range(20)) for w in "abcd"]
    rows = [(i, t, "en", "a", 1) for i, t in zip([None, None, 7, 7, None], [*texts, texts[0]])]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, no_docs.schema)).collect()
    assert sorted(r.text for r in kept) == texts


def test_copies_send_their_ngrams_once(odd_docs, monkeypatch):
    match, repeats = ngram_join._shared_ngrams, []

    def watched(sets, buckets):
        repeats.append(sets.count() - sets.select("set").distinct().count())
        return match(sets, buckets)

    monkeypatch.setattr(ngram_join, "_shared_ngrams", watched)
    ngram_join.link_documents(odd_docs)
    assert repeats == [0]


def test_language_model_scores(odd_docs, odd_rows, no_docs):
    learned = [words(r[1]) + ["\n"] for r in odd_rows if r[0] % 7 != 2]
    counts = Counter(w for t in learned for w in t)
    total, size = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    texts = {r[0]: words(r[1]) + ["\n"] for r in odd_rows}
    got = language_model.score_texts(odd_docs, F.col("doc_id") % 7 != 2).collect()
    assert len(got) == len(odd_rows)
    for r in got:
        text = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(text), sum(w in counts for w in text), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / size) for w in text), rel_tol=1e-9)
        assert r.base_score - 0.7 <= r.score <= 0
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_scores_do_not_depend_on_how_much_of_the_filter_fits_a_pass(odd_docs):
    whole, parts = (
        {r.doc_id: r for r in language_model.score_texts(odd_docs, F.col("doc_id") % 7 != 2, **k).collect()} for k in ({}, {"filter_bytes": 10_000})
    )
    assert whole.keys() == parts.keys()
    for i, r in whole.items():
        assert r[:4] == parts[i][:4]
        assert math.isclose(r.base_score, parts[i].base_score, rel_tol=1e-9) and math.isclose(r.score, parts[i].score, rel_tol=1e-9)


def test_mix_meets_its_targets(spark, odd_docs, odd_rows, no_docs):
    rows = [(i, "w " * (i % 50 + 1), "en", f"s{i % 4}", 1) for i in range(2000)]
    docs = spark.createDataFrame(rows, no_docs.schema)
    drawn = mixing.draw_mix(docs, shards=5)
    by_source = drawn.groupBy("row.source").agg(F.sum(F.col("size") * F.size("shards")).alias("taken"), F.max("target").alias("target"), F.max(F.size("shards")).alias("copies"))
    for r in by_source.collect():
        assert abs(r.taken - r.target) < 50 and r.copies <= 3
    assert mixing.fill_targets([10, 100], [5, 1]) == [30.0, 80.0]
    first, again = (Counter(map(str, mixing.draw_mix(odd_docs).select("row.doc_id", "shards").collect())) for _ in range(2))
    assert first == again and sum(first.values()) == len(odd_rows)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.draw_mix(no_docs).count() == 0


def test_nearest_equal_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "TILE", 50)
    monkeypatch.setattr(nearest_neighbours, "PIVOTS", 8)
    rng = random.Random(2)
    rows = [(i, [rng.randint(-9, 9) for _ in range(6)] if i % 3 else [5, 5, 5, 5, 5, 5]) for i in range(300)]
    vectors = spark.createDataFrame([*rows, (900, None), (None, [1] * 6)], "vec_id long, vector array<long>")
    got = nearest_neighbours.join_nearest(vectors, F.col("vec_id") % 10 == 0, k=4).collect()
    for q, x in rows[::10]:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q)[:4]
        assert sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert nearest_neighbours.join_nearest(vectors.limit(0), F.lit(True)).count() == 0
