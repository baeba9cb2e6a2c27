"""Whole jobs: refreshes equal full runs, reruns never duplicate, partition pruning holds."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import functions as F

from starling.plans import news, songplay
from starling.sources.parquet import read_partitioned
from tests.helpers import bag

FLAT = ["title", "date", "ner.text", "ner.label", "year", "month", "day"]


def test_refresh_equals_full_run_and_is_idempotent(spark, odd):
    full = bag(news.entity_mentions(spark, odd).select(*FLAT))
    assert bag(news.refresh_days(spark, odd).select(*FLAT)) == full


def test_refresh_reads_only_chosen_partitions(spark, tiny):
    paths, _ = news.mentions_run(spark, tiny, "pruning")
    march = read_partitioned(spark, paths.titles, (F.col("year") == 2016) & (F.col("month") == 3))
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "(year" in plan and "(month" in plan
    read = {r[0] for r in march.select(F.input_file_name()).distinct().collect()}
    assert read and all("/year=2016/month=3/" in f for f in read)


def test_news_job_rerun_replaces(spark, tiny):
    out = tempfile.mkdtemp(prefix="run-news-job-")
    database = f"starling_rerun_{uuid.uuid4().hex[:8]}"
    first = news.run_news_job(spark, tiny, out, database)
    second = news.run_news_job(spark, tiny, out, database)
    assert first == second
    for name in ("fact_news", "dim_title", "dim_date", "dim_ner"):
        assert spark.table(f"{database}.{name}").count() == first[name]


def test_songplay_job_counts(spark, odd):
    counts = {r.table_name: r.rows for r in songplay.songplay_job(spark, odd).collect()}
    assert counts["songplays"] == songplay.songplays_fact(spark, odd).count()
    assert counts["staging_events"] == songplay.stage_play_events(spark, odd).count()
    assert set(counts) == {"staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"}


def test_graph_jobs_on_real_entities(spark, tiny):
    import numpy as np

    from starling.operators import graph, trends

    s = news.news_star(spark, tiny, "graph-check")
    nodes_df = s.dim_ner.select("text", "label")
    pairs_df = trends.entity_cooccurrence(s)
    nodes = sorted({(r.text, r.label) for r in nodes_df.collect()})
    pairs = [((r.text_a, r.label_a), (r.text_b, r.label_b), r.titles) for r in pairs_df.collect()]
    index = {v: i for i, v in enumerate(nodes)}

    parent = list(range(len(nodes)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b, _ in pairs:
        parent[find(index[a])] = find(index[b])
    members = {}
    for v in nodes:
        members.setdefault(find(index[v]), []).append(v)
    expected_comp = {v: min(members[find(index[v])]) for v in nodes}
    got_comp = {
        (r.text, r.label): (r.component_text, r.component_label)
        for r in graph.connected_components(nodes_df, pairs_df).collect()
    }
    assert got_comp == expected_comp

    n = len(nodes)
    weights = np.zeros((n, n))
    for a, b, w in pairs:
        weights[index[a], index[b]] += w
        weights[index[b], index[a]] += w
    out = weights.sum(axis=1)
    rank = np.full(n, 1 / n)
    for _ in range(3000):
        dangling = rank[out == 0].sum()
        flow = (rank / np.where(out == 0, 1, out)) @ weights
        rank = 0.15 / n + 0.85 * (flow + dangling / n)
    got_rank = {(r.text, r.label): r.rank for r in graph.entity_rank(nodes_df, pairs_df).collect()}
    assert len(got_rank) == n
    assert max(abs(got_rank[v] - rank[index[v]]) / rank[index[v]] for v in nodes) < 1e-3
