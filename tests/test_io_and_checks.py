"""CSV round trips, warehouse loads, quality checks and graph jobs on small rows built here."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling import schemas
from starling.operators import graph, quality
from starling.sources import csv
from starling.sources.tables import Warehouse
from tests.helpers import bag

ODD_TITLES = [
    ("plain", 2016, 1, 1),
    ("comma, inside", 2016, 1, 2),
    ("back`tick and ``two``", 2016, 1, 3),
    ('double "quotes"', 2016, 2, 29),
    ("tab\tand\nnewline\r\nand more", 2016, 2, 30),
    ("  padded  ", None, 3, 1),
    ("", 2016, None, 4),
    (None, 2016, 5, None),
    ("\\N is text", 2016, 6, 6),
    ("N", 2016, 6, 7),
    ("北京 ends with tab\t", 2016, 7, 7),
]


def test_export_dialect_round_trips(spark):
    df = spark.createDataFrame(ODD_TITLES, "title string, year int, month int, day int")
    for files in (None, 1, 3):
        folder = tempfile.mkdtemp(prefix="run-csv-") + "/t"
        csv.export_csv(df, folder, files)
        back = csv.read_export(spark, folder, "title string, year int, month int, day int")
        assert bag(back) == bag(df)


def test_export_dialect_null_token(spark):
    df = spark.createDataFrame([("\\N",), ("\\\\N",), (None,)], "t string")
    folder = tempfile.mkdtemp(prefix="run-csv-") + "/t"
    csv.export_csv(df, folder)
    assert bag(csv.read_export(spark, folder, "t string")) == bag(df)


def test_warehouse_replace_and_append(spark):
    wh = Warehouse(spark, "starling_test_loads", tempfile.mkdtemp(prefix="run-wh-"))
    rows = spark.createDataFrame([("a", "t", "x", 1990, 180.5), ("b", None, None, 0, 179.4)], "s string, t string, a string, y int, d double")
    wh.replace(rows, schemas.SONGS)
    twice = wh.replace(rows, schemas.SONGS)
    assert twice.count() == 2
    assert {r.duration for r in twice.collect()} == {181, 179}
    wh.append(rows, schemas.SONGS)
    assert wh.table(schemas.SONGS).count() == 4
    with pytest.raises(ValueError):
        wh.qualified("bad name; drop")


def test_null_key_gate(spark):
    empty = spark.createDataFrame([], "userid int")
    one_null = spark.createDataFrame([(1,), (None,)], "userid int")
    ok = quality.check_null_keys({"users": (empty, None)})
    assert [tuple(r) for r in ok.collect()] == [("users", "userid", 0, True)]
    failing = quality.check_null_keys({"users": (one_null, None)})
    assert [tuple(r) for r in failing.collect()] == [("users", "userid", 1, False)]
    with pytest.raises(quality.QualityCheckFailed):
        quality.require_passed(failing)


def test_constraint_violations_are_counted(spark):
    long_level = "x" * 257
    plays = spark.createDataFrame(
        [("p1", None, 1, "free"), ("p1", None, None, long_level), ("p2", None, 2, "paid"), (None, None, 3, "é" * 200)],
        "playid string, start_time timestamp, userid int, level string",
    ).select("playid", "start_time", "userid", "level", *[F.lit(None).cast("string").alias(c) for c in ("songid", "artistid")],
             F.lit(None).cast("int").alias("sessionid"), *[F.lit(None).cast("string").alias(c) for c in ("location", "user_agent")])
    got = {(r.table_name, r.constraint): r.violations for r in quality.check_constraints([(schemas.SONGPLAYS, plays)]).collect()}
    assert got[("songplays", "not_null:playid")] == 1
    assert got[("songplays", "not_null:start_time")] == 4
    assert got[("songplays", "not_null:userid")] == 1
    assert got[("songplays", "key:playid")] == 2
    assert got[("songplays", "max_bytes:level:256")] == 2
    assert got[("songplays", "max_bytes:playid:32")] == 0


def test_star_integrity_counts_unresolved_and_ambiguous(spark):
    fact = spark.createDataFrame([("a", "d", "n"), ("b", "d", "n"), ("c", "d", "n")], "title_id string, date_id string, ner_id string")
    dim_title = spark.createDataFrame([("t1", "a"), ("t2", "b"), ("t3", "b")], "title string, id string")
    dim_date = spark.createDataFrame([(None, "d")], "date date, id string")
    dim_ner = spark.createDataFrame([], "id string, text string, label string")
    got = {r.column: (r.fact_rows, r.unresolved, r.ambiguous) for r in quality.star_integrity(
        fact, {"title_id": dim_title, "date_id": dim_date, "ner_id": dim_ner}).collect()}
    assert got == {"title_id": (3, 1, 1), "date_id": (3, 0, 0), "ner_id": (3, 3, 0)}


def _pairs(spark, edges):
    return spark.createDataFrame(
        [(a[0], a[1], b[0], b[1], w) for a, b, w in edges], "text_a string, label_a string, text_b string, label_b string, titles bigint"
    )


# A small co-mention graph made up for these tests: two clusters, a chain and a lone node.
NODES = [("A", "GPE"), ("B", "ORG"), ("C", "PERSON"), ("D", "LOC"), ("E", "GPE"), ("F", "GPE"), ("G", "ORG"), ("Z", "LOC")]
EDGES = [
    (("B", "ORG"), ("C", "PERSON"), 3),
    (("C", "PERSON"), ("D", "LOC"), 1),
    (("D", "LOC"), ("E", "GPE"), 2),
    (("A", "GPE"), ("E", "GPE"), 5),
    (("F", "GPE"), ("G", "ORG"), 1),
]


def test_components_name_the_smallest_member(spark):
    nodes = spark.createDataFrame(NODES, "text string, label string")
    got = {(r.text, r.label): (r.component_text, r.component_label) for r in graph.connected_components(nodes, _pairs(spark, EDGES)).collect()}
    first = ("A", "GPE")
    assert got == {
        ("A", "GPE"): first, ("B", "ORG"): first, ("C", "PERSON"): first, ("D", "LOC"): first, ("E", "GPE"): first,
        ("F", "GPE"): ("F", "GPE"), ("G", "ORG"): ("F", "GPE"), ("Z", "LOC"): ("Z", "LOC"),
    }


@pytest.mark.parametrize("task_edges", [1 << 12, 100])
def test_component_labels_join_chains_stars_and_loops_across_blocks(spark, monkeypatch, task_edges):
    monkeypatch.setattr(graph, "TASK_EDGES", task_edges)
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    edges = [*chain, *star, *star[:5], (5000, 5000), (-7, -8)]
    df = spark.createDataFrame(edges, "src long, dst long").repartition(5)
    got = {}
    for r in graph.component_labels(df, block=8).collect():
        got.setdefault(r.comp, set()).add(r.node)
    assert sorted(map(sorted, got.values())) == [[-8, -7], list(range(301)), list(range(1000, 1200)), [5000]]
    assert all(comp in members for comp, members in got.items())
    assert graph.component_labels(df.limit(0)).count() == 0


def test_rank_solves_the_damped_walk(spark):
    nodes = spark.createDataFrame(NODES, "text string, label string")
    got = {(r.text, r.label): r.rank for r in graph.entity_rank(nodes, _pairs(spark, EDGES)).collect()}
    out = defaultdict(list)
    for a, b, w in EDGES:
        out[a].append((b, w))
        out[b].append((a, w))
    n, rank = len(NODES), {v: 1 / len(NODES) for v in NODES}
    for _ in range(2000):
        dangling = sum(rank[v] for v in NODES if v not in out)
        new = Counter({v: 0.15 / n + 0.85 * dangling / n for v in NODES})
        for u, targets in out.items():
            total = sum(w for _, w in targets)
            for v, w in targets:
                new[v] += 0.85 * rank[u] * w / total
        rank = dict(new)
    assert abs(sum(got.values()) - 1) < 1e-6
    for v in NODES:
        assert abs(got[v] - rank[v]) / rank[v] < 1e-3


def test_log_files_read_with_line_numbers(spark):
    from starling.sources import staging

    # Log files made up for this test: a trailing newline, an empty line and a broken line.
    root = tempfile.mkdtemp(prefix="run-logs-")
    import os

    os.makedirs(f"{root}/2018/11")
    with open(f"{root}/2018/11/2018-11-01-s000.json", "w") as f:
        f.write('{"userId": "1", "page": "NextSong"}\n\n{"userId": "2"\n')
    with open(f"{root}/2018/11/2018-11-02-s000.json", "w") as f:
        f.write('{"userId": "3"}')
    lines = staging.read_log_files(spark, root)
    got = sorted((r.log_file.rsplit("/", 1)[-1], r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("2018-11-01-s000.json", 1, '{"userId": "1", "page": "NextSong"}'),
        ("2018-11-01-s000.json", 2, ""),
        ("2018-11-01-s000.json", 3, '{"userId": "2"'),
        ("2018-11-02-s000.json", 1, '{"userId": "3"}'),
    ]
    staged = staging.stage_events(lines, carry=("line_no",))
    assert sorted(r.userid for r in staged.events.collect()) == [1, 3]
    assert sorted(r.line_no for r in staged.quarantine.collect()) == [2, 3]


def test_delimited_staging_skips_header_lines(spark):
    # Catalog files made up for this test, each starting with two header lines.
    root = tempfile.mkdtemp(prefix="run-songs-")
    for i, row in enumerate(['1,AR1,"Artist, The",40.5,-73.5,"To\nwn",SO1,Song,180.5,1990', '1,,Solo,,,,SO2,"Other ""Song""",179.4,0']):
        with open(f"{root}/part-{i}.csv", "w") as f:
            f.write("a,b\nc,d\n" + row + "\n")
    rows = csv.stage_delimited(spark, root, schemas.STAGING_SONGS_SPEC, headers=2)
    from decimal import Decimal

    assert bag(rows) == Counter(
        [
            (1, None, "Solo", None, None, None, "SO2", 'Other "Song"', Decimal(179), 0),
            (1, "AR1", "Artist, The", Decimal(41), Decimal(-74), "To\nwn", "SO1", "Song", Decimal(181), 1990),
        ]
    )
    with pytest.raises(ValueError):
        csv.stage_delimited(spark, root, schemas.STAGING_SONGS_SPEC, file_type="xml")


def test_delimited_staging_reads_json_by_key(spark):
    # Catalog lines made up for this test.
    root = tempfile.mkdtemp(prefix="run-songs-")
    with open(f"{root}/part-0.json", "w") as f:
        f.write('{"song_id": "SO1", "Title": "Song", "duration": 180.5}\nnot an object\n')
    rows = csv.stage_delimited(spark, root, schemas.STAGING_SONGS_SPEC, file_type="json").collect()
    assert [(r.song_id, r.title, r.duration, r.year) for r in rows] == [("SO1", "Song", 181, None)]


def test_jdbc_declares_every_star_column():
    from starling.sources import jdbc

    assert jdbc.column_types(schemas.DIM_DATE) == "date DATE, id VARCHAR(256)"
    assert jdbc.column_types(schemas.DIM_TITLE, "TEXT") == "title TEXT, id VARCHAR(256)"
    for spec in schemas.NEWS_STAR_TABLES + schemas.SONGPLAY_TABLES:
        assert [part.split(" ")[0] for part in jdbc.column_types(spec).split(", ")] == spec.names


def test_entity_rank_needs_few_rounds_on_a_long_chain(spark, monkeypatch):
    size, rounds, kept = 30, [], graph.kept
    monkeypatch.setattr(graph, "kept", lambda df, name: rounds.append(name) or kept(df, name))
    nodes = spark.createDataFrame([(f"n{i}", "ORG") for i in range(size + 2)], "text string, label string")
    weights = [1 + 9 * (i % 3) for i in range(size - 1)]
    pairs = [(f"n{i}", "ORG", f"n{i + 1}", "ORG", w) for i, w in enumerate(weights)]
    pairs = spark.createDataFrame(pairs, "text_a string, label_a string, text_b string, label_b string, titles long")
    got = {r.text: r.rank for r in graph.entity_rank(nodes, pairs).collect()}
    step = np.full((size + 2, size + 2), 1 / (size + 2))  # columns of nodes without edges
    step[:, :size] = 0
    for i, w in enumerate(weights):
        step[i, i + 1] = step[i + 1, i] = w
    step /= step.sum(axis=0)
    exact = np.linalg.solve(np.eye(size + 2) - 0.85 * step, np.full(size + 2, 0.15 / (size + 2)))
    assert max(abs(got[f"n{i}"] / exact[i] - 1) for i in range(size + 2)) < 2e-4
    assert 1 < rounds.count("rank-round") <= 25
