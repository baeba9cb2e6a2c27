"""Jobs that start from files and jobs that replace single days, on titles and names made up for the tests."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starling.operators import entities, star
from starling.operators.titles import TitleSource
from starling.plans import news, updates
from starling.session import work_dir
from starling.sources import csv
from starling.sources.parquet import DAY_PARTITIONS, read_partitioned, write_partitioned
from tests.helpers import bag

TITLES = [
    ("Ada Lovelace visits New York", 2016, 3, 1),
    (" Ada Lovelace visits New York", 2016, 3, 1),
    ("New York City and York", 2016, 3, 2),
    ("Ada, again: York!", 2016, 3, 2),
    ("Nothing here", 2016, 3, 3),
    ("New York on no day", 2016, 2, 31),
    ("", 2016, 3, 3),
]
NAMES = [("Ada Lovelace", "PERSON"), ("Ada", "PERSON"), ("New York", "GPE"), ("York", "GPE")]
FLAT = ["title", "date", "ner.text", "ner.label", "year", "month", "day"]


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame(TITLES, news.TITLE_SCHEMA)


@pytest.fixture(scope="module")
def names(spark):
    return spark.createDataFrame(NAMES, "text string, label string")


def test_job_from_files_takes_any_sources(spark, names):
    base = work_dir(spark, "files-test")
    folders = {
        "parts": ("title string, year string, month string, day string", [("Ada in York", "2016.0", "3.0", " 1"), (None, "2016", "1", "1"), ("York", "n/a", "1", "1"), ("York", "2015", "1", "1")]),
        "epoch": ("title string, at string, votes string", [("York `quoted`, twice: York", "1456790400", "11"), ("York", "1456790400", "10"), ("York", None, "99"), ("York", "1456790400", None)]),
        "text": ("headline string, posted string", [("Ada\nand York", "2016-03-01T23:59:59Z"), ("York", "2016-03-41T00:00:00Z"), ("York", "soon")]),
    }
    for name, (schema, rows) in folders.items():
        csv.export_csv(spark.createDataFrame(rows, schema), f"{base}/{name}", files=2)
    sources = [
        TitleSource(f"{base}/text", "headline", "posted", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        TitleSource(f"{base}/parts"),
        TitleSource(f"{base}/epoch", time="at", above=("votes", 10)),
    ]
    got = news.run_news_job_from_files(spark, sources, names, f"{base}/out", f"starling_files_{uuid.uuid4().hex[:8]}")
    assert Counter((r.title, str(r.date), r.text) for r in got.collect()) == Counter(
        [("Ada in York", "2016-03-01", "Ada"), ("Ada in York", "2016-03-01", "York")]
        + [("York `quoted`, twice: York", "2016-03-01", "York")] * 2
        + [("Ada\nand York", "2016-03-01", "Ada"), ("Ada\nand York", "2016-03-01", "York")]
    )


def test_days_are_replaced_in_every_stage(spark, titles, names):
    out, database = work_dir(spark, "days-test"), f"starling_days_{uuid.uuid4().hex[:8]}"
    first = updates.on_day(2016, 3, 1)
    load = lambda rows, chosen: updates.load_days(rows, names, chosen, out, database)
    load(titles.where(~first), ~first)
    files = {f: f for f in spark.read.parquet(f"{out}/fact_ner").where(~first).inputFiles()}
    load(titles.where(first), first)
    tables = load(titles.where(first), first)
    whole = star.named_facts(**star.build_star(entities.entity_mentions(titles, names)).tables())
    named = lambda: bag(star.named_facts(**{n: t.drop(*DAY_PARTITIONS) for n, t in tables.items()}))
    assert named() == bag(whole)
    tables = load(titles.limit(0), first)
    assert named() == bag(whole.where("date != '2016-03-01'"))
    assert read_partitioned(spark, f"{out}/titles", first).count() == spark.read.parquet(f"{out}/star/fact_news").where(first).count() == 0
    assert set(files) <= set(spark.read.parquet(f"{out}/fact_ner").inputFiles())  # other days keep their files
    for name in ("dim_title", "dim_date", "dim_ner"):
        ids = [r.id for r in tables[name].collect()]
        assert len(ids) == len(set(ids)) == spark.read.parquet(f"{out}/star/{name}").count()


@pytest.mark.parametrize(
    "after",
    [
        NAMES,
        [*NAMES, ("New York City", "GPE"), ("here", "ORG")],
        [n for n in NAMES if n[0] not in ("New York", "Ada Lovelace")],
        [(text, "ORG" if text == "York" else label) for text, label in NAMES],
        [(text, "DATE") for text, _ in NAMES],
        [*NAMES, ("York", "FAC"), ("on no", "LAW"), ("Nothing  here", "LAW")],
    ],
)
def test_dictionary_changes_reach_only_titles_that_hold_them(spark, titles, names, after, monkeypatch):
    base = work_dir(spark, "dictionary-test")
    write_partitioned(titles, f"{base}/titles")
    news.write_mentions(read_partitioned(spark, f"{base}/titles"), names, f"{base}/fact_ner")
    updates.write_title_index(read_partitioned(spark, f"{base}/titles"), f"{base}/index")
    current = spark.createDataFrame(after, "text string, label string")
    expected, tagged = bag(entities.entity_mentions(titles, current).select(*FLAT)), []
    tag = entities.entity_mentions
    monkeypatch.setattr(entities, "entity_mentions", lambda rows, *a: tagged.extend(r.title for r in rows.collect()) or tag(rows, *a))
    for _ in range(2):
        got = updates.refresh_dictionary(spark, names, current, f"{base}/titles", f"{base}/index", f"{base}/fact_ner")
        assert bag(got.select(*FLAT)) == expected
    changed = {text for text, _ in set(after) ^ set(NAMES)}
    assert all(any(text in title for text in changed) for title in tagged)
    files = set(spark.read.parquet(f"{base}/fact_ner").inputFiles())
    updates.refresh_dictionary(spark, current, current, f"{base}/titles", f"{base}/index", f"{base}/fact_ner")
    assert files == set(spark.read.parquet(f"{base}/fact_ner").inputFiles())
