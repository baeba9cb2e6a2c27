"""Column functions and small-row edge cases of tagging, staging and keys."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from starling.functions import (
    clean_entity_text,
    clean_title,
    date_from_parts,
    epoch_millis_to_ts,
    lenient_int,
    play_id_time,
    stable_id,
    time_parts,
    title_tokens,
    trim_spaces,
)
from starling.operators import entities
from starling.sources import staging


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_lenient_int(spark):
    values = ["3", "3.0", "3.9", "x", "NaN", None, " 7", "-3.9", "", "1e3", "2147483648", "Infinity", "3d"]
    got = [r[0] for r in one_column(spark, values).select(lenient_int("v")).collect()]
    assert got == [3, 3, 3, None, None, None, 7, -3, None, 1000, None, None, None]


def test_date_from_parts(spark):
    df = spark.createDataFrame([(2016, 2, 29), (2016, 2, 30), (2016, 13, 1), (2016, 3, None), (2016, 0, 5)], "y int, m int, d int")
    got = [r[0] for r in df.select(date_from_parts("y", "m", "d")).collect()]
    assert got == [dt.date(2016, 2, 29), None, None, None, None]


def test_trim_and_cleaning(spark):
    assert [r[0] for r in one_column(spark, [" a ", "a\t"]).select(trim_spaces("v")).collect()] == ["a", "a\t"]
    assert [r[0] for r in one_column(spark, ["Café", "a/é/b", "a/b/c"]).select(clean_title("v")).collect()] == [
        "Café",
        "ab",
        "a/b/c",
    ]
    got = [r[0] for r in one_column(spark, ["Café O'Neil—U.S.", "北京", "Q`Tarra"]).select(clean_entity_text("v")).collect()]
    assert got == ["Caf O'NeilU.S.", "", "QTarra"]


def test_tokens(spark):
    df = one_column(spark, ['  "Valdoria," (says)   `Orvik`! ', None, "", ",,, ."])
    got = [r[0] for r in df.select(title_tokens("v")).collect()]
    assert got == [["Valdoria", "says", "Orvik"], [], [], []]


def test_stable_id_is_length_prefixed_md5(spark):
    df = spark.createDataFrame([("Café", "ORG")], "t string, l string")
    got = df.select(stable_id("t", "l")).first()[0]
    assert got == hashlib.md5("5:Café3:ORG".encode()).hexdigest()
    a, b = spark.createDataFrame([("ab", "c"), ("a", "bc")], "x string, y string").select(stable_id("x", "y")).collect()
    assert a[0] != b[0]


def test_epoch_millis_and_play_id(spark):
    df = one_column(spark, [1541106106796], "bigint").select(epoch_millis_to_ts("v").alias("t"))
    assert df.select(F.date_format("t", "yyyy-MM-dd HH:mm:ss")).first()[0] == "2018-11-01 21:01:46"
    assert df.select(play_id_time("t")).first()[0] == "6c5c1e5346795a7bd4b25bc8fc265865"


def test_time_parts_iso_week_and_sunday_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 1, 3, 5, 0, 0),)], "t timestamp")
    parts = df.select(*[c.alias(n) for n, c in time_parts("t").items()]).first().asDict()
    assert parts == {"hour": 5, "day": 3, "week": 53, "month": 1, "year": 2016, "weekday": 0}


def test_tagging_leftmost_longest_and_smallest_label(spark):
    # Dictionary and titles made up for this test.
    dictionary = spark.createDataFrame(
        [("New", "GPE"), ("New Tam", "LOC"), ("New Tam Bay", "GPE"), ("Tam Bay", "ORG"), ("Bay", "LOC"), ("Bay", "GPE")],
        "text string, label string",
    )
    titles = spark.createDataFrame([("New Tam Bay, Bay and New Tam",), ("nothing here",), (None,)], "title string")
    for kwargs in ({}, {"broadcast_limit": 0}):
        got = entities.tag_entities_dictionary(titles, dictionary, **kwargs).collect()
        by_title = {r.title: [(e.text, e.label) for e in r.entities] for r in got}
        assert by_title["New Tam Bay, Bay and New Tam"] == [("New Tam Bay", "GPE"), ("Bay", "GPE"), ("New Tam", "LOC")]
        assert by_title["nothing here"] == []
        assert by_title[None] == []


def test_a_small_dictionary_is_looked_up_within_each_row(spark, monkeypatch):
    # Titles and names made up for this test.
    names = spark.createDataFrame([("Orvik", "GPE"), ("Orvik Bay", "LOC"), ("Bay", "DATE")], "text string, label string")
    titles = spark.createDataFrame([("Orvik Bay (Orvik), Bay",), ("(Orvik Bay",), ("none",), ("",), (None,)], "title string")
    tagged, mentions = entities.tag_entities_dictionary(titles, names), entities.tag_mentions_dictionary(titles, names)
    for df in (tagged, mentions):
        lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        rows = "".join(line for line in lines if not line.lstrip().startswith(":"))  # without the plan of the dictionary
        assert "Join" not in rows and "Aggregate" not in rows
        assert "__tokens" not in rows  # a column of that name would store the dictionary in every row
    looked_up = [sorted(map(str, df.collect())) for df in (tagged, mentions)]
    monkeypatch.setattr(entities, "LOOKUP_MAX_BYTES", 0)
    joined = [entities.tag_entities_dictionary(titles, names), entities.tag_mentions_dictionary(titles, names)]
    assert looked_up == [sorted(map(str, df.collect())) for df in joined]
    assert len(looked_up[1]) == 3


def test_staging_matches_keys_ignoring_case(spark):
    # Log lines made up for this test, with a truncated and an empty line.
    lines = spark.createDataFrame(
        [
            ("f", 1, '{"userId": "39", "SESSIONID": 7, "length": 200.5, "ts": 1541106106796, "page": "NextSong"}'),
            ("f", 2, '{"userId": "", "sessionId": "x", "length": "-2.5", "Page": "Home"}'),
            ("f", 3, '{"userId": "4'),
            ("f", 4, ""),
            ("f", 5, "[1, 2]"),
        ],
        "log_file string, line_no bigint, line string",
    )
    staged = staging.stage_events(lines)
    rows = staged.events.select("userid", "sessionid", "length", "ts", "page").collect()
    assert [tuple(r) for r in rows] == [
        (39, 7, Decimal("201"), 1541106106796, "NextSong"),
        (None, None, Decimal("-3"), None, "Home"),
    ]
    assert sorted(r.line_no for r in staged.quarantine.collect()) == [3, 4, 5]
    by_path = staging.stage_events_by_paths(lines).events.select("userid", "sessionid").collect()
    assert [tuple(r) for r in by_path] == [(39, None), (None, None)]
