"""Rows that arrive late, and partitions whose rows disappear. All lines and titles here are made up for the test."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from starling.functions.dates import lenient_decimal
from starling.operators import entities, titles
from starling.sources import staging
from starling.sources.parquet import replace_partitions
from starling.streaming import jobs


def test_a_file_of_an_old_day_still_counts(spark):
    base = tempfile.mkdtemp(prefix="run-late-")
    for number, day in enumerate(("10", "11", "05", "05")):  # the last one delivers the same line again
        row = (f"log/2018/11/2018-11-{day}-s001.json", 1, '{"page":"NextSong","ts":1,"userId":"7"}')
        spark.createDataFrame([row], jobs.LOG_LINE_SCHEMA).coalesce(1).write.parquet(f"{base}/in/{number}")
        jobs.dedup_lines(jobs.file_stream(spark, f"{base}/in/*", jobs.LOG_LINE_SCHEMA), f"{base}/out", f"{base}/checkpoint")
    assert sorted(r.log_file[-12:-10] for r in spark.read.parquet(f"{base}/out").collect()) == ["05", "10", "11"]


def test_a_snapshot_exactly_seven_days_old_counts(spark):
    rows = [("a", 1, "x", 1000, "s", 1000 + 604800), ("b", 1, "x", 1000, "s", 1001 + 604800)]
    timely = jobs.timely_submissions(spark.createDataFrame(rows, jobs.SUBMISSION_SCHEMA))
    assert [r.submission_id for r in timely.collect()] == ["a"]


def test_an_older_snapshot_that_arrives_last_counts(spark):
    # Snapshots in order of arrival: titles, communities and times are all made up.
    day = 86400
    snapshots = [("a", "Orvik wins", 3 * day, "x", 3 * day + 50), ("b", "Orvik and Orvik", 3 * day, "x", 3 * day + 5)]
    snapshots += [(f"c{i}", "Orvik", 9 * day, "x", 9 * day + i) for i in range(12)]
    snapshots += [("a", "nothing", 3 * day, "x", 3 * day + 20), ("b", "nothing", 3 * day, "x", 3 * day + 6), ("c0", "nothing", 9 * day, "x", 17 * day)]
    rows = [(i, 1, title, created, community, retrieved) for i, title, created, community, retrieved in snapshots]
    names = spark.createDataFrame([("Orvik", "GPE"), ("wins", "DATE")], "text string, label string")
    for order in (rows, rows[::-1]):
        base = tempfile.mkdtemp(prefix="run-snapshots-")
        for piece in range(0, len(order), 6):  # the stream stops and starts again after each file
            spark.createDataFrame(order[piece : piece + 6], jobs.SUBMISSION_SCHEMA).coalesce(1).write.parquet(f"{base}/in/{piece}")
            jobs.tag_snapshots(jobs.file_stream(spark, f"{base}/in/*", jobs.SUBMISSION_SCHEMA), names, f"{base}/out", f"{base}/checkpoint")
        counts = {(str(r.day), r.text): r.mentions for r in jobs.entity_counts_table(spark, f"{base}/out").collect()}
        assert counts == {("1970-01-04", "Orvik"): 2, ("1970-01-10", "Orvik"): 12}
        flagged = jobs.trending_communities(jobs.community_counts_table(spark, f"{base}/out")).collect()
        assert [(r.subreddit, str(r.day), r.mentions, r.baseline) for r in flagged] == [("x", "1970-01-10", 12, 2 / 7)]


def test_emptied_partitions_are_replaced(spark):
    path = tempfile.mkdtemp(prefix="run-replace-") + "/t"
    rows = [("a", 1), ("b", 2), ("c", 3)]
    replace_partitions(spark.createDataFrame(rows, "v string, day int"), path, F.lit(True), by=("day",))
    replace_partitions(spark.createDataFrame([("d", 1)], "v string, day int"), path, F.col("day") < 3, by=("day",))
    assert sorted((r.v, r.day) for r in spark.read.parquet(path).collect()) == [("c", 3), ("d", 1)]


def test_only_one_whole_object_is_an_object(spark):
    lines = ['{"page":"A"}', ' {"page":"A"} ', "{}", '{"page":"A"} {"page":"B"}', '{"page":"A"}junk}', "{'page':'A'}", '{"page":"A"},{"page":"B"}', "", None, "[1]", "3"]
    lines += ['{"page":"A"}],"x":[{"b":2}', '{"page":"A"}],"end":1}', '{"page":"]","a":[1,2]}']
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(staging.parsed_object(F.col("line")).isNotNull()).collect()
    assert [r[0] for r in got] == [True] * 3 + [False] * 10 + [True]


def test_numbers_are_rounded_once(spark):
    texts = ["218.4999999999999", "218.5", "-0.5", "2.4e0", "7"]
    got = spark.createDataFrame([(x,) for x in texts], "t string").select(lenient_decimal("t")).collect()
    assert [int(r[0]) for r in got] == [218, 219, -1, 2, 7]


def test_every_title_gets_its_own_entities(spark):
    names = [(f"Name{i}", "ORG") for i in range(50)]
    rows = spark.range(2000).select(F.concat(F.lit("about Name"), F.col("id") % 50).alias("title"), F.col("id").alias("extra"))
    dictionary = spark.createDataFrame(names, "text string, label string")
    for df in (rows.repartition(8), rows.groupBy("title", "extra").count()):
        tagged = entities.tag_entities_dictionary(df, dictionary).collect()
        assert len(tagged) == 2000
        assert all([e.text for e in r.entities] == [r.title.split()[1]] for r in tagged)


def test_a_source_without_kept_rows_counts_zero(spark):
    news = spark.createDataFrame([], "article_id long, title string, year string, month string, day string")
    social = spark.createDataFrame([("a", 50, "t", 1460000000, "s", 1460000001)], jobs.SUBMISSION_SCHEMA)
    assert {r.source: r.rows for r in titles.count_by_source(news, social).collect()} == {"news": 0, "social": 1, "total": 1}
