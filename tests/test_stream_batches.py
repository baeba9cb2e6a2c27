"""Micro-batches of the streams, and batches of log files. All log lines here are made up for the test."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from starling.operators import songplays
from starling.plans import songplay
from starling.sources import staging
from starling.streaming import jobs


def _deliver(spark, folder: str, name: str, events: list[dict], day: str = "05") -> None:
    rows = [(f"log/2018/11/2018-11-{day}-s{name}.json", n, json.dumps({"page": "NextSong"} | e)) for n, e in enumerate(events)]
    spark.createDataFrame(rows, jobs.LOG_LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


@pytest.mark.parametrize("size,batches", [(jobs.BATCH_BYTES, 1), (1, 4)])
def test_many_small_files_make_one_batch(spark, size, batches):
    base = tempfile.mkdtemp(prefix="run-batches-")
    for name in "0123":
        _deliver(spark, f"{base}/in", name, [{"userId": "7", "ts": 1541376000000 + int(name)}] * 2)
    lines = jobs.file_stream(spark, f"{base}/in/*", jobs.LOG_LINE_SCHEMA, size)
    jobs.keep_plays(lines, f"{base}/out", f"{base}/checkpoint")
    rows = spark.read.parquet(f"{base}/out").collect()
    assert len(rows) == 8
    assert len({r.batch_id for r in rows}) == batches


def test_stream_conditions_read_parsed_columns(spark, monkeypatch):
    base, plans = tempfile.mkdtemp(prefix="run-parsed-"), []
    _deliver(spark, f"{base}/in", "0", [{"userId": "7", "ts": 1541376000000}])
    chosen = songplays.valid_plays

    def seen(events):
        plans.append(events._jdf.queryExecution().withCachedData().toString())
        return chosen(events)

    monkeypatch.setattr(songplays, "valid_plays", seen)
    lines = jobs.file_stream(spark, f"{base}/in/*", jobs.LOG_LINE_SCHEMA)
    jobs.keep_plays(lines, f"{base}/out", f"{base}/plays")
    jobs.maintain_users(lines, f"{base}/users", f"{base}/latest")
    assert plans and all(plan.startswith("InMemoryRelation") for plan in plans)


@pytest.mark.parametrize(
    "job,columns",
    [
        (jobs.keep_plays, {"page", "ts", "userid"}),
        (jobs.maintain_users, {"page", "ts", "userid", "firstname", "lastname", "gender", "level"}),
        (jobs.dedup_lines, {"page", "ts", "userid"}),
    ],
)
def test_streams_hold_only_the_columns_they_use(spark, monkeypatch, job, columns):
    held = []
    for name in ("write_batches", "keep_unseen"):
        monkeypatch.setattr(jobs, name, lambda rows, *rest: held.append(rows.columns))
    job(spark.createDataFrame([], jobs.LOG_LINE_SCHEMA), "out", "checkpoint")
    assert [set(c) for c in held] == [columns | {"log_file", "line_no", "file_day"}]


def test_a_late_play_keeps_the_newer_user_row(spark):
    base = tempfile.mkdtemp(prefix="run-users-")
    for name, ts, level in (("0", 2000, "paid"), ("1", 1000, "free"), ("2", 2000, "free")):
        _deliver(spark, f"{base}/in", name, [{"userId": "7", "ts": ts, "level": level}])
        jobs.maintain_users(jobs.file_stream(spark, f"{base}/in/*", jobs.LOG_LINE_SCHEMA), f"{base}/out", f"{base}/checkpoint")
        assert [r.level for r in jobs.users_table(spark, f"{base}/out").collect()] == ["free" if name == "2" else "paid"]


def test_a_day_of_logs_is_parsed_before_its_plays_are_chosen(spark, monkeypatch):
    base, plans = tempfile.mkdtemp(prefix="run-day-"), []
    _deliver(spark, f"{base}/in", "000", [{"userId": "7", "ts": 1541376000000}])
    chosen = songplays.songplays

    def seen(events, songs):
        plans.append(events._jdf.queryExecution().analyzed().toString())
        return chosen(events, songs)

    monkeypatch.setattr(songplays, "songplays", seen)
    songs = spark.createDataFrame([], staging.schema_of(staging.STAGING_SONGS))
    songplay.load_songplay_batch(spark, spark.read.parquet(f"{base}/in/*"), songs, "2018-11-05", f"{base}/out")
    assert spark.read.parquet(f"{base}/out/songplays").count() == 1
    assert len(plans) == 1 and "from_json" not in plans[0]


def test_each_line_is_parsed_once(spark):
    lines = spark.createDataFrame([("log/2018/11/2018-11-05-s000.json", 1, '{"PAGE":"Home","ts":"1.5","userId":7,"userid":8}')], jobs.LOG_LINE_SCHEMA)
    for staged in (staging.stage_events(lines).events, staging.stage_events_by_paths(lines).events):
        plan = staged._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(StructField(o") == 1
    row = staging.stage_events(lines).events.first()
    assert (row.page, row.ts, row.userid, row.artist) == ("Home", 2, 7, None)


def test_trends_read_the_counts_once(spark):
    rows = [("a", f"2016-03-{d:02}", n) for d, n in ((1, 7), (2, 14), (8, 9), (9, 10), (20, 12))] + [("b", "2016-03-02", 9)]
    counts = spark.createDataFrame(rows, "subreddit string, day string, mentions long").withColumn("day", F.to_date("day"))
    got = jobs.trending_communities(counts)
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.subreddit, r.day.day, r.mentions, r.baseline) for r in got.collect()} == {("a", 2, 14, 1.0), ("a", 9, 10, 23 / 7), ("a", 20, 12, 0.0)}
