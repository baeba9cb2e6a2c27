"""Listener reports against row-by-row versions, on the odd play log, and on tastes made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

from starling.operators import catalog_changes, listeners, near_songs, songplays
from starling.plans import songplay
from starling.sources import raw, staging
from tests.helpers import bag


@pytest.fixture(scope="module")
def plays(spark, odd):
    events = staging.stage_events(raw.play_log(spark, odd), carry=("log_file", "line_no")).events.collect()
    return [e for e in events if e.page == "NextSong" and e.userid is not None and e.ts is not None and e.ts > 0]


def moment(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def test_users_history(spark, odd, plays):
    latest = {}
    for e in sorted(plays, key=lambda e: (e.log_file, e.line_no)):
        latest[e.userid, e.ts] = (e.firstname, e.lastname, e.gender, e.level)
    periods = []
    for (user, ts), attributes in sorted(latest.items()):
        if not periods or periods[-1][0] != user or periods[-1][1] != attributes:
            periods.append((user, attributes, ts))
    ends = [moment(b[2]) if a[0] == b[0] else None for a, b in zip(periods, [*periods[1:], (None,)])]
    expected = Counter((u, *a, moment(ts), end) for (u, a, ts), end in zip(periods, ends))
    assert Counter(map(tuple, songplay.users_history(spark, odd).collect())) == expected


def test_attributes_that_return_start_a_new_period(spark):
    levels = ["free", "paid", "paid", "free", None, None, "free"]
    rows = [("f", n, "NextSong", 7, 1 + n * 20_000_000, "A", "B", "F", level) for n, level in enumerate(levels)]
    events = spark.createDataFrame(rows, "log_file string, line_no long, page string, userid int, ts long, firstname string, lastname string, gender string, level string")
    got = listeners.users_history(events).orderBy("valid_from").collect()
    assert [r.level for r in got] == ["free", "paid", "free", None, "free"]
    assert [r.valid_to for r in got] == [*(r.valid_from for r in got[1:]), None]


def test_user_retention(spark, odd, plays):
    weeks = defaultdict(set)
    for e in plays:
        day = moment(e.ts // 1000 * 1000).date()
        weeks[e.userid].add(day - dt.timedelta(days=day.weekday()))
    cohorts = Counter(min(w) for w in weeks.values())
    users = Counter((min(w), (x - min(w)).days // 7) for w in weeks.values() for x in w)
    expected = {key: (n, n / cohorts[key[0]]) for key, n in users.items()}
    assert {(r.cohort_week, r.weeks_after): (r.users, r.share) for r in songplay.user_retention(spark, odd).collect()} == expected


def test_unmatched_plays(spark, odd, plays):
    songs = songplay.staged_songs(spark, odd).collect()
    expected = {}
    for key, n in Counter((e.song, e.artist, e.length) for e in plays).items():
        song, artist, length = key
        same_title = [s for s in songs if song is not None and s.title == song]
        lengths = {s.duration for s in same_title if artist is not None and s.artist_name == artist}
        if length is None or length not in lengths:
            gap = min(abs(length - d) for d in lengths) if lengths and length is not None else None
            expected[key] = ("length" if lengths else "artist" if same_title else "title", gap, n)
    got = {(r.song, r.artist, r.length): (r.reason, r.gap_seconds, r.plays) for r in songplay.unmatched_plays(spark, odd).collect()}
    assert got == expected


def test_recommendations_follow_taste_better_than_popularity(spark, monkeypatch):
    # Listeners made up for the test: each plays mostly the songs of one of five styles.
    monkeypatch.setattr(listeners, "POPULAR_SONGS", 20)
    rng, rows, hidden = random.Random(3), [], defaultdict(set)
    for user in range(150):
        style = [f"S{user % 5}-{n}" for n in range(30)]
        chosen = rng.sample(style, 18) + [f"S{rng.randrange(5)}-{rng.randrange(30)}" for _ in range(3)]
        for n, song in enumerate(chosen):
            if n < 6:
                hidden[user].add(song)
        start = dt.datetime(2018, 11, 1)
        seen = [s for s in chosen if s not in hidden[user]]
        rng.shuffle(seen)
        rows += [(user, song, start + dt.timedelta(minutes=4 * n)) for n, song in enumerate(seen)]
    rows += [(999, None, start), (None, "S0-1", start)]
    plays = spark.createDataFrame(rows, "userid int, songid string, start_time timestamp")
    got = listeners.recommend_songs(plays).collect()
    played, popularity = defaultdict(set), Counter({s: 0 for _, s, _ in rows if s})
    for user, song, _ in rows:
        played[user].add(song)
        popularity[song] += 1
    assert all(r.songid not in played[r.userid] for r in got)
    assert Counter(r.userid for r in got) == {user: 10 for user in range(150)}
    by_popularity = sum(s in hidden[u] for u in range(150) for s in [s for s, _ in popularity.most_common() if s not in played[u]][:10])
    assert sum(r.songid in hidden[r.userid] for r in got) > 2 * by_popularity


def test_near_songs_equal_comparing_every_pair(spark):
    # Titles and artists made up for the test, from few letters so that many lie close together.
    rng = random.Random(8)
    name = lambda most: "".join(rng.choices("abÀé ", k=rng.randint(0, most)))
    songs = [(f"S{i:03}", name(7), name(5)) for i in range(150)] + [(None, "ab", "ab"), ("S999", None, "a")]
    plays = [(name(7).upper(), name(5)) for _ in range(200)] + [(None, "a"), ("a", None)]

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    expected = {}
    for (song, artist), n in Counter(p for p in plays if None not in p).items():
        apart = min((edits(song.lower(), t.lower()) + edits(artist.lower(), a.lower()), i) for i, t, a in songs if i and t is not None)
        if apart[0] <= 3:
            expected[song, artist] = (*apart[::-1], n)
    events = spark.createDataFrame([("NextSong", 1, 1, *p) for p in plays], "page string, ts long, userid int, song string, artist string")
    catalog = spark.createDataFrame(songs, "song_id string, title string, artist_name string")
    got = near_songs.near_song_matches(events, catalog).collect()
    assert {(r.song, r.artist): (r.songid, r.distance, r.plays) for r in got} == expected


def test_changed_catalog_reaches_its_plays(spark, odd):
    events, songs = songplay.staged_events(spark, odd), songplay.staged_songs(spark, odd)
    earlier = songs.where("year % 3 != 0").withColumn("duration", F.expr("if(year % 3 = 1, duration + 7, duration)"))
    earlier = earlier.union(earlier.where("year % 2 = 0")).select(*songs.columns)
    now = songplays.songplays(events, songs)
    for loaded in (songplays.songplays(events, earlier), now):  # the second run finds the job done
        assert bag(catalog_changes.refresh_songplays(loaded, events, earlier, songs)) == bag(now)
    assert catalog_changes.changed_songs(songs, songs).isEmpty()


def test_recommendation_tasks_grow_in_number_with_the_plays(spark, monkeypatch):
    # Plays made up for the test.
    start = dt.datetime(2018, 11, 1)
    rows = [(user, f"S{(user + n) % 30}", start + dt.timedelta(minutes=n)) for user in range(20) for n in range(10)]
    plays = spark.createDataFrame(rows, "userid int, songid string, start_time timestamp")
    want = {(r.userid, r.rank, r.songid) for r in listeners.recommend_songs(plays).collect()}
    monkeypatch.setattr(listeners, "TASK_PLAYS", 10)
    got = listeners.recommend_songs(plays)
    assert re.search(r"hashpartitioning\(userid#\d+, 21\), REPARTITION_BY_NUM", got._jdf.queryExecution().executedPlan().toString())
    assert {(r.userid, r.rank, r.songid) for r in got.collect()} == want
