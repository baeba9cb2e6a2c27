"""Matching of titles and songs keeps the rows between its steps few and small. All titles and plays here are made up for the test."""

from __future__ import annotations

import datetime as dt

from starling.operators import near_songs
from starling.sources import staging


def test_near_songs_are_compared_before_any_shuffle_of_pairs(spark):
    plays = [{"page": "NextSong", "ts": 1, "userid": 7, "song": song, "artist": "Orvik"} for song in ("Glass Harbour", "Glas Harbor", "Other")]
    events = spark.createDataFrame(plays, "page string, ts long, userid int, song string, artist string")
    songs = spark.createDataFrame([{"song_id": "S1", "title": "Glass Harbor", "artist_name": "Orvik"}], staging.schema_of(staging.STAGING_SONGS))
    matched = near_songs.near_song_matches(events, songs)
    assert {(r.song, r.songid, r.distance) for r in matched.collect()} == {("Glass Harbour", "S1", 1), ("Glas Harbor", "S1", 1)}
    plan = matched._jdf.queryExecution().analyzed().toString()
    assert "Distinct" not in plan and "Deduplicate" not in plan
