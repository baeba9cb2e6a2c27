"""Bring loaded song-play tables up to date after the catalog changed, matching only the plays that it can affect."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starling.operators.songplays import songplays, valid_plays, with_start_time

MATCHED_ON = {"title": "song", "artist_name": "artist", "duration": "length"}


def changed_songs(before: DataFrame, after: DataFrame) -> DataFrame:
    """The (song, artist, length) for which the two staged catalogs hold other ids, or another number of rows."""
    columns = [*MATCHED_ON, "song_id", "artist_id"]
    before, after = before.select(*columns), after.select(*columns)
    changed = before.exceptAll(after).union(after.exceptAll(before))
    return changed.select(*MATCHED_ON).distinct().withColumnsRenamed(MATCHED_ON)


def refresh_songplays(plays: DataFrame, events: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``plays``, built from ``events`` and catalog ``before``, as they are with catalog ``after``.

    Only plays of changed songs are matched again, with those of the same second, since a row of ``plays`` names its
    second but not its song. All other rows pass through untouched, and a second run gives the same rows.
    """
    timed = with_start_time(valid_plays(events))
    seconds = timed.join(changed_songs(before, after), [*MATCHED_ON.values()], "left_semi").select("start_time").distinct()
    again = timed.join(seconds, "start_time", "left_semi").select(*events.columns)
    return plays.join(seconds, "start_time", "left_anti").select(*plays.columns).unionByName(songplays(again, after))
