"""The song-play warehouse: songplays fact, users/songs/artists/time dimensions and play reports.

Inputs are the typed staging tables (see :mod:`starling.sources.staging`). Plays are
matched to the catalog on song title, artist name and whole-second length; a play that
matches several catalog rows gives one row per match, and an unmatched play stays with
null song and artist ids. The catalog grows with the data, so the join is left to
adaptive execution (broadcast when the measured catalog is small, otherwise a
sort-merge join whose hot keys are split by skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions import epoch_millis_to_ts, play_id_session, play_id_time, time_parts
from starling.operators.trends import rank_within

SONGPLAY_COLUMNS = (
    "playid",
    "start_time",
    "userid",
    "level",
    "songid",
    "artistid",
    "sessionid",
    "location",
    "user_agent",
)
USER_COLUMNS = ("userid", "first_name", "last_name", "gender", "level")
SONG_COLUMNS = ("songid", "title", "artistid", "year", "duration")
ARTIST_COLUMNS = ("artistid", "name", "location", "lattitude", "longitude")
TIME_COLUMNS = ("start_time", "hour", "day", "week", "month", "year", "weekday")


def valid_plays(events: DataFrame) -> DataFrame:
    """Song plays with a positive time and a user: page NextSong, ts > 0, userid not null."""
    return events.where(
        (F.col("page") == F.lit("NextSong"))
        & F.col("ts").isNotNull()
        & (F.col("ts") > F.lit(0))
        & F.col("userid").isNotNull()
    )


def loose_plays(events: DataFrame) -> DataFrame:
    """Song plays with a time or a session (the session-keyed variant)."""
    return events.where(
        (F.col("page") == F.lit("NextSong")) & (F.col("ts").isNotNull() | F.col("sessionid").isNotNull())
    )


def with_start_time(plays: DataFrame) -> DataFrame:
    """Add ``start_time``: the epoch plus whole seconds of ``ts`` (milliseconds)."""
    return plays.withColumn("start_time", epoch_millis_to_ts("ts"))


def match_plays_to_songs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Left equi-join of plays to catalog rows on song = title, artist = artist_name, length = duration.

    Nulls never match; k catalog matches give k rows.
    """
    catalog = songs.select(
        F.col("title").alias("__title"),
        F.col("artist_name").alias("__artist"),
        F.col("duration").alias("__duration"),
        "song_id",
        "artist_id",
    )
    cond = (
        (F.col("song") == F.col("__title"))
        & (F.col("artist") == F.col("__artist"))
        & (F.col("length") == F.col("__duration"))
    )
    return plays.join(catalog, cond, "left").drop("__title", "__artist", "__duration")


def _songplay_rows(matched: DataFrame, playid, carry=()) -> DataFrame:
    return matched.select(
        *carry,
        playid.alias("playid"),
        "start_time",
        "userid",
        "level",
        F.col("song_id").alias("songid"),
        F.col("artist_id").alias("artistid"),
        "sessionid",
        "location",
        F.col("useragent").alias("user_agent"),
    )


def songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The songplays fact keyed by the MD5 of the start second (plays in one second share it)."""
    matched = match_plays_to_songs(with_start_time(valid_plays(events)), songs)
    return _songplay_rows(matched, play_id_time("start_time"))


def songplays_by_session(events: DataFrame, songs: DataFrame, carry=()) -> DataFrame:
    """Songplays keyed by the MD5 of session id digits then start second; admits plays with a time or a session.

    Its rows may break the fact's NOT NULL columns; they are kept and reported by the checks.
    ``carry`` names event columns to keep in front.
    """
    matched = match_plays_to_songs(with_start_time(loose_plays(events)), songs)
    return _songplay_rows(matched, play_id_session("sessionid", "start_time"), carry)


def dim_users(events: DataFrame) -> DataFrame:
    """Distinct (userid, first_name, last_name, gender, level) seen on song plays with a user."""
    plays = events.where((F.col("page") == F.lit("NextSong")) & F.col("userid").isNotNull())
    return plays.select(
        "userid",
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "gender",
        "level",
    ).distinct()


def dim_songs(songs: DataFrame) -> DataFrame:
    """Distinct (songid, title, artistid, year, duration) of catalog rows with a song id."""
    return (
        songs.where(F.col("song_id").isNotNull())
        .select(
            F.col("song_id").alias("songid"),
            "title",
            F.col("artist_id").alias("artistid"),
            "year",
            "duration",
        )
        .distinct()
    )


def dim_artists(songs: DataFrame) -> DataFrame:
    """Distinct artist attribute combinations of catalog rows with an artist id."""
    return (
        songs.where(F.col("artist_id").isNotNull())
        .select(
            F.col("artist_id").alias("artistid"),
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("lattitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def dim_time(plays: DataFrame) -> DataFrame:
    """Calendar parts of every songplays start time, one row per play (no deduplication)."""
    rows = plays.where(F.col("start_time").isNotNull())
    return rows.select("start_time", *[c.alias(n) for n, c in time_parts("start_time").items()])


def playid_collisions(plays: DataFrame) -> DataFrame:
    """Play ids held by two or more songplays rows, with their row and distinct user counts."""
    return (
        plays.groupBy("playid")
        .agg(
            F.min("start_time").alias("start_time"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("userid").alias("users"),
        )
        .where(F.col("rows") >= F.lit(2))
    )


def top_songs(plays: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` songs with most songplays rows: (rank, songid, plays, users)."""
    per_song = (
        plays.where(F.col("songid").isNotNull())
        .groupBy("songid")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("userid").alias("users"))
        .withColumn("__all", F.lit(1))
    )
    ranked = rank_within(per_song, "__all", k, [F.col("plays").desc(), F.col("songid").asc()])
    return ranked.select("rank", "songid", "plays", "users")


def plays_by_hour(events: DataFrame) -> DataFrame:
    """Valid plays per UTC hour of day and level."""
    plays = with_start_time(valid_plays(events))
    return plays.groupBy(F.hour("start_time").alias("hour"), "level").agg(F.count(F.lit(1)).alias("plays"))


def user_level_changes(events: DataFrame) -> DataFrame:
    """Users with both free and paid plays: counts per level, first paid and last free play."""
    plays = with_start_time(valid_plays(events))
    free = F.col("level") == F.lit("free")
    paid = F.col("level") == F.lit("paid")
    per_user = plays.groupBy("userid").agg(
        F.count_if(free).alias("free_plays"),
        F.count_if(paid).alias("paid_plays"),
        F.min(F.when(paid, F.col("start_time"))).alias("first_paid"),
        F.max(F.when(free, F.col("start_time"))).alias("last_free"),
    )
    return per_user.where((F.col("free_plays") > 0) & (F.col("paid_plays") > 0))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct playing users and plays per UTC date of the play."""
    plays = with_start_time(valid_plays(events))
    return plays.groupBy(F.to_date("start_time").alias("date")).agg(
        F.count_distinct("userid").alias("users"), F.count(F.lit(1)).alias("plays")
    )


def session_lengths(events: DataFrame) -> DataFrame:
    """Per (userid, sessionid): plays, first and last start time and the whole seconds between."""
    plays = with_start_time(valid_plays(events)).where(F.col("sessionid").isNotNull())
    per = plays.groupBy("userid", "sessionid").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    span = F.unix_seconds("last_start") - F.unix_seconds("first_start")
    return per.withColumn("span_seconds", span.cast("bigint"))


def approx_play_length_quantiles(plays_with_length: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``length_seconds`` per level.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is at most
    ``n / accuracy``.
    """
    q = F.percentile_approx("length_seconds", [0.5, 0.9, 0.99], accuracy)
    return plays_with_length.groupBy("level").agg(q.alias("q")).select(
        "level",
        F.col("q")[0].alias("q50"),
        F.col("q")[1].alias("q90"),
        F.col("q")[2].alias("q99"),
    )


def approx_daily_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct playing users per date (HyperLogLog++, relative error ``rsd``)."""
    plays = with_start_time(valid_plays(events))
    return plays.groupBy(F.to_date("start_time").alias("date")).agg(
        F.approx_count_distinct("userid", rsd).alias("users")
    )

