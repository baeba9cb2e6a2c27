"""Song-play jobs: stage the play log and catalog, load the fact and dimensions, check and report.

Each public function takes a session and the folder holding the raw tables. Loads go to
a :class:`~starling.sources.tables.Warehouse` database in a fresh folder of the shared
work area, so reruns replace, never duplicate.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling import schemas
from starling.functions.dates import numeric_text
from starling.operators import catalog_changes, listeners, quality, songplays
from starling.session import configure, kept, work_dir
from starling.sources import csv, raw, staging
from starling.sources.parquet import replace_partitions
from starling.sources.tables import Warehouse


def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """A new warehouse database under a fresh work folder."""
    configure(spark)
    location = work_dir(spark, name)
    return Warehouse(spark, f"starling_{name.replace('-', '_')}_{uuid.uuid4().hex[:10]}", location)


def staged_events(spark: SparkSession, root: str) -> DataFrame:
    """Play-log lines staged into a fresh staging_events table, read back.

    Parsing JSON is the costly step, so it runs once into the table; later filters on
    page, time or user then read typed Parquet columns instead of re-parsing each line.
    """
    wh = new_warehouse(spark, "staging")
    return wh.replace(staging.stage_events(raw.play_log(spark, root, spread=True)).events, schemas.STAGING_EVENTS_SPEC)


def staged_songs(spark: SparkSession, root: str) -> DataFrame:
    """Song catalog staged into staging_songs (lazy, no table)."""
    configure(spark)
    return staging.stage_songs(raw.song_data(spark, root))


QUARANTINE = schemas.TableSpec("quarantine", (("log_file", "string"), ("line_no", "bigint"), ("line", "string")))


def stage_tables(wh: Warehouse, lines: DataFrame, songs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replace staging_events and staging_songs by log lines and staged songs; broken lines go to a quarantine table."""
    staged = staging.stage_events(lines)
    return (
        wh.replace(staged.events, schemas.STAGING_EVENTS_SPEC),
        wh.replace(songs, schemas.STAGING_SONGS_SPEC),
        wh.replace(staged.quarantine, QUARANTINE),
    )


# --- query entry points -------------------------------------------------------------


def stage_play_events(spark: SparkSession, root: str) -> DataFrame:
    """staging_events after a clean load of the whole play log."""
    wh = new_warehouse(spark, "stage-events")
    staged = staging.stage_events(raw.play_log(spark, root, spread=True))
    return wh.replace(staged.events, schemas.STAGING_EVENTS_SPEC)


def stage_play_events_paths(spark: SparkSession, root: str) -> DataFrame:
    """staging_events loaded through the fixed, case-sensitive list of JSON paths."""
    wh = new_warehouse(spark, "stage-events-paths")
    staged = staging.stage_events_by_paths(raw.play_log(spark, root, spread=True))
    return wh.replace(staged.events, schemas.STAGING_EVENTS_SPEC)


def stage_song_data(spark: SparkSession, root: str) -> DataFrame:
    """staging_songs after a clean load of the catalog."""
    wh = new_warehouse(spark, "stage-songs")
    return wh.replace(staged_songs(spark, root), schemas.STAGING_SONGS_SPEC)


def songplays_fact(spark: SparkSession, root: str) -> DataFrame:
    """The songplays rows, replacing the songplays table."""
    wh = new_warehouse(spark, "songplays")
    return wh.replace(songplays.songplays(staged_events(spark, root), staged_songs(spark, root)), schemas.SONGPLAYS)


def songplays_by_session(spark: SparkSession, root: str) -> DataFrame:
    return songplays.songplays_by_session(staged_events(spark, root), staged_songs(spark, root))


def match_plays_to_songs(spark: SparkSession, root: str) -> DataFrame:
    plays = songplays.valid_plays(staged_events(spark, root))
    matched = songplays.match_plays_to_songs(plays, staged_songs(spark, root))
    return matched.select("ts", "userid", "song", "artist", "length", "song_id", "artist_id")


def playid_collisions(spark: SparkSession, root: str) -> DataFrame:
    return songplays.playid_collisions(songplays.songplays(staged_events(spark, root), staged_songs(spark, root)))


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    wh = new_warehouse(spark, "users")
    return wh.replace(songplays.dim_users(staged_events(spark, root)), schemas.USERS)


def dim_songs(spark: SparkSession, root: str) -> DataFrame:
    wh = new_warehouse(spark, "songs")
    return wh.replace(songplays.dim_songs(staged_songs(spark, root)), schemas.SONGS)


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    wh = new_warehouse(spark, "artists")
    return wh.replace(songplays.dim_artists(staged_songs(spark, root)), schemas.ARTISTS)


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    wh = new_warehouse(spark, "time")
    plays = songplays.songplays(staged_events(spark, root), staged_songs(spark, root))
    return wh.replace(songplays.dim_time(plays), schemas.TIME)


def top_songs(spark: SparkSession, root: str) -> DataFrame:
    return songplays.top_songs(songplays.songplays(staged_events(spark, root), staged_songs(spark, root)), 20)


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return songplays.plays_by_hour(staged_events(spark, root))


def user_level_changes(spark: SparkSession, root: str) -> DataFrame:
    return songplays.user_level_changes(staged_events(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return songplays.daily_active_users(staged_events(spark, root))


def session_lengths(spark: SparkSession, root: str) -> DataFrame:
    return songplays.session_lengths(staged_events(spark, root))


def approx_daily_users(spark: SparkSession, root: str) -> DataFrame:
    return songplays.approx_daily_users(staged_events(spark, root))


def approx_play_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Play-length quantiles per level over the raw JSON lengths (before whole-second rounding)."""
    configure(spark)
    staged = staging.stage_events(raw.play_log(spark, root, spread=True), texts_of=("length",)).events
    plays = songplays.valid_plays(staged).withColumn("length_seconds", numeric_text(F.col("length_text")).try_cast("double"))
    return songplays.approx_play_length_quantiles(plays.where(F.col("length_seconds").isNotNull()))


def cap_load(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """The songplays table after a capped, reproducible load of its first ``limit`` rows."""
    wh = new_warehouse(spark, "cap-load")
    rows = songplays.songplays(staged_events(spark, root), staged_songs(spark, root))
    return wh.load(rows, schemas.SONGPLAYS, delete_content=True, limit=limit)


def table_replace(spark: SparkSession, root: str) -> DataFrame:
    """songplays loaded twice with replace: the table holds the rows once."""
    wh = new_warehouse(spark, "replace")
    rows = songplays.songplays(staged_events(spark, root), staged_songs(spark, root))
    wh.replace(rows, schemas.SONGPLAYS)
    return wh.replace(rows, schemas.SONGPLAYS)


def table_append(spark: SparkSession, root: str) -> DataFrame:
    """songplays appended twice to an empty table: every row appears twice."""
    wh = new_warehouse(spark, "append")
    rows = songplays.songplays(staged_events(spark, root), staged_songs(spark, root))
    wh.append(rows, schemas.SONGPLAYS)
    return wh.append(rows, schemas.SONGPLAYS)


def load_star(wh: Warehouse, lines: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """Stage log lines and songs, then replace the fact and the four dimensions; return every written table."""
    events, songs, quarantine = stage_tables(wh, lines, songs)
    fact = wh.replace(songplays.songplays(events, songs), schemas.SONGPLAYS)
    return {
        "staging_events": events,
        "staging_songs": songs,
        "quarantine": quarantine,
        "songplays": fact,
        "users": wh.replace(songplays.dim_users(events), schemas.USERS),
        "songs": wh.replace(songplays.dim_songs(songs), schemas.SONGS),
        "artists": wh.replace(songplays.dim_artists(songs), schemas.ARTISTS),
        "time": wh.replace(songplays.dim_time(fact), schemas.TIME),
    }


def load_songplay_star(spark: SparkSession, root: str, wh: Warehouse) -> dict[str, DataFrame]:
    """:func:`load_star` from the raw tables of folder ``root``."""
    return load_star(wh, raw.play_log(spark, root, spread=True), staging.stage_songs(raw.song_data(spark, root)))


def run_songplay_job(wh: Warehouse, log_folder: str, song_folder: str) -> dict[str, DataFrame]:
    """The whole song-play job from a folder of JSON event logs and a folder of JSON song files.

    Both folders are read to any depth, one object per line. Lines that are no objects are quarantined with their file. All
    tables are replaced, so a rerun never doubles rows; a null in a key column fails the job.
    """
    configure(wh.spark)
    lines = staging.read_log_files(wh.spark, log_folder)
    tables = load_star(wh, lines, csv.stage_delimited(wh.spark, song_folder, schemas.STAGING_SONGS_SPEC, "json"))
    quality.require_passed(quality.check_null_keys({n: (tables[n], k) for n, k in NULL_KEY_COLUMNS.items()}))
    return tables


NULL_KEY_COLUMNS = {"songplays": "playid", "users": "userid", "songs": "songid", "artists": "artistid", "time": "start_time"}


def check_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Null-key gate over the loaded song-play tables; the check rows are returned after the gate."""
    wh = new_warehouse(spark, "null-keys")
    tables = load_songplay_star(spark, root, wh)
    results = quality.check_null_keys({n: (tables[n], k) for n, k in NULL_KEY_COLUMNS.items()})
    checked = wh.replace(
        results,
        schemas.TableSpec(
            "null_key_checks",
            (("table_name", "string"), ("key_column", "string"), ("null_rows", "bigint"), ("passed", "boolean")),
        ),
    )
    quality.require_passed(checked)
    return checked


def songplay_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole song-play job: stage, load fact and dimensions, gate on null keys, report row counts."""
    wh = new_warehouse(spark, "songplay-job")
    tables = load_songplay_star(spark, root, wh)
    quality.require_passed(quality.check_null_keys({n: (tables[n], k) for n, k in NULL_KEY_COLUMNS.items()}))
    counts = [
        tables[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        for name in ("staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time")
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --- listeners over time ------------------------------------------------------------------


def users_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods of unchanged user attributes, so that plays can be read with the attributes of their time."""
    configure(spark)
    events = staging.stage_events(raw.play_log(spark, root, spread=True), carry=("log_file", "line_no")).events
    return listeners.users_history(kept(events, "events"))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many listeners come back in the weeks after their first play."""
    return listeners.user_retention(staged_events(spark, root))


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Why plays found no catalog song: unknown title, other artist, or only another length."""
    return listeners.unmatched_plays(staged_events(spark, root), staged_songs(spark, root))


def song_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten catalog songs per user that they have not played, learned from what all users play."""
    return listeners.recommend_songs(songplays_fact(spark, root))


def refresh_catalog(wh: Warehouse, events: DataFrame, before: DataFrame, after: DataFrame) -> dict[str, DataFrame]:
    """Bring songplays, songs and artists of ``wh``, loaded with staged catalog ``before``, up to date with ``after``.

    The staged catalog is replaced last, so a run that stopped can start again. Equal catalogs change nothing.
    """
    if catalog_changes.changed_songs(before, after).isEmpty():
        plays = wh.table(schemas.SONGPLAYS)
    else:
        fresh = catalog_changes.refresh_songplays(wh.table(schemas.SONGPLAYS), events, before, after)
        plays = wh.replace(kept(fresh, "songplays"), schemas.SONGPLAYS)
    return {
        "songplays": plays,
        "songs": wh.replace(songplays.dim_songs(after), schemas.SONGS),
        "artists": wh.replace(songplays.dim_artists(after), schemas.ARTISTS),
    }


# --- incremental loads ---------------------------------------------------------------

# Day named in a log file path such as log/2018/11/2018-11-05-s003.json.
LOG_DAY_PATTERN = r"(\d{4}-\d{2}-\d{2})-s\d+\.json$"


def log_day(log_file) -> F.Column:
    """The day (yyyy-MM-dd) a log file path names."""
    return F.regexp_extract(log_file, LOG_DAY_PATTERN, 1)


def load_songplay_batch(spark: SparkSession, lines: DataFrame, songs: DataFrame, day: str, out: str) -> None:
    """Stage one day's log lines, build their songplays and replace that day's partition of ``out``.

    Unparsable lines of the batch go to ``out``'s quarantine folder, also replaced per day.
    """
    batch = lines.where(log_day(F.col("log_file")) == F.lit(day))
    staged = staging.stage_events(batch)
    # Stored first: otherwise each condition on the plays would parse the lines again.
    rows = songplays.songplays(kept(staged.events, "events"), songs).withColumn("batch_day", F.lit(day))
    this_day = F.col("batch_day") == F.lit(day)
    replace_partitions(rows, f"{out}/songplays", this_day, by=("batch_day",))
    quarantine = staged.quarantine.withColumn("batch_day", F.lit(day))
    replace_partitions(quarantine, f"{out}/quarantine", this_day, by=("batch_day",))


def songplays_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Songplays loaded one day of log files at a time, every day once and the first day again."""
    configure(spark)
    out = work_dir(spark, "songplays-incremental")
    lines = raw.play_log(spark, root)
    songs = staged_songs(spark, root)
    folder = F.regexp_extract("log_file", rf"^(.*?){LOG_DAY_PATTERN}", 1)
    days = lines.select(log_day(F.col("log_file")).alias("day"), folder.alias("folder")).distinct().orderBy("day", "folder").collect()
    files = {}
    for r in days:
        files.setdefault(r.day, []).append(F.col("log_file").startswith(r.folder + r.day))
    for day in [*files, *list(files)[:1]]:
        # Unlike the pattern, a prefix reaches the Parquet scan, so a day does not read the whole log.
        load_songplay_batch(spark, lines.where(reduce(Column.__or__, files[day])), songs, day, out)
    return spark.read.parquet(f"{out}/songplays").select(*songplays.SONGPLAY_COLUMNS)
