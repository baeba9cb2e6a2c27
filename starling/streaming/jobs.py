"""Structured Streaming jobs over arriving submission snapshots and play-log lines.

Every job reads a file stream (new Parquet files under a folder), keeps its progress in
a checkpoint folder and writes to an exactly-once sink, so it can be stopped and
restarted at any point without losing or repeating rows:

* file sinks commit each micro-batch in the sink's own log;
* ``foreachBatch`` sinks write each batch into a partition named by the batch id,
  replacing it, so a batch replayed after a failure overwrites its own output.

Keys seen before are looked up in the target's own partitions of the days that a batch touches, so no
row is dropped for arriving late and nothing but the target grows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from starling.functions import epoch_millis_to_ts, epoch_seconds_to_ts
from starling.operators import entities, songplays, titles
from starling.sources import staging
from starling.sources.parquet import DAY_PARTITIONS, overwrite_partitions

# Bytes of files that one micro-batch takes. Each batch has a fixed cost and looks up the days it touches.
BATCH_BYTES = 256 << 20
# Rows later than this after creation are dropped from the entity counts.
ENTITY_LATENESS_SECONDS = 7 * 24 * 3600
# Plays earlier than this before the midnight that starts their log file's day are late.
PLAY_LATENESS = "6 hours"
# Silence that closes a listening session.
SESSION_GAP = "30 minutes"

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.StringType()),
        T.StructField("num_comments", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("retrieved_on", T.LongType()),
    ]
)
LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def file_stream(spark: SparkSession, path: str, schema: T.StructType, bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """New Parquet files under ``path`` (a folder or glob) as a stream, oldest files first.

    A micro-batch takes files up to ``bytes_per_trigger``, one at least, so the number of batches follows the size of
    what arrived and not the number of files it came in.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger).parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now from the recorded progress, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


# --- submissions -------------------------------------------------------------------


def append_titles(submissions: DataFrame, out: str, checkpoint: str) -> None:
    """Append kept 2016 social submissions as (title, year, month, day) to a day-partitioned dataset."""
    kept = titles.social_titles(submissions)
    writer = kept.writeStream.format("parquet").option("path", out).partitionBy(*DAY_PARTITIONS).outputMode("append")
    run_until_caught_up(writer, checkpoint)


def timely_submissions(submissions: DataFrame) -> DataFrame:
    """Submissions that count for entity counts, each with its creation day.

    A row counts when it has a title and a positive creation time and was retrieved at most seven days
    after creation, whenever it arrives.
    """
    timely = submissions.where(
        F.col("title").isNotNull()
        & (F.col("created_utc") > F.lit(0))
        & ((F.col("retrieved_on") - F.col("created_utc")) <= F.lit(ENTITY_LATENESS_SECONDS))
    )
    return timely.withColumn("day", F.to_date(epoch_seconds_to_ts("created_utc")))


def unseen(batch: DataFrame, batch_id: int, seen: str, keys: list[str], day: str) -> DataFrame:
    """The rows of a micro-batch whose ``keys`` no other batch has brought, each once.

    ``seen`` holds all rows so far in partitions by ``day`` and batch. Only the days of the batch are
    read, however old they are, and the batch's own earlier output is left out, so a replay gives the same rows.
    """
    rows = batch.dropDuplicates(keys)
    try:
        known = batch.sparkSession.read.parquet(seen)
    except AnalysisException as error:  # nothing has been written yet
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return rows
    days = [r[0] for r in batch.select(F.col(day).cast("string")).distinct().collect()]
    same_day = F.col(day).cast("string").isin(days) | F.col(day).isNull()
    others = known.where(same_day & (F.col("batch_id") != F.lit(batch_id)))
    return rows.join(others.select(*keys).distinct(), keys, "left_anti")


def write_batches(rows: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None]) -> None:
    """Call ``write(batch, batch_id)`` for each micro-batch of ``rows``, held so that its rows are computed once.

    What ``write`` filters by is then a stored column. Otherwise each condition would parse the log lines again.
    """

    def held(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(rows.writeStream.foreachBatch(held), checkpoint)


def keep_unseen(rows: DataFrame, out: str, checkpoint: str, keys: list[str], day: str, choose: Callable[[DataFrame], DataFrame]) -> None:
    """Append what ``choose`` makes of the stream, each key once, to ``out``, partitioned by ``day`` and batch; no row is too late."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new = unseen(choose(batch), batch_id, out, keys, day).withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(new, out, by=(day, "batch_id"))

    write_batches(rows, checkpoint, write)


def tag_snapshots(submissions: DataFrame, gazetteer: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the entities of every timely snapshot under ``out``, one partition per micro-batch.

    A submission is crawled again and again, and an older snapshot may arrive after a newer one. So all of them are kept,
    without their titles, and :func:`first_snapshots` chooses when the table is read. A replayed batch replaces its partition.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = entities.tag_entities_dictionary(batch.select("submission_id", "retrieved_on", "day", "subreddit", "title"), gazetteer)
        overwrite_partitions(tagged.drop("title").withColumn("batch_id", F.lit(batch_id)), out, by=("batch_id",))

    run_until_caught_up(timely_submissions(submissions).writeStream.foreachBatch(write), checkpoint)


def first_snapshots(spark: SparkSession, out: str) -> DataFrame:
    """The mentions of each submission's earliest snapshot so far: (submission_id, day, subreddit, ner)."""
    snapshots = spark.read.parquet(out)
    row = F.struct("retrieved_on", "day", "subreddit", "entities")
    first = snapshots.groupBy("submission_id").agg(F.min(row).alias("s"))
    return entities.explode_mentions(first.select("submission_id", "s.day", "s.subreddit", "s.entities"))


def entity_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """The current daily entity counts: (day, text, label, mentions)."""
    mentions = first_snapshots(spark, out)
    return mentions.groupBy("day", F.col("ner.text").alias("text"), F.col("ner.label").alias("label")).agg(F.count("*").alias("mentions"))


def community_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """The current daily entity mentions of each community: (subreddit, day, mentions)."""
    return first_snapshots(spark, out).groupBy("subreddit", "day").agg(F.count("*").alias("mentions"))


def trending(counts: DataFrame, keys: Sequence[str], min_mentions: int, ratio: float = 3.0, days: int = 7) -> DataFrame:
    """Days on which the mentions of a key reach ``min_mentions`` and ``ratio`` times the mean of the previous ``days`` days.

    Missing days count 0. The baseline is a sum over the key's own days in order, so the counts are computed only once.
    """
    week = Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    judged = counts.withColumn("baseline", F.coalesce(F.sum("mentions").over(week), F.lit(0)) / F.lit(days))
    return judged.where((F.col("mentions") >= min_mentions) & (F.col("mentions") >= F.lit(ratio) * F.col("baseline")))


def trending_entities(counts: DataFrame) -> DataFrame:
    """Entity-days with 20 mentions or more that reach three times the entity's previous week."""
    return trending(counts, ("text", "label"), 20).select("day", "text", "label", "mentions", "baseline")


def trending_communities(counts: DataFrame) -> DataFrame:
    """Community-days with 10 mentions or more that reach three times the community's previous week."""
    return trending(counts, ("subreddit",), 10).select("subreddit", "day", "mentions", "baseline")


# --- play log ------------------------------------------------------------------------


def file_day_start(log_file) -> F.Column:
    """UTC midnight starting the day a log file path names."""
    day = F.regexp_extract(log_file, r"(\d{4}-\d{2}-\d{2})-s\d+\.json$", 1)
    return F.to_timestamp(day, "yyyy-MM-dd")


def parsed_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Log lines that are JSON objects, with their origin, the staged ``columns`` and the day their file names.

    Only these columns are converted and held, which takes less time and memory than all of them.
    """
    staged = staging.stage_events(lines, carry=("log_file", "line_no"), only=columns).events
    return staged.withColumn("file_day", file_day_start(F.col("log_file")))


def dedup_lines(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Parsable lines, each (log_file, line_no) once, however late a file arrives: (log_file, line_no, userid, ts, page)."""
    choose = lambda events: events.select("log_file", "line_no", "userid", "ts", "page", F.to_date("file_day").alias("file_day"))
    keep_unseen(parsed_lines(lines, "userid", "ts", "page"), out, checkpoint, ["log_file", "line_no"], "file_day", choose)


def quarantine_lines(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Lines that are not one complete JSON object, each (log_file, line_no) once, exactly as delivered."""
    bad = lines.where(staging.parsed_object(F.col("line")).isNull())
    choose = lambda rows: rows.select("log_file", "line_no", "line", F.to_date(file_day_start(F.col("log_file"))).alias("file_day"))
    keep_unseen(bad, out, checkpoint, ["log_file", "line_no"], "file_day", choose)


def timely_plays(events: DataFrame) -> DataFrame:
    """Valid plays of parsed lines with their exact time, without plays earlier than 6 hours before their file's day."""
    plays = songplays.valid_plays(events)
    plays = plays.withColumn("played_at", epoch_millis_to_ts("ts", truncate_to_second=False))
    cutoff = F.col("file_day") - F.expr(f"INTERVAL {PLAY_LATENESS}")
    return plays.where(F.col("played_at") >= cutoff)


def keep_plays(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Timely plays, each (log_file, line_no) once, for :func:`sessions_table`."""
    choose = lambda events: timely_plays(events).select("log_file", "line_no", "userid", "played_at", F.to_date("file_day").alias("file_day"))
    keep_unseen(parsed_lines(lines, "userid", "ts", "page"), out, checkpoint, ["log_file", "line_no"], "file_day", choose)


def sessions_table(spark: SparkSession, out: str) -> DataFrame:
    """Listening sessions per user of the plays so far: plays more than 30 minutes apart start a new session.

    A play that arrives late joins or bridges the sessions around it the next time this is read.
    """
    plays = spark.read.parquet(out)
    sessions = plays.groupBy("userid", F.session_window("played_at", SESSION_GAP).alias("w")).agg(
        F.min("played_at").alias("session_start"),
        F.max("played_at").alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
    )
    return sessions.select("userid", "session_start", "session_end", "plays")


def session_stats(sessions: DataFrame) -> DataFrame:
    """Per user the number of sessions, their mean length in seconds and the plays per session."""
    seconds = (F.unix_millis("session_end") - F.unix_millis("session_start")) / F.lit(1000)
    return sessions.groupBy("userid").agg(
        F.count("*").alias("sessions"),
        F.avg(seconds).alias("mean_session_seconds"),
        (F.sum("plays") / F.count("*")).alias("plays_per_session"),
    )


def upsert_songplays(lines: DataFrame, songs: DataFrame, out: str, checkpoint: str) -> None:
    """Session-keyed songplays, one row per play id, whatever is redelivered and in whichever file.

    A play id hashes the start second, so its rows always fall on one start day.
    """

    def choose(events: DataFrame) -> DataFrame:
        rows = songplays.songplays_by_session(events, songs).where(F.col("playid").isNotNull())
        return rows.withColumn("start_day", F.to_date("start_time"))

    used = ("artist", "length", "level", "location", "page", "sessionid", "song", "ts", "useragent", "userid")
    keep_unseen(parsed_lines(lines, *used), out, checkpoint, ["playid"], "start_day", choose)


def maintain_users(lines: DataFrame, out: str, checkpoint: str) -> None:
    """A users table holding, per user, the attributes of their latest play.

    Each batch writes the latest play of each of its users into its own batch partition (replaced if the batch is
    replayed); :func:`users_table` merges them on read. Late plays older than a user's current row never replace it.
    """
    row = F.struct(
        "ts",
        "log_file",
        "line_no",
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "gender",
        "level",
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = songplays.valid_plays(batch).groupBy("userid").agg(F.max_by(row, F.struct("ts", "log_file", "line_no")).alias("u"))
        overwrite_partitions(latest.select("userid", "u.*", F.lit(batch_id).alias("batch_id")), out, by=("batch_id",))

    used = ("firstname", "gender", "lastname", "level", "page", "ts", "userid")
    write_batches(parsed_lines(lines, *used), checkpoint, write)


def users_table(spark: SparkSession, out: str) -> DataFrame:
    """The current users table: per user, the attributes of the latest play that any batch brought."""
    row = F.struct("first_name", "last_name", "gender", "level", epoch_millis_to_ts("ts", truncate_to_second=False).alias("updated_at"))
    current = spark.read.parquet(out).groupBy("userid").agg(F.max_by(row, F.struct("ts", "log_file", "line_no")).alias("r"))
    return current.select("userid", "r.first_name", "r.last_name", "r.gender", "r.level", "r.updated_at")
