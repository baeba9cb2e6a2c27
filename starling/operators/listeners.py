"""What listeners do over time: attribute history, retention, plays without a song, and recommendations.

Inputs are staged events, staged songs and songplays rows. A listener with a large share of all plays never
fills one task: rows are first reduced by listener and day, or by distinct song.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions import epoch_millis_to_ts
from starling.operators.songplays import valid_plays, with_start_time
from starling.operators.trends import rank_within

# Recommendations: plays this close in listening order link their songs, and a song keeps this many neighbours.
NEAR_PLAYS = 5
NEIGHBOURS = 50
# Links a pair of songs needs before its similarity counts in full.
DAMPING = 20.0
# Songs that everybody is offered by popularity, besides those learned from neighbours.
POPULAR_SONGS = 200
# Plays whose users' candidates one task ranks; each play brings up to NEIGHBOURS of them.
TASK_PLAYS = 30_000


def _changes(rows: DataFrame, key: list[str], attributes: Column) -> DataFrame:
    """The rows whose attributes differ from the row before in time, and the first of each key."""
    order = Window.partitionBy(*key).orderBy("ts")
    before = F.lag(F.struct(attributes.alias("a"))).over(order)
    return rows.withColumn("__before", before).where(F.col("__before").isNull() | ~F.col("__before.a").eqNullSafe(attributes)).drop("__before")


def users_history(events: DataFrame) -> DataFrame:
    """One row per period in which a user's attributes stayed the same: valid_from, and valid_to or null while it lasts.

    ``events`` carries log_file and line_no; of events at the same millisecond the last line of the last file counts.
    """
    attributes = F.struct(F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name"), "gender", "level")
    latest = F.max(F.struct("log_file", "line_no", attributes.alias("attributes")))
    moments = valid_plays(events).groupBy("userid", "ts").agg(latest.alias("line")).select("userid", "ts", "line.attributes")
    # Changes within each day first, so that the whole history of a busy user is short when it is put in order.
    day = F.floor(F.col("ts") / F.lit(86_400_000))
    daily = _changes(moments.withColumn("day", day), ["userid", "day"], F.col("attributes"))
    periods = _changes(daily, ["userid"], F.col("attributes"))
    start = epoch_millis_to_ts("ts", truncate_to_second=False)
    end = F.lead("valid_from").over(Window.partitionBy("userid").orderBy("ts"))
    return periods.withColumn("valid_from", start).withColumn("valid_to", end).select("userid", "attributes.*", "valid_from", "valid_to")


def user_retention(events: DataFrame) -> DataFrame:
    """Per week of first play and number of weeks after it: the users who played then, and their share of the cohort."""
    week = F.date_trunc("week", "start_time").cast("date")
    weeks = with_start_time(valid_plays(events)).select("userid", week.alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("userid")))
    after = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = cohorts.groupBy("cohort_week", after.alias("weeks_after")).agg(F.count("*").alias("users"))
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("share", F.col("users") / size)


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Why plays found no catalog song: per distinct (song, artist, length) the reason, the nearest length and the plays.

    The reason is 'length' where the catalog has the title by that artist, else 'artist' where it has the title,
    else 'title'. The nearest length is found by putting the distinct lengths of both sides in order, not by
    pairing them.
    """
    plays = valid_plays(events).groupBy("song", "artist", "length").agg(F.count("*").alias("plays"))
    catalog = songs.where("title is not null and artist_name is not null")
    catalog = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")).distinct()
    left = plays.join(catalog, ["song", "artist", "length"], "left_anti")

    both = left.withColumn("known", F.lit(None).cast("decimal(18,0)")).unionByName(
        catalog.select("*", F.lit(None).cast("bigint").alias("plays"), F.col("length").alias("known"))
    )
    same_song = Window.partitionBy("song", "artist")
    below = F.last("known", ignorenulls=True).over(same_song.orderBy(F.asc_nulls_first("length")))
    above = F.last("known", ignorenulls=True).over(same_song.orderBy(F.desc_nulls_first("length")))
    in_catalog = F.count_if(F.col("plays").isNull()).over(same_song) > 0
    placed = both.select("*", below.alias("below"), above.alias("above"), in_catalog.alias("in_catalog")).where("plays is not null")
    titles = songs.where("title is not null").select(F.col("title").alias("song")).distinct().withColumn("has_title", F.lit(True))
    reason = F.when(F.col("in_catalog"), "length").when(F.col("has_title"), "artist").otherwise("title")
    gap = F.least(F.abs(F.col("length") - F.col("below")), F.abs(F.col("above") - F.col("length")))
    return placed.join(titles, "song", "left").select("song", "artist", "length", reason.alias("reason"), gap.cast("bigint").alias("gap_seconds"), "plays")


def song_neighbours(plays: DataFrame, near: int = NEAR_PLAYS, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The songs most often played close to each song: (songid, other, similarity), at most ``neighbours`` each.

    Two songs are linked when a user plays them at most ``near`` plays apart on one day, so links grow with the
    plays and not with their square.
    """
    order = Window.partitionBy("userid", "day").orderBy("start_time", "songid")
    following = F.array(*[F.lead("songid", n).over(order) for n in range(1, near + 1)])
    close = plays.select("userid", F.to_date("start_time").alias("day"), "start_time", "songid").distinct()
    pairs = close.select("songid", following.alias("others")).select("songid", F.explode("others").alias("other")).where("songid != other")
    links = pairs.unionByName(pairs.select(F.col("other").alias("songid"), F.col("songid").alias("other")))
    links = links.groupBy("songid", "other").agg(F.count("*").alias("links"))
    totals = links.groupBy("songid").agg(F.sum("links").alias("total"))
    scored = links.join(totals, "songid").join(totals.select(F.col("songid").alias("other"), F.col("total").alias("other_total")), "other")
    similarity = F.col("links") / (F.sqrt(F.col("total") * F.col("other_total")) + F.lit(DAMPING))
    scored = scored.withColumn("similarity", similarity)
    return rank_within(scored, "songid", neighbours, [F.desc("similarity"), F.asc("other")]).select("songid", "other", "similarity")


def recommend_songs(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs each user most likely wants next, none of which they have played: (userid, rank, songid, score).

    ``plays`` are songplays rows. A song scores by its similarity to the songs the user has played, averaged over
    them, plus its share of all listeners, which decides where little is known about a user.
    """
    known = plays.where("songid is not null and userid is not null")
    played = known.select("userid", "songid").distinct()
    popularity = played.groupBy("songid").agg(F.count("*").alias("listeners"))
    users = played.groupBy("userid").agg(F.count("*").alias("songs"))
    # Everything about a song is put beside it first, so that only whole lists of songs go to their user.
    entry = F.struct("songid", "similarity", "listeners")
    near = song_neighbours(known).withColumnsRenamed({"songid": "heard", "other": "songid"}).join(popularity, "songid")
    near = near.groupBy(F.col("heard").alias("songid")).agg(F.collect_list(entry).alias("near"))
    itself = F.array(F.struct("songid", F.lit(None).cast("double").alias("similarity"), F.lit(None).cast("bigint").alias("listeners")))
    learned = played.join(near, "songid", "left").select("userid", F.concat(itself, F.coalesce("near", F.array())).alias("offers"))
    top = popularity.orderBy(F.desc("listeners"), "songid").limit(POPULAR_SONGS).withColumn("similarity", F.lit(0.0))
    offered = users.select("userid", top.agg(F.collect_list(entry)).scalar().alias("offers"))
    # Tasks grow in number with the plays, not in size.
    by_user = learned.unionByName(offered).repartition(1 + plays.count() // TASK_PLAYS, "userid")
    offers = by_user.select("userid", F.explode("offers").alias("o")).select("userid", "o.*")
    sums = [F.sum("similarity").alias("similarity"), F.max("listeners").alias("listeners"), F.count_if(F.col("similarity").isNull()).alias("heard")]
    candidates = offers.groupBy("userid", "songid").agg(*sums).where("heard = 0").join(users, "userid")
    everyone = users.agg(F.count("*")).scalar()
    score = F.col("similarity") / F.col("songs") + F.col("listeners") / everyone
    ranked = rank_within(candidates.withColumn("score", score), "userid", k, [F.desc("score"), F.asc("songid")])
    return ranked.select("userid", "rank", "songid", "score")
