"""Find the catalog song that a misspelled play most likely means.

Song and artist are put together into one text. If two texts differ by at most three characters and one of them is cut
into four pieces, at least one piece stands unchanged in the other, at most three places away. So plays and
songs meet in an equality join on such pieces, and only those pairs are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.songplays import valid_plays

MOST_EDITS = 3
# Stands between song and artist; no title holds it.
BETWEEN = "\u0001"


def _pieces(length: Column, shift: Column) -> Column:
    """Hashes of the pieces of a text of ``length`` characters, as they stand in ``whole`` after ``shift`` places."""
    parts = MOST_EDITS + 1
    edges = [F.floor(length * n / parts).cast("int") for n in range(parts + 1)]
    text = lambda start, end: F.substring("whole", F.greatest(start + shift, F.lit(0)) + 1, end - start)
    return F.array(*[F.xxhash64(F.lit(n), length, text(*edges[n : n + 2])) for n in range(parts)])


def near_song_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """For each distinct (song, artist) played the nearest catalog song within three edits: (song, artist, songid, distance, plays).

    Case does not matter. Of several songs at the same distance the smallest id counts.
    """
    together = lambda song, artist: F.concat(F.lower(song), F.lit(BETWEEN), F.lower(artist))
    plays = valid_plays(events).where("song is not null and artist is not null").groupBy("song", "artist").agg(F.count("*").alias("plays"))
    plays = plays.withColumn("whole", together("song", "artist"))
    catalog = songs.where("song_id is not null and title is not null and artist_name is not null").groupBy("title", "artist_name").agg(F.min("song_id").alias("songid"))
    catalog = catalog.withColumn("whole", together("title", "artist_name"))

    pieces = catalog.select("title", "artist_name", "songid", F.explode(_pieces(F.char_length("whole"), F.lit(0))).alias("p"))
    near = range(-MOST_EDITS, MOST_EDITS + 1)
    longer = [_pieces(F.char_length("whole") + n, F.lit(shift)) for n in near for shift in near]  # the catalog text may be longer
    wanted = plays.select("song", "artist", "plays", F.explode(F.array_distinct(F.concat(*longer))).alias("p"))
    # Some pairs meet on several pieces. They are compared where they meet, as only near ones are worth a shuffle.
    pairs = wanted.join(pieces, "p")
    apart = lambda a, b: F.levenshtein(F.lower(a), F.lower(b), MOST_EDITS)  # -1 if more
    compared = pairs.withColumns({"s": apart("song", "title"), "a": apart("artist", "artist_name")}).where("s >= 0 and a >= 0")
    near = compared.withColumn("distance", F.col("s") + F.col("a")).where(F.col("distance") <= MOST_EDITS)
    best = near.groupBy("song", "artist").agg(F.min(F.struct("distance", "songid")).alias("best"), F.first("plays").alias("plays"))
    return best.select("song", "artist", "best.songid", "best.distance", "plays")
