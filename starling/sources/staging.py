"""Staging raw play logs and the song catalog into typed staging tables.

Play-log lines are JSON objects. They are parsed into a string map, so that keys can
be matched to columns ignoring case and numbers may arrive quoted; Spark's typed JSON
reader would silently give null for both. Lines that are not one complete JSON object
(empty, truncated, arrays, scalars) are kept apart in a quarantine with their origin.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions.dates import lenient_decimal, round_decimal
from starling.session import kept

# The staging_events table: column names and Spark types, in load order.
STAGING_EVENTS = (
    ("artist", "string"),
    ("auth", "string"),
    ("firstname", "string"),
    ("gender", "string"),
    ("iteminsession", "int"),
    ("lastname", "string"),
    ("length", "decimal(18,0)"),
    ("level", "string"),
    ("location", "string"),
    ("method", "string"),
    ("page", "string"),
    ("registration", "decimal(18,0)"),
    ("sessionid", "int"),
    ("song", "string"),
    ("status", "int"),
    ("ts", "bigint"),
    ("useragent", "string"),
    ("userid", "int"),
)

# JSON paths of the path-based staging, in column order; each is a case-sensitive top-level key.
EVENT_JSON_PATHS = (
    "artist",
    "auth",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "method",
    "page",
    "registration",
    "sessionId",
    "song",
    "status",
    "ts",
    "userAgent",
    "userId",
)

# The staging_songs table: column names and Spark types, in load order.
STAGING_SONGS = (
    ("num_songs", "int"),
    ("artist_id", "string"),
    ("artist_name", "string"),
    ("artist_latitude", "decimal(18,0)"),
    ("artist_longitude", "decimal(18,0)"),
    ("artist_location", "string"),
    ("song_id", "string"),
    ("title", "string"),
    ("duration", "decimal(18,0)"),
    ("year", "int"),
)

LOG_LINE_COLUMNS = ("log_file", "line_no", "line")


def schema_of(columns: Sequence[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, T._parse_datatype_string(t)) for n, t in columns])


def convert_text(value: Column, spark_type: str) -> Column:
    """Convert JSON value text to a staging type: numbers may be quoted; empty or junk text is null."""
    if spark_type == "string":
        return value
    if spark_type.startswith("decimal"):
        precision, scale = spark_type[len("decimal(") : -1].split(",")
        return lenient_decimal(value, int(precision), int(scale))
    # Whole numbers: integral text parses exactly, fractions round half away from zero.
    return lenient_decimal(value, 38, 0).try_cast(spark_type)


def parsed_objects(line: Column) -> Column:
    """An array of the line as a string map when it is one complete JSON object, else null or an array of null."""
    # Inside an array that another field follows, anything after the object is an error or a second element.
    options = {"allowSingleQuotes": "false"}
    wrapped = F.concat(F.lit('{"o":['), line, F.lit('],"end":1}'))
    parsed = F.from_json(wrapped, "o array<map<string,string>>, end int", options)
    # The conditions stand in a lambda, so that they read the parsed value and do not parse the line again.
    single = F.get(F.filter(F.array(parsed), lambda p: (p["end"] == 1) & (F.size(p["o"]) == 1)), 0)["o"]
    # Only a line with a closing bracket can end that array itself. It then also ends this one before its third element.
    inside = F.from_json(F.concat(F.lit("[0,"), line, F.lit(",1]")), "array<string>", options)
    whole = ~line.contains("]") | F.coalesce(F.size(inside) == 3, F.lit(False))
    return F.when(whole, single)


def parsed_object(line: Column) -> Column:
    """The line as a string map when it is one complete JSON object, else null."""
    return F.get(parsed_objects(line), 0)


def value_of(keys: Column, values: Column, name: str) -> Column:
    """The value at the first place where ``keys`` hold ``name`` (null when absent)."""
    return F.get(values, (F.array_position(keys, name) - 1).cast("int"))


def _typed_events(texts: DataFrame, carry: Sequence[str], texts_of: Sequence[str] = ()) -> DataFrame:
    """The text columns of staging_events that ``texts`` has, converted to their types, behind ``carry``."""
    # One expression converts all numbers. One for each column makes code too long for the JVM to compile.
    columns = [(n, t) for n, t in STAGING_EVENTS if n in texts.columns]
    numeric = [n for n, t in columns if t != "string"]
    numbers = F.transform(F.array(*numeric), lambda text: lenient_decimal(text, 38, 0))
    typed = [F.col(n) if t == "string" else F.get("__numbers", F.lit(numeric.index(n))).try_cast(t).alias(n) for n, t in columns]
    return texts.withColumn("__numbers", numbers).select(*carry, *typed, *[F.col(n).alias(f"{n}_text") for n in texts_of])


@dataclass(frozen=True)
class StagedLog:
    """Result of staging: typed rows and quarantined lines."""

    events: DataFrame
    quarantine: DataFrame


def _split_valid(lines: DataFrame, carry: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    obj = "__object"
    # Exploding the array makes the object a column of its own; as an expression it would be parsed again wherever it is used.
    valid = lines.select(*carry, F.explode(parsed_objects(F.col("line"))).alias(obj)).where(F.col(obj).isNotNull())
    quarantine = lines.where(parsed_object(F.col("line")).isNull()).select(*LOG_LINE_COLUMNS)
    return valid, quarantine


def stage_events(
    lines: DataFrame, carry: Sequence[str] = (), texts_of: Sequence[str] = (), only: Sequence[str] | None = None
) -> StagedLog:
    """Stage log lines into the 18 staging_events columns, or those named in ``only``, keys matched ignoring case.

    Unknown keys are ignored and missing keys give null. ``carry`` names input columns
    (such as ``log_file``, ``line_no``) to keep in front of the staged columns. ``texts_of``
    names staged columns whose unconverted text is added at the end as ``<name>_text``.
    """
    names = [n for n, _ in STAGING_EVENTS if only is None or n in only]
    valid, quarantine = _split_valid(lines, carry)
    keys, values = F.transform(F.map_keys("__object"), F.lower), F.map_values("__object")
    entries = valid.select(*carry, keys.alias("__keys"), values.alias("__values"))
    texts = entries.select(*carry, *[value_of(F.col("__keys"), F.col("__values"), n).alias(n) for n in names])
    return StagedLog(_typed_events(texts, carry, texts_of), quarantine)


def stage_events_by_paths(lines: DataFrame, paths: Sequence[str] = EVENT_JSON_PATHS, carry: Sequence[str] = ()) -> StagedLog:
    """Stage log lines through JSON paths: the i-th path fills the i-th staging column, case-sensitive."""
    if len(paths) != len(STAGING_EVENTS):
        raise ValueError(f"expected {len(STAGING_EVENTS)} JSON paths, got {len(paths)}")
    valid, quarantine = _split_valid(lines, carry)
    obj = F.col("__object")
    texts = valid.select(*carry, *[F.try_element_at(obj, F.lit(p)).alias(n) for p, (n, _) in zip(paths, STAGING_EVENTS)])
    return StagedLog(_typed_events(texts, carry), quarantine)


def stage_songs(songs: DataFrame) -> DataFrame:
    """Stage catalog rows into staging_songs: coordinates and duration rounded to whole numbers."""
    exprs = []
    for name, spark_type in STAGING_SONGS:
        c = F.col(name)
        if spark_type.startswith("decimal"):
            exprs.append(round_decimal(c.cast("double"), 18, 0).alias(name))
        else:
            exprs.append(c.cast(spark_type).alias(name))
    return songs.select(*exprs)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all text files below ``path`` with their origin: (log_file, line_no, line), numbered from 1.

    Large files are split between tasks. A line's number is its place in its split plus the lines of the splits before,
    so the lines are written once, with their places, and no task needs a whole file.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    split = [F.col("_metadata.file_path").alias("log_file"), F.col("_metadata.file_block_start").alias("block")]
    placed = kept(lines.select(*split, F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")), "log-lines")
    blocks = placed.groupBy("log_file", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("log_file").orderBy("block")) - F.col("n")
    number = F.col("before") + F.col("id") - F.col("first") + 1
    return placed.join(blocks.withColumn("before", before), ["log_file", "block"]).select("log_file", number.alias("line_no"), "line")
