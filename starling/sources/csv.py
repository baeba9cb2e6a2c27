"""CSV sources and sinks.

The export dialect is lossless: backtick is both quote and escape character, an empty
string is written as two backticks, null as ``\\N``, leading and trailing spaces are
kept, and reading uses multi-line mode so quoted newlines survive. Commas, backticks,
double quotes, tabs and newlines inside values all read back as written. A text spelled
like the null token is written with one more backslash, which reading takes off again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.schemas import TableSpec
from starling.sources.staging import convert_text, parsed_objects, value_of

# Options of the lossless export dialect, shared by writer and reader.
EXPORT_OPTIONS = {
    "header": "true",
    "quote": "`",
    "escape": "`",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The writer spells the empty string as an empty quoted field; the reader's default reads it back.
EXPORT_WRITE_OPTIONS = {**EXPORT_OPTIONS, "emptyValue": "``"}

# A multi-line file is read by one task, so parts stay small.
EXPORT_RECORDS_PER_FILE = 1_000_000

SUPPORTED_STAGE_TYPES = ("csv", "json")
# Stands for a quoted empty field while reading (two NUL characters, which text fields do not hold).
QUOTED_EMPTY = "\u0000\u0000"


def _strings(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Replace a pattern in every text column."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), pattern, replacement) for c in texts})


def export_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``df`` to a CSV folder in the lossless dialect, replacing earlier output.

    ``files`` fixes the number of part files (a repartition); by default every task
    writes its own part, so no single task sees the whole table.
    """
    out = df if files is None else df.repartition(files)
    out = _strings(out, r"^(\\+N)$", r"\\$1")  # a text spelled like the null token gets one more backslash
    out.write.mode("overwrite").option("maxRecordsPerFile", EXPORT_RECORDS_PER_FILE).options(**EXPORT_WRITE_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType | None = None, mode: str = "FAILFAST") -> DataFrame:
    """Read a folder written by :func:`export_csv` with its declared schema; malformed files fail by default.

    Without a schema the header names the columns, all of them text.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    rows = reader.options(**EXPORT_OPTIONS).option("multiLine", "true").option("mode", mode).csv(path)
    return _strings(rows, r"^\\(\\+N)$", "$1")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files, names from the header and types inferred from the values (an extra pass)."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read headed CSV files with a declared schema bound by position.

    The header line is skipped, not used for names; quoted newlines stay inside their
    field, an empty unquoted field is null, ``""`` is the empty string and a field that
    does not parse as its type is null.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        # Quoted empty fields come back as a marker, so they stay apart from empty (null) fields.
        .option("emptyValue", QUOTED_EMPTY)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(QUOTED_EMPTY), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def _drop_first_records(rows: DataFrame, count: int) -> DataFrame:
    """Leave out the first ``count`` records of each ``file``, and that column.

    Multi-line files are never split, so one task sees all records of a file, in order.
    """
    names = [c for c in rows.columns if c != "file"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, 0
        for batch in batches:
            runs, start = pc.run_end_encode(batch.column("file")), 0
            for file, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                seen = seen if file == current else 0
                skipped = min(max(count - seen, 0), end - start)
                yield batch.slice(start + skipped, end - start - skipped).select(names)
                current, seen, start = file, seen + end - start, end

    return rows.mapInArrow(run, rows.select(names).schema)


def _stage_json(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Rows of JSON-lines files bound to ``spec`` by key, ignoring case; other lines are left out."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    objects = lines.select(F.explode(parsed_objects(F.col("value"))).alias("object")).where(F.col("object").isNotNull())
    entries = objects.select(F.transform(F.map_keys("object"), F.lower).alias("keys"), F.map_values("object").alias("values"))
    return entries.select(*[convert_text(value_of(F.col("keys"), F.col("values"), n.lower()), t).alias(n) for n, t in spec.columns])


def stage_delimited(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    file_type: str = "csv",
    delimiter: str = ",",
    headers: int = 1,
    quote: str = '"',
) -> DataFrame:
    """Rows of delimited files under ``path`` bound by position to ``spec`` and converted to its types.

    The first ``headers`` lines of each file are skipped; blank lines do not count. Quoted
    fields may hold newlines. Numbers are parsed leniently and whole-number decimals round
    halves away from zero, as the staging loads do. With ``file_type`` "json", lines are
    objects whose keys name the columns. Any other file type is an error.
    """
    if file_type.lower() not in SUPPORTED_STAGE_TYPES:
        raise ValueError(f"unsupported file type for staging: {file_type}")
    if file_type.lower() == "json":
        return _stage_json(spark, path, spec)
    text_schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(spec.columns))])
    raw = (
        spark.read.schema(text_schema)
        .option("header", "true" if headers else "false")
        .option("sep", delimiter)
        .option("quote", quote)
        .option("escape", quote)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", QUOTED_EMPTY)
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )
    if headers > 1:
        raw = _drop_first_records(raw.select("*", F.col("_metadata.file_path").alias("file")), headers - 1)
    raw = raw.select(*[F.when(F.col(c) == F.lit(QUOTED_EMPTY), F.lit("")).otherwise(F.col(c)).alias(c) for c in raw.columns])
    return raw.select(*[convert_text(F.col(f"c{i}"), t).alias(n) for i, (n, t) in enumerate(spec.columns)])


def export_tables(tables: dict[str, DataFrame], root: str, files: int | None = None) -> dict[str, str]:
    """Export each table to ``root/<name>`` in the lossless dialect; return the folders."""
    folders = {}
    for name, df in tables.items():
        folders[name] = f"{root.rstrip('/')}/{name}"
        export_csv(df, folders[name], files)
    return folders


def fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Row count and an order-insensitive checksum of ``df`` in one aggregation (no shuffle of rows)."""
    cols = list(columns or df.columns)
    row_hash = F.xxhash64(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\u0000null")) for c in cols], *[F.col(f"`{c}`").isNull() for c in cols])
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_hash.cast("decimal(38,0)")).alias("checksum"))
