"""Day-partitioned Parquet datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.session import work_dir

DAY_PARTITIONS = ("year", "month", "day")
# Upper bound on rows per output file, so a hot day still lands in several files.
MAX_RECORDS_PER_FILE = 5_000_000
# The directory value that stands for null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _balanced(df: DataFrame, by: Sequence[str]) -> DataFrame:
    # A rebalance shuffle groups each partition value into few tasks, and adaptive
    # execution splits a hot value (one day with a third of all rows) over several.
    return df.hint("rebalance", *by)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str] = DAY_PARTITIONS,
    mode: str = "errorifexists",
    only_present_partitions: bool = False,
) -> None:
    """Write ``df`` as Parquet under ``by=value`` directories.

    The default mode fails when ``path`` already exists; ``mode="overwrite"`` replaces the
    whole dataset, or, with ``only_present_partitions``, only the partitions ``df`` has rows for.
    """
    writer = _balanced(df, by).write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if only_present_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str] = DAY_PARTITIONS) -> None:
    """Replace exactly the partitions of ``path`` that ``df`` holds rows for; others keep their files."""
    write_partitioned(df, path, by, mode="overwrite", only_present_partitions=True)


def replace_partitions(df: DataFrame, path: str, chosen: Column, by: Sequence[str] = DAY_PARTITIONS) -> None:
    """Replace all partitions of ``path`` that ``chosen`` selects by the rows of ``df``, which must lie in them.

    A chosen partition for which ``df`` has no row is overwritten with an empty file, so nothing stale stays.
    """
    spark = df.sparkSession
    fresh = f"{work_dir(spark, 'replacement')}/rows"
    df.write.parquet(fresh)
    rows = spark.read.schema(df.schema).parquet(fresh)
    try:
        before = {tuple(map(str, r)) for r in spark.read.parquet(path).where(chosen).select(*by).distinct().collect()}
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        before = set()
    filled = {tuple(map(str, r)) for r in rows.select(*by).distinct().collect()}
    overwrite_partitions(rows, path, by)
    for values in before - filled:
        folder = "/".join(f"{name}={NULL_PARTITION if value == 'None' else value}" for name, value in zip(by, values))
        rows.drop(*by).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")


def read_partitioned(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """Read a day-partitioned dataset; partition values come back as INT columns after the data columns.

    ``where`` is a predicate on the partition columns; Spark prunes the directories it excludes,
    so only the chosen partitions are listed and read.
    """
    df = spark.read.parquet(path)
    for c in DAY_PARTITIONS:
        if c in df.columns:
            df = df.withColumn(c, F.col(c).cast("int"))
    if where is not None:
        df = df.where(where)
    return df
