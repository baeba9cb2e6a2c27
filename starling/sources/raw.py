"""The raw input tables of both job families, read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("news_articles", "submissions", "gazetteer", "song_data", "play_log")


def table_path(root: str, name: str) -> str:
    """Path of raw table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Read raw table ``name`` (one Parquet dataset) from ``root``.

    ``spread`` asks for at least one partition per core before CPU-heavy row work
    (JSON parsing, tagging); see :func:`spread_small`.
    """
    df = spark.read.parquet(table_path(root, name))
    return spread_small(df) if spread else df


def spread_small(df: DataFrame) -> DataFrame:
    """Spread an input with fewer scan partitions than the session's parallelism over all cores.

    A large input is already split finer than the cluster's cores and passes through
    untouched, so this adds a shuffle only where the input is small.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def news_articles(spark: SparkSession, root: str, spread: bool = False) -> DataFrame:
    """News export rows: article_id, untyped year/month/day text, title, publication."""
    return read_table(spark, root, "news_articles", spread)


def submissions(spark: SparkSession, root: str, spread: bool = False) -> DataFrame:
    """Social-media submission snapshots."""
    return read_table(spark, root, "submissions", spread)


def gazetteer(spark: SparkSession, root: str, spread: bool = False) -> DataFrame:
    """Entity dictionary: entity_id, text, label."""
    return read_table(spark, root, "gazetteer", spread)


def song_data(spark: SparkSession, root: str, spread: bool = False) -> DataFrame:
    """Song catalog rows."""
    return read_table(spark, root, "song_data", spread)


def play_log(spark: SparkSession, root: str, spread: bool = False) -> DataFrame:
    """Raw play-log lines: log_file, line_no, line."""
    return read_table(spark, root, "play_log", spread)
