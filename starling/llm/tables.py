"""Reading the tables and keeping intermediate ones where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.session import kept

__all__ = ["kept", "read", "whole_vectors"]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def whole_vectors(table: DataFrame, column: str, scale: float) -> DataFrame:
    """Add ``vector``: the components of ``column`` times ``scale``, rounded down. Rows with a null or endless part go."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(column, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    return table.where(finite).withColumn("vector", whole)
