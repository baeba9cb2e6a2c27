"""Warehouse tables in the Spark catalog: create, replace and append by column position.

A :class:`Warehouse` is one catalog database whose files live under a given location,
so a job's tables sit in the shared storage the cluster names. Loads follow warehouse
semantics: columns bind by position, values are cast to the declared types (decimals
round), a replace empties the table first and an append never deduplicates.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.dates import round_decimal
from starling.schemas import TableSpec
from starling.sources.parquet import replace_partitions

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Bind ``df``'s columns to ``spec`` by position and cast each to its declared type."""
    if len(df.columns) != len(spec.columns):
        raise ValueError(f"{spec.name}: expected {len(spec.columns)} columns, got {len(df.columns)}")
    exprs = []
    for source, (name, spark_type) in zip(df.columns, spec.columns):
        c = F.col(f"`{source}`")
        if spark_type.startswith("decimal"):
            precision, scale = spark_type[len("decimal(") : -1].split(",")
            exprs.append(round_decimal(c, int(precision), int(scale)).alias(name))
        else:
            exprs.append(c.cast(spark_type).alias(name))
    return df.select(*exprs)


class Warehouse:
    """A catalog database of typed Parquet tables at ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        if not _IDENT.match(database):
            raise ValueError(f"invalid database name: {database}")
        self.spark = spark
        self.database = database
        self.location = location
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")

    def qualified(self, spec: TableSpec | str) -> str:
        name = spec if isinstance(spec, str) else spec.name
        if not _IDENT.match(name):
            raise ValueError(f"invalid table name: {name}")
        return f"`{self.database}`.`{name}`"

    def ensure_table(self, spec: TableSpec) -> str:
        """Create the table if it does not exist (idempotent); return its qualified name."""
        name = self.qualified(spec)
        partitions = f" PARTITIONED BY ({', '.join(spec.partitioned_by)})" if spec.partitioned_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({spec.ddl()}) USING parquet{partitions}")
        return name

    def replace(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Empty the table, then insert ``df`` by position."""
        name = self.ensure_table(spec)
        conform(df, spec).write.insertInto(name, overwrite=True)
        return self.table(spec)

    def append(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Insert ``df`` by position without clearing or deduplicating."""
        name = self.ensure_table(spec)
        conform(df, spec).write.insertInto(name, overwrite=False)
        return self.table(spec)

    def replace_partitions(self, df: DataFrame, spec: TableSpec, chosen: Column) -> DataFrame:
        """Replace the partitions that ``chosen`` selects by ``df``; one for which ``df`` has no row ends up empty."""
        name = self.ensure_table(spec)
        replace_partitions(conform(df, spec), f"{self.location.rstrip('/')}/{spec.name}", chosen, spec.partitioned_by)
        self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)
        return self.table(spec)

    def load(self, df: DataFrame, spec: TableSpec, delete_content: bool = True, limit: int | None = None) -> DataFrame:
        """Replace or append; an optional ``limit`` keeps the first rows ordered by every column, nulls first."""
        if limit is not None:
            df = df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in df.columns]).limit(limit)
        return self.replace(df, spec) if delete_content else self.append(df, spec)

    def table(self, spec: TableSpec | str) -> DataFrame:
        return self.spark.table(self.qualified(spec))

    def exists(self, spec: TableSpec | str) -> bool:
        name = spec if isinstance(spec, str) else spec.name
        return self.spark.catalog.tableExists(name, self.database)
