"""Publishing star tables to an external SQL database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starling.schemas import TableSpec

# Texts of any length; ids and labels are short.
LONG_TEXT = "VARCHAR(65535)"
SHORT_TEXTS = ("id", "label", "title_id", "date_id", "ner_id")
# Declared column types in the target database, by Spark type.
JDBC_TYPES = {
    "string": "VARCHAR(256)",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "decimal(18,0)": "DECIMAL(18,0)",
}


def column_types(spec: TableSpec, long_text: str = LONG_TEXT) -> str:
    """``createTableColumnTypes`` text declaring every column of ``spec``; ``long_text`` is the database's type for long texts."""
    kind = lambda name, t: long_text if t == "string" and name not in SHORT_TEXTS else JDBC_TYPES[t]
    return ", ".join(f"{name} {kind(name, t)}" for name, t in spec.columns)


def publish(
    df: DataFrame,
    url: str,
    spec: TableSpec,
    properties: dict[str, str] | None = None,
    partitions: int = 8,
    batch_size: int = 10_000,
) -> None:
    """Replace the contents of table ``spec.name`` at ``url`` with ``df``.

    The table is created with the declared column types when absent and truncated
    otherwise, so repeated publishes never duplicate rows. At most ``partitions`` tasks
    write concurrently, each in batches of ``batch_size`` rows, to bound the load on the
    database.
    """
    (
        df.select(*spec.names)
        .repartition(partitions)
        .write.mode("overwrite")
        .option("truncate", "true")
        .option("createTableColumnTypes", column_types(spec))
        .option("batchsize", batch_size)
        .option("numPartitions", partitions)
        .jdbc(url, spec.name, properties=properties or {})
    )


def publish_star(tables: dict[str, DataFrame], url: str, specs: dict[str, TableSpec], properties=None) -> None:
    """Publish each star table to the same-named database table."""
    for name, df in tables.items():
        publish(df, url, specs[name], properties)
