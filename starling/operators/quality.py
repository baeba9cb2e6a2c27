"""Data-quality checks and audits, each a table job over the data (no row leaves the cluster).

* :func:`check_null_keys` counts null keys per table; :func:`require_passed` fails a job.
* :func:`check_constraints` reports NOT NULL, key and byte-length violations of declared tables.
* :func:`star_integrity` checks that every fact id resolves to exactly one dimension row.
* :func:`null_drop_audit` counts rows surviving the incomplete-row drop per source.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions import lenient_int
from starling.schemas import TableSpec


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def default_key(table_name: str) -> str:
    """Fallback key name: the table name minus its last letter, plus ``id`` (users -> userid)."""
    return table_name[:-1] + "id"


def check_null_keys(tables: Mapping[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """One row per table: (table_name, key_column, null_rows, passed); an empty table passes."""
    parts = []
    for name, (df, key) in tables.items():
        key = key or default_key(name)
        parts.append(
            df.agg(F.count_if(F.col(key).isNull()).alias("null_rows")).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.coalesce(F.col("null_rows"), F.lit(0)).cast("bigint").alias("null_rows"),
            )
        )
    return _union(parts).withColumn("passed", F.col("null_rows") == F.lit(0))


class QualityCheckFailed(RuntimeError):
    """Raised when a gating check does not pass."""


def require_passed(results: DataFrame) -> list:
    """Collect the (one row per table) check results and raise if any did not pass."""
    rows = results.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['table_name']}.{r['key_column']}: {r['null_rows']} null" for r in failed)
        raise QualityCheckFailed(f"null key check failed: {detail}")
    return rows


def check_constraints(tables: Iterable[tuple[TableSpec, DataFrame]]) -> DataFrame:
    """Violations of each declared constraint: (table_name, constraint, violations).

    Constraints are ``not_null:c``, ``key:c1,c2`` and ``max_bytes:c:n``. A key rule counts
    every row whose fully non-null key value occurs two or more times. Each table is read
    once: rows are counted by key, and the counts of all its rules are then added up.
    """
    parts = []
    for spec, df in tables:
        broken = {f"not_null:{c}": F.col(c).isNull() for c in spec.not_null}
        broken |= {f"max_bytes:{c}:{n}": F.octet_length(F.col(c).cast("string")) > F.lit(n) for c, n in spec.max_bytes.items()}
        counted = df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(b).alias(m) for m, b in broken.items()])
        totals = [F.sum(f"`{m}`").alias(m) for m in broken]
        if spec.key:
            complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.key])
            repeated = F.when(complete & (F.col("__rows") >= 2), F.col("__rows"))
            totals.append(F.sum(repeated).alias("key:" + ",".join(spec.key)))
        if not totals:
            continue
        one = counted.agg(*totals)
        stack = F.explode(
            F.array(*[F.struct(F.lit(m).alias("constraint"), F.col(f"`{m}`").alias("violations")) for m in one.columns])
        )
        parts.append(one.select(stack.alias("s")).select(F.lit(spec.name).alias("table_name"), "s.constraint", "s.violations"))
    return _union(parts).select(
        "table_name", "constraint", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


def star_integrity(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Per fact id column: fact rows, rows whose id has no dimension row, rows whose id has several.

    ``dims`` maps a fact column (title_id, date_id, ner_id) to its dimension table with an
    ``id`` column. Dimension ids are counted first, so the join is one-to-one per id.
    """
    parts = []
    for column, dim in dims.items():
        ids = dim.groupBy(F.col("id").alias(column)).agg(F.count(F.lit(1)).alias("__matches"))
        joined = fact.select(column).join(ids, column, "left")
        parts.append(
            joined.agg(
                F.count(F.lit(1)).alias("fact_rows"),
                F.count_if(F.col("__matches").isNull()).alias("unresolved"),
                F.count_if(F.col("__matches") > 1).alias("ambiguous"),
            ).select(F.lit(column).alias("column"), "fact_rows", "unresolved", "ambiguous")
        )
    return _union(parts)


def null_drop_audit(news: DataFrame, social: DataFrame) -> DataFrame:
    """Rows before and after the incomplete-row drop: (source, stage, rows, complete_rows).

    ``news/raw`` tests the raw text parts, ``news/cast`` the leniently parsed parts and
    ``social/cast`` the creation time and title. One pass per source.
    """
    raw_complete = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull() & F.col("title").isNotNull()
    cast_complete = (
        lenient_int("year").isNotNull()
        & lenient_int("month").isNotNull()
        & lenient_int("day").isNotNull()
        & F.col("title").isNotNull()
    )
    n = news.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(raw_complete).alias("raw"),
        F.count_if(cast_complete).alias("cast"),
    )
    news_rows = n.select(
        F.explode(
            F.array(
                F.struct(F.lit("news").alias("source"), F.lit("raw").alias("stage"), F.col("rows"), F.col("raw").alias("complete_rows")),
                F.struct(F.lit("news").alias("source"), F.lit("cast").alias("stage"), F.col("rows"), F.col("cast").alias("complete_rows")),
            )
        ).alias("r")
    ).select("r.*")
    social_rows = social.agg(
        F.lit("social").alias("source"),
        F.lit("cast").alias("stage"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("created_utc").isNotNull() & F.col("title").isNotNull()).alias("complete_rows"),
    )
    return news_rows.unionByName(social_rows)
