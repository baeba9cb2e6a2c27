"""Keeping the news datasets current: load single days through all stages, and apply changes of the dictionary.

Both replace only the day partitions they touch, and both can be run again, or restarted after a stop, with the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling import schemas
from starling.functions import title_tokens, trim_spaces
from starling.operators import entities, star
from starling.plans.news import STAR_SPECS, NewsPaths
from starling.session import configure, kept
from starling.sources.parquet import DAY_PARTITIONS, read_partitioned, replace_partitions
from starling.sources.tables import Warehouse

DAY = "year * 10000 + month * 100 + day"
INDEX_BUCKETS = 256


def _missing(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The dimension rows whose id is not stored yet. Only ids that occur in ``rows`` are kept from the stored table."""
    known = stored.join(rows.select("id"), "id", "left_semi").select("id")
    return rows.join(known, "id", "left_anti").select(*rows.columns)


def load_days(titles: DataFrame, dictionary: DataFrame, chosen: Column, out: str, database: str) -> dict[str, DataFrame]:
    """Take the titles of some days through every stage below ``out`` and into warehouse ``database``.

    ``chosen`` is a condition on year, month and day, and ``titles`` holds all titles of those days. What earlier runs
    stored for them is replaced, also if nothing is left; other days keep their files. Dimension tables only gain rows
    that are missing. Returns the warehouse tables.
    """
    spark = configure(titles.sparkSession)
    paths = NewsPaths(out.rstrip("/"))
    warehouse = Warehouse(spark, database, paths.warehouse)
    replace_partitions(titles, paths.titles, chosen)
    mentions = entities.entity_mentions(read_partitioned(spark, paths.titles, chosen), dictionary)
    replace_partitions(mentions, paths.fact_ner, chosen)
    mentions = read_partitioned(spark, paths.fact_ner, chosen)

    tables = star.build_star(mentions).tables()
    fact = star.build_fact_news(mentions, carry=DAY_PARTITIONS)
    replace_partitions(fact, paths.star_table("fact_news"), chosen)
    loaded = {"fact_news": warehouse.replace_partitions(fact, schemas.FACT_NEWS_BY_DAY, chosen)}
    for name in ("dim_title", "dim_date", "dim_ner"):
        rows, path = kept(tables[name], name), paths.star_table(name)
        try:
            stored = spark.read.schema(rows.schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = rows.limit(0)
        _missing(rows, stored).write.mode("append").parquet(path)
        warehouse.ensure_table(STAR_SPECS[name])
        loaded[name] = warehouse.append(_missing(rows, warehouse.table(name)), STAR_SPECS[name])
    return loaded


def on_day(year: int, month: int, day: int) -> Column:
    """The condition that selects one day's partition."""
    return (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)


# --- dictionary changes -----------------------------------------------------------------


def _bucket(token: Column) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(INDEX_BUCKETS)).cast("int")


def write_title_index(titles: DataFrame, path: str) -> None:
    """Write an inverted index: for each token the titles that hold it, as (bucket, token, title_key, year, month, day)."""
    keyed = titles.select(F.xxhash64(trim_spaces("title")).alias("title_key"), *DAY_PARTITIONS, F.explode(F.array_distinct(title_tokens("title"))).alias("token"))
    indexed = keyed.distinct().withColumn("bucket", _bucket(F.col("token")))
    indexed.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)


def changed_entries(before: DataFrame, after: DataFrame) -> DataFrame:
    """The dictionary texts that were added, removed or given another label: (text)."""
    old, new = entities.resolve_dictionary(before), entities.resolve_dictionary(after).withColumnRenamed("label", "new_label")
    return old.join(new, "text", "full").where(~F.col("label").eqNullSafe(F.col("new_label"))).select("text")


def affected_titles(spark: SparkSession, changed: DataFrame, titles_path: str, index_path: str) -> DataFrame:
    """The titles that hold a changed text as consecutive tokens: (title, year, month, day), trimmed, each once.

    The index gives the titles that hold the text's first token, from the buckets of these tokens only, and only the
    days of those titles are read.
    """
    changed = kept(changed.withColumn("token", F.element_at(F.split("text", " "), 1)), "changed-entries")
    buckets = [r[0] for r in changed.select(_bucket(F.col("token"))).distinct().collect()]
    index = spark.read.parquet(index_path).where(F.col("bucket").isin(buckets))
    held = kept(index.join(changed, "token").select("title_key", *DAY_PARTITIONS, "text").distinct(), "title-candidates")
    days = [r[0] for r in held.selectExpr(DAY).distinct().collect()]
    titles = read_partitioned(spark, titles_path, F.expr(DAY).isin(days)).withColumn("title", trim_spaces("title"))
    found = titles.withColumn("title_key", F.xxhash64("title")).join(held, ["title_key", *DAY_PARTITIONS])
    spaced = lambda text: F.concat(F.lit(" "), text, F.lit(" "))
    named = F.contains(spaced(F.array_join(title_tokens("title"), " ")), spaced(F.col("text")))
    return found.where(named).select("title", *DAY_PARTITIONS).distinct()


def refresh_dictionary(
    spark: SparkSession, before: DataFrame, after: DataFrame, titles_path: str, index_path: str, mentions_path: str
) -> DataFrame:
    """Bring the mention fact at ``mentions_path``, tagged with dictionary ``before``, up to date with ``after``.

    Only titles that hold a changed text are tagged again, and only their days are written. Equal dictionaries change
    nothing, and neither does a second run. ``index_path`` holds the index of the titles at ``titles_path``.
    """
    configure(spark)
    affected = kept(affected_titles(spark, changed_entries(before, after), titles_path, index_path), "affected-titles")
    days = [r[0] for r in affected.selectExpr(DAY).distinct().collect()]
    if days:
        chosen, key = F.expr(DAY).isin(days), ["title", *DAY_PARTITIONS]
        again = read_partitioned(spark, titles_path, chosen).withColumn("title", trim_spaces("title")).join(affected, key, "left_semi")
        same = read_partitioned(spark, mentions_path, chosen).join(affected, key, "left_anti")
        parts = [same, entities.entity_mentions(again, after)]
        replace_partitions(reduce(DataFrame.unionByName, parts), mentions_path, chosen)
    return read_partitioned(spark, mentions_path).select(*entities.MENTION_COLUMNS)
