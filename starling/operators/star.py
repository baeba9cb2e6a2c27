"""The news star schema: fact_news and the title, date and entity dimensions.

Ids are stable hashes of the natural keys (see :mod:`starling.functions.keys`), so the
fact is a projection of the mention rows: no key lookup join, no global numbering, and
the same id on every run, partitioning and executor retry.

* ``dim_title(title, id)``: distinct titles after :func:`clean_title`.
* ``dim_date(date, id)``: distinct mention dates.
* ``dim_ner(id, text, label)``: distinct raw (text, label) mentions; ``text`` is cleaned
  after the id is assigned, so two ids can share one cleaned text.
* ``fact_news(title_id, date_id, ner_id)``: one row per dated mention, duplicates kept
  because they carry the mention counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions import clean_entity_text, clean_title, stable_id
from starling.functions.keys import key_text

STAR_TABLES = ("fact_news", "dim_title", "dim_date", "dim_ner")


def title_id(title: Column) -> Column:
    return stable_id(title)


def date_id(date: Column) -> Column:
    return stable_id(key_text(date, "date"))


def ner_id(text: Column, label: Column) -> Column:
    return stable_id(text, label)


def dated_mentions(mentions: DataFrame) -> DataFrame:
    """Mention rows with a valid date; impossible dates were null and stay out of the star."""
    return mentions.where(F.col("date").isNotNull())


def extract_dimension(df: DataFrame, column: str, id_of=stable_id) -> DataFrame:
    """Distinct values of ``column`` (any type) with their stable id: (column, id)."""
    return df.select(column).distinct().withColumn("id", id_of(F.col(column)))


def build_dim_title(mentions: DataFrame) -> DataFrame:
    """dim_title: each distinct cleaned title among dated mentions, with its id."""
    cleaned = dated_mentions(mentions).select(clean_title(F.col("title")).alias("title"))
    return extract_dimension(cleaned, "title", title_id)


def build_dim_date(mentions: DataFrame) -> DataFrame:
    """dim_date: each distinct valid mention date, with its id."""
    return extract_dimension(dated_mentions(mentions), "date", date_id)


def build_dim_ner(mentions: DataFrame) -> DataFrame:
    """dim_ner: each distinct raw (text, label) mention, its id, cleaned text and label."""
    raw = dated_mentions(mentions).select(F.col("ner.text").alias("raw"), F.col("ner.label").alias("label")).distinct()
    return raw.select(
        ner_id(F.col("raw"), F.col("label")).alias("id"),
        clean_entity_text(F.col("raw")).alias("text"),
        "label",
    )


def build_fact_news(mentions: DataFrame, distinct: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """fact_news: the three dimension ids of each dated mention (duplicates kept unless ``distinct``), then ``carry``."""
    fact = dated_mentions(mentions).select(
        title_id(clean_title(F.col("title"))).alias("title_id"),
        date_id(F.col("date")).alias("date_id"),
        ner_id(F.col("ner.text"), F.col("ner.label")).alias("ner_id"),
        *carry,
    )
    return fact.distinct() if distinct else fact


@dataclass(frozen=True)
class NewsStar:
    """The four star tables, lazily defined over one mention dataset."""

    fact_news: DataFrame
    dim_title: DataFrame
    dim_date: DataFrame
    dim_ner: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def build_star(mentions: DataFrame) -> NewsStar:
    """All four star tables from the mention fact.

    ``mentions`` should be a materialized dataset (the written fact_ner), since each
    table reads it once.
    """
    return NewsStar(
        fact_news=build_fact_news(mentions),
        dim_title=build_dim_title(mentions),
        dim_date=build_dim_date(mentions),
        dim_ner=build_dim_ner(mentions),
    )


def named_facts(fact_news: DataFrame, dim_title: DataFrame, dim_date: DataFrame, dim_ner: DataFrame) -> DataFrame:
    """The fact with what its ids stand for: (title, date, text, label)."""
    named = fact_news.join(dim_title.withColumnRenamed("id", "title_id"), "title_id")
    named = named.join(dim_date.withColumnRenamed("id", "date_id"), "date_id").join(dim_ner.withColumnRenamed("id", "ner_id"), "ner_id")
    return named.select("title", "date", "text", "label")
