"""News jobs: from the raw news and social tables to titles, entity mentions, the star and reports.

Each public function takes a session and the folder holding the raw tables, writes its
intermediate datasets under a fresh folder of the shared work area (see
:func:`starling.session.work_dir`) and returns a DataFrame of its result.

Stages are materialized as Parquet between steps, as the batch job does: tagging runs
once, each star table reads the written mention fact, and a lost executor only
recomputes from the last written stage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling import schemas
from starling.operators import discovery, entities, graph, quality, star, titles, trends
from starling.session import configure, kept, work_dir
from starling.sources import csv, raw
from starling.sources.tables import Warehouse
from starling.sources.parquet import read_partitioned, replace_partitions, write_partitioned


@dataclass(frozen=True)
class NewsPaths:
    """Where one run keeps its stages."""

    root: str

    @property
    def titles(self) -> str:
        return f"{self.root}/titles"

    @property
    def fact_ner(self) -> str:
        return f"{self.root}/fact_ner"

    def star_table(self, name: str) -> str:
        return f"{self.root}/star/{name}"

    def export(self, name: str) -> str:
        return f"{self.root}/export/{name}"

    @property
    def warehouse(self) -> str:
        return f"{self.root}/warehouse"


def new_run(spark: SparkSession, name: str) -> NewsPaths:
    configure(spark)
    return NewsPaths(work_dir(spark, name))


def merged_titles(spark: SparkSession, root: str, year: int = 2016, min_comments: int = 10) -> DataFrame:
    """Merged titles of one year, as a lazy DataFrame over the raw tables."""
    configure(spark)
    return titles.merge_titles(
        raw.news_articles(spark, root, spread=True), raw.submissions(spark, root, spread=True), year, min_comments
    )


def write_titles(spark: SparkSession, root: str, path: str, mode: str = "errorifexists") -> DataFrame:
    """Merge the titles and write them day-partitioned to ``path``; fails if ``path`` exists by default."""
    write_partitioned(merged_titles(spark, root), path, mode=mode)
    return read_partitioned(spark, path)


def write_mentions(titles_df: DataFrame, dictionary: DataFrame, path: str) -> DataFrame:
    """Tag ``titles_df`` with the dictionary and overwrite the day-partitioned mention fact at ``path``."""
    write_partitioned(entities.entity_mentions(titles_df, dictionary), path, mode="overwrite")
    return read_partitioned(titles_df.sparkSession, path).select(*entities.MENTION_COLUMNS)


def mentions_run(spark: SparkSession, root: str, name: str) -> tuple[NewsPaths, DataFrame]:
    """Run merge and tagging into a fresh work folder; return its paths and the written mentions."""
    paths = new_run(spark, name)
    t = write_titles(spark, root, paths.titles)
    return paths, write_mentions(t, raw.gazetteer(spark, root), paths.fact_ner)


def news_star(spark: SparkSession, root: str, name: str = "news-star") -> star.NewsStar:
    """The four star tables over a freshly written mention fact."""
    _, mentions = mentions_run(spark, root, name)
    return star.build_star(mentions)


# --- query entry points -------------------------------------------------------------


def merge_titles(spark: SparkSession, root: str) -> DataFrame:
    """Merged 2016 titles, written day-partitioned and read back."""
    paths = new_run(spark, "titles")
    return write_titles(spark, root, paths.titles).select(*titles.TITLE_COLUMNS)


def parquet_scan_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """The titles dataset read back with year, month and day recovered from directory names."""
    paths = new_run(spark, "titles-scan")
    write_titles(spark, root, paths.titles)
    return read_partitioned(spark, paths.titles).select(*titles.TITLE_COLUMNS)


def entity_mentions(spark: SparkSession, root: str) -> DataFrame:
    """The mention fact written day-partitioned and read back."""
    return mentions_run(spark, root, "mentions")[1]


def tag_entities_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Every merged title with its ordered dictionary entities (excluded labels included)."""
    t = merged_titles(spark, root)
    return entities.tag_entities_dictionary(t, raw.gazetteer(spark, root)).select("title", "entities")


def news_star_fact(spark: SparkSession, root: str) -> DataFrame:
    return news_star(spark, root).fact_news


def news_star_title(spark: SparkSession, root: str) -> DataFrame:
    return news_star(spark, root).dim_title


def news_star_date(spark: SparkSession, root: str) -> DataFrame:
    return news_star(spark, root).dim_date


def news_star_entity(spark: SparkSession, root: str) -> DataFrame:
    return news_star(spark, root).dim_ner


def entity_counts(spark: SparkSession, root: str) -> DataFrame:
    return trends.entity_counts(news_star(spark, root))


def monthly_top_entities(spark: SparkSession, root: str) -> DataFrame:
    """Which entities were mentioned most in each month of 2016, from raw titles to ranks."""
    return trends.monthly_top_entities(news_star(spark, root))


def top_entities(spark: SparkSession, root: str) -> DataFrame:
    return trends.top_entities(trends.entity_counts(news_star(spark, root)), 10)


def entity_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.entity_trend(trends.entity_counts(news_star(spark, root)))


def entity_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return trends.entity_first_seen(trends.entity_counts(news_star(spark, root)))


def entity_label_share(spark: SparkSession, root: str) -> DataFrame:
    return trends.entity_label_share(news_star(spark, root))


def entity_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return trends.entity_cooccurrence(news_star(spark, root))


def subreddit_entity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entity mentions per community among the kept 2016 social submissions."""
    configure(spark)
    kept = titles.social_kept(raw.submissions(spark, root)).select("subreddit", "submission_id", "title")
    tagged = entities.tag_entities_dictionary(kept, raw.gazetteer(spark, root))
    mentions = entities.explode_mentions(tagged)
    return trends.subreddit_entity_counts(mentions)


def count_by_source(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return titles.count_by_source(raw.news_articles(spark, root), raw.submissions(spark, root))


def count_by_date(spark: SparkSession, root: str) -> DataFrame:
    return titles.count_by_date(merged_titles(spark, root))


def count_by_month(spark: SparkSession, root: str) -> DataFrame:
    return titles.count_by_month(merged_titles(spark, root))


def count_by_day_of_month(spark: SparkSession, root: str) -> DataFrame:
    return titles.count_by_day_of_month(merged_titles(spark, root))


def sort_by_date(spark: SparkSession, root: str) -> DataFrame:
    return titles.sort_by_date(titles.count_by_date(merged_titles(spark, root)))


def cast_int_lenient(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    news = raw.news_articles(spark, root).select("article_id", "year", "month", "day", "title")
    return titles.cast_int_lenient(news)


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    return titles.drop_incomplete(cast_int_lenient(spark, root))


def filter_engagement(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return titles.filter_engagement(raw.submissions(spark, root))


def cap_titles(spark: SparkSession, root: str) -> DataFrame:
    return titles.cap_titles(merged_titles(spark, root), 2000)


def prefilter_titles(spark: SparkSession, root: str) -> DataFrame:
    return titles.prefilter_titles(merged_titles(spark, root), ("Valdoria", "Orvik"), 20)


def null_drop_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows surviving the incomplete-row drop per source, before and after lenient parsing."""
    configure(spark)
    return quality.null_drop_audit(raw.news_articles(spark, root), raw.submissions(spark, root))


# --- export, load and the whole job -------------------------------------------------

STAR_SPECS = {s.name: s for s in schemas.NEWS_STAR_TABLES}
TITLE_SCHEMA = "title string, year int, month int, day int"


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def verify_export(spark: SparkSession, tables: dict[str, DataFrame], folders: dict[str, str]) -> list[tuple[str, int]]:
    """Read each exported folder back and compare row count and checksum with its table; raise on a difference."""
    counts = []
    for name, df in tables.items():
        back = csv.read_export(spark, folders[name], STAR_SPECS[name].schema)
        want, got = csv.fingerprint(df).first(), csv.fingerprint(back, df.columns).first()
        if (want["rows"], want["checksum"]) != (got["rows"], got["checksum"]):
            raise RuntimeError(f"export of {name} does not read back unchanged: {want} != {got}")
        counts.append((name, int(got["rows"])))
    return counts


def load_star_folders(wh: Warehouse, folders: dict[str, str], replace: bool = False) -> dict[str, DataFrame]:
    """Load exported star folders into typed warehouse tables by position, creating them when absent.

    Unknown table names are rejected; a malformed file fails the load. Appends never
    deduplicate; ``replace`` empties each table first, as a rerunnable job needs.
    """
    unknown = sorted(set(folders) - set(STAR_SPECS))
    if unknown:
        raise ValueError(f"unknown warehouse tables: {unknown}")
    loaded = {}
    for name, folder in folders.items():
        spec = STAR_SPECS[name]
        rows = csv.read_export(wh.spark, folder, spec.schema, mode="FAILFAST")
        loaded[name] = wh.replace(rows, spec) if replace else wh.append(rows, spec)
    return loaded


def news_star_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the four star tables as lossless CSV folders; rows written per table, checked by reading back."""
    paths, mentions = mentions_run(spark, root, "star-export")
    tables = star.build_star(mentions).tables()
    folders = csv.export_tables(tables, f"{paths.root}/export")
    return _counts(spark, verify_export(spark, tables, folders))


def news_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load the exported star folders into empty typed warehouse tables; row count per table."""
    paths, mentions = mentions_run(spark, root, "warehouse-load")
    folders = csv.export_tables(star.build_star(mentions).tables(), f"{paths.root}/export")
    wh = Warehouse(spark, f"starling_news_{uuid.uuid4().hex[:10]}", paths.warehouse)
    loaded = load_star_folders(wh, folders)
    return _counts(spark, [(name, df.count()) for name, df in loaded.items()])


def load_news(merged: DataFrame, dictionary: DataFrame, out: str, database: str) -> tuple[dict[str, int], dict[str, DataFrame]]:
    """The news job from merged titles on, into folder ``out`` and warehouse ``database``; every stage replaces its output.

    Titles and mentions are written day-partitioned, the star tables as Parquet, then exported as CSV, compared with
    what reads back, and loaded into the warehouse. Rerunning, or restarting after a stop, leaves exactly the rows of
    one clean run. Returns the rows per stage and the loaded tables.
    """
    spark, paths = configure(merged.sparkSession), NewsPaths(out.rstrip("/"))
    write_partitioned(merged, paths.titles, mode="overwrite")
    titles_df = read_partitioned(spark, paths.titles)
    mentions = write_mentions(titles_df, dictionary, paths.fact_ner)
    written = {}
    for name, df in star.build_star(mentions).tables().items():
        df.write.mode("overwrite").parquet(paths.star_table(name))
        written[name] = spark.read.parquet(paths.star_table(name))
    folders = csv.export_tables(written, f"{paths.root}/export")
    exported = verify_export(spark, written, folders)
    loaded = load_star_folders(Warehouse(spark, database, paths.warehouse), folders, replace=True)
    return {"titles": titles_df.count(), "fact_ner": mentions.count(), **dict(exported)}, loaded


def run_news_job(spark: SparkSession, root: str, out: str, database: str) -> dict[str, int]:
    """:func:`load_news` from the raw tables of folder ``root``; rows per stage."""
    return load_news(merged_titles(spark, root), raw.gazetteer(spark, root), out, database)[0]


def run_news_job_from_files(
    spark: SparkSession, sources: Sequence[titles.TitleSource], dictionary: DataFrame, out: str, database: str, year: int | None = 2016
) -> DataFrame:
    """:func:`load_news` from CSV folders of any number of title sources; the loaded facts with their names.

    Files are in the lossless dialect of :func:`starling.sources.csv.export_csv`. The order of the sources does not matter.
    """
    configure(spark)
    parts = [titles.source_titles(csv.read_export(spark, s.folder), s, year) for s in sources]
    return star.named_facts(**load_news(titles.union_sources(*parts), dictionary, out, database)[1])


def news_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per stage table of one news job run."""
    configure(spark)
    out = work_dir(spark, "news-job")
    counts = run_news_job(spark, root, out, f"starling_news_job_{uuid.uuid4().hex[:10]}")
    order = ("titles", "fact_ner", "dim_title", "dim_date", "dim_ner", "fact_news")
    return _counts(spark, [(name, counts[name]) for name in order])


def csv_export_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Merged titles exported in the lossless CSV dialect and read back."""
    paths = new_run(spark, "titles-csv")
    folder = f"{paths.root}/titles_csv"
    csv.export_csv(merged_titles(spark, root), folder)
    return csv.read_export(spark, folder, TITLE_SCHEMA)


def star_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows, unresolved and ambiguous ids per fact_news id column."""
    s = news_star(spark, root, "star-integrity")
    return quality.star_integrity(
        s.fact_news, {"title_id": s.dim_title, "date_id": s.dim_date, "ner_id": s.dim_ner}
    )


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Declared NOT NULL, key and length violations of the song-play and news star tables."""
    from starling.plans import songplay

    s = news_star(spark, root, "constraints")
    wh = songplay.new_warehouse(spark, "constraints")
    tables = songplay.load_songplay_star(spark, root, wh)
    checked = [(spec, tables[spec.name]) for spec in schemas.SONGPLAY_TABLES]
    checked += [(STAR_SPECS[name], df) for name, df in s.tables().items()]
    return quality.check_constraints(checked)


# --- graph and approximate reports ------------------------------------------------


def _graph_inputs(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, DataFrame]:
    s = news_star(spark, root, name)
    return s.dim_ner.select("text", "label"), trends.entity_cooccurrence(s)


def entity_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected clusters of the entity co-mention graph, named by their smallest member."""
    nodes, pairs = _graph_inputs(spark, root, "components")
    return graph.connected_components(nodes, pairs)


def entity_rank(spark: SparkSession, root: str) -> DataFrame:
    """Centrality of each entity by a damped random walk on the weighted co-mention graph."""
    nodes, pairs = _graph_inputs(spark, root, "rank")
    return graph.entity_rank(nodes, pairs)


def approx_distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    return trends.approx_distinct_entities(news_star(spark, root, "approx-distinct"))


def approx_top_entities(spark: SparkSession, root: str) -> DataFrame:
    return trends.approx_top_entities(news_star(spark, root, "approx-top"))


# --- incremental refresh ------------------------------------------------------------


def refresh_mentions(
    spark: SparkSession,
    root: str,
    titles_path: str,
    mentions_path: str,
    year: int,
    month: int,
    days: list[int] | None = None,
) -> DataFrame:
    """Recompute the mention fact of the chosen days only and replace exactly those day partitions.

    Only the chosen partitions of the titles dataset are read (the predicate is on the
    partition columns, so other directories are pruned), and dynamic partition overwrite
    leaves every other day's files untouched. A chosen day that lost its last mention ends up empty.
    Rerunning gives the same rows.
    """
    configure(spark)
    where = (F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month))
    if days is not None:
        where = where & F.col("day").isin(days)
    chosen = read_partitioned(spark, titles_path, where)
    mentions = entities.entity_mentions(chosen, raw.gazetteer(spark, root))
    replace_partitions(mentions, mentions_path, where)
    return read_partitioned(spark, mentions_path).select(*entities.MENTION_COLUMNS)


def refresh_days(spark: SparkSession, root: str) -> DataFrame:
    """A full mention run, then two refreshes of every day of March 2016; the whole dataset after."""
    paths, _ = mentions_run(spark, root, "refresh")
    refresh_mentions(spark, root, paths.titles, paths.fact_ner, 2016, 3)
    return refresh_mentions(spark, root, paths.titles, paths.fact_ner, 2016, 3)


def publication_entity_counts(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """Entity mentions per news outlet and month among the dated news rows kept for the titles."""
    configure(spark)
    news_rows = raw.news_articles(spark, root, spread=True).select("article_id", "publication", "title", "year", "month", "day")
    kept = titles.in_year(titles.drop_incomplete(titles.cast_int_lenient(news_rows)), year)
    dated = entities.prepare_titles(kept).where(F.col("date").isNotNull())
    return trends.publication_entity_counts(entities.tag_mentions_dictionary(dated, raw.gazetteer(spark, root)))


def mentions_by_source(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """Dated entity mentions of the merged titles, with their source: 'news' or 'social'."""
    configure(spark)
    news_rows = titles.news_titles(raw.news_articles(spark, root, spread=True), year).withColumn("source", F.lit("news"))
    social_rows = titles.social_titles(raw.submissions(spark, root, spread=True), year).withColumn("source", F.lit("social"))
    dated = entities.prepare_titles(news_rows.unionByName(social_rows)).where(F.col("date").isNotNull())
    return entities.tag_mentions_dictionary(dated, raw.gazetteer(spark, root))


def entity_source_split(spark: SparkSession, root: str) -> DataFrame:
    """Entity mentions per month from news headlines and from social submissions, side by side."""
    return trends.entity_source_split(mentions_by_source(spark, root))


def entity_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """Whether social media follows the news about an entity or runs ahead of it, and by how many days."""
    return trends.entity_lead_lag(mentions_by_source(spark, root))


def entity_forecast(spark: SparkSession, root: str, as_of: dt.date = dt.date(2016, 11, 28)) -> DataFrame:
    """Weekly mentions of each entity for four weeks, forecast from those before ``as_of``, next to the actual ones."""
    return trends.entity_forecast(kept(mentions_by_source(spark, root).select("date", "ner"), "mentions"), as_of)


def news_pickup(spark: SparkSession, root: str) -> DataFrame:
    """Which headline each social submission passes on, and how many days later."""
    configure(spark)
    return discovery.news_pickup(raw.news_articles(spark, root, spread=True), raw.submissions(spark, root, spread=True))
