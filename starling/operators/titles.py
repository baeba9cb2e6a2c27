"""Merging news and social titles, and the filters and counts around it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions import date_from_parts, epoch_seconds_to_ts, lenient_int
from starling.functions.dates import numeric_text

DATE_PART_COLUMNS = ("year", "month", "day")


@dataclass(frozen=True)
class TitleSource:
    """A folder of CSV files with titles. New sources only need to name their columns.

    ``time`` names three columns with year, month and day, or one column that holds epoch seconds or, with
    ``time_format``, the time as UTC text. ``above`` is a column and the number it must exceed.
    """

    folder: str
    title: str = "title"
    time: str | tuple[str, str, str] = DATE_PART_COLUMNS
    time_format: str | None = None
    above: tuple[str, float] | None = None


TITLE_COLUMNS = ("title", "year", "month", "day")


def _year_bounds(year: int) -> tuple[int, int]:
    start = dt.datetime(year, 1, 1, tzinfo=dt.UTC)
    end = dt.datetime(year + 1, 1, 1, tzinfo=dt.UTC)
    return int(start.timestamp()), int(end.timestamp())


def cast_int_lenient(news: DataFrame, columns=DATE_PART_COLUMNS) -> DataFrame:
    """Parse the untyped date parts into INT; junk, NaN, infinity and overflow become null."""
    return news.withColumns({c: lenient_int(c) for c in columns})


def drop_incomplete(df: DataFrame, subset=("year", "month", "day", "title")) -> DataFrame:
    """Drop rows with a null in any of ``subset``; empty strings are not null and stay."""
    return df.na.drop(subset=list(subset))


def filter_engagement(df: DataFrame, column: str = "num_comments", threshold: int = 10) -> DataFrame:
    """Keep rows whose ``column`` is strictly above ``threshold``; null fails."""
    return df.where(F.col(column) > F.lit(threshold))


def in_year(df: DataFrame, year: int | None) -> DataFrame:
    """Keep rows of calendar ``year`` (all rows when ``year`` is None)."""
    return df if year is None else df.where(F.col("year") == F.lit(year))


def news_titles(news: DataFrame, year: int | None = 2016) -> DataFrame:
    """News rows kept for the titles table: lenient date parts, complete rows, one year."""
    parsed = drop_incomplete(cast_int_lenient(news.select("title", *DATE_PART_COLUMNS)))
    return in_year(parsed, year).select(*TITLE_COLUMNS)


def social_parts(social: DataFrame) -> DataFrame:
    """Social rows with UTC calendar parts of ``created_utc``."""
    ts = epoch_seconds_to_ts("created_utc")
    return social.withColumns({"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)})


def social_kept(social: DataFrame, year: int | None = 2016, min_comments: int | None = 10) -> DataFrame:
    """Social rows kept for the titles table, all columns plus year, month, day.

    A bound on the raw epoch column is added next to the derived-year filter, so the
    Parquet scan can skip row groups outside the year.
    """
    df = social.where(F.col("title").isNotNull() & F.col("created_utc").isNotNull())
    if year is not None:
        lo, hi = _year_bounds(year)
        df = df.where((F.col("created_utc") >= F.lit(lo)) & (F.col("created_utc") < F.lit(hi)))
    if min_comments is not None:
        df = filter_engagement(df, "num_comments", min_comments)
    return in_year(social_parts(df), year)


def social_titles(social: DataFrame, year: int | None = 2016, min_comments: int | None = 10) -> DataFrame:
    """Social rows kept for the titles table, as (title, year, month, day)."""
    return social_kept(social, year, min_comments).select(*TITLE_COLUMNS)


def source_titles(rows: DataFrame, source: TitleSource, year: int | None = 2016) -> DataFrame:
    """The titles that ``source`` contributes, from its rows as text: (title, year, month, day).

    Rows without a title, with an unreadable time or not above the threshold are left out.
    """
    if source.above is not None:
        column, least = source.above
        rows = rows.where(numeric_text(column).try_cast("double") > F.lit(least))
    if isinstance(source.time, str):
        if source.time_format is None:
            moment = epoch_seconds_to_ts(numeric_text(source.time).try_cast("double").try_cast("bigint"))
        else:
            moment = F.try_to_timestamp(F.col(source.time), F.lit(source.time_format))
        parts = [F.year(moment), F.month(moment), F.dayofmonth(moment)]
    else:
        parts = [lenient_int(c) for c in source.time]
    dated = rows.select(F.col(source.title).alias("title"), *[p.alias(c) for p, c in zip(parts, DATE_PART_COLUMNS)])
    return in_year(drop_incomplete(dated), year)


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name of the title columns; duplicates stay."""
    out = dfs[0].select(*TITLE_COLUMNS)
    for df in dfs[1:]:
        out = out.unionByName(df.select(*TITLE_COLUMNS))
    return out


def merge_titles(news: DataFrame, social: DataFrame, year: int | None = 2016, min_comments: int | None = 10) -> DataFrame:
    """Titles of one year from both sources: (title, year, month, day), one row per kept input row.

    No range check on month or day: impossible dates such as 31 February stay, and
    titles are passed through unchanged.
    """
    return union_sources(news_titles(news, year), social_titles(social, year, min_comments))


def with_date(titles: DataFrame) -> DataFrame:
    """Add ``date``, the Gregorian date of (year, month, day), null when impossible."""
    return titles.withColumn("date", date_from_parts("year", "month", "day"))


def cap_titles(titles: DataFrame, n: int = 2000) -> DataFrame:
    """Keep the first ``n`` titles ordered by every column, nulls first, so the cap is reproducible."""
    order = [F.col(c).asc_nulls_first() for c in TITLE_COLUMNS]
    return titles.orderBy(*order).limit(n)


def prefilter_titles(titles: DataFrame, keywords=("Valdoria", "Orvik"), min_chars: int = 20) -> DataFrame:
    """Keep titles of interest before tagging: long enough and naming a watched keyword.

    Length counts code points of the title with U+0020 spaces trimmed; keywords match
    as case-sensitive substrings.
    """
    t = F.trim(F.col("title"))
    named: Column = F.lit(False)
    for k in keywords:
        named = named | t.contains(F.lit(k))
    return titles.where(t.isNotNull() & (F.char_length(t) >= F.lit(min_chars)) & named)


def count_by_source(news: DataFrame, social: DataFrame, year: int | None = 2016, min_comments: int | None = 10) -> DataFrame:
    """Rows each source contributes to the merged titles, and their total: (source, rows)."""
    # Without grouping, a source that keeps no row still counts 0.
    one = lambda rows, name: rows.agg(F.lit(name).alias("source"), F.count(F.lit(1)).alias("rows"))
    counts = one(news_titles(news, year), "news").unionByName(one(social_titles(social, year, min_comments), "social"))
    total = counts.agg(F.lit("total").alias("source"), F.sum("rows").cast("bigint").alias("rows"))
    return counts.unionByName(total)


def count_by_date(titles: DataFrame) -> DataFrame:
    """Title rows per calendar date; impossible dates count under a null date."""
    return with_date(titles).groupBy("date").agg(F.count(F.lit(1)).alias("titles"))


def count_by_month(titles: DataFrame) -> DataFrame:
    """Title rows per (year, month)."""
    return titles.groupBy("year", "month").agg(F.count(F.lit(1)).alias("titles"))


def count_by_day_of_month(titles: DataFrame) -> DataFrame:
    """Title rows per day of month, pooled over all months."""
    return titles.groupBy("day").agg(F.count(F.lit(1)).alias("titles"))


def sort_by_date(daily_counts: DataFrame) -> DataFrame:
    """Daily counts in date order, null first, with their 1-based position.

    The daily counts hold one row per distinct date, so the single ordered window is
    bounded by the calendar, not by the data.
    """
    w = Window.orderBy(F.col("date").asc_nulls_first())
    return daily_counts.select(F.row_number().over(w).cast("bigint").alias("position"), "date", "titles")
