"""Spark jobs against DuckDB statements of what they return, over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.plans import news, songplay, sql
from tests.conftest import tables_root

CASES = {
    "lenient_news": news.cast_int_lenient,
    "complete_news": news.drop_incomplete,
    "engaged_submissions": news.filter_engagement,
    "merged_titles": news.merge_titles,
    "titles_by_source": news.count_by_source,
    "titles_by_date": news.count_by_date,
    "titles_by_month": news.count_by_month,
    "titles_by_day_of_month": news.count_by_day_of_month,
    "daily_titles_in_order": news.sort_by_date,
    "first_titles": news.cap_titles,
    "watched_titles": news.prefilter_titles,
    "null_drop_counts": news.null_drop_audit,
    "staged_events": songplay.stage_play_events,
    "staged_songs": songplay.stage_song_data,
    "plays_matched_to_songs": songplay.match_plays_to_songs,
    "songplay_rows": songplay.songplays_fact,
    "songplay_rows_twice": songplay.table_append,
    "first_songplay_rows": songplay.cap_load,
    "session_keyed_songplay_rows": songplay.songplays_by_session,
    "shared_playids": songplay.playid_collisions,
    "user_rows": songplay.dim_users,
    "song_rows": songplay.dim_songs,
    "artist_rows": songplay.dim_artists,
    "time_rows": songplay.dim_time,
    "most_played_songs": songplay.top_songs,
    "plays_per_hour_and_level": songplay.plays_by_hour,
    "level_switching_users": songplay.user_level_changes,
    "users_per_day": songplay.daily_active_users,
    "session_spans": songplay.session_lengths,
}


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def spark_bag(df) -> Counter:
    cols = [
        F.col(f.name).cast("string").alias(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.DecimalType, T.DateType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def duck_bag(root: str, statement: str) -> Counter:
    con = duckdb.connect()
    for t in ("news_articles", "submissions", "song_data", "play_log", "gazetteer"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return Counter(tuple(_norm(v) for v in r) for r in con.sql(statement).fetchall())


# Entity jobs, checked on the table set with nulls, repeats and odd text.
ENTITY_CASES = {
    "title_entities": news.tag_entities_dictionary,
    "title_mentions": news.entity_mentions,
    "mention_fact": news.news_star_fact,
    "title_dimension": news.news_star_title,
    "date_dimension": news.news_star_date,
    "entity_dimension": news.news_star_entity,
    "daily_entity_counts": news.entity_counts,
    "monthly_top_ten": news.monthly_top_entities,
    "monthly_top_ten_estimates": news.approx_top_entities,
    "daily_top_ten": news.top_entities,
    "daily_entity_change": news.entity_trend,
    "entity_lifespans": news.entity_first_seen,
    "monthly_label_shares": news.entity_label_share,
    "entity_pairs": news.entity_cooccurrence,
    "fact_id_resolution": news.star_integrity,
    "star_table_counts": news.news_warehouse_load,
    "news_stage_counts": news.news_job,
}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_agrees_with_statement(spark, name, table_set):
    root = tables_root(table_set)
    got = spark_bag(CASES[name](spark, root))
    expected = duck_bag(root, sql.statement(name))
    assert got == expected


@pytest.mark.parametrize("name", sorted(ENTITY_CASES))
def test_entity_job_agrees_with_statement(spark, name):
    root = tables_root("odd")
    got = spark_bag(ENTITY_CASES[name](spark, root))
    expected = duck_bag(root, sql.statement(name))
    assert got == expected
