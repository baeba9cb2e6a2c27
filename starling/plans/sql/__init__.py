"""DuckDB SQL stating what the SQL-expressible jobs return, over the raw tables as views.

Each ``.sql`` file here is one SELECT named for what it computes. A file may read
others by name (``FROM merged_titles``); :func:`statement` prefixes the ones it needs
as common table expressions, so every statement runs alone against views named after
the raw tables (news_articles, submissions, song_data, play_log). Tests compare the
Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources

# The statements each file reads, besides the raw tables.
READS = {
    "lenient_news": (),
    "complete_news": ("lenient_news",),
    "engaged_submissions": (),
    "social_titles": (),
    "merged_titles": ("complete_news", "social_titles"),
    "titles_by_source": ("complete_news", "social_titles"),
    "titles_by_date": ("merged_titles",),
    "titles_by_month": ("merged_titles",),
    "titles_by_day_of_month": ("merged_titles",),
    "daily_titles_in_order": ("titles_by_date",),
    "first_titles": ("merged_titles",),
    "watched_titles": ("merged_titles",),
    "null_drop_counts": ("lenient_news",),
    "staged_events": (),
    "staged_songs": (),
    "valid_plays": ("staged_events",),
    "plays_matched_to_songs": ("valid_plays", "staged_songs"),
    "songplay_rows": ("valid_plays", "staged_songs"),
    "songplay_rows_twice": ("songplay_rows",),
    "first_songplay_rows": ("songplay_rows",),
    "session_keyed_songplay_rows": ("staged_events", "staged_songs"),
    "shared_playids": ("songplay_rows",),
    "user_rows": ("staged_events",),
    "song_rows": ("staged_songs",),
    "artist_rows": ("staged_songs",),
    "time_rows": ("songplay_rows",),
    "most_played_songs": ("songplay_rows",),
    "plays_per_hour_and_level": ("valid_plays",),
    "level_switching_users": ("valid_plays",),
    "users_per_day": ("valid_plays",),
    "session_spans": ("valid_plays",),
    "dictionary_labels": (),
    "tagged_titles": ("merged_titles", "dictionary_labels"),
    "title_entities": ("tagged_titles",),
    "title_mentions": ("tagged_titles",),
    "dated_mentions": ("title_mentions",),
    "mention_fact": ("dated_mentions",),
    "title_dimension": ("dated_mentions",),
    "date_dimension": ("dated_mentions",),
    "entity_dimension": ("dated_mentions",),
    "daily_entity_counts": ("dated_mentions",),
    "monthly_top_ten": ("dated_mentions",),
    "monthly_top_ten_estimates": ("monthly_top_ten",),
    "daily_top_ten": ("daily_entity_counts",),
    "daily_entity_change": ("daily_entity_counts",),
    "entity_lifespans": ("daily_entity_counts",),
    "monthly_label_shares": ("dated_mentions",),
    "entity_pairs": ("dated_mentions",),
    "fact_id_resolution": ("mention_fact",),
    "star_table_counts": ("mention_fact", "title_dimension", "date_dimension", "entity_dimension"),
    "news_stage_counts": ("merged_titles", "title_mentions", "star_table_counts"),
}


def text(name: str) -> str:
    """The SELECT of file ``<name>.sql``, comments and trailing white space removed."""
    body = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in READS[name]:
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)
    return seen


def statement(name: str) -> str:
    """A self-contained statement for ``name``: its dependencies as CTEs, then its SELECT."""
    deps = _dependencies(name, [])
    main = text(name)
    if not deps:
        return main
    if main.upper().startswith("WITH"):
        main = f"SELECT * FROM (\n{main}\n)"
    ctes = ",\n".join(f"{d} AS (\n{text(d)}\n)" for d in deps)
    return f"WITH {ctes}\n{main}"
