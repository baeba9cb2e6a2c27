"""Declared warehouse tables: column types, keys, NOT NULL columns and byte-length limits."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from starling.sources.staging import STAGING_EVENTS, STAGING_SONGS


@dataclass(frozen=True)
class TableSpec:
    """One declared table. ``max_bytes`` maps a column to its UTF-8 byte limit."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_bytes: dict[str, int] = field(default_factory=dict)
    partitioned_by: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, T._parse_datatype_string(t)) for n, t in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"`{n}` {t}" for n, t in self.columns)


def _limits(limit: int, *columns: str) -> dict[str, int]:
    return {c: limit for c in columns}


STAGING_EVENTS_SPEC = TableSpec("staging_events", STAGING_EVENTS)
STAGING_SONGS_SPEC = TableSpec("staging_songs", STAGING_SONGS)

SONGPLAYS = TableSpec(
    "songplays",
    (
        ("playid", "string"),
        ("start_time", "timestamp"),
        ("userid", "int"),
        ("level", "string"),
        ("songid", "string"),
        ("artistid", "string"),
        ("sessionid", "int"),
        ("location", "string"),
        ("user_agent", "string"),
    ),
    key=("playid",),
    not_null=("playid", "start_time", "userid"),
    max_bytes={"playid": 32, **_limits(256, "level", "songid", "artistid", "location", "user_agent")},
)
USERS = TableSpec(
    "users",
    (("userid", "int"), ("first_name", "string"), ("last_name", "string"), ("gender", "string"), ("level", "string")),
    key=("userid",),
    not_null=("userid",),
    max_bytes=_limits(256, "first_name", "last_name", "gender", "level"),
)
SONGS = TableSpec(
    "songs",
    (("songid", "string"), ("title", "string"), ("artistid", "string"), ("year", "int"), ("duration", "decimal(18,0)")),
    key=("songid",),
    not_null=("songid",),
    max_bytes=_limits(256, "songid", "title", "artistid"),
)
ARTISTS = TableSpec(
    "artists",
    (
        ("artistid", "string"),
        ("name", "string"),
        ("location", "string"),
        ("lattitude", "decimal(18,0)"),
        ("longitude", "decimal(18,0)"),
    ),
    not_null=("artistid",),
    max_bytes=_limits(256, "artistid", "name", "location"),
)
TIME = TableSpec(
    "time",
    (
        ("start_time", "timestamp"),
        ("hour", "int"),
        ("day", "int"),
        ("week", "int"),
        ("month", "int"),
        ("year", "int"),
        ("weekday", "int"),
    ),
    key=("start_time",),
    not_null=("start_time", "hour", "day", "week", "month", "year", "weekday"),
)
DIM_TITLE = TableSpec(
    "dim_title",
    (("title", "string"), ("id", "string")),
    key=("id",),
    not_null=("title", "id"),
    max_bytes=_limits(256, "title", "id"),
)
DIM_DATE = TableSpec(
    "dim_date",
    (("date", "date"), ("id", "string")),
    key=("id",),
    not_null=("date", "id"),
    max_bytes={"id": 256},
)
DIM_NER = TableSpec(
    "dim_ner",
    (("id", "string"), ("text", "string"), ("label", "string")),
    key=("id",),
    not_null=("id", "text", "label"),
    max_bytes=_limits(256, "id", "text", "label"),
)
FACT_NEWS = TableSpec(
    "fact_news",
    (("title_id", "string"), ("date_id", "string"), ("ner_id", "string")),
    key=("title_id", "date_id", "ner_id"),
    not_null=("title_id", "date_id", "ner_id"),
)

# The same fact with its day, for warehouses that are loaded day by day.
FACT_NEWS_BY_DAY = TableSpec(
    "fact_news", (*FACT_NEWS.columns, ("year", "int"), ("month", "int"), ("day", "int")), partitioned_by=("year", "month", "day")
)

SONGPLAY_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
NEWS_STAR_TABLES = (FACT_NEWS, DIM_TITLE, DIM_DATE, DIM_NER)
ALL_TABLES = {s.name: s for s in (STAGING_EVENTS_SPEC, STAGING_SONGS_SPEC, *SONGPLAY_TABLES, *NEWS_STAR_TABLES)}
