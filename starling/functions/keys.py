"""Stable surrogate keys.

A dimension id is the lowercase hex MD5 of its natural key parts, each written as
``<UTF-8 byte length>:<text>`` (a null part as ``N``), so the same key always gets the
same id, whatever the partitioning, the run or the order of rows. Unlike a plain
``xxhash64`` of the parts, the length prefix keeps ``("ab", "c")`` apart from
``("a", "bc")`` and nulls apart from empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _part(c: Column) -> Column:
    text = c.cast("string")
    return F.when(c.isNull(), F.lit("N")).otherwise(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
    )


def key_text(c: Column | str, kind: str | None = None) -> Column:
    """Canonical text of one key part: dates as yyyy-MM-dd, timestamps as yyyy-MM-dd HH:mm:ss."""
    col = F.col(c) if isinstance(c, str) else c
    if kind == "date":
        return F.date_format(col, "yyyy-MM-dd")
    if kind == "timestamp":
        return F.date_format(col, ID_TIME_FORMAT)
    return col


def stable_id(*parts: Column | str) -> Column:
    """MD5 id of the length-prefixed key parts, in order."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat(*[_part(c) for c in cols]))


def play_id_time(start_time: Column | str) -> Column:
    """Play id hashing only the start second: MD5 of ``yyyy-MM-dd HH:mm:ss``."""
    return F.md5(key_text(start_time, "timestamp"))


def play_id_session(session_id: Column | str, start_time: Column | str) -> Column:
    """Play id hashing the session id digits followed directly by the start second; null if either is null."""
    sid = F.col(session_id) if isinstance(session_id, str) else session_id
    return F.md5(F.concat(sid.cast("string"), key_text(start_time, "timestamp")))
