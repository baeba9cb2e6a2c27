"""Plain-Python versions of the news rules, row by row, used as the expected results in tests.

They read the same Parquet tables with pandas and apply each rule literally, so a Spark
plan and this code agree only when both follow the rules.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re

import pandas as pd

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
EDGE = re.compile(r'^[,.;:!?"()`]+|[,.;:!?"()`]+$')
EXCLUDED = {"DATE", "TIME", "PERCENT", "MONEY", "QUANTITY", "ORDINAL", "CARDINAL"}


def read(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet")


def none_if_na(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def lenient_int(text):
    text = none_if_na(text)
    if text is None:
        return None
    t = str(text).strip()
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    if not math.isfinite(v):
        return None
    v = int(v)
    return v if -(2**31) <= v < 2**31 else None


def merged_titles(root: str, year: int = 2016) -> list[tuple]:
    out = []
    news = read(root, "news_articles")
    for r in news.itertuples():
        y, m, d = lenient_int(r.year), lenient_int(r.month), lenient_int(r.day)
        title = none_if_na(r.title)
        if None in (y, m, d) or title is None or y != year:
            continue
        out.append((title, y, m, d))
    social = read(root, "submissions")
    for r in social.itertuples():
        title, ts, nc = none_if_na(r.title), none_if_na(r.created_utc), none_if_na(r.num_comments)
        if title is None or ts is None or nc is None or nc <= 10:
            continue
        t = dt.datetime.fromtimestamp(int(ts), dt.UTC)
        if t.year != year:
            continue
        out.append((title, t.year, t.month, t.day))
    return out


def gregorian(y, m, d):
    try:
        return dt.date(y, m, d)
    except (ValueError, TypeError):
        return None


def dictionary(root: str) -> dict[str, str]:
    g = read(root, "gazetteer")
    labels: dict[str, str] = {}
    for text, label in zip(g.text, g.label):
        if text is None or label is None:
            continue
        if text not in labels or label < labels[text]:
            labels[text] = label
    return labels


def tag(title, labels: dict[str, str]) -> list[tuple[str, str]]:
    if title is None:
        return []
    tokens = [EDGE.sub("", t) for t in re.split(r"\s+", title)]
    tokens = [t for t in tokens if t]
    found, i = [], 0
    while i < len(tokens):
        best = None
        for n in range(1, len(tokens) - i + 1):
            span = " ".join(tokens[i : i + n])
            if span in labels:
                best = n
        if best is None:
            i += 1
            continue
        span = " ".join(tokens[i : i + best])
        found.append((span, labels[span]))
        i += best
    return found


def mentions(root: str) -> list[tuple]:
    labels = dictionary(root)
    out = []
    for title, y, m, d in merged_titles(root):
        t = title.strip(" ")
        date = gregorian(y, m, d)
        for text, label in tag(t, labels):
            if label not in EXCLUDED:
                out.append((t, date, text, label, y, m, d))
    return out


def md5_key(*parts: str) -> str:
    s = "".join(f"{len(p.encode('utf-8'))}:{p}" for p in parts)
    return hashlib.md5(s.encode("utf-8")).hexdigest()


TITLE_JUNK = re.compile(r"/[^\x20-\x5Fa-z]+/")
ENTITY_JUNK = re.compile(r"[^\x20-\x5Fa-z]+")


def star(root: str) -> dict[str, list[tuple]]:
    dated = [r for r in mentions(root) if r[1] is not None]
    fact, titles, dates, ners = [], set(), set(), set()
    for title, date, text, label, *_ in dated:
        clean = TITLE_JUNK.sub("", title)
        dtext = date.isoformat()
        fact.append((md5_key(clean), md5_key(dtext), md5_key(text, label)))
        titles.add((clean, md5_key(clean)))
        dates.add((date, md5_key(dtext)))
        ners.add((md5_key(text, label), ENTITY_JUNK.sub("", text), label))
    return {"fact_news": fact, "dim_title": sorted(titles), "dim_date": sorted(dates), "dim_ner": sorted(ners)}
