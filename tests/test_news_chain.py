"""The news chain against a row-by-row Python version of its rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starling.plans import news
from tests import brute
from tests.helpers import as_bag, bag


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    from tests.conftest import tables_root

    return tables_root(request.param)


def test_merge_titles_matches_rules(spark, root):
    got = bag(news.merge_titles(spark, root), ["title", "year", "month", "day"])
    assert got == as_bag(brute.merged_titles(root))


def test_entity_mentions_match_rules(spark, root):
    df = news.entity_mentions(spark, root).select(
        "title", "date", "ner.text", "ner.label", "year", "month", "day"
    )
    assert bag(df) == as_bag(brute.mentions(root))


def test_star_tables_match_rules(spark, root):
    star = news.news_star(spark, root)
    expected = brute.star(root)
    assert bag(star.fact_news) == as_bag(expected["fact_news"])
    assert bag(star.dim_title) == as_bag(expected["dim_title"])
    assert bag(star.dim_date) == as_bag(expected["dim_date"])
    assert bag(star.dim_ner) == as_bag(expected["dim_ner"])


def test_tagging_keeps_every_title_row(spark, root):
    df = news.tag_entities_dictionary(spark, root)
    labels = brute.dictionary(root)
    expected = [(t, tuple(brute.tag(t, labels))) for t, *_ in brute.merged_titles(root)]
    got = [(r.title, tuple((e.text, e.label) for e in r.entities)) for r in df.collect()]
    assert as_bag(got) == as_bag(expected)


def test_a_dictionary_too_large_to_broadcast_tags_the_same(spark, root):
    from starling.operators import entities
    from starling.sources import raw

    titles = news.merged_titles(spark, root)
    gaz = raw.gazetteer(spark, root)
    a = entities.tag_entities_dictionary(titles, gaz)
    b = entities.tag_entities_dictionary(titles, gaz, broadcast_limit=0)
    to_text = F.to_json("entities")
    assert bag(a.select("title", to_text)) == bag(b.select("title", to_text))


def test_publication_entity_counts(spark, root):
    from collections import Counter, defaultdict

    import pandas as pd

    labels = brute.dictionary(root)
    mentions, articles = Counter(), defaultdict(set)
    for r in pd.read_parquet(f"{root}/news_articles.parquet").itertuples():
        y, m, d = brute.lenient_int(r.year), brute.lenient_int(r.month), brute.lenient_int(r.day)
        title = brute.none_if_na(r.title)
        if None in (y, m, d) or title is None or y != 2016 or brute.gregorian(y, m, d) is None:
            continue
        for text, label in brute.tag(title.strip(" "), labels):
            if label not in brute.EXCLUDED:
                key = (brute.none_if_na(r.publication), brute.gregorian(y, m, 1), text, label)
                mentions[key] += 1
                articles[key].add(r.article_id)
    expected = {k: (n, len(articles[k])) for k, n in mentions.items()}
    got = {
        (r.publication, r.month, r.text, r.label): (r.mentions, r.articles)
        for r in news.publication_entity_counts(spark, root).collect()
    }
    assert got == expected


def test_entity_source_split(spark, root):
    from collections import Counter

    labels = brute.dictionary(root)
    merged = brute.merged_titles(root)
    split = Counter()
    # The plain merge lists news rows first, then social rows.
    n_news = len(merged) - sum(1 for _ in brute_social_rows(root))
    for i, (title, y, m, d) in enumerate(merged):
        source = "news" if i < n_news else "social"
        if brute.gregorian(y, m, d) is None:
            continue
        for text, label in brute.tag(title.strip(" "), labels):
            if label not in brute.EXCLUDED:
                split[(brute.gregorian(y, m, 1), text, label, source)] += 1
    keys = {k[:3] for k in split}
    expected = {k: (split[(*k, "news")], split[(*k, "social")]) for k in keys}
    got = {(r.month, r.text, r.label): (r.news_mentions, r.social_mentions) for r in news.entity_source_split(spark, root).collect()}
    assert got == expected


def brute_social_rows(root):
    import datetime as dt

    import pandas as pd

    for r in pd.read_parquet(f"{root}/submissions.parquet").itertuples():
        if r.title is None or pd.isna(r.created_utc) or pd.isna(r.num_comments) or r.num_comments <= 10:
            continue
        if dt.datetime.fromtimestamp(int(r.created_utc), dt.UTC).year == 2016:
            yield r


def test_lead_lag_and_forecast_on_known_series(spark):
    # Mentions made up for the test: one entity's social mentions follow the news by two days, one has a single source.
    import datetime as dt

    from starling.operators import trends

    day = lambda n: dt.date(2016, 1, 1) + dt.timedelta(days=n)
    rows = [(day(n), ("A", "ORG"), "news") for n in (0, 40, 40, 200)] + [(day(n + 2), ("A", "ORG"), "social") for n in (40, 200, 363)]
    rows += [(day(5), ("B", "ORG"), "news")]
    mentions = spark.createDataFrame(rows, "date date, ner struct<text: string, label: string>, source string")
    lifts = {r.lag: r.lift for r in trends.entity_lead_lag(mentions).collect()}
    assert len(lifts) == 15 and lifts[2] == 364 * 3 / (4 * 3) and lifts[-2] == 0 and lifts[1] == 0
    assert lifts[-1] == 0  # without the news of 1 January, which has no day before it in the year

    steady = [(day(n), ("S", "ORG"), "news") for n in range(0, 340, 7)] + [(day(320), ("S", "ORG"), "news")] * 8
    steady += [(day(10), ("R", "ORG"), "news")] + [(day(333), ("later", "ORG"), "news")]
    dated = spark.createDataFrame(steady, mentions.schema)
    as_of = dt.date(2016, 11, 28)
    got = {(r.text, r.week): (r.forecast, r.mentions) for r in trends.entity_forecast(dated, as_of).collect()}
    assert {t for t, _ in got} == {"S", "R"} and len(got) == 8 and got["S", as_of][1] == 1
    assert all(f >= 0 for f, _ in got.values()) and got["S", as_of][0] < 3
    unchanged = trends.entity_forecast(dated.where(F.col("date") < as_of), as_of).collect()
    assert {(r.text, r.week): r.forecast for r in unchanged} == {k: f for k, (f, _) in got.items()}


def test_news_pickup_equals_comparing_all_titles(spark, odd):
    import datetime as dt

    import pandas as pd

    words = lambda title: frozenset(w.lower() for w in (brute.EDGE.sub("", t) for t in title.split()) if w)
    articles = {}
    for r in brute.read(odd, "news_articles").itertuples():
        day = brute.gregorian(*(brute.lenient_int(p) for p in (r.year, r.month, r.day)))
        if day and r.title is not None and words(r.title):
            articles.setdefault(day, set()).add((r.article_id, words(r.title)))
    first, expected = {}, {}
    for r in brute.read(odd, "submissions").sort_values("retrieved_on").itertuples():
        if r.title is not None and not pd.isna(r.created_utc) and r.created_utc > 0:
            first.setdefault(r.submission_id, (words(r.title), dt.datetime.fromtimestamp(int(r.created_utc), dt.UTC).date()))
    for submission, (own, day) in first.items():
        found = [
            (-len(own & other) / len(own | other), -after, article)
            for after in range(8)
            for article, other in articles.get(day - dt.timedelta(after), ())
            if 10 * len(own & other) >= 7 * len(own | other)
        ]
        if own and found:
            apart, after, article = min(found)
            expected[submission] = (article, -apart, -after)
    got = {r.submission_id: (r.article_id, r.similarity, r.days_after) for r in news.news_pickup(spark, odd).collect()}
    assert got == expected
