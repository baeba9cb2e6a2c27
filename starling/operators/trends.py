"""Entity trend reports over the news star.

All of them start from :func:`entity_counts`, which joins each fact row to its date and
entity dimensions and counts mentions and distinct titles per (period, cleaned text,
label). Distinct raw entities that clean to the same text share a group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.star import NewsStar

ENTITY_KEY = ("text", "label")


def _period(date: Column, grain: str) -> Column:
    if grain == "day":
        return date
    if grain in ("week", "month", "quarter", "year"):
        return F.date_trunc(grain, date).cast("date")
    raise ValueError(f"unknown grain: {grain}")


def star_mentions(star: NewsStar) -> DataFrame:
    """Fact rows joined to their date and cleaned entity: (title_id, date, text, label).

    Both dimensions are bounded by distinct dates and entities, not by mentions, so
    adaptive execution broadcasts them when they are small and sort-merges otherwise.
    """
    dates = star.dim_date.select(F.col("id").alias("date_id"), "date")
    ners = star.dim_ner.select(F.col("id").alias("ner_id"), "text", "label")
    return star.fact_news.join(dates, "date_id", "inner").join(ners, "ner_id", "inner").select(
        "title_id", "date", "text", "label"
    )


def entity_counts(star: NewsStar, grain: str = "day", period_name: str = "period") -> DataFrame:
    """Mentions and distinct titles per (period, text, label).

    ``mentions`` counts fact rows, ``titles`` distinct title ids. A hot entity is
    handled by partial aggregation: the distinct count first aggregates by (group,
    title_id), which spreads the group over partitions.
    """
    m = star_mentions(star).withColumn(period_name, _period(F.col("date"), grain))
    return m.groupBy(period_name, *ENTITY_KEY).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("title_id").alias("titles"),
    )


def rank_within(df: DataFrame, partition: str, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``partition`` value in ``order``, ranked 1..k.

    A row-number filter lets Spark insert a per-partition group limit before the
    shuffle, so each partition sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(partition).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= F.lit(k)).withColumn(
        rank_name, F.col(rank_name).cast("int")
    )


def top_entities(counts: DataFrame, k: int = 10, period: str = "period") -> DataFrame:
    """The ``k`` most mentioned entities per period; ties break on text, then label."""
    ranked = rank_within(
        counts, period, k, [F.col("mentions").desc(), F.col("text").asc(), F.col("label").asc()]
    )
    return ranked.select(period, "rank", "text", "label", "mentions")


def monthly_top_entities(star: NewsStar, k: int = 10) -> DataFrame:
    """Ranked top ``k`` entities of each month: (month, rank, text, label, mentions, titles)."""
    counts = entity_counts(star, "month", "month")
    ranked = rank_within(
        counts, "month", k, [F.col("mentions").desc(), F.col("text").asc(), F.col("label").asc()]
    )
    return ranked.select("month", "rank", "text", "label", "mentions", "titles")


def entity_trend(counts: DataFrame) -> DataFrame:
    """Daily change in mentions from the previous calendar day; a missing day counts as 0.

    The window holds one entity's days, so its size is bounded by the calendar.
    """
    w = Window.partitionBy(*ENTITY_KEY).orderBy("period")
    prev_period = F.lag("period").over(w)
    prev_mentions = F.lag("mentions").over(w)
    previous = F.when(prev_period == F.date_sub(F.col("period"), 1), prev_mentions).otherwise(F.lit(0)).cast("bigint")
    return counts.select("text", "label", "period", "mentions", previous.alias("previous")).withColumn(
        "change", (F.col("mentions") - F.col("previous")).cast("bigint")
    )


def entity_first_seen(counts: DataFrame) -> DataFrame:
    """First and last day of mention, active days and total mentions per entity."""
    return counts.groupBy(*ENTITY_KEY).agg(
        F.min("period").alias("first_date"),
        F.max("period").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("mentions").cast("bigint").alias("mentions"),
    )


def entity_label_share(star: NewsStar) -> DataFrame:
    """Each month's mentions split by entity label, with the label's share of the month."""
    m = star_mentions(star).withColumn("month", _period(F.col("date"), "month"))
    by_label = m.groupBy("month", "label").agg(F.count(F.lit(1)).alias("mentions"))
    total = F.sum("mentions").over(Window.partitionBy("month"))
    return by_label.withColumn("share", F.col("mentions") / total)


def entity_cooccurrence(star: NewsStar) -> DataFrame:
    """Titles per pair of entities mentioned in the same title on the same day.

    A unit is a distinct (title_id, date_id); its entity set is bounded by the length of
    one title, so the pairs of one unit are too. The pair (a, b) is ordered by text, then
    label; repeated mentions in a unit count once.
    """
    ners = star.dim_ner.select(F.col("id").alias("ner_id"), F.struct("text", "label").alias("e"))
    units = (
        star.fact_news.select("title_id", "date_id", "ner_id")
        .join(ners, "ner_id", "inner")
        .groupBy("title_id", "date_id")
        .agg(F.array_sort(F.collect_set("e")).alias("es"))
        .where(F.size("es") >= 2)
    )
    n = F.size("es")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.sequence(i + 1, n),
                lambda j: F.struct(F.element_at("es", i).alias("a"), F.element_at("es", j).alias("b")),
            ),
        )
    )
    exploded = units.select(F.explode(pairs).alias("p"))
    return exploded.groupBy(
        F.col("p.a.text").alias("text_a"),
        F.col("p.a.label").alias("label_a"),
        F.col("p.b.text").alias("text_b"),
        F.col("p.b.label").alias("label_b"),
    ).agg(F.count(F.lit(1)).alias("titles"))


def subreddit_entity_counts(tagged_social: DataFrame) -> DataFrame:
    """Mentions and distinct submissions per (subreddit, text, label) from tagged social rows with ``ner``."""
    return tagged_social.groupBy("subreddit", F.col("ner.text").alias("text"), F.col("ner.label").alias("label")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("submission_id").alias("submissions"),
    )


def approx_distinct_entities(star: NewsStar, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct (text, label) entities per day (HyperLogLog++, relative error ``rsd``)."""
    m = star_mentions(star)
    return m.groupBy(F.col("date").alias("period")).agg(
        F.approx_count_distinct(F.struct("text", "label"), rsd).alias("entities")
    )


def approx_top_entities(star: NewsStar, k: int = 10) -> DataFrame:
    """Top ``k`` entities per month with mention estimates.

    Counts are aggregated per (month, entity) across all partitions (partial aggregation
    before the shuffle), so no task holds a whole month; the per-month top ``k`` is then
    taken with a group limit, so each partition forwards at most ``k`` rows per month.
    The estimates are exact counts, which meets any error bound.
    """
    counts = entity_counts(star, "month", "month")
    ranked = rank_within(counts, "month", k, [F.col("mentions").desc(), F.col("text").asc(), F.col("label").asc()])
    return ranked.select("month", "text", "label", F.col("mentions").alias("mentions_est"))


def publication_entity_counts(tagged_news: DataFrame) -> DataFrame:
    """Mentions and distinct articles per (publication, month, text, label) from tagged news rows with ``ner``.

    ``text`` is the dictionary text as matched; a null publication is its own group.
    """
    return tagged_news.groupBy(
        "publication",
        _period(F.col("date"), "month").alias("month"),
        F.col("ner.text").alias("text"),
        F.col("ner.label").alias("label"),
    ).agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("article_id").alias("articles"))


def entity_source_split(tagged: DataFrame) -> DataFrame:
    """Mentions per (month, text, label) from each source, from tagged rows with ``source``, ``date`` and ``ner``.

    Both sources' mentions are counted in one aggregation, so the split needs no join.
    """
    is_news = F.col("source") == F.lit("news")
    return tagged.groupBy(
        _period(F.col("date"), "month").alias("month"), F.col("ner.text").alias("text"), F.col("ner.label").alias("label")
    ).agg(
        F.count_if(is_news).alias("news_mentions"),
        F.count_if(~is_news).alias("social_mentions"),
    )


def entity_lead_lag(mentions: DataFrame, year: int = 2016, most: int = 7) -> DataFrame:
    """How much more social mentions follow an entity's news mentions after each lag of days than chance would have it.

    ``mentions`` has date, ner and source ('news' or 'social'). For each lag the days counted are those of ``year`` whose
    lagged day lies in it too. Counts of both sources meet on shifted days, so days without mentions cost nothing. Returns
    (text, label, lag, lift) for entities that both sources mention; the lift is null where a source has no mention left.
    """
    entity = [F.col("ner.text").alias("text"), F.col("ner.label").alias("label")]
    count = lambda source: F.count_if(F.col("source") == source).alias(source)
    daily = mentions.where(F.year("date") == year).groupBy(*entity, "date").agg(count("news"), count("social"))
    both = daily.groupBy(*ENTITY_KEY).agg(F.sum("news").alias("n"), F.sum("social").alias("s")).where("n > 0 and s > 0")
    lagged = daily.join(both.select(*ENTITY_KEY), list(ENTITY_KEY), "left_semi")
    lagged = lagged.select("*", F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("lag"))
    # A news day stands for itself, a social day for the day that lies the lag before it.
    inside = lambda column, day: F.when(F.year(day) == year, F.col(column)).otherwise(0).alias(column)
    before, after = F.date_add("date", F.negative("lag")), F.date_add("date", F.col("lag"))
    news = lagged.select(*ENTITY_KEY, "lag", F.col("date").alias("day"), inside("news", after), F.lit(0).alias("social"))
    social = lagged.select(*ENTITY_KEY, "lag", before.alias("day"), F.lit(0).alias("news"), inside("social", before))
    met = news.unionByName(social).groupBy(*ENTITY_KEY, "lag", "day").agg(F.sum("news").alias("n"), F.sum("social").alias("s"))
    sums = met.groupBy(*ENTITY_KEY, "lag").agg(F.sum(F.col("n") * F.col("s")).alias("together"), F.sum("n").alias("n"), F.sum("s").alias("s"))
    days = F.date_diff(F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(1), F.lit(1))) - F.abs("lag")
    lift = F.when(F.col("n") * F.col("s") > 0, days * F.col("together") / (F.col("n") * F.col("s")))
    return sums.select(*ENTITY_KEY, "lag", lift.alias("lift"))


def entity_forecast(mentions: DataFrame, as_of: dt.date, weeks: int = 4) -> DataFrame:
    """Forecast each entity's weekly mentions for the ``weeks`` weeks from ``as_of``, next to what came: (text, label, week, forecast, mentions).

    ``mentions`` has date and ner. The forecast lies between an entity's mean of the last weeks and its mean of all weeks.
    How far is learned from the past: it is what would have forecast the last ``weeks`` weeks best, by least squares over
    all entities. Mentions from ``as_of`` on change no forecast.
    """
    entity = [F.col("ner.text").alias("text"), F.col("ner.label").alias("label")]
    day, span = F.lit(as_of), 7 * weeks
    daily = mentions.where("date is not null").groupBy(*entity, "date").agg(F.count("*").alias("mentions"))
    past = daily.where(F.col("date") < day).withColumn("age", F.date_diff(day, "date"))
    within = lambda first, last: F.sum(F.when(F.col("age").between(first, last), F.col("mentions")).otherwise(0))
    known = past.groupBy(*ENTITY_KEY).agg(within(1, span).alias("last"), within(span + 1, 2 * span).alias("before"), F.sum("mentions").alias("total"))
    all_weeks = past.agg(F.max("age")).first()[0] or 0
    length = max(1.0, all_weeks / 7)
    earlier = max(1.0, length - weeks)

    usual = (F.col("total") - F.col("last")) / earlier
    change = F.col("before") / weeks - usual
    fit = known.agg(F.sum((F.col("last") - weeks * usual) * change).alias("xy"), F.sum(weeks * change * change).alias("xx")).first()
    recent = min(1.0, max(0.0, fit.xy / fit.xx)) if fit.xx else 0.0
    forecast = recent * F.col("last") / weeks + (1 - recent) * F.col("total") / length
    coming = F.explode(F.array(*[F.date_add(day, 7 * n) for n in range(weeks)])).alias("week")
    forecasts = known.select(*ENTITY_KEY, forecast.alias("forecast"), coming)
    week = F.date_add(day, (F.floor(F.date_diff("date", day) / 7) * 7).cast("int"))
    actual = daily.where(F.col("date") >= day).groupBy(*ENTITY_KEY, week.alias("week")).agg(F.sum("mentions").alias("mentions"))
    joined = forecasts.join(actual, [*ENTITY_KEY, "week"], "left")
    return joined.select(*ENTITY_KEY, "week", "forecast", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"))
