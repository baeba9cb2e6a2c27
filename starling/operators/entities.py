"""Named-entity tagging of titles and the entity-mention fact.

:func:`tag_entities_dictionary` matches title tokens against an entity dictionary (text, label) and adds an
``entities ARRAY<STRUCT<text, label>>`` column listing the matches in text order with repeats kept. Tokens come from
splitting on white space runs and stripping ``, . ; : ! ? " ( )`` and backticks from their ends; a span of
consecutive tokens joined by single spaces matches a dictionary text exactly. The leftmost match wins, then the
longest, and matching continues after it. A text listed with several labels takes the smallest label.

A dictionary of at most ``LOOKUP_MAX_BYTES`` goes to every task as one value, in which each token of a title finds
the entries that start with it, so titles are neither exploded nor shuffled.

For a larger dictionary the tagger explodes each title into its token spans (up to the longest
dictionary entry) and joins them to the dictionary by equality. A dictionary with at
most ``BROADCAST_MAX_BYTES`` distinct texts (checked by counting) is broadcast, so the
span rows never shuffle; a larger one is joined by shuffle. Only the span hits are then
grouped per title to choose the leftmost-longest, non-overlapping matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions import date_from_parts, title_tokens, trim_spaces

# Entity labels left out of the mention fact: dates, times and quantities rather than names.
EXCLUDED_LABELS = ("DATE", "TIME", "PERCENT", "MONEY", "QUANTITY", "ORDINAL", "CARDINAL")

# Largest dictionary, in bytes, that is broadcast to every task for span matching.
BROADCAST_MAX_BYTES = 64 << 20
ENTRY_OVERHEAD = 64
# Largest dictionary, in bytes, that each title looks its tokens up in. Every task holds a copy of its own.
LOOKUP_MAX_BYTES = 4 << 20

ENTITY_TYPE = T.StructType([T.StructField("text", T.StringType()), T.StructField("label", T.StringType())])
ENTITIES_TYPE = T.ArrayType(ENTITY_TYPE)

MENTION_COLUMNS = ("title", "date", "ner", "year", "month", "day")

TOKENS = "__tokens"


def resolve_dictionary(dictionary: DataFrame) -> DataFrame:
    """One row per dictionary text, with the smallest of its labels (code point order)."""
    return (
        dictionary.where(F.col("text").isNotNull() & F.col("label").isNotNull())
        .groupBy("text")
        .agg(F.min("label").alias("label"))
    )


def _span_text(tokens: Column, start: Column, n: Column) -> Column:
    return F.array_join(F.slice(tokens, start + 1, n), " ")


def _greedy(candidates: Column) -> Column:
    """Leftmost-longest, non-overlapping choice from start-ordered (start, n, text, label) candidates.

    Candidates must be sorted by start ascending, then length descending; the first
    candidate at or after the end of the last choice is taken.
    """
    zero = F.struct(
        F.lit(0).alias("next"),
        F.array().cast(ENTITIES_TYPE).alias("out"),
    )

    def step(acc: Column, c: Column) -> Column:
        take = c.isNotNull() & (c["start"] >= acc["next"])
        return F.when(
            take,
            F.struct(
                (c["start"] + c["n"]).alias("next"),
                F.concat(acc["out"], F.array(F.struct(c["text"].alias("text"), c["label"].alias("label")))).alias("out"),
            ),
        ).otherwise(acc)

    return F.aggregate(candidates, zero, step, lambda acc: acc["out"])


def _lookup_table(resolved: DataFrame, broadcast_limit: int | None) -> tuple[DataFrame, int] | None:
    """A small dictionary as one row, and its number of places; None for a larger one.

    The row holds an array with, at the place of a token's hash, the entries whose first token has it, longest first.
    """
    limit = LOOKUP_MAX_BYTES if broadcast_limit is None else min(LOOKUP_MAX_BYTES, broadcast_limit)
    size = F.sum(F.octet_length("text") + F.octet_length("label") + ENTRY_OVERHEAD)
    stats = resolved.agg(size.alias("bytes"), F.count("*").alias("entries")).first()
    if (stats["bytes"] or 0) > limit or limit <= 0:
        return None
    places, words = max(1, stats["entries"]), F.split("text", " ")
    entry = F.struct(F.negative(F.size(words)).alias("neg_n"), F.get(words, 0).alias("first"), F.size(words).alias("n"), "text", "label")
    by_place = resolved.select(_place(F.get(words, 0), places).alias("place"), entry.alias("entry"))
    by_place = by_place.groupBy("place").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    filled = resolved.sparkSession.range(places).select(F.col("id").alias("place")).join(F.broadcast(by_place), "place", "left")
    rows = F.array_sort(F.collect_list(F.struct("place", "entries")))
    return filled.agg(F.transform(rows, lambda r: r["entries"]).alias("table")), places


def _place(token: Column, places: int) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(places))


def _looked_up(df: DataFrame, text_col: str, out_col: str, table: DataFrame, places: int) -> DataFrame:
    """Add ``out_col``: the entities named in ``text_col``, found in a table of :func:`_lookup_table`."""

    def found(row: Column) -> Column:
        def starting(token: Column, start: Column) -> Column:
            span = lambda e: F.array_join(F.slice(row["tokens"], start + 1, e["n"]), " ")
            named = F.filter(F.get(row["table"], _place(token, places).cast("int")), lambda e: (e["first"] == token) & (span(e) == e["text"]))
            return F.transform(named, lambda e: F.struct(start.alias("start"), e["n"].alias("n"), e["text"].alias("text"), e["label"].alias("label")))

        hits = F.filter(F.transform(row["tokens"], starting), lambda entries: F.size(entries) > 0)
        return _greedy(F.flatten(hits))

    # Bound in a lambda, tokens and table are made once for a title and not for each token. The column is used
    # only once, so Spark joins both selects and never stores the table in a row.
    bound = F.array(F.struct(title_tokens(text_col).alias("tokens"), table.scalar().alias("table")))
    return df.select("*", bound.alias(TOKENS)).select(*df.columns, F.get(F.transform(TOKENS, found), 0).alias(out_col))


def _dictionary_side(resolved: DataFrame, broadcast_limit: int | None) -> tuple[DataFrame, int]:
    """The dictionary for the span join, broadcast only when its size is checked to be small."""
    stats = resolved.agg(F.sum(F.octet_length("text") + F.octet_length("label") + ENTRY_OVERHEAD).alias("bytes"), F.max(F.size(F.split("text", " "))).alias("longest")).first()
    size, longest = int(stats["bytes"] or 0), int(stats["longest"] or 1)
    if broadcast_limit is not None and size <= broadcast_limit:
        return F.broadcast(resolved), longest
    return resolved, longest


def _chosen_entities(hits: DataFrame, keys: list[str], out_col: str) -> DataFrame:
    """Group span hits by ``keys`` and keep the leftmost-longest non-overlapping matches, in order."""
    spans = F.array_sort(F.collect_list(F.struct("start", F.negative("n").alias("neg_n"), "n", "text", "label")))
    return hits.groupBy(*keys).agg(_greedy(spans).alias(out_col))


def _span_hits(rows: DataFrame, carry: list[str], dictionary: DataFrame, longest: int) -> DataFrame:
    """Join every span of 1..``longest`` consecutive tokens to the dictionary: carry + (start, n, text, label).

    Spans come from one row per token position and a fixed list of slice lengths, so
    they are built by plain (code-generated) expressions, not nested lambdas.
    """
    at = rows.select(*carry, TOKENS, F.posexplode(TOKENS).alias("start", "__token"))
    lengths = F.array(
        *[
            F.struct(F.lit(n).alias("n"), F.array_join(F.slice(F.col(TOKENS), F.col("start") + 1, F.lit(n)), " ").alias("text"))
            for n in range(1, longest + 1)
        ]
    )
    spans = at.select(*carry, "start", F.size(TOKENS).alias("__size"), F.explode(lengths).alias("g"))
    grams = spans.where(F.col("start") + F.col("g.n") <= F.col("__size")).select(*carry, "start", "g.n", "g.text")
    return grams.join(dictionary, "text", "inner")


def _tag_with_join(
    df: DataFrame, text_col: str, out_col: str, resolved: DataFrame, broadcast_limit: int | None
) -> DataFrame:
    """Tag by one join: each row gives its spans and one marker that carries the row itself.

    Rows are numbered once and never joined back by that number, so it does not matter that another
    evaluation of ``df`` could number them differently.
    """
    dictionary, longest = _dictionary_side(resolved, broadcast_limit)
    tokens = df.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row"), title_tokens(text_col).alias("tokens"))
    places = F.posexplode(F.concat(F.array(F.lit("")), F.coalesce("tokens", F.array().cast("array<string>"))))
    at = tokens.select("id", "row", "tokens", places.alias("place", "token"))
    slices = [
        F.struct(F.lit(n).alias("n"), F.array_join(F.slice("tokens", F.greatest("place", F.lit(1)), F.lit(n)), " ").alias("text"))
        for n in range(1, longest + 1)
    ]
    marker = F.array(F.struct(F.lit(0).alias("n"), F.lit(None).cast("string").alias("text")))
    spans = at.select(
        "id",
        F.when(F.col("place") == 0, F.col("row")).alias("row"),
        (F.col("place") - 1).alias("start"),
        F.size("tokens").alias("size"),
        F.explode(F.when(F.col("place") == 0, marker).otherwise(F.array(*slices))).alias("g"),
    )
    inside = (F.col("g.n") == 0) | (F.col("start") + F.col("g.n") <= F.col("size"))
    hits = spans.where(inside).select("id", "row", "start", "g.n", "g.text").join(dictionary, "text", "left")
    hits = hits.where((F.col("n") == 0) | F.col("label").isNotNull())
    hit = F.when(F.col("n") > 0, F.struct("start", F.negative("n").alias("neg_n"), "n", "text", "label"))
    chosen = hits.groupBy("id").agg(
        F.first("row", ignorenulls=True).alias("row"), _greedy(F.array_sort(F.collect_list(hit))).alias("found")
    )
    return chosen.select("row.*", F.col("found").alias(out_col))


def tag_entities_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    text_col: str = "title",
    out_col: str = "entities",
    broadcast_limit: int | None = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Add ``out_col``: the dictionary entities named in ``text_col``, in text order.

    ``dictionary`` has columns ``text`` and ``label``. A small one is looked up within each row. Otherwise every span of
    up to the longest dictionary entry is joined to it by equality; the dictionary is broadcast when it has at most
    ``broadcast_limit`` bytes, and shuffled otherwise.
    Null or empty text gets an empty list, and every input row, repeats included, stays.
    """
    resolved = resolve_dictionary(dictionary)
    if small := _lookup_table(resolved, broadcast_limit):
        return _looked_up(df, text_col, out_col, *small)
    return _tag_with_join(df, text_col, out_col, resolved, broadcast_limit)


def tag_mentions_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    text_col: str = "title",
    exclude: Sequence[str] = EXCLUDED_LABELS,
    broadcast_limit: int | None = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """One row per kept dictionary mention: the columns of ``df`` plus ``ner``.

    Equivalent to tagging and exploding, but rows without any span hit never leave
    their partition: with a dictionary too large to look up, only the hits (with the row's
    columns) are shuffled to choose the non-overlapping matches of each row.
    """
    resolved = resolve_dictionary(dictionary)
    if small := _lookup_table(resolved, broadcast_limit):
        # The outer form, because Spark would tag each title a second time to drop empty lists before exploding.
        tagged = _looked_up(df, text_col, "__entities", *small)
        mentions = tagged.select(*df.columns, F.explode_outer("__entities").alias("ner")).where(F.col("ner").isNotNull())
        return mentions.where(~F.col("ner.label").isin(list(exclude))) if exclude else mentions
    resolved, longest = _dictionary_side(resolved, broadcast_limit)
    rid = "__row_id"
    carry = [rid, *df.columns]
    rows = df.withColumn(rid, F.monotonically_increasing_id()).withColumn(TOKENS, title_tokens(text_col))
    chosen = _chosen_entities(_span_hits(rows, carry, resolved, longest), carry, "entities")
    return explode_mentions(chosen.drop(rid), "entities", exclude)


# ---------------------------------------------------------------------------------------
# The mention fact


def prepare_titles(titles: DataFrame) -> DataFrame:
    """Titles trimmed of U+0020 spaces at both ends, with the Gregorian ``date`` (null if impossible)."""
    return titles.withColumn("title", trim_spaces("title")).withColumn(
        "date", date_from_parts("year", "month", "day")
    )


def explode_mentions(tagged: DataFrame, entities_col: str = "entities", exclude: Sequence[str] = EXCLUDED_LABELS) -> DataFrame:
    """One row per tagged entity, ``ner`` struct, minus the excluded labels; titles without one vanish."""
    cols = [c for c in tagged.columns if c != entities_col]
    exploded = tagged.select(*cols, F.explode(entities_col).alias("ner"))
    if exclude:
        exploded = exploded.where(~F.col("ner.label").isin(list(exclude)))
    return exploded


def entity_mentions(
    titles: DataFrame,
    dictionary: DataFrame | None = None,
    exclude: Sequence[str] = EXCLUDED_LABELS,
    tagger: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The mention fact: (title, date, ner, year, month, day), one row per kept mention per title row.

    ``tagger`` maps a DataFrame with a ``title`` column to one with an ``entities``
    column; by default the dictionary tagger over ``dictionary``.
    """
    prepared = prepare_titles(titles)
    if tagger is None:
        return tag_mentions_dictionary(prepared, dictionary, "title", exclude).select(*MENTION_COLUMNS)
    return explode_mentions(tagger(prepared), "entities", exclude).select(*MENTION_COLUMNS)
