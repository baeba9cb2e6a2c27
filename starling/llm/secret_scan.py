"""Find credentials in texts and tell copied examples from ones that belong to somebody.

Every candidate value is counted across the whole corpus by the distinct owners and repositories that
hold it. A sample key from a manual turns up under many owners; a real credential under one or two.
Named credential forms are always reported. Opaque strings, which alone prove nothing, are reported only
while their value is specific to an owner. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.tables import kept, read

# Kind, pattern, the group that holds the value, and the value's least length. Order decides ties of position.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMS = (
    ("assign", ASSIGNED, 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Base64 values after the name of a key. Plain words, paths and file names are no credentials: a value needs lower case,
# must not consist of words alone, and no file ending may follow it.
KEY_NAME = r"""(?i:(?:(?:aws|secret|access|private|account|storage|shared|encryption|signing|auth|master|subscription)[_.-]?|api-){1,8}+key)"""
WORDS = r"[/_-]*+(?:[A-Z]?[a-z0-9]{2,}+[/_-]*+)++(?![A-Za-z0-9+/_=-])"
KEYED = (("keyed", KEY_NAME + r"""["']?\x20*[:=>]{1,2}\x20*["']?((?=[A-Z0-9+/_-]*[a-z])(?!""" + WORDS + r""")[A-Za-z0-9+/_-]{20,}+={0,2}+)(?!\.\w)""", 1, 20),)
# Strings without a name of their own. Each run is matched once and counts if it mixes lower case, capitals and digits.
OPAQUE = (("opaque", r"\b[A-Za-z0-9_-]{24,}+", 0, 24),)
MIXED = ("[a-z]", "[A-Z]", "[0-9]")
NAMED = (*FORMS, *KEYED)
KINDS = (*NAMED, *OPAQUE)
HIDDEN = "[secret]"


def _matches(text: Column, kind: int) -> Column:
    """(before, size, value) of each match of a form, in order: characters since the last match, its own, and its value."""
    _, pattern, group, _ = KINDS[kind]
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def lean(m: Column) -> Column:
        value = m["value"] if kind < len(NAMED) else F.when(reduce(Column.__and__, (m["value"].rlike(c) for c in MIXED)), m["value"])
        return F.struct(F.length(m["gap"]).alias("before"), F.length(m["match"]).alias("size"), value.alias("value"))

    return F.transform(F.filter(found, lambda m: m["match"].isNotNull()), lean)


def _occurrences(scanned: DataFrame) -> DataFrame:
    """One row per candidate: (id, owner, repository, kind, first, last, value), positions in code points."""
    each = scanned.select("id", "owner", "repository", F.posexplode("found").alias("kind", "matches"))
    each = each.select("id", "owner", "repository", "kind", F.posexplode("matches").alias("place", "m"))
    before = Window.partitionBy("id", "kind").orderBy("place")
    last = F.sum(F.col("m.before") + F.col("m.size")).over(before)
    placed = each.withColumn("last", last).withColumn("first", F.col("last") - F.col("m.size"))
    least = F.element_at(F.array(*(F.lit(k[3]) for k in KINDS)), F.col("kind") + 1)
    return placed.where(F.length("m.value") >= least).select("id", "owner", "repository", "kind", "first", "last", F.sha2("m.value", 256).alias("value"))


def ownership(occurrences: DataFrame) -> DataFrame:
    """For each value, how many distinct owners and (owner, repository) pairs hold it."""
    places = occurrences.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = places.groupBy("value", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))


def find_secrets(docs: DataFrame, owner: str, repository: str, keep: list[str] | None = None, most_owners: int = 2) -> DataFrame:
    """Return (row, secrets) for each row of ``docs``; ``row`` holds the columns ``keep``, or all.

    ``secrets`` is an array of (first, kind, last, owners, repositories, live), ordered by position:
    ``kind`` indexes ``KINDS``, ``last`` is exclusive, and ``live`` marks values that at most
    ``most_owners`` owners hold. A null text has none. Null owners and repositories count as one of
    their own. Repeated rows are reported row by row. Every pattern reads a text once from front to back, so
    long and repetitive texts take time in proportion to their length.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hit = F.col("text").rlike("|".join(f"(?:{k[1]})" for k in KINDS))
    found = F.array(*(_matches(text, kind) for kind in range(len(KINDS))))
    scanned = docs.select(
        F.struct(*(keep or ["*"])).alias("row"),
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        F.when(hit, found).alias("found"),
    )
    # Written once, so that the row ids made next stay the same for every reader.
    scanned = kept(scanned, "secret-candidates").withColumn("id", F.monotonically_increasing_id())
    spans = _occurrences(scanned.where(F.col("found").isNotNull()))
    owned = spans.join(ownership(spans), "value").withColumn("live", F.col("owners") <= most_owners)
    owned = owned.where((F.col("kind") < len(NAMED)) | F.col("live"))
    secret = F.struct("first", "kind", "last", "owners", "repositories", "live")
    by_row = owned.groupBy("id").agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    nothing = F.array().cast(by_row.schema["secrets"].dataType)
    clean = scanned.where(F.col("found").isNull()).select("row", nothing.alias("secrets"))
    held = scanned.where(F.col("found").isNotNull()).join(by_row, "id", "left")
    return clean.union(held.select("row", F.coalesce("secrets", nothing)))


def hide_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with every reported secret in ``text`` replaced by ``HIDDEN``; all else is unchanged."""
    found = find_secrets(docs, owner, repository)
    text = F.col("row.text")

    def hide(done: Column, s: Column) -> Column:
        start, end = F.greatest(s["first"], done["at"]), F.greatest(s["last"], done["at"])
        between = F.substring(text, done["at"].cast("int") + 1, (start - done["at"]).cast("int"))
        mark = F.when(end > start, F.lit(HIDDEN)).otherwise(F.lit(""))
        return F.struct(F.concat(done["text"], between, mark).alias("text"), end.alias("at"))

    begin = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"].cast("int") + 1, F.length(text)))
    clean = F.when(F.size("secrets") == 0, text).otherwise(F.aggregate("secrets", begin, hide, rest))
    return found.select(*(clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the spans of ``FORMS``, and all spans.

    A document's source is its owner; each document counts as a repository.
    """
    found = find_secrets(read(spark, root, "documents"), "source", "doc_id", keep=["doc_id"])
    names = F.array(*(F.lit(k[0]) for k in KINDS))
    base = F.filter("secrets", lambda s: s["kind"] < len(FORMS))

    def listed(spans: Column) -> Column:
        each = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["first"].cast("string"), s["last"].cast("string"))
        return F.array_join(F.transform(spans, each), ",")

    def of_kind(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    counts = [of_kind(k).alias(f"n_{form[0]}") for k, form in enumerate(FORMS)]
    live = F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live")
    return found.select("row.doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), live)
