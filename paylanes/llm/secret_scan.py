"""Secret scan: find credentials, and weak candidates that only their neighbourhood gives away.

Three kinds of secret are told by their form alone: assignments to a password-like name,
cloud access identifiers and long hexadecimal runs. Others are too common to report by
themselves: bare identifiers, bare keys and endpoints. These are linked by an interval join:
an identifier and a key within ``SCOPE`` characters of each other form a credential, and an
endpoint near such a pair belongs to it. A weak part without its counterpart isn't reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylanes.llm.tables import stored

SCOPE = 200

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
IDENTIFIER = r"(?<![A-Za-z0-9])(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{16,32}(?![A-Za-z0-9])"
KEY = (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])"
       r"[A-Za-z0-9+/]{40,}+={0,2}(?![A-Za-z0-9+/=])")
ENDPOINT = r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?"

KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")
SPAN = "array<struct<start:int,kind:int,stop:int>>"


def _spans(text: Column, kind: str, pattern: str, value_group: int = 0, least: int = 0) -> Column:
    """Places of the matches of ``pattern``: what lies between them gives their offsets."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"), values.alias("value"))
    number = KINDS.index(kind)

    def add(seen: Column, part: Column) -> Column:
        start = seen.at + F.length(part.gap)
        stop = start + F.coalesce(F.length(part.hit), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("kind"), stop.alias("stop")))
        return F.struct(stop.alias("at"), F.when(F.length(part.value) >= least, F.concat(seen.spans, span))
                        .otherwise(seen.spans).alias("spans"))

    none = F.array().cast(SPAN)
    return F.when(text.rlike(pattern), F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add,
                                                   lambda seen: seen.spans)).otherwise(none)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every whole text of ``docs``; a null text is empty.

    Returns one row per input row: id_col and two arrays of (start, kind, stop), sorted, in
    characters with the end excluded: ``certain`` holds the kinds told by form and ``linked`` the
    weak parts that complement each other. ``kind`` is an index into ``KINDS``. Rows with the
    same text get the same result, whatever their ids.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    found = texts.select(
        "id", text.alias("text"),
        F.array_sort(F.concat(_spans(text, "assign", ASSIGN, 2, 8), _spans(text, "access", ACCESS),
                              _spans(text, "hex", HEX))).alias("certain"),
        F.concat(_spans(text, "identifier", IDENTIFIER), _spans(text, "key", KEY)).alias("weak"))
    # without a weak part, and without its text's key, a row takes no part in linking
    found = stored(found.select(
        "id", "certain", F.when(F.size("weak") > 0, F.concat("weak", _spans(F.col("text"), "endpoint", ENDPOINT)))
        .alias("weak"), F.when(F.size("weak") > 0, F.sha2("text", 256)).alias("key")), "secrets")
    alone = found.filter("key is null").select("id", "certain", F.array().cast(SPAN).alias("linked"))
    joined = found.filter("key is not null").join(_linked(found.filter("key is not null")), "key", "left") \
        .select("id", "certain", F.coalesce("linked", F.array().cast(SPAN)).alias("linked"))
    return alone.union(joined).withColumnRenamed("id", id_col)


def _linked(found: DataFrame) -> DataFrame:
    """For each text (key), its weak parts that have a counterpart within the scope."""
    once = found.dropDuplicates(["key"])
    certain = once.select("key", "certain", F.explode("certain").alias("s")).select("key", "s.*", F.lit(False).alias("weak"))
    weak = once.select("key", "certain", F.explode("weak").alias("s")).filter(
        ~F.exists("certain", lambda c: (c.start < F.col("s.stop")) & (c.stop > F.col("s.start")))) \
        .select("key", "s.*", F.lit(True).alias("weak"))
    parts = certain.union(weak).withColumn("cell", F.floor(F.col("start") / SCOPE))
    of = lambda *kinds: parts.filter(F.col("kind").isin([KINDS.index(k) for k in kinds]))
    identifiers, keys, endpoints = of("access", "identifier"), of("assign", "hex", "key"), of("endpoint")

    def near(some: DataFrame, others: DataFrame) -> DataFrame:
        around = others.select("key", "start", F.explode(F.array(*[F.col("cell") + d for d in (-1, 0, 1)])).alias("cell"))
        a, b = some.alias("a"), around.alias("b")
        return a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.cell") == F.col("b.cell"))
                      & (F.abs(F.col("a.start") - F.col("b.start")) <= SCOPE), "left_semi")

    paired = near(identifiers, keys)
    reported = paired.union(near(keys, identifiers)).union(near(endpoints, paired)).filter("weak")
    return reported.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "stop"))).alias("linked"))


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s.kind + 1), s.start.cast("string"), s.stop.cast("string"))), ",")
