"""URL filter: judge URLs by host and path rules and by a list of unwanted URLs.

Rules and listed URLs are both looked up by key: a host with a path. Most look-ups find
nothing, so a blocked Bloom filter goes to every task first. It has one row of 256 bits for
each block and a fixed number of blocks. Only possible hits reach the exact hash join with
the list, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylanes.llm.tables import stored

BLOCKS = 1 << 16  # at most 3 MB go to each executor, however long the list
EXACT = "="  # marks keys of listed URLs, which fit one URL only


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """A listed URL's form: host and path without trailing slashes; scheme, query and fragment don't count."""
    return F.concat(host, F.regexp_replace(path, "/+$", ""))


def _block_and_bits(key: Column) -> list[Column]:
    """A key's block, and its bit in each of the block's four words."""
    bits = [F.pmod(F.shiftrightunsigned(F.xxhash64(key, F.lit(1)), 6 * i), F.lit(64)).cast("int") for i in range(4)]
    return [F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int").alias("block"),
            *[F.call_function("shiftleft", F.lit(1).cast("long"), b).alias(f"bit{i}") for i, b in enumerate(bits)]]


def bloom_filter(keys: DataFrame) -> DataFrame:
    """The filter of all values of ``key``: (block, word0 to word3), ``BLOCKS`` rows at most."""
    return keys.select(*_block_and_bits(F.col("key"))).groupBy("block") \
        .agg(*[F.bit_or(f"bit{i}").alias(f"word{i}") for i in range(4)])


def possible_hits(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """The rows whose ``key`` may be in the list that ``blocks`` was made of."""
    columns = rows.columns
    fits = F.lit(True)
    for i in range(4):
        fits = fits & (F.col(f"word{i}").bitwiseAND(F.col(f"bit{i}")) != 0)
    return rows.select("*", *_block_and_bits(F.col("key"))).join(F.broadcast(blocks), "block").filter(fits).select(columns)


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Judge every row of ``pages``: (id_col, host, path, rule, verdict).

    ``rules`` has (host, path, verdict). A rule fits its host and all subdomains if the URL's path
    starts with the rule's; the longest wins, given as host and path in ``rule``. Where none fits,
    ``rule`` is null and the verdict is block for the URLs of ``listed`` (column url) and allow for
    all others. Null URLs and those without ``://`` have an empty host and path and are allowed.
    Rules with a null part and null listed URLs are ignored.
    """
    url = F.col(f"`{url_col}`").cast("string")
    pages = pages.select(F.col(f"`{id_col}`").alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    rules = rules.select("host", "path", "verdict").dropna()
    entries = rules.select(F.concat("host", "path").alias("key"), F.concat("host", "path").alias("rule"), "verdict")
    urls = listed.select(canonical(url_host(F.col("url")), url_path(F.col("url"))).alias("key")).filter("key <> ''").distinct()
    entries = stored(entries.union(urls.select(F.concat(F.lit(EXACT), "key"), F.lit(None).cast("string"), F.lit("block"))), "rules")

    # a rule fits by the last labels of the host and the first characters of the path
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    labels, lengths = shape[0] or 0, sorted(shape[1])
    parts = F.slice(F.reverse(F.split("host", r"\.")), 1, labels) if labels else F.array().cast("array<string>")
    hosts = F.transform(parts, lambda _, i: F.array_join(F.reverse(F.slice(parts, 1, i + 1)), "."))
    starts = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]).cast("array<string>")
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(F.array_compact(starts), lambda p: F.concat(h, p))))
    places = pages.select("host", "path").filter("host <> ''").distinct()
    looked_up = places.select("host", "path", F.explode(
        F.array_append(keys, F.concat(F.lit(EXACT), canonical(F.col("host"), F.col("path"))))).alias("key"))
    best = F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")
    judged = possible_hits(looked_up, bloom_filter(entries)).join(entries, "key") \
        .groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")
    return pages.join(judged, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
