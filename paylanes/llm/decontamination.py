"""Benchmark decontamination that also catches questions asked again with other values.

Numbers, units and names in texts and benchmark items are replaced by typed placeholders, a
name of several words by one. Runs of ``WINDOW`` words of these templates are hashed and
joined. Names are told by their capitals, so a second template keeps all words in lower case:
it finds items that were copied in other letters. Added or left out words move the rest of an
item, so matches at neighbouring alignments are added up. Where they cover enough of an item,
the words behind the placeholders are compared: a re-parameterised question puts the same new
value wherever the item repeats an old one, while unrelated text that only shares the template
doesn't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylanes.llm.tables import stored
from paylanes.llm.words import window_hashes, word_array, word_hashes

WINDOW = 8
SHORTEST_ITEM = 5
LEAST_LITERAL = 4
LEAST_COVERED = 0.5

UNITS = "km|m|cm|mm|kg|g|mg|lb|lbs|l|ml|h|hr|hrs|min|s|sec|hours?|minutes?|seconds?|days?|weeks?|months?|years?|" \
        "miles?|meters?|metres?|dollars?|euros?|cents?|percent|usd|eur"


def with_numbers_marked(words: Column) -> Column:
    """The text of ``words`` with placeholders for numbers and the units after them; all templates start from it.

    The groups are possessive, as a long list of numbers would otherwise overflow the matcher's stack.
    """
    text = F.regexp_replace(F.array_join(words, " "), r"[$€£]?[0-9]++(?:[.,:/][0-9]++)*+%?", "\u0001D")
    return F.regexp_replace(text, rf"(?i)(?<=\u0001D )(?:{UNITS})(?![\p{{L}}\p{{N}}])", "\u0001U")


def template(marked: Column, names: bool) -> Column:
    """Also replace capitalised words within a sentence, with ``names``, and drop letter case and punctuation.

    Keeps the number of words, so that word ``i`` of the result stands for word ``i`` of the text.
    """
    return F.split(_template_text(marked, names), " ")


def tokens(marked: Column, names: bool) -> Column:
    """The template in which a run of names is one token."""
    text = _template_text(marked, names)
    return F.split(F.regexp_replace(text, "(?<![^ ])\u0001n(?: \u0001n)++(?![^ ])", "\u0001n") if names else text, " ")


def _template_text(marked: Column, names: bool) -> Column:
    if names:
        marked = F.regexp_replace(marked, r"(?<=[\p{L}\p{N},;] )\p{Lu}[\p{L}'-]*+", "\u0001N")
    return F.lower(F.regexp_replace(marked, r"[^\p{L}\p{N}\p{M}\u0001 ]++", ""))


def _with_values(rows: DataFrame, names: bool) -> DataFrame:
    """Add ``starts``, the first word of each token, and ``values``, its words in lower case."""
    name = F.lit("\u0001n")
    first = F.filter(F.transform("plain", lambda w, i: F.when(
        (i == 0) | (w != name) | (F.get("plain", i - 1) != name), i)), lambda i: i.isNotNull())
    value = lambda at, i: F.lower(F.array_join(F.slice(
        "words", at + 1, F.coalesce(F.get("starts", i + 1), F.size("words")) - at), " "))
    return rows.withColumn("plain", template(with_numbers_marked(F.col("words")), names)).withColumn("starts", first) \
        .withColumn("values", F.transform("starts", value)).drop("plain")


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """List the documents that hold a benchmark item, whole or for the most part.

    Returns one row for each (id_col, item_col) found: start (first matching word of the document),
    covered (share of the item's words that match, a name counting as one), n_slots (placeholders
    compared) and changed (whether any of them has another value). A document repeats an item if
    at least half of the item's words lie in matching windows, at alignments that differ by less
    than the item's length, and all repeated values are replaced consistently. Items of fewer than
    five words are no evidence and match nothing; nor do null texts or documents with a null id.
    All texts of an item's id are searched for, those of a null id too.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), word_array(F.col(f"`{text_col}`")).alias("words")) \
        .filter(F.col("id").isNotNull())
    items = benchmark.select(F.col(f"`{item_col}`").alias("item_id"), word_array(F.col(f"`{item_text_col}`")).alias("words")) \
        .filter(F.size("words") >= SHORTEST_ITEM).dropDuplicates(["item_id", "words"])
    items = stored(items.withColumn("item", F.monotonically_increasing_id()), "benchmark")
    marked = with_numbers_marked(F.col("words"))
    named = F.transform(template(marked, True), lambda w, i: F.when(w == "\u0001n", i))
    views = [_with_values(items, names).select(
        "item", "item_id", F.lit(names).alias("names"), tokens(marked, names).alias("template"), F.col("values").alias("item_values"),
        (F.array().cast("array<int>") if names else F.array_compact(named)).alias("kept_names")) for names in (True, False)]
    items = stored(views[0].union(views[1]).filter(F.size("template") >= SHORTEST_ITEM)
                   .withColumn("length", F.least(F.size("template"), F.lit(WINDOW))), "items")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # at most 5 to 8

    def windows(column: Column, size: int, names: bool) -> Column:
        return F.transform(window_hashes(column, size), lambda h: h + (2 * size + names))

    found = None
    listed = [items.filter((F.col("length") == n) & (F.col("names") == names))
              .select("item", "names", "template", word_hashes(F.col("template")).alias("numbers"))
              .select("item", "names", "template", F.posexplode(windows(F.col("numbers"), n, names)).alias("at", "hash"))
              .filter(F.size(F.filter(F.slice("template", F.col("at") + 1, n), lambda w: ~w.startswith("\u0001"))) >= LEAST_LITERAL)
              .select("item", "names", "at", "hash", F.lit(n).alias("length")) for n in lengths for names in (True, False)]
    for part in listed:
        found = part if found is None else found.union(part)
    if found is None:
        found = items.select("item", "names", F.lit(0).alias("at"), F.lit(0).cast("long").alias("hash"), "length").limit(0)
    # the stored table's size tells Spark whether it can be broadcast
    keys = stored(found, "windows")
    hashes = F.concat(*[windows(F.col(c), n, names) for n in lengths or [WINDOW] for c, names in (("named", True), ("literal", False))])
    starts = F.concat(*[F.when(F.size(c) >= n, F.sequence(F.lit(0), F.size(c) - n))
                        .otherwise(F.array().cast("array<int>")) for n in lengths or [WINDOW] for c in ("named", "literal")])
    seen = texts.select("id", marked.alias("marked")).select("id", *[
        word_hashes(tokens(F.col("marked"), names)).alias(c) for c, names in (("named", True), ("literal", False))]) \
        .select("id", F.explode(F.arrays_zip(hashes.alias("hash"), starts.alias("place"))).alias("w")) \
        .select("id", "w.hash", "w.place")
    hits = seen.join(keys, "hash").groupBy("id", "item", "names", (F.col("place") - F.col("at")).alias("shift")) \
        .agg(F.collect_set(F.struct("at", "length")).alias("matched"))
    covered = F.array_distinct(F.flatten(F.transform("matched", lambda m: F.sequence(m["at"], m["at"] + m["length"] - 1))))
    # alignments less than half an item apart share a cell; none of a cell are a whole item apart
    sizes = items.select("item", "names", F.size("template").alias("size"))
    cell = F.floor(F.col("shift") / F.floor(F.col("size") / 2))
    hits = hits.select("id", "item", "names", "shift", covered.alias("covered")).join(sizes, ["item", "names"]) \
        .select("id", "item", "names", "size", F.explode(F.array(cell, cell + 1)).alias("cell"),
                F.struct(F.size("covered").alias("n"), "shift", "covered").alias("run")) \
        .groupBy("id", "item", "names", "size", "cell").agg(F.sort_array(F.collect_list("run"), asc=False).alias("runs")) \
        .filter(F.size(F.array_distinct(F.flatten("runs.covered"))) >= LEAST_COVERED * F.col("size"))
    hits = stored(hits, "matches")

    # only texts with enough matches are taken apart again
    texts = texts.join(hits.select("id").distinct(), "id", "left_semi")
    repeats = None
    for names in (True, False):
        ours = hits.filter(F.col("names") == names)
        part = ours.join(items, ["item", "names"]).join(
            _with_values(texts, names).select("id", "starts", F.col("values").alias("doc_values")), "id")
        repeats = part if repeats is None else repeats.union(part)
    repeats = repeats.withColumn("pairs", _aligned()).filter(F.size("pairs") >= LEAST_COVERED * F.col("size")) \
        .filter(_one_value_each(_kept_names(-1)) & _one_value_each(_kept_names(1)))
    slots = F.array_distinct(F.transform(F.filter("pairs", lambda p: p.old.isNotNull()), lambda p: F.struct(p.old, p.new)))
    best = F.max(F.struct(
        (F.size("pairs") / F.col("size")).alias("covered"), (-F.get("starts", F.array_min("pairs.place"))).alias("start"),
        F.size(slots).alias("n_slots"), F.exists(slots, lambda p: p.old != p.new).alias("changed"))).alias("best")
    return repeats.groupBy("id", "item_id").agg(best).select(
        F.col("id").alias(id_col), F.col("item_id").alias(item_col), (-F.col("best.start")).alias("start"),
        "best.covered", "best.n_slots", "best.changed")


def _aligned() -> Column:
    """Pair an item's tokens with a document's, from the alignment with the most matches on.

    No token is used twice. An alignment that would give a repeated value two new ones is left out.
    """
    def add(taken: Column, run: Column) -> Column:
        fresh = F.transform(
            F.filter(run.covered, lambda i: ~F.exists(taken, lambda p: (p.at == i) | (p.place == i + run.shift))),
            lambda i: F.struct(
                i.alias("at"), (i + run.shift).alias("place"),
                F.when(F.get("template", i).startswith("\u0001"), F.get("item_values", i)).alias("old"),
                F.when(F.get("template", i).startswith("\u0001"), F.get("doc_values", i + run.shift)).alias("new")))
        both = F.concat(taken, fresh)
        return F.when(_one_value_each(F.filter(both, lambda p: p.old.isNotNull())), both).otherwise(taken)

    none = F.array().cast("array<struct<at:int,place:int,old:string,new:string>>")
    return F.aggregate("runs", none, add)


def _one_value_each(slots: Column) -> Column:
    """Whether each old value of ``slots`` has a single new one."""
    return F.size(F.array_distinct(F.transform(slots, lambda p: p.old))) \
        == F.size(F.array_distinct(F.transform(slots, lambda p: F.struct(p.old, p.new))))


def _kept_names(side: int) -> Column:
    """What stands for an item's names in the template that keeps them.

    A name that doesn't match was replaced by what lies between the matches around it: ``side``
    -1 gives the first word of that, next to the match before, and 1 the last.
    """
    plain = lambda value: F.regexp_replace(value, r"[^\p{L}\p{N}\p{M}]+", "")
    place = lambda i: F.get(F.filter("pairs", lambda p: p.at == i), 0).place
    return F.filter(F.transform("kept_names", lambda i: F.struct(
        plain(F.get("item_values", i)).alias("old"),
        plain(F.get("doc_values", F.coalesce(place(i), place(i + side) - side))).alias("new"))), lambda p: p.new.isNotNull())


def clean(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows with a null id stay."""
    found = contaminated(docs, benchmark, id_col, **options).select(F.col(f"`{id_col}`").alias("id")).distinct()
    return docs.alias("docs").join(stored(found, "contaminated").alias("found"),
                                   F.col(f"docs.`{id_col}`") == F.col("found.id"), "left_anti")
