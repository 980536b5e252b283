"""Rule-based text quality filter: a table of thresholds compiled into one projection.

``RULES`` lists ratios of text measures with the range in which a text counts as prose. All
measures and the verdict are column expressions on the row's own text, so filtering a corpus
is a single scan without a shuffle. The stop words serve English, French, Spanish and German;
long texts in other languages don't pass. Short texts may do without any.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylanes.llm.words import window_hashes, word_array, word_hashes

REPEAT_WINDOW = 5

# Frequent function words of English, French, Spanish and German.
STOP_WORDS = ("the of and to in is it that for with was on are be this by as at from or an "
              "le la les des du et que qui un une est pour dans sur par en "
              "el los las del y se con su al lo como "
              "der die das und ist von zu mit den ein eine nicht auf im es").split()


class Rule(NamedTuple):
    name: str
    measure: str  # SQL expression over the columns of ``measures``
    least: float
    most: float
    from_words: int = 0  # shorter texts aren't held against the rule


RULES = (
    Rule("length", "n_words", 10, float("inf")),
    Rule("word_length", "word_chars / n_words", 2, 20),
    Rule("symbols", "n_symbols / n_words", 0, 0.5),
    Rule("stop_words", "n_stop_words / n_words", 0.02, 1, 50),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0, 0.5),
    Rule("repeated_words", "n_repeat_words / n_words", 0, 0.2),
)


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures that rules refer to, in one struct column ``measured``.

    n_words, word_chars (characters in words), n_symbols, n_stop_words, n_lines (lines with a
    word), n_dup_lines (of these, equal to an earlier one), n_repeat_words (words inside runs
    of five words that occur twice or more in the text). A null text is an empty one.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words, windows, runs = F.col("_words"), F.col("_windows"), F.col("_runs")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # windows with their places, sorted by hash, for texts in which one occurs again
    again = F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(
        F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    places = F.sort_array(F.transform(
        F.filter(runs, lambda x, i: (x.h == F.get(runs, i - 1).h) | (x.h == F.get(runs, i + 1).h)), lambda x: x.i))
    covered = F.aggregate(
        places, F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda seen, i: F.struct(i.alias("last"), (seen.n + F.least(F.lit(REPEAT_WINDOW), i - seen.last)).alias("n")),
        lambda seen: seen.n)
    return (
        docs.withColumn("_words", word_array(text)).withColumn("_lines", lines)
        .withColumn("_numbers", word_hashes(words)) \
        .withColumn("_windows", window_hashes(F.col("_numbers"), REPEAT_WINDOW)).withColumn("_runs", again)
        .withColumn("measured", F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")))
        .drop("_words", "_lines", "_numbers", "_windows", "_runs"))


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a text breaks, from its ``measured`` struct; texts without words fail ``length``."""
    checks = []
    for rule in rules:
        value = F.expr(f"measured.{rule.measure}".replace("/ ", "/ measured.")).cast("double")
        checks.append(F.when((F.col("measured.n_words") >= rule.from_words) & ((value < rule.least) | (value > rule.most)),
                             F.lit(rule.name)))
    return F.when(F.col("measured.n_words") == 0, F.array(F.lit("length"))).otherwise(F.array_compact(F.array(*checks)))


def passing(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text breaks no rule, with their own columns. Empty texts go."""
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{text_col}`").alias("text"))
    # Spark moves a filter below the measures, and would compute them again for each use in a
    # rule; it can't move one that needs the row number
    judged = measures(rows).withColumn("number", F.monotonically_increasing_id())
    return judged.filter((F.size(failed_rules(rules)) == 0) & (F.col("number") >= 0)).select(*columns)
