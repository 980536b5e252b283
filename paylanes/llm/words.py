"""Column expressions for the words of a text: runs of characters other than ASCII blanks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def word_array(text: Column) -> Column:
    """The words of ``text`` in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), BLANKS), "")


def word_hashes(words: Column) -> Column:
    """One 64-bit hash for each word, to be kept in a column of its own before ``window_hashes``."""
    return F.transform(words, lambda w: F.xxhash64(w))


def window_hashes(numbers: Column, size: int) -> Column:
    """One hash for each run of ``size`` hashed words, in order; none if there are fewer words."""
    return F.when(F.size(numbers) >= size, F.transform(
        F.sequence(F.lit(1), F.size(numbers) - (size - 1)), lambda i: F.xxhash64(F.slice(numbers, i, size)))) \
        .otherwise(F.array().cast("array<bigint>"))
