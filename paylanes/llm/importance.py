"""Importance resampling: draw the documents that look most like a target corpus.

Words, or runs of them, fall into a fixed number of buckets. What a bucket says for the target is
the logarithm of how much more often it occurs there; a document's weight is the mean over its
features. Gumbel noise, fixed by the document's id, turns the highest scores into a weighted sample
without replacement. The lowest score drawn is found by bisection: each step counts the stored
scores below a few thresholds, so nothing is sorted but the documents drawn.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylanes.llm import text_arrays as ta
from paylanes.llm.tables import ranked, stored

THRESHOLDS = 15  # counted in each step, which halves the range four times
SCALE = 1000
LONG_FEATURE = 64
LAST_ID = 2**63 - 1

_BETWEEN = np.ones(256, bool)  # words are ASCII letters, digits and all characters beyond ASCII
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _BETWEEN[_first : _last + 1] = False
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1).astype(np.uint32)


def crc32_of_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of each run of bytes, all runs a byte at a time."""
    crc, length = np.full(len(start), 0xFFFFFFFF, np.uint32), end - start
    live = np.flatnonzero(length <= LONG_FEATURE)
    for k in range(LONG_FEATURE):
        live = live[length[live] > k]
        if not len(live):
            break
        now = crc[live]
        crc[live] = _CRC[(now ^ data[start[live] + k]) & 255] ^ (now >> np.uint32(8))
    crc = ~crc
    for i in np.flatnonzero(length > LONG_FEATURE).tolist():
        crc[i] = zlib.crc32(data[start[i] : end[i]])
    return crc


def features(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and text of each run of up to ``longest`` words in a chunk, and each text's number of words."""
    found = ta.words(data, offsets, between=_BETWEEN)
    n_words = np.diff(found.first)
    text = np.repeat(np.arange(len(n_words)), n_words)
    data, start, end = found.data, found.start, found.end
    if longest > 1:
        data, bounds = ta.packed(data, start, end, gap=1)
        start, end = bounds[:-1], bounds[1:] - 1
    bucket, owner = [], []
    for k in range(min(longest, len(text))):
        same = text[: len(text) - k] == text[k:]
        bucket.append(crc32_of_runs(data, start[: len(text) - k][same], end[k:][same]) % buckets)
        owner.append(text[k:][same])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *bucket]).astype(np.int64), np.concatenate([none, *owner]), n_words


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in ta.chunks(batch.column("text")):
                total += np.bincount(features(data, offsets, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n  # one row for each bucket at most
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What each bucket adds to a weight, in thousandths, with one feature added to every count."""
    all_corpus, all_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(SCALE * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weights(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """Weigh ``docs`` (doc_id, text): (doc_id, n_words, n_features, weight)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in ta.chunks(batch.column("text")):
                bucket, text, n_words = features(data, offsets, longest, len(gain))
                order = np.argsort(text, kind="stable")
                n = np.bincount(text, minlength=b - a)
                total = ta.segment_sums(gain[bucket[order]], np.concatenate([[0], np.cumsum(n)]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), *map(
                    pa.array, (n_words, n, total // np.maximum(n, 1)))], ["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def smallest_with(rows: DataFrame, value: Column, wanted: int) -> int:
    """The smallest whole number that at least ``wanted`` of the rows' values don't exceed (1 or more, at most all)."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        steps = sorted({low + (high - low) * k // (THRESHOLDS + 1) for k in range(1, THRESHOLDS + 1)})
        counts = rows.agg(*[F.count_if(value <= F.lit(s)) for s in steps]).first()
        enough = [s for s, n in zip(steps, counts) if n >= wanted]
        low = max([s + 1 for s, n in zip(steps, counts) if n < wanted], default=low)
        high = min(enough, default=high)
    return low


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, by likeness to ``target``.

    Features are runs of 1 to ``longest`` words, A-Z read as a-z. Returns one row per input row:
    (id_col, n_features, weight, score, rank); rank counts from 1 for the highest score and is null
    for documents not drawn. Equal scores are ranked by id, null last; repeated rows are ranked one
    after another. A null text is empty, and a text without words weighs 0. An empty target gives
    every bucket its prior. Other columns are ignored.
    """
    id_, text = F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text")
    texts = docs.select(id_, text)
    gain = gains(bucket_counts(texts.select("text"), longest, buckets), bucket_counts(target.select(text), longest, buckets))
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                                1, 8), 16, 10).cast("double")
    noise = F.floor(-SCALE * F.log(-F.log((chance + 0.5) / 2.0**32)))
    scored = stored(weights(texts, gain, longest).withColumn("score", F.col("weight") + noise), "scores")

    fit = F.col("n_words") >= least_words
    drawn = scored.filter(fit).count() * percent // 100
    if not drawn:
        return _named(scored, id_col, F.lit(None))
    order = F.coalesce("doc_id", F.lit(LAST_ID))
    lowest = -smallest_with(scored.filter(fit), -F.col("score"), drawn)
    above = scored.filter(fit & (F.col("score") > lowest)).count()
    last = smallest_with(scored.filter(fit & (F.col("score") == lowest)), order, drawn - above)
    chosen = fit & ((F.col("score") > lowest) | ((F.col("score") == lowest) & (order <= last)))
    places = ranked(scored.filter(chosen), [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank")
    # rows that repeat the last id may be more than were wanted
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return _named(places, id_col, rank).union(_named(scored.filter(~chosen), id_col, F.lit(None)))


def _named(rows: DataFrame, id_col: str, rank: Column) -> DataFrame:
    return rows.select(F.col("doc_id").alias(id_col), "n_features", "weight", "score", rank.cast("long").alias("rank"))
