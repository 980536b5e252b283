"""Phrase mining: word sequences that occur together more often than their parts explain.

Phrases grow by one word at a time. A phrase of ``k + 1`` words is a pair of overlapping phrases of
``k`` words, and can only be frequent if both are. So every round counts pairs of ids:

1. Texts become chunks of some million words. The frequent words of all chunks get ids by frequency,
   and each chunk is stored once as the ids of its words.
2. Within a chunk, ids become ranks, and the table of all pairs of ranks is cut into square tiles.
   Frequent ids lie in few tiles with many pairs each, which are counted by direct address in a dense
   array. The pairs of all other tiles are counted by sorting their addresses.
3. A chunk sends its distinct pairs to buckets, packed into one row for each. A bucket adds up the counts
   of all chunks, gives frequent pairs an id, and answers each chunk with the ids of the pairs it sent.
   No pair is a row of its own unless it is frequent, so what is shuffled grows with the texts only.
4. The next round replaces pairs by these ids and counts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from paylanes.llm import text_arrays as ta
from paylanes.llm.tables import ranked, stored

CHUNK_WORDS = 1_500_000
TILE = 512
DENSE = 16  # a tile with one pair or more for so many of its cells is counted by direct address
NO_LANGUAGE = "und"

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[0x20, 0x09]] = True

WORDS = "chunk long, size long, codes binary, items array<struct<lang:string,word:string,n:long>>"
IDS = "chunk long, length int, bucket int, ids binary"
PAIRS = "bucket int, chunk long, a binary, b binary, n binary"
COUNTED = IDS + ", frequent array<struct<id:long,a:long,b:long,n:long>>"
BUCKET_PAIRS = 2_000_000  # words of text for each bucket, which get at most as many pairs


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on, compressed byte by byte, after the number of bytes that each takes."""
    numbers = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T
    return bytes([numbers.itemsize]) + ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(ZstdDecompressor().decompress(packed[1:]), np.uint8).reshape(packed[0], -1)
    return np.ascontiguousarray(planes.T).view(f"u{packed[0]}").ravel().astype(np.int64)


def _structs(columns: dict[str, pa.Array | np.ndarray]) -> pa.ListArray:
    """One list of structs with these columns."""
    parts = pa.StructArray.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns.values()], list(columns))
    return pa.ListArray.from_arrays(np.array([0, len(parts)], np.int32), parts)


def _hash(texts: pa.Array) -> np.ndarray:
    return np.array([int.from_bytes(blake2b(t.encode(), digest_size=8).digest(), "little") for t in texts.to_pylist()], np.uint64)


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn texts into chunks of word codes, with a gap wherever a phrase can't go on."""
    number = TaskContext.get().partitionId() << 33
    held: list[tuple] = []  # hashes, languages, words and counts of distinct words, and codes of all words
    size = 0

    def join() -> pa.RecordBatch:
        keys, langs, words, counts, codes = zip(*held)
        _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = np.bincount(place, np.concatenate(counts)).astype(np.int64)
        base = np.cumsum([0, *map(len, keys)])
        place = np.append(place, -1)  # the code -1 stays a gap
        codes = [place[np.where(c >= 0, c + b, -1)] for c, b in zip(codes, base)]
        codes = np.concatenate(codes) + 1
        items = _structs({"lang": pa.concat_arrays(langs).take(pa.array(first)),
                          "word": pa.concat_arrays(words).take(pa.array(first)), "n": total})
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([len(codes)]), pa.array([_pack(codes)], pa.binary()), items],
                                          ["chunk", "size", "codes", "items"])

    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        lang_hash = _hash(langs.dictionary)
        for a, b, data, offsets in ta.chunks(batch.column("text")):
            found = ta.words(data, offsets, between=_BETWEEN)
            if not len(found.start):
                continue
            text = np.repeat(np.arange(b - a), np.diff(found.first))
            lang = langs.indices.to_numpy()[a:b][text]
            passed = np.cumsum(_BREAKS[found.data])[found.start]
            gap = np.concatenate([[0], np.cumsum((np.diff(passed) > 0) | (np.diff(text) > 0))])
            keys, first, code, n = np.unique(ta.mix(found.hash + lang_hash[lang]), return_index=True,
                                             return_inverse=True, return_counts=True)
            codes = np.full(len(text) + gap[-1] + 1, -1)
            codes[np.arange(len(text)) + gap] = code
            held.append((keys, langs.dictionary.take(pa.array(lang[first])),
                         ta.strings(found.data, found.start[first], found.end[first]), n, codes))
            size += len(codes)
            if size >= CHUNK_WORDS:
                yield join()
                held.clear()
                number, size = number + 1, 0
    if held:
        yield join()


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count the pairs (a, b) of ranks: both parts and the count of each distinct pair, and each position's pair."""
    across = int(b.max(initial=0)) // TILE + 1
    tile = a // TILE * across + b // TILE
    cell = tile * TILE**2 + a % TILE * TILE + b % TILE
    size = np.bincount(tile, minlength=1)
    dense = size * DENSE >= TILE**2
    cells, counts, place, known = [], [], np.empty(len(a), np.int64), 0
    for t in np.flatnonzero(dense).tolist():
        rows = np.flatnonzero(tile == t)
        local = cell[rows] - t * TILE**2
        n = np.bincount(local, minlength=TILE**2)
        used = np.flatnonzero(n)
        slot = np.empty(TILE**2, np.int64)
        slot[used] = np.arange(known, known + len(used))
        place[rows] = slot[local]
        cells.append(used + t * TILE**2)
        counts.append(n[used])
        known += len(used)
    rows = np.flatnonzero(~dense[tile])
    used, inverse, n = np.unique(cell[rows], return_inverse=True, return_counts=True)
    place[rows] = inverse + known
    cells, counts = np.concatenate([*cells, used]), np.concatenate([*counts, n])
    tile, local = np.divmod(cells, TILE**2)
    return tile // across * TILE + local // TILE, tile % across * TILE + local % TILE, counts, place


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a chunk's word codes by the ids it was sent; 0 stands for gaps and rare words."""
    for batch in batches:
        for i in range(batch.num_rows):
            codes = _unpack(batch.column("codes")[i].as_py())
            known = batch.column("known")[i].values
            id_of = np.zeros(int(codes.max(initial=0)) + 1, np.int64)
            id_of[known.field("code").to_numpy() + 1] = known.field("id").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("chunk").slice(i, 1), pa.array([1], pa.int32()), pa.array([0], pa.int32()),
                 pa.array([_pack(id_of[codes])], pa.binary())], ["chunk", "length", "bucket", "ids"])


def _send_pairs(length: int, buckets: int):
    """Count the phrases of ``length`` words in a chunk, as pairs of shorter ones, and pack them by bucket."""
    def run(table: pa.Table) -> pa.Table:
        answers: dict[int, list] = {}
        for row in sorted(table.select(["length", "bucket", "ids"]).to_pylist(), key=lambda r: (r["length"], r["bucket"])):
            answers.setdefault(row["length"], []).append(_unpack(row["ids"]))
        ids = answers[1][0]
        for k in range(2, length + 1):
            known, rank = np.unique(ids, return_inverse=True)
            at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
            a, b, n, place = count_pairs(rank[at], rank[at + 1])
            a, b = known[a], known[b]
            bucket = (ta.mix(ta.mix(a.view(np.uint64)) + b.view(np.uint64)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
            order = np.argsort(bucket, kind="stable")
            if k < length:  # an earlier round sent the same pairs in this order
                id_of = np.zeros(len(order), np.int64)
                id_of[order] = np.concatenate([*answers.get(k, []), np.zeros(0, np.int64)])
                ids = np.zeros(len(ids), np.int64)
                ids[at] = id_of[place]
        names, starts = np.unique(bucket[order], return_index=True)
        parts = [pa.array([_pack(part) for part in np.split(x[order], starts[1:])][: len(names)], pa.binary()) for x in (a, b, n)]
        chunk = pa.array(np.full(len(names), table.column("chunk")[0].as_py()), pa.int64())
        return pa.table([pa.array(names.astype(np.int32)), chunk, *parts], ["bucket", "chunk", "a", "b", "n"])
    return run


def _add_up(length: int, buckets: int, least: int):
    """Number the pairs of a bucket that are frequent over all chunks, and tell each chunk the ids of its pairs."""
    def run(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        a, b, n = ([_unpack(x.as_py()) for x in table.column(c)] for c in "abn")
        ends = np.cumsum([len(x) for x in a])
        a, b, n = map(np.concatenate, (a, b, n))
        second, rank = np.unique(b, return_inverse=True)
        _, first, place = np.unique(a * len(second) + rank, return_index=True, return_inverse=True)
        total = np.bincount(place, n).astype(np.int64)
        often = np.flatnonzero(total >= least)
        often = often[np.argsort(-total[often], kind="stable")]
        ids = np.zeros(len(total), np.int64)
        ids[often] = np.arange(len(often)) * buckets + bucket + 1  # frequent pairs of all buckets have small ids
        answers = [_pack(x) for x in np.split(ids[place], ends[:-1])]
        frequent = _structs({"id": ids[often], "a": a[first[often]], "b": b[first[often]], "n": total[often]})
        rows = len(answers)
        return pa.table({
            "chunk": pa.concat_arrays([*table.column("chunk").chunks, pa.nulls(1, pa.int64())]),
            "length": pa.array([length] * (rows + 1), pa.int32()), "bucket": pa.array([bucket] * (rows + 1), pa.int32()),
            "ids": pa.array([*answers, None], pa.binary()),
            "frequent": pa.concat_arrays([pa.nulls(rows, frequent.type), frequent])})
    return run


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> tuple[list[DataFrame], DataFrame]:
    """All phrases of ``texts`` (lang, text) that occur ``least`` times, a table for each length from one word on.

    Their columns: id, lang, phrase, last (word), n, heads and tails (how often its first and last 1, 2, ...
    words occur), a and b (the ids of its two parts). Also gives the number of words in each language.
    """
    chunks = stored(texts.mapInArrow(_read_words, WORDS), "chunks")
    sizes = chunks.select(F.inline("items")).groupBy("lang").agg(F.sum("n").alias("n"))
    words = chunks.select("chunk", F.posexplode("items").alias("code", "item")).select("chunk", "code", "item.*")
    counts = words.groupBy("lang", "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    counts = ranked(counts, [F.col("n").desc(), F.col("lang"), F.col("word")], "id")
    found = [stored(counts.select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n",
                                  F.array("n").alias("heads"), F.array("n").alias("tails"),
                                  *[F.lit(None).cast("long").alias(c) for c in "ab"]), "phrases")]
    known = words.join(counts.select("lang", "word", "id"), ["lang", "word"]) \
        .groupBy("chunk").agg(F.collect_list(F.struct("code", "id")).alias("known"))
    ids = stored(chunks.select("chunk", "codes").join(known, "chunk").mapInArrow(_number_words, IDS), "words")

    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(2 * partitions, (chunks.agg(F.sum("size")).first()[0] or 0) // BUCKET_PAIRS)
    for k in range(2, longest + 1):
        counted = stored(ids.groupBy("chunk").applyInArrow(_send_pairs(k, buckets), PAIRS)
                         .groupBy("bucket").applyInArrow(_add_up(k, buckets, least), COUNTED), "pairs")
        left = found[-1].select(F.col("id").alias("a"), "lang", "phrase", "heads")
        right = found[-1].select(F.col("id").alias("b"), "last", "tails")
        phrases = counted.select(F.inline("frequent")).join(left, "a").join(right, "b").select(
            "id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n",
            F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails"), "a", "b")
        found.append(stored(phrases, "phrases"))
        ids = ids.union(counted.filter("chunk is not null").select(ids.columns))
    return found, sizes


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered_percent: int = 80, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by how firmly they hold together.

    Texts are read with A-Z as a-z and end a phrase at punctuation and line ends. A phrase counts if it
    occurs ``least`` times. Cut in two anywhere, it scores two million times its count over the sum of the
    counts of both parts; its weakest cut decides, the first of equal ones. A phrase that mostly, by
    ``covered_percent``, occurs within one longer phrase is left out. Returns (lang, rank, phrase, a, l, r,
    n, score): the counts of the phrase, of both parts, and of all words of the language. A null language
    is ``und``; null and empty texts have no phrases; repeated rows count as often as they occur.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.col(f"`{text_col}`").cast("string").alias("text"))
    found, sizes = frequent_phrases(texts, longest, least)
    whole = None
    for k in range(2, longest + 1):
        phrases = found[k - 1]
        if k < longest:
            # a phrase within a much longer one is within one of the phrases between them, too
            wider = found[k].select(F.col("a").alias("id"), F.col("n").alias("wider")) \
                .union(found[k].select("b", "n")).groupBy("id").agg(F.max("wider").alias("wider"))
            phrases = phrases.join(wider, "id", "left") \
                .filter(100 * F.coalesce("wider", F.lit(0)) < covered_percent * F.col("n"))
        # whole numbers of up to 38 digits keep the quotient exact
        cuts = F.array(*[F.struct(
            F.expr(f"CAST(n AS DECIMAL(20,0)) * 2000000 DIV (heads[{i - 1}] + tails[{k - i - 1}])").alias("score"),
            F.lit(i).alias("at"), F.col("heads")[i - 1].alias("l"), F.col("tails")[k - i - 1].alias("r")) for i in range(1, k)])
        part = phrases.select("lang", "phrase", F.col("n").alias("a"), F.array_min(cuts).alias("cut"))
        whole = part if whole is None else whole.union(part)
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    return whole.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).join(sizes, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
