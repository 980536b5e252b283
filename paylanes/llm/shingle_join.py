"""Near-duplicate documents: an exact Jaccard self-join on sets of word shingles.

Two documents link when their shingle sets overlap by a given share of their union. Sets
that overlap so much must share one of their rarest shingles, so only documents that meet
in the list of a rare shingle are compared:

1. Every text becomes a set; equal sets are one node from here on. A fixed-size sketch
   counts how often shingles occur.
2. Each node is listed under the prefix of its shingles, rarest first. Where the sketch
   expects many candidates, the prefix grows by ``k - 1`` shingles, and a partner must then
   share ``k`` of them: this costs a few more list entries and saves many comparisons.
   Of two sets the smaller must hold them in an even shorter part of its prefix, so texts that
   only share a common passage don't meet.
3. The node whose shingles are the most frequent leads a list: among near copies of a text,
   that is the text itself, which is closer to each copy than they are to each other. Members are compared with their leader first. Two
   members linked to the same leader are connected already; and because one minus the
   Jaccard similarity is a metric, members whose distances from it differ too much can't
   link. Each set also carries marks: bits that tell whether an odd number of its shingles
   falls on them. Two sets differ in at least as many shingles as marks, which rules out
   most of the other pairs inside the join. Only the rest are compared, so a group of ``n``
   near copies costs about ``n`` comparisons, not ``n`` squared.
4. All comparisons use the whole texts. Connected components finish the grouping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylanes.llm import text_arrays as ta
from paylanes.llm.tables import dealt, stored
from paylanes.operators.components import connected_components
from paylanes.session import new_run_dir
from paylanes.sources.sinks import file_system

SKETCH_BITS = 19  # 2 MB of counts, whatever the size of the corpus
SKETCH_ROWS = 32
MAX_SHARED = 8
ODD_WORDS = 16  # 64-bit words of marks for each set
POSTINGS_AT_ONCE = 500_000


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 75) -> DataFrame:
    """Group the documents of ``docs`` whose shingle sets overlap by ``percent`` of their union.

    Returns (id_col, n_shingles, component_id) with one row per input row; component_id is the
    smallest id reachable over links, the row's own included. Texts without words, null ones
    too, link with nothing. A row with a null id links with nothing and has no component.
    Repeated rows are in the same component. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    seen = stored(docs.mapInArrow(_describe(words), "id long, n long, node long, odd array<long>, "
                                      "slot int, counts binary"), "sets")
    sets = seen.filter("slot is null").select("id", "n", "node", "odd")
    sketch = _sketch(seen.filter("slot is not null").select("slot", "counts"))

    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1) * 2
    lists = stored(
        docs.filter("id is not null").select("text").mapInArrow(
            _postings(words, percent, sketch, buckets), "bucket int, entries binary")
        .groupBy("bucket").applyInArrow(_lists, "token long, leader long, leader_n long, "
                                                "leader_early boolean, node long, n long, k int, early boolean, "
                                                "width int"), "lists")

    classes = stored(sets.filter("n > 0 and id is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.first("odd").alias("odd")), "classes")
    alive = lists.select("node").union(lists.select("leader")).distinct()
    owners = classes.select("node", "id")
    folder = new_run_dir(spark, "texts")
    table, texts = _dealt_texts(docs.join(owners.join(alive, "node").select("id"), "id"), folder)

    fits = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)
    # the smaller set, or both of the same size, must list the shingle early
    early = lambda n, is_early, m, other_is_early: (is_early | (n > m)) & (other_is_early | (m > n))
    # a pair may share its other shingles in lists that a third set leads, so one is enough here
    led = lists.filter(early(*map(F.col, ("leader_n", "leader_early", "n", "early")))) \
        .filter(fits(F.col("leader_n"), F.col("n"))).select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    led = stored(_compare(led, owners, texts, words), "compared")
    linked = 100 * F.col("common") >= percent * F.col("either")

    members = lists.filter("width > 2").join(
        led.select(F.col("a").alias("leader"), F.col("b").alias("node"), linked.alias("linked"),
                   (1 - F.col("common") / F.col("either")).alias("far")), ["leader", "node"], "left") \
        .select("token", "node", "n", "k", "early", "far", F.coalesce("linked", F.lit(False)).alias("linked"))
    members = stored(members.join(classes.select("node", "odd"), "node"), "members")
    # each bit in which the odd marks of two sets differ stands for at least one shingle that only one of them has
    differ = sum((F.bit_count(F.col("x.odd")[i].bitwiseXOR(F.col("y.odd")[i])) for i in range(ODD_WORDS)), F.lit(0))
    near = (100 + percent) * differ <= (100 - percent) * (F.col("x.n") + F.col("y.n"))
    x, y = members.filter("not linked").alias("x"), members.alias("y")
    rest = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.node") != F.col("y.node"))
                  & (F.col("y.linked") | (F.col("x.node") < F.col("y.node")))
                  & fits(F.col("x.n"), F.col("y.n")) & early(*map(F.col, ("x.n", "x.early", "y.n", "y.early")))
                  & (F.coalesce(F.abs(F.col("x.far") - F.col("y.far")), F.lit(0.0)) <= 1 - percent / 100 + 1e-9) & near) \
        .groupBy(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")) \
        .agg(F.count("*").alias("shared"), F.first(F.least("x.k", "y.k")).alias("k")) \
        .filter("shared >= k").select("a", "b")
    edges = led.filter(linked).select("a", "b").union(_compare(rest, owners, texts, words).filter(linked).select("a", "b"))

    roots = connected_components(edges).join(classes, "node")
    # components are stored, and nothing reads the texts again; dropping the table removes its name only
    spark.sql(f"DROP TABLE {table}")
    files, made = file_system(spark, folder)
    files.delete(made, True)
    least = roots.groupBy("root").agg(F.min("id").alias("component"))
    found = classes.join(roots.join(least, "root").select("node", "component"), "node", "left") \
        .select("node", F.coalesce("component", "id").alias("component"))
    return sets.join(found, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def _nodes(value: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set."""
    return ta.mix(ta.segment_sums(ta.mix(value ^ np.uint64(0xA0761D6478BD642F)), offsets)
                  + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _odd_marks(value: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Of each set, ``64 * ODD_WORDS`` bits: whether an odd number of its shingles falls on the bit."""
    bits, n = 64 * ODD_WORDS, len(offsets) - 1
    place = np.repeat(np.arange(n), np.diff(offsets)) * bits + (value % np.uint64(bits)).view(np.int64)
    odd = np.zeros(n * bits, np.uint8)
    np.bitwise_xor.at(odd, place, np.uint8(1))
    return np.packbits(odd).view(np.int64)


def _describe(words: int):
    """Sizes and keys of the sets, then this task's counts of shingles by their leading bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n", "node", "odd", "slot", "counts"]
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for a, b, data, offsets in ta.chunks(batch.column("text")):
                value, bounds = ta.shingles(ta.words(data, offsets), words)
                counts += np.bincount((value >> np.uint64(64 - SKETCH_BITS)).view(np.int64), minlength=len(counts))
                n = np.diff(bounds)
                odd = pa.ListArray.from_arrays(
                    np.arange(0, (b - a + 1) * ODD_WORDS, ODD_WORDS, np.int32), _odd_marks(value, bounds))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), pa.array(n), pa.array(_nodes(value, bounds), mask=n == 0), odd,
                     pa.nulls(b - a, pa.int32()), pa.nulls(b - a, pa.binary())], names)
        if counts.any():
            none = pa.nulls(SKETCH_ROWS, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, none, pa.nulls(SKETCH_ROWS, pa.list_(pa.int64())), pa.array(range(SKETCH_ROWS), pa.int32()),
                 pa.array([x.tobytes() for x in np.split(counts, SKETCH_ROWS)], pa.binary())], names)
    return run


def _sketch(parts: DataFrame) -> np.ndarray:
    """Add up the tasks' counts; the result has a fixed size."""
    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in table.column("counts"))
        return pa.table({"slot": table.column("slot")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    rows = parts.groupBy("slot").applyInArrow(add, "slot int, counts binary").collect()
    whole = np.zeros(1 << SKETCH_BITS, np.int64)
    for r in rows:
        np.split(whole, SKETCH_ROWS)[r.slot][:] = np.frombuffer(r.counts, np.int64)
    return whole


_ENTRY = np.dtype([("token", np.int64), ("node", np.int64), ("n", np.int32), ("k", np.int8), ("early", np.bool_), ("rank", np.float32)])


def _postings(words: int, percent: int, sketch: np.ndarray, buckets: int):
    """List each set under its rarest shingles, packed by bucket of shingles."""
    usual = max(float(np.median(sketch)), 1.0)
    classes = np.minimum(np.log2(np.maximum(sketch, 1)) * 8, 255).astype(np.uint8)
    frequency = np.maximum(2.0 ** (np.arange(256) / 8) - usual, 0) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            entries = np.concatenate(held)
            bucket = (ta.mix(entries["token"].view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            names, starts = np.unique(bucket[order], return_index=True)
            parts = np.split(entries[order], starts[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())],
                ["bucket", "entries"])
            held.clear()
            seen.clear()

        for batch in batches:
            for _, _, data, offsets in ta.chunks(batch.column("text")):
                value, bounds = ta.shingles(ta.words(data, offsets), words)
                n, node = np.diff(bounds), _nodes(value, bounds)
                needed_of_smaller = -(-2 * percent * n // (100 + percent))
                # order by how often a shingle's slot occurs, then by its hash
                token = (classes[(value >> np.uint64(64 - SKETCH_BITS)).view(np.int64)].astype(np.uint64)
                         << np.uint64(56)) | (ta.mix(value) >> np.uint64(8))
                ta.sort_segments(token, bounds)
                cost = np.concatenate([[0], np.cumsum(frequency[(token >> np.uint64(56)).view(np.int64)])])
                needed = -(-percent * n // 100)
                best, k = np.full(len(n), np.inf), np.ones(len(n), np.int64)
                for share in range(1, MAX_SHARED + 1):
                    listed = cost[np.minimum(bounds[:-1] + n - needed + share, bounds[1:])] - cost[bounds[:-1]]
                    price = np.where(share <= needed, listed + listed / share * n / 8, np.inf)
                    k[price < best] = share
                    best = np.minimum(best, price)
                fresh = np.zeros(len(n), bool)
                fresh[np.unique(node, return_index=True)[1]] = True
                fresh &= n > 0
                for i in np.flatnonzero(fresh).tolist():
                    if int(node[i]) in seen:
                        fresh[i] = False
                    else:
                        seen.add(int(node[i]))
                length = np.where(fresh, n - needed + k, 0)
                place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                at = np.repeat(bounds[:-1], length) + place
                entries = np.empty(len(at), _ENTRY)
                entries["token"] = token[at].view(np.int64)
                rank = (cost[bounds[:-1]] - cost[bounds[1:]]) / np.maximum(n, 1)
                for name, column in (("node", node), ("n", n), ("k", k), ("rank", rank)):
                    entries[name] = np.repeat(column, length)
                entries["early"] = place < np.repeat(n - needed_of_smaller + k, length)
                held.append(entries)
                if sum(map(len, held)) > POSTINGS_AT_ONCE:
                    yield from flush()
        if held:
            yield from flush()
    return run


def _lists(table: pa.Table) -> pa.Table:
    """The lists of one bucket that have two nodes or more, without their leaders' own rows."""
    entries = np.concatenate([np.frombuffer(x.as_py(), _ENTRY) for x in table.column("entries")])
    entries = entries[np.lexsort((entries["node"], entries["rank"], entries["token"]))]
    token, node = entries["token"], entries["node"]
    again = np.zeros(len(entries), bool)
    again[1:] = (token[1:] == token[:-1]) & (node[1:] == node[:-1])
    entries = entries[~again]
    token = entries["token"]
    starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]])) if len(token) else np.zeros(0, int)
    width = np.diff(np.append(starts, len(token)))
    leader, width = np.repeat(starts, width), np.repeat(width, width)
    rows = np.flatnonzero(leader != np.arange(len(token)))
    member, lead = entries[rows], entries[leader[rows]]
    return pa.table({
        "token": member["token"], "leader": lead["node"], "leader_n": lead["n"].astype(np.int64),
        "leader_early": lead["early"], "node": member["node"], "n": member["n"].astype(np.int64),
        "k": member["k"].astype(np.int32), "early": member["early"], "width": width[rows].astype(np.int32)})


def _dealt_texts(texts: DataFrame, path: str | None = None) -> tuple[str, DataFrame]:
    """Store texts (id, text) in buckets of ids, so that all comparisons together shuffle them once.

    Gives the table's name, for the caller to drop, and its rows.
    """
    return dealt(texts.select("id", "text"), "id", path or new_run_dir(texts.sparkSession, "texts"))


def _compare(pairs: DataFrame, owners: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Sizes of the intersection and union of both sets of each pair of nodes, whose texts ``owners`` have."""
    joined = pairs.join(owners.toDF("a", "id_a"), "a").join(owners.toDF("b", "id_b"), "b") \
        .join(texts.toDF("id_a", "text_a"), "id_a").join(texts.toDF("id_b", "text_b"), "id_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = ([], []), ([], [])
            for (sets, nodes), name in ((one, "text_a"), (other, "text_b")):
                for _, _, data, offsets in ta.chunks(batch.column(name)):
                    value, bounds = ta.shingles(ta.words(data, offsets), words)
                    sets += np.split(value, bounds[1:-1])
                    nodes.append(_nodes(value, bounds))
            common = np.zeros(batch.num_rows, np.int64)
            for i, (p, q) in enumerate(zip(one[0], other[0])):
                p, q = (p, q) if len(p) < len(q) else (q, p)
                at = np.searchsorted(q, p)
                common[i] = np.count_nonzero(q[np.minimum(at, len(q) - 1)] == p) if len(q) else 0
            either = np.array([len(p) + len(q) for p, q in zip(one[0], other[0])], np.int64) - common
            right = np.ones(batch.num_rows, bool)  # ids that repeat with other texts bring wrong rows
            for name, (_, nodes) in (("a", one), ("b", other)):
                right &= np.concatenate([*nodes, np.zeros(0, np.int64)]) == batch.column(name).to_numpy()
            out = pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(common), pa.array(either)], ["a", "b", "common", "either"])
            yield out.filter(pa.array(right))
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long, common long, either long")
