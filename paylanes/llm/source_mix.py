"""Mix sources to target weights: decide how often each document is taken.

Documents get a place on a line by the hash of their id. A source that should give part of
its words takes the documents below a cutoff on that line. The cutoff comes from nested
histograms: sum the words by source and hash bucket, find the bucket in which the running
total passes the target, and split only that bucket further. Nothing is sorted, the choice
is the same on every run, and a smaller target takes a subset of a larger one's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylanes.llm.tables import stored
from paylanes.llm.words import word_array

HASH_BITS = 48
STEP_BITS = 12
WEIGHTS = (5, 2, 1)
MOST_COPIES = 2


def place(id_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """Share ``share`` times all words among the rows of ``sizes`` (source, source_size).

    Sources weigh ``weights`` in turn, ordered by code point with null last. No target exceeds
    ``most`` times its source's size; what is over goes to the others by weight. Returns
    (source, source_size, target). There is one row for each source, so one task handles them.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    sizes = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double")) \
        .withColumn("cap", most * F.col("source_size").cast("double"))
    # sources fill up in order of cap / weight: one is full if its cap is below its part of what
    # those before it leave
    whole, before = Window.partitionBy(), Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    total = share * F.sum("source_size").over(whole)
    left = total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    full = F.col("cap") * weight_left <= left * F.col("weight")
    sizes = sizes.withColumn("total", total).withColumn("full", full)
    spare = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(whole), F.lit(0.0))
    sharing = F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
    return sizes.select("source", "source_size", F.when(F.col("full"), F.col("cap"))
                        .otherwise(spare * F.col("weight") / sharing).alias("target"))


def cutoffs(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, the copies that every document gives and the place below which it gives one more.

    ``sized`` has (source, size, place). Returns ``targets`` with ``copies`` and ``cutoff``.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    open_ = stored(targets.withColumn("copies", copies.cast("int"))
                   .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
                   .withColumn("bucket", F.lit(0).cast("long")), "targets")
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    for bits in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = F.shiftrightunsigned("d.place", bits + STEP_BITS) == F.col("o.bucket")
        sums = sized.alias("d").join(open_.filter("rest > 0").alias("o"), same("d", "o") & inside) \
            .groupBy("d.source", F.shiftrightunsigned("d.place", bits).alias("at")).agg(F.sum("size").alias("held"))
        upto = F.sum("held").over(Window.partitionBy("source").orderBy("at"))
        found = sums.withColumn("upto", upto).alias("s").join(open_.select("source", "rest").alias("o"), same("s", "o")) \
            .filter((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("held") < F.col("rest"))) \
            .select("s.source", "at", "held", (F.col("upto") - F.col("held")).alias("under"))
        open_ = open_.alias("o").join(found.alias("s"), same("o", "s"), "left").select(
            *[f"o.{c}" for c in ("source", "source_size", "target", "copies")],
            (F.col("rest") - F.coalesce("under", F.lit(0))).alias("rest"),
            F.coalesce("at", F.shiftleft("o.bucket", STEP_BITS)).alias("bucket"),
            F.coalesce("held", F.lit(0)).alias("words"))
        open_ = stored(open_, "cutoffs")
    # the last bucket is one place on the line: take it if that comes nearer to the target
    return open_.select("source", "source_size", "target", "copies", (
        F.col("bucket") + F.when((F.col("rest") > 0) & (2 * F.col("rest") >= F.col("words")), 1).otherwise(0)).alias("cutoff"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        share: float = 1.5) -> DataFrame:
    """Decide for every row of ``docs`` how many copies the mix takes.

    A document's size is its number of words (0 for null). Returns the columns of ``docs`` in a
    struct ``row``, then size, source_size, target and copies. Null is a source of its own. Rows
    with the same id are taken alike, rows with a null id too.
    """
    columns = docs.select(F.struct("*").alias("row"), F.col(f"`{source_col}`").cast("string").alias("source"),
                          F.size(word_array(F.col(f"`{text_col}`"))).cast("long").alias("size"),
                          place(f"`{id_col}`").alias("place"))
    sized = stored(columns.select("source", "size", "place"), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = cutoffs(sized, source_targets(totals, share))
    return columns.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "row", "size", "source_size", "target",
        (F.col("copies") + (F.col("place") < F.col("cutoff")).cast("int")).alias("copies"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns."""
    return mix(docs, **options).filter("copies > 0") \
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
