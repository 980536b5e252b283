"""Reading text tables and storing intermediate results in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylanes.sources.sinks import stored


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def dealt(df: DataFrame, key: str, path: str) -> tuple[str, DataFrame]:
    """Store ``df`` in the new folder ``path``, in buckets of ``key``: joins on the key then don't shuffle its rows again.

    Gives the table's name, for the caller to drop, and its rows, which stay readable without the name.
    """
    spark = df.sparkSession
    table, buckets = path.rsplit("/", 1)[1].replace("-", "_"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, key).write.bucketBy(buckets, key).format("parquet") \
        .option("compression", "zstd").option("path", path).saveAsTable(table)
    return table, spark.table(table)


def ranked(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Store ``df`` in the given order over all its rows and number them from 1.

    Rows are dealt by ranges of the order; only one count for each range is added up in one task.
    """
    place, part = F.col("_place"), F.shiftright("_place", 33)
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_place", F.monotonically_increasing_id()), name)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")) \
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(starts), part == F.col("_part")) \
        .withColumn(name, F.col("_before") + place.bitwiseAND((1 << 33) - 1) + 1).drop("_place", "_part", "_before")


def schema_with(df: DataFrame, fields: str) -> StructType:
    """The columns of ``df`` and further ones, written as in ``name type, ...``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])
