"""Sinks: versioned Parquet tables with idempotent upserts, topics as text folders.

Parquet files cannot be updated in place, and Spark refuses to overwrite a path it is
reading. A ``VersionedTable`` therefore writes each change as a new folder named by its
batch id, holding only the partitions that batch touched. A reader takes, for every
partition value, the newest batch that wrote it. Re-running a batch id rewrites exactly the
same folder from the versions before it, so a retried micro-batch leaves the same result.

Tables of many small batches can be merged: blocks of batches are copied into one folder each, blocks of
blocks again, and readers take the widest folders. The batches themselves stay, for readers of earlier states.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylanes.session import new_run_dir

BATCH_COL = "_batch"
MERGE_WIDTH = 16  # batches, or merged folders, that are merged into one


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def _complete_folders(spark: SparkSession, root: str, prefix: str, wanted: Callable[[str], bool]) -> list[str]:
    """What follows ``prefix`` in the names of completely written folders under ``root``."""
    if not path_exists(spark, root):
        return []
    fs, hpath = file_system(spark, root)
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and wanted(name[len(prefix):]):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(name[len(prefix):])
    return out


def list_batches(spark: SparkSession, root: str, wanted: Callable[[int], bool] = lambda _: True) -> list[int]:
    """Batch ids present under ``root`` (folder names ``_batch=<id>``), from the listing only."""
    return sorted(map(int, _complete_folders(spark, root, BATCH_COL + "=", lambda name: wanted(int(name)))))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor
    costs no recomputation, and Spark knows the table's size when it picks a join.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A Parquet table under ``root``, replaced by values of ``partition_col``, written in batches.

    Each value has its own folder within a batch, unless ``folders`` is false: a table with few
    rows per value then has few files, which readers skip by their statistics.
    """

    def __init__(self, spark: SparkSession, root: str, partition_col: str, folders: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_col = partition_col
        self.folders = [partition_col] if folders else []

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/{BATCH_COL}={int(batch_id)}"

    def batches(self) -> list[int]:
        return list_batches(self.spark, self.root)

    def values(self, rows: DataFrame) -> list:
        """The partition values among ``rows``, which are few, such as days."""
        return sorted(r[0] for r in rows.select(self.partition_col).distinct().collect())

    def _rows(self, kind: str, before: int | None = None, first: int = 0) -> DataFrame | None:
        """Rows of the batches from ``first`` up to ``before``, with their batch ids, from the widest merged folders."""
        inside = lambda start, end: start >= first and (before is None or end <= before)
        merged = f"{self.root}/_merged/{kind}"
        found = [tuple(map(int, name.split("-"))) for name in _complete_folders(self.spark, merged, "", lambda _: True)]
        blocks = []
        for start, end in sorted(found, key=lambda block: block[0] - block[1]):
            if inside(start, end) and not any(a <= start and end <= b for a, b in blocks):
                blocks.append((start, end))
        ids = list_batches(self.spark, self.root,
                           lambda b: inside(b, b + 1) and not any(start <= b < end for start, end in blocks))
        parts = []
        if blocks:
            parts.append(self.spark.read.parquet(*[f"{merged}/{start}-{end}" for start, end in blocks]))
        if ids:
            parts.append(self.spark.read.option("basePath", self.root).parquet(*map(self.batch_path, ids)))
        return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else None

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest = rows.select(self.partition_col, BATCH_COL).distinct() \
            .groupBy(self.partition_col).agg(F.max(BATCH_COL).alias("_newest"))
        return rows.join(latest, self.partition_col).filter(F.col(BATCH_COL) == F.col("_newest")).drop("_newest")

    def read(self, before: int | None = None) -> DataFrame | None:
        """Current rows: per partition value, the rows of the newest batch that wrote it."""
        rows = self._rows("current", before)
        return None if rows is None else self._newest(rows).drop(BATCH_COL)

    def read_appended(self, batch_id: int | None = None, before: int | None = None) -> DataFrame | None:
        """Rows of all batches together, of one, or of those ``before`` one: for tables whose batches only add rows."""
        if batch_id is None:
            rows = self._rows("appended", before)
            return None if rows is None else rows.drop(BATCH_COL)
        if not list_batches(self.spark, self.root, lambda b: b == batch_id and (before is None or b < before)):
            return None
        return self.spark.read.option("basePath", self.root).parquet(self.batch_path(batch_id)).drop(BATCH_COL)

    def merge(self, batch_id: int, appended: bool = False, width: int = MERGE_WIDTH) -> None:
        """Merge full blocks of batches before ``batch_id``, which must be final.

        Call it with each new batch: a read then opens at most ``width`` folders for each power of ``width`` in the
        number of batches, and a row is copied once for each power. Merged folders serve ``read``, and leave out
        rows that later batches of the block replaced, or ``read_appended`` if ``appended``. A folder counts
        only when it is complete, so readers may go on meanwhile.
        """
        kind, size = "appended" if appended else "current", width
        while size <= batch_id:
            end = batch_id // size * size
            target = f"{self.root}/_merged/{kind}/{end - size}-{end}"
            if not path_exists(self.spark, f"{target}/_SUCCESS"):
                rows = self._rows(kind, end, end - size)
                if rows is not None:
                    rows = rows if appended else self._newest(rows)
                    rows.hint("rebalance", self.partition_col).write.mode("overwrite").parquet(target)
            size *= width

    def write_batch(self, df: DataFrame, batch_id: int, arranged: bool = False) -> None:
        """Write ``df`` (whole partitions) as batch ``batch_id``; a rerun replaces it.

        ``arranged`` rows lie together by partition value already and are not shuffled.
        """
        # REBALANCE lets adaptive execution size the files: small partitions are combined,
        # a huge partition value is split, instead of one file per task and partition.
        df = df if arranged else df.hint("rebalance", self.partition_col)
        df.write.mode("overwrite").partitionBy(*self.folders) \
            .parquet(self.batch_path(batch_id))

    def upsert(self, changes: DataFrame, keys: list[str], batch_id: int, arranged: bool = False) -> DataFrame:
        """Insert or replace rows by ``keys``, rewriting only the partitions ``changes`` touch.

        See ``write_batch`` for ``arranged``, which counts while the table is empty.
        """
        current = self.read(before=batch_id)
        if current is None:
            merged = changes
        else:
            touched = changes.select(self.partition_col).distinct()
            kept = current.join(touched, self.partition_col, "left_semi") \
                .join(changes.select(*keys), keys, "left_anti")
            merged = kept.unionByName(changes.select(*kept.columns))
        self.write_batch(merged, batch_id, arranged and current is None)
        return changes


def write_text_topic(events: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Publish a ``value`` column as compressed newline-delimited text, one folder per batch id."""
    target = path if batch_id is None else f"{path}/{BATCH_COL}={int(batch_id)}"
    events.select("value").write.mode("overwrite").option("compression", "gzip").text(target)


def change_events(changes: DataFrame, key_cols: list[str], kind: str, at_col: str | None = None) -> DataFrame:
    """One change notice per changed rollup key: (key, time, kind)."""
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols])
    at = F.col(at_col) if at_col else F.current_timestamp()
    return changes.select(key.alias("key"), at.alias("changed_at"), F.lit(kind).alias("kind")).distinct()
