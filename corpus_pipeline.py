"""Corpus pipeline: from raw documents to token files for training, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylanes.llm import decontamination, quality_rules, shingle_join, source_mix
from paylanes.llm import token_files
from paylanes.llm.queries import END_OF_DOCUMENT, tokenizer_path
from paylanes.llm.tables import dealt, read, stored
from paylanes.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.passing(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    Rows are told apart by a number of their own, as ids can repeat or be null. They are dealt out by it
    once, for the comparisons and for the choice of rows.
    """
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    table, rows = dealt(numbered, "row", new_run_dir(spark, "numbered"))
    groups = shingle_join.near_duplicates(rows, "row", "doc.text").select("row", "component_id")
    first = F.min(F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row"))
    kept = groups.join(rows.select("row", F.struct("doc.doc_id").alias("doc")), "row") \
        .groupBy("component_id").agg(first.alias("first"))
    kept = stored(kept.select("first.row"), "kept")
    spark.sql(f"DROP TABLE {table}")  # its name only: the result reads the rows
    return rows.join(kept.hint("shuffle_hash"), "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.clean(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of the mix; a document that is taken twice has two rows."""
    return source_mix.mixed(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and list them: folder, file, documents and tokens."""
    folder = new_run_dir(spark, "tokens")
    manifest = token_files.write_tokens(docs, folder, tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return manifest.selectExpr(f"'{folder}' AS folder", "file", "part", "documents", "tokens")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of ``sf_dir``; each stage's result is stored before the next begins."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
