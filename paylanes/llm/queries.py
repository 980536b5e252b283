"""Ready queries over stored tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylanes.llm import (collocations, decontamination, importance, merge_codec, quality_model, quality_rules,
                          secret_scan, shingle_join, source_mix, token_counts, token_files)
from paylanes.llm.tables import read
from paylanes.session import new_run_dir

END_OF_DOCUMENT = 2
TOKEN_LIMIT = 2048
QUALITY_CUTOFF = 0.3


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by 75% of their union."""
    return shingle_join.near_duplicates(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or with other values."""
    return decontamination.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents for quality with a model learned from four fifths of the labels."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labelled = quality_model.labelled_texts(documents.filter(~held_out), labels, label_col="quality")
    scores = quality_model.score(documents, quality_model.fit(labelled))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, by source weights."""
    documents = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return source_mix.mix(documents).select("row.doc_id", "size", "source_size", "target",
                                            (F.col("size") * F.col("copies")).alias("taken"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and give a digest of each document's ids."""
    folder = new_run_dir(spark, "tokens")
    manifest = token_files.write_tokens(read(spark, data_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"),
                                        END_OF_DOCUMENT)
    return token_files.read_tokens(spark, folder, manifest).select(
        F.col("id").alias("doc_id"), "start", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets in each document and give their places."""
    spans = secret_scan.find_secrets(read(spark, data_dir, "documents"))
    number = lambda kind: F.size(F.filter("certain", lambda s: s.kind == secret_scan.KINDS.index(kind))).cast("long")
    return spans.select(
        "doc_id", *[number(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(secret_scan.describe(F.col("certain")), 256).alias("base_sha256"),
        secret_scan.describe(F.array_sort(F.concat("certain", "linked"))).alias("spans"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document and say whether it passes the quality rules."""
    measured = quality_rules.measures(read(spark, data_dir, "documents").select("doc_id", "text"))
    n, repeated = F.col("measured.n_words"), F.col("measured.n_repeat_words")
    failed = (n < 10) | (100 * repeated > 20 * n)
    rules = quality_rules.failed_rules()
    return measured.select("doc_id", *[f"measured.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                           failed.alias("base_failed"), (~failed & (F.size(rules) == 0)).alias("kept"), rules.alias("failed_rules"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of each document and mark those over the context length.

    Each run starts with an empty cache, so its time is that of counting all distinct texts. To look up counts
    of earlier runs, call ``token_counts.count_tokens`` with a lasting cache folder.
    """
    counts = token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"),
                                       new_run_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document by the tokenizer's merges, decode it again and give digests of both results."""
    return merge_codec.round_trip(read(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark's texts."""
    return importance.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of each language in all documents."""
    return collocations.collocations(read(spark, data_dir, "documents"))
