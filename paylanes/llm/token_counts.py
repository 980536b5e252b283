"""Token counts with a cache of earlier counts, keyed by digests of content and tokenizer.

A text's count is looked up by the digest of its normalised content and the digest of the
tokenizer's file. Only distinct texts that the cache lacks are encoded, and their counts are
appended to it, so that a later run over a grown corpus encodes only what is new.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylanes.sources.sinks import path_exists
from paylanes.llm.piece_encoder import encoder
from paylanes.llm.tables import stored

CACHE = "content binary, tokenizer string, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text of ``docs``, without added special tokens.

    Content is normalised by reading null as empty; an empty text has the count that the library
    gives it. Returns one row per input row: (id_col, n_bytes, n_tokens). ``cache_path`` is a
    Parquet folder, created on first use and shared by any number of tokenizers and of runs at
    the same time: each run adds a folder of its own.
    """
    spark = docs.sparkSession
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
    version = hashlib.sha256(tokenizer.encode()).hexdigest()
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"))
    content = F.unhex(F.sha2("text", 256)).alias("content")
    wanted = stored(texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), content), "digests")

    def cached() -> DataFrame:
        return spark.read.schema(CACHE).option("recursiveFileLookup", "true").parquet(cache_path) \
            .filter(F.col("tokenizer") == version)

    # Copies are dropped before and after the shuffle, so no task gets all copies of a text.
    missing = texts.select(content, "text").dropDuplicates(["content"])
    if path_exists(spark, cache_path):
        missing = missing.join(cached(), "content", "left_anti")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        for batch in batches:
            for a, b, _, bounds in tokens.encode(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("content").slice(a, b - a), pa.array(np.diff(bounds))], ["content", "n_tokens"])

    missing.mapInArrow(count, "content binary, n_tokens long") \
        .select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.parquet(f"{cache_path}/run={uuid.uuid4().hex}")
    known = cached().groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))  # runs at the same time may add a text twice
    return wanted.join(known, "content").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
