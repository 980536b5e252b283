"""Quality classifier: learned subword vectors, averaged per document, with a softmax on top.

Features are hashed words, word pairs and runs of four bytes. Each has a vector; a document is
the mean of its features' vectors, and a softmax layer turns it into class probabilities. The
model is trained with numpy by stochastic gradient descent on a bounded sample of labelled
documents. For scoring, each feature's vector is reduced to what it adds to the score, so a
text costs one look-up for each feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylanes.llm import text_arrays as ta
from paylanes.llm.tables import stored

FEATURE_BITS = 17
DIMENSIONS = 8
EPOCHS = 8
RATE = 1.0
DECAY = 0.02  # keeps the softmax layer, and with it the vectors' steps, small
SEED = 7


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of one chunk's texts, and for each its text."""
    found = ta.words(data, offsets, lower=False)
    shift = np.uint64(64 - FEATURE_BITS)
    word_text = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))
    pair = word_text[1:] == word_text[:-1]
    pairs = ta.mix(found.hash[:-1] * np.uint64(3) + found.hash[1:])[pair]
    wide = data.astype(np.uint32)
    runs = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    run_text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = run_text[3:] == run_text[: len(runs)]
    runs = ((runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS))[inside]
    return (np.concatenate([(found.hash >> shift).astype(np.uint32), (pairs >> shift).astype(np.uint32), runs]),
            np.concatenate([word_text, word_text[1:][pair], run_text[: len(inside)][inside]]))


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the vectors and the softmax; give each feature's part of the score, and the constant part.

    A bag has a text's distinct features and their shares of all its features.
    """
    chance = np.random.default_rng(SEED)
    vectors = chance.uniform(-1, 1, (1 << FEATURE_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, constant = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, done = EPOCHS * len(bags), 0
    for _ in range(EPOCHS):
        for i in chance.permutation(len(bags)):
            ids, shares = bags[i]
            rate = RATE * (1 - done / steps)
            done += 1
            text = shares @ vectors[ids]
            score = text @ layer + constant
            error = np.exp(score - score.max())
            error /= error.sum()
            error[labels[i]] -= 1
            # features of a long text share one step, so it moves as far as a short one's
            vectors[ids] -= (rate * shares / max(float(shares @ shares), 1e-9) )[:, None] * (layer @ error)
            layer -= rate * (np.outer(text, error) + DECAY * layer)
            constant -= rate * 0.1 * error
    return vectors @ (layer[:, 1] - layer[:, 0]), float(constant[1] - constant[0])


def training_sample(labelled: DataFrame, examples: int) -> DataFrame:
    """About ``examples`` rows (place, text, label), chosen by the hash of the text; copies with one label count once."""
    labelled = labelled.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                               F.col("label").cast("int").alias("label")).filter("label in (0, 1)") \
        .select(F.xxhash64("text").alias("place"), "text", "label")
    share = min(1.0, examples / max(labelled.select("place", "label").distinct().count(), 1))
    return labelled.filter(F.pmod("place", F.lit(1 << 20)) < int(share * (1 << 20))).dropDuplicates(["place", "label"])


def labelled_texts(docs: DataFrame, labels: DataFrame, examples: int = 6000, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "label") -> DataFrame:
    """About ``examples`` labelled texts (text, label), chosen as in ``training_sample``.

    Ids and hashes of texts are joined with the labels first; only the texts chosen are fetched.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), F.xxhash64(text).alias("place"))
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label")).filter("label in (0, 1)")
    keys = stored(texts.select("id", "place").join(known, "id").groupBy("place", "label").agg(F.min("id").alias("id")), "labelled")
    share = min(1.0, examples / max(keys.count(), 1))
    chosen = stored(keys.filter(F.pmod("place", F.lit(1 << 20)) < int(share * (1 << 20))), "chosen")
    return texts.join(chosen, ["id", "place"]).dropDuplicates(["place", "label"]).select("text", "label")


def fit(labelled: DataFrame, examples: int = 6000) -> tuple[np.ndarray, float]:
    """Train on about ``examples`` rows of ``labelled`` (text, label 0 or 1), chosen by the hash of the text.

    One task trains, which the bound makes possible; only the model comes back, half a megabyte.
    Rows with a null label are left out; without any rows the model gives every text 0.5.
    """
    sample = training_sample(labelled, examples).repartition(1).sortWithinPartitions("place", "label").select("text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags, labels = [], []
        for batch in batches:
            labels.append(batch.column("label").to_numpy())
            for a, b, data, offsets in ta.chunks(batch.column("text")):
                feature, text = features(data, offsets)
                keys = np.sort(text.astype(np.int64) << FEATURE_BITS | feature)
                first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
                counts, keys = np.diff(np.append(first, len(keys))).astype(np.float32), keys[first]
                for k in range(b - a):
                    p, q = np.searchsorted(keys, [k << FEATURE_BITS, (k + 1) << FEATURE_BITS])
                    bags.append(((keys[p:q] & (1 << FEATURE_BITS) - 1).astype(np.int32), counts[p:q] / max(counts[p:q].sum(), 1)))
        if bags:
            parts, constant = train(bags, np.concatenate(labels))
            yield pa.RecordBatch.from_arrays([pa.array([parts.astype(np.float32).tobytes()], pa.binary()), pa.array([constant])],
                                             ["parts", "constant"])

    model = sample.mapInArrow(run, "parts binary, constant double").first()
    if model is None:
        return np.zeros(1 << FEATURE_BITS, np.float32), 0.0
    return np.frombuffer(model.parts, np.float32), model.constant


def score(docs: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text of ``docs``: (id_col, score), the probability of label 1.

    A null text is an empty one, which gets the score of the constant part alone.
    """
    parts, constant = model
    schema = docs.select(F.col(f"`{id_col}`").alias("id")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in ta.chunks(batch.column("text")):
                feature, text = features(data, offsets)
                n = np.maximum(np.bincount(text, minlength=b - a), 1)
                total = np.bincount(text, parts[feature], b - a) / n + constant
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), pa.array(1 / (1 + np.exp(-total)))],
                                                 ["id", "score"])

    return docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text")) \
        .mapInArrow(run, schema.add("score", "double")).withColumnRenamed("id", id_col)
