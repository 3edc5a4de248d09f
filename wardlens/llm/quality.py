"""A quality classifier: logistic regression over hashed word n-grams.

It is trained with FTRL-Proximal (McMahan et al., 2013), whose L1 term keeps the weights sparse.
Each task runs the updates on its own shard of the examples, and Spark averages the optimizer
states between epochs (iterative parameter mixing). Scoring is one pass of sparse dot products.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

from wardlens.llm.batches import list_array, mix64, run_starts, apply_text_udf
from wardlens.llm.words import ngram_hashes, split_words
from wardlens.runtime.workspace import materialize, materialized

EXAMPLES_PER_SHARD = 1_250

_ASCII_SHAPE_FLAGS = [
    c.isupper() + 2 * c.isdigit() + 4 * c.isalpha() for c in map(chr, range(128))
]
_BYTE_SHAPE_FLAGS = np.array(_ASCII_SHAPE_FLAGS + [4] * 128, np.uint64)


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes word and punctuation n-grams, up to length ``longest``, into ``2 ** bits`` features.

    Word-shape trigrams (case, digits, punctuation, repetition of the previous word) are included
    so that all-caps text and repeated words are detected even in unseen vocabulary.
    """

    bits: int = 20
    longest: int = 2

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as (row, feature index, value) arrays. Feature 0 is the intercept.

        Each value is the square root of the n-gram's relative frequency in its text, which
        normalizes for text length.
        """
        text_indices, hashes, prefixes = split_words(texts, keep_marks=True)
        shapes = (
            _BYTE_SHAPE_FLAGS[prefixes & 255] << 4
            | _BYTE_SHAPE_FLAGS[prefixes >> 8 & 255] << 1
        )
        shapes[1:] |= (hashes[1:] == hashes[:-1]) & (
            text_indices[1:] == text_indices[:-1]
        )
        keys = [np.arange(len(texts)) << self.bits]
        for words, n in [
            *((hashes, n + 1) for n in range(self.longest)),
            (mix64(~shapes), 3),
        ]:
            ngrams = np.maximum(ngram_hashes(words, n) >> 64 - self.bits, 1).view(
                np.int64
            )
            ngram_rows = text_indices[: len(ngrams)]
            keys.append(
                (ngram_rows << self.bits | ngrams)[ngram_rows == text_indices[n - 1 :]]
            )
        keys = np.sort(np.concatenate(keys))
        starts = run_starts(keys)
        rows = keys[starts] >> self.bits
        features = keys[starts] & (1 << self.bits) - 1
        counts = np.diff(starts, append=len(keys))
        values = np.sqrt(counts / np.bincount(rows, counts)[rows])
        values[features == 0] = 1
        return rows, features, values


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL hyperparameters. At most ``max_examples`` labelled documents are sampled, by hash."""

    max_examples: int = 20_000
    epochs: int = 2
    passes_per_epoch: int = 3
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the FTRL sums of adjusted (``z``) and squared (``n``) gradients."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def has_weight(self, z: np.ndarray) -> np.ndarray:
        return (z < -self.l1) | (z > self.l1)


@dataclass(frozen=True)
class QualityModel:
    features: FeatureHasher
    weights: np.ndarray


def is_held_out(folds: int = 5) -> Column:
    """Return whether a row's id hashes to the evaluation fold. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(False))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    hasher: FeatureHasher = FeatureHasher(),
) -> QualityModel:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from document text.

    Null labels and null ids are ignored. For duplicate ids, the labels are averaged and the
    lexicographically greatest text is used. With no training examples, every score is 0.5.
    """
    label = col("quality").cast("double")
    mean_labels = (
        labels.where(label.isin(0, 1)).groupBy("doc_id").agg(avg(label).alias("label"))
    )
    hashed = mean_labels.join(docs, "doc_id", "left_semi").withColumn(
        "draw", xxhash64("doc_id")
    )
    sample = materialize(hashed.orderBy("draw").limit(config.max_examples))
    shards = max(math.ceil(sample.count() / EXAMPLES_PER_SHARD), 1)
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = texts.groupBy("draw", "label").agg(F.max("text").alias("text"))
    assigned = examples.withColumn("shard", pmod("draw", shards).cast("int"))

    def vectorize_texts(texts: pa.Array) -> pa.Array:
        rows, indices, values = hasher.of(texts)
        arrays = [indices.astype(np.int32), values.astype(np.float32)]
        columns = [list_array(rows, entries, len(texts)) for entries in arrays]
        return pa.StructArray.from_arrays(columns, ["indices", "values"])

    vector = apply_text_udf(
        vectorize_texts, "indices array<int>, values array<float>", "text"
    )
    vectorized = assigned.repartitionById(shards, "shard").withColumn("vector", vector)
    sharded = vectorized.groupBy("shard").agg(
        collect_list(struct("draw", "label", "vector.*")).alias("examples")
    )
    state = np.zeros((2, 1 << hasher.bits))
    with materialized(sharded) as training_shards:
        for _ in range(config.epochs):
            state = (
                state + _compute_epoch_delta(training_shards, state, config) / shards
            )
    return QualityModel(hasher, config.weights(*state).astype(np.float32))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if score >= threshold, else 0).

    The score depends only on the full text, so identical texts get the same score. Null and empty
    texts get the intercept's score. The broadcast weights have a fixed size and no shuffle occurs.
    """
    hasher = model.features
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_texts(texts: pa.Array) -> pa.Array:
        rows, indices, values = hasher.of(texts)
        return pa.array(_sigmoid(np.bincount(rows, weights.value[indices] * values)))

    scored = docs.withColumn("score", apply_text_udf(score_texts, "double", "text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the unchanged rows that :func:`score_quality` scores at or above ``threshold``."""
    scored = score_quality(
        docs.select("text", struct("*").alias("row")), model, threshold
    )
    return scored.where("predicted = 1").select("row.*")


def _compute_epoch_delta(
    shards: DataFrame, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Run one epoch on every shard from the same initial state and sum the state deltas.

    A shard emits only features with a nonzero weight before or after the epoch, and L1 keeps that
    set small. The state is therefore broadcast in sparse form too; each task holds one dense copy.
    """
    shape = state.shape
    nonzero = np.flatnonzero(state.any(axis=0))
    broadcast_state = shards.sparkSession.sparkContext.broadcast(
        (nonzero, state[:, nonzero])
    )

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (indices, initial_values), local_state = broadcast_state.value, np.empty(shape)
        for shard in (shard for batch in batches for shard in batch["examples"]):
            local_state.fill(0)
            local_state[:, indices] = initial_values
            had_weight = config.has_weight(local_state[0])
            _ftrl_update(shard.values, local_state, config)
            active = np.flatnonzero(had_weight | config.has_weight(local_state[0]))
            local_state[:, indices] -= initial_values
            yield pa.record_batch(
                [active, *local_state[:, active]], ["feature", "pull", "squares"]
            )

    shard_deltas = shards.mapInArrow(
        train_shards, "feature long, pull double, squares double"
    )
    totals = shard_deltas.groupBy("feature").sum("pull", "squares").toArrow()
    broadcast_state.destroy()
    updated_features, *sums = (column.to_numpy() for column in totals.columns)
    delta = np.zeros_like(state)
    delta[:, updated_features] = sums
    return delta


def _ftrl_update(
    examples: pa.StructArray, state: np.ndarray, config: TrainingConfig
) -> None:
    """Update ``state`` in place, once per example per pass, ordered by the ``draw`` hash."""
    z, n = state
    names = "draw", "indices", "values", "label"
    columns = (examples.field(name).to_numpy(zero_copy_only=False) for name in names)
    rows = sorted(zip(*columns), key=itemgetter(0))
    for _, indices, values, label in rows * config.passes_per_epoch:
        old_n = n[indices]
        weights = config.weights(z[indices], old_n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        n[indices] = new_n = old_n + gradient**2
        z[indices] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / config.alpha * weights
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
