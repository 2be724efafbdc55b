"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al. 2013).

N-grams are extracted from both words and word shapes. A shape encodes a word's first and last byte classes, its length
and whether it repeats the previous word, so patterns of low-quality text generalize to unseen words.

Each task trains online on its own shard of the examples, and the shard states are averaged after every epoch
(McDonald et al. 2010). Scoring is one sparse dot product per document and needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, xxhash64

from lexloom import storage
from lexloom.llm.corpus import Corpus
from lexloom.llm.words import Words, mixed, split_batches, hash_spans, iter_text_slices

_EXAMPLES_PER_SHARD = 2048
_STATE_CHUNKS = 256
_LENGTH_STEPS = (1, 3, 5, 12)
# Lowercase and non-ASCII bytes share a class. Uppercase and digits get one class each; every other byte is its own.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


class SparseFeatures(NamedTuple):
    """Feature matrix in CSR format: row i spans ``bounds[i]:bounds[i + 1]`` of ``indices`` and ``values``."""

    bounds: np.ndarray
    indices: np.ndarray
    values: np.ndarray


def hashed_ngrams(texts: pa.Array, max_n: int, n_features: int) -> SparseFeatures:
    """Extract hashed n-gram features with value sqrt(count / word count). Feature 0 is the intercept, always 1."""
    words = Words.of(texts)
    hashes = words.hashes()
    rows = np.arange(len(texts))
    flat_indices = [rows * n_features]
    for token_hashes in (hashes, _hash_word_shapes(words, hashes)):
        for n in range(1, max_n + 1):
            row_indices, starts = words.runs(n)
            buckets = hash_spans(token_hashes, starts, starts + n) % (n_features - 1)
            flat_indices.append(row_indices * n_features + buckets.astype(np.int64) + 1)
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    row_indices, indices = np.divmod(flat_indices, n_features)
    values = np.where(
        indices == 0, 1, np.sqrt(counts / np.maximum(words.counts, 1)[row_indices])
    )
    return SparseFeatures(
        np.searchsorted(row_indices, np.arange(len(texts) + 1)), indices, values
    )


def _hash_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    is_repeat = np.zeros(len(hashes), np.uint64)
    bigram_starts = words.runs(2)[1]
    is_repeat[bigram_starts + 1] = hashes[bigram_starts] == hashes[bigram_starts + 1]
    shapes = is_repeat << 8 | np.searchsorted(
        _LENGTH_STEPS, words.ends - words.starts
    ).astype(np.uint64)
    for byte_offsets in (words.starts, words.ends - 1):
        shapes = shapes << 8 | _BYTE_CLASSES[words.data[byte_offsets]]
    return mixed(shapes)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer: ``alpha`` and ``beta`` set per-feature learning rates; ``l1`` and ``l2`` set regularization.

    The optimizer state has two rows: adjusted gradient sums and sums of squared gradients.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, sums: np.ndarray, sq_sums: np.ndarray) -> np.ndarray:
        thresholded = np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: SparseFeatures, labels: list[int]
    ) -> None:
        """Update ``state`` in place, one example at a time."""
        all_sums, all_sq_sums = state
        for (start, end), label in zip(pairwise(features.bounds), labels):
            indices = features.indices[start:end]
            values = features.values[start:end]
            sums = all_sums[indices]
            sq_sums = all_sq_sums[indices]
            weights = self.weights(sums, sq_sums)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            all_sq_sums[indices] = new_sq_sums = sq_sums + gradient**2
            all_sums[indices] = (
                sums
                + gradient
                - (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha * weights
            )


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """Logistic regression model with one weight per hash bucket, over n-grams of up to ``max_n`` words."""

    weights: np.ndarray
    max_n: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = 50_000,
        max_n: int = 2,
        n_features: int = 1 << 18,
        n_epochs: int = 3,
        max_shards: int = 12,
        optimizer: Ftrl = Ftrl(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "QualityClassifier":
        """Train on the full text of up to ``max_examples`` labeled documents, sampled by hash.

        ``labels`` contains the ids and ``label_col`` (0 or 1); null labels are ignored. Sharding and example order are
        hash-based, so the model does not depend on input partitioning. With no examples, every text scores 0.5.
        """
        examples, n_examples = Corpus(docs, id_col, text_col).examples(
            labels, label_col, max_examples
        )
        n_shards = min(max_shards, max(1, math.ceil(n_examples / _EXAMPLES_PER_SHARD)))
        shards = examples.repartitionById(
            n_shards, expr(f"pmod(hash(doc_id), {n_shards})")
        ).sortWithinPartitions(xxhash64("doc_id", "text"))
        state = np.zeros((2, n_features), np.float32)
        with storage.persisted(shards):
            for _ in range(n_epochs):
                state = _train_averaged_epoch(shards, state, optimizer, max_n)
        return cls(optimizer.weights(*state), max_n)

    def probability(self, text: Column) -> Column:
        """Return the probability of label 1. Null and empty texts are scored using only the intercept."""
        weights, max_n = self.weights, self.max_n

        def predict_proba(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for rows in iter_text_slices(texts):
                bounds, indices, values = hashed_ngrams(
                    texts[rows], max_n, len(weights)
                )
                margins[rows] = np.add.reduceat(weights[indices] * values, bounds[:-1])
            return pa.array(_sigmoid(margins))

        return arrow_udf(predict_proba, "double")(coalesce(text, lit("")))

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return (doc_id, score) for every row, regardless of id. Scores depend only on the text."""
        return Corpus(docs, id_col, text_col).texts.select(
            "doc_id", self.probability(col("text")).alias("score")
        )


def _train_averaged_epoch(
    shards: DataFrame, start: np.ndarray, optimizer: Ftrl, max_n: int
) -> np.ndarray:
    """Train for one epoch. Executors average the shard states by chunk, so the driver only collects one state."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, n_examples = start.astype(np.float64), 0
        for batch in split_batches(batches):
            optimizer.learn(
                state,
                hashed_ngrams(batch["text"], max_n, state.shape[1]),
                batch["label"].to_pylist(),
            )
            n_examples += len(batch)
        if n_examples:
            chunks = [
                chunk.tobytes()
                for chunk in np.array_split(
                    state.astype(np.float32).ravel(), _STATE_CHUNKS
                )
            ]
            yield pa.record_batch(
                {
                    "chunk": range(len(chunks)),
                    "values": chunks,
                    "n": [n_examples] * len(chunks),
                }
            )

    def average_chunk(shard_chunks: pa.Table) -> pa.Table:
        # Sort so that floating-point summation is deterministic across runs.
        shard_chunks = shard_chunks.sort_by("values")
        values = [
            np.frombuffer(chunk, np.float32)
            for chunk in shard_chunks["values"].to_pylist()
        ]
        mean = np.average(values, axis=0, weights=shard_chunks["n"]).astype(np.float32)
        return pa.table(
            {"chunk": shard_chunks["chunk"][:1], "values": [mean.tobytes()]}
        )

    shard_states = shards.mapInArrow(
        train_shard, "chunk bigint, values binary, n bigint"
    )
    chunks = sorted(
        shard_states.groupBy("chunk")
        .applyInArrow(average_chunk, "chunk bigint, values binary")
        .collect()
    )
    state_bytes = b"".join(values for _, values in chunks)
    return (
        np.frombuffer(state_bytes, np.float32).reshape(start.shape) if chunks else start
    )
