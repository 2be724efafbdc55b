"""NumPy kernels that operate on the vectors in an Arrow batch.

An *embedding* is a struct with a ``vector`` and ``known``, the number of its input words that are
in the model's vocabulary. Each row holds a list of embeddings, one per token or document.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from lexloom.functions.batches import to_list_array, list_lengths, to_struct_array

FLOAT_EMBEDDINGS = "array<struct<vector: array<float>, known: int>>"
DOUBLE_EMBEDDINGS = "array<struct<vector: array<double>, known: int>>"
PREDICTIONS = "array<struct<label: string, confidence: double, known: int>>"


def to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert ``vectors`` to a matrix with one row per vector, filling nulls with zeros."""
    valid_rows = (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors) - vectors.null_count, dimension)
    )
    if not vectors.null_count:
        return valid_rows
    matrix = np.zeros((len(vectors), dimension), dtype=valid_rows.dtype)
    matrix[is_present(vectors)] = valid_rows
    return matrix


def is_present(values: pa.Array) -> np.ndarray:
    return values.is_valid().to_numpy(zero_copy_only=False)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_embeddings(
    matrix: np.ndarray, n_known: np.ndarray, row_sizes: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        to_struct_array(vector=from_matrix(matrix), known=n_known.astype(np.int32)),
        row_sizes,
    )


def from_embeddings(
    embeddings: pa.Array, dimension: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``embeddings`` into a matrix and in-vocabulary word counts, filling nulls with zeros."""
    vectors, n_known = embeddings.flatten().flatten()
    return (
        to_matrix(vectors, dimension or list_lengths(vectors).max(initial=0)),
        n_known.fill_null(0).to_numpy(),
    )


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of rows in double precision. Empty segments sum to zero."""
    sums = np.zeros((len(sizes), *values.shape[1:]))
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(sizes) - sizes)[non_empty], dtype=np.float64
    )
    return sums


def pool(
    vectors: pa.Array, group_sizes: pa.Array, *, dimension: int, mean: bool
) -> pa.ListArray:
    """Sum-pool or mean-pool each group of a row's vectors into one embedding, ignoring nulls."""
    flat_vectors = vectors.flatten()
    sizes = group_sizes.flatten().to_numpy()
    n_known = segment_sums(is_present(flat_vectors), sizes).astype(np.int64)
    sums = segment_sums(
        flat_vectors.flatten().to_numpy().reshape(n_known.sum(), dimension), n_known
    )
    if mean:
        sums /= np.maximum(n_known, 1)[:, None]
    return to_embeddings(sums, n_known, list_lengths(group_sizes))


def previous_rows(matrix: np.ndarray, sentence_starts: np.ndarray) -> np.ndarray:
    """Return the previous row for each row (lag), with zeros at the start of a sentence."""
    shifted = np.roll(matrix, 1, axis=0)
    shifted[sentence_starts] = 0
    return shifted


def next_rows(matrix: np.ndarray, sentence_starts: np.ndarray) -> np.ndarray:
    """Return the next row for each row (lead), with zeros at the end of a sentence."""
    shifted = np.roll(matrix, -1, axis=0)
    shifted[np.roll(sentence_starts, -1)] = 0
    return shifted


def linear_scores(
    matrix: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Compute a score per row and class. Unlike BLAS, ``einsum`` rounds a row identically in any batch."""
    return np.einsum("ij,kj->ik", matrix.astype(np.float64, copy=False), weights) + bias


def to_predictions(
    scores: np.ndarray,
    labels: Sequence[str],
    n_known: np.ndarray,
    row_sizes: np.ndarray,
) -> pa.ListArray:
    """Return the top label and its softmax probability for each row of ``scores``. Ties go to the first label."""
    confidence = 1 / np.exp(
        scores - scores.max(axis=1, keepdims=True), dtype=np.float64
    ).sum(axis=1)
    label = pa.array(labels, pa.string()).take(scores.argmax(axis=1))
    return to_list_array(
        to_struct_array(label=label, confidence=confidence, known=n_known), row_sizes
    )


def decide(embeddings: pa.Array, *, labels: Sequence[str]) -> pa.ListArray:
    """Build predictions from embeddings whose vectors already hold one score per label."""
    scores, n_known = from_embeddings(embeddings, len(labels))
    return to_predictions(scores, labels, n_known, list_lengths(embeddings))
