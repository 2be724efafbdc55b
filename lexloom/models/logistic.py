"""Multinomial logistic regression, trained to convergence with L-BFGS on aggregated gradients.

Each iteration scans all examples, so the iteration count determines the training cost. In addition to the exact loss
and gradient, each pass therefore estimates a block-diagonal Hessian, which is used as a preconditioner. The feature
blocks are as wide as a fixed size budget allows. A model with few features fits in one block and takes about a dozen
Newton steps; a wider model needs more iterations, but its task results grow only linearly with the feature count.
"""

import math
from collections import deque
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lexloom.aggregates import sum_over_batches
from lexloom.functions.vectors import is_present
from lexloom.models.labels import NoExamplesError, collect_labels
from lexloom.storage import persisted

# Training has converged once the expected relative loss reduction of the next step falls below this value.
_TOLERANCE = 1e-6
_MAX_HESSIAN_VALUES = 1 << 20
# Approximate sample size for each batch's Hessian estimate. Rows are sampled by prediction uncertainty.
_HESSIAN_ROWS = 4096
# Scaling the diagonal by this factor keeps the Hessian positive definite despite rounding errors.
_ROUNDING_MARGIN = 1 + 1e-5
_LBFGS_HISTORY_SIZE = 20


class ConvergenceError(RuntimeError):
    """Raised when training does not converge within the maximum number of passes."""


class FitResult(NamedTuple):
    labels: list[str]
    weights: list[list[float]]
    bias: list[float]
    training_loss: float
    label_counts: list[int]


class _LossEvaluation(NamedTuple):
    coefficients: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit(
    examples: DataFrame,
    features: Callable[..., np.ndarray],
    penalty: float,
    max_passes: int,
    binary: bool = False,
) -> FitResult:
    """Fit a weight vector and a bias per label.

    With ``binary`` and exactly two labels, the first label's coefficients are fixed at zero.

    The first column of ``examples`` is the array ``labels``; examples with a null label are skipped.
    ``features`` converts a batch of the other columns to a matrix with one row per element of ``labels``.
    The loss is the mean log loss plus ``penalty`` times the squared weights; the bias is not regularised.
    """
    with persisted(examples):
        labels_df = examples.selectExpr("explode_outer(labels) AS label").filter(
            "label IS NOT NULL"
        )
        counts = dict(collect_labels(labels_df.groupBy("label").count()))
        if not counts:
            raise NoExamplesError()
        n_fixed = int(binary and len(counts) == 2)

        def evaluate_loss(coefficients: np.ndarray | int) -> _LossEvaluation:
            sum_batch = partial(
                _compute_batch_sums,
                features=features,
                names=list(counts),
                n_fixed=n_fixed,
                trial=coefficients,
            )
            means = sum_over_batches(examples, sum_batch) / sum(counts.values())
            return _apply_l2_penalty(
                means,
                coefficients,
                len(counts) - n_fixed,
                penalty,
                shifts_freely=not n_fixed,
            )

        best = _minimise(evaluate_loss, max_passes)
    coefficients = np.pad(best.coefficients, [(n_fixed, 0), (0, 0)])
    return FitResult(
        list(counts),
        coefficients[:, :-1].tolist(),
        coefficients[:, -1].tolist(),
        best.loss,
        [*counts.values()],
    )


def _block_shape(n_labels: int, n_features: int) -> tuple[int, int]:
    """Return the number of Hessian blocks and the number of features per block."""
    block_width = min(
        n_features, max(1, _MAX_HESSIAN_VALUES // (n_features * n_labels**2))
    )
    return math.ceil(n_features / block_width), block_width


def _split_feature_blocks(matrix: np.ndarray, n_labels: int) -> np.ndarray:
    """Reshape a (row, feature) matrix to (block, row, feature), left-padding the first block with zeros."""
    n_blocks, block_width = _block_shape(n_labels, matrix.shape[1])
    padded = np.pad(matrix, [(0, 0), (n_blocks * block_width - matrix.shape[1], 0)])
    return padded.reshape(len(matrix), n_blocks, block_width).swapaxes(0, 1)


def _compute_batch_sums(
    labels: pa.Array,
    *columns: pa.Array,
    features: Callable,
    names: list[str],
    n_fixed: int,
    trial: np.ndarray | int,
) -> np.ndarray | int:
    """Return a batch's feature matrix size, loss, gradient and Hessian blocks as one flat array."""
    labels = labels.flatten()
    if labels.null_count == len(labels):
        return 0
    x = features(*columns)[is_present(labels)]
    x = np.column_stack([x, np.ones(len(x))])
    one_hot = pc.index_in(labels.drop_null(), pa.array(names)).to_numpy()[
        :, None
    ] == np.arange(len(names))
    scores = np.pad(
        x @ np.full((len(names) - n_fixed, x.shape[1]), trial, float).T,
        [(0, 0), (n_fixed, 0)],
    )
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    probs = np.exp(scores)
    gradient = (probs - one_hot)[:, n_fixed:].T @ x
    hessian = _compute_hessian_blocks(x, probs[:, n_fixed:])
    return np.concatenate(
        [[x.size, -scores[one_hot].sum()], gradient.ravel(), hessian.ravel()]
    )


def _compute_hessian_blocks(x: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Estimate each block's Hessian, packed by unordered label pair and unordered feature pair.

    The Hessian is only used as a preconditioner, so single precision is sufficient.
    """
    variances, n_labels = probs * (1 - probs), probs.shape[1]
    uncertainty = variances.sum(axis=1) + 1e-12
    inclusion_probs = np.minimum(1, _HESSIAN_ROWS * uncertainty / uncertainty.sum())
    is_sampled = np.diff(np.round(np.cumsum(inclusion_probs)), prepend=0) > 0
    blocks = _split_feature_blocks(
        x[is_sampled] / np.sqrt(inclusion_probs[is_sampled, None]), n_labels
    ).astype(np.float32)
    probs, variances = (
        np.where(v[is_sampled] < 1e-12, 0, v[is_sampled]).astype(np.float32)
        for v in (probs, variances)
    )
    (_, n_rows, block_width), packed_blocks = blocks.shape, []
    for block in blocks:
        prob_weighted, variance_weighted = (
            (v[:, :, None] * block[:, None]).reshape(n_rows, n_labels * block_width)
            for v in (probs, variances)
        )
        hessian = (
            -(prob_weighted.T @ prob_weighted)
            .reshape(n_labels, block_width, n_labels, block_width)
            .swapaxes(1, 2)
        )
        hessian[np.diag_indices(n_labels)] = (variance_weighted.T @ block).reshape(
            n_labels, block_width, block_width
        )
        packed_blocks.append(
            hessian[np.triu_indices(n_labels)][:, *np.triu_indices(block_width)]
        )
    return np.stack(packed_blocks)


def _pair_numbers(size: int) -> np.ndarray:
    """Return a symmetric matrix that maps each (i, j) pair to its index in the packed upper triangle."""
    indices = np.zeros((size, size), int)
    indices[np.triu_indices(size)] = np.arange(math.comb(size + 1, 2))
    return np.maximum(indices, indices.T)


def _unpack_hessian(packed: np.ndarray, n_labels: int, block_width: int) -> np.ndarray:
    """Unpack ``_compute_hessian_blocks`` output into one matrix per block, with (label, feature) on both axes."""
    by_pairs = packed.reshape(
        -1, math.comb(n_labels + 1, 2), math.comb(block_width + 1, 2)
    )
    unpacked = by_pairs[
        :,
        _pair_numbers(n_labels)[:, None, :, None],
        _pair_numbers(block_width)[:, None],
    ]
    return unpacked.reshape(len(by_pairs), n_labels * block_width, -1)


def _apply_l2_penalty(
    means: np.ndarray,
    trial: np.ndarray | int,
    n_labels: int,
    penalty: float,
    shifts_freely: bool,
) -> _LossEvaluation:
    if not np.isfinite(means).all():
        raise ValueError("The training vectors hold values that are not finite")
    n_features = round(means[0])
    (_, block_width), trial = _block_shape(n_labels, n_features), np.full(
        (n_labels, n_features), trial, float
    )
    gradient, hessian = np.split(means[2:], [trial.size])
    ridge = np.append(np.full(n_features - 1, penalty), 0)
    hessian = _unpack_hessian(hessian, n_labels, block_width)
    diagonal = np.einsum("bii->bi", hessian)
    diagonal *= _ROUNDING_MARGIN
    diagonal += (
        np.tile(_split_feature_blocks(2 * ridge[None], n_labels)[:, 0], n_labels)
        + 1e-10
    )
    if shifts_freely:
        # Softmax is invariant to adding a constant to all biases, so penalise steps in that direction.
        hessian[-1, block_width - 1 :: block_width, block_width - 1 :: block_width] += 1
    loss = float(means[1] + (ridge * trial**2).sum())
    return _LossEvaluation(
        trial, loss, gradient.reshape(trial.shape) + 2 * ridge * trial, hessian
    )


def _compute_lbfgs_step(evaluation: _LossEvaluation, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion, using the Hessian blocks as the initial approximation."""
    step, alphas = evaluation.gradient, []
    for coef_delta, grad_delta in reversed(history):
        alphas.append(np.vdot(coef_delta, step) / np.vdot(coef_delta, grad_delta))
        step = step - alphas[-1] * grad_delta
    blocks = _split_feature_blocks(step, len(step))
    solved = np.linalg.solve(
        evaluation.curvature, blocks.reshape(len(blocks), -1, 1)
    ).reshape(blocks.shape)
    step = solved.swapaxes(0, 1).reshape(len(step), -1)[:, -step.shape[1] :]
    for coef_delta, grad_delta in history:
        step = (
            step
            + (
                alphas.pop()
                - np.vdot(grad_delta, step) / np.vdot(coef_delta, grad_delta)
            )
            * coef_delta
        )
    return step


def _minimise(
    evaluate_loss: Callable[[np.ndarray | int], _LossEvaluation], max_passes: int
) -> _LossEvaluation:
    best = evaluate_loss(0)
    # A single block covers the full Hessian, so L-BFGS history would only degrade the estimate.
    history = deque(maxlen=_LBFGS_HISTORY_SIZE if len(best.curvature) > 1 else 0)
    step = _compute_lbfgs_step(best, history)
    step_size = 1.0
    for _ in range(1, max_passes):
        slope = np.vdot(best.gradient, step)
        if slope / 2 <= max(_TOLERANCE * best.loss, 1e-10):
            return best
        trial = evaluate_loss(best.coefficients - step_size * step)
        if trial.loss > best.loss:
            step_size *= max(
                0.1,
                step_size * slope / (2 * (trial.loss - best.loss + step_size * slope)),
            )
            continue
        history.append(
            (trial.coefficients - best.coefficients, trial.gradient - best.gradient)
        )
        best = trial
        step = _compute_lbfgs_step(trial, history)
        step_size = 1.0
    raise ConvergenceError(
        f"The loss of {best.loss:.6g} was still falling after {max_passes} passes"
    )
