"""Linear classifiers over text and token embeddings."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from lexloom.annotations import (
    SENTENCE_EMBEDDINGS,
    WORD_EMBEDDINGS,
    Layer,
    AnnotationFrame,
)
from lexloom.functions import vectors
from lexloom.functions.batches import run_starts
from lexloom.functions.sql import literal
from lexloom.models import logistic
from lexloom.models.embeddings import WordVectors
from lexloom.models.labels import collect_labels
from lexloom.models.store import Model, ModelStore
from lexloom.storage import checkpoint

MAX_PASSES = 1000


@dataclass(frozen=True)
class LinearClassifier(Model):
    """Linear classifier over the embedding space ``storage_ref``, with one ``weights`` row and ``bias`` per label.

    Labels are sorted in code point order, so ties resolve to the smallest label. A ``windowed``
    classifier takes a token and its two neighbours as input; ``flags_unknown`` adds an
    out-of-vocabulary (OOV) flag for each of the three.
    """

    labels: list[str]
    weights: list[list[float]]
    bias: list[float]
    storage_ref: str
    windowed: bool = False
    flags_unknown: bool = True
    training_loss: float | None = None
    label_counts: list[int] | None = None

    @classmethod
    def from_store_tables(cls, store: ModelStore, name: str, lang: str) -> Self | None:
        if store.vectors is None:
            return None
        rows = collect_labels(
            store.vectors.filter(f"model_name = {literal(name)}").selectExpr(
                "entry AS label", "*"
            )
        )
        if not rows:
            return None
        return cls(
            labels=[row.label for row in rows],
            weights=[row.weights for row in rows],
            bias=[row.bias or 0.0 for row in rows],
            storage_ref=rows[0].storage_ref,
        )

    @property
    def n_examples(self) -> int:
        return sum(self.label_counts or [])

    @property
    def dimension(self) -> int:
        """The expected dimension of the input embeddings."""
        return (
            len(self.weights[0]) // 3 - self.flags_unknown
            if self.windowed
            else len(self.weights[0])
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return one score per row and label. Results do not depend on how the rows are batched."""
        return vectors.linear_scores(
            features, np.array(self.weights), np.array(self.bias)
        )

    # Keep the type hint quoted: this class is serialized to tasks by value, along with any class in an unquoted hint.
    def check_space(self, embeddings: "Layer | WordVectors") -> None:
        """Raise ValueError for vectors from a different embedding space, whose scores would be meaningless."""
        if embeddings.storage_ref != self.storage_ref:
            raise ValueError(
                f"The classifier expects vectors of the space {self.storage_ref!r}, not {embeddings.storage_ref!r}"
            )


def window_features(
    matrix: np.ndarray, known: np.ndarray, starts: np.ndarray, flags_unknown: bool
) -> np.ndarray:
    """Concatenate the previous, current and next vectors for each token, each with an optional OOV flag."""
    current = np.column_stack([matrix, known == 0]) if flags_unknown else matrix
    return np.hstack(
        [
            vectors.previous_rows(current, starts),
            current,
            vectors.next_rows(current, starts),
        ]
    )


def fit_document_classifier(
    frame: AnnotationFrame,
    embeddings_col: str,
    label_col: str,
    id_col: str | None = None,
    penalty: float = 0.00005,
) -> LinearClassifier:
    """Fit a classifier for ``label_col`` to convergence, using labelled texts with at least one in-vocabulary word.

    If ``id_col`` is given, rows are deduplicated on ID, label and embeddings.
    """
    layer = frame.find([embeddings_col], SENTENCE_EMBEDDINGS)
    embeddings = frame.define(layer.embeddings)
    label = f"CAST({frame.column(label_col)} AS STRING)"
    columns = {
        "labels": f"transform({embeddings}.known, n -> if(n > 0, {label}, NULL))",
        "embeddings": embeddings,
    }
    if id_col:
        examples = checkpoint(frame.select(id_col, **columns).distinct().drop(id_col))
    else:
        examples = frame.select(**columns)
    fitted = logistic.fit(
        examples,
        lambda batch: vectors.from_embeddings(batch)[0],
        penalty,
        MAX_PASSES,
        binary=True,
    )
    return LinearClassifier(**fitted._asdict(), storage_ref=layer.storage_ref)


def fit_token_tagger(
    frame: AnnotationFrame,
    embeddings_col: str,
    tags_col: str,
    penalty: float = 0.00001,
    max_passes: int = MAX_PASSES,
    flags_unknown: bool = True,
) -> LinearClassifier:
    """Fit a tagger for the array column ``tags_col`` on windows of token vectors, using rows with one tag per token.

    Training runs until the loss converges and raises if that takes more than ``max_passes``. Vectors
    are looked up again on each pass, which is cheaper than materializing one per token.
    """
    layer = frame.find([embeddings_col], WORD_EMBEDDINGS)
    tags = frame.column(tags_col)
    features = layer.embeddings.then(
        lambda batch, segments: window_features(
            *vectors.from_embeddings(batch), run_starts(segments), flags_unknown
        ),
        "array<array<float>>",
        layer.segment,
    )
    aligned_tags = f"if(size({tags}) = size({layer.result}), {tags}, array_repeat(NULL, size({layer.result})))"
    examples = frame.select(
        labels=aligned_tags,
        **{f"input{n}": sql for n, sql in enumerate(features.arguments)},
    )
    fitted = logistic.fit(examples, features.function, penalty, max_passes)
    return LinearClassifier(
        **fitted._asdict(),
        storage_ref=layer.storage_ref,
        windowed=True,
        flags_unknown=flags_unknown,
    )
