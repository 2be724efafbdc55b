"""Text and token classification stages, and scoring for plain vector columns."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexloom.annotations import (
    CATEGORY,
    DOCUMENT,
    LANGUAGE,
    NAMED_ENTITY,
    SENTENCE_EMBEDDINGS,
    TOKEN,
    WORD_EMBEDDINGS,
    Layer,
    AnnotationFrame,
)
from lexloom.functions import text, vectors
from lexloom.functions.batches import BatchCall, to_list_array, list_lengths, run_starts
from lexloom.functions.sql import quoted
from lexloom.models.classifiers import BagOfWords, LanguageProfiles, TokenLabelModel
from lexloom.models.linear import LinearClassifier, window_features
from lexloom.operators.base import Annotator
from lexloom.operators.tokens import group_by_document


def attach_predictions(
    frame: AnnotationFrame, spans: Layer, kind: str, predictions: BatchCall
) -> Layer:
    """Return a layer over ``spans`` with the predicted labels as results.

    The metadata holds ``confidence`` and ``known``, the number of words or features the prediction is based on.
    """
    predicted = frame.define(predictions)
    metrics = {
        key: frame.define(f"{predicted}.{key}") for key in ("confidence", "known")
    }
    return Layer(
        kind,
        frame.define(f"{predicted}.label"),
        spans.begin,
        spans.end,
        metrics | spans.metadata | metrics,
    )


@dataclass(eq=False)
class LanguageDetector(Annotator):
    """Labels each document with its most likely language."""

    model: LanguageProfiles

    def build(self, frame: AnnotationFrame) -> Layer:
        documents = frame.find(self.input_cols, DOCUMENT)
        return attach_predictions(
            frame, documents, LANGUAGE, self.model.predict(frame, documents.result)
        )


@dataclass(eq=False)
class SequenceClassifier(Annotator):
    """Classifies each document based on the tokens it contains."""

    model: BagOfWords

    def build(self, frame: AnnotationFrame) -> Layer:
        documents = frame.find(self.input_cols, DOCUMENT)
        tokens = frame.find(self.input_cols, TOKEN)
        words = group_by_document(
            documents, tokens, frame.define(text.lowered(tokens.result))
        )
        return attach_predictions(
            frame, documents, CATEGORY, self.model.predict(frame, words)
        )


@dataclass(eq=False)
class SentimentClassifier(Annotator):
    """Labels each sentence embedding using a linear classifier built for the same embedding space."""

    model: LinearClassifier

    def build(self, frame: AnnotationFrame) -> Layer:
        texts = frame.find(self.input_cols, SENTENCE_EMBEDDINGS)
        self.model.check_space(texts)
        classify = partial(_classify, model=self.model)
        return attach_predictions(
            frame, texts, CATEGORY, texts.embeddings.then(classify, vectors.PREDICTIONS)
        )


def _classify(embeddings: pa.Array, *, model: LinearClassifier) -> pa.Array:
    matrix, n_known = vectors.from_embeddings(embeddings, model.dimension)
    return vectors.to_predictions(
        model.scores(matrix), model.labels, n_known, list_lengths(embeddings)
    )


@dataclass(eq=False)
class NerTagger(Annotator):
    """Tags each token as ``O``, ``B-X`` or ``I-X`` from its embedding, where ``I-X`` only follows type X.

    The classifier's labels may be BIO tags or unprefixed types; with the latter, consecutive tokens of one
    type form one entity. A classifier without a context window tags out-of-vocabulary words as ``O``.
    """

    model: LinearClassifier

    def build(self, frame: AnnotationFrame) -> Layer:
        tokens = frame.find(self.input_cols, WORD_EMBEDDINGS)
        self.model.check_space(tokens)
        tags = frame.define(
            tokens.embeddings.then(
                partial(_tag, model=self.model), "array<string>", tokens.segment
            )
        )
        return replace(
            tokens, kind=NAMED_ENTITY, result=tags, embeddings=None, storage_ref=None
        )


def _tag(
    embeddings: pa.Array, segments: pa.Array, *, model: LinearClassifier
) -> pa.Array:
    matrix, n_known = vectors.from_embeddings(embeddings, model.dimension)
    starts = run_starts(segments)
    features = (
        window_features(matrix, n_known, starts, model.flags_unknown)
        if model.windowed
        else matrix
    )
    label_ids = model.scores(features).argmax(axis=1)
    return to_list_array(
        to_valid_bio_tags(
            model.labels, label_ids, (n_known > 0) | model.windowed, starts
        ),
        list_lengths(embeddings),
    )


def to_valid_bio_tags(
    labels: list[str], label_ids: np.ndarray, is_known: np.ndarray, starts: np.ndarray
) -> pa.Array:
    """Convert ``label_ids`` to valid BIO tags. Entities never cross the segment boundaries marked in ``starts``."""
    label_types = [
        label[2:] if label[:2] in ("B-", "I-") else label for label in labels
    ]
    types = ["O", *sorted(set(label_types) - {"O"})]
    token_types = (
        np.array([types.index(name) for name in label_types])[label_ids] * is_known
    )
    is_entity_start = (
        starts
        | np.char.startswith(labels, "B-")[label_ids]
        | (token_types != np.roll(token_types, 1))
    )
    tags = pa.array(
        [
            name if name == "O" else prefix + name
            for name in types
            for prefix in ("I-", "B-")
        ]
    )
    return tags.take(2 * token_types + is_entity_start)


@dataclass(eq=False)
class TokenClassifier(Annotator):
    """Labels each token directly from text features, without word embeddings."""

    model: TokenLabelModel

    def build(self, frame: AnnotationFrame) -> Layer:
        tokens = frame.find(self.input_cols, TOKEN)
        return attach_predictions(
            frame,
            tokens,
            NAMED_ENTITY,
            self.model.predict(frame, self.model.features(tokens)),
        )


def score_vectors(
    df: DataFrame, vector_col: str, model: LinearClassifier, batch_size: int = 4096
) -> DataFrame:
    """Score a plain array column in batches of ``batch_size`` rows, adding ``predicted`` and ``confidence``.

    Both are null if the vector is null, has the wrong length or contains a null or non-finite value.
    """
    if batch_size < 1:
        raise ValueError("The batch size must be positive")
    vector = quoted(vector_col)
    classify = partial(_classify, model=model)
    is_valid = f"size({vector}) = {model.dimension} AND forall({vector}, v -> coalesce(abs(v) < double('inf'), false))"
    embeddings = (
        f"if({is_valid}, array(named_struct('vector', {vector}, 'known', 1)), array())"
    )

    def classify_in_batches(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                classify(rows.slice(i, batch_size))
                for i in range(0, len(rows), batch_size)
            ]
        )

    scored_df = BatchCall(
        classify_in_batches, (embeddings,), vectors.PREDICTIONS
    ).add_to(df, "_scored")
    return scored_df.selectExpr(
        *map(quoted, df.columns),
        "get(_scored, 0).label AS predicted",
        "get(_scored, 0).confidence AS confidence",
    )
