"""Stages that compute embeddings for tokens, sentences and documents."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa

from lexloom.annotations import (
    DOCUMENT,
    SENTENCE_EMBEDDINGS,
    TOKEN,
    WORD_EMBEDDINGS,
    Layer,
    AnnotationFrame,
)
from lexloom.functions import arrays, text, vectors
from lexloom.functions.batches import list_lengths, run_starts
from lexloom.models.embeddings import WordVectors
from lexloom.operators.base import Annotator

_NEIGHBOUR_WEIGHT = 0.25


@dataclass(eq=False)
class WordEmbeddings(Annotator):
    """Looks up each token's static word vector, using zeros for out-of-vocabulary words."""

    model: WordVectors
    case_sensitive: bool = False

    is_scratch = True

    def build(self, frame: AnnotationFrame) -> Layer:
        tokens = frame.find(self.input_cols, TOKEN)
        words = tokens.result if self.case_sensitive else text.lowered(tokens.result)
        embeddings = self.model.by_word.values(frame, words).then(
            partial(_embed_static, dimension=self.model.dimension),
            vectors.FLOAT_EMBEDDINGS,
        )
        return replace(
            tokens,
            kind=WORD_EMBEDDINGS,
            embeddings=embeddings,
            storage_ref=self.model.storage_ref,
        )


def _embed_static(found: pa.Array, *, dimension: int) -> pa.Array:
    flat_vectors = found.flatten()
    matrix = vectors.to_matrix(flat_vectors, dimension).astype(np.float32, copy=False)
    return vectors.to_embeddings(
        matrix, vectors.is_present(flat_vectors), list_lengths(found)
    )


@dataclass(eq=False)
class ContextualEmbeddings(Annotator):
    """Computes token embeddings that also depend on the adjacent tokens in the sentence.

    Each embedding is the word's static vector plus the weighted previous and next vectors, circularly
    shifted by different amounts to distinguish left from right context. An out-of-vocabulary word falls
    back to the mean vector of words with the same suffix. The output is a separate embedding space,
    identified by ``storage_ref``, which defaults to the model's.
    """

    model: WordVectors
    case_sensitive: bool = False
    storage_ref: str | None = None

    def build(self, frame: AnnotationFrame) -> Layer:
        tokens = frame.find(self.input_cols, TOKEN)
        words = tokens.result if self.case_sensitive else text.lowered(tokens.result)
        embeddings = self.model.by_word_or_ending.values(frame, words).then(
            partial(_embed_contextual, dimension=self.model.dimension),
            vectors.FLOAT_EMBEDDINGS,
            tokens.segment,
        )
        storage_ref = self.storage_ref or self.model.storage_ref
        return replace(
            tokens, kind=WORD_EMBEDDINGS, embeddings=embeddings, storage_ref=storage_ref
        )


def _embed_contextual(
    found: pa.Array, segments: pa.Array, *, dimension: int
) -> pa.Array:
    static_vectors, n_known = vectors.from_embeddings(found, dimension)
    starts = run_starts(segments)
    left_context = np.roll(
        vectors.previous_rows(static_vectors, starts), dimension // 3, axis=1
    )
    right_context = np.roll(
        vectors.next_rows(static_vectors, starts), 2 * dimension // 3, axis=1
    )
    contextual_vectors = static_vectors + _NEIGHBOUR_WEIGHT * (
        left_context + right_context
    )
    return vectors.to_embeddings(
        contextual_vectors.astype(np.float32, copy=False), n_known, list_lengths(found)
    )


@dataclass(eq=False)
class SentenceEmbeddings(Annotator):
    """Mean-pools the in-vocabulary word vectors of each document or sentence, using zeros if there are none.

    To downweight frequent words, pass a model from ``WordVectors.weighted_by_rarity``.
    """

    model: WordVectors

    def build(self, frame: AnnotationFrame) -> Layer:
        documents = frame.find(self.input_cols, DOCUMENT)
        words = frame.define(
            f"transform({documents.result}, document -> {text.words('document')})"
        )
        embeddings = self.model.by_word.values(frame, f"flatten({words})").then(
            partial(vectors.pool, dimension=self.model.dimension, mean=True),
            vectors.DOUBLE_EMBEDDINGS,
            arrays.sizes(words),
        )
        return replace(
            documents,
            kind=SENTENCE_EMBEDDINGS,
            embeddings=embeddings,
            storage_ref=self.model.storage_ref,
        )
