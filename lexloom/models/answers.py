"""Extractive question answering: score context sentences and locate answer spans within them."""

from dataclasses import replace
from itertools import product, starmap
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from lexloom.annotations import DOCUMENT, TOKEN, Layer, AnnotationFrame
from lexloom.functions import arrays, text
from lexloom.functions.batches import (
    BatchCall,
    to_list_array,
    list_lengths,
    run_starts,
    create_small_df,
)
from lexloom.functions.sql import let
from lexloom.models.bayes import NaiveBayes
from lexloom.models.store import ModelStore
from lexloom.operators.documents import split_documents

START = "start"
INSIDE = "inside"
OUTSIDE = "outside"

# Feature templates. Each concatenates its name with the question prefix and/or token attributes at relative offsets.
_OPENING = "opening"
_FEATURES = {
    "shape": [_OPENING, ("shapes", 0)],
    "shapes": [("shapes", -1), ("shapes", 0), ("shapes", 1)],
    "form": [("forms", 0), ("forms", -1)],
    "before": [_OPENING, ("forms", -1)],
    "after": [_OPENING, ("forms", 1)],
    "further": [_OPENING, ("forms", -2), ("forms", -1)],
}


class AnswerSpans(NaiveBayes):
    """Tags tokens as the start, inside or outside of an answer span, based on question type and token context."""

    @staticmethod
    def features(question_words: str, tokens: Layer) -> str:
        """Return a SQL expression that computes ``_FEATURES`` for each token."""

        def attribute_at(attribute: str, offset: int) -> str:
            j = f"i + {offset}"
            return (
                f"if(get(sentences, {j}) = sentences[i], get({attribute}, {j}), '|')"
                if offset
                else f"{attribute}[i]"
            )

        def feature_expr(name: str, parts: list) -> str:
            return f"concat_ws(' ', '{name}', {', '.join(part if part == _OPENING else attribute_at(*part) for part in parts)})"

        token_features = f"array({', '.join(starmap(feature_expr, _FEATURES.items()))})"
        return _bind_token_attributes(
            f"transform(shapes, (shape, i) -> {token_features})", question_words, tokens
        )

    def token_scores(
        self, frame: AnnotationFrame, question_words: str, tokens: Layer
    ) -> BatchCall:
        """Compute ``log_scores`` for each token's features.

        Feature strings are many times larger than the text, so each batch receives only the token attributes and
        builds the strings one slice at a time.
        """
        attributes = _bind_token_attributes(
            "struct(opening, sentences, shapes, forms)", question_words, tokens
        )
        batch_features = BatchCall(
            _build_feature_strings, (frame.define(attributes),), "array<string>"
        )
        evidence = self._by_feature.values(
            frame, f"flatten({self.features(question_words, tokens)})", batch_features
        )
        return self._added_up(
            evidence, f"array_repeat({len(_FEATURES)}, size({tokens.result}))"
        )

    @classmethod
    def fit(
        cls,
        frame: AnnotationFrame,
        question_col: str,
        context_col: str,
        answer_col: str,
    ) -> Self:
        """Fit on rows whose labelled answer (a plain column) occurs within a sentence of the context.

        If several sentences contain the answer, the one most relevant to the question is used.
        """
        question_words, sentences = score_sentences(frame, question_col, context_col)
        answer = frame.define(f"nullif(trim({frame.column(answer_col)}), '')")
        answer_offsets = frame.define(
            f"""zip_with({sentences.result}, {sentences.begin},
            (sentence, origin) -> origin + nullif(instr(sentence, {answer}), 0) - 1)"""
        )
        candidates = replace(
            sentences, metadata={**sentences.metadata, "mark": answer_offsets}
        )
        scores = f"zip_with({answer_offsets}, {sentences.metadata['relevance']}, (mark, fit) -> if(mark IS NULL, NULL, fit))"
        is_best_match = frame.define(
            let(
                "transform(fits, fit -> fit = best)",
                fits=scores,
                best="array_max(fits)",
            )
        )
        tokens = split_documents(
            frame,
            frame.filtered(candidates, is_best_match, "flag -> flag"),
            text.TOKEN,
            TOKEN,
        )
        labels = f"""zip_with({tokens.begin}, {tokens.metadata['mark']}, (begin, mark) -> CASE
            WHEN begin = mark THEN '{START}'
            WHEN begin > mark AND begin < mark + length({answer}) THEN '{INSIDE}'
            ELSE '{OUTSIDE}' END)"""
        labels = let(
            f"if(array_contains(labels, '{START}'), labels, array())", labels=labels
        )
        return cls.from_examples(
            arrays.unnest(
                frame.df,
                [],
                "i",
                label=labels,
                features=cls.features(question_words, tokens),
            )
        )

    @classmethod
    def untrained(cls, spark: SparkSession) -> Self:
        """Build a heuristic model that needs no labelled answers and favours names or numbers not in the question."""

        def score_shape(prev_shape: str, shape: str) -> list[float]:
            if shape in ("X", "0"):
                return [2.0, 0.0, 0.0] if shape == prev_shape else [0.0, 0.0, 3.0]
            return (
                [0.0, 0.0, 2.0]
                if shape == "x" and prev_shape.endswith("?")
                else [0.0, 0.0, 0.0]
            )

        shapes = ["X", "x", "0", "X?", "x?", "0?", "|"]
        rows = [
            (f"shapes {a} {b} {c}", score_shape(a, b))
            for a, b, c in product(shapes, repeat=3)
        ]
        return cls(
            [INSIDE, OUTSIDE, START],
            [0.0, 1.0, 0.0],
            create_small_df(spark, rows, "feature string, scores array<float>"),
        )

    @classmethod
    def from_store_tables(cls, store: ModelStore, name: str, lang: str) -> Self | None:
        return cls.untrained(store.spark) if name == "untrained" else None


def _bind_token_attributes(body: str, question_words: str, tokens: Layer) -> str:
    """Bind ``opening`` (the question prefix) and per-token ``sentences``, ``shapes`` and ``forms`` in the SQL ``body``.

    Names and numbers are replaced by their word shape so that the model generalizes to unseen ones.
    """
    shape = r"CASE WHEN token RLIKE '^\\p{N}' THEN '0' WHEN token != lower(token) THEN 'X' ELSE 'x' END"
    return let(
        body,
        asked=question_words,
        opening="array_join(slice(asked, 1, 2), ' ')",
        tokens=tokens.result,
        sentences=tokens.sentence,
        shapes=f"transform(tokens, token -> concat({shape}, if(array_contains(asked, lower(token)), '?', '')))",
        forms="zip_with(tokens, shapes, (token, shape) -> if(startswith(shape, 'x'), token, shape))",
    )


def _build_feature_strings(rows: pa.Array) -> pa.Array:
    """Build a flat list of ``_FEATURES`` strings, in token order, for each (opening, sentences, shapes, forms) row."""
    prefixes, sentences, shapes, forms = rows.flatten()
    sizes = list_lengths(shapes)
    segments = np.cumsum(run_starts(sentences))
    attributes = {"shapes": shapes, "forms": forms}
    prefix = prefixes.take(np.repeat(np.arange(len(rows)), sizes))

    def attribute_at(attribute: str, offset: int) -> pa.Array:
        indices = np.arange(len(segments)) + offset
        out_of_bounds = (
            (indices < 0)
            | (indices >= len(segments))
            | (np.roll(segments, -offset) != segments)
        )
        return (
            attributes[attribute]
            .flatten()
            .take(pa.array(indices, mask=out_of_bounds))
            .fill_null("|")
        )

    columns = [
        pc.binary_join_element_wise(
            name,
            *(prefix if part == _OPENING else attribute_at(*part) for part in parts),
            " ",
        )
        for name, parts in _FEATURES.items()
    ]
    token_order = (
        np.arange(len(columns) * len(segments)).reshape(len(columns), -1).T.ravel()
    )
    return to_list_array(
        pa.concat_arrays(columns).take(token_order), sizes * len(columns)
    )


def score_sentences(
    frame: AnnotationFrame, question_col: str, context_col: str
) -> tuple[str, Layer]:
    """Return the question words and all context sentences, each with a ``relevance`` score of at most 1.

    Words shared with the question are weighted by inverse sentence frequency within the context.
    A missing or empty question yields no sentences.
    """
    question = frame.find([question_col], DOCUMENT)
    context = frame.find([context_col], DOCUMENT)
    question_words = frame.define(text.words(f"array_join({question.result}, ' ')"))
    n_question_words = frame.define(
        f"array_repeat(size({question_words}), size({context.result}))"
    )
    context = frame.filtered(context, n_question_words, "n -> n > 0")
    sentences = split_documents(frame, context, text.sentence_pattern(), DOCUMENT)
    relevance = let(
        "transform(scores, score -> (score + 1e-9) / (best + 1e-9))",
        asked=f"array_distinct({question_words})",
        shared=f"transform({sentences.result}, sentence -> array_intersect(asked, {text.words('sentence')}))",
        weights="""map_from_arrays(asked, transform(asked, word ->
            log1p(size(shared) / (size(filter(shared, words -> array_contains(words, word))) + 1e-9))))""",
        scores="transform(shared, words -> aggregate(words, 0D, (score, word) -> score + weights[word]))",
        best="array_max(scores)",
    )
    metadata = {
        "sentence": frame.define(arrays.positions(sentences.result)),
        "relevance": frame.define(relevance),
    }
    return question_words, replace(sentences, metadata=metadata)
