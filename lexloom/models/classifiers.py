"""Naive Bayes models for language detection, text classification and token tagging."""

from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexloom.annotations import TOKEN, Layer, AnnotationFrame
from lexloom.functions import arrays, text
from lexloom.functions.batches import BatchCall, to_list_array, list_lengths
from lexloom.functions.sql import let, quoted
from lexloom.functions.vectors import segment_sums
from lexloom.models.bayes import NaiveBayes

_CODE_POINT_BITS = 21


def _select_labelled_texts(df: DataFrame, text_col: str, label_col: str) -> DataFrame:
    return df.filter(text.has_text(quoted(text_col))).selectExpr(
        f"{quoted(label_col)} AS label", f"{quoted(text_col)} AS text"
    )


class LanguageProfiles(NaiveBayes):
    """Language detector based on character trigrams (Dunning, 1994)."""

    @staticmethod
    def features(document: str) -> str:
        return f"regexp_extract_all(concat(' ', lower({document}), ' '), '(?s)(?=(...)).', 1)"

    @classmethod
    def fit(cls, df: DataFrame, text_col: str, lang_col: str) -> Self:
        texts = _select_labelled_texts(df, text_col, lang_col)
        return cls.from_examples(
            texts.selectExpr("label", f"{cls.features('text')} AS features")
        )

    def log_scores(self, frame: AnnotationFrame, documents: str) -> BatchCall:
        """Score raw texts instead of feature lists. Each batch receives whole texts and extracts their trigrams."""
        padded = frame.define(
            f"transform({documents}, document -> concat(' ', lower(document), ' '))"
        )
        features = (
            f"flatten(transform({documents}, document -> {self.features('document')}))"
        )
        evidence = self._by_feature.values(
            frame, features, BatchCall(_extract_trigrams, (padded,), "array<string>")
        )
        return self._added_up(
            evidence, f"transform({padded}, document -> length(document) - 2)"
        )


def _extract_trigrams(documents: pa.Array) -> pa.Array:
    """Extract the character trigrams of all texts in each row. Only distinct trigrams are materialized as strings."""
    texts = documents.flatten().to_pylist()
    sizes = np.array([len(document) - 2 for document in texts], np.int64)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    starts = np.arange(sizes.sum()) + 2 * np.repeat(np.arange(len(texts)), sizes)
    packed = pa.array(
        sum(code_points[starts + n] << n * _CODE_POINT_BITS for n in range(3))
    ).dictionary_encode()
    unpacked = (
        packed.dictionary.to_numpy()[:, None] >> np.arange(3) * _CODE_POINT_BITS
    ) % (1 << _CODE_POINT_BITS)
    decoded = unpacked.astype("<u4").tobytes().decode("utf-32-le")
    distinct = pa.array(
        [decoded[start : start + 3] for start in range(0, len(decoded), 3)], pa.string()
    )
    return to_list_array(
        pa.DictionaryArray.from_arrays(packed.indices, distinct),
        segment_sums(sizes, list_lengths(documents)),
    )


class BagOfWords(NaiveBayes):
    """Text classifier that uses lowercased tokens as features."""

    @classmethod
    def fit(cls, df: DataFrame, text_col: str, label_col: str) -> Self:
        texts = _select_labelled_texts(df, text_col, label_col)
        return cls.from_examples(
            texts.selectExpr("label", f"{text.words('text')} AS features")
        )


class TokenLabelModel(NaiveBayes):
    """Token tagger whose features are the word, its suffixes and its neighbours, each combined with the token's case.

    Missing neighbours produce no feature, so a model trained on full sentences also works on
    short fragments, such as standalone entities.
    """

    @staticmethod
    def features(tokens: Layer) -> str:
        def neighbour_expr(prefix: str, j: str) -> str:
            return f"if(get(segments, {j}) = segments[i], concat('{prefix}', shape, get(words, {j})), NULL)"

        token_features = f"""array_compact(array(
            concat('w', shape, words[i]),
            concat('3', shape, right(words[i], 3)),
            concat('2', shape, right(words[i], 2)),
            {neighbour_expr('<', 'i - 1')},
            {neighbour_expr('>', 'i + 1')}))"""
        return let(
            f"transform(zip_with(tokens, words, (t, w) -> if(t = w, 'x', 'X')), (shape, i) -> {token_features})",
            tokens=tokens.result,
            segments=tokens.segment,
            words=text.lowered("tokens"),
        )

    @classmethod
    def fit(cls, frame: AnnotationFrame, token_col: str, tags_col: str) -> Self:
        """Fit on the tag arrays in ``tags_col``, using only rows with exactly one tag per token."""
        tokens = frame.find([token_col], TOKEN)
        tags = frame.column(tags_col)
        aligned_tags = f"if(size({tags}) = size({tokens.result}), {tags}, array())"
        return cls.from_examples(
            arrays.unnest(
                frame.df, [], "i", label=aligned_tags, features=cls.features(tokens)
            )
        )
