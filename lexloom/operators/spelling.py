"""The spelling correction stage."""

from dataclasses import dataclass, replace

from lexloom.annotations import TOKEN, Layer, AnnotationFrame
from lexloom.functions import arrays, text
from lexloom.functions.sql import let
from lexloom.models.spelling import (
    SpellingModel,
    correction_key,
    deletion_keys,
    is_word,
    pair_key,
)
from lexloom.operators.base import Annotator

# Weight of a correction previously made by proofreaders, relative to an unseen one.
_KNOWN_CORRECTION_WEIGHT = 100


@dataclass(eq=False)
class SpellChecker(Annotator):
    """Replaces each out-of-vocabulary word with the known word one edit away that best fits the context.

    A candidate's support is its frequency times its bigram lift with each of the two adjacent words.
    If no candidate reaches ``min_support``, the token is treated as a new word and left unchanged.
    Corrections preserve the token's capitalization and span.
    """

    model: SpellingModel
    min_support: float = 2.0

    def build(self, frame: AnnotationFrame) -> Layer:
        tokens = frame.find(self.input_cols, TOKEN)
        words = frame.define(text.lowered(tokens.result))
        word_counts = frame.define(self.model.word_counts.values(frame, words))
        is_oov = f"get(counts, i) IS NULL AND {is_word('get(words, i)')}"
        oov_indices = frame.define(
            let(
                f"filter(sequence(0, size(words)), i -> {is_oov})",
                words=words,
                counts=word_counts,
            )
        )

        candidates = self._candidates(
            frame, frame.define(arrays.take_at(words, oov_indices))
        )
        indexed_candidates = frame.define(
            f"""flatten(zip_with({oov_indices}, {candidates}, (i, found) ->
            transform(found, word -> named_struct('i', i, 'word', word))))"""
        )
        scored = arrays.regroup(
            self._supported(frame, indexed_candidates, words, word_counts),
            arrays.sizes(candidates),
        )
        correction_expr = f"if(best.support >= {self.min_support}, {text.copy_case('best.word', 'token')}, token)"
        corrections = f"""zip_with({arrays.take_at(tokens.result, oov_indices)},
            transform({scored}, options -> array_max(options)), (token, best) -> {correction_expr})"""
        return replace(
            tokens,
            result=frame.define(
                arrays.replace_at(tokens.result, oov_indices, frame.define(corrections))
            ),
        )

    def _candidates(self, frame: AnnotationFrame, oov_words: str) -> str:
        """Find the known words one edit away from each word in ``oov_words``."""
        keys = frame.define(f"transform({oov_words}, word -> {deletion_keys('word')})")
        similar_words = frame.define(
            self.model.similar_words.values(frame, f"flatten({keys})")
        )
        transposed = "overlay(word PLACING reverse(substring(word, k, 2)) FROM k)"
        is_single_edit = f"""CASE levenshtein(word, other, 2)
            WHEN 1 THEN true WHEN 2 THEN exists(sequence(1, length(word)), k -> other = {transposed}) ELSE false END"""
        return frame.define(
            f"""zip_with({oov_words}, {arrays.regroup(similar_words, arrays.sizes(keys))}, (word, lists) ->
            filter(array_distinct(flatten(array_compact(lists))), other -> {is_single_edit}))"""
        )

    def _supported(
        self, frame: AnnotationFrame, candidates: str, words: str, word_counts: str
    ) -> str:
        """Score each candidate ``word`` at its token position ``i``, producing (support, word) structs."""
        keys = [
            "o.word",
            pair_key("get(words, o.i - 1)", "o.word"),
            pair_key("o.word", "get(words, o.i + 1)"),
            correction_key("words[o.i]", "o.word"),
        ]
        all_keys = let(
            f"flatten(transform({candidates}, o -> array({', '.join(keys)})))",
            words=words,
        )
        counts = frame.define(self.model.all_counts.values(frame, all_keys))
        unigram_count, left_count, right_count, correction_count = (
            f"coalesce(counts[{len(keys)} * j + {k}], 0)" for k in range(len(keys))
        )

        def lift(bigram_count: str, neighbor_idx: str) -> str:
            expected_count = f"{unigram_count} / {self.model.n_tokens} * coalesce(get(word_counts, {neighbor_idx}), 0)"
            return f"({bigram_count} + 0.5D) / ({expected_count} + 0.5D)"

        context_lift = f"{lift(left_count, 'o.i - 1')} * {lift(right_count, 'o.i + 1')}"
        support = f"{context_lift} * {unigram_count} * (1 + {_KNOWN_CORRECTION_WEIGHT} * {correction_count})"
        return let(
            f"transform({candidates}, (o, j) -> named_struct('support', {support}, 'word', o.word))",
            counts=counts,
            word_counts=word_counts,
        )
