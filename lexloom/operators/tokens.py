"""Tokenization and token transformation stages. Transformed tokens keep their original spans."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from lexloom.annotations import DOCUMENT, TOKEN, Layer, AnnotationFrame
from lexloom.functions import porter, text
from lexloom.functions.batches import BatchCall, map_distinct
from lexloom.functions.sql import let, literal
from lexloom.joins import Lookup
from lexloom.models.lexicon import LemmaDictionary, StopWords
from lexloom.operators.base import Annotator, Stage, annotate, as_list
from lexloom.operators.documents import (
    DocumentAssembler,
    SentenceDetector,
    split_documents,
)


@dataclass(eq=False)
class Tokenizer(Annotator):
    """Splits documents, sentences or chunk documents into words, numbers and individual symbols."""

    is_scratch = True

    def build(self, frame: AnnotationFrame) -> Layer:
        return split_documents(
            frame, frame.find(self.input_cols, DOCUMENT), text.TOKEN, TOKEN
        )


def tokenize_text(
    df: DataFrame, text_col: str, *stages: Stage, by_sentence: bool = False
) -> AnnotationFrame:
    """Add the ``document``, optional ``sentence`` and ``token`` layers, then apply ``stages``."""
    initial_stages = [DocumentAssembler(text_col, "document")]
    if by_sentence:
        initial_stages.append(SentenceDetector("document", "sentence"))
    return annotate(
        df,
        [*initial_stages, Tokenizer(initial_stages[-1].output_col, "token"), *stages],
    )


def group_by_document(documents: Layer, tokens: Layer, values: str) -> str:
    """Build SQL that groups per-token ``values`` by document, using one sort of token starts and document ends."""
    events = f"sort_array(concat(transform({tokens.begin}, p -> 2L * p), transform({documents.end}, p -> 2L * p + 1)))"
    end_indices = (
        f"array_compact(transform({events}, (event, i) -> if(event % 2 = 1, i, NULL)))"
    )
    offset = "coalesce(get(totals, i - 1), 0)"
    grouped = let(
        f"transform(totals, (total, i) -> slice(items, {offset} + 1, total - {offset}))",
        items=values,
        totals=f"transform({end_indices}, (position, i) -> position - i)",
    )
    return f"if(size({documents.result}) = 1, array({values}), {grouped})"


@dataclass(eq=False)
class Normalizer(Annotator):
    """Lowercases tokens, removes matches of ``cleanup_patterns`` and drops any resulting empty tokens."""

    lowercase: bool = True
    cleanup_patterns: Sequence[str] = ()

    def build(self, frame: AnnotationFrame) -> Layer:
        tokens = frame.find(self.input_cols, TOKEN)
        cleaned = "lower(token)" if self.lowercase else "token"
        for pattern in as_list(self.cleanup_patterns):
            cleaned = f"regexp_replace({cleaned}, {literal(pattern)}, '')"
        tokens = replace(
            tokens,
            result=frame.define(f"transform({tokens.result}, token -> {cleaned})"),
        )
        if not self.cleanup_patterns:
            return tokens
        return frame.filtered(tokens, tokens.result, "token -> token != ''")


@dataclass(eq=False)
class StopWordsCleaner(Annotator):
    """Removes stop words, leaving other tokens unchanged."""

    model: StopWords
    case_sensitive: bool = False

    def build(self, frame: AnnotationFrame) -> Layer:
        tokens = frame.find(self.input_cols, TOKEN)
        key_expr, key_col = (
            ("word", "word") if self.case_sensitive else ("lower(word)", "lowered")
        )
        inline_rows = self.model.short_list
        if inline_rows is None:
            lookup = Lookup(
                self.model.spellings.select(key_col)
                .distinct()
                .selectExpr(key_col, "true")
            )
            matches = frame.define(
                lookup.values(frame, f"transform({tokens.result}, word -> {key_expr})")
            )
            return frame.filtered(tokens, matches, "hit -> hit IS NULL")
        in_list = ", ".join(sorted({literal(row[key_col]) for row in inline_rows}))
        return (
            frame.filtered(
                tokens, tokens.result, f"word -> {key_expr} NOT IN ({in_list})"
            )
            if inline_rows
            else tokens
        )


@dataclass(eq=False)
class Stemmer(Annotator):
    """Lowercases tokens and reduces English words to their Porter stems."""

    def build(self, frame: AnnotationFrame) -> Layer:
        tokens = frame.find(self.input_cols, TOKEN)
        stems = BatchCall(
            partial(map_distinct, function=porter.stem),
            (text.lowered(tokens.result),),
            "array<string>",
        )
        return replace(tokens, result=frame.define(stems))


@dataclass(eq=False)
class Lemmatizer(Annotator):
    """Lemmatizes tokens by case-insensitive lookup. The ``matched`` metadata flags those found in the dictionary."""

    model: LemmaDictionary

    def build(self, frame: AnnotationFrame) -> Layer:
        tokens = frame.find(self.input_cols, TOKEN)
        lemmas = frame.define(
            self.model.by_form.values(frame, text.lowered(tokens.result))
        )
        results = frame.define(
            f"zip_with({lemmas}, {tokens.result}, (lemma, token) -> coalesce(lemma, token))"
        )
        matched = frame.define(f"transform({lemmas}, lemma -> lemma IS NOT NULL)")
        return replace(
            tokens, result=results, metadata={**tokens.metadata, "matched": matched}
        )
