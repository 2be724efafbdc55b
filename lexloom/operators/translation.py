"""The translation stage."""

from dataclasses import dataclass, replace

from lexloom.annotations import DOCUMENT, Layer, AnnotationFrame
from lexloom.functions import arrays, text
from lexloom.functions.sql import literal
from lexloom.models.translation import TranslationTable
from lexloom.operators.base import Annotator

# Matches a space before closing punctuation or after opening punctuation.
_PUNCTUATION_SPACE_PATTERN = r" (?=[.,;:!?%)\]](?: |$))|(?<=[(\[¿¡$]) "


@dataclass(eq=False)
class Translator(Annotator):
    """Translates each document or sentence word by word, preserving capitalization and the source span.

    Out-of-vocabulary words are left unchanged. Each model supports a single target language.
    """

    model: TranslationTable

    def build(self, frame: AnnotationFrame) -> Layer:
        documents = frame.find(self.input_cols, DOCUMENT)
        doc_tokens = frame.define(
            f"transform({documents.result}, document -> {text.tokens('document')})"
        )
        tokens = frame.define(f"flatten({doc_tokens})")
        target_words = frame.define(
            self.model.best_words.values(frame, text.lowered(tokens))
        )
        word_expr = f"if(word IS NULL OR word = lower(token), token, {text.copy_case('word', 'token')})"
        translated = arrays.regroup(
            f"zip_with({target_words}, {tokens}, (word, token) -> {word_expr})",
            arrays.sizes(doc_tokens),
        )
        detokenized = f"regexp_replace(array_join(words, ' '), {literal(_PUNCTUATION_SPACE_PATTERN)}, '')"
        return replace(
            documents,
            result=frame.define(f"transform({translated}, words -> {detokenized})"),
        )
