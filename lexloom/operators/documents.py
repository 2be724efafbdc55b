"""Stages that create, split and normalize documents."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from lexloom.annotations import DOCUMENT, Layer, AnnotationFrame
from lexloom.functions import arrays, text
from lexloom.functions.sql import literal
from lexloom.operators.base import Annotator, Stage, as_list


@dataclass(eq=False)
class DocumentAssembler(Annotator):
    """Wraps a text column, unchanged, as one document per row; null or blank text produces no document."""

    is_scratch = True

    def build(self, frame: AnnotationFrame) -> Layer:
        if len(self.input_cols) != 1:
            raise ValueError("A document assembler takes one input column")
        source = f"CAST({frame.column(self.input_cols[0])} AS STRING)"
        documents = frame.define(
            f"if({text.has_text(source)}, array({source}), array())"
        )
        zeros = frame.define(f"array_repeat(0, size({documents}))")
        ends = frame.define(f"transform({documents}, document -> length(document) - 1)")
        return Layer(DOCUMENT, documents, zeros, ends, {"sentence": zeros})


@dataclass(eq=False)
class MultiDocumentAssembler(Stage):
    """Wraps each of several text columns as a separate document column."""

    output_cols: list[str]

    is_scratch = True

    @property
    def outputs(self) -> list[str]:
        return as_list(self.output_cols)

    def apply(self, frame: AnnotationFrame) -> None:
        if len(self.input_cols) != len(self.outputs):
            raise ValueError(
                "A multi-document assembler needs one output column for each input column"
            )
        for input_col, output_col in zip(self.input_cols, self.outputs):
            DocumentAssembler(input_col, output_col).apply(frame)


@dataclass(eq=False)
class SentenceDetector(Annotator):
    """Splits documents into trimmed sentences.

    A sentence ends at a newline. It also ends at . ! or ? followed by whitespace, unless the word
    that ends there is in ``abbreviations``.
    """

    abbreviations: Sequence[str] = text.ABBREVIATIONS

    is_scratch = True

    def build(self, frame: AnnotationFrame) -> Layer:
        documents = frame.find(self.input_cols, DOCUMENT)
        sentences = split_documents(
            frame, documents, text.sentence_pattern(self.abbreviations), DOCUMENT
        )
        sentence_indices = frame.define(arrays.positions(sentences.result))
        return replace(
            sentences, metadata={**sentences.metadata, "sentence": sentence_indices}
        )


def split_documents(
    frame: AnnotationFrame, documents: Layer, pattern: str, kind: str
) -> Layer:
    """Split each document into matches of ``pattern``, which must leave only whitespace unmatched.

    Offsets refer to the source text, and each match inherits the metadata of its document.
    """
    matches = frame.define(
        f"transform({documents.result}, document -> {text.matches('document', pattern)})"
    )
    spaced = f"flatten(transform({documents.result}, document -> {text.matches_with_leading_space('document', pattern)}))"
    ends = frame.define(f"""flatten(zip_with({documents.result}, {documents.begin},
        (document, origin) -> {text.match_ends('document', pattern, 'origin')}))""")
    results = frame.define(f"flatten({matches})")
    metadata = {
        key: frame.define(arrays.repeat_per_group(array, matches))
        for key, array in documents.metadata.items()
    }
    return Layer(
        kind,
        results,
        frame.define(text.match_starts(results, ends)),
        ends,
        metadata,
        spaced=frame.define(spaced),
    )


@dataclass(eq=False)
class DocumentNormalizer(Annotator):
    """Applies regular expressions to whole documents. With no patterns, documents pass through unchanged.

    ``clean`` replaces the matches of each pattern in order and trims surrounding spaces; offsets
    then refer to the cleaned text. ``extract`` emits one document per match, ordered by pattern,
    and records the ``pattern`` and ``match`` indices in the metadata.
    """

    action: str = "clean"
    patterns: Sequence[str] = ()
    replacement: str = " "

    def build(self, frame: AnnotationFrame) -> Layer:
        actions = {"clean": self._clean, "extract": self._extract}
        if self.action not in actions:
            raise ValueError(
                f"Unknown action {self.action!r}; use one of {list(actions)}"
            )
        documents = frame.find(self.input_cols, DOCUMENT)
        if not self.patterns:
            return documents
        normalized = actions[self.action](frame, documents)
        return frame.filtered(
            normalized, normalized.result, "document -> document != ''"
        )

    def _clean(self, frame: AnnotationFrame, documents: Layer) -> Layer:
        cleaned = "document"
        for pattern in as_list(self.patterns):
            cleaned = f"regexp_replace({cleaned}, {literal(pattern)}, {literal(self.replacement)})"
        results = frame.define(
            f"transform({documents.result}, document -> trim({cleaned}))"
        )
        # Compute offsets as if the row's cleaned documents were joined by single spaces.
        padded_lengths = f"transform({results}, document -> length(document) + 1)"
        ends = frame.define(arrays.running_totals(padded_lengths, start="-2"))
        return replace(
            documents,
            result=results,
            begin=frame.define(text.match_starts(results, ends)),
            end=ends,
        )

    def _extract(self, frame: AnnotationFrame, documents: Layer) -> Layer:
        matches = [
            self._matches(documents, *indexed_pattern)
            for indexed_pattern in enumerate(as_list(self.patterns))
        ]
        matches = frame.define(f"concat({', '.join(matches)})")
        results = frame.define(f"{matches}.result")
        ends = frame.define(f"{matches}.last")
        metadata = {
            "pattern": frame.define(f"{matches}.pattern"),
            "match": frame.define(f"{matches}.match"),
            "sentence": frame.define(arrays.positions(matches)),
        }
        return Layer(
            DOCUMENT,
            results,
            frame.define(text.match_starts(results, ends)),
            ends,
            metadata,
        )

    @staticmethod
    def _matches(documents: Layer, pattern_index: int, pattern: str) -> str:
        spans = f"""flatten(zip_with({documents.result}, {documents.begin},
            (document, origin) -> {text.matches_with_positions('document', pattern, 'origin')}))"""
        return f"""transform({spans}, (span, i) ->
            named_struct('result', span.result, 'last', span.last, 'pattern', {pattern_index}, 'match', i))"""
