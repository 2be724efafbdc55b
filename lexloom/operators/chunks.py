"""Stages that convert per-token tags to entities, and entities to documents."""

import string
from dataclasses import dataclass, replace

from lexloom.annotations import (
    CHUNK,
    DOCUMENT,
    NAMED_ENTITY,
    TOKEN,
    Layer,
    AnnotationFrame,
)
from lexloom.functions import arrays, text
from lexloom.functions.sql import let, literal
from lexloom.operators.base import Annotator


@dataclass(eq=False)
class TagAssembler(Annotator):
    """Aligns tokens by position with a plain array column of tags, such as manual labels.

    The inputs are the token column and the tag column. Extra tags are ignored, and a missing or
    null tag defaults to ``O``.
    """

    def build(self, frame: AnnotationFrame) -> Layer:
        *token_cols, tag_col = self.input_cols
        tokens = frame.find(token_cols, TOKEN)
        tags = arrays.take_at(frame.column(tag_col), arrays.positions(tokens.result))
        results = frame.define(f"transform({tags}, tag -> coalesce(tag, 'O'))")
        return replace(tokens, kind=NAMED_ENTITY, result=results)


@dataclass(eq=False)
class NerConverter(Annotator):
    """Merges per-token BIO tags into entity chunks, preserving the original text.

    A chunk of type X starts at ``B-X``, or at ``I-X`` unless the previous tag has type X, and includes
    the consecutive ``I-X`` tags in the same sentence. Any other tag is treated as ``O``. The metadata holds
    the ``entity`` type and a ``name`` grouping key: the lowercased tokens joined by single spaces.
    """

    def build(self, frame: AnnotationFrame) -> Layer:
        documents = frame.find(self.input_cols, DOCUMENT)
        tokens = frame.find(self.input_cols, TOKEN)
        tags = frame.find(self.input_cols, NAMED_ENTITY)

        bounds = frame.define(_chunk_bounds(tags))
        first_indices = f"{bounds}.firsts"
        last_indices = f"{bounds}.lasts"
        begins = frame.define(arrays.take_at(tokens.begin, first_indices))
        ends = frame.define(arrays.take_at(tokens.end, last_indices))

        def map_chunks(template: str, values: str) -> str:
            chunk = "slice(items, first + 1, last - first + 1)"
            return let(
                f"zip_with({first_indices}, {last_indices}, (first, last) -> {template.format(chunk)})",
                items=values,
            )

        metadata = {
            "entity": f"transform({arrays.take_at(tags.result, first_indices)}, tag -> substring(tag, 3))",
            "name": map_chunks("lower(array_join({}, ' '))", tokens.result),
            "sentence": arrays.take_at(tokens.sentence, first_indices),
            "chunk": arrays.positions(first_indices),
        }
        metadata = {
            key: frame.define(expression) for key, expression in metadata.items()
        }
        if tokens.spaced:
            # Concatenate the tokens so that runs that don't output spans can skip computing character offsets.
            results = map_chunks(
                f"btrim(array_join({{}}, ''), {literal(string.whitespace)})",
                tokens.spaced,
            )
        else:
            results = text.cut(source_text(documents), begins, ends)
        return Layer(CHUNK, frame.define(results), begins, ends, metadata)


def _chunk_bounds(tags: Layer) -> str:
    """Build SQL for the indices of the first and last token of each chunk."""

    def is_entity(i: str) -> str:
        return f"(length(get(tags, {i})) > 2 AND substring(get(tags, {i}), 1, 2) IN ('B-', 'I-'))"

    def in_same_chunk(left: str, right: str) -> str:
        return f"""coalesce({is_entity(left)}
            AND get(tags, {right}) = concat('I', substring(get(tags, {left}), 2))
            AND get(segments, {right}) <=> get(segments, {left}), false)"""

    return let(
        f"""named_struct(
            'firsts', filter(inside, i -> NOT {in_same_chunk('i - 1', 'i')}),
            'lasts', filter(inside, i -> NOT {in_same_chunk('i', 'i + 1')}))""",
        tags=tags.result,
        segments=tags.segment,
        inside=f"filter(sequence(0, size(tags)), i -> get(tags, i) != 'O' AND {is_entity('i')})",
    )


def source_text(documents: Layer) -> str:
    """Build SQL that reconstructs a row's text, padding with spaces to keep each document at its offset."""
    padding = "repeat(' ', begins[i] - coalesce(get(ends, i - 1) + 1, 0))"
    return let(
        f"array_join(transform({documents.result}, (document, i) -> concat({padding}, document)), '')",
        begins=documents.begin,
        ends=documents.end,
    )


@dataclass(eq=False)
class Chunk2Doc(Annotator):
    """Converts each chunk to a separate document, so that a second pass processes only the chunk text."""

    def build(self, frame: AnnotationFrame) -> Layer:
        chunks = frame.find(self.input_cols, CHUNK)
        metadata = {
            "sentence": chunks.sentence,
            "chunk": frame.define(arrays.positions(chunks.result)),
        }
        if "entity" in chunks.metadata:
            metadata["entity"] = chunks.metadata["entity"]
        return replace(chunks, kind=DOCUMENT, metadata=metadata)
