"""Stages that flatten annotations into plain columns that can be written to any file format."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, transform

from lexloom.annotations import (
    SENTENCE_EMBEDDINGS,
    WORD_EMBEDDINGS,
    Layer,
    AnnotationFrame,
)
from lexloom.functions.arrays import unnest
from lexloom.functions.sql import literal
from lexloom.operators.base import Stage, as_list


@dataclass(eq=False)
class _BaseFinisher(Stage):
    """Produces one output column per input column, replacing the input column by default."""

    output_cols: list[str] | None = None
    clean_annotations: bool = True
    include_metadata: bool = False

    @property
    def outputs(self) -> list[str]:
        return as_list(self.output_cols or self.input_cols)

    def apply(self, frame: AnnotationFrame) -> None:
        if len(self.input_cols) != len(self.outputs):
            raise ValueError("A finisher needs one output column for each input column")
        layers = [frame.layer(name) for name in self.input_cols]
        for output_col, layer in zip(self.outputs, layers):
            self.flatten(frame, layer, output_col)
        if self.clean_annotations:
            frame.drop(frame.annotation_columns)

    @abstractmethod
    def flatten(self, frame: AnnotationFrame, layer: Layer, output_col: str) -> None:
        """Flatten one input layer into the plain column ``output_col``."""


@dataclass(eq=False)
class Finisher(_BaseFinisher):
    """Outputs annotation results as a string joined with ``separator``, or as an array.

    ``include_metadata`` adds an ``<output>_metadata`` column in the same format. It holds the values of
    ``metadata_key``, which defaults to the first key: the type of an entity, the confidence of a label
    or the sentence index of a token.
    """

    output_as_array: bool = False
    separator: str = "@"
    metadata_key: str | None = None

    def flatten(self, frame: AnnotationFrame, layer: Layer, output_col: str) -> None:
        frame.add_column(output_col, self._formed(layer.result))
        if self.include_metadata:
            key = self.metadata_key or next(iter(layer.metadata))
            if key not in layer.metadata:
                raise ValueError(
                    f"{output_col!r} has no metadata {key!r}; it has {list(layer.metadata)}"
                )
            frame.add_column(
                f"{output_col}_metadata", self._formed(layer.metadata[key])
            )

    def _formed(self, values: str) -> str:
        if self.output_as_array:
            return values
        return f"array_join(CAST({values} AS ARRAY<STRING>), {literal(self.separator)}, '')"


@dataclass(eq=False)
class EmbeddingsFinisher(_BaseFinisher):
    """Outputs the vectors of embedding annotations as arrays or as ``pyspark.ml`` vectors.

    ``include_metadata`` adds ``<output>_metadata``: the number of in-vocabulary words used for each vector.
    """

    output_as_vector: bool = False

    def flatten(self, frame: AnnotationFrame, layer: Layer, output_col: str) -> None:
        if layer.kind not in (WORD_EMBEDDINGS, SENTENCE_EMBEDDINGS):
            raise ValueError(f"Annotations of kind {layer.kind} have no vectors")
        embeddings = frame.define(layer.embeddings)
        vectors = f"{embeddings}.vector"
        frame.add_column(
            output_col,
            (
                transform(expr(vectors), array_to_vector)
                if self.output_as_vector
                else vectors
            ),
        )
        if self.include_metadata:
            frame.add_column(f"{output_col}_metadata", f"{embeddings}.known")


def explode_annotations(
    frame: AnnotationFrame, name: str, passthrough_cols: Sequence[str], **extra: str
) -> DataFrame:
    """Explode the column ``name`` into one row per annotation, keeping ``passthrough_cols`` from the input.

    The output adds position, annotator_type, result, begin_pos, end_pos and one column per metadata key;
    embedding layers add embedding, known and storage_ref. ``extra`` names further arrays to explode alongside them.
    """
    layer = frame.layer(name)
    fields = {
        "result": layer.result,
        "begin_pos": layer.begin,
        "end_pos": layer.end,
        **layer.metadata,
    }
    constants = [f"{literal(layer.kind)} AS annotator_type"]
    if layer.embeddings:
        embeddings = frame.define(layer.embeddings)
        fields |= {"embedding": f"{embeddings}.vector", "known": f"{embeddings}.known"}
        constants.append(f"{literal(layer.storage_ref)} AS storage_ref")
    return unnest(frame.df, passthrough_cols, "position", **fields, **extra).selectExpr(
        "*", *constants
    )
