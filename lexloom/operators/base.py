"""Base classes for pipeline stages, and a helper that applies stages in sequence."""

from abc import abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Transformer
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame

from lexloom.annotations import Layer, AnnotationFrame
from lexloom.operators.saving import StageReader, StageWriter


@dataclass(eq=False)
class Stage(Transformer, MLReadable, MLWritable):
    """A pipeline stage that adds columns to a DataFrame without adding or removing rows.

    Column arguments accept one name or a list of names. ``save`` writes the stage's settings and model
    under one path, standalone or as part of a ``pyspark.ml`` pipeline, and ``load`` needs only that path.
    """

    input_cols: list[str]

    # Whether the output is an intermediate for later stages, which a declarative run drops at the end.
    is_scratch: ClassVar[bool] = False

    def __post_init__(self) -> None:
        Transformer.__init__(self)
        self.input_cols = as_list(self.input_cols)

    @property
    @abstractmethod
    def outputs(self) -> list[str]:
        """The names of the columns that the stage adds."""

    @abstractmethod
    def apply(self, frame: AnnotationFrame) -> None:
        """Add the stage's output columns to ``frame``."""

    def write(self) -> StageWriter:
        return StageWriter(self)

    @classmethod
    def read(cls) -> StageReader:
        return StageReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return annotate(dataset, [self]).to_frame()


@dataclass(eq=False)
class Annotator(Stage):
    """A stage that adds one annotation column."""

    output_col: str

    @property
    def outputs(self) -> list[str]:
        return [self.output_col]

    @abstractmethod
    def build(self, frame: AnnotationFrame) -> Layer:
        """Build the annotation layer for the output column."""

    def apply(self, frame: AnnotationFrame) -> None:
        frame.add_layer(self.output_col, self.build(frame))


def as_list(names: str | Iterable[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def annotate(df: DataFrame, stages: Iterable[Transformer]) -> AnnotationFrame:
    """Apply ``stages`` in order to a shared ``AnnotationFrame``. Any ``pyspark.ml`` transformer is accepted."""
    frame = AnnotationFrame(df)
    for stage in stages:
        if isinstance(stage, Stage):
            stage.apply(frame)
        else:
            frame = AnnotationFrame(stage.transform(frame.to_frame()))
    return frame
