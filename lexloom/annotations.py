"""The annotation schema, and the DataFrame wrapper that passes annotations between pipeline stages.

In a table, an annotation column is an array of structs::

    struct<annotatorType: string, begin: int, end: int, result: string,
           metadata: map<string, string>, embeddings: array<float>>

``begin`` and ``end`` are inclusive code point offsets into the source text. Records are ordered by
position, and null or blank text produces an empty array.

Between stages the same data is held as one array column per field, so Spark can prune unused
fields: a run that selects only the tokens never computes offsets or metadata maps.
"""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from lexloom.functions import arrays
from lexloom.functions.batches import BatchCall
from lexloom.functions.sql import literal, quoted
from lexloom.functions.vectors import FLOAT_EMBEDDINGS
from lexloom.salting import salted_join
from lexloom.storage import materialize

DOCUMENT = "document"
TOKEN = "token"
WORD_EMBEDDINGS = "word_embeddings"
SENTENCE_EMBEDDINGS = "sentence_embeddings"
NAMED_ENTITY = "named_entity"
CHUNK = "chunk"
CATEGORY = "category"
LANGUAGE = "language"

RECORD_FIELDS = ["annotatorType", "begin", "end", "result", "metadata", "embeddings"]

_column_id_counter = itertools.count()


@dataclass(frozen=True)
class Layer:
    """An annotation column, represented by the names of equal-length array columns in an ``AnnotationFrame``.

    The first entry of ``metadata`` is the annotation's primary attribute, such as the entity type.
    ``storage_ref`` identifies the vector space of ``embeddings``. ``spaced`` holds each span of the
    source text with its leading whitespace, and is only set while no span has been filtered out.
    """

    kind: str
    result: str
    begin: str
    end: str
    metadata: dict[str, str] = field(default_factory=dict)
    embeddings: BatchCall | None = None
    storage_ref: str | None = None
    spaced: str | None = None

    @property
    def sentence(self) -> str:
        """The column holding each annotation's sentence index."""
        return self.metadata["sentence"]

    @property
    def segment(self) -> str:
        """The column that bounds a model's context: the chunk index in a second pass, else the sentence index."""
        return self.metadata.get("chunk", self.sentence)

    @property
    def arrays(self) -> list[str]:
        return list(
            dict.fromkeys([self.result, self.begin, self.end, *self.metadata.values()])
        )


def is_annotation(column: StructField) -> bool:
    element_type = (
        column.dataType.elementType if isinstance(column.dataType, ArrayType) else None
    )
    return isinstance(element_type, StructType) and set(element_type.names) == set(
        RECORD_FIELDS
    )


class AnnotationFrame:
    """A DataFrame being annotated, with its user-visible columns and internal working columns."""

    def __init__(self, df: DataFrame):
        self._df = df
        self._pending: dict[str, str] = {}
        self._visible: dict[str, str | Layer] = {
            name: quoted(name) for name in df.columns
        }
        self._records = {
            column.name: column for column in df.schema if is_annotation(column)
        }

    @property
    def df(self) -> DataFrame:
        """The underlying DataFrame, with the input columns and all working columns."""
        self._flush()
        return self._df

    @property
    def annotation_columns(self) -> list[str]:
        return [
            name
            for name, source in self._visible.items()
            if isinstance(source, Layer) or name in self._records
        ]

    @property
    def plain_columns(self) -> list[str]:
        return [name for name in self._visible if name not in self.annotation_columns]

    def define(self, expression: str | Column | BatchCall) -> str:
        """Add a working column and return its name."""
        name = f"_work{next(_column_id_counter)}_"
        if isinstance(expression, BatchCall):
            self._df = expression.add_to(self.df, name)
        elif isinstance(expression, Column):
            self._df = self.df.withColumn(name, expression)
        else:
            if any(pending_col in expression for pending_col in self._pending):
                self._flush()
            self._pending[name] = expression
        return name

    def define_by_join(
        self, keys: str, lookup_fn: Callable[[DataFrame], DataFrame]
    ) -> str:
        """Add a working column with one value per element of ``keys``, looked up with joins.

        ``lookup_fn`` maps a DataFrame of (row_id, position, key) to one of (row_id, position, value).
        ``row_id`` is a hash of the row's keys. Only the distinct key arrays are materialized, so the other
        columns can still be pruned, and duplicate rows are looked up once.
        """
        if self.df.isStreaming:
            raise ValueError(
                "This model is too large to broadcast; annotate_arrivals applies it batch by batch"
            )
        keys = self.define(f"coalesce({keys}, array())")
        row_id = self.define(f"unhex(md5(to_json({keys})))")
        key_counts_df = materialize(self.df.groupBy(row_id, keys).count())
        values_col = f"{row_id}found"
        lookup_df = (
            lookup_fn(
                arrays.unnest(
                    key_counts_df.withColumnRenamed(row_id, "row_id"),
                    ["row_id"],
                    "position",
                    key=keys,
                )
            )
            .groupBy(expr(f"row_id AS {row_id}"))
            .agg(
                expr(
                    f"sort_array(collect_list(struct(position, value))).value AS {values_col}"
                )
            )
        )
        self._df = salted_join(
            self.df,
            lookup_df,
            [row_id],
            self._telling_columns() or [row_id],
            counts=key_counts_df,
        )
        missing_key_error = "raise_error('The input changed while it was being annotated; save it as a table first')"
        return self.define(
            f"if(size({keys}) = 0, array(), coalesce({values_col}, {missing_key_error}))"
        )

    def column(self, name: str) -> str:
        """Return the SQL identifier of the non-annotation column ``name``."""
        if name not in self.plain_columns:
            raise ValueError(
                f"The table has no plain column {name!r}; it has {self.plain_columns}"
            )
        return self._visible[name]

    def layer(self, name: str) -> Layer:
        """Return the annotation column ``name`` as a ``Layer``."""
        if name not in self.annotation_columns:
            raise ValueError(
                f"{name!r} is not among the annotation columns {self.annotation_columns}"
            )
        return (
            self._unpack(self._records[name])
            if name in self._records
            else self._visible[name]
        )

    def find(self, names: Sequence[str], *kinds: str) -> Layer:
        """The first of the annotation columns ``names`` that is of one of the given kinds."""
        layers = [self.layer(name) for name in names]
        for layer in layers:
            if layer.kind in kinds:
                return layer
        input_kinds = {name: layer.kind for name, layer in zip(names, layers)}
        raise ValueError(
            f"An input of kind {' or '.join(kinds)} is needed, but the inputs are {input_kinds}"
        )

    def filtered(self, layer: Layer, filter_col: str, predicate: str) -> Layer:
        """Return the annotations whose element in the array ``filter_col`` satisfies ``predicate``, a SQL lambda."""
        mask = f"transform({filter_col}, {predicate})"
        filtered_cols = {
            array: self.define(
                f"filter({array}, {predicate})"
                if array == filter_col
                else arrays.keep(array, mask)
            )
            for array in layer.arrays
        }
        metadata = {key: filtered_cols[array] for key, array in layer.metadata.items()}
        return Layer(
            layer.kind,
            filtered_cols[layer.result],
            filtered_cols[layer.begin],
            filtered_cols[layer.end],
            metadata,
        )

    def add_layer(self, name: str, layer: Layer) -> None:
        if name in self.plain_columns:
            raise ValueError(
                f"The output column {name!r} would replace a column of the input"
            )
        self._records.pop(name, None)
        self._visible[name] = layer

    def add_column(self, name: str, expression: str | Column) -> None:
        """Add ``expression`` as a non-annotation column, replacing any column with the same name."""
        self._records.pop(name, None)
        self._visible[name] = self.define(expression)

    def drop(self, names: Sequence[str]) -> None:
        for name in names:
            self._visible.pop(name, None)
            self._records.pop(name, None)

    def narrow(self) -> DataFrame:
        """Prune the DataFrame to the columns that back the visible ones, and return it."""
        required_cols = []
        for name, source in self._visible.items():
            if not isinstance(source, Layer):
                required_cols.append(source)
                continue
            required_cols += source.arrays
            if embeddings := source.embeddings:
                embeddings = BatchCall(
                    None, (self.define(embeddings),), embeddings.return_type
                )
                required_cols += embeddings.arguments
            self._visible[name] = replace(source, embeddings=embeddings, spaced=None)
        self._df = self.df.select(*dict.fromkeys(required_cols))
        return self._df

    def to_frame(self) -> DataFrame:
        """Return a DataFrame of the visible columns, with annotations packed into arrays of structs."""
        columns = [
            (
                self._pack(name, source)
                if isinstance(source, Layer)
                else expr(f"{source} AS {quoted(name)}")
            )
            for name, source in self._visible.items()
        ]
        return self.df.select(*columns)

    def select(self, *names: str, **expressions: str) -> DataFrame:
        """Select the given non-annotation columns, followed by aliased SQL expressions over the working columns."""
        columns = {name: self.column(name) for name in names} | expressions
        return self.df.selectExpr(
            *(f"{sql} AS {quoted(name)}" for name, sql in columns.items())
        )

    def _telling_columns(self) -> list[str]:
        """Return the salt columns: the cheapest non-annotation columns for distinguishing rows with identical text."""
        plain_fields = [
            column for column in self.df.schema if column.name in self.plain_columns
        ]
        salt_type = (
            NumericType
            if any(isinstance(column.dataType, NumericType) for column in plain_fields)
            else StringType
        )
        return [
            quoted(column.name)
            for column in plain_fields
            if isinstance(column.dataType, salt_type)
        ]

    def _flush(self) -> None:
        """Add the pending columns, which do not depend on each other, in a single projection."""
        if self._pending:
            self._df = self._df.selectExpr(
                "*", *(f"{sql} AS {name}" for name, sql in self._pending.items())
            )
            self._pending = {}

    def _pack(self, name: str, layer: Layer) -> Column:
        metadata = dict(layer.metadata)
        zip_cols = layer.arrays
        vector_expr = "array()"
        if layer.embeddings:
            embeddings = self.define(layer.embeddings)
            vectors_col, metadata["known"] = self.define(
                f"{embeddings}.vector"
            ), self.define(f"{embeddings}.known")
            zip_cols = [*zip_cols, vectors_col, metadata["known"]]
            vector_expr = f"a.{vectors_col}"
        map_entries = ", ".join(
            f"{literal(key)}, CAST(a.{array} AS STRING)"
            for key, array in metadata.items()
        )
        records_expr = f"""transform(arrays_zip({', '.join(zip_cols)}), a -> named_struct(
            'annotatorType', {literal(layer.kind)}, 'begin', a.{layer.begin}, 'end', a.{layer.end},
            'result', a.{layer.result}, 'metadata', map({map_entries}),
            'embeddings', CAST({vector_expr} AS ARRAY<FLOAT>)))"""
        schema = self.df.schema
        column_metadata = {
            "annotatorType": layer.kind,
            "metadataKeys": list(metadata),
            "metadataTypes": [
                schema[array].dataType.elementType.simpleString()
                for array in metadata.values()
            ],
        }
        if layer.storage_ref:
            column_metadata["storageRef"] = layer.storage_ref
        return expr(records_expr).alias(name, metadata=column_metadata)

    def _unpack(self, column: StructField) -> Layer:
        column_metadata = column.metadata
        records_col = quoted(column.name)
        if "annotatorType" not in column_metadata:
            raise ValueError(
                f"The column {column.name!r} has no 'annotatorType' in its column metadata"
            )
        metadata_types = zip(
            column_metadata.get("metadataKeys", ["sentence"]),
            column_metadata.get("metadataTypes", ["int"]),
        )
        metadata = {
            key: self.define(
                f"transform({records_col}, a -> CAST(a.metadata[{literal(key)}] AS {sql_type}))"
            )
            for key, sql_type in metadata_types
        }
        span_cols = [
            self.define(f"{records_col}.{quoted(name)}")
            for name in ("result", "begin", "end")
        ]
        layer = Layer(
            column_metadata["annotatorType"],
            *span_cols,
            metadata,
            storage_ref=column_metadata.get("storageRef"),
        )
        if layer.kind not in (WORD_EMBEDDINGS, SENTENCE_EMBEDDINGS):
            return layer
        embeddings = f"""transform({records_col}, a -> named_struct(
            'vector', a.embeddings, 'known', coalesce(CAST(a.metadata['known'] AS INT), 1)))"""
        metadata.pop("known", None)
        return replace(
            layer, embeddings=BatchCall(None, (embeddings,), FLOAT_EMBEDDINGS)
        )
