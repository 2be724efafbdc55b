"""Read and write tables as directories of ``.xlsx`` workbooks, in parallel across tasks."""

import io
import uuid
from collections.abc import Iterator
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lexloom import storage
from lexloom.functions.sql import literal, quoted
from lexloom.sources import xlsx
from lexloom.sources.records import RECORD_COLUMNS, apply_schema

RECORD_SCHEMA = pa.schema(
    {
        "names": pa.list_(pa.string()),
        "cells": pa.list_(pa.string()),
        "is_text": pa.list_(pa.bool_()),
    }
)

_ROWS_PER_BATCH = 5000
# Placeholder in a row's XML, replaced with the row number once its position in the sheet is known.
_ROW_NUMBER_PLACEHOLDER = "<#>"
# Characters that are invalid in XML, and underscores that would be parsed as the start of an escape sequence.
_NEEDS_ESCAPE = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]|_(?=x[0-9A-Fa-f]{4})"


def write_workbooks(
    df: DataFrame,
    output_dir: str,
    mode: str = "overwrite",
    rows_per_workbook: int = 100_000,
) -> None:
    """Write a flat DataFrame as single-sheet workbooks, each with a header row.

    Tasks commit workbooks under their final names, and a retried task overwrites its own output. They run inside
    an empty Spark write, which applies the save mode first and writes the ``_SUCCESS`` marker afterwards.
    """
    if not 0 < rows_per_workbook < xlsx.MAX_SHEET_ROWS:
        raise ValueError(
            f"A sheet holds between 1 and {xlsx.MAX_SHEET_ROWS - 1} rows below its header"
        )
    spark = df.sparkSession
    header_expr = _row_xml(
        [
            _text_cell_xml(literal(name), col_idx)
            for col_idx, name in enumerate(df.columns)
        ]
    )
    row_xml_df = df.selectExpr(
        _row_xml([_cell_xml(field, col_idx) for col_idx, field in enumerate(df.schema)])
    )
    header_xml = spark.sql(f"SELECT {header_expr}").first()[0]
    output_uri = storage.qualify_path(spark, output_dir)
    job_id = uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, path), task_context = (
            storage.resolve_arrow_path(output_uri),
            TaskContext.get(),
        )
        remaining_rows = (
            row for batch in batches for row in batch.column(0).to_pylist()
        )
        # Partition 0 writes a workbook even if it has no rows, so that an empty table keeps its header.
        sheet_starts = chain(
            [[]] * (task_context.partitionId() == 0), ([row] for row in remaining_rows)
        )
        for file_idx, initial_rows in enumerate(sheet_starts):
            rows = chain(
                [header_xml],
                initial_rows,
                islice(remaining_rows, rows_per_workbook - len(initial_rows)),
            )
            file_name = (
                f"part-{task_context.partitionId():05d}-{job_id}-{file_idx:03d}.xlsx"
            )
            temp_path = f"{path}/.{file_name}.{task_context.taskAttemptId()}"
            with file_system.open_output_stream(temp_path) as file:
                file.write(
                    xlsx.build_workbook(
                        row.replace(_ROW_NUMBER_PLACEHOLDER, str(n))
                        for n, row in enumerate(rows, 1)
                    )
                )
            file_system.move(temp_path, f"{path}/{file_name}")
        yield from ()

    empty_df = row_xml_df.mapInArrow(write_partition, "value string, absent int")
    empty_df.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(
        "absent"
    ).text(output_dir)


def _row_xml(cells: list[str]) -> str:
    return f"""concat_ws('', '<row r="{_ROW_NUMBER_PLACEHOLDER}">', {', '.join(cells)}, '</row>')"""


def _cell_start_tag(col_idx: int, cell_type: str) -> str:
    return literal(
        f'<c r="{xlsx.column_letters(col_idx)}{_ROW_NUMBER_PLACEHOLDER}" t="{cell_type}">'
    )


def _cell_xml(field: StructField, col_idx: int) -> str:
    """Return SQL that serializes one cell to XML, or null if the cell is empty."""
    value = quoted(field.name)
    value_str = f"CAST({value} AS STRING)"
    if isinstance(field.dataType, BooleanType):
        return f"concat({_cell_start_tag(col_idx, 'b')}, '<v>', CAST({value} AS INT), '</v></c>')"
    if isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
        return f"concat({_cell_start_tag(col_idx, 'd')}, '<v>', replace({value_str}, ' ', 'T'), '</v></c>')"
    if isinstance(field.dataType, NumericType):
        start_tag = f"if({value_str} IN ('NaN', 'Infinity', '-Infinity'), {_cell_start_tag(col_idx, 'str')}, {_cell_start_tag(col_idx, 'n')})"
        return f"concat({start_tag}, '<v>', {value_str}, '</v></c>')"
    error_msg = literal(
        f"A value of {field.name} is longer than the {xlsx.MAX_CELL_CHARS} characters of a cell"
    )
    return f"if(length({value_str}) > {xlsx.MAX_CELL_CHARS}, raise_error({error_msg}), {_text_cell_xml(value_str, col_idx)})"


def _text_cell_xml(text: str, col_idx: int) -> str:
    segments = f"split({text}, {literal(f'(?={_NEEDS_ESCAPE})')})"
    encoded = "concat('_x', lpad(hex(ascii(piece)), 4, '0'), '_', substring(piece, 2))"
    escaped = f"array_join(transform({segments}, piece -> if(piece RLIKE {literal(_NEEDS_ESCAPE)}, {encoded}, piece)), '')"
    xml = f"nullif(if({text} RLIKE {literal(_NEEDS_ESCAPE)}, {escaped}, {text}), '')"
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ("\r", "&#13;"),
    ):
        xml = f"replace({xml}, {literal(character)}, '{entity}')"
    return f"""concat({_cell_start_tag(col_idx, 'inlineStr')}, '<is><t xml:space="preserve">', {xml}, '</t></is></c>')"""


def read_workbook_records(workbook: BinaryIO) -> Iterator[pa.RecordBatch]:
    """Yield the rows below the header of a workbook's first sheet as batches of loosely typed records."""
    rows = xlsx.read_sheet_rows(workbook)
    header = next((cells for cells, _ in rows if any(cells)), [])
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        cells, is_text = zip(*batch)
        yield pa.record_batch(
            {"names": [header] * len(batch), "cells": cells, "is_text": is_text},
            RECORD_SCHEMA,
        )


def read_workbooks(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a workbook or a directory of workbooks into one DataFrame. Infer the types if ``schema`` is omitted."""

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from read_workbook_records(io.BytesIO(content.as_py()))

    files_df = (
        spark.read.format("binaryFile")
        .load(storage.escape_glob(path))
        .select("content")
    )
    return apply_schema(files_df.mapInArrow(parse_workbooks, RECORD_COLUMNS), schema)
