"""Read records from binary files that have different schemas and may be corrupt.

Spark's built-in sources apply one schema to all files, and either fail on a corrupt file or silently skip it. Here,
tasks first read each file's expected row count. Its row groups or stripes are then streamed by separate tasks, so
files of any size use the same code path. A file that yields fewer rows than expected is considered corrupt.
"""

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import orc, parquet
from pyspark.sql import DataFrame

from lexloom import storage
from lexloom.functions.batches import to_list_array
from lexloom.salting import get_shuffle_partitions
from lexloom.sources.files import WORKBOOK_FORMATS
from lexloom.sources.records import RECORD_COLUMNS
from lexloom.sources.workbooks import RECORD_SCHEMA, read_workbook_records

_ROWS_PER_BATCH = 5000
_AVRO_MAGIC = b"Obj\x01"
_AVRO_SYNC_BYTES = 16


class _FileMetadata(NamedTuple):
    n_stated: int | None = None
    n_parts: int = 0
    avro_schema: str | None = None


def inspect_files(files: DataFrame) -> DataFrame:
    """Add n_stated, n_parts and avro_schema to (file_name, file_format, address) rows, dropping unreadable files."""
    metadata_fields = pa.struct(
        {"n_stated": pa.int64(), "n_parts": pa.int64(), "avro_schema": pa.string()}
    )

    def inspect_file(file: dict) -> Iterator[dict]:
        file_system, path = storage.resolve_arrow_path(file["address"])
        if file_system.get_file_info(path).is_file:
            with file_system.open_input_file(path) as stream:
                yield from _iter_until_error(
                    file | meta._asdict() for meta in _read_file_metadata(stream, file)
                )

    def inspect_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [row for file in batch.to_pylist() for row in inspect_file(file)]
        return pa.RecordBatch.from_pylist(
            rows, pa.schema([*batch.schema, *metadata_fields])
        )

    schema = "file_name string, file_format string, address string, n_stated bigint, n_parts bigint, avro_schema string"
    repartitioned_df = files.distinct().repartition(
        get_shuffle_partitions(files), "file_name"
    )
    return repartitioned_df.mapInArrow(
        lambda batches: map(inspect_batch, batches), schema
    )


def read_records(metadata_df: DataFrame) -> DataFrame:
    """Read the Parquet, ORC and workbook files in ``metadata_df``, tagging each record with its ``file_name``."""

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.to_pylist()):
            file_system, path = storage.resolve_arrow_path(part["address"])
            with file_system.open_input_file(path) as stream:
                for records in _iter_until_error(
                    _read_part_records(stream, part["file_format"], part["part"])
                ):
                    yield records.append_column(
                        "file_name", pa.repeat(part["file_name"], len(records))
                    )

    parts = metadata_df.filter("n_parts > 0").selectExpr(
        "*", "explode(sequence(0L, n_parts - 1)) AS part"
    )
    repartitioned_df = parts.repartition(
        get_shuffle_partitions(parts), "file_name", "part"
    )
    return repartitioned_df.mapInArrow(
        read_parts, f"{RECORD_COLUMNS}, file_name string"
    )


def _iter_until_error[T](items: Iterable[T]) -> Iterator[T]:
    """Yield items until the first exception, which is suppressed unless it is a ``MemoryError``.

    Corrupt data can make a decoder raise any exception. Missing rows are reflected in the file's status.
    """
    try:
        yield from items
    except MemoryError:
        raise
    except Exception:
        return


def _read_file_metadata(stream: pa.NativeFile, file: dict) -> Iterator[_FileMetadata]:
    if file["file_format"] == "parquet":
        metadata = parquet.read_metadata(stream)
        yield _FileMetadata(metadata.num_rows, metadata.num_row_groups)
    elif file["file_format"] == "orc":
        metadata = orc.ORCFile(stream)
        yield _FileMetadata(metadata.nrows, metadata.nstripes)
    elif file["file_format"] in WORKBOOK_FORMATS:
        yield _FileMetadata(sum(map(len, read_workbook_records(stream))), 1)
    # The remaining formats are read by Spark's sources, which skip hidden files.
    elif not file["file_name"].startswith(("_", ".")):
        yield (
            _read_avro_metadata(stream)
            if file["file_format"] == "avro"
            else _FileMetadata()
        )


def _read_part_records(
    stream: pa.NativeFile, file_format: str, part_index: int
) -> Iterator[pa.RecordBatch]:
    if file_format in WORKBOOK_FORMATS:
        yield from read_workbook_records(stream)
    elif file_format == "parquet":
        parquet_file = parquet.ParquetFile(stream, page_checksum_verification=True)
        yield from map(
            _as_records,
            parquet_file.iter_batches(_ROWS_PER_BATCH, [part_index], use_threads=False),
        )
    else:
        yield from map(
            _as_records,
            pa.table(orc.ORCFile(stream).read_stripe(part_index)).to_batches(
                _ROWS_PER_BATCH
            ),
        )


def _as_records(batch: pa.RecordBatch) -> pa.RecordBatch:
    n_rows, n_cols = batch.shape
    column_major = pa.concat_arrays([_as_strings(column) for column in batch.columns])
    row_major = column_major.take(
        np.arange(n_rows * n_cols).reshape(n_cols, n_rows).T.ravel()
    )
    cells = to_list_array(row_major, np.full(n_rows, n_cols))
    is_text = [
        column.type in (pa.string(), pa.large_string()) for column in batch.columns
    ]
    return pa.record_batch(
        [pa.repeat(batch.column_names, n_rows), cells, pa.repeat(is_text, n_rows)],
        RECORD_SCHEMA,
    )


def _as_strings(column: pa.Array) -> pa.Array:
    if pa.types.is_nested(column.type) or pa.types.is_binary(column.type):
        return pa.array(
            [None if value is None else str(value) for value in column.to_pylist()],
            pa.string(),
        )
    return column.cast(pa.string())


def _read_avro_metadata(stream: pa.NativeFile) -> _FileMetadata:
    """Read an Avro container's declared schema and row count, which Spark's Avro source does not expose."""

    def read_long() -> int:
        value, shift = 0, 0
        while (byte := stream.read(1)[0]) >= 0x80:
            value = value | (byte & 0x7F) << shift
            shift = shift + 7
        return (value | byte << shift) >> 1

    def read_bytes() -> bytes:
        return stream.read(min(read_long(), stream.size()))

    if stream.read(len(_AVRO_MAGIC)) != _AVRO_MAGIC:
        raise ValueError("Not an Avro container")
    header, n_rows = {}, 0
    while n_entries := read_long():
        header |= {read_bytes(): read_bytes() for _ in range(n_entries)}
    sync_marker = stream.read(_AVRO_SYNC_BYTES)
    while len(sync_marker) < _AVRO_SYNC_BYTES or stream.tell() < stream.size():
        n_rows += read_long()
        stream.seek(read_long(), os.SEEK_CUR)
        if stream.read(_AVRO_SYNC_BYTES) != sync_marker:
            raise ValueError("A block of the Avro container is cut off")
    return _FileMetadata(n_rows, avro_schema=header[b"avro.schema"].decode())
