"""Read and write tables, inferring the file format from the path's extension."""

import math
import posixpath
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StructField,
    StructType,
    UserDefinedType,
)

from lexloom import storage
from lexloom.functions.sql import quoted
from lexloom.sources import delimited, records
from lexloom.sources.workbooks import read_workbooks, write_workbooks

DELIMITED_FORMATS = ("csv", "txt")
WORKBOOK_FORMATS = ("xls", "xlsx")
READABLE_FORMATS = (
    *DELIMITED_FORMATS,
    "json",
    "parquet",
    "avro",
    "orc",
    *WORKBOOK_FORMATS,
)
FORMATS = (*READABLE_FORMATS, "delta")
SAVE_MODES = ("overwrite", "append", "error", "ignore")

_COMPRESSION_EXTENSIONS = ("gz", "bz2", "deflate", "lz4", "snappy", "zst")
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Fully qualified class name of Spark's Avro source, which works even if the short name is not registered.
AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"
# The legacy .xls format requires the spark-excel connector on the classpath.
_PROVIDERS = {"avro": AVRO_SOURCE, "xls": "excel"}

# Session configuration required by Delta Lake.
_DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


class UnsupportedFormatError(ValueError):
    """Raised when a format is unknown or the session is not configured for it."""


def split_extension(path: str) -> tuple[str, str]:
    """Split a path's file name into (stem, extension), ignoring any compression suffix."""
    stem, extension = posixpath.splitext(posixpath.basename(path.rstrip("/")))
    if extension[1:].lower() in _COMPRESSION_EXTENSIONS:
        stem, extension = posixpath.splitext(stem)
    return stem, extension[1:]


def format_of(path: str, stated: str | None = None) -> str:
    """Return the lowercase file format: ``stated`` if given, otherwise inferred from the extension."""
    file_format = (stated or split_extension(path)[1]).lower()
    if file_format not in FORMATS:
        raise UnsupportedFormatError(
            f"The format {file_format!r} of {path} is not one of {', '.join(FORMATS)}"
        )
    return file_format


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    *,
    schema: StructType | str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Read a file, or a folder of files with the same columns.

    Delimited text and workbooks must have a header row. Without ``schema``, types for these formats and for
    JSON Lines are inferred, which takes an extra pass over the data. Values that cannot be cast become null.
    """
    file_format = format_of(path, file_format)
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"The input {path} does not exist")
    if file_format == "xlsx":
        return read_workbooks(spark, path, schema)
    if file_format == "delta":
        _require_delta(spark)
        return spark.read.load(path, "delta")
    if file_format in DELIMITED_FORMATS:
        return records.cast_string_columns(
            _read_delimited(spark, path, delimiter, schema), schema
        )
    reader = spark.read if schema is None else spark.read.schema(schema)
    if file_format == "xls":
        reader = reader.options(header=True, inferSchema=schema is None)
    return reader.format(_PROVIDERS.get(file_format, file_format)).load(
        storage.escape_glob(path)
    )


def read_raw_table(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    *,
    delimiter: str = ",",
) -> DataFrame:
    """Read a table like ``read_table``, but keep delimited text values as unmodified strings."""
    if format_of(path, file_format) in DELIMITED_FORMATS and storage.exists(
        spark, path
    ):
        return _read_delimited(spark, path, delimiter, None)
    return read_table(spark, path, file_format)


def _read_delimited(
    spark: SparkSession, path: str, delimiter: str, schema: StructType | str | None
) -> DataFrame:
    """Read all fields as strings, taking column names from ``schema`` if given, otherwise from the header."""
    delimiter = delimiter.replace(r"\t", "\t")
    columns = (
        records.as_struct(schema).names
        if schema
        else _deduplicate_column_names(delimited.header(spark, path, delimiter))
    )
    df = delimited.records(spark, path, [delimiter]).filter("NOT is_header")
    if not columns:
        return df.select()
    return df.selectExpr(
        f"inline(array({delimited.fields('record', delimiter, len(columns))}))"
    ).toDF(*columns)


def _deduplicate_column_names(header: Sequence[str | None]) -> list[str]:
    """Replace empty names with ``_c<index>`` and append the index to duplicate names, as Spark's CSV source does."""
    counts = Counter(name.lower() for name in header if name)
    return [
        name if name and counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(header)
    ]


def write_table(
    df: DataFrame,
    path: str,
    file_format: str | None = None,
    *,
    mode: str = "overwrite",
    delimiter: str = ",",
) -> bool:
    """Write ``df`` as a folder of part files and return whether anything was written.

    If the path exists, ``ignore`` skips the write and ``error`` raises ``FileExistsError``. Delimited
    text and workbooks store nested columns as JSON and cannot distinguish empty strings from nulls.
    """
    file_format = format_of(path, file_format)
    spark = df.sparkSession
    if mode not in SAVE_MODES:
        raise ValueError(
            f"The save mode {mode!r} is not one of {', '.join(SAVE_MODES)}"
        )
    if file_format == "delta":
        _require_delta(spark)
    if mode in ("error", "ignore") and storage.exists(spark, path):
        if mode == "error":
            raise FileExistsError(f"The output {path} already exists")
        return False

    if file_format == "xlsx":
        write_workbooks(_flatten_columns(df), path, mode)
    elif file_format in DELIMITED_FORMATS:
        options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            **_TIMESTAMP_OPTIONS,
        }
        _flatten_columns(df).write.save(
            path, "csv", mode, sep=delimiter, header=True, escape='"', **options
        )
    elif file_format == "json":
        df.write.save(path, "json", mode, ignoreNullFields=False, **_TIMESTAMP_OPTIONS)
    elif file_format == "xls":
        _flatten_columns(df).write.save(
            path, _PROVIDERS["xls"], mode, header=True, fileExtension="xls"
        )
    else:
        df.write.save(path, _PROVIDERS.get(file_format, file_format), mode)
    return True


def read_saved(df: DataFrame, path: str, *, delimiter: str = ",") -> DataFrame:
    """Read back the table written from ``df`` to ``path``, reusing its schema to skip inference."""
    stored_df = (
        _flatten_columns(df)
        if format_of(path) in (*DELIMITED_FORMATS, *WORKBOOK_FORMATS)
        else df
    )
    return read_table(
        df.sparkSession, path, schema=stored_df.schema, delimiter=delimiter
    )


def save_and_read(df: DataFrame, path: str, *, delimiter: str = ",") -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the saved table."""
    write_table(df, path, delimiter=delimiter)
    return read_saved(df, path, delimiter=delimiter)


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """List a saved table's data files, excluding marker and checksum files."""
    return storage.glob(spark, f"{storage.escape_glob(folder)}/[!._]*")


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    n_files: int | None = None,
    file_bytes: int = 128 << 20,
    delimiter: str = ",",
) -> None:
    """Compact the part files of the table at ``source`` into ``n_files`` valid files in ``target``.

    Source files are read in parallel and left unchanged. Each output file is written by a single task.
    ``n_files`` defaults to one file per ``file_bytes`` of source data.
    """
    if not source or not target:
        raise ValueError("Merging needs both a source folder and an output name")
    folders = sorted(
        storage.qualify_path(spark, path) + "/" for path in (source, target)
    )
    if folders[1].startswith(folders[0]):
        raise ValueError("The merged output must lie apart from its source")
    source_df = read_raw_table(spark, source, delimiter=delimiter)
    if n_files is None:
        n_files = max(math.ceil(storage.total_size(spark, source) / file_bytes), 1)
    write_table(
        source_df.repartition(n_files), target, format_of(source), delimiter=delimiter
    )


def _flatten_columns(df: DataFrame) -> DataFrame:
    def build_column_expr(field: StructField) -> str:
        name = quoted(field.name)
        is_nested = isinstance(
            field.dataType, (ArrayType, MapType, StructType, UserDefinedType)
        )
        return f"to_json({name}) AS {name}" if is_nested else name

    return df.selectExpr(*map(build_column_expr, df.schema))


def _require_delta(spark: SparkSession) -> None:
    missing = [
        f"{key}={value}"
        for key, value in _DELTA_SETTINGS.items()
        if value not in (spark.conf.get(key, None) or "")
    ]
    if missing:
        raise UnsupportedFormatError(
            f"Delta tables need a session with {' and '.join(missing)}"
        )
