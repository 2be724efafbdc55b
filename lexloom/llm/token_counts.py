"""Per-document token counts for flat, unindexed token files.

Each file contains only fixed-width token ids, with an end-of-document (EOD) id after each document. Files are split
into blocks regardless of document boundaries, and each block is searched for the EOD id in one vectorised comparison.
A prefix scan then gives each block the number of documents that ended before it and the position of the last EOD id,
which resolves documents that span blocks. Files and documents of any size can therefore be spread over many tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lexloom import storage
from lexloom.functions.batches import to_list_array
from lexloom.llm.prefix_scan import exclusive_scan

_BLOCKS_PER_TASK = 32


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list (path, length) for the files under ``path``, which may be a glob, without opening them."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "path", "length"
    )


def count_tokens(
    files: DataFrame, eod_id: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return (path, ordinal, start, n_tokens, is_terminated) for each document in the (path, length) table ``files``.

    ``dtype`` is the NumPy dtype of a token id. ``ordinal`` is the document's zero-based index in its file, ``start``
    is its token offset, and ``n_tokens`` excludes its ``eod_id``. Two consecutive EOD ids delimit an empty document,
    and any tokens after the last one form an unterminated document.

    Files listed more than once are deduplicated. Empty files and rows with a null path or length produce no documents,
    and other columns are ignored. A file that ends mid-id or is shorter than its stated length raises an error.
    """
    id_bytes = np.dtype(dtype).itemsize
    spark = files.sparkSession
    valid_files = (
        files.select("path", "length")
        .filter("path IS NOT NULL AND length > 0")
        .distinct()
    )
    blocks = valid_files.selectExpr(
        "*",
        f"explode(sequence(0L, (length - 1) DIV {block_tokens * id_bytes})) AS block",
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(blocks.count() / _BLOCKS_PER_TASK),
    )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.to_pylist()):
                start = block["block"] * block_tokens
                ids = _read_ids(
                    block["path"], block["length"], np.dtype(dtype), start, block_tokens
                )
                ends = np.flatnonzero(ids == eod_id) + start
                yield batch.slice(row, 1).append_column(
                    "ends", to_list_array(ends, [len(ends)])
                )

    scanned_blocks = storage.materialize(
        blocks.selectExpr("path", "CAST(length AS BIGINT) AS length", "block")
        .repartition(n_tasks, "path", "block")
        .mapInArrow(
            find_document_ends,
            "path string, length bigint, block bigint, ends array<bigint>",
        )
        .selectExpr(
            "*",
            "size(ends) AS n_ends",
            "array_max(ends) AS last_end",
            f"block DIV {_BLOCKS_PER_TASK} AS part",
        )
    )
    lacks_eod = f"(block + 1) * {block_tokens} >= file_tokens AND greatest(last_end, previous_end) < file_tokens - 1"
    return (
        exclusive_scan(
            scanned_blocks,
            ["path"],
            "part",
            ["block"],
            sums=["n_ends"],
            maxima=["last_end"],
        )
        .selectExpr(
            "*",
            f"length DIV {id_bytes} AS file_tokens",
            "coalesce(last_end_before, -1) AS previous_end",
        )
        .selectExpr(
            "*", f"if({lacks_eod}, array_append(ends, file_tokens), ends) AS stops"
        )
        .selectExpr(
            "*", "slice(array_prepend(stops, previous_end), 1, size(stops)) AS previous"
        )
        .selectExpr(
            "path",
            "n_ends_before",
            "file_tokens",
            "posexplode(arrays_zip(previous, stops)) AS (number, span)",
        )
        .selectExpr(
            "path",
            "n_ends_before + number AS ordinal",
            "span.previous + 1 AS start",
            "span.stops - span.previous - 1 AS n_tokens",
            "span.stops < file_tokens AS is_terminated",
        )
    )


def _read_ids(
    uri: str, length: int, dtype: np.dtype, start: int, count: int
) -> np.ndarray:
    offset = start * dtype.itemsize
    n_bytes = min(count * dtype.itemsize, length - offset)
    file_system, path = storage.resolve_arrow_path(uri)
    with file_system.open_input_file(path) as file:
        content = file.read_at(n_bytes, offset)
    if len(content) < n_bytes or n_bytes % dtype.itemsize:
        raise ValueError(
            f"{uri} does not hold {length} bytes of whole {dtype.itemsize}-byte ids"
        )
    return np.frombuffer(content, dtype)
