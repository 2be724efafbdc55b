"""Read delimited text of any size in parallel, including files with multiline quoted fields.

Spark's CSV source can split a file or preserve quoted line breaks, but not both. This module reads files as lines,
which Spark can split freely. A line's quotes determine whether it ends inside a quoted field, so a lightweight pass
over the files large enough to be split finds the splits that start mid-field. Each task then assembles its lines into
records, the few records that cross split boundaries are reassembled separately, and Spark's CSV parser parses all
records into fields.
"""

import itertools
import re
import sys
from collections.abc import Callable, Collection, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, expr

from lexloom import storage
from lexloom.functions.batches import to_list_array
from lexloom.functions.sql import literal

# Matches an unquoted field, or the text after a field's closing quote, up to the next separator.
_UNQUOTED = r"(?:[^\QSEP\E]++|(?!\QSEP\E).)*+"
_QUOTED = r'(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = rf'(?:(?:"{_QUOTED}"|(?!")){_UNQUOTED}\QSEP\E)*+"{_QUOTED}\z'
# Match lines that end inside quotes, when starting outside or inside quotes respectively.
_OPENS_QUOTE = rf"(?s)\A{_ENDS_IN_QUOTES}"
_STAYS_IN_QUOTES = rf'(?s)\A{_QUOTED}(?:\z|"{_UNQUOTED}\QSEP\E{_ENDS_IN_QUOTES})'

_SPLIT_KEY = ["file", "split"]
_RECORD_SCHEMA = "file bigint, is_header boolean, record string"
_FRAGMENT_SCHEMA = (
    "file bigint, first_split bigint, split bigint, is_header boolean, fragment string"
)


def records(
    spark: SparkSession,
    path: str,
    separators: Collection[str],
    file_id_expr: str = "xxhash64(_metadata.file_path)",
    separator_expr: str = "NULL",
    file_filter: str = "true",
) -> DataFrame:
    """Return (file, is_header, record) for each non-empty record in a file or folder, without its line terminator.

    The optional arguments are SQL expressions over a file's ``_metadata``: ``file_id_expr`` gives its unique
    numeric ID, ``separator_expr`` selects one of ``separators``, and ``file_filter`` decides whether to read it.
    """

    def build_match_expr(pattern: str) -> str:
        return dispatch_by_separator(
            separators,
            lambda sep: f"value RLIKE {literal(pattern.replace('SEP', sep))}",
        )

    split_bytes = _compute_split_bytes(spark, path)
    lines = _read_lines(spark, path, split_bytes).filter(file_filter)
    lines = lines.selectExpr(
        "value",
        "_metadata",
        f"{file_id_expr} AS file",
        f"{separator_expr} AS separator",
    )
    flagged_lines = lines.selectExpr(
        "file",
        "_metadata.file_block_start AS split",
        f"""contains(value, '"') AND {build_match_expr(_OPENS_QUOTE)} AS opens""",
        f"""NOT contains(value, '"') OR {build_match_expr(_STAYS_IN_QUOTES)} AS stays_open""",
        "value",
        "_metadata.file_size AS file_size",
    )
    large_file_lines = flagged_lines.filter(f"file_size > {split_bytes}")
    record_starts = _find_cross_split_records(large_file_lines)
    starts_bc = spark.sparkContext.broadcast(record_starts)

    def make_mapper(col: str):
        return lambda batches: (
            batch
            for batch in _join_lines(batches, starts_bc.value)
            if col in batch.column_names
        )

    records_df = flagged_lines.mapInArrow(make_mapper("record"), _RECORD_SCHEMA)
    if record_starts:
        fragments = large_file_lines.mapInArrow(
            make_mapper("fragment"), _FRAGMENT_SCHEMA
        ).groupBy("file", "first_split")
        concat_expr = r"array_join(sort_array(collect_list(struct(split, fragment))).fragment, '\n')"
        records_df = records_df.union(
            fragments.agg(bool_or("is_header"), expr(concat_expr)).drop("first_split")
        )
    return records_df.withColumn(
        "record",
        expr(r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"),
    )


def fields(record_expr: str, separator: str, n_fields: int) -> str:
    """Build SQL that parses a record's first ``n_fields`` fields into a struct (``f0``, ``f1``, ...).

    Empty and missing fields are null.
    """
    schema = ", ".join(f"f{i} string" for i in range(n_fields))
    return f"""from_csv({record_expr}, '{schema}', map('sep', {literal(separator.replace("\\", "\\\\"))}, 'escape', '"'))"""


def header(spark: SparkSession, path: str, separator: str) -> list[str | None]:
    """Return the first record's fields from a file, or from one file in a folder; empty if there are no records."""
    lines = _read_lines(spark, path, split_bytes=sys.maxsize)
    field_pattern = re.compile(
        rf'(?:"{_QUOTED}"?)?(?:(?!{re.escape(separator)})[^\n])*+'
    )
    for n_lines in (16**power for power in itertools.count(1)):
        head = lines.take(n_lines)
        text = "\n".join(line for (line,) in head).lstrip("\r\n")
        end, n_fields = field_pattern.match(text).end(), 1
        while text.startswith(separator, end):
            end = field_pattern.match(text, end + len(separator)).end()
            n_fields = n_fields + 1
        if end < len(text) or len(head) < n_lines:
            record_expr = literal(text[:end].removesuffix("\r"))
            return (
                list(
                    spark.sql(
                        f"SELECT {fields(record_expr, separator, n_fields)}"
                    ).first()[0]
                )
                if text
                else []
            )


def dispatch_by_separator(
    separators: Collection[str], build_expr: Callable[[str], str]
) -> str:
    """Build SQL that evaluates ``build_expr(sep)`` for whichever of ``separators`` is in the ``separator`` column."""
    *others, last = sorted(separators)
    cases = "".join(
        f"WHEN {literal(separator)} THEN {build_expr(separator)} "
        for separator in others
    )
    return (
        f"CASE separator {cases}ELSE {build_expr(last)} END"
        if others
        else build_expr(last)
    )


def _compute_split_bytes(spark: SparkSession, path: str) -> int:
    """Compute the split size Spark would use given the session's current configuration and parallelism."""
    conf = spark._jsparkSession.sessionState().conf()
    total_bytes = (
        storage.total_size(spark, path)
        + storage.count_files(spark, path) * conf.filesOpenCostInBytes()
    )
    bytes_per_core = max(
        total_bytes // spark.sparkContext.defaultParallelism,
        conf.filesOpenCostInBytes(),
    )
    return min(bytes_per_core, conf.filesMaxPartitionBytes())


def _read_lines(spark: SparkSession, path: str, split_bytes: int) -> DataFrame:
    """Read lines in splits of ``split_bytes``, preserving carriage returns.

    Spark recomputes the split size for every scan based on the executors currently available. Every pass over the
    lines must see the same splits, so the source is created in a cloned session with a fixed split size.
    """
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    cloned_session.conf().set("spark.sql.files.minPartitionNum", "1")
    logical_plan = (
        cloned_session.read()
        .option("lineSep", "\n")
        .text(storage.escape_glob(path))
        .logicalPlan()
    )
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_cls.ofRows(spark._jsparkSession, logical_plan), spark)


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Iterator[pa.RecordBatch]]]:
    """Yield ((file, split), line batches) for each split that a task reads."""

    def slice_by_key(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        keys = np.column_stack([batch[name].to_numpy() for name in _SPLIT_KEY])
        bounds = [
            0,
            *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1),
            len(batch),
        ]
        return (
            (tuple(keys[start].tolist()), batch[start:end])
            for start, end in itertools.pairwise(bounds)
        )

    for key, slices in itertools.groupby(
        itertools.chain.from_iterable(map(slice_by_key, batches)), itemgetter(0)
    ):
        yield key, map(itemgetter(1), slices)


def _ends_inside_quotes(lines: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
    """Return whether each line ends inside quotes. Each line sets, preserves or toggles the quote state."""
    opens, stays_open = (
        np.append(starts_inside, lines[name]) for name in ("opens", "stays_open")
    )
    last_set_index = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), 0)
    )
    toggle_counts = np.cumsum(opens & ~stays_open)
    return (
        opens[last_set_index]
        ^ ((toggle_counts - toggle_counts[last_set_index]) % 2 == 1)
    )[1:]


def _find_cross_split_records(flagged_lines: DataFrame) -> dict[tuple[int, int], int]:
    """Map each (file, split) that starts inside quotes to the split where that record starts.

    Collects one small row per split to the driver, which is less than Spark already holds to plan the scan.
    """

    def summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_key, line_batches in _group_by_split(batches):
            from_outside, from_inside, ever_closes = False, True, False
            for lines in line_batches:
                quote_states = _ends_inside_quotes(lines, from_inside)
                from_outside, from_inside = (
                    _ends_inside_quotes(lines, from_outside)[-1],
                    quote_states[-1],
                )
                ever_closes |= not quote_states.all()
            yield pa.record_batch(
                [
                    [value]
                    for value in (*split_key, from_outside, from_inside, ever_closes)
                ],
                columns,
            )

    columns = [*_SPLIT_KEY, "from_outside", "from_inside", "ever_closes"]
    schema = ", ".join(
        f"{name} {'bigint' if name in _SPLIT_KEY else 'boolean'}" for name in columns
    )
    summaries = (
        flagged_lines.drop("value").mapInArrow(summarise_splits, schema).collect()
    )
    record_starts = {}
    for _, file_summaries in itertools.groupby(sorted(summaries), itemgetter(0)):
        start_split = None
        for file_id, split, from_outside, from_inside, ever_closes in file_summaries:
            if start_split is None:
                start_split = split if from_outside else None
                continue
            record_starts[file_id, split] = start_split
            if ever_closes:
                start_split = split if from_inside else None
    return record_starts


def _join_lines(
    batches: Iterable[pa.RecordBatch], record_starts: dict
) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete records, plus fragments of the records that cross split boundaries."""

    def build_fragment(first_split: int, text: pa.Array) -> pa.RecordBatch:
        metadata = {
            "file": [file_id],
            "first_split": [first_split],
            "split": [split],
            "is_header": [header_pending],
        }
        return pa.record_batch(metadata | {"fragment": text})

    for (file_id, split), line_batches in _group_by_split(batches):
        start_split, header_pending, buffer = (
            record_starts.get((file_id, split), split),
            split == 0,
            [],
        )
        for lines in line_batches:
            record_ends = (
                np.flatnonzero(
                    ~_ends_inside_quotes(lines, bool(buffer) or start_split != split)
                )
                + 1
            )
            buffer.append(lines["value"])
            if not len(record_ends):
                continue
            buffered_lines = pa.concat_arrays(buffer)
            record_ends += len(buffered_lines) - len(lines)
            rows = pc.binary_join(
                to_list_array(buffered_lines, np.diff(record_ends, prepend=0)), "\n"
            )
            buffer = (
                [buffered_lines[record_ends[-1] :]]
                if record_ends[-1] < len(buffered_lines)
                else []
            )
            if start_split != split:
                yield build_fragment(start_split, rows[:1])
                start_split, rows = split, rows[1:]
            if len(
                rows := rows.filter(
                    pc.and_(pc.not_equal(rows, ""), pc.not_equal(rows, "\r"))
                )
            ):
                is_header, header_pending = (
                    header_pending & (np.arange(len(rows)) == 0),
                    False,
                )
                yield pa.record_batch(
                    {
                        "file": pa.repeat(file_id, len(rows)),
                        "is_header": is_header,
                        "record": rows,
                    }
                )
        if buffer:
            buffered_lines = pa.concat_arrays(buffer)
            yield build_fragment(
                start_split,
                pc.binary_join(
                    to_list_array(buffered_lines, [len(buffered_lines)]), "\n"
                ),
            )
