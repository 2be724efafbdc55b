"""Ingest a folder of uploaded files that vary in format, header and separator, and may be corrupt."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from lexloom import storage
from lexloom.functions.sql import let, literal, quoted
from lexloom.functions.text import has_text
from lexloom.joins import Join, choose_join_strategy
from lexloom.sources import binary_files, delimited
from lexloom.sources.files import AVRO_SOURCE, DELIMITED_FORMATS, READABLE_FORMATS
from lexloom.sources.records import parse_json_object, record_columns, apply_schema

_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
_TEXT_FORMATS = (*DELIMITED_FORMATS, "json")


@dataclass(frozen=True)
class Inbox:
    """Reads all files in ``folder`` in one job, without letting a corrupt file block the others.

    ``manifest`` lists the files by ``file_name``, with a ``field_sep`` for delimited files (null means
    comma). Its other columns are passed through to the results. If files were renamed on upload, the
    report infers their format from the ``original_name`` column. ``file_format`` overrides all file
    extensions.

    All files of a format use the same code path regardless of their size or number: small files are
    packed into tasks, and large files are streamed and split across tasks.
    """

    folder: str
    manifest: DataFrame
    file_format: str | None = None

    @classmethod
    def of_folder(
        cls,
        spark: SparkSession,
        folder: str,
        delimiter: str = ",",
        file_format: str | None = None,
    ) -> Self:
        """Create an inbox from all non-empty files in ``folder``, using the same delimiter for each."""
        listing = spark.read.format("binaryFile").load(storage.escape_glob(folder))
        manifest = listing.selectExpr(
            f"{_FILE_NAME} AS file_name", f"{literal(delimiter)} AS field_sep"
        )
        return cls(folder, manifest, file_format)

    def read(
        self,
        formats: Sequence[str] = READABLE_FORMATS,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Return one row per record from files in the given formats, using ``schema`` or an inferred schema.

        A JSON line that is not a single complete object gets null values and is stored in ``corrupt_line``.
        With an explicit schema, JSON types are matched strictly: 5 is not a valid string and "5" is not a
        valid number. A file that cannot be read completely contributes no rows.
        """
        records = self._records(formats)
        if binary_formats := [fmt for fmt in formats if fmt not in _TEXT_FORMATS]:
            corrupt_files = self._outcomes(
                binary_formats, self._records(binary_formats), "0"
            ).filter("NOT is_whole")
            manifest = self.manifest.join(corrupt_files, "file_name", "anti")
        else:
            manifest = self.manifest
        records = self._join(
            records, manifest, ["file_name"], ["cells", "corrupt_line"], "inner"
        )
        passthrough_cols = [
            name for name in self.manifest.columns if name != "field_sep"
        ]
        return apply_schema(
            records,
            schema,
            passthrough_cols,
            ["corrupt_line"],
            "false" if schema is None else "is_json",
        )

    def report(self, control_column: str) -> DataFrame:
        """Return one row per file with its ``file_format``, ``status``, ``n_rows`` and ``control_total``.

        The status is 'unsupported', 'read' if all of the file's records were read, or 'unreadable' otherwise. The
        control total is the sum of the integers in ``control_column``, so senders can reconcile what was ingested.
        """
        control_expr = quoted(control_column)
        records = apply_schema(
            self._records(READABLE_FORMATS),
            f"{control_expr} bigint",
            ["file_name"],
            strict="is_json",
        )
        name_col = (
            "original_name" if "original_name" in self.manifest.columns else "file_name"
        )
        status_expr = f"""CASE WHEN NOT {self._is_of(READABLE_FORMATS, name_col)} THEN 'unsupported'
            WHEN is_whole THEN 'read' ELSE 'unreadable' END"""
        return (
            self.manifest.join(
                self._outcomes(READABLE_FORMATS, records, control_expr),
                "file_name",
                "left",
            )
            .selectExpr(
                "*",
                f"{self._format(name_col)} AS file_format",
                f"{status_expr} AS status",
            )
            .selectExpr(
                "* EXCEPT (field_sep, is_whole, n, total)",
                "if(status = 'read', n, NULL) AS n_rows",
                "if(status = 'read', total, NULL) AS control_total",
            )
        )

    @property
    def _spark(self) -> SparkSession:
        return self.manifest.sparkSession

    @cached_property
    def _join(self) -> Join:
        return choose_join_strategy(self.manifest)

    @cached_property
    def _opened(self) -> DataFrame:
        path_expr = f"concat({literal(storage.qualify_path(self._spark, self.folder))}, '/', file_name) AS address"
        files = self.manifest.filter(self._is_of(READABLE_FORMATS, "file_name"))
        return storage.materialize(
            binary_files.inspect_files(
                files.selectExpr(
                    "file_name",
                    f"{self._format('file_name')} AS file_format",
                    path_expr,
                )
            )
        )

    def _format(self, file_name_expr: str) -> str:
        if self.file_format:
            return literal(self.file_format.lower())
        return f"if(contains({file_name_expr}, '.'), lower(substring_index({file_name_expr}, '.', -1)), '')"

    def _is_of(self, formats: Sequence[str], file_name_expr: str = _FILE_NAME) -> str:
        """Build a SQL predicate on the file format. As a scan filter, it prunes other files without opening them."""
        return f"{self._format(file_name_expr)} IN ({', '.join(map(literal, formats))})"

    def _outcomes(
        self, formats: Sequence[str], records: DataFrame, control_expr: str
    ) -> DataFrame:
        """Return (file_name, is_whole, n, total) for each file that could be opened.

        Binary files are checked against their expected row count.
        """
        totals = records.groupBy("file_name").agg(
            expr("count(*) AS n"), expr(f"sum({control_expr}) AS total")
        )
        return (
            self._opened.filter(col("file_format").isin(*formats))
            .join(totals, "file_name", "left")
            .fillna(0, ["n", "total"])
            .selectExpr(
                "file_name", "coalesce(n = n_stated, true) AS is_whole", "n", "total"
            )
        )

    def _records(self, formats: Sequence[str]) -> DataFrame:
        """Read loosely typed records from files in the given formats, tagged with their file name."""
        if not formats or set(formats) - set(READABLE_FORMATS):
            raise ValueError(
                f"The formats {formats} are not all among {READABLE_FORMATS}"
            )
        dfs = [self._json_records()] if "json" in formats else []
        if selected_formats := [fmt for fmt in formats if fmt in DELIMITED_FORMATS]:
            dfs.append(self._delimited_records(selected_formats))
        if selected_formats := [fmt for fmt in formats if fmt not in _TEXT_FORMATS]:
            dfs.append(
                binary_files.read_records(
                    self._opened.filter(col("file_format").isin(selected_formats))
                )
            )
        if "avro" in formats:
            dfs += self._avro_records()
        return reduce(DataFrame.unionByName, map(_add_missing_columns, dfs))

    def _json_records(self) -> DataFrame:
        lines = self._spark.read.text(storage.escape_glob(self.folder)).filter(
            self._is_of(["json"])
        )
        variants_expr = f"map_values({parse_json_object('value', 'variant')})"
        return (
            lines.filter(has_text("value"))
            .selectExpr(
                f"{_FILE_NAME} AS file_name",
                "value",
                f"{parse_json_object('value')} AS fields",
            )
            .selectExpr(
                "file_name",
                "map_keys(fields) AS names",
                "map_values(fields) AS cells",
                f"transform({variants_expr}, v -> schema_of_variant(v) = 'STRING') AS is_text",
                "if(fields IS NULL, value, NULL) AS corrupt_line",
                "true AS is_json",
            )
        )

    def _delimited_records(self, formats: Sequence[str]) -> DataFrame:
        files = self.manifest.filter(self._is_of(formats, "file_name")).selectExpr(
            "xxhash64(file_name) AS file",
            "file_name",
            "coalesce(nullif(field_sep, ''), ',') AS separator",
        )
        # A join could reorder the lines, so inline the IDs of files with non-comma separators in the query plan.
        file_ids_df = files.groupBy("separator").agg(
            expr("collect_list(file) FILTER (WHERE separator != ',')")
        )
        ids_by_sep = dict(file_ids_df.collect()) or {",": []}
        file_id_expr = f"xxhash64({_FILE_NAME})"
        sep_expr = "','"
        for separator in sorted(ids_by_sep.keys() - {","}):
            id_literals = ", ".join(f"{file_id}L" for file_id in ids_by_sep[separator])
            sep_expr = f"if(file IN ({id_literals}), {literal(separator)}, {sep_expr})"
        records = delimited.records(
            self._spark,
            self.folder,
            ids_by_sep,
            file_id_expr,
            sep_expr,
            self._is_of(formats),
        )

        headers = storage.materialize(
            records.filter("is_header")
            .selectExpr("file", "record AS header")
            .join(files, "file")
        )
        max_fields = 1 + (
            headers.selectExpr(
                "max(length(header) - length(replace(header, separator)))"
            ).first()[0]
            or 0
        )

        def build_cells_expr(record_expr: str) -> str:
            parsed = delimited.dispatch_by_separator(
                ids_by_sep, lambda sep: delimited.fields(record_expr, sep, max_fields)
            )
            return let(
                f"array({', '.join(f'_fields.f{i}' for i in range(max_fields))})",
                _fields=parsed,
            )

        parsed_headers = headers.selectExpr(
            "file", "file_name", "separator", f"{build_cells_expr('header')} AS names"
        )
        rows = choose_join_strategy(parsed_headers)(
            records.filter("NOT is_header"),
            parsed_headers,
            ["file"],
            ["record"],
            "inner",
        )
        return rows.selectExpr(
            "file_name", "names", f"{build_cells_expr('record')} AS cells"
        )

    def _avro_records(self) -> Iterator[DataFrame]:
        """Yield one DataFrame per distinct Avro schema, since Spark's Avro source accepts one schema per scan."""
        files = self._opened.filter("avro_schema IS NOT NULL")
        for (schema,) in files.select("avro_schema").distinct().collect():
            folder = storage.escape_glob(self.folder)
            df = self._spark.read.load(
                folder, AVRO_SOURCE, avroSchema=schema, ignoreCorruptFiles=True
            )
            records = df.filter(self._is_of(["avro"])).selectExpr(
                f"{_FILE_NAME} AS file_name", *record_columns(df)
            )
            matching_files = files.filter(f"avro_schema = {literal(schema)}").select(
                "file_name"
            )
            yield self._join(records, matching_files, ["file_name"], ["cells"], "inner")


def _add_missing_columns(records: DataFrame) -> DataFrame:
    defaults = {
        "is_text": "CAST(NULL AS ARRAY<BOOLEAN>)",
        "corrupt_line": "CAST(NULL AS STRING)",
        "is_json": "false",
    }
    return records.selectExpr(
        "*",
        *(
            f"{sql} AS {name}"
            for name, sql in defaults.items()
            if name not in records.columns
        ),
    )
