"""Predefined queries that write a table from a data directory in a given format and read it back."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from lexloom import duckdb_sql as duck
from lexloom import storage, tables
from lexloom.concurrency import run_concurrently
from lexloom.functions.batches import create_small_df
from lexloom.operators.tokens import tokenize_text
from lexloom.sources.files import (
    UnsupportedFormatError,
    read_table,
    save_and_read,
    write_table,
)
from lexloom.sources.synthetic import trial_table


def _output_path(spark: SparkSession, file_name: str) -> str:
    return f"{storage.new_scratch_path(spark, 'output')}/{file_name}"


def _round_trip_with_file_schema(df: DataFrame, file_name: str) -> DataFrame:
    """Write ``df`` and read it back using the schema embedded in the files."""
    path = _output_path(df.sparkSession, file_name)
    write_table(df, path)
    return read_table(df.sparkSession, path)


def reviews_as_delimited_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the reviews through pipe-delimited text. Lossless, except that empty strings become null."""
    return save_and_read(
        tables.scan(spark, data_dir, "reviews"),
        _output_path(spark, "reviews.txt"),
        delimiter="|",
    )


REVIEWS_AS_DELIMITED_TEXT_SQL = """
    SELECT * REPLACE (
        nullif(title, '') AS title, nullif(content, '') AS content,
        nullif(polarity, '') AS polarity, nullif(lang, '') AS lang)
    FROM reviews"""


def tagged_texts_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the tagged texts and their label arrays through JSON Lines."""
    return save_and_read(
        tables.scan(spark, data_dir, "tagged_texts"),
        _output_path(spark, "tagged_texts.json"),
    )


TAGGED_TEXTS_AS_JSON_SQL = "SELECT * FROM tagged_texts"


def token_annotations_as_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the reviews' token annotations through Parquet and return the tokens and their offsets."""
    annotated_df = (
        tokenize_text(tables.load(spark, data_dir, "reviews"), "content")
        .to_frame()
        .drop("document")
    )
    return _round_trip_with_file_schema(annotated_df, "reviews.parquet").selectExpr(
        "review_id",
        "token.result AS tokens",
        "token.begin AS begins",
        "token.end AS ends",
    )


TOKEN_ANNOTATIONS_AS_PARQUET_SQL = f"""
    SELECT review_id, {duck.tokens('content')} AS tokens, coalesce(begins, []) AS begins, coalesce(ends, []) AS ends
    FROM reviews LEFT JOIN (
        SELECT review_id, list(begin_pos ORDER BY piece_no) AS begins, list(end_pos ORDER BY piece_no) AS ends
        FROM {duck.match_spans('(SELECT DISTINCT * FROM reviews)', 'content', duck.TOKEN, 'review_id')}
        GROUP BY review_id) USING (review_id)"""


def reviews_as_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the reviews through Avro."""
    return _round_trip_with_file_schema(
        tables.scan(spark, data_dir, "reviews"), "reviews.avro"
    )


REVIEWS_AS_AVRO_SQL = "SELECT * FROM reviews"


def mixed_rows_as_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the mixed-type table through ORC."""
    return _round_trip_with_file_schema(
        tables.scan(spark, data_dir, "mixed_rows"), "mixed_rows.orc"
    )


MIXED_ROWS_AS_ORC_SQL = "SELECT * FROM mixed_rows"


def mixed_rows_as_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the mixed-type table through a directory of Excel workbooks. Empty strings become null."""
    return save_and_read(
        tables.load(spark, data_dir, "mixed_rows"),
        _output_path(spark, "mixed_rows.xlsx"),
    )


MIXED_ROWS_AS_WORKBOOKS_SQL = """
    SELECT * REPLACE (
        nullif(text_column1, '') AS text_column1, nullif(text_column2, '') AS text_column2,
        nullif(category1, '') AS category1, nullif(category2, '') AS category2)
    FROM mixed_rows"""


def delta_save_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to write the reviews as a Delta table. Return one row with the outcome, failure reason and row count."""
    reviews_df = tables.scan(spark, data_dir, "reviews")
    try:
        reviews_df, outcome, reason = (
            _round_trip_with_file_schema(reviews_df, "reviews.delta"),
            "written",
            None,
        )
    except UnsupportedFormatError as error:
        outcome, reason = "refused", str(error)
    return reviews_df.agg(
        lit(outcome).alias("outcome"),
        lit(reason).cast("string").alias("reason"),
        expr("count(*) AS n_rows"),
    )


def save_mode_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcomes of five writes of the mixed-type table to one path per format, using all four save modes."""
    df = tables.scan(spark, data_dir, "mixed_rows")

    def run_save_modes(file_format: str) -> list[tuple]:
        path = _output_path(spark, f"mixed_rows.{file_format}")
        results = []
        for step_no, mode in enumerate(
            ["error", "append", "ignore", "error", "overwrite"], start=1
        ):
            try:
                outcome = "written" if write_table(df, path, mode=mode) else "skipped"
            except FileExistsError:
                outcome = "refused"
            saved_df = read_table(spark, path, schema=df.schema)
            counts = saved_df.selectExpr("count(*)", "count(DISTINCT row_id)").first()
            results.append((file_format, step_no, mode, outcome, *counts))
        return results

    results_by_format = run_concurrently(
        spark, [partial(run_save_modes, fmt) for fmt in ("csv", "json", "parquet")]
    )
    schema = "file_format string, step_no int, save_mode string, outcome string, n_rows bigint, n_ids bigint"
    return create_small_df(
        spark, [row for results in results_by_format for row in results], schema
    )


SAVE_MODE_OUTCOMES_SQL = """
    SELECT unnest(['csv', 'json', 'parquet']) AS file_format, step_no, save_mode, outcome,
        copies * (SELECT count(*) FROM mixed_rows) AS n_rows, (SELECT count(*) FROM mixed_rows) AS n_ids
    FROM (VALUES
        (1, 'error', 'written', 1), (2, 'append', 'written', 2), (3, 'ignore', 'skipped', 2),
        (4, 'error', 'refused', 2), (5, 'overwrite', 'written', 1)) AS steps (step_no, save_mode, outcome, copies)"""


def saved_trial_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic table with the mixed-type table's row count and round-trip it through CSV."""
    synthetic_df = trial_table(
        spark, tables.scan(spark, data_dir, "mixed_rows").count()
    )
    return save_and_read(synthetic_df, _output_path(spark, "trial_table.csv"))
