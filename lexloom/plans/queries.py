"""Example queries that run declarative stage lists and report run metrics."""

import time

from pyspark.sql import DataFrame, SparkSession

from lexloom import duckdb_sql as duck
from lexloom import storage, tables
from lexloom.concurrency import run_in_background
from lexloom.operators.base import annotate
from lexloom.plans.incremental import BatchOutput, monthly_batches
from lexloom.plans.stage_lists import Catalogue, drop_intermediate_columns
from lexloom.sources.files import read_table

_STOP_ATTEMPTS = 5


def document_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's content words, sentence count and token count using the ``text_profile`` preset."""
    stage_list = Catalogue.presets()["text_profile"]
    profiled_df = stage_list.run(
        tables.load(spark, data_dir, "documents"),
        tables.open_model_store(spark, data_dir),
    )
    return profiled_df.selectExpr(
        "doc_id",
        "lang",
        "size(sentences) AS n_sentences",
        "size(tokens) AS n_tokens",
        "terms",
    )


DOCUMENT_CONTENT_WORDS_SQL = f"""
    SELECT doc_id, lang, CAST(len({duck.sentences('text')}) AS INT) AS n_sentences,
        CAST(len({duck.tokens('text')}) AS INT) AS n_tokens, {duck.terms('text')} AS terms
    FROM documents, {duck.STOP_LISTS}"""


def statement_word_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each statement's word forms and lemmas from the annotation columns of a stage list with no finisher."""
    stage_list = Catalogue.presets()["word_forms"]
    annotated_df = stage_list.run(
        tables.load(spark, data_dir, "statements"),
        tables.open_model_store(spark, data_dir),
    )
    return annotated_df.selectExpr(
        "statement_id", "text", "form.result AS forms", "lemma.result AS lemmas"
    )


STATEMENT_WORD_FORMS_SQL = f"""
    SELECT statement_id, text, {duck.words('text')} AS forms, coalesce(lemmas, []) AS lemmas
    FROM statements LEFT JOIN (
        SELECT statement_id, list(coalesce(lemma, lower(piece)) ORDER BY piece_no) AS lemmas
        FROM {duck.match_spans('statements', 'text', duck.TOKEN, 'statement_id')}
        LEFT JOIN {duck.LEMMAS} ON word = lower(piece)
        GROUP BY statement_id) USING (statement_id)"""


SENTENCES_AFTER_RERUN_SQL = f"""
    SELECT doc_id, CAST(len({duck.sentences('text')}) AS INT) AS n_sentences, {duck.sentences('text')} AS sentences
    FROM documents"""


STAGE_METRICS_REPORT_SQL = """
    SELECT run_tag, job_id, stage_id, stage_name,
        stage_duration / 1000 AS stage_sec, executor_run_time / 1000 AS executor_sec,
        round(bytes_read / 1048576, 2) AS input_mb, round(bytes_written / 1048576, 2) AS output_mb,
        round(shuffle_total_bytes_read / 1048576, 2) AS shuffle_in_mb,
        round(shuffle_bytes_written / 1048576, 2) AS shuffle_out_mb
    FROM stage_log"""


def reviews_appended_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write review terms incrementally by arrival month and read them back. The last batch is submitted twice."""
    stages = (
        Catalogue.presets()["text_profile"]
        .reading("content")
        .build(tables.open_model_store(spark, data_dir))
    )
    output = BatchOutput(spark, storage.new_scratch_path(spark, "review-terms"))

    def with_terms(batch_df: DataFrame) -> DataFrame:
        return drop_intermediate_columns(annotate(batch_df, stages), stages).drop(
            "sentences", "tokens"
        )

    batches = list(
        monthly_batches(tables.load(spark, data_dir, "reviews"), "arrived_at").items()
    )
    for month, batch_df in batches + batches[-1:]:
        output.submit(month, batch_df, with_terms)
    return output.read("review_id bigint, terms array<string>").select(
        "review_id", "batch_month", "terms"
    )


REVIEWS_APPENDED_BY_MONTH_SQL = f"""
    SELECT review_id, strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m') AS batch_month,
        {duck.terms('content')} AS terms
    FROM reviews, {duck.STOP_LISTS}"""
