"""Streaming jobs. Each can be stopped between micro-batches and restarted without data loss or duplicates."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lexloom.analytics.sentiment import SentimentScorer, sentiment_counts
from lexloom.functions.sql import utc_date
from lexloom.models.store import ModelStore
from lexloom.operators.base import annotate
from lexloom.plans.reports import BYTES_PER_MB
from lexloom.plans.stage_lists import StageList, drop_intermediate_columns
from lexloom.sources import shards
from lexloom.sources.files import write_table
from lexloom.storage import make_folder, persisted, glob_with_hidden_folders
from lexloom.streaming.arrivals import run_available_now, read_file_stream
from lexloom.streaming.keyed_table import KeyedTable


def annotate_arrivals(
    stream_df: DataFrame,
    stage_list: StageList,
    store: ModelStore | None,
    output_dir: str,
    checkpoint_dir: str,
) -> None:
    """Apply a batch stage list to a stream, writing each micro-batch to a ``batch_id=N`` Parquet partition.

    Each micro-batch is processed as a static DataFrame, so models can be any size and can grow past the
    broadcast threshold between runs.
    """
    stages = stage_list.build(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _write_batch(
            drop_intermediate_columns(annotate(batch_df, stages), stages),
            output_dir,
            batch_id,
        )

    make_folder(stream_df.sparkSession, output_dir)
    run_available_now(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_batch),
        checkpoint_dir,
    )


def convert_new_shards(
    spark: SparkSession,
    root: str,
    output_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1000,
) -> None:
    """Append filtered articles from new shards to ``output_dir`` and malformed lines to ``rejects_dir``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            _write_batch(
                batch_df.filter("is_record").select(*shards.ARTICLE_FIELDS),
                output_dir,
                batch_id,
            )
            _write_batch(
                batch_df.filter("NOT is_record").select("raw_line"),
                rejects_dir,
                batch_id,
            )

    for directory in (output_dir, rejects_dir):
        make_folder(spark, directory)
    input_glob = glob_with_hidden_folders(spark, root)
    lines_df = read_file_stream(
        spark,
        input_glob,
        "raw_line string",
        "text",
        files_per_batch,
        **shards.scan_options(),
    )
    filtered_df = shards.parse_articles(lines_df).filter(
        f"NOT is_record OR {shards.has_letter_run('text')}"
    )
    pruned_df = filtered_df.selectExpr(
        "* EXCEPT (raw_line)", "if(is_record, NULL, raw_line) AS raw_line"
    )
    run_available_now(
        spark, pruned_df.writeStream.foreachBatch(process_batch), checkpoint_dir
    )


def update_daily_sentiment(
    reviews_df: DataFrame,
    scorer: SentimentScorer,
    table: KeyedTable,
    checkpoint_dir: str,
) -> None:
    """Maintain counts of positive, negative and unscored reviews per ``review_day``.

    There is no watermark, because each review must be counted once even if it arrives late or is redelivered.
    Reviews are scored first so that the shuffle and state store hold ids instead of text. Each micro-batch is
    scored as a static DataFrame, which supports models of any size, and written to a staging directory that is
    then read as a stream.
    """

    def score_batch(df: DataFrame) -> DataFrame:
        day_expr = utc_date("coalesce(created_at, arrived_at)")
        return scorer.score(df, "content").selectExpr(
            "CAST(review_id AS BIGINT)", f"{day_expr} AS review_day", "sentiment"
        )

    spark = reviews_df.sparkSession
    staging_dir = f"{table.path}/scored"
    make_folder(spark, staging_dir)
    writer = reviews_df.writeStream.foreachBatch(
        lambda df, batch_id: _write_batch(score_batch(df), staging_dir, batch_id)
    )
    run_available_now(spark, writer, f"{checkpoint_dir}-scoring")
    schema = "review_id bigint, review_day date, sentiment string"
    scored_df = read_file_stream(spark, staging_dir, schema, recursiveFileLookup="true")
    daily_counts_df = (
        _deduplicate_stream(scored_df, ["review_id"])
        .groupBy("review_day")
        .agg(*sentiment_counts())
    )
    _upsert_totals(daily_counts_df, table, checkpoint_dir)


def update_run_totals(
    stage_metrics_df: DataFrame, table: KeyedTable, checkpoint_dir: str
) -> None:
    """Maintain one row of totals per ``run_tag``, counting exact duplicate rows once."""
    totals_df = (
        _deduplicate_stream(stage_metrics_df, stage_metrics_df.columns)
        .groupBy("run_tag")
        .agg(
            expr("count(*) AS n_attempts"),
            expr("sum(coalesce(executor_run_time, 0)) / 1000 AS executor_sec"),
            expr(f"sum(coalesce(bytes_read, 0)) / {BYTES_PER_MB} AS input_mb"),
            expr("max(submitted_at) AS last_submitted_at"),
        )
    )
    _upsert_totals(totals_df, table, checkpoint_dir)


def _deduplicate_stream(stream_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Deduplicate a stream on ``key_cols``, retaining state indefinitely.

    Streaming ``dropDuplicates`` shuffles every duplicate, so a heavily repeated row would overload
    one task. To limit this skew, identical rows are first dropped within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates(key_cols)


def _upsert_totals(
    totals_df: DataFrame, table: KeyedTable, checkpoint_dir: str
) -> None:
    writer = totals_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    run_available_now(
        totals_df.sparkSession,
        writer,
        checkpoint_dir,
        state_partitions=table.n_partitions,
    )


def _write_batch(batch_df: DataFrame, output_dir: str, batch_id: int) -> None:
    """Write a micro-batch idempotently: a retry after a failure overwrites the same partition."""
    write_table(batch_df, f"{output_dir}/batch_id={batch_id}", "parquet")
