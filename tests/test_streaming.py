from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from lexloom.analytics.sentiment import SentimentScorer
from lexloom.functions.batches import create_small_df
from lexloom.models.lexicon import LemmaDictionary
from lexloom.models.linear import LinearClassifier
from lexloom.plans.stage_lists import Catalogue, StageList
from lexloom.streaming import jobs
from lexloom.streaming.arrivals import read_file_stream
from lexloom.streaming.keyed_table import KeyedTable
from tests.awkward import EDGE_CASE_TEXTS
from tests.compare import assert_same_rows
from tests.frames import texts, make_word_vectors


@pytest.fixture
def deliver(spark, tmp_path):
    """Returns a function that appends a DataFrame to the input directory as one file and returns the file stream."""

    def append_file(df):
        df.coalesce(1).write.parquet(str(tmp_path / "arrivals"), "append")
        return read_file_stream(
            spark, str(tmp_path / "arrivals"), df.schema, files_per_batch=1
        )

    return append_file


def delete_last_commit(checkpoint_dir):
    """Deletes the latest checkpoint commit to simulate a crash just before a micro-batch is committed."""
    last_commit = max(
        Path(checkpoint_dir, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


def test_streaming_output_matches_batch_output(spark, store, deliver, tmp_path):
    stage_list = Catalogue.presets()["text_profile"]
    dirs = (str(tmp_path / "output"), str(tmp_path / "progress"))
    df = texts(spark, EDGE_CASE_TEXTS)
    deliver(df.filter("id < 5"))
    jobs.annotate_arrivals(
        deliver(df.filter("id BETWEEN 5 AND 9")), stage_list, store, *dirs
    )
    delete_last_commit(dirs[1])
    jobs.annotate_arrivals(deliver(df.filter("id > 9")), stage_list, store, *dirs)
    assert_same_rows(
        spark.read.parquet(dirs[0]).drop("batch_id"),
        map(tuple, stage_list.run(df, store).collect()),
    )


def test_stream_resumes_after_model_exceeds_broadcast_threshold(
    spark, store, deliver, tmp_path, forbid_broadcast
):
    store.save(
        "mine",
        LemmaDictionary(
            create_small_df(spark, [("mice", "mouse")], "form string, lemma string")
        ),
    )
    stages = [
        {
            "name": "document_assembler",
            "params": {"inputCol": "text", "outputCol": "document"},
        },
        {"name": "tokenizer", "params": {"inputCol": "document", "outputCol": "token"}},
        {
            "name": "lemmatizer",
            "params": {"inputCol": "token", "outputCol": "lemma", "model_name": "mine"},
        },
        {"name": "finisher", "params": {"inputCols": ["lemma"]}},
    ]
    job_args = (
        StageList({"stages": stages}),
        store,
        str(tmp_path / "out"),
        str(tmp_path / "progress"),
    )
    jobs.annotate_arrivals(deliver(texts(spark, ["two mice"])), *job_args)
    forbid_broadcast()
    store.save("mine", store.load(LemmaDictionary, "mine"))
    jobs.annotate_arrivals(deliver(texts(spark, ["ten mice"])), *job_args)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("lemma"),
        [("two@mouse",), ("ten@mouse",)],
    )


def test_daily_counts_handle_late_data_duplicates_and_crash_recovery(
    spark, deliver, tmp_path, forbid_broadcast
):
    def make_reviews(*rows):
        return create_small_df(
            spark,
            rows,
            "review_id bigint, content string, created_at timestamp, arrived_at timestamp",
        )

    january = datetime(2025, 1, 1, 23, 30, tzinfo=UTC)
    june = datetime(2025, 6, 1, tzinfo=UTC)
    classifier = LinearClassifier(
        ["negative", "positive"], [[-1], [1]], [0, 0], "plane"
    )
    table = KeyedTable(spark, str(tmp_path / "days"), "review_day", n_partitions=2)
    job_args = (
        SentimentScorer(make_word_vectors(spark, good=[1], bad=[-1]), classifier),
        table,
    )
    checkpoint_dir = str(tmp_path / "progress")
    jobs.update_daily_sentiment(
        deliver(make_reviews((1, "good", january, january), (2, "bad", None, june))),
        *job_args,
        checkpoint_dir,
    )
    delete_last_commit(checkpoint_dir)
    forbid_broadcast()
    job_args = (
        SentimentScorer(make_word_vectors(spark, good=[1], bad=[-1]), classifier),
        table,
    )
    jobs.update_daily_sentiment(
        deliver(make_reviews((1, "good", january, january), (3, None, january, june))),
        *job_args,
        checkpoint_dir,
    )
    assert_same_rows(
        table.read(), [(date(2025, 1, 1), 1, 0, 1), (date(2025, 6, 1), 0, 1, 0)]
    )


def test_run_totals_deduplicate_rows_and_count_retries_separately(
    spark, deliver, tmp_path
):
    def make_metrics(*rows):
        return create_small_df(
            spark,
            rows,
            "run_tag string, executor_run_time bigint, bytes_read bigint, submitted_at timestamp",
        )

    submitted_at = datetime(2025, 1, 1, tzinfo=UTC)
    table = KeyedTable(spark, str(tmp_path / "runs"), "run_tag", 1)
    deliver(make_metrics(("a", 500, 2**20, submitted_at), ("b", None, None, None)))
    jobs.update_run_totals(
        deliver(make_metrics(("a", 500, 2**20, submitted_at), ("a", 250, 0, None))),
        table,
        str(tmp_path / "progress"),
    )
    assert_same_rows(
        table.read(), [("a", 2, 0.75, 1.0, submitted_at), ("b", 1, 0.0, 0.0, None)]
    )


def test_upsert_writes_only_changed_rows_and_recovers_from_crash(spark, tmp_path):
    def make_batch(batch_id):
        return (
            spark.range(1 if batch_id else 20).selectExpr(
                "nullif(id, 0) AS id", f"{batch_id} AS value"
            ),
            batch_id,
        )

    table = KeyedTable(spark, str(tmp_path), "id", snapshot_every=2)
    for batch_id in (0, 1, 2):
        table.upsert(*make_batch(batch_id))
    # Simulate a crash mid-write, which leaves the batch directory without its marker files.
    for marker in tmp_path.glob("rows/*=2/_*"):
        marker.unlink()
    assert_same_rows(table.read(), [(None, 1), *((n, 0) for n in range(1, 20))])
    for batch_id in (2, 3):
        table.upsert(*make_batch(batch_id))
    assert_same_rows(table.read(), [(None, 3), *((n, 0) for n in range(1, 20))])
    assert [
        spark.read.parquet(str(path)).count()
        for path in sorted(tmp_path.glob("rows/*"))
    ] == [20, 1, 20, 1]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
