import json
import re
import time
import uuid
from datetime import UTC, datetime

import pytest

from lexloom import cli
from lexloom.functions.batches import create_small_df
from lexloom.models.store import UnknownModel
from lexloom.plans import queries
from lexloom.plans.incremental import BatchOutput, monthly_batches
from lexloom.sources.files import write_table
from tests.compare import assert_same_rows
from tests.frames import texts

# Dummy credentials for testing only.
DB_CREDENTIALS = {
    "host": "db.example",
    "port": 1234,
    "dbname": "shop",
    "user": "APP",
    "password": "made-up-secret",
}


@pytest.fixture
def notes(spark, tmp_path):
    path = str(tmp_path / "my.notes.csv")
    write_table(texts(spark, ['The "Lamps",\nglow', None] * 100), path)
    return path


def test_batch_submit_is_idempotent_and_overwrites_partial_write(spark, tmp_path):
    rows = [
        (1, datetime(2025, 1, 31, 23, 59, 59, 999999, UTC)),
        (2, datetime(2025, 2, 1, tzinfo=UTC)),
    ]
    batches = monthly_batches(
        create_small_df(spark, rows, "id int, at timestamp"), "at"
    )
    output = BatchOutput(spark, str(tmp_path))
    (tmp_path / "batch_month=2025-02").mkdir()
    (tmp_path / "batch_month=2025-02/part-left-over.parquet").write_bytes(
        b"made-up remains of a stopped write"
    )
    written = [
        output.submit(month, batches[month], lambda df: df.drop("at"))
        for month in [*batches, "2025-02"]
    ]
    assert written == [True, True, False]
    assert_same_rows(output.read(), [(1, "2025-01"), (2, "2025-02")])


def test_resubmitting_batch_with_new_rows_preserves_all_rows(spark, tmp_path):
    output = BatchOutput(spark, str(tmp_path / "output"))
    assert output.read("id bigint").collect() == []
    written = [
        output.submit(
            "2025-01", spark.range(n).selectExpr("id % 7 AS id"), lambda df: df
        )
        for n in (3, 9, 9)
    ]
    assert written == [True, True, False]
    with pytest.raises(ValueError, match="lacks rows"):
        output.submit("2025-01", spark.range(5, 50), lambda df: df)
    assert_same_rows(output.read(), [(n % 7, "2025-01") for n in range(9)])


def test_cli_trains_and_runs_preset(spark, small_dir, tmp_path, capsys):
    input_path = str(tmp_path / "trial.csv")
    model_args = ["--models", str(tmp_path / "models"), "--data", small_dir]
    output_args = [
        "--output-dir",
        str(tmp_path),
        "--report-dir",
        str(tmp_path / "reports"),
    ]
    cli.main(["trial-table", input_path, "--rows", "20"])
    cli.main(["profile", input_path])
    cli.main(["train", "classify", *model_args])
    cli.main(
        [
            "run",
            "classify",
            input_path,
            "--text-col",
            "text_column1",
            *model_args,
            *output_args,
        ]
    )
    cli.main(
        [
            "compact",
            str(tmp_path / "classify_processed_trial.csv"),
            str(tmp_path / "one.csv"),
        ]
    )
    cli.main(["runs", str(tmp_path / "reports")])
    assert "20 rows in" in capsys.readouterr().out
    (compacted,) = (tmp_path / "one.csv").glob("*.csv")
    assert compacted.read_text().splitlines()[0].endswith(",gaussian_column,class")


def test_cli_trains_catalogue_models_and_rejects_untrainable_ones(
    spark, small_dir, tmp_path, capsys
):
    def train(stage_name, model_name):
        stages = [
            {
                "name": "document_assembler",
                "params": {"inputCol": "text", "outputCol": "document"},
            },
            {
                "name": stage_name,
                "params": {
                    "inputCol": "document",
                    "outputCol": "out",
                    "model_name": model_name,
                },
            },
        ]
        (tmp_path / "own.json").write_text(
            json.dumps({"models": {"own": {"stages": stages}}})
        )
        cli.main(
            [
                "train",
                "--catalogue",
                str(tmp_path / "own.json"),
                "--models",
                str(tmp_path),
                "--data",
                small_dir,
            ]
        )
        return capsys.readouterr().out

    assert "my_languages" in train("language_detector", "my_languages")
    assert "nothing" in train("language_detector", "my_languages")
    with pytest.raises(UnknownModel, match="neither learned nor loaded"):
        train("translator", "into_latin")
