import json
import os

import pytest

from lexloom.sources import shards
from lexloom.sources.files import list_data_files, read_table
from lexloom.streaming.jobs import convert_new_shards
from tests.compare import assert_same_rows

RUN = "aB" * 15


def write_shard(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            (line if isinstance(line, str) else json.dumps(line)) + "\n"
            for line in lines
        )
    )


@pytest.fixture
def tree(tmp_path):
    # The truncated JSON line is intentional test data.
    valid = {"id": "1", "title": "é😀", "text": f"é😀 {RUN}."}
    write_shard(
        tmp_path / "a tree/A+A/wiki_00",
        valid,
        valid,
        "",
        '{"id": "2", "text": "cut',
        {"id": "3", "text": None},
    )
    write_shard(
        tmp_path / "a tree/wiki_01",
        {"id": "4", "text": RUN[1:] + "éa"},
        {"id": "5", "text": ""},
    )
    write_shard(tmp_path / "a tree/A+A/wiki_empty")
    write_shard(tmp_path / "a tree/A+A/Wiki_02", valid)
    return tmp_path / "a tree"


def test_shard_report(spark, tree):
    report = shards.shard_report(shards.read_lines(spark, str(tree)))
    assert_same_rows(report, [("A+A/wiki_00", 3, 1, 1, 68), ("wiki_01", 2, 0, 0, 31)])


def test_conversion_filters_by_consecutive_letters_and_writes_single_file(
    spark, tree, tmp_path
):
    output_path = str(tmp_path / "articles.parquet")
    shards.convert_to_parquet(spark, str(tree), output_path, min_letters=1)
    shards.convert_to_parquet(spark, str(tree), output_path)
    assert_same_rows(
        read_table(spark, output_path), [("1", None, None, "é😀", f"é😀 {RUN}.")] * 2
    )
    assert len(list_data_files(spark, output_path)) == 1


def test_read_lines_raises_on_empty_or_missing_input(spark, tmp_path):
    write_shard(tmp_path / "wiki_empty")
    for root in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError, match="no non-empty file"):
            shards.read_lines(spark, str(root))


def test_discovers_shards_in_hidden_directories(spark, tmp_path):
    job_dirs = [str(tmp_path / name) for name in ("kept", "rejects", "progress")]
    paths = ["AA/wiki_00", "_old/AA/wiki_01", ".bak/wiki_02", "_old/AA/.deeper/wiki_03"]
    for batch in (paths[:1], paths[1:]):
        for path in batch:
            write_shard(tmp_path / "tree" / path, {"id": path, "text": RUN})
        convert_new_shards(spark, str(tmp_path / "tree"), *job_dirs)
    assert_same_rows(spark.read.parquet(job_dirs[0]).select("id"), zip(paths))
    assert_same_rows(
        shards.read_lines(spark, str(tmp_path / "tree")).select("shard_path"),
        zip(paths),
    )


def test_new_shards_are_converted_exactly_once_regardless_of_mtime(
    spark, tree, tmp_path
):
    job_dirs = [str(tmp_path / name) for name in ("kept", "rejects", "progress")]
    convert_new_shards(spark, str(tree), *job_dirs, files_per_batch=1)
    write_shard(tree / "B/wiki_03", {"id": "6", "text": RUN}, "{")
    os.utime(tree / "B/wiki_03", (1e9, 1e9))
    convert_new_shards(spark, str(tree), *job_dirs)
    convert_new_shards(spark, str(tree), *job_dirs)
    assert_same_rows(
        spark.read.parquet(job_dirs[0]).select("id"), [("1",), ("1",), ("6",)]
    )
    assert_same_rows(
        spark.read.parquet(job_dirs[1]).select("raw_line"),
        [('{"id": "2", "text": "cut',), ("{",)],
    )
