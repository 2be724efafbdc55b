import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexloom.functions.batches import create_small_df
from lexloom.sources.files import DELIMITED_FORMATS, list_data_files, write_table
from lexloom.sources.inbox import Inbox
from tests.compare import assert_same_rows

# The malformed records and corrupt files in this module are synthetic test data.
TEXT_FILES = {
    "plain 100%+.csv": (
        None,
        'n,word\n1,a\n\nn/a," b,""c""\r\nd"\n3,\n4\n5,5" \\,extra',
    ),
    "other.TXT": ("|", "\ufeffword|n|rate\r\né,😀|6|0.5\r\n"),
    "wide.txt": ("::", "n::word\n7::a:b\n"),
    "header.csv": (";", "n;word\n"),
    "empty.csv": (None, ""),
    "lines.json": (
        None,
        '{"n": 8, "word": "", "code": "007"}\r\n \n{"n": "n/a", "word": "\\u00e9"}\n{"n": 9\n{"n": 1} x\n[1]',
    ),
    "table.tsv": (None, "n\n1\n"),
    "noextension": (None, "n\n1\n"),
}


@pytest.fixture(scope="module")
def inbox(spark, tmp_path_factory):
    inbox_dir = tmp_path_factory.mktemp("inbox")
    staging_dir = tmp_path_factory.mktemp("made")
    for name, (_, content) in TEXT_FILES.items():
        (inbox_dir / name).write_bytes(content.encode())
    tables = {
        "whole": spark.range(10, 12).selectExpr("'x' AS word", "id AS n"),
        "bare": spark.range(0).selectExpr("1 AS n"),
    }
    for extension in ("parquet", "orc", "avro", "xlsx"):
        for name, df in tables.items():
            write_table(df.coalesce(1), str(staging_dir / f"{name}.{extension}"))
            (part_file,) = list_data_files(
                spark, str(staging_dir / f"{name}.{extension}")
            )
            shutil.copy(
                part_file.removeprefix("file:"), inbox_dir / f"{name}.{extension}"
            )
        (inbox_dir / f"cut.{extension}").write_bytes(
            (inbox_dir / f"whole.{extension}").read_bytes()[:-20]
        )
    (inbox_dir / "empty.parquet").write_bytes(b"")
    manifest = [
        (path.name, TEXT_FILES.get(path.name, [None])[0])
        for path in inbox_dir.iterdir()
    ]
    return Inbox(
        str(inbox_dir),
        create_small_df(spark, manifest, "file_name string, field_sep string"),
    )


@pytest.mark.parametrize("split_bytes", [1 << 27, 9])
def test_resolves_delimited_columns_by_per_file_header(
    inbox, split_files_at, split_bytes
):
    split_files_at(split_bytes)
    assert_same_rows(
        inbox.read(DELIMITED_FORMATS, "n int, word string, rate double").select(
            "n", "word", "rate"
        ),
        [
            (1, "a", None),
            (None, ' b,"c"\r\nd', None),
            (3, None, None),
            (4, None, None),
            (5, '5" \\', None),
            (6, "é,😀", 0.5),
            (7, "a:b", None),
        ],
    )


def test_preserves_malformed_json_lines(inbox):
    assert_same_rows(
        inbox.read(["json"], "n int, word string").drop("file_name"),
        [
            (8, "", None),
            (None, "é", None),
            (None, None, '{"n": 9'),
            (None, None, '{"n": 1} x'),
            (None, None, "[1]"),
        ],
    )


def test_infers_schema_across_files(inbox):
    assert (
        dict(inbox.read().dtypes).items()
        >= {"n": "string", "rate": "double", "code": "string"}.items()
    )
    binary_df = inbox.read(["parquet", "orc", "avro", "xlsx"])
    assert_same_rows(binary_df.select("word", "n"), [("x", 10), ("x", 11)] * 4)


def test_report_has_one_row_per_file(inbox):
    expected = [
        ("plain 100%+.csv", "csv", "read", 5, 13),
        ("other.TXT", "txt", "read", 1, 6),
        ("wide.txt", "txt", "read", 1, 7),
        ("header.csv", "csv", "read", 0, 0),
        ("empty.csv", "csv", "read", 0, 0),
        ("lines.json", "json", "read", 5, 8),
        ("table.tsv", "tsv", "unsupported", None, None),
        ("noextension", "", "unsupported", None, None),
        ("empty.parquet", "parquet", "unreadable", None, None),
    ]
    for extension in ("parquet", "orc", "avro", "xlsx"):
        expected += [
            (f"whole.{extension}", extension, "read", 2, 21),
            (f"bare.{extension}", extension, "read", 0, 0),
            (f"cut.{extension}", extension, "unreadable", None, None),
        ]
    assert_same_rows(inbox.report("n"), expected)


def test_type_mismatches_become_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text("rate,word\n3d,a\n1f,b\n0x1p3,c\n-1.5e1,d\n")
    lines = [
        '{"word": {"a": 1}, "rate": "1.5f"}',
        '{"word": [1, 2], "rate": "2"}',
        '{"word": true, "rate": 3}',
    ]
    (tmp_path / "b.json").write_text("\n".join([*lines, '{"word": 4, "rate": false}']))
    actual_df = Inbox.of_folder(spark, str(tmp_path)).read(
        ["csv", "json"], "rate double, word string"
    )
    expected = [
        (None, "a"),
        (None, "b"),
        (None, "c"),
        (-15.0, "d"),
        (3.0, None),
        *[(None, None)] * 3,
    ]
    assert_same_rows(actual_df.select("rate", "word"), expected)


def test_file_status_is_aggregated_across_splits(spark, tmp_path, split_files_at):
    (tmp_path / "export [1].csv").write_text("n,note\n" + '1,"two\nlines"\n' * 3000)
    for name in ("whole.parquet", "damaged.parquet"):
        pq.write_table(
            pa.table({"n": range(3000)}), tmp_path / name, row_group_size=500
        )
    with (tmp_path / "damaged.parquet").open("r+b") as file:
        file.seek(
            pq.read_metadata(tmp_path / "whole.parquet")
            .row_group(4)
            .column(0)
            .data_page_offset
        )
        file.write(b"\xff" * 64)
    manifest = [
        (name, None)
        for name in ("export [1].csv", "whole.parquet", "damaged.parquet", "absent.csv")
    ]
    inbox = Inbox(
        str(tmp_path),
        create_small_df(spark, manifest, "file_name string, field_sep string"),
    )
    split_files_at(10_000)
    assert_same_rows(
        inbox.report("n").drop("file_format"),
        [
            ("export [1].csv", "read", 3000, 3000),
            ("whole.parquet", "read", 3000, sum(range(3000))),
            ("damaged.parquet", "unreadable", None, None),
            ("absent.csv", "unreadable", None, None),
        ],
    )
    assert_same_rows(
        inbox.read(["parquet"], "n int").groupBy("file_name").count(),
        [("whole.parquet", 3000)],
    )


def test_explicit_format_overrides_file_extension(spark, tmp_path):
    (tmp_path / "a.dat").write_text("n\tm\n1\t2\n")
    report_df = Inbox.of_folder(
        spark, str(tmp_path), delimiter="\t", file_format="CSV"
    ).report("m")
    assert_same_rows(report_df, [("a.dat", "csv", "read", 1, 2)])
