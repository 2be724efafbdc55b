import csv
import gzip
import io
import math
import random
import zipfile
from datetime import UTC, date, datetime
from pathlib import Path
from xml.etree import ElementTree

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lexloom.functions.batches import create_small_df
from lexloom.sources import queries, xlsx
from lexloom.sources.files import (
    UnsupportedFormatError,
    compact,
    list_data_files,
    format_of,
    read_table,
    save_and_read,
    write_table,
)
from lexloom.sources.workbooks import write_workbooks
from tests.awkward import EDGE_CASE_TEXTS
from tests.compare import assert_same_rows, read_table_rows
from tests.frames import texts

SCHEMA = (
    "text string, id bigint, figure double, flag boolean, day date, moment timestamp"
)
DOUBLE_VALUES = [0.1, -1e-300, 1e21, None, math.inf, math.nan]
TIMESTAMP = datetime(2025, 4, 5, 13, 30, 1, 123456, UTC)
ROWS = [
    (
        text,
        2**60 + n,
        DOUBLE_VALUES[n % 6],
        [True, False, None][n % 3],
        date(2025, 1, n + 1),
        None if n % 4 else TIMESTAMP,
    )
    for n, text in enumerate([*EDGE_CASE_TEXTS, "\x01 \x1f _x0041_ _x0041\x02"])
]


def read_dir_contents(directory):
    return {path.name: path.read_bytes() for path in Path(directory).iterdir()}


@pytest.mark.parametrize(
    "extension", ["csv", "TXT", "json", "parquet", "avro", "orc", "xlsx"]
)
def test_round_trip_preserves_values(spark, tmp_path, extension):
    saved_df = save_and_read(
        create_small_df(spark, ROWS, SCHEMA),
        str(tmp_path / f"table.{extension}"),
        delimiter="|",
    )
    empty_as_null = extension in ("csv", "TXT", "xlsx")
    assert_same_rows(
        saved_df,
        [((text or None) if empty_as_null else text, *rest) for text, *rest in ROWS],
    )


@pytest.mark.parametrize("extension", ["csv", "xlsx"])
def test_infers_schema(spark, tmp_path, extension):
    df = create_small_df(spark, ROWS, SCHEMA)
    path = str(tmp_path / f"table.{extension}")
    write_table(df, path)
    assert read_table(spark, path).dtypes == df.dtypes


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text("a ,\"\\\r\n\t#'😀", min_size=1, max_size=6), min_size=150, max_size=150
    )
)
def test_csv_round_trip_preserves_quotes_and_line_endings(spark, tmp_path, values):
    rows = list(zip(values, reversed(values)))
    assert_same_rows(
        save_and_read(
            create_small_df(spark, rows, "a string, b string"), str(tmp_path / "t.csv")
        ),
        rows,
    )


@pytest.mark.parametrize("split_bytes", [37, 301, 1 << 27])
def test_csv_rows_are_independent_of_split_size(
    spark, tmp_path, split_files_at, split_bytes
):
    rng = random.Random(0)
    cells = [
        "",
        " ",
        "plain",
        '5" nail',
        '"a,b"',
        '"a\nb"',
        '"\r\n\n"',
        '""""',
        '",""\n"",\n,"',
        '"é😀\n"',
    ]
    lines = [
        ",".join(rng.choices(cells, k=3)) + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(70)
    ]
    content = (
        f'a,b,"{"c" * 40}\n"\n' + "".join(lines) + '1,"' + "long\n" * 130 + '",end'
    )
    (tmp_path / "export [1].csv").write_bytes(content.encode())
    split_files_at(split_bytes)
    df = read_table(spark, str(tmp_path / "export [1].csv"))
    header, *rows = filter(None, csv.reader(io.StringIO(content, newline="")))
    assert (
        df.columns == header and df.rdd.getNumPartitions() >= len(content) / split_bytes
    )
    assert_same_rows(df, [tuple(cell or None for cell in row) for row in rows])


def test_splits_are_stable_when_session_config_changes_before_action(
    spark, tmp_path, split_files_at
):
    (tmp_path / "t.csv").write_text("text\n" + '"a\nb\nc"\n' * 40)
    split_files_at(50)
    df = read_table(spark, str(tmp_path / "t.csv"), schema="text string")
    split_files_at(67)
    assert_same_rows(df, [("a\nb\nc",)] * 40)


def test_splitting_preserves_whitespace_only_records(spark, tmp_path, split_files_at):
    (tmp_path / "t.csv").write_text("text\na\n \n\t\nb\n")
    split_files_at(4)
    assert_same_rows(
        read_table(spark, str(tmp_path / "t.csv")), [("a",), (" ",), ("\t",), ("b",)]
    )


@pytest.mark.parametrize("name", ["t.csv", "."])
def test_preserves_quoted_line_breaks_in_crlf_file(spark, tmp_path, name):
    (tmp_path / "t.csv").write_bytes(b'id,text\r\n1,"a\r\nb"\r\n2,"c\nd"\n3,e\r\n')
    assert_same_rows(
        read_table(spark, str(tmp_path / name), "csv"),
        [(1, "a\r\nb"), (2, "c\nd"), (3, "e")],
    )


def test_flat_formats_serialize_nested_columns_as_json(spark, tmp_path):
    df = spark.range(1).selectExpr("id", "array('a', NULL) AS words")
    assert_same_rows(save_and_read(df, str(tmp_path / "t.csv")), [(0, '["a",null]')])


@pytest.mark.parametrize("extension", ["csv", "json", "parquet", "xlsx"])
def test_empty_table_round_trips(spark, tmp_path, extension):
    assert (
        save_and_read(texts(spark, []), str(tmp_path / f"t.{extension}")).collect()
        == []
    )


def test_infers_format_from_extension_unless_specified(spark, tmp_path):
    assert list(map(format_of, ["a.b/c.v2.CSV", "x.json.gz", "out.orc/"])) == [
        "csv",
        "json",
        "orc",
    ]
    assert format_of("x.csv", "JSON") == "json"
    for path in ("x.tsv", "a.csv/x"):
        with pytest.raises(UnsupportedFormatError):
            format_of(path)
    (tmp_path / "t.csv.gz").write_bytes(
        gzip.compress("\ufeffn;word\r\n1;a\r\n".encode())
    )
    (row,) = read_table(spark, str(tmp_path / "t.csv.gz"), delimiter=";").collect()
    assert row.asDict() == {"n": 1, "word": "a"}
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "absent.csv"))


@pytest.mark.parametrize("extension", ["parquet", "xlsx"])
def test_save_modes(spark, tmp_path, extension):
    df = texts(spark, ["a"])
    path = str(tmp_path / f"t.{extension}")
    assert write_table(df, path, mode="error") and write_table(df, path, mode="append")
    before = read_dir_contents(path)
    assert not write_table(df, path, mode="ignore")
    with pytest.raises(FileExistsError):
        write_table(df, path, mode="error")
    with pytest.raises(ValueError, match="save mode"):
        write_table(df, path, mode="merge")
    assert read_dir_contents(path) == before and read_table(spark, path).count() == 2
    assert write_table(df, path) and read_table(spark, path).count() == 1


def test_rejects_delta_without_session_config(spark, tmp_path):
    with pytest.raises(
        UnsupportedFormatError, match="DeltaSparkSessionExtension and .*DeltaCatalog"
    ):
        write_table(texts(spark, ["a"]), str(tmp_path / "t.delta"))
    assert not (tmp_path / "t.delta").exists()


def test_rejects_delta_when_only_catalog_is_configured(spark, tmp_path):
    df = texts(spark, ["a"])
    config_key = "spark.sql.catalog.spark_catalog"
    spark.conf.set(config_key, "org.apache.spark.sql.delta.catalog.DeltaCatalog")
    try:
        with pytest.raises(UnsupportedFormatError, match="DeltaSparkSessionExtension$"):
            write_table(df, str(tmp_path / "t.delta"))
    finally:
        spark.conf.unset(config_key)


def test_delta_query_reports_rejected_write(spark, small_dir):
    (row,) = queries.delta_save_outcome(spark, small_dir).collect()
    assert (row.outcome, row.n_rows) == (
        "refused",
        len(read_table_rows(small_dir, "reviews")),
    ) and "Delta" in row.reason


def test_compaction_writes_single_header_and_preserves_values(spark, tmp_path):
    source = str(tmp_path / "parts.csv")
    target = str(tmp_path / "merged.csv")
    write_table(texts(spark, ["007", "1.50", "1e3"]).repartition(3), source)
    before = read_dir_contents(source)
    compact(spark, source, target)
    (compacted,) = list_data_files(spark, target)
    assert sorted(Path(compacted.removeprefix("file:")).read_text().split()) == [
        "0,007",
        "1,1.50",
        "2,1e3",
        "id,text",
    ]
    assert read_dir_contents(source) == before
    for paths in (
        ("", target),
        (source, ""),
        (source, source),
        (source, str(tmp_path)),
    ):
        with pytest.raises(ValueError):
            compact(spark, *paths)


def test_workbooks_are_valid_archives_within_the_row_limit(spark, tmp_path):
    write_workbooks(
        texts(spark, ["=1+1"] * 25).coalesce(1),
        str(tmp_path / "t"),
        rows_per_workbook=10,
    )
    row_counts = []
    for path in (tmp_path / "t").glob("*.xlsx"):
        with zipfile.ZipFile(path) as archive:
            assert archive.testzip() is None
            parts = {
                name: ElementTree.fromstring(archive.read(name))
                for name in archive.namelist()
            }
        rows = parts["xl/worksheets/sheet1.xml"].findall("{*}sheetData/{*}row")
        assert [cell.attrib for cell in rows[1]] == [
            {"r": "A2", "t": "n"},
            {"r": "B2", "t": "inlineStr"},
        ]
        row_counts.append(len(rows))
    assert (
        sorted(row_counts) == [6, 11, 11]
        and len(list_data_files(spark, str(tmp_path / "t"))) == 3
    )
    commit_time_ns = (tmp_path / "t/_SUCCESS").stat().st_ctime_ns
    assert all(
        path.stat().st_ctime_ns <= commit_time_ns
        for path in (tmp_path / "t").glob("*.xlsx")
    )


def test_text_over_cell_limit_is_rejected_not_truncated(spark, tmp_path):
    with pytest.raises(Exception, match="longer than the 32767 characters"):
        write_table(texts(spark, ["x" * 40_000]), str(tmp_path / "t.xlsx"))


def test_column_letters():
    assert list(map(xlsx.column_letters, [0, 25, 26, 701, 702])) == [
        "A",
        "Z",
        "AA",
        "ZZ",
        "AAA",
    ]


def test_reads_workbook_from_third_party_writer(spark, tmp_path):
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts = {
        "xl/workbook.xml": f"""<workbook {main} xmlns:r="urn:r">
            <sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": """<Relationships>
            <Relationship Id="a" Target="x.xml"/><Relationship Id="b" Target="/xl/data.xml"/></Relationships>""",
        "xl/sharedStrings.xml": f"""<sst {main}><si><t>code</t></si><si><t>n</t></si><si><t>day</t></si>
            <si><r><t>0</t></r><r><t>07</t></r><rPh><t>hint</t></rPh></si></sst>""",
        "xl/styles.xml": f'<styleSheet {main}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/data.xml": f"""<worksheet {main}><sheetData>
            <row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c></row>
            <row><c r="A2" t="s"><v>3</v></c><c r="C2" s="1"><v>45658</v></c></row>
            <row><c r="A3" t="e"><v>#N/A</v></c><c r="B3"><f>1+1</f><v>2</v></c></row></sheetData></worksheet>""",
    }
    with zipfile.ZipFile(tmp_path / "book.xlsx", "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    assert_same_rows(
        read_table(spark, str(tmp_path / "book.xlsx")),
        [("007", None, date(2025, 1, 1)), (None, 2, None)],
    )


def test_compacted_file_count_depends_on_source_size(spark, tmp_path):
    source = tmp_path / "parts.parquet"
    target = str(tmp_path / "merged.parquet")
    spark.range(3000).repartition(12).write.parquet(str(source))
    compact(
        spark,
        str(source),
        target,
        file_bytes=sum(part.stat().st_size for part in source.iterdir()) // 3 + 1,
    )
    compacted_df = spark.read.parquet(target)
    assert len(compacted_df.inputFiles()) == 3 and sorted(
        row.id for row in compacted_df.collect()
    ) == list(range(3000))
