"""Ingest a corpus stored as a directory tree of JSON Lines shards, one article per line."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lexloom import storage
from lexloom.functions.sql import literal
from lexloom.functions.text import has_text
from lexloom.operators.rows import spread
from lexloom.sources.files import write_table
from lexloom.sources.records import parse_json_object

SHARD_PREFIX = "wiki_"
ARTICLE_FIELDS = ("id", "revid", "url", "title", "text")
MIN_LETTER_RUN = 30

_SCHEME_AND_HOST = r"^[^:/]+:(?://[^/]*)?"


def scan_options(prefix: str = SHARD_PREFIX) -> dict[str, str]:
    """Return file source options that recursively match shards: files whose name starts with ``prefix``."""
    return {"recursiveFileLookup": "true", "pathGlobFilter": f"{prefix}*"}


def is_shard(path: str, prefix: str = SHARD_PREFIX) -> str:
    """Return a SQL predicate that applies the ``scan_options`` filter to the file ``path`` of already loaded lines."""
    return f"startswith(substring_index({path}, '/', -1), {literal(prefix)})"


def read_lines(spark: SparkSession, root: str, prefix: str = SHARD_PREFIX) -> DataFrame:
    """Read all shard lines as (shard_path, raw_line), with paths relative to ``root``."""
    reader = spark.read.options(**scan_options(prefix))
    lines_df = (
        reader.text(storage.glob_with_hidden_folders(spark, root))
        if storage.exists(spark, root)
        else None
    )
    if lines_df is None or lines_df.isEmpty():
        raise FileNotFoundError(
            f"There is no non-empty file named {prefix}* below {root}"
        )
    root_path = re.sub(_SCHEME_AND_HOST, "", storage.qualify_path(spark, root)).rstrip(
        "/"
    )
    path_expr = f"url_decode(replace(regexp_replace(_metadata.file_path, {literal(_SCHEME_AND_HOST)}, ''), '+', '%2B'))"
    return lines_df.selectExpr(
        f"substring({path_expr}, {len(root_path) + 2}) AS shard_path",
        "value AS raw_line",
    )


def parse_articles(lines_df: DataFrame) -> DataFrame:
    """Parse non-blank lines into article fields. ``is_record`` flags lines that are one complete JSON object."""
    # Use a generator so each line is parsed once: predicate pushdown cannot duplicate the parse expression.
    parsed_df = lines_df.filter(has_text("raw_line")).selectExpr(
        "*", f"explode(array({parse_json_object('raw_line')})) AS fields"
    )
    return parsed_df.selectExpr(
        "* EXCEPT (fields)",
        "fields IS NOT NULL AS is_record",
        *(f"try_element_at(fields, '{name}') AS {name}" for name in ARTICLE_FIELDS),
    )


def has_letter_run(text: str, min_letters: int = MIN_LETTER_RUN) -> str:
    """Return a SQL predicate that checks ``text`` for at least ``min_letters`` consecutive ASCII letters."""
    return f"{text} RLIKE '(?<![a-zA-Z])[a-zA-Z]{{{min_letters}}}'"


def convert_to_parquet(
    spark: SparkSession,
    root: str,
    output_path: str,
    n_files: int = 1,
    min_letters: int = MIN_LETTER_RUN,
) -> None:
    """Write articles with at least ``min_letters`` consecutive ASCII letters as Parquet, overwriting ``output_path``.

    Each of the ``n_files`` is written by a single task. For a large corpus, pass 0 to keep the
    input partitioning and avoid a shuffle.
    """
    filtered_df = parse_articles(read_lines(spark, root)).filter(
        has_letter_run("text", min_letters)
    )
    write_table(
        spread(filtered_df.select(*ARTICLE_FIELDS), n_files), output_path, "parquet"
    )


def shard_report(lines_df: DataFrame) -> DataFrame:
    """Count records, malformed lines, null-text records and text characters for each shard with a non-blank line."""
    return (
        parse_articles(lines_df)
        .groupBy("shard_path")
        .agg(
            expr("count_if(is_record) AS n_records"),
            expr("count_if(NOT is_record) AS n_malformed"),
            expr("count_if(is_record AND text IS NULL) AS n_without_text"),
            expr("coalesce(sum(length(text)), 0) AS text_chars"),
        )
    )
