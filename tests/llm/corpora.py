"""Small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lexloom.functions.batches import create_small_df
from tests import awkward

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "id",
    "variant",
    "row",
    "row_id",
    "score",
    "count",
    "size",
    "label",
    "keeper",
    "digest",
    "own",
    "start",
]


def make_random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(50_000)}" for _ in range(n_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, list(rows), "doc_id bigint, text string").repartition(
        n_partitions
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with null, blank and very long texts, null and extreme ids, a reused id, ties and duplicates."""
    rows = list(enumerate(awkward.EDGE_CASE_TEXTS, 1000))
    rows += [
        (None, None),
        (None, "x"),
        (None, make_random_text(1, 70)),
        (-(2**63), make_random_text(2, 60)),
        (2**62, make_random_text(2, 60)),
    ]
    rows += [
        (2000, make_random_text(3, 80)),
        (2000, make_random_text(4, 80)),
        (2001, make_random_text(5, 60_000)),
        (2002, "nul\0byte K İ"),
    ]
    return (
        rows
        + [(2003, make_random_text(6, 90))] * 3
        + [(2004, make_random_text(6, 90))] * 2
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"]),
        "map(1, NULL + 1) AS taken",
    )


def id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
