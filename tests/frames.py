"""Helpers for building small test DataFrames and inspecting their query plans."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lexloom.functions.batches import create_small_df
from lexloom.models.embeddings import WordVectors


def texts(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    return create_small_df(spark, list(enumerate(values)), "id bigint, text string")


def column(df: DataFrame, expression: str) -> list:
    """Collect the values of ``expression``, ordered by the ``id`` column."""
    return [
        value
        for _, value in sorted(
            df.selectExpr("id", expression).collect(), key=lambda row: row[0]
        )
    ]


def make_word_vectors(
    spark: SparkSession, storage_ref: str = "plane", **vectors: list[float]
) -> WordVectors:
    vectors_df = create_small_df(
        spark, list(vectors.items()), "word string, vector array<float>"
    )
    return WordVectors(vectors_df, len(next(iter(vectors.values()))), storage_ref)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
