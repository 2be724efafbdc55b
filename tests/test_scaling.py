"""Tests that joins and aggregations stay correct and well distributed on large or skewed tables."""

import random
from pathlib import Path
from statistics import median
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexloom import storage
from lexloom.aggregates import exact_median, sum_over_batches, top_n_per_group
from lexloom.analytics.queries import sentiment_by_entity
from lexloom.functions.batches import (
    BatchCall,
    to_list_array,
    search_sorted,
    create_small_df,
)
from lexloom.joins import BROADCAST_SETTING, fits_broadcast
from lexloom.models.classifiers import LanguageProfiles
from lexloom.operators.classifiers import LanguageDetector
from lexloom.operators.embeddings import WordEmbeddings
from lexloom.operators.tokens import tokenize_text
from lexloom.salting import salted_join
from tests.compare import assert_same_rows
from tests.frames import get_physical_plan, make_word_vectors


def test_fits_broadcast_uses_byte_size_not_row_count(spark, forbid_broadcast):
    spark.conf.set(BROADCAST_SETTING, "10000")
    assert fits_broadcast(
        spark.range(100).selectExpr("'word' AS key", "array(1F, 2F) AS value")
    )
    assert not fits_broadcast(spark.range(1).selectExpr("repeat('x', 10000) AS key"))
    assert not fits_broadcast(
        spark.range(1).selectExpr("array_repeat(1F, 2500) AS value")
    )
    assert not fits_broadcast(
        spark.range(1).selectExpr(
            "array(named_struct('word', repeat('x', 10000))) AS value"
        )
    )


@settings(deadline=None, database=None)
@given(st.sets(st.text("aé😀 ", max_size=3)), st.lists(st.text("aé😀 ", max_size=3)))
def test_binary_search_matches_list_index(keys, search_keys):
    keys = sorted(keys)
    indices = search_sorted(
        pa.array(search_keys, pa.string()), pa.array(keys, pa.string())
    )
    assert indices.to_pylist() == [
        keys.index(key) if key in keys else None for key in search_keys
    ]


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark):
    df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS key"
    )
    # Large enough to exceed Spark's auto-broadcast threshold.
    lookup_df = spark.range(-2_000_000, 40).selectExpr("id AS key", "id * 10 AS value")
    joined_df = salted_join(df, lookup_df, ["key"], ["id"])
    assert_same_rows(
        joined_df,
        map(
            tuple,
            df.join(lookup_df, "key", "left").select("id", "key", "value").collect(),
        ),
    )
    assert "hashpartitioning(key" in get_physical_plan(
        joined_df
    ) and "_salt" in get_physical_plan(joined_df)
    assert (
        len(
            {
                task
                for key, task in joined_df.selectExpr(
                    "key", "spark_partition_id()"
                ).collect()
                if key == 0
            }
        )
        > 2
    )


def test_uniformly_distributed_keys_are_not_salted(spark):
    df = spark.range(6000).selectExpr("id", "id % 500 AS key")
    assert "_salt" not in get_physical_plan(
        salted_join(df, spark.range(40).toDF("key"), ["key"], ["id"])
    )


def test_lookup_join_materializes_only_distinct_keys(spark, forbid_broadcast):
    forbid_broadcast()
    df = spark.range(50).selectExpr("id", "concat('up ', id % 2) AS text")
    annotated = tokenize_text(
        df, "text", WordEmbeddings("token", "vector", make_word_vectors(spark, up=[1]))
    )
    keys_df = spark.read.parquet(*annotated.df.inputFiles())
    assert [dtype for _, dtype in keys_df.dtypes] == [
        "binary",
        "array<string>",
        "bigint",
    ] and keys_df.count() == 2


def test_lookup_join_salts_hot_keys(spark, forbid_broadcast):
    forbid_broadcast()
    df = spark.range(600).selectExpr("id", "if(id % 3 = 0, 'up', string(id)) AS text")
    result = tokenize_text(
        df, "text", WordEmbeddings("token", "vector", make_word_vectors(spark, up=[1]))
    ).to_frame()
    assert (
        "_salt" in get_physical_plan(result)
        and result.filter("vector[0].embeddings[0] = 1").count() == 200
    )


def test_entity_sentiment_tokenizes_once_and_has_one_python_udf_node(spark, small_dir):
    plan = get_physical_plan(sentiment_by_entity(spark, small_dir))
    assert (plan.count("regexp_extract_all"), plan.count("EvalPython")) == (1, 1)


def test_language_detection_passes_untokenized_text_to_udf(spark):
    df = spark.range(2).selectExpr("concat('text ', id) AS text", "string(id) AS lang")
    annotated = tokenize_text(
        df,
        "text",
        LanguageDetector("document", "out", LanguageProfiles.fit(df, "text", "lang")),
    )
    assert "regexp_extract_all" not in get_physical_plan(
        annotated.select(out=annotated.layer("out").result)
    )


def test_steps_deletes_intermediate_tables_and_restores_session_config(spark):
    original_value = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with storage.steps(spark) as materialize:
        files = [
            Path(file.removeprefix("file:"))
            for file in materialize(spark.range(5)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_value
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(1000).selectExpr("id % 2 AS key", "id"),
        ["key"],
        "id DESC",
        2,
        "rank",
    )
    assert_same_rows(top_df, [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)])
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]


def test_exact_median_matches_statistics_median(spark):
    rng = random.Random(1)
    groups = [[5], [0, 10**9], [3, 3, 3, 9], [-7, -1, 0, 4], [1000, 1001, 1002, 1003]]
    groups += [
        [int(rng.lognormvariate(6, 3)) for _ in range(size)] for size in range(2, 40)
    ]
    df = create_small_df(
        spark,
        [(key, v) for key, group in enumerate(groups) for v in group],
        "key int, ms bigint",
    )
    assert_same_rows(
        exact_median(df, "key", "ms"),
        [(key, float(median(group))) for key, group in enumerate(groups)],
    )


@pytest.mark.parametrize("n_partitions", [1, 70])
def test_partial_sums_are_merged_across_partitions(spark, n_partitions):
    total = sum_over_batches(
        spark.range(0, 50, 1, n_partitions),
        lambda ids: np.array([len(ids), ids.sum().as_py()]),
    )
    assert total.tolist() == [50, 1225]


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first = storage.new_scratch_path(spark, "x")
    second = storage.new_scratch_path(spark, "x")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_batch_call_limits_batch_size(spark):
    call = BatchCall(
        lambda batch: to_list_array(
            np.full(len(batch), batch.nbytes), np.ones(len(batch), int)
        ),
        ("words",),
        "array<bigint>",
    )
    df = spark.range(0, 2000, 1, 1).selectExpr("array_repeat('word', 100) AS words")
    n_rows, max_batch_bytes = (
        call.add_to(df, "seen").selectExpr("count(seen)", "max(seen[0])").first()
    )
    assert n_rows == 2000 and max_batch_bytes < 150_000
