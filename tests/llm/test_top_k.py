import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lexloom.functions.batches import create_small_df
from lexloom.llm import queries
from lexloom.llm.top_k import BlockIndex, quantize, top_k
from tests.compare import assert_matches_sql, assert_same_rows
from tests.frames import get_physical_plan
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<bigint>"


def reference_top_k(
    query_vectors: dict, candidates: dict, k: int, exclude_own_id: bool = True
) -> list[tuple]:
    rows = []
    for query_id, query in query_vectors.items():
        eligible = {
            vec_id: vector
            for vec_id, vector in candidates.items()
            if vec_id != query_id or not exclude_own_id
        }
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in eligible.items()
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=25),
    st.sampled_from([1, 4097, 100_000_001]),
    st.integers(1, 6),
    st.integers(1, 6),
    st.booleans(),
)
def test_index_search_matches_brute_force(rows, scale, k, block_size, exclude_own_id):
    ids = np.arange(len(rows)) * 3 - 9
    vectors = np.array(rows) * scale
    result = BlockIndex.build(ids, vectors, block_size).search(
        ids, vectors, k, exclude_own_id
    )
    by_id = dict(zip(ids.tolist(), vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in reference_top_k(
            by_id, by_id, k, exclude_own_id
        )
    ]
    assert sorted(zip(*(values.tolist() for values in result[:3]))) == sorted(expected)


def test_search_prunes_most_blocks_for_sparse_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 2, (2000, 40))
    vectors[np.arange(2000), rng.integers(0, 40, 2000)] = rng.integers(30, 60, 2000)
    index = BlockIndex.build(np.arange(2000), vectors, 16)
    assert index.search(
        np.arange(50), vectors[:50], 5, True
    ).n_blocks_scored < 0.05 * 50 * len(index.places)


@pytest.mark.parametrize(
    ("k", "sizes"),
    [(5, {"block_size": 4, "shard_size": 30, "batch_size": 7}), (500, {})],
)
def test_handles_ties_edge_case_rows_and_many_shards(spark, k, sizes):
    rng = random.Random(0)
    vectors = {
        n: [rng.randint(-2, 2) for _ in range(4)] if n % 3 else [1, 1, -1, 0]
        for n in range(-20, 180)
    }
    vectors |= {
        200: [],
        205: [9],
        210: [1] * 300,
        215: [-128, 127, 0, 0],
        220: [128, 10**8, 0, -(10**8)],
    }
    ignored_rows = [
        (None, [5, 5, 5, 5]),
        (300, None),
        (305, [1, None, 1, 1]),
        (205, [9]),
        (205, [10]),
    ]
    df = with_conflicting_columns(
        create_small_df(spark, [*vectors.items(), *ignored_rows], SCHEMA).repartition(3)
    )
    result_df = top_k(df.filter("vec_id % 5 = 0"), df, k, **sizes)
    assert_same_rows(
        result_df,
        reference_top_k(
            {n: vector for n, vector in vectors.items() if n % 5 == 0}, vectors, k
        ),
    )
    assert not any(
        node in get_physical_plan(result_df) for node in ("Cartesian", "Broadcast")
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = create_small_df(spark, [(1, [1])], SCHEMA)
    assert top_k(df, df.limit(0), 3).isEmpty() and top_k(df.limit(0), df, 3).isEmpty()
    assert top_k(df, df, 3).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.0],),
        ([math.nan],),
        ([1.0, -math.inf],),
        ([None],),
        (None,),
        ([],),
    ]
    quantized = (
        create_small_df(spark, rows, "x array<float>")
        .select(quantize(col("x"), 64))
        .collect()
    )
    assert [row[0] for row in quantized] == [[32, -1, 0], None, None, None, None, []]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.top_k_inner_products(spark, data_dir),
        queries.TOP_K_INNER_PRODUCTS_SQL,
        data_dir,
    )
