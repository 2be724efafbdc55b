import itertools
import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from lexloom import storage
from lexloom.functions.batches import create_small_df
from lexloom.llm import queries
from lexloom.llm.simhash import (
    block_masks,
    near_duplicate_edges,
    drop_near_duplicates,
    near_duplicates,
    build_candidate_buckets,
)
from tests.compare import assert_same_rows, read_table_rows
from tests.llm.corpora import (
    documents,
    id_sort_key,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)
from tests.llm.test_building_blocks import reference_roots


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance: int = 3) -> list[tuple]:
    pairs = itertools.combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_components(rows) -> list[tuple]:
    fingerprints = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in sorted(rows, key=lambda row: id_sort_key(row[0]))
    ]
    roots = reference_roots(
        find_near_duplicate_pairs(value for _, value in fingerprints)
    )
    first_ids = {}
    return [
        (n, f"{value:016x}", first_ids.setdefault(roots.get(value, value), n))
        for n, value in fingerprints
    ]


def make_near_duplicate_chain() -> list[tuple]:
    """Build texts that each differ from the previous one by one word, so the endpoints match only transitively."""
    words, rows = make_random_text(0, 400).split(), []
    for doc_id in random.Random(0).sample(range(60), 60):
        words[doc_id * 6] = f"Edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows


def test_connected_components_match_brute_force(spark):
    rows = (
        make_near_duplicate_chain()
        + make_edge_case_rows()
        + [(n, "the hot text") for n in range(3000, 3200)]
    )
    expected = reference_components(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(near_duplicates(docs), expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    fingerprints = {int(row[1], 16) for row in expected}
    assert deduplicated_df.count() == len(fingerprints) - len(
        reference_roots(find_near_duplicate_pairs(fingerprints))
    )
    assert {row.doc_id for row in deduplicated_df.collect()} == {
        row[2] for row in expected
    }


@pytest.mark.parametrize("bucket_size", [7, 512])
def test_skewed_buckets_preserve_connected_components(spark, bucket_size):
    rng = random.Random(2)
    values = {
        -(2**63) + sum(1 << bit for bit in rng.sample(range(30), 5)) for _ in range(400)
    }
    fingerprints_df = create_small_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    with storage.steps(spark) as store:
        edges = near_duplicate_edges(fingerprints_df, 3, bucket_size, store).collect()
    assert (
        reference_roots(edges)
        == reference_roots(find_near_duplicate_pairs(values))
        != {}
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    n_copies, bucket_size = 1 << 14, 256
    fingerprints_df = spark.range(n_copies).selectExpr("~id AS fingerprint")
    with storage.steps(spark) as store:
        bucket_counts = (
            build_candidate_buckets(fingerprints_df, 1, bucket_size, store)
            .groupBy("bucket")
            .count()
        )
        max_count, n_comparisons = bucket_counts.selectExpr(
            "max(count)", "sum(count * count)"
        ).first()
    assert max_count <= bucket_size and n_comparisons < n_copies**2 / 50


@pytest.mark.parametrize("values", [range(8), [0, 15], [0, 15, 240], [0, 7, 15]])
def test_handles_buckets_with_all_or_no_pairs_within_max_distance(spark, values):
    fingerprints_df = create_small_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    with storage.steps(spark) as store:
        edges = (
            near_duplicate_edges(fingerprints_df, 3, 4, store)
            .filter("a != b")
            .collect()
        )
    assert reference_roots(edges) == reference_roots(find_near_duplicate_pairs(values))


@settings(deadline=None, database=None)
@given(st.integers(0, 10**11), st.sets(st.integers(0, 63), max_size=5))
def test_near_duplicate_fingerprints_share_a_mask_at_any_corpus_size(
    n_fingerprints, flipped_bits
):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(
        not mask & difference for mask in block_masks(n_fingerprints, len(flipped_bits))
    )


def test_mask_width_grows_with_corpus_size():
    widths = [
        np.bitwise_count(np.array(block_masks(n, 3)).view(np.uint64)).mean()
        for n in (10**3, 10**9, 10**11)
    ]
    assert widths[:2] == [16, 32] and widths[2] > 36


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_documents_table(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, small_dir), reference_components(rows)
    )
