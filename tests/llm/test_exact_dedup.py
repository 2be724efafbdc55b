import hashlib
import random
import re
from collections import defaultdict

import pytest

from lexloom.llm import exact_dedup, queries
from lexloom.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    documents,
    id_sort_key,
    make_edge_case_rows,
    with_conflicting_columns,
)


def normalize_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def reference_dedup_results(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: id_sort_key(row[0])):
        ids_by_text[normalize_whitespace(text)].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]


def make_duplicate_rows() -> list[tuple]:
    rng = random.Random(0)
    separators = [" ", "  ", "\t", "\r\n", " \x0b\x0c ", "\xa0"]
    return [
        (n, f"text{rng.choice(separators)}{rng.randrange(90) if n % 3 else 'hot'}")
        for n in range(600)
    ]


@pytest.mark.parametrize(("fan_in", "n_partitions"), [(2, 7), (4, 1), (64, 5)])
def test_matches_reference_for_any_fan_in_and_partition_count(
    spark, fan_in, n_partitions
):
    rows = make_duplicate_rows() + make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows, n_partitions))
    assert_same_rows(exact_duplicates(docs_df, fan_in), reference_dedup_results(rows))


def test_keeps_one_unmodified_row_per_normalized_text(spark):
    rows = make_duplicate_rows() + make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_exact_duplicates(docs_df)
    actual = deduped_df.collect()
    assert deduped_df.dtypes == docs_df.dtypes and all(
        (row.doc_id, row.text) in rows and row.id == "id" for row in actual
    )
    assert len({normalize_whitespace(row.text) for row in actual}) == len(actual)
    assert_same_rows(
        deduped_df.select("doc_id"),
        [
            (doc_id,)
            for doc_id, _, _, is_kept, _ in reference_dedup_results(rows)
            if is_kept
        ],
    )


def test_secondary_hash_resolves_digest_collisions(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_DIGEST", "unhex(left(sha2(normalized, 256), 1))")
    result_df = exact_duplicates(
        documents(spark, make_duplicate_rows(), 5), fan_in=2
    ).drop("text_sha256")
    assert_same_rows(
        result_df, [row[:4] for row in reference_dedup_results(make_duplicate_rows())]
    )


def test_unresolved_digest_collision_raises(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_DIGEST", "unhex('00')")
    monkeypatch.setattr(exact_dedup, "_WITNESS", "length(normalized)")
    with pytest.raises(DigestCollisionError):
        exact_duplicates(documents(spark, [(1, "one"), (2, "two")]))


def test_empty_input(spark):
    assert (
        exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )


def test_query_matches_reference_sql(spark, awkward_dir):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, awkward_dir),
        queries.EXACT_DUPLICATE_GROUPS_SQL,
        awkward_dir,
    )
