import itertools
import random
from collections import Counter

import pytest

from lexloom.functions.batches import create_small_df
from lexloom.llm import queries
from lexloom.llm.mixing import Mixture, cyclic_weights
from tests.compare import assert_same_rows, read_table_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def count_words_by_source(rows) -> Counter:
    totals = Counter()
    for source, n_words in rows:
        totals[source] += n_words
    return totals


def reference_targets(
    sizes: dict, weights: dict, share: float = 1.0, max_epochs: int = 3
) -> dict:
    capped = set()
    while True:
        budget = share * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        uncapped_weight = (
            sum(weights.get(source, 0) for source in sizes.keys() - capped) or 1
        )
        targets = {
            s: (
                max_epochs * n
                if s in capped
                else budget * weights.get(s, 0) / uncapped_weight
            )
            for s, n in sizes.items()
        }
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def assert_meets_targets(plan_df, rows, weights, **settings) -> None:
    sizes = count_words_by_source((source, size(text)) for _, text, source in rows)
    targets = reference_targets(sizes, weights, **settings)
    expected = [
        (doc_id, size(text), sizes[source], float(targets[source]), source)
        for doc_id, text, source in rows
    ]
    assert_same_rows(plan_df.drop("taken"), expected)
    plan_rows = plan_df.collect()
    sampled_words = count_words_by_source((row.source, row.taken) for row in plan_rows)
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    for row in plan_rows:
        epochs = sampled_words[row.source] // max(row.source_size, 1)
        assert (
            epochs * row.size
            <= row.taken
            <= min(epochs + 1, settings.get("max_epochs", 3)) * row.size
        )
    assert (
        max(
            Counter(
                row.source for row in plan_rows if row.size and row.taken % row.size
            ).values(),
            default=0,
        )
        <= 1
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["b", "b", "Z", "", None, "é", "😀", "～"]
    regular_rows = [
        (n, make_random_text(n, rng.randrange(200)), rng.choice(sources))
        for n in range(400)
    ]
    edge_case_rows = [
        (doc_id, text, "hot" if size(text) > 100 else "odd")
        for doc_id, text in make_edge_case_rows()
    ]
    return (
        regular_rows + edge_case_rows + [(500, "so small", "tiny"), (501, None, "void")]
    )


def test_cyclic_weights_are_assigned_in_code_point_order(spark, rows):
    sorted_sources = [*sorted({source for *_, source in rows} - {None}), None]
    weights_df = cyclic_weights(
        create_small_df(spark, rows, SCHEMA).repartition(3), (1, 2, 3)
    )
    assert_same_rows(weights_df, zip(sorted_sources, itertools.cycle([1.0, 2.0, 3.0])))


@pytest.mark.parametrize(
    "settings", [{}, {"share": 0.1}, {"share": 9.0, "max_epochs": 2}]
)
def test_plan_meets_target_for_each_source(spark, rows, settings):
    weights = {
        "hot": 1,
        "b": 2,
        None: 3,
        "": 1,
        "é": 0,
        "odd": 2.5,
        "tiny": 5,
        "void": 1,
        "absent": 4,
    }
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA).repartition(3)
    )
    assert_meets_targets(
        Mixture(weights, **settings).plan(docs_df), rows, weights, **settings
    )


def test_plan_depends_on_seed_but_not_partitioning(spark, rows, forbid_broadcast):
    docs_df = create_small_df(spark, rows, SCHEMA)
    weights = {"hot": 1, "b": 1}
    baseline = list(
        map(tuple, Mixture(weights, 0.1).plan(docs_df.repartition(2)).collect())
    )
    assert Counter(baseline) != Counter(
        map(tuple, Mixture(weights, 0.1, seed=1).plan(docs_df).collect())
    )
    forbid_broadcast()
    assert_same_rows(Mixture(weights, 0.1).plan(docs_df.repartition(5)), baseline)


def test_apply_matches_planned_word_counts(spark, rows):
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
    )
    mixture = Mixture(dict.fromkeys({source for *_, source in rows}, 1), share=0.4)
    planned = count_words_by_source(
        ((row.doc_id, row.source), row.taken) for row in mixture.plan(docs_df).collect()
    )
    mixed_df = mixture.apply(docs_df, length_col="n_chars")
    mixed_rows = mixed_df.collect()
    assert mixed_df.dtypes == docs_df.dtypes
    assert (
        count_words_by_source(
            ((row.doc_id, row.source), size(row.text)) for row in mixed_rows
        )
        == +planned
    )
    for row in mixed_rows:
        assert row.n_chars == len(row.text) and row.size == "size"
        assert any(
            doc_id == row.doc_id and text and text.startswith(row.text)
            for doc_id, text, _ in rows
        )


def test_empty_input(spark):
    docs_df = create_small_df(spark, [], SCHEMA)
    assert queries.source_mixture(docs_df).plan(docs_df).isEmpty()


def test_query_on_documents_table(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(data_dir, "documents")
    ]
    weights = dict(
        zip(sorted({source for *_, source in rows}), itertools.cycle([1, 2, 3]))
    )
    assert_meets_targets(queries.source_mix(spark, data_dir), rows, weights)
