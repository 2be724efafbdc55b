"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

import itertools
import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexloom.functions.batches import create_small_df
from lexloom.llm import queries
from lexloom.llm.toxicity import ToxicityScorer
from lexloom.llm.transducers import Transducer
from tests.compare import assert_same_rows, read_table_rows
from tests.frames import get_physical_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_TEXTS = [
    "You are an idiot.",
    "What a total MORON",
    "You’re trash",
    "I will hurt you.",
    "He said hello, but you are an idiot.",
    "It is not late. Idiot!",
    "You are not a fool but a moron",
    '"Fine" you worthless clown',
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I would never hurt you.",
    "She said you are an idiot.",
    'The word "idiot" comes from Greek.',
    "He wrote “I will kill you” in the novel.",
    "Take out the trash.",
    "This will kill the process, if you ask it to.",
    "An idiom, an oxymoron and a stable skill.",
]

ARCS = st.lists(
    st.tuples(
        st.sampled_from("ab"), st.sampled_from([0.5, 1.0, 0.125]), st.integers(0, 2)
    ),
    max_size=2,
)
TRANSDUCERS = st.builds(
    Transducer,
    st.lists(st.fixed_dictionaries({"a": ARCS, "b": ARCS}), min_size=3, max_size=3),
    st.lists(st.sampled_from([0.0, 0.25, 1.0]), min_size=3, max_size=3),
)


def enumerate_paths(
    transducer: Transducer, symbols, state: int = 0
) -> list[tuple[float, list[str]]]:
    if not symbols:
        return [(transducer.final_weights[state], [])]
    return [
        (weight * suffix_weight, [output, *outputs])
        for output, weight, target in transducer.arcs[state][symbols[0]]
        for suffix_weight, outputs in enumerate_paths(transducer, symbols[1:], target)
    ]


@settings(deadline=None, database=None)
@given(TRANSDUCERS, TRANSDUCERS, st.text("ab", max_size=4))
def test_transducer_composition_matches_sequential_application(first, second, symbols):
    paths = [
        (a * b, outputs)
        for a, intermediate in enumerate_paths(first, symbols)
        for b, outputs in enumerate_paths(second, intermediate)
    ]
    weight, outputs = first.then(second).best_path(
        [(symbol, 1.0)] for symbol in symbols
    )
    assert weight == max((weight for weight, _ in paths), default=0) and (
        not weight or (weight, outputs) in paths
    )


@pytest.fixture(scope="module")
def verdicts(spark) -> dict:
    texts = [
        *TOXIC_TEXTS,
        *NON_TOXIC_TEXTS,
        "An idiot.",
        "You idiot.",
        "You utter idiot.",
        "Fine day; you idiot. I will stab you!",
    ]
    return {
        texts[row.doc_id]: row
        for row in ToxicityScorer().score(documents(spark, enumerate(texts))).collect()
    }


@pytest.mark.parametrize("text", TOXIC_TEXTS + NON_TOXIC_TEXTS)
def test_toxicity_depends_on_clause_context(verdicts, text):
    assert (verdicts[text].score >= queries.TOXICITY_THRESHOLD) == (text in TOXIC_TEXTS)


def test_targeting_and_intensifiers_raise_score_and_clauses_combine_by_noisy_or(
    verdicts,
):
    assert (
        verdicts["An idiot."].score
        < verdicts["You idiot."].score
        < verdicts["You utter idiot."].score
    )
    score, clauses = verdicts["Fine day; you idiot. I will stab you!"][1:]
    assert [(c.kind, c.word, c.clause) for c in clauses] == [
        ("insult", "idiot", "you idiot."),
        ("threat", "stab", "i will stab you!"),
    ]
    assert score == pytest.approx(1 - math.prod(1 - c.score for c in clauses))


def test_fit_learns_new_stems_and_ignores_benign_and_cooccurring_words(spark):
    suffixes = itertools.cycle(["a", "er", "ith", "on", "us"])
    toxic = [
        f"{make_random_text(n, 30)} zorgl{next(suffixes)} {'bystander' * (n < 12)}"
        for n in range(20)
    ]
    non_toxic = [
        f"{make_random_text(n, 30)} {'jerk' if n % 2 else 'zorba'} chicken"
        for n in range(20, 140)
    ]
    labels = create_small_df(
        spark, [(n, int(n < 20)) for n in range(140)], LABELS_SCHEMA
    )
    scorer = ToxicityScorer().fit(
        documents(spark, enumerate(toxic + non_toxic)), labels
    )
    texts = [
        "Zorglette!",
        "You moron",
        "not zorglette",
        "a bystander",
        "jerk chicken",
        "zorba",
    ]
    assert_same_rows(
        scorer.drop_toxic(documents(spark, enumerate(texts)), 0.3),
        list(enumerate(texts))[2:],
    )


def test_fit_learns_insults_beyond_first_candidate_batch(spark):
    insults = ["zorgle", "blemish", "quaxly", "vrindle"]
    toxic = [f"{make_random_text(n, 30)} {insults[n % 4]}" for n in range(40)]
    docs = documents(
        spark, enumerate(toxic + [make_random_text(n, 30) for n in range(40, 240)])
    )
    labels = create_small_df(
        spark, [(n, int(n < 40)) for n in range(240)], LABELS_SCHEMA
    )
    scorer = ToxicityScorer().fit(docs, labels, max_candidates=7)
    assert scorer.drop_toxic(documents(spark, enumerate(insults)), 0.3).isEmpty()


def test_handles_edge_case_rows(spark):
    toxic = [
        (None, "you idiot"),
        (1, "you idiot"),
        (1, "you idiot"),
        (2, f"{make_random_text(0, 50_000)} you moron"),
    ]
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows() + toxic))
    labels = [
        (1000, 0),
        (1001, 1),
        (1002, None),
        (None, 1),
        (2001, 0),
        (1, 1),
        (1, 1),
        (2, 1),
    ]
    scorer = ToxicityScorer().fit(
        docs, with_conflicting_columns(create_small_df(spark, labels, LABELS_SCHEMA))
    )
    expected = [(doc_id, False) for doc_id, _ in make_edge_case_rows()] + [
        (doc_id, True) for doc_id, _ in toxic
    ]
    assert_same_rows(scorer.score(docs).selectExpr("doc_id", "score > 0"), expected)
    non_toxic_df = scorer.drop_toxic(docs, 0.3)
    assert non_toxic_df.dtypes == docs.dtypes
    assert_same_rows(non_toxic_df.select("doc_id", "text"), make_edge_case_rows())


def test_handles_empty_documents_and_labels(spark):
    scorer = ToxicityScorer().fit(
        documents(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert scorer == ToxicityScorer() and scorer.score(documents(spark, [])).isEmpty()


def test_query_meets_held_out_recall_and_scores_without_shuffle(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    scores = queries.toxicity_scores(spark, data_dir)
    rows = scores.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for label, min_recall in ((0, 0.98), (1, 0.85)):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in rows
                    if r.held_out and labels.get(r.doc_id) == label
                ]
            )
            >= min_recall
        )
    assert "Exchange" not in get_physical_plan(scores)
