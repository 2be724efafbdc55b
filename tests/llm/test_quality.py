import math
import random
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from lexloom.functions.batches import create_small_df
from lexloom.llm import quality, queries
from lexloom.llm.quality import Ftrl, QualityClassifier, hashed_ngrams
from tests.compare import assert_same_rows, read_table_rows
from tests.frames import get_physical_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def extract_sparse_features(texts: list[str], n_features: int = 1 << 18) -> list[dict]:
    offsets, indices, values = hashed_ngrams(
        pa.array(texts, pa.string()), 2, n_features
    )
    return [
        dict(zip(indices[start:end].tolist(), values[start:end].tolist()))
        for start, end in pairwise(offsets)
    ]


def test_features_depend_on_word_order_but_not_on_batching():
    texts = ["one two", "two one", "", "one", "one two"]
    batch_features = extract_sparse_features(texts)
    assert batch_features == [extract_sparse_features([text])[0] for text in texts]
    assert batch_features[0] != batch_features[1] and batch_features[2] == {0: 1.0}


def test_ftrl_updates_match_published_algorithm():
    ftrl = Ftrl(alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    texts = [make_random_text(n % 5, 6) for n in range(20)]
    labels = [n % 5 % 2 for n in range(20)]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i: int) -> float:
        if abs(z[i]) <= ftrl.l1:
            return 0.0
        return -(z[i] - math.copysign(ftrl.l1, z[i])) / (
            (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        )

    for features, label in zip(extract_sparse_features(texts, 64), labels):
        weights = {i: compute_weight(i) for i in features}
        error = (
            1 / (1 + math.exp(-sum(weights[i] * x for i, x in features.items())))
            - label
        )
        for i, x in features.items():
            z[i] += (
                error * x
                - (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i]))
                / ftrl.alpha
                * weights[i]
            )
            n[i] += (error * x) ** 2

    state = np.zeros((2, 64))
    ftrl.learn(state, hashed_ngrams(pa.array(texts), 2, 64), labels)
    assert ftrl.weights(*state).tolist() == pytest.approx(
        [compute_weight(i) for i in range(64)]
    )


def test_sharded_training_learns_bigrams_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_SHARD", 100)
    labels = {n: random.Random(n).randrange(2) for n in range(500)}
    bigrams = ["sense makes", "makes sense"]
    rows = [
        (
            n,
            f"{make_random_text(n, 4)} {bigrams[label]} {make_random_text(-n - 999, 4)}",
        )
        for n, label in labels.items()
    ]
    train_labels = create_small_df(spark, list(labels.items())[:400], LABELS_SCHEMA)
    model = QualityClassifier.fit(documents(spark, rows, 2), train_labels)
    assert np.array_equal(
        model.weights,
        QualityClassifier.fit(documents(spark, rows, 5), train_labels).weights,
    )
    held_out = model.score(documents(spark, rows[400:])).collect()
    assert sum(round(row.score) == labels[row.doc_id] for row in held_out) >= 98


def test_edge_case_scores_match_sigmoid_of_dot_product(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    labels = [
        (1000, 0),
        (1001, None),
        (None, 1),
        (1008, 0),
        (2000, 1),
        (2001, 1),
        (2003, 1),
        (2003, 0),
    ]
    model = QualityClassifier.fit(
        docs, with_conflicting_columns(create_small_df(spark, labels, LABELS_SCHEMA))
    )
    features = extract_sparse_features(
        [text or "" for _, text in make_edge_case_rows()]
    )
    margins = [
        sum(float(model.weights[i]) * x for i, x in row.items()) for row in features
    ]
    assert_same_rows(
        model.score(docs),
        [
            (row[0], 1 / (1 + math.exp(-m)))
            for row, m in zip(make_edge_case_rows(), margins)
        ],
    )


def test_empty_training_set_scores_every_text_one_half(spark):
    model = QualityClassifier.fit(
        documents(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert model.score(documents(spark, [])).isEmpty()
    assert_same_rows(
        model.score(documents(spark, [(1, "text"), (2, None)])), [(1, 0.5), (2, 0.5)]
    )


def test_query_meets_held_out_recall_and_scores_without_shuffle(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    scores = queries.quality_scores(spark, data_dir)
    rows = scores.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in rows
                    if r.held_out and labels.get(r.doc_id) == label
                ]
            )
            >= 0.9
        )
    assert "Exchange" not in get_physical_plan(scores)
