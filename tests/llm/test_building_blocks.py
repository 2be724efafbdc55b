import itertools
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lexloom import storage
from lexloom.functions.batches import create_small_df
from lexloom.llm.components import connected_components, local_star_edges
from lexloom.llm.corpus import Corpus
from lexloom.llm.prefix_scan import exclusive_scan
from lexloom.llm.words import Words, iter_text_slices
from tests.compare import assert_same_rows
from tests.llm.corpora import documents


def reference_roots(edges) -> dict:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbé \n\x0b\xa0", max_size=9), min_size=2),
    st.sampled_from([pa.string(), pa.large_string()]),
)
def test_words_match_whitespace_split_and_hash_without_collisions(texts, arrow_type):
    words = Words.of(pa.array(texts, arrow_type)[1:])
    expected = [text.encode().split() for text in texts[1:]]
    actual = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    assert actual == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    word_hashes = set(zip(map(bytes.lower, actual), words.hashes().tolist()))
    assert (
        len(word_hashes)
        == len(dict(word_hashes))
        == len(set(dict(word_hashes).values()))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=30)))
def test_slices_cover_each_text_once_and_respect_size_limit(texts):
    slices = [
        texts[row_slice]
        for row_slice in iter_text_slices(pa.array(texts, pa.string()), 10)
    ]
    assert sum(slices, []) == texts and all(
        len("".join(chunk[:-1])) <= 10 for chunk in slices if chunk[-1]
    )


def test_partitioned_exclusive_scan_matches_sequential_scan(spark):
    rng = random.Random(0)
    rows = [
        (key, n // 7 * 30, n, rng.choice([None, *range(50)]))
        for key in "ab"
        for n in range(40)
        if n // 7 != 2
    ]
    df = (
        create_small_df(spark, rows, "key string, part int, n int, x bigint")
        .selectExpr("*", "x AS y")
        .repartition(4)
    )
    expected = []
    for key, _, n, _ in rows:
        preceding = [
            x
            for other_key, _, m, x in rows
            if other_key == key and m < n and x is not None
        ]
        expected.append((key, n, sum(preceding), max(preceding, default=None)))
    result_df = exclusive_scan(df, ["key"], "part", ["n"], sums=["x"], maxima=["y"])
    assert_same_rows(result_df.select("key", "n", "x_before", "y_before"), expected)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15))))
def test_local_star_edges_preserve_connected_components(edges):
    nodes, roots = local_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes.tolist(), roots.tolist())) == reference_roots(edges)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = list(itertools.pairwise(rng.sample(range(100), 100))) + [
        (n, 999) for n in range(200, 500)
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ] + [(7, 7), (5000, 5000)]
    with storage.steps(spark) as store:
        roots_df = connected_components(
            create_small_df(spark, edges, "a bigint, b bigint"), store
        )
        assert_same_rows(roots_df, reference_roots(edges).items())


def test_examples_respect_limit_and_skip_invalid_labels(spark):
    corpus = Corpus(
        documents(spark, [(n, "text") for n in range(300)] + [(None, "no id")])
    )
    labels = [(n, n % 2) for n in range(200)] + [
        (0, 1),
        (250, None),
        (None, 1),
        (251, 7),
    ]
    labels = create_small_df(spark, labels, "doc_id bigint, good int")
    assert_same_rows(
        corpus.examples(labels, "good", 1000)[0],
        [(n, "text", int(n % 2 or n == 0)) for n in range(200)],
    )
    assert 30 <= corpus.examples(labels, "good", 50)[0].count() <= 50
