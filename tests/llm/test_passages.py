import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexloom import storage
from lexloom.llm import chaining, crowded_seeds, queries
from lexloom.llm.chaining import Fragment
from lexloom.llm.passages import PassageDeduplicator
from lexloom.llm.surroundings import PassagePrefilter, HashedTexts
from tests.compare import assert_same_rows, read_table_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)


def reference_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def edit_distance(left: list, right: list) -> int:
    if left == right:
        return 0
    offsets = np.arange(len(right) + 1)
    right = np.array(right, object)
    row = offsets
    for word in left:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != word)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def replace_words(words: list[str], positions) -> str:
    return " ".join(
        f"changed{pos}" if pos in positions else word for pos, word in enumerate(words)
    )


def chain_score(chain) -> float:
    gaps = [
        (b.start - a.end, b.source_start - a.source_end)
        for a, b in itertools.pairwise(chain)
    ]
    if any(min(gap) < 0 for gap in gaps):
        return -np.inf
    return sum(fragment.length for fragment in chain) - chaining.GAP_COST * sum(
        map(sum, gaps)
    )


def assert_deduplicated(texts: dict, rows: list, min_words: int = 50) -> None:
    """Assert that each reported passage matches its source and that exactly those passages are removed.

    Also check that no intact run of `min_words` words remains in more than one document.
    """
    doc_id_by_ngram = {}
    for row in rows:
        words, removed = reference_words(texts[row.doc_id]), set()
        for start, end, source_id, source_start, identity in row.passages:
            source, edits = reference_words(texts[source_id])[source_start:], round(
                (1 - identity) * (end - start)
            )
            assert (
                source_id < row.doc_id and end - start >= min_words and identity >= 0.8
            )
            lengths = sorted(
                range(end - start - edits, end - start + edits + 1),
                key=lambda n: abs(n - end + start),
            )
            assert any(
                edit_distance(words[start:end], source[:length]) <= edits
                for length in lengths
            )
            removed.update(range(start, end))
        assert (row.n_words, row.removed_words) == (len(words), len(removed))
        assert reference_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row.text == (texts[row.doc_id] or "")
        for start in range(len(words) - min_words + 1):
            if removed.isdisjoint(range(start, start + min_words)):
                assert (
                    doc_id_by_ngram.setdefault(
                        hash(tuple(words[start : start + min_words])), row.doc_id
                    )
                    == row.doc_id
                )
    assert len(rows) == len(texts)


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.builds(Fragment, st.integers(0, 90), st.integers(0, 90), st.integers(1, 12)),
        max_size=8,
    )
)
def test_first_chain_has_optimal_score(fragments):
    fragments = sorted(fragments)
    chains = chaining.chain_fragments(fragments)
    subsets = (
        subset
        for n in range(len(fragments) + 1)
        for subset in itertools.combinations(fragments, n)
    )
    assert sorted(sum(chains, [])) == fragments and all(
        chain_score(chain) > -np.inf for chain in chains
    )
    assert chain_score(chains[0] if chains else []) == max(map(chain_score, subsets))


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(0, 2), max_size=12)] * 6)
def test_alignment_never_undercounts_edits(
    prefix, gap, suffix, source_prefix, source_gap, source_suffix
):
    left = list(range(10, 30))
    right = list(range(30, 50))
    words = prefix + left + gap + right + suffix
    source = source_prefix + left + source_gap + right + source_suffix
    chain = [
        Fragment(words.index(first_word), source.index(first_word), 20)
        for first_word in (10, 30)
    ]
    alignments = list(
        chaining.align(
            np.array(words, np.int32), np.array(source, np.int32), chain, 0.8
        )
    )
    assert (len(alignments) == 1) == (
        5 * edit_distance(gap, source_gap) <= 40 + len(gap)
    )
    for start, end, source_start, source_end, edits in alignments:
        assert (
            edit_distance(words[start:end], source[source_start:source_end])
            <= edits
            <= 0.2 * (end - start) + 1e-9
        )


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(0, 3), max_size=80)] * 2)
def test_alignment_spans_gap_before_long_match_at_edit_distance_cost(
    target_gap, source_gap
):
    left = list(range(10, 15))
    right = list(range(100, 500))
    words, source = (
        np.array(left + gap + right, np.int32) for gap in (target_gap, source_gap)
    )
    chain = [Fragment(0, 0, 5), Fragment(5 + len(target_gap), 5 + len(source_gap), 400)]
    expected = (0, len(words), 0, len(source), edit_distance(target_gap, source_gap))
    assert list(chaining.align(words, source, chain, 0.8)) == [expected]


def test_prefilter_accepts_all_passages_and_rejects_short_repeated_word_runs():
    rng = random.Random(0)
    prefilter = PassagePrefilter(50, 0.8)
    seed = [1, 2, 3, 4, 5]

    def count_matches(words: list[int], source: list[int], n_copies: int) -> int:
        contexts = [
            prefilter.contexts(np.array(text), [text.index(1)])[0]
            for text in [source] * n_copies + [words]
        ]
        ranks = np.arange(n_copies + 1)
        return sum(
            len(sources)
            for _, sources in prefilter.matches(
                contexts, ranks, ranks, ranks == n_copies
            )
        )

    for size in range(50, 100):
        sides = [
            list(range(10, 10 + (n_left := rng.randrange(size - 6)))),
            list(range(200, 193 + size - n_left)),
        ]
        words = [6, *sides[0], *seed, *sides[1], 7]
        for edit in range(size // 5):
            side = rng.choice(sides)
            pos = rng.randrange(len(side) + 1)
            side[pos : pos + rng.randrange(2)] = [500 + edit] * rng.choice([0, 1, 1])
        assert [
            count_matches(words, [6, *sides[0], *seed, *sides[1], 7], n) for n in (1, 8)
        ] == [1, 8]
    assert count_matches([2] * 20 + [1] * 45 + [3] * 20, [4] * 20 + [1] * 60, 8) == 0


def test_prefilter_batches_alignments_across_seeds(monkeypatch):
    prefilter = PassagePrefilter(50, 0.8)
    contexts = []
    batch_sizes = []
    aligns = PassagePrefilter._aligns
    monkeypatch.setattr(
        PassagePrefilter,
        "_aligns",
        lambda *args: batch_sizes.append(len(args[1])) or aligns(*args),
    )
    for seed, source in enumerate(np.arange(30 * 52).reshape(30, 52)):
        substituted = np.where(source % 9, source, -2)
        shortened = np.delete(source, 25)
        swapped = np.roll(source, 26)
        copy = [substituted, shortened, swapped][seed % 3]
        contexts += prefilter.contexts(source, [10]) * 4 + prefilter.contexts(
            copy, [36 if copy is swapped else 10]
        )
    ranks = np.arange(len(contexts))
    matches = prefilter.matches(
        contexts, ranks, ranks, ranks % 5 == 4, np.split(ranks, 30)
    )
    expected = {
        target: list(range(target - 4, target))
        for target in range(4, 150, 5)
        if target // 5 % 3 < 2
    }
    assert {target: sources.tolist() for target, sources in matches} == expected
    assert batch_sizes == [80]


def test_removes_exact_and_edited_passages_but_keeps_short_matches(spark):
    passage = make_random_text(0, 120).split()
    edited = [
        *passage[:25],
        "new",
        *passage[25:50],
        *passage[52:80],
        "other",
        *passage[81:110],
        "x",
        *passage[111:],
    ]
    texts = {
        1: f"{make_random_text(1, 30)} {' '.join(passage)} {make_random_text(2, 30)}",
        2: f"Kept  start.\n{' '.join(passage[:50]).upper()}\n\nKept\tend. ",
        3: f"{make_random_text(3, 10)} {' '.join(edited)} {make_random_text(4, 10)}",
        4: f"{make_random_text(5, 10)} {' '.join(passage[:49])} {make_random_text(6, 10)}",
        5: " and ".join([make_random_text(7, 60)] * 2),
        6: f"{' '.join(passage[:60])} {make_random_text(8, 40)} {' '.join(passage[60:])}",
    }
    docs = documents(spark, texts.items())
    rows = {
        row.doc_id: row for row in PassageDeduplicator().deduplicate(docs).collect()
    }
    assert_deduplicated(texts, list(rows.values()))
    assert rows[2].text == "Kept  start.\nKept\tend. "
    expected = [(2, 2, 52, 1, 30, 1.0), (3, 10, 129, 1, 30, 1 - 5 / 119)]
    expected += [(6, 0, 60, 1, 30, 1.0), (6, 100, 160, 1, 90, 1.0)]
    assert_same_rows(PassageDeduplicator().passages(docs), expected)


def test_finds_passage_despite_earlier_partial_matches(spark):
    passage = make_random_text(0, 70).split()
    texts = {
        1: " ".join(passage[:45]),
        2: " ".join(passage[25:]),
        3: " ".join(passage),
        4: " ".join(["x", *passage]),
    }
    assert_same_rows(
        PassageDeduplicator().passages(documents(spark, texts.items())),
        [(4, 1, 71, 3, 0, 1.0)],
    )


def test_finds_passage_with_inserted_deleted_or_replaced_sentence(spark):
    first, second, third, sentence = (
        make_random_text(n, size).split() for n, size in enumerate([90, 100, 100, 10])
    )
    copies = [
        first[:45] + sentence + first[45:],
        second[:45] + second[55:],
        third[:45] + sentence + third[55:],
    ]
    docs = documents(spark, enumerate(map(" ".join, [first, second, third, *copies])))
    expected = [
        (3, 0, 100, 0, 0, 0.9),
        (4, 0, 90, 1, 0, 1 - 10 / 90),
        (5, 0, 100, 2, 0, 0.9),
    ]
    assert_same_rows(PassageDeduplicator().passages(docs), expected)


def test_match_extends_to_both_ends_of_edited_copy(spark):
    first = make_random_text(0, 300).split()
    second = make_random_text(1, 300).split()
    texts = [
        " ".join(first),
        " ".join(second),
        replace_words(first, range(30, 300, 8)),
        replace_words(second, range(5, 270, 8)),
    ]
    expected = [(2, 0, 300, 0, 0, 1 - 34 / 300), (3, 0, 300, 1, 0, 1 - 34 / 300)]
    assert_same_rows(
        PassageDeduplicator().passages(documents(spark, enumerate(texts))), expected
    )


def test_finds_edited_passage_despite_earlier_partial_matches(spark):
    passage = make_random_text(0, 70).split()
    partial_copies = [
        f"own{n} " * 20 + " ".join(passage[:45] if n % 2 else passage[25:])
        for n in range(140)
    ]
    docs = documents(
        spark,
        enumerate([*partial_copies, " ".join(passage), replace_words(passage, [35])]),
    )
    assert_same_rows(
        PassageDeduplicator().passages(docs), [(141, 0, 70, 140, 0, 1 - 1 / 70)]
    )


def test_finds_all_sources_with_small_blocks_and_batches(spark, monkeypatch):
    monkeypatch.setattr("lexloom.llm.passages._BLOCK_SIZE", 1)
    monkeypatch.setattr("lexloom.llm.passages._WORDS_PER_SHARE", 1200)
    texts = []
    for passage in (make_random_text(n, 70).split() for n in range(10)):
        texts += [
            " ".join(passage[:45]),
            " ".join(passage[25:]),
            " ".join(passage),
            replace_words(passage, [35]),
        ]
    expected = [(n + 3, 0, 70, n + 2, 0, 1 - 1 / 70) for n in range(0, 40, 4)]
    assert_same_rows(
        PassageDeduplicator().passages(documents(spark, enumerate(texts))), expected
    )


def test_edited_passage_recall_matches_brute_force(spark):
    rng, texts, expected = random.Random(0), {}, set()
    cases = [(50, 10), (60, 9), (60, 6), (100, 20), (60, 14)] * 60
    # Skip the first and last word, since editing them would only shorten the passage.
    edits = [(size, rng.sample(range(1, size - 1), n_edits)) for size, n_edits in cases]
    for n, (size, positions) in enumerate(
        [*edits, (200, range(4, 200, 8)), (200, range(4, 196, 6))]
    ):
        source = make_random_text(n, size).split()
        texts[n], texts[1000 + n] = " ".join(source), replace_words(source, positions)
        if 5 * edit_distance(texts[1000 + n].split(), source) <= size:
            expected.add(1000 + n)
    rows = PassageDeduplicator().deduplicate(documents(spark, texts.items())).collect()
    assert_deduplicated(texts, rows)
    assert {row.doc_id for row in rows if not row.text} == expected


def test_deduplicates_mixed_fragments_repeated_words_and_hot_passage(spark):
    rng = random.Random(0)
    parts = [make_random_text(n, rng.randrange(5, 30)) for n in range(12)] + [
        "la " * 25,
        "tick tock " * 9,
        "la " * 7,
    ]
    texts = {n: " ".join(rng.choices(parts, k=rng.randrange(8))) for n in range(150)}
    texts |= {
        n: f"{make_random_text(n, 9)} {make_random_text(-1, 30)}"
        for n in range(150, 300)
    }
    deduplicator = PassageDeduplicator(min_words=20, seed_words=4, window=5)
    assert_deduplicated(
        texts,
        deduplicator.deduplicate(documents(spark, texts.items())).collect(),
        min_words=20,
    )


def test_prefilter_prunes_frequent_line_without_pairwise_comparison(monkeypatch):
    prefilter = PassagePrefilter(50, 0.8)
    batch_sizes = []
    original = PassagePrefilter._with_room
    monkeypatch.setattr(
        PassagePrefilter,
        "_with_room",
        lambda *args: batch_sizes.append(len(args[1])) or original(*args),
    )
    texts = np.random.default_rng(0).integers(20, 5000, (1000, 100))
    texts[:, 40:55], texts[900, :60] = (
        np.arange(15),
        np.r_[texts[7, :40], :15, texts[7, 55:60]],
    )
    contexts = [prefilter.contexts(text, [40])[0] for text in texts]
    ranks = np.arange(len(texts))
    matches = prefilter.matches(contexts, ranks, ranks, ranks >= 0)
    assert [(target, sources.tolist()) for target, sources in matches] == [
        (900, [7])
    ] and batch_sizes == [2]


def test_collapsing_repeated_word_run_preserves_matches_at_every_offset():
    rng = random.Random(0)
    prefilter = PassagePrefilter(50, 0.8)
    texts = []
    seed_spans = []
    for _ in range(40):
        runs = [[rng.randrange(1, 7)] * rng.choice([1, 1, 2, 9, 25]) for _ in range(6)]
        prefix = [*sum(runs[:3], []), 2]
        run_length = rng.choice([5, 8, 20, 30, 38, 44, 49, 60, 270])
        texts.append(np.array([*prefix, *[1] * run_length, 3, *sum(runs[3:], [])]))
        seed_spans.append((len(prefix), run_length - 4))
    context_fns = [
        HashedTexts(text, np.array([0, len(text)]), prefilter.reach).around
        for text in texts
    ]
    shifted = [
        fn(0, start + np.arange(n)) for fn, (start, n) in zip(context_fns, seed_spans)
    ]
    contexts = [
        fn(0, np.array([start]), n).tobytes()
        for fn, (start, n) in zip(context_fns, seed_spans)
    ]
    ranks = np.arange(len(texts))
    repeats = np.array(seed_spans)[:, 1]
    expected = set()
    offsets = np.cumsum(repeats) - repeats
    for target in range(1, len(texts)):
        pairs = [
            (i, source, 0) for source in range(target) for i in range(repeats[target])
        ]
        pairs += [
            (0, source, j) for source in range(target) for j in range(repeats[source])
        ]
        is_match = prefilter._aligns(
            *map(
                np.array,
                zip(
                    *(
                        (shifted[target][i], shifted[source][j])
                        for i, source, j in pairs
                    )
                ),
            )
        )
        expected |= {
            (offsets[target] + i, offsets[source])
            for i, source, _ in itertools.compress(pairs, is_match)
        }
    matches = prefilter.matches(contexts, ranks, ranks, ranks >= 0, repeats=repeats)
    assert {
        (target, source) for target, sources in matches for source in sources
    } == expected


def test_removes_entire_repeated_word_run_shared_by_many_documents(spark):
    texts = {
        n: f"{make_random_text(n, 9)} {'la ' * (60 + 7 * n if n else 20)}{make_random_text(100 + n, 9)}"
        for n in range(20)
    }
    rows = PassageDeduplicator().deduplicate(documents(spark, texts.items())).collect()
    assert_deduplicated(texts, rows)
    assert {row.doc_id: row.removed_words for row in rows} == {
        n: 60 + 7 * n if n > 1 else 0 for n in texts
    }


def test_sharding_hot_seeds_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr("lexloom.llm.seed_shards._SEEDS_PER_SHARD", 1500)
    monkeypatch.setattr("lexloom.llm.seed_shards._HOT_SHARE", 0)
    passage = make_random_text(0, 70).split()
    texts = [" ".join(passage[:45]), " ".join(passage[25:]), *[" ".join(passage)] * 200]
    expected = [(n, 0, 70, 2, 0, 1.0) for n in range(3, 202)]
    assert_same_rows(
        PassageDeduplicator().passages(documents(spark, enumerate(texts))), expected
    )


def test_regrouping_hot_seed_keeps_passage_and_source_in_same_group(spark):
    rng = random.Random(0)
    prefilter = PassagePrefilter(50, 0.8)
    texts = []
    phrases = [
        [rng.randrange(20, 60_000) for _ in range(rng.randrange(1, 9))]
        for _ in range(3000)
    ]
    for _ in range(100):
        sides = [
            sum(
                (
                    phrases[int(3000 ** rng.random()) - 1]
                    for _ in range(rng.randrange(14))
                ),
                [],
            )
            for _ in "lr"
        ]
        for edit in range(13):
            if edit % 6 == 0:
                texts.append([*sides[0], *range(1, 10), *sides[1]])
            pos = rng.randrange(len(side := rng.choice(sides)) + 1)
            side[pos : pos + rng.randrange(2)] = [
                rng.randrange(20, 60_000)
            ] * rng.choice([0, 1, 1])
    contexts = [
        prefilter.contexts(np.array(text), [text.index(1)])[0] for text in texts
    ]
    words = np.frombuffer(b"".join(contexts), np.uint16).reshape(len(texts), -1)
    pairs = np.array(np.tril_indices(len(texts), -1))
    expected = pairs[:, prefilter._aligns(*words[pairs])].T.tolist()
    occurrences = spark.createDataFrame(
        list(enumerate(contexts)), "id bigint, context binary"
    ).selectExpr(
        "*",
        "0L AS variant",
        "7L AS seed",
        "0 AS start",
        "true AS is_open",
        "1L AS repeats",
        "1000 AS n_blocks",
    )
    with storage.steps(spark) as store:
        rows = (
            crowded_seeds.regroup_hot_seeds(
                occurrences, len(texts), prefilter, 20, store
            )
            .select("id", "seed")
            .collect()
        )
    groups = [{row.seed for row in rows if row.id == n} for n in range(len(texts))]
    assert len(expected) > 100 and all(
        groups[target] & groups[source] for target, source in expected
    )
    assert (
        sum(bool(groups[target] & groups[source]) for target, source in pairs.T)
        < pairs.shape[1] / 5
    )


def test_center_word_count_filter_skips_alignments_without_losing_matches(monkeypatch):
    rng = random.Random(0)
    prefilter = PassagePrefilter(50, 0.8)
    batch_sizes = []
    fewest_edits = PassagePrefilter._fewest_edits
    contexts = []
    for _ in range(4000):
        left, right = (
            sum(([rng.randrange(1, 5)] * rng.choice([1, 2, 9]) for _ in range(5)), [])
            for _ in "lr"
        )
        text = np.array([*left, *[1] * (run_length := rng.randrange(5, 60)), *right])
        contexts += prefilter.contexts(
            text, [len(left) + rng.randrange(run_length - 4)]
        )
    words, sources = np.frombuffer(b"".join(contexts), np.uint16).reshape(2, 2000, -1)
    expected = prefilter._fits(
        prefilter._fewest_edits(prefilter._sides(words), prefilter._sides(sources))[0]
    )
    monkeypatch.setattr(
        PassagePrefilter,
        "_fewest_edits",
        lambda *args: batch_sizes.append(args[1].shape[1]) or fewest_edits(*args),
    )
    assert (
        expected.any()
        and prefilter._aligns(words, sources).tolist() == expected.tolist()
    )
    assert sum(batch_sizes) < 2 * len(words)


def test_handles_edge_case_rows(spark):
    result_df = PassageDeduplicator().deduplicate(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    duplicate_ids = (2**62, 2004)
    expected = [
        (
            doc_id,
            len(reference_words(text)),
            "" if doc_id in duplicate_ids else text or "",
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(result_df.select("doc_id", "n_words", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert PassageDeduplicator().deduplicate(documents(spark, [])).isEmpty()


def test_rejects_min_words_too_small_for_seed_window():
    with pytest.raises(ValueError, match="window"):
        PassageDeduplicator(min_words=10)


def test_query_deduplicates_documents_table(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    assert_deduplicated(
        texts, queries.texts_without_repeated_passages(spark, data_dir).collect()
    )
