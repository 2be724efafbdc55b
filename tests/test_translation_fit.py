"""Tests that translation table fitting is independent of block count and never shuffles individual alignment links."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import pytest

from lexloom.functions.batches import create_small_df
from lexloom.models import translation
from lexloom.models.translation import TranslationTable
from tests.frames import get_physical_plan

PAIRS_SCHEMA = "source string, target string, lang string"


def make_sentence_pairs(n_pairs: int, max_words: int) -> list[tuple[str, str, str]]:
    rng = random.Random(0)
    sentences = (
        " ".join(rng.choices("abcdefgh", k=rng.randint(1, max_words)))
        for _ in range(2 * n_pairs)
    )
    return [
        (source, target, rng.choice(["es", "fr"]))
        for source, target in zip(sentences, sentences)
    ]


def reference_translation_table(
    pairs: list, iterations: int, order_preference: float
) -> dict:
    probs = defaultdict(lambda: 1.0)
    for _ in range(iterations):
        expected_counts, totals = Counter(), Counter()
        for source, target, lang in (
            (source.split(), target.split(), lang) for source, target, lang in pairs
        ):
            for j, word in enumerate(target):
                distances = [
                    abs((i + 0.5) / len(source) - (j + 0.5) / len(target))
                    for i in range(len(source))
                ]
                scores = [
                    probs[lang, s, word] * math.exp(-order_preference * d)
                    for s, d in zip(source, distances)
                ]
                for s, score in zip(source, scores):
                    expected_counts[lang, s, word] += score / sum(scores)
                    totals[lang, s] += score / sum(scores)
        probs = {key: count / totals[key[:2]] for key, count in expected_counts.items()}
    return probs


@pytest.mark.parametrize("order_preference", [0, 4])
def test_fit_with_multiple_blocks_matches_reference(
    spark, monkeypatch, order_preference
):
    monkeypatch.setattr(translation, "_LINKS_PER_PIECE", 8)
    pairs = make_sentence_pairs(40, 6) + make_sentence_pairs(5, 6)
    model = TranslationTable.fit(
        create_small_df(spark, pairs, PAIRS_SCHEMA),
        "source",
        "target",
        "lang",
        3,
        order_preference,
    )
    actual = {row[:3]: row.probability for row in model.probabilities.collect()}
    assert actual == pytest.approx(
        reference_translation_table(pairs, 3, order_preference), rel=1e-9
    )


def test_words_are_hashed_only_after_shuffle(spark):
    pieces_df = translation._pieces(
        create_small_df(spark, make_sentence_pairs(8, 6), PAIRS_SCHEMA),
        "source",
        "target",
        "lang",
        True,
    )
    post_shuffle_plan, _, pre_shuffle_plan = get_physical_plan(pieces_df).partition(
        "Exchange"
    )
    assert "xxhash64" in post_shuffle_plan and "xxhash64" not in pre_shuffle_plan


def make_unique_word_pairs(n_pairs: int, n_words: int) -> list[tuple[str, str, str]]:
    sentences = (
        " ".join(f"w{sentence_id}x{n}" for n in range(n_words))
        for sentence_id in range(2 * n_pairs)
    )
    return [(source, target, "es") for source, target in zip(sentences, sentences)]


@pytest.mark.parametrize("order_preference", [0, 4])
def test_fit_with_multiple_slices_matches_reference(
    spark, monkeypatch, order_preference
):
    monkeypatch.setattr(translation, "_LINKS_PER_SLICE", 5)
    pairs = make_sentence_pairs(60, 8)
    model = TranslationTable.fit(
        create_small_df(spark, pairs, PAIRS_SCHEMA),
        "source",
        "target",
        "lang",
        2,
        order_preference,
    )
    actual = {row[:3]: row.probability for row in model.probabilities.collect()}
    assert actual == pytest.approx(
        reference_translation_table(pairs, 2, order_preference), rel=1e-9
    )


def test_block_peak_memory_per_alignment_link_is_bounded(spark):
    pairs = make_sentence_pairs(40, 400)
    block = translation._pieces(
        create_small_df(spark, pairs, PAIRS_SCHEMA), "source", "target", "lang", True
    ).toArrow()
    tracemalloc.start()
    try:
        translation._AlignmentLinks(block, 4).terms(None, 1)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 24 * sum(
        len(source.split()) * len(target.split()) for source, target, _ in pairs
    )
