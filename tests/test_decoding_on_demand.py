"""Tests that a model too large to broadcast is fetched on demand and generates the same text as the full model."""

import random

import pytest

from lexloom.decoding import by_join, in_batch, on_demand
from lexloom.operators import generation
from tests.test_generation import CORPUS, PROMPTS, generate


@pytest.fixture
def fetch_parts(monkeypatch):
    """Return a function that marks the model too large to broadcast and caps its common and fetched context bytes."""

    def set_limits(common_bytes: int, fetched_bytes: int = 1 << 20) -> None:
        monkeypatch.setattr(generation, "fits_broadcast", lambda table: False)
        monkeypatch.setattr(on_demand, "broadcast_limit", lambda spark: 1000)
        monkeypatch.setattr(on_demand, "_COMMON_SHARE", common_bytes / 1000)
        monkeypatch.setattr(on_demand, "_FETCHED_SHARE", fetched_bytes / 1000)

    return set_limits


@pytest.mark.parametrize(
    ("common_bytes", "settings"),
    [
        (0, {}),
        (400, {"do_sample": True, "no_repeat_ngram_size": 3, "order": 4}),
        (
            400,
            {
                "do_sample": True,
                "beam_size": 4,
                "top_k": -1,
                "top_p": 0.9,
                "stop_tokens": ["."],
            },
        ),
    ],
    ids=str,
)
def test_on_demand_decoding_matches_broadcast_without_join_fallback(
    spark, monkeypatch, fetch_parts, common_bytes, settings
):
    rng = random.Random(0)
    prompts = PROMPTS + [" ".join(rng.choices("abcdex.", k=3)) for _ in range(30)]
    expected = generate(spark, prompts, max_output_length=4, **settings)
    fetch_parts(common_bytes)
    monkeypatch.setattr(on_demand, "_MIN_BLOCK_PROMPTS", 8)
    monkeypatch.setattr(in_batch, "_MAX_OPTIONS", 16)
    monkeypatch.delattr(by_join, "decode")
    assert generate(spark, prompts, max_output_length=4, **settings) == expected


def test_falls_back_to_join_when_contexts_exceed_task_limit(spark, fetch_parts):
    expected = generate(spark, PROMPTS, CORPUS, max_output_length=2)
    fetch_parts(0, fetched_bytes=0)
    assert generate(spark, PROMPTS, CORPUS, max_output_length=2) == expected


def test_long_no_repeat_generation_fetches_only_for_rare_contexts(
    spark, monkeypatch, fetch_parts
):
    corpus = [
        " ".join(random.Random(0).choices("abcde", k=3000)),
        "seldom seen words a b",
    ]
    expected = generate(spark, ["seldom seen"], corpus, no_repeat_ngram_size=3)
    calls = []
    original_fetch = on_demand._fetched
    fetch_parts(common_bytes=8400)
    monkeypatch.setattr(
        on_demand,
        "_fetched",
        lambda *args, **kwargs: calls.append(1) or original_fetch(*args, **kwargs),
    )
    assert generate(spark, ["seldom seen"], corpus, no_repeat_ngram_size=3) == expected
    assert len(expected[0].split()) > 20 and 1 <= len(calls) <= 3
