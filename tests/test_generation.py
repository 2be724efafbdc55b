from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from statistics import mean

import pytest

from lexloom import storage
from lexloom.decoding import by_join, in_batch, queries
from lexloom.decoding.settings import Decoding
from lexloom.models.ngrams import NgramModel
from lexloom.operators.base import annotate
from lexloom.operators.documents import DocumentAssembler
from lexloom.operators.generation import TextGenerator
from lexloom.plans import preset_queries as presets
from tests import plain
from tests.compare import assert_same_rows, read_table_rows
from tests.frames import column, get_physical_plan, texts

CORPUS = [
    "a b c . a b d . b c a !",
    "c c c b . d a b c",
    "d b a . e",
    None,
    *(f"a b n{n}" for n in range(12)),
]
PROMPTS = ["A  b", "unknown", "e", "c c c", "x d", "a b", "a b", "", None]


def generate(spark, prompts, corpus=CORPUS, n_partitions=2, order=3, **settings):
    generator = TextGenerator(
        "document",
        "out",
        NgramModel.fit(texts(spark, corpus), "text", order),
        **settings,
    )
    annotated = annotate(
        texts(spark, prompts).repartition(n_partitions),
        [DocumentAssembler("text", "document"), generator],
    )
    return column(annotated.to_frame(), "get(out, 0).result")


@pytest.fixture(scope="module")
def review_model(awkward_dir):
    return plain.followers(
        row["content"]
        for row in read_table_rows(awkward_dir, "reviews")
        if row["lang"] == "en"
    )


def reference_continuation(model, prompt, avoid_repeats):
    history, generated = plain.words(prompt), []
    seen_trigrams = set(zip(history, history[1:], history[2:]))
    while history and len(generated) < 50:
        candidates = [
            token for token, _ in plain.next_token_candidates(model, history)[:50]
        ]
        allowed = [
            token
            for token in candidates
            if not avoid_repeats or (*history[-2:], token) not in seen_trigrams
        ]
        if not allowed:
            break
        seen_trigrams.add((*history[-2:], allowed[0]))
        history.append(allowed[0])
        generated.append(allowed[0])
    return " ".join(generated) or None, len(generated)


def test_greedy_query_matches_reference(spark, awkward_dir, review_model):
    prompts = read_table_rows(awkward_dir, "prompts")
    expected = [
        (row["prompt_id"], reference_continuation(review_model, row["text"], False)[0])
        for row in prompts
    ]
    assert_same_rows(queries.greedy_continuations(spark, awkward_dir), expected)


def test_no_repeat_query_matches_reference(spark, awkward_dir, review_model):
    prompts = read_table_rows(awkward_dir, "prompts")
    expected = [
        (row["prompt_id"], *reference_continuation(review_model, row["text"], True))
        for row in prompts
    ]
    assert_same_rows(
        queries.continuations_without_repeats(spark, awkward_dir), expected
    )


def test_chat_replies_use_nucleus_sampling_and_stop_at_period(
    spark, awkward_dir, review_model
):
    replies = dict(queries.chat_replies(spark, awkward_dir).collect())
    sampled_non_greedy = False
    for row in read_table_rows(awkward_dir, "prompts"):
        text = row["text"] or ""
        reply = replies[row["prompt_id"]]
        history = plain.words(
            text.rpartition("<|user|>")[2].partition("<|assistant|>")[0]
            if "<|user|>" in text
            else text
        )
        assert (reply is None) == (not history)
        tokens = reply.split(" ") if reply else []
        assert "." not in tokens[:-1] and (
            not tokens or tokens[-1] == "." or len(tokens) == 50
        )
        for token in tokens:
            candidates = plain.next_token_candidates(review_model, history)
            cum_weights = list(accumulate(n ** (1 / 0.6) for _, n in candidates))
            min_count = next(
                n
                for (_, n), total in zip(candidates, cum_weights)
                if total >= 0.9 * cum_weights[-1]
            )
            assert dict(candidates)[token] >= min_count
            sampled_non_greedy |= dict(candidates)[token] < candidates[0][1]
            history.append(token)
    assert sampled_non_greedy


@pytest.mark.parametrize(
    ("query", "name", "text_col"),
    [
        (presets.sampled_continuations, "reviews", "content"),
        (presets.continuations_from_named_model, "statements", "text"),
    ],
)
def test_sampling_presets_generate_from_their_training_corpus(
    spark, data_dir, query, name, text_col
):
    corpus = [
        plain.words(row[text_col])
        for row in read_table_rows(data_dir, name)
        if row.get("lang", "en") == "en"
    ]
    vocabulary = {word for text in corpus for word in text}
    bigrams = {pair for text in corpus for pair in pairwise(text)}
    actual = dict(query(spark, data_dir).collect())
    by_prompt = defaultdict(list)
    for row in read_table_rows(data_dir, "prompts"):
        assert (actual[row["prompt_id"]] is not None) == plain.has_text(row["text"])
        if actual[row["prompt_id"]]:
            by_prompt[row["text"]].append(actual[row["prompt_id"]].split(" "))
    outputs = [tokens for group in by_prompt.values() for tokens in group]
    assert all(
        5 <= len(tokens) <= 50 and set(tokens) <= vocabulary for tokens in outputs
    )
    assert (
        mean(pair in bigrams for tokens in outputs for pair in pairwise(tokens)) > 0.95
    )
    assert (
        mean(a != b for group in by_prompt.values() for a, b in combinations(group, 2))
        > 0.9
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"no_repeat_ngram_size": 2, "top_k": 2},
        {"no_repeat_ngram_size": 1, "order": 2},
        {"beam_size": 3, "stop_tokens": ["."], "min_output_length": 3},
        {"do_sample": True, "temperature": 0.7, "no_repeat_ngram_size": 3, "order": 4},
        {"top_k": 0, "no_repeat_ngram_size": 2},
        {
            "do_sample": True,
            "beam_size": 2,
            "top_k": -1,
            "top_p": 0.8,
            "stop_tokens": [".", "!"],
        },
    ],
    ids=str,
)
def test_join_decoding_matches_broadcast(spark, forbid_broadcast, settings):
    broadcast_output = generate(spark, PROMPTS, max_output_length=5, **settings)
    forbid_broadcast()
    assert generate(spark, PROMPTS, max_output_length=5, **settings) == broadcast_output
    assert broadcast_output[0] and broadcast_output[-2:] == [None, None]


def test_join_decoding_scales_to_long_outputs(spark, forbid_broadcast):
    forbid_broadcast()
    assert generate(spark, ["a"], ["a a a"], order=2, max_output_length=30) == [
        " ".join("a" * 30)
    ]


def test_join_step_shuffles_prompts_once_and_never_shuffles_model(spark):
    config = Decoding(
        2,
        0,
        5,
        True,
        1.0,
        top_k=50,
        top_p=1.0,
        beam_size=1,
        no_repeat_size=3,
        stop_tokens=(),
    )
    candidate = "named_struct('pool', id, 'pool_size', 1L, 'log_chance', 0D, 'next_token', 'a', 'next_context', 'a')"
    model_df = spark.range(9).selectExpr(
        "string(id) AS context", f"array({candidate}) AS followers"
    )
    beam_exprs = "binary(string(id))", "0", "string(id)", "array('a')", "0", "0D", "id"
    with storage.persisted(
        model_df := by_join._prepartition_for_join(model_df, ["context"])
    ):
        model_df.count()
        beams_df = spark.range(9).selectExpr(*beam_exprs).toDF(*by_join._BEAM_COLUMNS)
        plan = get_physical_plan(
            by_join._advance_beams(
                by_join._with_followers(beams_df, model_df, []), None, config
            )
        )
    assert (
        plan.partition("InMemoryRelation")[0].count("Exchange") == 1
        and "Window" not in plan
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    baseline = generate(spark, PROMPTS, do_sample=True, n_partitions=1)
    assert generate(spark, PROMPTS, do_sample=True, n_partitions=5) == baseline
    assert generate(spark, PROMPTS, do_sample=True, seed=1) != baseline


def test_sampling_follows_temperature_scaled_counts(spark):
    corpus = ["go left"] * 2 + ["go right"]
    counts = Counter(
        generate(
            spark,
            ["go"] * 3000,
            corpus,
            do_sample=True,
            temperature=0.5,
            max_output_length=1,
        )
    )
    assert counts["left"] / 3000 == pytest.approx(0.8, abs=0.03)


def test_pooling_preserves_candidate_probabilities(spark, either_way):
    corpus = ["go home"] * 20 + [f"go to{n}" for n in range(20)]
    counts = Counter(
        generate(
            spark, ["go"] * 4000, corpus, do_sample=True, top_k=-1, max_output_length=1
        )
    )
    assert counts.pop("home") == pytest.approx(2000, abs=130)
    assert counts == pytest.approx({f"to{n}": 100 for n in range(20)}, abs=40)


def test_decoding_in_smaller_batches_gives_same_output(spark, monkeypatch):
    expected = generate(spark, PROMPTS, do_sample=True, beam_size=2)
    monkeypatch.setattr(in_batch, "_MAX_OPTIONS", 3)
    assert generate(spark, PROMPTS, do_sample=True, beam_size=2) == expected


def test_beam_search_finds_more_probable_sequence_than_greedy(spark):
    corpus = ["go a x", "go a y", "go a z", "go b w", "go b w"]
    assert [
        generate(spark, ["go"], corpus, max_output_length=2, beam_size=n)
        for n in (1, 2)
    ] == [["a x"], ["b w"]]


def test_stop_token_is_suppressed_until_min_length(spark):
    settings = {"corpus": ["a . a . a a a ."], "stop_tokens": ["."], "order": 2}
    assert [
        generate(spark, ["a"], min_output_length=n, **settings) for n in (0, 3)
    ] == [["."], ["a a ."]]


def test_only_the_last_user_message_is_continued(spark):
    # The chat turns are synthetic test data.
    prompts = ["[U] left [A] x [U] right [A] left", "[U] [A] left", "left"]
    replies = generate(
        spark,
        prompts,
        ["left one", "right two"],
        chat_markers=["[U]", "[A]"],
        max_output_length=1,
    )
    assert replies == ["two", None, "one"]


def test_empty_model_returns_null(spark, either_way):
    assert generate(spark, ["a"], [None]) == [None]


@pytest.mark.parametrize(
    "settings",
    [{"temperature": -1}, {"top_p": 0}, {"beam_size": 0}, {"min_output_length": 51}],
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        generate(spark, ["a"], **settings)


def test_linking_looks_up_only_terminal_contexts_without_rematerializing_model(spark):
    config = Decoding(
        2,
        0,
        5,
        True,
        1.0,
        top_k=50,
        top_p=1.0,
        beam_size=1,
        no_repeat_size=0,
        stop_tokens=(),
    )
    candidates_df = NgramModel.fit(texts(spark, ["a b c", "c d"]), "text").followers
    materialized_cols = []
    _, transitions_df = by_join._link_next_contexts(
        candidates_df,
        config,
        lambda df: materialized_cols.append(df.columns) or storage.materialize(df),
    )
    expected = [("", "a", "a"), ("", "b", "b"), ("", "c", "c"), ("", "d", "")]
    expected += [("a", "b", "a b"), ("b", "c", "c"), ("c", "d", ""), ("a b", "c", "c")]
    assert_same_rows(
        transitions_df.select("context", "next_token", "next_context"), expected
    )
    assert not any("next_token" in columns for columns in materialized_cols)
