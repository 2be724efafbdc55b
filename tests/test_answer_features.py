"""Tests for the data that question answering sends to Python workers."""

from lexloom.functions.batches import create_small_df
from lexloom.models.answers import AnswerSpans, _build_feature_strings
from lexloom.operators.tokens import tokenize_text

CONTEXTS = [
    "Ada Row founded Zed Ltd. in 1990. Who knew?\nÉté 😀 x",
    None,
    "one",
    "two words",
    " ",
    "A b. " * 40,
]


def collect_inputs_and_features(spark):
    df = create_small_df(
        spark,
        [(text, ["who", "founded", "zed"]) for text in CONTEXTS],
        "t string, q array<string>",
    )
    annotated = tokenize_text(df, "t", by_sentence=True)
    call = AnswerSpans.untrained(spark).token_scores(
        annotated, "q", annotated.layer("token")
    )
    table = annotated.df.selectExpr(
        *call.arguments, AnswerSpans.features("q", annotated.layer("token"))
    ).toArrow()
    return [column.combine_chunks() for column in table.columns]


def test_input_batch_is_much_smaller_than_its_features(spark):
    *arguments, features = collect_inputs_and_features(spark)
    assert sum(argument.nbytes for argument in arguments) < features.nbytes / 5


def test_feature_strings_match_training_features_for_any_slice(spark):
    token_attributes, _, features = collect_inputs_and_features(spark)
    expected = [sum(row, []) for row in features.to_pylist()]
    for row_slice in (
        slice(start, end) for end in range(len(CONTEXTS) + 1) for start in range(end)
    ):
        assert (
            _build_feature_strings(token_attributes[row_slice]).to_pylist()
            == expected[row_slice]
        )
