import re
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lexloom.functions import arrays
from lexloom.functions.batches import create_small_df
from lexloom.functions.sql import literal
from lexloom.models import lexicon
from lexloom.models.lexicon import LEXICON, LemmaDictionary, StopWords
from lexloom.operators.base import annotate
from lexloom.operators.chunks import Chunk2Doc, NerConverter, TagAssembler
from lexloom.operators.documents import (
    DocumentAssembler,
    DocumentNormalizer,
    MultiDocumentAssembler,
    SentenceDetector,
)
from lexloom.operators.finishers import Finisher
from lexloom.operators.tokens import (
    Lemmatizer,
    Normalizer,
    Stemmer,
    StopWordsCleaner,
    Tokenizer,
    tokenize_text,
)
from tests import plain
from tests.awkward import EDGE_CASE_TEXTS
from tests.frames import column, texts

TEXT_FRAGMENTS = [
    *plain.WHITESPACE,
    *".!?'-@ ́",
    *sorted(plain.ABBREVIATIONS),
    "a",
    "Bé",
    "7",
    "😀",
    "箱",
    " ",
    " ",
    ". ",
]


def collect_spans(df, col_name):
    rows = column(df, f"struct({col_name}.result, {col_name}.begin, {col_name}.end)")
    return [list(zip(*fields)) for fields in rows]


def assert_splits_match_reference(spark, values):
    df = (
        tokenize_text(
            texts(spark, values),
            "text",
            Tokenizer("document", "direct"),
            by_sentence=True,
        )
        .to_frame()
        .cache()
    )
    assert collect_spans(df, "sentence") == [
        plain.sentence_spans(text) for text in values
    ]
    assert (
        collect_spans(df, "token")
        == collect_spans(df, "direct")
        == [plain.token_spans(text) for text in values]
    )
    df.unpersist()


def test_splits_match_reference_for_edge_case_texts(spark):
    assert_splits_match_reference(spark, EDGE_CASE_TEXTS)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=50,
        max_size=50,
    )
)
def test_splits_match_reference_for_random_texts(spark, values):
    assert_splits_match_reference(spark, values)


def test_splits_match_reference_for_one_megabyte_text(spark):
    assert_splits_match_reference(spark, ["Short one. " * 50_000 + "no end " * 70_000])


def test_sentence_detector_accepts_custom_abbreviations(spark):
    stages = [
        DocumentAssembler("text", "document"),
        SentenceDetector("document", "sentence", abbreviations=["approx."]),
    ]
    df = annotate(texts(spark, ["It is approx. ten. Dr. No"]), stages).to_frame()
    assert column(df, "sentence.result") == [["It is approx. ten.", "Dr.", "No"]]


@pytest.mark.parametrize("n", [0, 1, 23, 24, 25, 48, 20_000])
def test_running_totals(spark, n):
    numbers = [i % 7 for i in range(n)]
    df = create_small_df(spark, [(0, numbers)], "id int, numbers array<int>")
    assert column(df, arrays.running_totals("numbers", start="5")) == [
        list(accumulate(numbers, initial=5))[1:]
    ]


@pytest.mark.parametrize(
    ("indexes", "expected"), [([], "abcd"), ([0, 1], "XXcd"), ([1, 3], "aXcX")]
)
def test_replace_at(spark, indexes, expected):
    df = create_small_df(
        spark,
        [(0, list("abcd"), indexes)],
        "id int, letters array<string>, indexes array<int>",
    )
    assert column(
        df, arrays.replace_at("letters", "indexes", "transform(indexes, i -> 'X')")
    ) == [list(expected)]


def test_sql_literals_round_trip_special_characters(spark):
    values = [text for text in EDGE_CASE_TEXTS if text is not None] + [
        "it's \\' \\\\ `x` %_ \\u0041"
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_multi_document_assembler_converts_each_input_column(spark):
    df = create_small_df(
        spark, [(0, " a ", None)], "id int, `my.question` string, context string"
    )
    result_df = MultiDocumentAssembler(
        ["my.question", "context"], ["q", "c"]
    ).transform(df)
    assert (collect_spans(result_df, "q"), collect_spans(result_df, "c")) == (
        [[(" a ", 0, 2)]],
        [[]],
    )
    with pytest.raises(ValueError, match="one output column for each"):
        MultiDocumentAssembler(["my.question", "context"], ["q"]).transform(df)


def test_normalizer_keeps_source_spans_and_drops_empty_tokens(spark):
    normalizer = Normalizer("token", "n", cleanup_patterns=["[^a-z]"])
    df = tokenize_text(texts(spark, ["It's 42, OK"]), "text", normalizer).to_frame()
    assert collect_spans(df, "n") == [[("its", 0, 3), ("ok", 9, 10)]]


@pytest.mark.parametrize("inline_limit", [2000, 1])
def test_removes_stop_words_below_and_above_inline_limit(
    spark, monkeypatch, either_way, inline_limit
):
    monkeypatch.setattr(lexicon, "MAX_INLINE_WORDS", inline_limit)
    stop_words = StopWords.of(spark, ["The", "it's", "it's"])
    stages = [
        StopWordsCleaner("token", "any_case", stop_words),
        StopWordsCleaner("token", "exact", stop_words, case_sensitive=True),
    ]
    df = tokenize_text(
        texts(spark, ["The the It's end", "the", None]), "text", *stages
    ).to_frame()
    assert collect_spans(df, "any_case") == [[("end", 13, 15)], [], []]
    assert column(df, "exact.result") == [["the", "It's", "end"], ["the"], []]


def test_stop_words_cleaner_supports_empty_and_spark_default_lists(spark, store):
    stages = [
        StopWordsCleaner("token", "all", StopWords.of(spark, [])),
        StopWordsCleaner("token", "french", store.load(StopWords, LEXICON, "fr")),
    ]
    df = tokenize_text(texts(spark, ["le chat"]), "text", *stages).to_frame()
    assert column(df, "array(all.result, french.result)") == [
        [["le", "chat"], ["chat"]]
    ]


def test_stemmer_lowercases_all_tokens_and_stems_only_ascii_alphabetic_words(spark):
    df = tokenize_text(
        texts(spark, ["Batteries organized IS Cafés it's", None]),
        "text",
        Stemmer("token", "s"),
    ).to_frame()
    assert column(df, "s.result") == [["batteri", "organ", "is", "cafés", "it's"], []]


def test_lemmatizer_picks_alphabetically_first_lemma_without_chaining_lookups(
    spark, either_way
):
    pairs = [("Leaves", "leave"), ("leaves", "leaf"), ("leaf", "x"), ("odd", None)]
    dictionary = LemmaDictionary.from_pairs(
        create_small_df(spark, pairs, "form string, lemma string")
    )
    lemmatizer = Lemmatizer("token", "l", dictionary)
    df = tokenize_text(
        texts(spark, ["LEAVES Odd", "", "LEAVES Odd"]), "text", lemmatizer
    ).to_frame()
    assert column(df, "l.result") == [["leaf", "Odd"], [], ["leaf", "Odd"]]


def run_normalizer(spark, values, **options):
    stages = [
        DocumentAssembler("text", "document"),
        DocumentNormalizer("document", "out", **options),
    ]
    return collect_spans(annotate(texts(spark, values), stages).to_frame(), "out")


def test_document_normalizer_applies_cleanup_patterns_in_order(spark):
    assert run_normalizer(spark, [" <b>a</b> "]) == [[(" <b>a</b> ", 0, 9)]]
    assert run_normalizer(
        spark, ["<b>a</b>  b", "<p>"], patterns=["<[^>]*>", " +"]
    ) == [[("a b", 0, 2)], []]
    with pytest.raises(ValueError, match="Unknown action"):
        run_normalizer(spark, ["a"], action="shout")


@pytest.mark.parametrize("pattern", ["e*", r"(?<=\s)(\S)(\S)", r"\$[0-9]+", "(?s)."])
def test_document_normalizer_extracts_matches_with_their_spans(spark, pattern):
    matches_per_text = [
        re.finditer(pattern, text if plain.has_text(text) else "", re.ASCII)
        for text in EDGE_CASE_TEXTS
    ]
    expected = [
        [(m[0], m.start(), m.end() - 1) for m in matches if m[0]]
        for matches in matches_per_text
    ]
    assert (
        run_normalizer(spark, EDGE_CASE_TEXTS, action="extract", patterns=[pattern])
        == expected
    )


def annotate_tagged_text(spark, text, tags, *stages, by_sentence=False):
    df = create_small_df(
        spark, [(0, text, tags)], "id int, text string, tags array<string>"
    )
    source_col = "sentence" if by_sentence else "document"
    chunk_stages = TagAssembler(["token", "tags"], "tag"), NerConverter(
        [source_col, "token", "tag"], "chunk"
    )
    return tokenize_text(
        df, "text", *chunk_stages, *stages, by_sentence=by_sentence
    ).to_frame()


def test_ner_converter_handles_orphan_adjacent_and_missing_tags(spark):
    df = annotate_tagged_text(
        spark,
        "😀 Ann \t Lee x a b c d e",
        ["O", "B-PER", "I-PER", None, "I-LOC", "B-LOC", "I-ORG", "junk"],
    )
    assert collect_spans(df, "chunk") == [
        [("Ann \t Lee", 2, 10), ("a", 14, 14), ("b", 16, 16), ("c", 18, 18)]
    ]
    assert column(df, "transform(chunk, c -> c.metadata['entity'])") == [
        ["PER", "LOC", "LOC", "ORG"]
    ]


def test_chunks_do_not_cross_sentence_boundaries(spark):
    tags = ["B-LOC", "I-LOC", "I-LOC"]
    assert column(
        annotate_tagged_text(spark, " New\n\nYork City", tags), "chunk.result"
    ) == [["New\n\nYork City"]]
    assert column(
        annotate_tagged_text(spark, " New\n\nYork City", tags, by_sentence=True),
        "chunk.result",
    ) == [["New", "York City"]]


def test_long_text_chunks_match_for_in_pipeline_and_precomputed_tokens(spark):
    df = annotate_tagged_text(
        spark,
        "é😀 Ann Lee went. " * 5000,
        ["O", "O", "B-PER", "I-PER", "O", "O"] * 5000,
        by_sentence=True,
    )
    rechunked_df = NerConverter(["sentence", "token", "tag"], "again").transform(df)
    assert column(rechunked_df, "array(chunk.result, again.result)") == [
        [["Ann Lee"] * 5000] * 2
    ]


def test_chunk_document_tokens_keep_source_offsets(spark):
    df = annotate_tagged_text(
        spark,
        "See Acme Inc. now",
        ["O", "B-ORG", "I-ORG", "I-ORG"],
        Chunk2Doc("chunk", "d"),
        Tokenizer("d", "t"),
    )
    assert collect_spans(df, "t") == [[("Acme", 4, 7), ("Inc", 9, 11), (".", 12, 12)]]


def test_finisher_replaces_input_column_and_drops_other_annotations(spark):
    finisher = Finisher("token", include_metadata=True)
    df = tokenize_text(
        texts(spark, ["a @. b", None]), "text", finisher, by_sentence=True
    ).to_frame()
    assert df.columns == ["id", "text", "token", "token_metadata"]
    assert column(df, "array(token, token_metadata)") == [
        ["a@@@.@b", "0@0@0@1"],
        ["", ""],
    ]


def test_finisher_can_keep_annotations_and_output_arrays(spark):
    finisher = Finisher("token", "words", clean_annotations=False, output_as_array=True)
    df = tokenize_text(texts(spark, ["a b"]), "text", finisher).to_frame()
    assert df.columns == ["id", "text", "document", "token", "words"]
    assert column(df, "words") == [["a", "b"]]
