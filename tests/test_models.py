"""Tests for model stages using small, hand-built models and corpora."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.linalg import DenseVector

from lexloom import tables
from lexloom.functions.batches import create_small_df
from lexloom.joins import BROADCAST_SETTING, value_bytes
from lexloom.models import logistic, translation
from lexloom.models.answers import AnswerSpans
from lexloom.models.classifiers import BagOfWords, LanguageProfiles, TokenLabelModel
from lexloom.models.embeddings import WordVectors
from lexloom.models.lexicon import StopWords
from lexloom.models.linear import (
    LinearClassifier,
    fit_document_classifier,
    fit_token_tagger,
)
from lexloom.models.spelling import SpellingModel
from lexloom.models.store import MULTILINGUAL, UnknownModel
from lexloom.models.translation import TranslationTable
from lexloom.operators.answering import QuestionAnswerer
from lexloom.operators.base import annotate
from lexloom.operators.classifiers import (
    LanguageDetector,
    NerTagger,
    SentimentClassifier,
    SequenceClassifier,
    TokenClassifier,
    score_vectors,
)
from lexloom.operators.documents import DocumentAssembler, MultiDocumentAssembler
from lexloom.operators.embeddings import (
    ContextualEmbeddings,
    SentenceEmbeddings,
    WordEmbeddings,
)
from lexloom.operators.finishers import EmbeddingsFinisher, Finisher
from lexloom.operators.spelling import SpellChecker
from lexloom.operators.tokens import (
    Normalizer,
    StopWordsCleaner,
    Tokenizer,
    tokenize_text,
)
from lexloom.operators.translation import Translator
from tests.frames import column, texts, make_word_vectors


def run(spark, values, *stages):
    return tokenize_text(
        texts(spark, values), "text", *stages, by_sentence=True
    ).to_frame()


def make_labelled_texts(spark, rows):
    return create_small_df(spark, rows, "text string, label string")


def collect_stop_words(model):
    return [row.word for row in model.words.collect()]


def test_save_overwrites_existing_model_only_on_success(spark, store):
    store.save("list", StopWords.of(spark, ["old"]))
    store.save("list", StopWords.of(spark, ["new"]))
    with pytest.raises(Exception, match="broken"):
        store.save(
            "list",
            StopWords(
                spark.range(1).selectExpr(
                    "CAST(raise_error('broken') AS STRING) AS word"
                )
            ),
        )
    assert collect_stop_words(store.load(StopWords, "list")) == ["new"]
    store.save("list", StopWords.of(spark, ["newest"]))
    assert collect_stop_words(store.load(StopWords, "list")) == ["newest"]


def test_load_selects_by_language_with_multilingual_fallback(spark, store):
    store.save("list", StopWords.of(spark, ["le"]), "fr")
    with pytest.raises(UnknownModel):
        store.load(StopWords, "list", "de")
    store.save("list", StopWords.of(spark, ["ok"]), MULTILINGUAL)
    assert [
        collect_stop_words(store.load(StopWords, "list", lang)) for lang in ("fr", "de")
    ] == [["le"], ["ok"]]


def test_store_rejects_unknown_names_wrong_types_and_path_traversal(spark, small_dir):
    store = tables.open_model_store(spark, small_dir)
    store.save("list", StopWords.of(spark, ["a"]))
    for model_cls, name in [
        (WordVectors, "nothing"),
        (LinearClassifier, "nothing"),
        (WordVectors, "list"),
    ]:
        with pytest.raises(UnknownModel):
            store.load(model_cls, name)
    with pytest.raises(ValueError, match="cannot name a model"):
        store.save("../list", StopWords.of(spark, ["a"]))


def test_vectors_are_read_from_text(spark, tmp_path):
    (tmp_path / "vectors.txt").write_text("3 2\nup 0 1\nright 1.5 0\nbad 1 x\n")
    model = WordVectors.from_text(spark, str(tmp_path / "vectors.txt"), "plane")
    assert (model.dimension, dict(model.entries.collect())) == (
        2,
        {"up": [0, 1], "right": [1.5, 0]},
    )


def test_token_and_sentence_embeddings(spark, either_way):
    model = make_word_vectors(spark, up=[0, 1], right=[3, 0])
    stages = WordEmbeddings("token", "w", model), SentenceEmbeddings(
        "sentence", "s", model
    )
    df = run(
        spark,
        ["Up up right? No", None],
        *stages,
        EmbeddingsFinisher(["w", "s"], include_metadata=True),
    )
    assert column(df, "w") == [[[0, 1], [0, 1], [3, 0], [0, 0], [0, 0]], []]
    assert column(df, "s") == [[[1, 2 / 3], [0, 0]], []]
    assert column(df, "s_metadata") == [[3, 0], []]


def test_embeddings_finisher_outputs_ml_vectors(spark):
    embeddings = SentenceEmbeddings(
        "document", "s", make_word_vectors(spark, up=[0, 1])
    )
    stages = embeddings, EmbeddingsFinisher("s", output_as_vector=True)
    assert column(run(spark, ["up"], *stages), "s") == [[DenseVector([0, 1])]]


def test_contextual_embeddings_depend_only_on_the_sentence(spark, either_way):
    model = make_word_vectors(spark, big=[1, 0, 0], small=[0, 2, 0], bank=[0, 0, 4])
    values = ["big bank", "small bank", "small\nBIG Bank\nsmall", "tank"]
    df = run(
        spark, values, ContextualEmbeddings("token", "c", model, storage_ref="mixed")
    )
    first, second, third, by_suffix = column(df, "c.embeddings")
    assert first[1] != second[1] and third[1:3] == first and by_suffix == [[0, 0, 4]]
    assert df.schema["c"].metadata["storageRef"] == "mixed"


def test_contextual_embeddings_storage_ref_defaults_to_model_name(spark):
    df = run(
        spark,
        ["big"],
        ContextualEmbeddings("token", "c", make_word_vectors(spark, big=[1, 0, 0])),
    )
    assert df.schema["c"].metadata["storageRef"] == "plane"


def test_case_sensitive_embeddings_require_exact_case(spark):
    stage = ContextualEmbeddings(
        "token", "c", make_word_vectors(spark, big=[1, 0, 0]), case_sensitive=True
    )
    assert column(run(spark, ["big", "BIG"], stage), "c.embeddings") == [
        [[1, 0, 0]],
        [[0, 0, 0]],
    ]


def test_classifiers_reject_mismatched_embedding_space(spark):
    vectors = make_word_vectors(spark, up=[0, 1])
    model = LinearClassifier(["a"], [[0, 0]], [0], "sphere")
    with pytest.raises(ValueError, match="expects vectors of the space 'sphere'"):
        run(
            spark,
            ["up"],
            SentenceEmbeddings("document", "s", vectors),
            SentimentClassifier("s", "out", model),
        )
    with pytest.raises(ValueError, match="expects vectors of the space 'sphere'"):
        run(
            spark,
            ["up"],
            WordEmbeddings("token", "w", vectors),
            NerTagger("w", "out", model),
        )


def test_tagger_outputs_valid_bio_sequences(spark):
    vectors = make_word_vectors(spark, b=[1, 0, 0], i=[0, 1, 0], p=[0, 0, 1])
    tagger = LinearClassifier(
        ["B-LOC", "I-LOC", "I-PER"], np.eye(3).tolist(), [0, 0, 0], "plane"
    )
    df = run(
        spark,
        ["i i b i p x i\ni", "i"],
        WordEmbeddings("token", "w", vectors),
        NerTagger("w", "tag", tagger),
    )
    assert column(df, "array_join(tag.result, ' ')") == [
        "B-LOC I-LOC B-LOC I-LOC B-PER O B-LOC B-LOC",
        "B-LOC",
    ]


@pytest.mark.parametrize("batch_size", [1, 100])
def test_score_vectors_breaks_ties_and_skips_invalid_vectors(spark, batch_size):
    model = LinearClassifier(["a", "b"], [[1, 0], [0, 1]], [0, 0], "plane")
    values = [[1, 1], [0, 1000], None, [1], [1, None], [1, math.nan], [-math.inf, 1]]
    df = create_small_df(
        spark, list(enumerate(values)), "id int, v array<float>"
    ).coalesce(1)
    scored = column(
        score_vectors(df, "v", model, batch_size), "struct(predicted, confidence)"
    )
    assert list(map(tuple, scored)) == [("a", 0.5), ("b", 1.0)] + [(None, None)] * 5


@pytest.mark.parametrize("n_labels", [1, 2, 3])
def test_document_classifier_learns_separable_labels(spark, n_labels):
    words = ["up", "down", "right"][:n_labels]
    embedding = SentenceEmbeddings(
        "document", "s", make_word_vectors(spark, up=[0, 1], down=[0, -1], right=[1, 0])
    )
    df = make_labelled_texts(
        spark,
        [(word, word) for word in words]
        + [("up", None), ("unknown", "other"), (None, "up")],
    )
    model = fit_document_classifier(tokenize_text(df, "text", embedding), "s", "label")
    assert model.n_examples == n_labels
    assert (
        column(
            run(spark, words, embedding, SentimentClassifier("s", "out", model)),
            "out[0].result",
        )
        == words
    )


def make_wide_tagging_input(spark):
    rng = np.random.default_rng(0)
    tags = {f"w{n}": ["O", "B-PER", "B-LOC"][n % 3] for n in range(30)}
    vectors = {word: rng.normal(0, 0.1, 768).tolist() for word in tags}
    embedding = WordEmbeddings("token", "w", make_word_vectors(spark, **vectors))
    rows = [
        (n, " ".join(words), [*map(tags.get, words)])
        for n, words in enumerate(rng.choice([*tags], (40, 6)))
    ]
    return tokenize_text(
        create_small_df(
            spark, rows, "id int, text string, tags array<string>"
        ).coalesce(1),
        "text",
        embedding,
    )


def test_tagger_converges_on_high_dimensional_embeddings(spark):
    annotated = make_wide_tagging_input(spark)
    NerTagger(
        "w", "out", fit_token_tagger(annotated, "w", "tags", penalty=0.001)
    ).apply(annotated)
    assert all(column(annotated.to_frame(), "out.result = tags"))


def test_tagger_fit_raises_when_not_converged(spark):
    with pytest.raises(logistic.ConvergenceError):
        fit_token_tagger(make_wide_tagging_input(spark), "w", "tags", max_passes=2)


@pytest.mark.parametrize("width", [100, 2308, 100_000])
def test_task_result_size_is_at_most_linear_in_feature_count(width):
    n_blocks, block_width = logistic._block_shape(9, width)
    assert n_blocks * (9 * block_width) ** 2 <= 2**21 + 81 * width


@pytest.mark.parametrize("n_labels", [1, 4])
def test_packed_hessian_unpacks_to_full_hessian(n_labels):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(50, 6))
    probs = rng.dirichlet(np.full(5, 9), 50)[:, :n_labels]
    expected = sum(
        np.kron(np.diag(p) - np.outer(p, p), np.outer(row, row))
        for p, row in zip(probs, x)
    )
    packed = logistic._compute_hessian_blocks(x, probs)
    assert packed.size < expected.size
    assert np.allclose(
        logistic._unpack_hessian(packed, n_labels, 6)[0], expected, atol=1e-4
    )


def test_fit_raises_without_labelled_examples(spark):
    with pytest.raises(ValueError, match="no labelled examples"):
        BagOfWords.fit(
            make_labelled_texts(spark, [("text", None), (" ", "label")]),
            "text",
            "label",
        )


def test_sentences_are_classified_independently(spark, either_way):
    train_df = make_labelled_texts(
        spark, [("goal match", "sport"), ("vote law", "politics"), ("law", "politics")]
    )
    classifier = SequenceClassifier(
        ["sentence", "token"], "out", BagOfWords.fit(train_df, "text", "label")
    )
    df = run(spark, ["A Goal. The vote! Match", "nothing known", None], classifier)
    assert column(df, "out.result") == [
        ["sport", "politics", "sport"],
        ["politics"],
        [],
    ]


def test_language_detector_uses_character_ngrams(spark, either_way):
    train_df = make_labelled_texts(
        spark,
        [
            ("the thing is working", "en"),
            ("die richtung ist schlecht", "de"),
            ("これは箱です", "ja"),
        ],
    )
    detector = LanguageDetector(
        "document", "out", LanguageProfiles.fit(train_df, "text", "label")
    )
    assert column(
        run(spark, ["Nothing", "SCHLICHTUNG", "あれは箱です"], detector),
        "out[0].result",
    ) == ["en", "de", "ja"]


def test_unseen_tokens_are_labelled_by_suffix_and_case(spark, either_way):
    rows = [
        ("in Oakville now", ["O", "town", "O"]),
        ("to Elmville again", ["O", "town", "O"]),
        ("too short", ["bad"]),
    ]
    model = TokenLabelModel.fit(
        tokenize_text(
            create_small_df(spark, rows, "text string, tags array<string>"), "text"
        ),
        "token",
        "tags",
    )
    assert model.labels == ["O", "town"]
    df = run(
        spark, ["near Ashville", "Ashville"], TokenClassifier("token", "out", model)
    )
    assert column(df, "out.result") == [["O", "town"], ["town"]]


def test_translation_preserves_case_punctuation_and_unknown_words(spark, either_way):
    pairs = [
        ("the cat.", "el gato."),
        ("the dog", "el perro"),
        ("a cat", "un gato"),
        ("dog.", "perro."),
        (None, "x"),
    ]
    corpus = create_small_df(spark, pairs, "source string, target string").selectExpr(
        "*", "'es' AS lang"
    )
    translator = Translator(
        "sentence",
        "out",
        TranslationTable.fit(corpus, "source", "target", "lang", iterations=2),
    )
    df = run(spark, ["The DOG. A cat Tom", " "], translator)
    assert column(df, "out.result") == [["El PERRO.", "Un gato Tom"], []]


@pytest.mark.parametrize("by_position", [False, True])
def test_long_sentence_pair_is_split_across_partitions(spark, by_position):
    sentence = " ".join(f"w{n % 1000}" for n in range(2000))
    corpus = create_small_df(
        spark, [(sentence, sentence, "es")], "source string, target string, lang string"
    )
    chunks_df = translation._pieces(corpus, "source", "target", "lang", by_position)
    link_counts_df = chunks_df.selectExpr(
        "spark_partition_id() AS task", "size(sources) * size(targets) AS n"
    )
    n_links = [n for _, n in link_counts_df.groupBy("task").sum("n").collect()]
    assert (
        sum(n_links) == (2000 if by_position else 1000) ** 2
        and max(n_links) < sum(n_links) / 3
    )


def test_spell_checker_corrects_long_words(spark):
    word = "donaudampfschiff" * 8
    corpus = create_small_df(spark, [(word, word)] * 5, "text string, proofread string")
    checker = SpellChecker(
        "token", "out", SpellingModel.fit(corpus, "text", "proofread")
    )
    typos = [
        word[1:],
        word[:31] + "x" + word[31:],
        word[:100] + "x" + word[101:],
        word[:31] + "df" + word[33:],
    ]
    assert column(run(spark, [*typos, word + "xx"], checker), "out[0].result") == [
        word
    ] * 4 + [word + "xx"]


def test_spell_checker_uses_context_and_preserves_case(spark, either_way):
    # The misspellings are intentional test data.
    proofread = ["i ride the horse", "i paint the house"] * 10 + [
        "the horse runs",
        "the house stands",
    ] * 10
    corpus = create_small_df(
        spark, [(text, text) for text in proofread], "text string, proofread string"
    )
    checker = SpellChecker(
        "token", "out", SpellingModel.fit(corpus, "text", "proofread")
    )
    df = run(
        spark,
        ["Teh hoose runs", "the HOOSE stands", "zebra 12 !", "x" * 5000, None],
        checker,
    )
    expected = ["The horse runs", "the HOUSE stands", "zebra 12 !", "x" * 5000, ""]
    assert column(df, "array_join(out.result, ' ')") == expected


def test_finds_answer_at_end_of_long_context(spark, either_way):
    def annotate_qa_rows(rows):
        df = create_small_df(
            spark,
            [(n, *row) for n, row in enumerate(rows)],
            "id int, q string, c string, marked string",
        )
        return annotate(df, [MultiDocumentAssembler(["q", "c"], ["asked", "given"])])

    people = [("Ann", "Oslo"), ("Bob", "New York"), ("Cy", "San Remo"), ("Di", "Rome")]
    train_rows = [
        (f"Where was {name} born?", f"It rains. {name} was born in {town} today.", town)
        for name, town in people
    ]
    model = AnswerSpans.fit(annotate_qa_rows(train_rows), "asked", "given", "marked")
    context = "Al was born in Bonn today. " * 2000 + "😀 Eve was born in La  Paz today."
    annotated = annotate_qa_rows(
        [
            ("where was eve born?", context, None),
            (" ", "Some text", None),
            ("Why?", None, None),
            ("?", "x", None),
        ]
    )
    QuestionAnswerer(["asked", "given"], "out", model).apply(annotated)
    actual = [
        [(a.result, a.begin) for a in answers]
        for answers in column(annotated.to_frame(), "out")
    ]
    assert actual == [[("La  Paz", context.index("La  Paz"))], [], [], [("x", 0)]]


def test_fit_uses_answers_outside_best_matching_sentence(spark):
    row = "Where was Ann born?", "Ann was born where she lives. That is Oslo.", "Oslo"
    df = create_small_df(spark, [row], "q string, c string, marked string")
    model = AnswerSpans.fit(
        annotate(df, [MultiDocumentAssembler(["q", "c"], ["a", "b"])]),
        "a",
        "b",
        "marked",
    )
    assert "start" in model.labels


def test_pipeline_round_trips_and_loaded_stage_accepts_new_columns(spark, tmp_path):
    cleaner = StopWordsCleaner(
        "form", "kept", StopWords.of(spark, ["The"]), case_sensitive=True
    )
    normalizer = Normalizer("token", "form", lowercase=False, cleanup_patterns=[r"\d"])
    base_stages = [
        DocumentAssembler("text", "document"),
        Tokenizer("document", "token"),
    ]
    pipeline = Pipeline(
        stages=[*base_stages, normalizer, cleaner, Finisher("kept", separator="+")]
    )
    df = texts(spark, ["The the Lamp2 7", None])
    path = str(tmp_path / "pipeline")
    Pipeline(stages=base_stages).save(path)
    pipeline.write().overwrite().save(path)
    assert [
        column(p.fit(df).transform(df), "kept") for p in (pipeline, Pipeline.load(path))
    ] == [["the+Lamp", ""]] * 2

    cleaner.save(str(tmp_path / "stage"))
    reconfigured = replace(
        StopWordsCleaner.load(str(tmp_path / "stage")),
        input_cols="token",
        output_col="other",
    )
    assert column(run(spark, ["The the"], reconfigured), "other.result") == [["the"]]
    with pytest.raises(FileNotFoundError, match="no saved stage"):
        StopWordsCleaner.load(str(tmp_path))


def test_untrained_model_answers_questions(spark, store):
    df = create_small_df(
        spark,
        [(0, "Who founded Acme?", "It is 1990. Acme was founded by Ann Lee.")],
        "id int, q string, c string",
    )
    answerer = QuestionAnswerer(
        ["asked", "given"], "out", store.load(AnswerSpans, "untrained")
    )
    answers_df = annotate(
        df, [MultiDocumentAssembler(["q", "c"], ["asked", "given"]), answerer]
    ).to_frame()
    assert column(answers_df, "out.result") == [["Ann Lee"]]


def test_spell_checker_lookup_tables_share_broadcast_limit(spark, forbid_broadcast):
    corpus = create_small_df(
        spark, [("the cat sat", "the cat sat")] * 5, "text string, proofread string"
    )
    model = SpellingModel.fit(corpus, "text", "proofread")
    sizes = {
        lookup: value_bytes(lookup.table)
        for lookup in (model.word_counts, model.all_counts, model.similar_words)
    }
    limit = max(sizes.values()) + 1
    spark.conf.set(BROADCAST_SETTING, str(limit))
    corrected_df = run(spark, ["the cta sat"], SpellChecker("token", "out", model))
    assert column(corrected_df, "out.result") == [["the", "cat", "sat"]]
    assert sum(size for lookup, size in sizes.items() if lookup._copy) < limit
