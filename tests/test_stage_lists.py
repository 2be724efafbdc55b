import json

import pytest

from lexloom.models.linear import LinearClassifier
from lexloom.models.store import UnknownModel
from lexloom.operators.classifiers import (
    NerTagger,
    SentimentClassifier,
    SequenceClassifier,
    TokenClassifier,
)
from lexloom.operators.documents import SentenceDetector
from lexloom.operators.embeddings import ContextualEmbeddings, SentenceEmbeddings
from lexloom.operators.generation import TextGenerator
from lexloom.operators.tokens import Tokenizer
from lexloom.operators.translation import Translator
from lexloom.plans.stage_lists import (
    STAGE_NAMES,
    Catalogue,
    DeclaredStage,
    InvalidStageListError,
    StageList,
)
from tests.frames import column, texts, make_word_vectors

IO_PARAMS = {"inputCol": "a", "outputCol": "b"}


def stage(name, input_cols, output_col, **params):
    return {
        "name": name,
        "params": {"inputCols": input_cols, "outputCol": output_col, **params},
    }


ASSEMBLER = stage("document_assembler", "text", "document")


def test_all_presets_are_valid():
    presets = Catalogue.presets()
    assert all(presets[key].stages for key in presets.declarations)


def test_no_stage_name_is_a_prefix_of_another():
    names = [name for aliases in STAGE_NAMES.values() for name in aliases]
    assert not [(a, b) for a in names for b in names if a != b and b.startswith(a)]


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        ("tokenizer_chunk", Tokenizer),
        ("sentence_detector_dl", SentenceDetector),
        ("bert_embeddings", ContextualEmbeddings),
        ("universal_sentence_encoder", SentenceEmbeddings),
        ("sentiment_dl_model", SentimentClassifier),
        ("bert_classifier", SequenceClassifier),
        ("ner_dl_model", NerTagger),
        ("roberta_fine", TokenClassifier),
        ("marian_transformer", Translator),
        ("gpt2_transformer", TextGenerator),
    ],
)
def test_parses_suffixed_and_architecture_stage_names(name, kind):
    parsed_stage = DeclaredStage.parse({"name": name, "params": IO_PARAMS})
    assert (parsed_stage.kind, parsed_stage.model_name) == (kind, name)


@pytest.mark.parametrize(
    ("stages", "message"),
    [
        ([], "empty"),
        ([{"params": IO_PARAMS}], "has no name"),
        ([{"name": "juggler", "params": IO_PARAMS}], "does not begin with"),
        (
            [{"name": "tokenizer", "params": {"inputCol": "a"}}],
            "lacks the parameter output_col",
        ),
        (
            [{"name": "tokenizer", "params": IO_PARAMS | {"lowerCase": True}}],
            "has no parameter lower_case",
        ),
    ],
)
def test_rejects_invalid_stage_lists(stages, message):
    with pytest.raises(InvalidStageListError, match=message):
        StageList({"stages": stages})


def test_rejects_unknown_keys_and_models(spark, store):
    with pytest.raises(InvalidStageListError, match="model key"):
        Catalogue.presets()["nothing"]
    with pytest.raises(UnknownModel, match="statements"):
        Catalogue.presets()["generate_named"].run(texts(spark, ["a"]), store)


def test_drops_intermediate_columns_and_keeps_other_annotations(spark):
    stages = [
        ASSEMBLER,
        stage("tokenizer", ["document"], "token"),
        stage(
            "normalizer", "token", "upper", lowercase=False, cleanupPatterns=["[a-z]"]
        ),
        stage("stemmer", "token", "stem"),
    ]
    catalogue = Catalogue.from_json(
        json.dumps({"models": {"mine": {"stages": stages}}})
    )
    df = catalogue["mine"].run(texts(spark, ["Cats run"]))
    assert df.columns == ["id", "text", "upper", "stem"]
    assert column(df, "array(upper.result, stem.result)") == [[["C"], ["cat", "run"]]]


def test_contextual_embeddings_vector_space_defaults_to_model_name(spark, store):
    store.save("tiny", make_word_vectors(spark, rome=[1, 0, 0]))
    store.save(
        "places",
        LinearClassifier(["LOC", "O"], [[1, 0, 0], [0, 0, 0]], [0, 0.5], "tiny"),
    )
    stages = [
        ASSEMBLER,
        stage("tokenizer", "document", "token"),
        stage(
            "contextual_embeddings", ["document", "token"], "vector", pretrained="tiny"
        ),
        stage(
            "ner_tagger",
            ["document", "token", "vector"],
            "tag",
            model_name="places",
            lang="en",
        ),
        {"name": "finisher", "params": {"inputCols": ["tag"]}},
    ]
    assert column(
        StageList({"stages": stages}).run(texts(spark, ["in Rome"]), store), "tag"
    ) == ["O@B-LOC"]
