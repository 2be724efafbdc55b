import pytest
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer

from lexloom import tables
from lexloom.annotations import RECORD_FIELDS
from lexloom.models.linear import LinearClassifier
from lexloom.operators.base import annotate
from lexloom.operators.chunks import NerConverter
from lexloom.operators.classifiers import NerTagger
from lexloom.operators.documents import DocumentAssembler, SentenceDetector
from lexloom.operators.embeddings import WordEmbeddings
from lexloom.operators.finishers import Finisher
from lexloom.operators.tokens import Normalizer, Stemmer, Tokenizer, tokenize_text
from lexloom.plans.stage_lists import Catalogue
from tests.frames import column, get_physical_plan, texts, make_word_vectors


def make_entity_stages(spark):
    tagger = LinearClassifier(["LOC", "O"], [[1, 0], [0, 1]], [0, 0], "plane")
    return [
        DocumentAssembler("text", "document"),
        SentenceDetector("document", "sentence"),
        Tokenizer("sentence", "token"),
        WordEmbeddings(
            ["document", "token"],
            "vector",
            make_word_vectors(spark, new=[1, 0], york=[1, 0], see=[0, 1]),
        ),
        NerTagger(["document", "token", "vector"], "tag", tagger),
        NerConverter(["document", "token", "tag"], "chunk"),
    ]


def test_annotation_records_match_documented_schema(spark):
    df = tokenize_text(texts(spark, ["Hi. Yo"]), "text", by_sentence=True).to_frame()
    assert df.schema["token"].dataType.elementType.names == RECORD_FIELDS
    assert tuple(column(df, "token[2]")[0]) == (
        "token",
        4,
        5,
        "Yo",
        {"sentence": "1"},
        [],
    )


def test_ml_pipeline_output_matches_annotate(spark):
    df = texts(spark, ["See New  York. york", None])
    stages = make_entity_stages(spark)
    pipeline_df = Pipeline(stages=stages).fit(df).transform(df)
    assert (
        pipeline_df.orderBy("id").collect()
        == annotate(df, stages).to_frame().orderBy("id").collect()
    )
    assert column(pipeline_df, "chunk.result") == [["New  York", "york"], []]


def test_saved_annotations_can_feed_downstream_stages(spark, tmp_path):
    stages = make_entity_stages(spark)
    annotate(texts(spark, ["See New York"]), stages[:4]).to_frame().write.parquet(
        str(tmp_path / "saved")
    )
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert saved_df.schema["vector"].metadata["storageRef"] == "plane"
    assert column(
        annotate(saved_df, [*stages[4:], Finisher("chunk")]).to_frame(), "chunk"
    ) == ["New York"]


def test_accepts_spark_ml_transformers_as_stages(spark):
    token_counter = SQLTransformer(statement="SELECT *, size(token) AS n FROM __THIS__")
    df = tokenize_text(
        texts(spark, ["A b"]), "text", token_counter, Finisher("token")
    ).to_frame()
    assert tuple(df.first()) == (0, "A b", "A@b", 2)


@pytest.mark.parametrize(
    ("stage", "message"),
    [
        (Normalizer("document", "out"), "kind token is needed"),
        (Normalizer("nothing", "out"), "not among the annotation columns"),
        (Normalizer("token", "text"), "would replace a column of the input"),
        (DocumentAssembler("nothing", "out"), "no plain column"),
    ],
)
def test_rejects_invalid_input_or_output_columns(spark, stage, message):
    with pytest.raises(ValueError, match=message):
        tokenize_text(texts(spark, ["a"]), "text", stage)


def test_text_stages_avoid_shuffles_python_udfs_and_unused_spans(spark, small_dir):
    terms = Catalogue.presets()["text_profile"].run(
        tables.scan(spark, small_dir, "documents"),
        tables.open_model_store(spark, small_dir),
    )
    plan = get_physical_plan(terms.select("terms"))
    assert not any(node in plan for node in ("Exchange", "Python", "aggregate("))
    assert plan.count("regexp_extract_all") == 2
    assert "ReadSchema: struct<text:string>" in plan


def test_filters_are_pushed_down_through_python_stage(spark, small_dir):
    stems = tokenize_text(
        tables.scan(spark, small_dir, "documents"), "text", Stemmer("token", "stem")
    ).to_frame()
    assert "EqualTo(lang,fr)" in get_physical_plan(stems.filter("lang = 'fr'"))


def test_embedding_lookup_and_tagger_share_one_python_stage(spark, small_dir):
    worksheet = annotate(
        tables.scan(spark, small_dir, "documents"),
        [*make_entity_stages(spark), Finisher("chunk")],
    )
    plan = get_physical_plan(worksheet.to_frame())
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


@pytest.mark.filterwarnings("error::DeprecationWarning")
def test_pickled_classifier_excludes_worksheet():
    pickled = cloudpickle.dumps(
        LinearClassifier(["LOC", "O"], [[1, 0], [0, 1]], [0, 0], "plane")
    )
    assert b"Worksheet" not in pickled
