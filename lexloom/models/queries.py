"""Predefined queries that train or load a model and apply it to a table in a data directory."""

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lexloom import duckdb_sql as duck
from lexloom import storage, tables
from lexloom.analytics.translation_quality import with_bleu
from lexloom.concurrency import run_concurrently
from lexloom.functions.arrays import unnest
from lexloom.functions.batches import create_small_df
from lexloom.functions.sql import literal
from lexloom.functions.text import has_text
from lexloom.models.embeddings import WordVectors
from lexloom.models.labels import collect_labels
from lexloom.models.lexicon import LEXICON, LemmaDictionary, StopWords
from lexloom.models.linear import LinearClassifier
from lexloom.models.training import CONTEXTUAL_SPACE, STATIC_VECTORS, Trainer
from lexloom.models.translation import TranslationTable
from lexloom.operators.answering import QuestionAnswerer
from lexloom.operators.base import annotate
from lexloom.operators.classifiers import (
    LanguageDetector,
    SentimentClassifier,
    TokenClassifier,
    score_vectors,
)
from lexloom.operators.documents import (
    DocumentAssembler,
    MultiDocumentAssembler,
    SentenceDetector,
)
from lexloom.operators.embeddings import (
    ContextualEmbeddings,
    SentenceEmbeddings,
    WordEmbeddings,
)
from lexloom.operators.finishers import (
    EmbeddingsFinisher,
    Finisher,
    explode_annotations,
)
from lexloom.operators.spelling import SpellChecker
from lexloom.operators.tokens import (
    Lemmatizer,
    StopWordsCleaner,
    Tokenizer,
    tokenize_text,
)
from lexloom.operators.translation import Translator
from lexloom.plans.stage_lists import Catalogue


def static_token_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per statement token with its saved word vector, or zeros if it is out of vocabulary."""
    embeddings = WordEmbeddings(
        "token",
        "vector",
        tables.open_model_store(spark, data_dir).load(WordVectors, STATIC_VECTORS),
    )
    annotated = tokenize_text(
        tables.load(spark, data_dir, "statements"), "text", embeddings
    )
    return explode_annotations(annotated, "vector", ["statement_id"]).selectExpr(
        "statement_id",
        "position AS token_no",
        "result AS token",
        "known > 0 AS is_known",
        "embedding",
    )


STATIC_TOKEN_VECTORS_SQL = f"""
    SELECT statement_id, piece_no AS token_no, piece AS token, entry IS NOT NULL AS is_known,
        CAST(coalesce(weights, list_resize([0], 32, 0)) AS FLOAT[]) AS embedding
    FROM {duck.match_spans('statements', 'text', duck.TOKEN, 'statement_id')}
    LEFT JOIN {duck.model('static_32')} ON entry = lower(piece)"""


def contextual_token_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per statement token with a contextual embedding based on its sentence."""
    vectors = tables.open_model_store(spark, data_dir).load(WordVectors, STATIC_VECTORS)
    embeddings = ContextualEmbeddings(
        "token", "vector", vectors, storage_ref=CONTEXTUAL_SPACE
    )
    annotated = tokenize_text(
        tables.load(spark, data_dir, "statements"), "text", embeddings, by_sentence=True
    )
    return explode_annotations(annotated, "vector", ["statement_id"]).selectExpr(
        "statement_id",
        "position AS token_no",
        "result AS token",
        "storage_ref",
        "embedding",
    )


def weighted_statement_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one embedding per statement, down-weighting words that are frequent in the table.

    The embedding is null if none of the statement's words are in the vocabulary.
    """
    trainer = Trainer.for_folder(spark, data_dir)
    statements = trainer.table("statements")
    weighted = trainer.store.load(WordVectors, STATIC_VECTORS).weighted_by_rarity(
        statements, "text"
    )
    stages = [
        DocumentAssembler("text", "document"),
        SentenceEmbeddings(
            "document", "vectors", trainer.keep(weighted.storage_ref, weighted)
        ),
        EmbeddingsFinisher("vectors", include_metadata=True),
    ]
    return (
        annotate(statements, stages)
        .to_frame()
        .selectExpr(
            "statement_id",
            "coalesce(get(vectors_metadata, 0), 0) AS n_known",
            "if(get(vectors_metadata, 0) > 0, vectors[0], NULL) AS embedding",
        )
    )


_STATEMENT_WORDS = (
    f"(SELECT statement_id, unnest({duck.words('text')}) AS word FROM statements)"
)
_WEIGHTED_VECTORS = f"""(
    SELECT entry, [value * (0.001 / (0.001 + share)) FOR value IN weights] AS weights
    FROM (SELECT word AS entry, count(*) / sum(count(*)) OVER () AS share FROM {_STATEMENT_WORDS} GROUP BY word)
    JOIN {duck.model('static_32')} USING (entry))"""
WEIGHTED_STATEMENT_VECTORS_SQL = f"""
    SELECT statement_id, coalesce(n_known, 0) AS n_known, vector AS embedding
    FROM statements
    LEFT JOIN {duck.mean_vectors(_STATEMENT_WORDS, 'statement_id', _WEIGHTED_VECTORS)} USING (statement_id)"""


def knowledge_sentence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per statement sentence with its mean word vector, using the model the stage is named after."""
    stage_list = Catalogue.presets()["knowledge"]
    embedded = stage_list.run(
        tables.load(spark, data_dir, "statements"),
        tables.open_model_store(spark, data_dir),
    )
    return unnest(
        embedded,
        ["statement_id"],
        "sentence_no",
        n_known="knowledge_metadata",
        embedding="knowledge",
    )


_SENTENCE_WORDS = f"(SELECT statement_id, piece_no, unnest({duck.words('piece')}) AS word FROM sentences)"
KNOWLEDGE_SENTENCE_VECTORS_SQL = f"""
    WITH sentences AS {duck.match_spans('statements', 'text', duck.SENTENCE, 'statement_id')}
    SELECT statement_id, piece_no AS sentence_no, coalesce(n_known, 0) AS n_known,
        coalesce(vector, list_resize([0], 16, 0)) AS embedding
    FROM sentences
    LEFT JOIN {duck.mean_vectors(_SENTENCE_WORDS, 'statement_id, piece_no', duck.model('knowledge_16'))}
        USING (statement_id, piece_no)"""


def dense_vector_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row of the embeddings table with a saved copy of the user's linear model."""
    trainer = Trainer.for_folder(spark, data_dir)
    classifier = trainer.keep(
        "dense_linear", trainer.store.load(LinearClassifier, "dense_linear")
    )
    scored = score_vectors(
        tables.scan(spark, data_dir, "embeddings"), "embedding", classifier
    )
    return scored.select("vec_id", "predicted", "confidence")


_USABLE_VECTORS = """(
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([value FOR value IN embedding IF isfinite(value)]) = 64)"""
DENSE_VECTOR_PREDICTIONS_SQL = f"""
    SELECT vec_id, scored.label AS predicted, confidence
    FROM embeddings LEFT JOIN {duck.predictions(_USABLE_VECTORS, 'vec_id', 'dense_linear')} scored USING (vec_id)"""


def review_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each review with a model fitted on the labelled training reviews."""
    trainer = Trainer.for_folder(spark, data_dir)
    detector = LanguageDetector("document", "language", trainer.languages())
    annotated = annotate(
        trainer.table("reviews"), [DocumentAssembler("content", "document"), detector]
    )
    language_layer = annotated.layer("language")
    return annotated.select(
        "review_id",
        detected_lang=f"get({language_layer.result}, 0)",
        confidence=f"get({language_layer.metadata['confidence']}, 0)",
    )


def learned_token_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a token classifier and return one row per token of each tagged text with its fine-grained label."""
    trainer = Trainer.for_folder(spark, data_dir)
    annotated = tokenize_text(
        trainer.table("tagged_texts"),
        "text",
        TokenClassifier("token", "label", trainer.fine_labels()),
    )
    return explode_annotations(
        annotated, "token", ["text_id"], label=annotated.layer("label").result
    ).selectExpr("text_id", "position AS token_no", "result AS token", "label")


def corrected_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's tokens, corrected by a spell checker trained on proofread statements."""
    trainer = Trainer.for_folder(spark, data_dir)
    annotated = tokenize_text(
        trainer.table("statements"),
        "text",
        SpellChecker("token", "checked", trainer.spelling()),
    )
    corrected = annotated.layer("checked").result
    return annotated.select(
        "statement_id", n_tokens=f"size({corrected})", corrected=corrected
    )


def extracted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the answer span for each question from the context in the same row."""
    trainer = Trainer.for_folder(spark, data_dir)
    assembler = MultiDocumentAssembler(["question", "context"], ["asked", "given"])
    answerer = QuestionAnswerer(["asked", "given"], "found", trainer.answers())
    annotated = annotate(trainer.table("qa_pairs"), [assembler, answerer])
    answer_layer = annotated.layer("found")
    return annotated.select(
        "qa_id",
        answer=f"get({answer_layer.result}, 0)",
        begin_pos=f"get({answer_layer.begin}, 0)",
        end_pos=f"get({answer_layer.end}, 0)",
    )


def learned_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and return an embedding for each word that occurs at least five times in the English reviews."""
    trainer = Trainer.for_folder(spark, data_dir)
    model = WordVectors.fit(
        trainer.table("reviews").filter("lang = 'en'"),
        "content",
        storage_ref="reviews_32",
    )
    return trainer.keep("reviews_32", model).vectors.selectExpr(
        "word", "n_occurrences", "vector AS embedding"
    )


def learned_sentiment_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 'positive' class weights followed by the bias, with the training loss and training review count."""
    model = Trainer.for_folder(spark, data_dir).review_sentiment()
    sign = 1 if model.labels[-1] == "positive" else -1
    weights = [sign * weight for weight in (*model.weights[-1], model.bias[-1])]
    rows = [
        (index, weight, model.training_loss, model.n_examples)
        for index, weight in enumerate(weights)
    ]
    return create_small_df(
        spark, rows, "weight_no int, weight double, loss double, n_reviews bigint"
    )


def learned_tagger_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity tag's token count and converged weights for the previous, current and next token vectors."""
    model = Trainer.for_folder(spark, data_dir).static_tagger(
        "entity_tagger", penalty=0.00005, flags_unknown=False
    )
    rows = [
        (*row, model.training_loss)
        for row in zip(model.labels, model.weights, model.bias, model.label_counts)
    ]
    return create_small_df(
        spark,
        rows,
        "tag string, weights array<double>, bias double, n_tokens bigint, loss double",
    )


def annotations_by_loaded_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's lemmas and sentiment, using a pipeline reloaded after overwriting an earlier version."""
    store = tables.open_model_store(spark, data_dir)
    path = storage.new_scratch_path(spark, "stages")
    stages = [
        DocumentAssembler("content", "document"),
        Tokenizer("document", "token"),
        StopWordsCleaner(
            "token", "kept", store.load(StopWords, LEXICON), case_sensitive=True
        ),
        Lemmatizer("kept", "lemma", store.load(LemmaDictionary, LEXICON)),
        SentenceEmbeddings(
            "document", "vector", store.load(WordVectors, STATIC_VECTORS)
        ),
        SentimentClassifier(
            "vector", "verdict", store.load(LinearClassifier, "sentiment_linear")
        ),
    ]
    for version in (stages[:2], stages):
        PipelineModel(version).write().overwrite().save(path)
    annotated = annotate(
        tables.load(spark, data_dir, "reviews"), PipelineModel.load(path).stages
    )
    sentiment_layer = annotated.layer("verdict")
    sentiment = f"if(get({sentiment_layer.metadata['known']}, 0) > 0, {sentiment_layer.result}[0], NULL)"
    return annotated.select(
        "review_id", lemmas=annotated.layer("lemma").result, sentiment=sentiment
    )


def held_out_translation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each held-out pair with its language's saved model, adding match counts and per-language BLEU."""
    trainer = Trainer.for_folder(spark, data_dir)
    table = trainer.fit_translation()
    has_both_texts = f"{has_text('source_text')} AND {has_text('target_text')}"
    held_out = trainer.table("parallel_texts").filter(
        f"data_split = 'test' AND {has_both_texts}"
    )

    def translate(pairs: DataFrame, model: TranslationTable) -> DataFrame:
        stages = [
            DocumentAssembler("source_text", "document"),
            Translator("document", "translation", model),
        ]
        return annotate(pairs, [*stages, Finisher("translation")]).to_frame()

    def translate_with_saved_model(lang: str) -> DataFrame:
        model = trainer.keep(f"translation_en_{lang}", table.for_language(lang))
        return translate(held_out.filter(f"target_lang = {literal(lang)}"), model)

    languages = collect_labels(held_out.selectExpr("target_lang AS label").distinct())
    translated_dfs = run_concurrently(
        spark, [partial(translate_with_saved_model, row.label) for row in languages]
    )
    pairs = reduce(DataFrame.union, translated_dfs or [translate(held_out, table)])
    scored = with_bleu(pairs, "translation", "target_text", "target_lang")
    return scored.select(
        "pair_id",
        "target_lang",
        "translation",
        "n_tokens",
        "n_target_tokens",
        "matches",
        "bleu",
    )


def word_translation_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the translation tables for all target languages, trained in one job and saved separately."""
    trainer = Trainer.for_folder(spark, data_dir)
    table = TranslationTable.fit(
        trainer.train_rows("parallel_texts"),
        "source_text",
        "target_text",
        "target_lang",
    )
    save_tasks = [
        partial(trainer.keep, f"translation_en_{lang}", table.for_language(lang))
        for lang in table.languages()
    ]
    return reduce(
        DataFrame.union,
        [
            model.probabilities
            for model in run_concurrently(spark, save_tasks) or [table]
        ],
    )


_TRANSLATION_ITERATIONS = ", ".join(f"""t{n + 1} AS MATERIALIZED (
        SELECT target_lang, source_word, target_word,
            sum(share) / sum(sum(share)) OVER (PARTITION BY target_lang, source_word) AS probability
        FROM (
            SELECT *, probability / sum(probability) OVER (PARTITION BY pair_id, target_no) AS share
            FROM links JOIN t{n} USING (target_lang, source_word, target_word))
        GROUP BY target_lang, source_word, target_word)""" for n in range(5))
WORD_TRANSLATION_PROBABILITIES_SQL = f"""
    WITH links AS MATERIALIZED (
        SELECT pair_id, target_lang, target_no, target_word, unnest({duck.words('source_text')}) AS source_word
        FROM (
            SELECT *, unnest({duck.words('target_text')}) AS target_word,
                generate_subscripts({duck.tokens('target_text')}, 1) AS target_no
            FROM parallel_texts WHERE data_split = 'train')),
    t0 AS (SELECT DISTINCT target_lang, source_word, target_word, CAST(1 AS DOUBLE) AS probability FROM links),
    {_TRANSLATION_ITERATIONS}
    SELECT * FROM t5"""


def translations_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Spanish translations from a model reloaded after overwriting an earlier version.

    ``same_after_load`` indicates whether they match the model's output before it was saved.
    """
    trainer = Trainer.for_folder(spark, data_dir)
    fitted = trainer.fit_translation("es")
    trainer.store.save(
        "translation_en_es",
        TranslationTable(fitted.probabilities.filter("source_word = target_word")),
    )
    stages = [
        DocumentAssembler("source_text", "document"),
        SentenceDetector("document", "sentences"),
        Translator("sentences", "before", fitted),
        Translator(
            "sentences", "translated_text", trainer.keep("translation_en_es", fitted)
        ),
        Finisher(["sentences", "before", "translated_text"], output_as_array=True),
    ]
    translated = annotate(
        trainer.table("parallel_texts").filter("target_lang = 'es'"), stages
    ).to_frame()
    return translated.selectExpr(
        "pair_id",
        "size(sentences) AS n_sentences",
        "translated_text",
        "before = translated_text AS same_after_load",
    )


def likeliest_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most likely next tokens per context from an n-gram model of the English reviews."""
    trainer = Trainer.for_folder(spark, data_dir)
    return trainer.keep("reviews", trainer.fit_review_language().pruned(50)).followers


LIKELIEST_FOLLOWERS_SQL = (
    f"SELECT * FROM {duck.RANKED_FOLLOWERS} WHERE follower_rank <= 50"
)
