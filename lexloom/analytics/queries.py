"""Predefined report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lexloom import duckdb_sql as duck
from lexloom import storage, tables
from lexloom.aggregates import top_n_per_group
from lexloom.analytics import entities, sentiment, vocabulary
from lexloom.analytics.entities import EntityTagger
from lexloom.analytics.run_costs import cost_by_preset
from lexloom.analytics.sentiment import SentimentScorer
from lexloom.models.lexicon import LEXICON, LemmaDictionary, StopWords
from lexloom.models.store import ModelStore
from lexloom.operators.base import Stage
from lexloom.operators.chunks import NerConverter, TagAssembler
from lexloom.operators.finishers import Finisher, explode_annotations
from lexloom.operators.tokens import (
    Lemmatizer,
    Normalizer,
    StopWordsCleaner,
    tokenize_text,
)
from lexloom.sources import shards
from lexloom.sources.files import save_and_read

_LANG_OR_UNKNOWN = "coalesce(lang, 'unknown') AS lang"


def _scored_reviews(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    scorer = SentimentScorer.load(tables.open_model_store(spark, data_dir))
    return scorer.score(
        tables.load(spark, data_dir, "reviews").filter(condition), "content"
    )


def review_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved classifier's prediction, confidence and in-vocabulary word count for each review."""
    return _scored_reviews(spark, data_dir).select(
        "review_id", "sentiment", "confidence", "n_known"
    )


REVIEW_SENTIMENT_SCORES_SQL = (
    f"SELECT review_id, sentiment, confidence, n_known FROM {duck.SCORED_REVIEWS}"
)


def sentiment_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the saved classifier's review sentiment predictions by product."""
    return sentiment.aggregate_by_product(_scored_reviews(spark, data_dir))


SENTIMENT_BY_PRODUCT_SQL = f"""
    SELECT product_id, count(*) AS n_reviews,
        count(*) FILTER (sentiment = 'positive') AS n_positive, count(*) FILTER (sentiment = 'negative') AS n_negative,
        count(*) FILTER (sentiment IS NULL) AS n_unscored,
        n_positive / nullif(n_positive + n_negative, 0) AS positive_share
    FROM (SELECT DISTINCT * FROM {duck.SCORED_REVIEWS}) GROUP BY product_id"""


def held_out_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved classifier's per-language confusion matrix on labeled held-out reviews."""
    return sentiment.confusion_matrix(
        _scored_reviews(spark, data_dir, "data_split = 'test' AND polarity IS NOT NULL")
    )


HELD_OUT_CONFUSION_SQL = f"""
    SELECT *, n_reviews / sum(n_reviews) OVER (PARTITION BY lang, polarity) AS share
    FROM (
        SELECT {_LANG_OR_UNKNOWN}, polarity, coalesce(sentiment, 'none') AS predicted, count(DISTINCT review_id) AS n_reviews
        FROM {duck.SCORED_REVIEWS} WHERE data_split = 'test' AND polarity IS NOT NULL GROUP BY ALL)"""


def review_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entity the saved tagger detects in a review, with its type and span."""
    tagger = EntityTagger.load(tables.open_model_store(spark, data_dir))
    frame = tagger.find(tables.load(spark, data_dir, "reviews"), "content", "entities")
    return explode_annotations(frame, "entities", ["review_id"]).selectExpr(
        "review_id",
        "position AS chunk_no",
        "entity",
        "result AS chunk",
        "begin_pos",
        "end_pos",
    )


REVIEW_ENTITIES_SQL = f"""
    SELECT review_id, CAST(row_number() OVER (PARTITION BY row_no ORDER BY begin_pos) - 1 AS INT) AS chunk_no, entity,
        content[begin_pos + 1 : end_pos + 1] AS chunk, begin_pos, end_pos
    FROM {duck.entities('reviews', 'content', 'review_id')} JOIN (SELECT DISTINCT * FROM reviews) USING (review_id)"""


def held_out_entity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved tagger per entity type against the gold tags of the held-out texts."""
    texts = tables.load(spark, data_dir, "tagged_texts").filter(
        "data_split = 'test' AND entity_tags IS NOT NULL"
    )
    gold_stages = TagAssembler(["token", "entity_tags"], "tag"), NerConverter(
        ["document", "token", "tag"], "marked"
    )
    frame = EntityTagger.load(tables.open_model_store(spark, data_dir)).find(
        texts, "text", "found", *gold_stages
    )
    return entities.evaluate_tagger(frame, "found", "marked")


HELD_OUT_ENTITY_SCORES_SQL = f"""
    SELECT entity, count(name) AS n_found, count(chunk) AS n_marked, count(name || chunk) AS n_right,
        n_right / nullif(n_found, 0) AS "precision", n_right / nullif(n_marked, 0) AS recall
    FROM {duck.entities('tagged_texts', 'text', 'text_id')}
    FULL JOIN (SELECT *, first AS begin_pos, last AS end_pos FROM {duck.TAGGED_CHUNKS})
        USING (text_id, entity, begin_pos, end_pos)
    WHERE text_id IN (SELECT text_id FROM tagged_texts WHERE data_split = 'test' AND entity_tags IS NOT NULL)
    GROUP BY entity"""


def sentiment_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review sentiment by mentioned entity."""
    store = tables.open_model_store(spark, data_dir)
    reviews = tables.load(spark, data_dir, "reviews")
    classifier = SentimentScorer.load(store).classifier
    return entities.sentiment_by_entity(
        EntityTagger.load(store).mentions_and_sentiment(reviews, "content", classifier)
    )


SENTIMENT_BY_ENTITY_SQL = f"""
    SELECT entity, name, count(*) AS n_mentions, count(DISTINCT review_id) AS n_reviews,
        count(DISTINCT review_id) FILTER (sentiment = 'positive') AS n_positive
    FROM {duck.entities('(SELECT DISTINCT * FROM reviews)', 'content', 'review_id')}
    JOIN (SELECT DISTINCT review_id, sentiment FROM {duck.SCORED_REVIEWS}) USING (review_id)
    GROUP BY entity, name"""


def article_entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return an entity index from the raw lines of the wiki shards."""
    lines = tables.load(spark, data_dir, "wiki_lines").filter(
        shards.is_shard("shard_path")
    )
    articles = shards.parse_articles(lines).filter(
        "id IS NOT NULL AND text IS NOT NULL"
    )
    tagged_articles = EntityTagger.load(
        tables.open_model_store(spark, data_dir)
    ).mentions(articles, "text")
    path = f"{storage.new_scratch_path(spark, 'output')}/entities.parquet"
    return save_and_read(entities.entity_index(tagged_articles), path)


_ARTICLES = f"(SELECT DISTINCT id, text FROM {duck.SHARD_LINES} WHERE id IS NOT NULL AND text IS NOT NULL)"
ARTICLE_ENTITY_INDEX_SQL = f"""
    SELECT entity, name, CAST(sum(n) AS BIGINT) AS n_mentions, count(*) AS n_articles,
        first(id ORDER BY n DESC, id) AS top_article
    FROM (SELECT entity, name, id, count(*) AS n FROM {duck.entities(_ARTICLES, 'text', 'id')} GROUP BY ALL)
    GROUP BY entity, name"""


def _letters_only_normalizer() -> Stage:
    return Normalizer("token", "terms", cleanup_patterns=[r"[^\p{L}]"])


def _with_english_terms(
    df: DataFrame, text_col: str, store: ModelStore, *extra_stages: Stage
) -> DataFrame:
    """Add a ``terms`` array of lowercased tokens, with non-letter characters and English stop words removed."""
    cleaner = StopWordsCleaner("terms", "terms", store.load(StopWords, LEXICON))
    return tokenize_text(
        df,
        text_col,
        _letters_only_normalizer(),
        cleaner,
        *extra_stages,
        Finisher("terms", output_as_array=True),
    ).to_frame()


def top_lemmas_by_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 lemmas per polarity by document frequency in English reviews."""
    store = tables.open_model_store(spark, data_dir)
    reviews = tables.load(spark, data_dir, "reviews").filter(
        "lang = 'en' AND polarity IS NOT NULL"
    )
    lemmatizer = Lemmatizer("terms", "terms", store.load(LemmaDictionary, LEXICON))
    lemmas = _with_english_terms(reviews, "content", store, lemmatizer)
    counts = vocabulary.term_counts(
        lemmas.select("review_id", "polarity", "terms").distinct(), "polarity", "terms"
    )
    return top_n_per_group(
        counts, ["polarity"], "n_documents DESC, term", 50, "term_rank"
    ).selectExpr(
        "polarity",
        "term_rank",
        "term AS lemma",
        "n_documents AS n_reviews",
        "n_occurrences",
    )


TOP_LEMMAS_BY_POLARITY_SQL = f"""
    SELECT polarity, CAST(row_number() OVER (PARTITION BY polarity ORDER BY n_reviews DESC, lemma) AS INT) AS term_rank,
        lemma, n_reviews, n_occurrences
    FROM (
        SELECT polarity, coalesce(lemma, word) AS lemma,
            count(DISTINCT review_id) AS n_reviews, count(*) AS n_occurrences
        FROM (
            SELECT review_id, polarity, unnest({duck.terms('content')}) AS word
            FROM (SELECT DISTINCT * FROM reviews WHERE lang = 'en' AND polarity IS NOT NULL), {duck.STOP_LISTS})
        LEFT JOIN {duck.LEMMAS} USING (word)
        GROUP BY 1, 2)
    QUALIFY term_rank <= 50"""


def vocabulary_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count document terms per language, excluding each language's own stop words."""
    documents = tables.load(spark, data_dir, "documents")
    terms = tokenize_text(
        documents,
        "text",
        _letters_only_normalizer(),
        Finisher("terms", output_as_array=True),
    ).to_frame()
    counts = vocabulary.term_counts(terms, "lang", "terms")
    return (
        vocabulary.remove_stop_words_by_language(
            counts, tables.scan(spark, data_dir, "lexicon")
        )
        .groupBy(expr(_LANG_OR_UNKNOWN), "term")
        .agg(
            expr("sum(n_documents) AS n_documents"),
            expr("sum(n_occurrences) AS n_occurrences"),
        )
    )


VOCABULARY_BY_LANGUAGE_SQL = f"""
    SELECT {_LANG_OR_UNKNOWN}, term, count(DISTINCT doc_id) AS n_documents, count(*) AS n_occurrences
    FROM (SELECT doc_id, lang, unnest({duck.letter_words('text')}) AS term FROM documents)
    ANTI JOIN (SELECT lang, lower(form) AS term FROM lexicon WHERE entry_kind = 'stop') USING (lang, term)
    GROUP BY 1, 2"""


def estimated_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the documents' distinct word count per language, for sizing word models in advance."""
    documents = tables.load(spark, data_dir, "documents").selectExpr(
        _LANG_OR_UNKNOWN, "text"
    )
    return vocabulary.vocabulary_sizes(documents, "lang", "text")


def estimated_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which content words make up at least 0.2% of review terms, as custom stop word candidates."""
    terms = _with_english_terms(
        tables.load(spark, data_dir, "reviews"),
        "content",
        tables.open_model_store(spark, data_dir),
    )
    return vocabulary.frequent_terms(terms, "terms")


def estimated_review_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review token-count quantiles per language and count reviews over a 512-token model limit."""
    reviews = tables.load(spark, data_dir, "reviews").selectExpr(
        _LANG_OR_UNKNOWN, "content"
    )
    return vocabulary.length_quantiles(reviews, "lang", "content")


def preset_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize historical run costs per preset from the stage log."""
    return cost_by_preset(tables.scan(spark, data_dir, "stage_log"))


PRESET_COSTS_SQL = """
    SELECT model_key, count(*) AS n_runs, CAST(sum(n) AS BIGINT) AS n_stages, sum(executor_ms) / 1000 AS executor_sec,
        sum(input_bytes) / 1048576 AS input_mb, median(run_ms / 1000) AS median_run_sec,
        first(run_tag ORDER BY run_ms DESC, run_tag) AS slowest_run
    FROM (
        SELECT coalesce(model_key, 'unknown') AS model_key, run_tag, count(*) AS n,
            coalesce(sum(executor_run_time), 0) AS executor_ms, coalesce(sum(bytes_read), 0) AS input_bytes,
            coalesce(sum(stage_duration), 0) AS run_ms
        FROM (SELECT DISTINCT * FROM stage_log) GROUP BY 1, 2)
    GROUP BY model_key"""
