"""Review scoring with a saved sentiment model, and aggregations over the predictions."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lexloom.annotations import AnnotationFrame
from lexloom.models.embeddings import WordVectors
from lexloom.models.linear import LinearClassifier
from lexloom.models.store import ModelStore
from lexloom.operators.classifiers import SentimentClassifier
from lexloom.operators.documents import DocumentAssembler
from lexloom.operators.embeddings import SentenceEmbeddings


@dataclass(frozen=True)
class SentimentScorer:
    """A linear classifier over the mean word vector of a text."""

    vectors: WordVectors
    classifier: LinearClassifier

    @classmethod
    def load(
        cls,
        store: ModelStore,
        vectors: str = "static_32",
        classifier: str = "sentiment_linear",
    ) -> Self:
        return cls(
            store.load(WordVectors, vectors), store.load(LinearClassifier, classifier)
        )

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``sentiment``, ``confidence`` and ``n_known``. Text with no in-vocabulary words gets a null prediction."""
        frame = AnnotationFrame(df)
        stages = [
            DocumentAssembler(text_col, "_document"),
            SentenceEmbeddings("_document", "_vector", self.vectors),
            SentimentClassifier("_vector", "_verdict", self.classifier),
        ]
        for stage in stages:
            stage.apply(frame)
        prediction = frame.layer("_verdict")
        n_known = f"coalesce(get({prediction.metadata['known']}, 0), 0)"
        frame.add_column(
            "sentiment", f"if({n_known} > 0, get({prediction.result}, 0), NULL)"
        )
        frame.add_column(
            "confidence",
            f"if({n_known} > 0, get({prediction.metadata['confidence']}, 0), NULL)",
        )
        frame.add_column("n_known", n_known)
        frame.drop([stage.output_col for stage in stages])
        return frame.to_frame()


def sentiment_counts() -> list[Column]:
    """Return the n_positive, n_negative and n_unscored aggregate expressions for a ``sentiment`` column."""
    return [
        expr("count_if(sentiment = 'positive') AS n_positive"),
        expr("count_if(sentiment = 'negative') AS n_negative"),
        expr("count_if(sentiment IS NULL) AS n_unscored"),
    ]


def aggregate_by_product(scored_reviews: DataFrame) -> DataFrame:
    """Return review counts by sentiment and the positive share of scored reviews for each product.

    Deduplication runs after scoring, when the text has been dropped and each row is only a few bytes.
    """
    return (
        scored_reviews.select("review_id", "product_id", "sentiment")
        .distinct()
        .groupBy("product_id")
        .agg(expr("count(*) AS n_reviews"), *sentiment_counts())
        .selectExpr(
            "*", "try_divide(n_positive, n_positive + n_negative) AS positive_share"
        )
    )


def confusion_matrix(scored_reviews: DataFrame) -> DataFrame:
    """Return the count and share of distinct reviews for each predicted label, per language and true polarity."""
    return (
        scored_reviews.selectExpr(
            "review_id",
            "coalesce(lang, 'unknown') AS lang",
            "polarity",
            "coalesce(sentiment, 'none') AS predicted",
        )
        .distinct()
        .groupBy("lang", "polarity", "predicted")
        .agg(expr("count(*) AS n_reviews"))
        .selectExpr(
            "*",
            "n_reviews / sum(n_reviews) OVER (PARTITION BY lang, polarity) AS share",
        )
    )
