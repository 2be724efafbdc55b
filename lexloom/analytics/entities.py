"""Named entity recognition with a saved tagger, and aggregations over entity mentions."""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.analytics.vocabulary import explode_with_first_flag
from lexloom.annotations import NAMED_ENTITY, AnnotationFrame
from lexloom.functions import text, vectors
from lexloom.functions.arrays import unnest
from lexloom.functions.batches import (
    BatchCall,
    to_list_array,
    list_lengths,
    run_starts,
    to_struct_array,
)
from lexloom.joins import Lookup
from lexloom.models.embeddings import WordVectors
from lexloom.models.linear import LinearClassifier
from lexloom.models.store import ModelStore
from lexloom.operators.base import Stage
from lexloom.operators.chunks import NerConverter
from lexloom.operators.classifiers import NerTagger, to_valid_bio_tags
from lexloom.operators.embeddings import WordEmbeddings
from lexloom.operators.tokens import tokenize_text
from lexloom.storage import materialize


@dataclass(frozen=True)
class EntityTagger:
    """A linear NER tagger over static word vectors."""

    vectors: WordVectors
    tagger: LinearClassifier

    @classmethod
    def load(
        cls,
        store: ModelStore,
        vectors: str = "static_32",
        tagger: str = "entity_linear",
    ) -> Self:
        return cls(
            store.load(WordVectors, vectors), store.load(LinearClassifier, tagger)
        )

    def find(
        self, df: DataFrame, text_col: str, output_col: str, *extra_stages: Stage
    ) -> AnnotationFrame:
        """Annotate ``df`` with ``document``, ``token`` and entities in ``output_col``, then apply ``extra_stages``."""
        return tokenize_text(
            df,
            text_col,
            WordEmbeddings("token", "token_vector", self.vectors),
            NerTagger("token_vector", "token_tag", self.tagger),
            NerConverter(["document", "token", "token_tag"], output_col),
            *extra_stages,
        )

    def mentions(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``mentions``, an array of (entity, name) structs with each mention's type and lowercased name."""
        return _with_mentions(self.find(df, text_col, "mentions"))

    def mentions_and_sentiment(
        self, df: DataFrame, text_col: str, classifier: LinearClassifier
    ) -> DataFrame:
        """Add ``mentions`` and the ``sentiment`` of the text's mean vector, sharing one tokenization and lookup.

        Both models are linear in each word vector, so scores are precomputed once per vocabulary word and each
        token only looks up its tag and sentiment scores.
        """
        for model in (self.tagger, classifier):
            model.check_space(self.vectors)
        score_fn = partial(_word_scores, tagger=self.tagger, classifier=classifier)
        scored_vocab = BatchCall(score_fn, ("vector",), "array<double>").add_to(
            self.vectors.entries, "scores"
        )
        score_lookup = Lookup(materialize(scored_vocab.drop("vector")))
        frame = tokenize_text(df, text_col)
        tokens = frame.layer("token")
        predict_fn = partial(
            _predict_tags_and_sentiment,
            tags=self.tagger.labels,
            sentiments=classifier.labels,
        )
        scores = score_lookup.values(frame, text.lowered(tokens.result))
        prediction = frame.define(
            scores.then(
                predict_fn,
                "struct<tags: array<string>, sentiment: string>",
                tokens.segment,
            )
        )
        frame.add_layer(
            "token_tag",
            replace(
                tokens, kind=NAMED_ENTITY, result=frame.define(f"{prediction}.tags")
            ),
        )
        frame.add_column("sentiment", f"{prediction}.sentiment")
        NerConverter(["document", "token", "token_tag"], "mentions").apply(frame)
        return _with_mentions(frame)


def _with_mentions(frame: AnnotationFrame) -> DataFrame:
    metadata = frame.layer("mentions").metadata
    to_struct = "(entity, name) -> named_struct('entity', entity, 'name', name)"
    return frame.select(
        *frame.plain_columns,
        mentions=f"zip_with({metadata['entity']}, {metadata['name']}, {to_struct})",
    )


def _word_scores(
    word_vectors: pa.Array, *, tagger: LinearClassifier, classifier: LinearClassifier
) -> pa.Array:
    """Return each word's predicted tag index followed by its score for each sentiment class."""
    matrix = vectors.to_matrix(word_vectors, classifier.dimension)
    return vectors.from_matrix(
        np.column_stack(
            [tagger.scores(matrix).argmax(axis=1), classifier.scores(matrix)]
        )
    )


def _predict_tags_and_sentiment(
    found: pa.Array, segments: pa.Array, *, tags: list[str], sentiments: list[str]
) -> pa.Array:
    scores = vectors.to_matrix(found.flatten(), 1 + len(sentiments))
    is_known = vectors.is_present(found.flatten())
    bio_tags = to_valid_bio_tags(
        tags, scores[:, 0].astype(int), is_known, run_starts(segments)
    )
    score_sums, n_known = (
        vectors.segment_sums(values, list_lengths(found))
        for values in (scores[:, 1:], is_known)
    )
    label_ids = pa.array(score_sums.argmax(axis=1), mask=n_known == 0)
    return to_struct_array(
        tags=to_list_array(bio_tags, list_lengths(found)),
        sentiment=pa.array(sentiments).take(label_ids),
    )


def sentiment_by_entity(reviews: DataFrame) -> DataFrame:
    """Count mentions, reviews and positive reviews for each named entity.

    ``reviews`` must have ``review_id``, ``sentiment`` and ``mentions``. Duplicate records are counted once.
    """
    deduped = reviews.selectExpr(
        "review_id", "sentiment <=> 'positive' AS is_positive", "mentions"
    ).distinct()
    return (
        explode_with_first_flag(deduped, ["is_positive"], "mentions", "mention")
        .groupBy("mention.entity", "mention.name")
        .agg(
            F.expr("count(*) AS n_mentions"),
            F.expr("count_if(is_first) AS n_reviews"),
            F.expr("count_if(is_first AND is_positive) AS n_positive"),
        )
    )


def entity_index(articles: DataFrame) -> DataFrame:
    """Return each named entity's mention count, distinct article ID count and the ID with the most mentions.

    ``articles`` must have ``id``, ``text`` and ``mentions``. A content hash distinguishes duplicates from
    other versions of an article, so the text itself is never shuffled.
    """
    return (
        articles.selectExpr("id", "unhex(sha2(text, 256)) AS version", "mentions")
        .distinct()
        .selectExpr("id", "inline_outer(mentions)")
        .filter("name IS NOT NULL")
        .groupBy("entity", "name", "id")
        .agg(F.expr("count(*) AS n"))
        .groupBy("entity", "name")
        .agg(
            F.expr("sum(n) AS n_mentions"),
            F.expr("count(*) AS n_articles"),
            F.expr("min(struct(-n, id)).id AS top_article"),
        )
    )


def evaluate_tagger(
    frame: AnnotationFrame, predicted_col: str, gold_col: str
) -> DataFrame:
    """Compute precision and recall of predicted chunks against gold chunks for each entity type.

    A prediction is correct if its type and span exactly match a gold chunk. Chunks are compared
    within each row, so only counts are shuffled.
    """

    def build_spans_expr(layer_name: str) -> str:
        chunks = frame.layer(layer_name)
        zipped = (
            f"arrays_zip({chunks.metadata['entity']}, {chunks.begin}, {chunks.end})"
        )
        return f"CAST({zipped} AS ARRAY<STRUCT<entity: STRING, first: INT, last: INT>>)"

    spans = frame.select(
        found=build_spans_expr(predicted_col), marked=build_spans_expr(gold_col)
    )
    span_exprs = {
        "found": "found",
        "marked": "marked",
        "right": "array_intersect(found, marked)",
    }
    entity_types = unnest(
        spans,
        [],
        "place",
        **{f"n_{name}": f"{expr}.entity" for name, expr in span_exprs.items()},
    )
    return (
        entity_types.unpivot(
            [], [f"n_{name}" for name in span_exprs], "counter", "entity"
        )
        .filter("entity IS NOT NULL")
        .groupBy("entity")
        .agg(
            *(
                F.expr(f"count_if(counter = 'n_{name}') AS n_{name}")
                for name in span_exprs
            )
        )
        .selectExpr(
            "*",
            "try_divide(n_right, n_found) AS precision",
            "try_divide(n_right, n_marked) AS recall",
        )
    )
