"""Naive Bayes over string features. Training takes one counting pass and inference takes one table lookup."""

import math
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lexloom.annotations import AnnotationFrame
from lexloom.functions import arrays, vectors
from lexloom.functions.batches import BatchCall, list_lengths
from lexloom.functions.sql import let, literal
from lexloom.joins import Lookup
from lexloom.models.labels import NoExamplesError, collect_labels
from lexloom.models.store import Model
from lexloom.storage import checkpoint


@dataclass(frozen=True)
class NaiveBayes(Model):
    """Naive Bayes classifier. ``evidence`` maps each ``feature`` to its per-label log-likelihood ``scores``.

    Subclasses define the text or token features, which are used for both training and scoring.
    """

    labels: list[str]
    log_priors: list[float]
    evidence: DataFrame

    @classmethod
    def from_examples(cls, examples: DataFrame) -> Self:
        """Fit on a DataFrame of (label, features), where ``features`` is an array of strings.

        Smoothing adds one pseudocount per feature, split across labels in proportion to their total
        counts, so a feature seen only once does not favour rare labels it never occurred with.
        """
        # Append a null sentinel feature to each example so that the same pass also counts the examples.
        counts = checkpoint(
            examples.filter("label IS NOT NULL")
            .selectExpr(
                "CAST(label AS STRING) AS label",
                "explode(array_append(features, NULL)) AS feature",
            )
            .groupBy("feature", "label")
            .agg(expr("count(*) AS n"))
        )
        label_totals = collect_labels(
            counts.groupBy("label").agg(
                expr("sum(n) AS size"), expr("sum(if(feature IS NULL, n, 0)) AS n")
            )
        )
        if not label_totals:
            raise NoExamplesError()
        n_examples = sum(row.n for row in label_totals)
        total_count = sum(row.size for row in label_totals)
        labels = [row.label for row in label_totals]
        scores = f"""zip_with(
            array({', '.join(map(literal, labels))}),
            array({', '.join(f'{row.size / total_count!r}D' for row in label_totals)}),
            (label, share) -> CAST(log1p(coalesce(try_element_at(seen, label), 0) / share) AS FLOAT))"""
        evidence = (
            counts.filter("feature IS NOT NULL")
            .groupBy("feature")
            .agg(expr("map_from_entries(collect_list(struct(label, n))) AS seen"))
            .selectExpr("feature", f"{let(scores, seen='seen')} AS scores")
        )
        return cls(
            labels, [math.log(row.n / n_examples) for row in label_totals], evidence
        )

    @cached_property
    def _by_feature(self) -> Lookup:
        return Lookup(self.evidence)

    def log_scores(self, frame: AnnotationFrame, feature_lists: str) -> BatchCall:
        """Return a vector of per-label log scores for each feature list, in the embeddings format."""
        feature_lists = frame.define(feature_lists)
        return self._added_up(
            self._by_feature.values(frame, f"flatten({feature_lists})"),
            arrays.sizes(feature_lists),
        )

    def _added_up(self, evidence: BatchCall, sizes: str) -> BatchCall:
        sum_scores = partial(_sum_log_likelihoods, log_priors=np.array(self.log_priors))
        return evidence.then(sum_scores, vectors.DOUBLE_EMBEDDINGS, sizes)

    def predict(self, frame: AnnotationFrame, feature_lists: str) -> BatchCall:
        """Predict the most likely label for each feature list, or the most frequent label if no feature is known."""
        select_label = partial(vectors.decide, labels=self.labels)
        return self.log_scores(frame, feature_lists).then(
            select_label, vectors.PREDICTIONS
        )


def _sum_log_likelihoods(
    evidence: pa.Array, sizes: pa.Array, *, log_priors: np.ndarray
) -> pa.Array:
    pooled = vectors.pool(evidence, sizes, dimension=len(log_priors), mean=False)
    sums, known = vectors.from_embeddings(pooled, len(log_priors))
    return vectors.to_embeddings(sums + log_priors, known, list_lengths(sizes))
