"""Static word vectors, loaded from a table or text file or trained on a corpus."""

from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lexloom.aggregates import sum_over_batches
from lexloom.functions import text
from lexloom.functions.arrays import unnest
from lexloom.functions.batches import BatchCall, list_lengths
from lexloom.functions.sql import literal, quoted
from lexloom.functions.vectors import from_matrix
from lexloom.joins import SuffixLookup, Lookup
from lexloom.models.store import Model, ModelStore
from lexloom.storage import checkpoint

_CONTEXT_BUCKETS = 512


@dataclass(frozen=True)
class WordVectors(Model):
    """Word embeddings. ``vectors`` has one ``vector`` per ``word``, in the embedding space ``storage_ref``."""

    vectors: DataFrame
    dimension: int
    storage_ref: str

    @classmethod
    def from_store_tables(cls, store: ModelStore, name: str, lang: str) -> Self | None:
        if store.vectors is None:
            return None
        model_df = store.vectors.filter(f"model_name = {literal(name)}")
        metadata = model_df.selectExpr("size(weights)", "storage_ref").first()
        return (
            cls(model_df.selectExpr("entry AS word", "weights AS vector"), *metadata)
            if metadata
            else None
        )

    @classmethod
    def from_text(cls, spark: SparkSession, path: str, storage_ref: str) -> Self:
        """Load vectors in the GloVe/word2vec text format: one word and its space-separated values per line.

        Lines whose vector length differs from the most common length, such as a count header, are skipped.
        """
        lines = spark.read.text(path).selectExpr("split(trim(value), ' +') AS parts")
        vector_expr = (
            "transform(slice(parts, 2, size(parts)), value -> try_cast(value AS FLOAT))"
        )
        parsed_df = lines.selectExpr("parts[0] AS word", f"{vector_expr} AS vector")
        dimension = parsed_df.selectExpr("mode(size(vector))").first()[0]
        if not dimension:
            raise ValueError(f"{path} holds no word vectors")
        valid_df = parsed_df.filter(
            f"size(vector) = {dimension} AND array_compact(vector) = vector"
        )
        return cls(
            valid_df.groupBy("word").agg(expr("min(vector) AS vector")),
            dimension,
            storage_ref,
        )

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        text_col: str,
        storage_ref: str,
        dimension: int = 32,
        min_count: int = 5,
    ) -> Self:
        """Train unit-length vectors for words that occur at least ``min_count`` times.

        Uses Hellinger PCA (Lebret and Collobert, 2014): each word's context profile holds the square
        roots of its left and right neighbour frequencies, and is projected onto the principal components.
        Neighbours are hashed into a fixed number of buckets, so neither a word's row nor the covariance
        matrix grows with the corpus. The output table also includes each word's ``n_occurrences``.
        """
        if not 0 < dimension <= _CONTEXT_BUCKETS:
            raise ValueError(f"The dimension must lie between 1 and {_CONTEXT_BUCKETS}")
        profiles = checkpoint(
            _build_context_profiles(df, text_col).filter(
                f"n_occurrences >= {min_count}"
            )
        )
        moments = np.zeros((_CONTEXT_BUCKETS + 1,) * 2) + sum_over_batches(
            profiles.select("profile"), _compute_moments
        )
        moments /= max(moments[-1, -1], 1)
        mean = moments[-1, :-1]
        axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean)).eigenvectors[
            :, : -dimension - 1 : -1
        ]
        axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(dimension)])
        projection = BatchCall(
            partial(_project, mean=mean, axes=axes), ("profile",), "array<float>"
        )
        return cls(
            projection.add_to(profiles, "vector").select(
                "word", "vector", "n_occurrences"
            ),
            dimension,
            storage_ref,
        )

    @property
    def entries(self) -> DataFrame:
        return self.vectors.select("word", "vector")

    def weighted_by_rarity(
        self, df: DataFrame, text_col: str, smoothing: float = 0.001
    ) -> Self:
        """Return a copy with vectors scaled by smoothing / (smoothing + p), where p is the word's relative frequency.

        This smooth inverse frequency (SIF) weighting downweights frequent words in a text's mean vector
        (Arora, Liang and Ma, 2017).
        """
        words = df.selectExpr(f"explode({text.words(quoted(text_col))}) AS word")
        counts = checkpoint(words.groupBy("word").agg(expr("count(*) AS n")))
        n_tokens = counts.selectExpr("sum(n)").first()[0] or 1
        weight = f"{smoothing!r}D / ({smoothing!r}D + coalesce(n, 0) / {n_tokens})"
        scaled_df = self.entries.join(counts, "word", "left").selectExpr(
            "word",
            f"transform(vector, value -> CAST(value AS DOUBLE) * ({weight})) AS vector",
        )
        return replace(
            self, vectors=scaled_df, storage_ref=f"{self.storage_ref}_weighted"
        )

    @cached_property
    def by_word(self) -> Lookup:
        return Lookup(self.entries)

    @cached_property
    def by_word_or_ending(self) -> Lookup:
        """A (vector, known) lookup. Out-of-vocabulary words get the mean vector of words with the same suffix."""
        means = ", ".join(
            f"CAST(avg(get(vector, {i})) AS FLOAT)" for i in range(self.dimension)
        )
        suffix_vectors = self.vectors.groupBy(
            expr(SuffixLookup.ending_key("word"))
        ).agg(expr(f"struct(array({means}) AS vector, 0 AS known)"))
        return SuffixLookup(
            self.vectors.selectExpr("word", "struct(vector, 1 AS known)").union(
                suffix_vectors
            )
        )


def _build_context_profiles(df: DataFrame, text_col: str) -> DataFrame:
    """Return (word, n_occurrences, profile) rows, where ``profile`` counts the word's neighbours per hash bucket."""
    texts = df.selectExpr(f"{text.words(quoted(text_col))} AS words")
    occurrences = unnest(
        texts,
        [],
        "position",
        word="words",
        before="slice(array_prepend(words, ''), 1, size(words))",
        after="slice(array_append(words, ''), 2, size(words))",
    )
    buckets_per_side = _CONTEXT_BUCKETS // 2
    buckets = f"array(pmod(hash(before), {buckets_per_side}), {buckets_per_side} + pmod(hash(after), {buckets_per_side}))"
    return (
        occurrences.selectExpr("word", f"explode({buckets}) AS bucket")
        .groupBy("word", "bucket")
        .agg(expr("count(*) AS n"))
        .groupBy("word")
        .agg(
            expr("sum(n) DIV 2 AS n_occurrences"),
            expr("collect_list(struct(bucket, n)) AS profile"),
        )
    )


def _hellinger_transform(profiles: pa.Array) -> np.ndarray:
    buckets, counts = (field.to_numpy() for field in profiles.flatten().flatten())
    matrix = np.zeros((len(profiles), _CONTEXT_BUCKETS))
    matrix[np.repeat(np.arange(len(profiles)), list_lengths(profiles)), buckets] = (
        counts
    )
    return np.sqrt(matrix / matrix.sum(axis=1, keepdims=True))


def _compute_moments(profiles: pa.Array) -> np.ndarray:
    """Compute the Gram matrix. An appended column of ones puts the column sums and row count in its last row."""
    augmented = np.column_stack(
        [_hellinger_transform(profiles), np.ones(len(profiles))]
    )
    return augmented.T @ augmented


def _project(profiles: pa.Array, *, mean: np.ndarray, axes: np.ndarray) -> pa.Array:
    projected = (_hellinger_transform(profiles) - mean) @ axes
    projected /= np.maximum(np.linalg.norm(projected, axis=1, keepdims=True), 1e-9)
    return from_matrix(projected.astype(np.float32))
