"""Predefined queries that apply the corpus operators to the ``documents``, ``labels`` and ``embeddings`` tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lexloom import tables
from lexloom.llm.exact_dedup import exact_duplicates
from lexloom.llm.licenses import scan_licenses
from lexloom.llm.mixing import Mixture, cyclic_weights
from lexloom.llm.packing import pack_sequences
from lexloom.llm.passages import PassageDeduplicator
from lexloom.llm.quality import QualityClassifier
from lexloom.llm.simhash import near_duplicates
from lexloom.llm.tokenizing import default_tokenizer_file
from lexloom.llm.top_k import quantize, top_k
from lexloom.llm.toxicity import ToxicityScorer

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SEQUENCE_TOKENS = 2048
END_ID = 1


@dataclass(frozen=True)
class HeldOutFold:
    """A fold whose labels are excluded from training: documents where ``crc32(doc_id) % n_folds == remainder``."""

    n_folds: int
    remainder: int

    @property
    def holds_row(self) -> Column:
        return expr(
            f"crc32(CAST(doc_id AS STRING)) % {self.n_folds} <=> {self.remainder}"
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return tables.scan(spark, data_dir, "labels").filter(~self.holds_row)

    def report(self, scores: DataFrame, threshold: float) -> DataFrame:
        predicted = (col("score") >= threshold).cast("int")
        return scores.select(
            "doc_id",
            self.holds_row.alias("held_out"),
            "score",
            predicted.alias("predicted"),
        )


QUALITY_FOLD = HeldOutFold(n_folds=3, remainder=1)
TOXICITY_FOLD = HeldOutFold(n_folds=4, remainder=2)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan(spark, data_dir, "documents")


def toxicity_scorer(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityScorer:
    """Return a toxicity scorer with its lexicon fitted on the ``docs`` that have a training label."""
    return ToxicityScorer().fit(docs, TOXICITY_FOLD.training_labels(spark, data_dir))


def source_mixture(docs: DataFrame) -> Mixture:
    """Build a corpus-sized mixture with source weights cycling through 1, 2 and 3, capped at three epochs."""
    return Mixture(cyclic_weights(docs, (1, 2, 3)), share=1.0, max_epochs=3)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences and return each piece's position and a checksum of its token ids."""
    sequences = pack_sequences(docs, default_tokenizer_file(), END_ID, SEQUENCE_TOKENS)
    return sequences.selectExpr("sequence_id", "ids", "inline(pieces)").selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(ids, CAST(4 * offset + 1 AS INT), CAST(4 * length AS INT))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, using a classifier trained without held-out labels."""
    docs = _load_documents(spark, data_dir)
    classifier = QualityClassifier.fit(
        docs, QUALITY_FOLD.training_labels(spark, data_dir)
    )
    return QUALITY_FOLD.report(classifier.score(docs), QUALITY_THRESHOLD)


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report the removed spans."""
    return PassageDeduplicator().deduplicate(_load_documents(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license names and notices in each document."""
    return scan_licenses(_load_documents(spark, data_dir)).drop("matches")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mixture."""
    docs = _load_documents(spark, data_dir)
    return source_mixture(docs).plan(docs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability, using a grammar whose lexicon is fitted without held-out labels."""
    docs = _load_documents(spark, data_dir)
    return TOXICITY_FOLD.report(
        toxicity_scorer(spark, docs, data_dir).score(docs), TOXICITY_THRESHOLD
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id) = 1 AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW copies AS (PARTITION BY text)
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same whitespace-normalized text."""
    return exact_duplicates(_load_documents(spark, data_dir))


TOP_K_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def top_k_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every twentieth embedding by inner product, after quantizing to steps of 1/64."""
    vectors = tables.scan(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 64).alias("embedding")
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    return near_duplicates(
        _load_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return one row per piece."""
    return packed_pieces(_load_documents(spark, data_dir))
