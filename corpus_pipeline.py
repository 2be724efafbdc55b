"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's full output and the table directory. All stages except
the last preserve the input columns, including any extra ones. Null text is treated as empty, text of any length
is read in full, IDs may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lexloom import storage, tables
from lexloom.llm import queries
from lexloom.llm.exact_dedup import drop_exact_duplicates
from lexloom.llm.simhash import drop_near_duplicates


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity grammar. Empty texts and non-toxic duplicates are kept."""
    return queries.toxicity_scorer(spark, docs, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the row with the smallest ID (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source, including null, has exactly its target share of words.

    Upsampled copies keep their ID. At most one copy per source is truncated, and texts with no words are dropped.
    """
    return queries.source_mixture(docs).apply(
        docs, length_col="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return the pieces. ``row_id`` distinguishes copies of the same document."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = tables.scan(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with storage.steps(spark) as materialize_step:
        for _, stage in filter_stages:
            docs = materialize_step(stage(spark, docs, sf_dir))
        return storage.materialize(last_stage(spark, docs, sf_dir))
