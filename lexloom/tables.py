"""Readers for the data directory used by the built-in queries, which holds one Parquet table per name."""

from pyspark.sql import DataFrame, SparkSession

from lexloom import storage
from lexloom.models.store import ModelStore

VECTORS_SCHEMA = "model_name string, entry string, storage_ref string, weights array<float>, bias double"
LEXICON_SCHEMA = "entry_kind string, lang string, form string, lemma string"

# Typical size of a row group, the unit by which Parquet files are split.
_ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without repartitioning it."""
    return spark.read.parquet(table_path(data_dir, name))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and partition it for text processing, which is far more expensive than the scan.

    A table too small to provide one row group per core is repartitioned across all cores. Larger tables
    already have enough partitions and are not shuffled.
    """
    df = scan(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        storage.total_size(spark, table_path(data_dir, name))
        < n_cores * _ROW_GROUP_BYTES
    )
    return df.repartition(n_cores) if is_small else df


def open_model_store(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> ModelStore:
    """Open a store that also exposes the models and lexicon in ``data_dir``. Create a new one if ``root`` is omitted."""

    def read_if_exists(name: str, schema: str) -> DataFrame | None:
        path = table_path(data_dir, name)
        return (
            spark.read.schema(schema).parquet(path)
            if storage.exists(spark, path)
            else None
        )

    return ModelStore(
        spark,
        root or storage.new_scratch_path(spark, "models"),
        vectors=read_if_exists("model_vectors", VECTORS_SCHEMA),
        lexicon=read_if_exists("lexicon", LEXICON_SCHEMA),
    )
