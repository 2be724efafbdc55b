"""A normalized view of a document table and its optional labels."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit, struct, xxhash64

from lexloom.functions.sql import quoted

# Composite key that identifies and orders documents. Its columns are never null.
KEY = ["id", "variant"]
NULL_ID = 2**63 - 1


def text_or_empty(text_col: str) -> Column:
    """Cast ``text_col`` to a string, replacing null with an empty string."""
    return expr(f"coalesce(CAST({quoted(text_col)} AS STRING), '')")


def original_id_sql(key_id: str) -> str:
    """Build SQL that converts a key's ``id`` back to the original, nullable document id."""
    return f"nullif({key_id}, {NULL_ID}L)"


@dataclass(frozen=True)
class Corpus:
    """A table of documents. Rows with the same id and text are duplicates of one document."""

    table: DataFrame
    id_col: str = "doc_id"
    text_col: str = "text"

    @cached_property
    def _named(self) -> DataFrame:
        doc_id = expr(f"CAST({quoted(self.id_col)} AS BIGINT)")
        return self.table.select(
            struct("*").alias("row"),
            doc_id.alias("doc_id"),
            text_or_empty(self.text_col).alias("text"),
            coalesce(doc_id, lit(NULL_ID)).alias("id"),
        )

    @cached_property
    def has_unique_ids(self) -> bool:
        return self._named.groupBy("id").count().filter("count > 1").isEmpty()

    @property
    def texts(self) -> DataFrame:
        """All rows as (doc_id, text)."""
        return self._named.select("doc_id", "text")

    @property
    def rows(self) -> DataFrame:
        """All rows as (row, doc_id, text, id, variant), with the original columns nested in the ``row`` struct.

        ``variant`` distinguishes texts with the same id. When ids are unique it is 0 and adds no shuffle cost.
        """
        return self._named.selectExpr(
            "*", f"{'0L' if self.has_unique_ids else 'xxhash64(text)'} AS variant"
        )

    @property
    def documents(self) -> DataFrame:
        """``rows`` deduplicated by document key, keeping an arbitrary row per document."""
        return self.rows if self.has_unique_ids else self.rows.dropDuplicates(KEY)

    def without(self, keys_df: DataFrame) -> DataFrame:
        """Return the deduplicated table, excluding documents whose keys are in ``keys_df``."""
        return self.documents.join(keys_df.select(KEY), KEY, "left_anti").select(
            "row.*"
        )

    def examples(
        self, labels: DataFrame, label_col: str, max_examples: int
    ) -> tuple[DataFrame, int]:
        """Return the labelled rows as (doc_id, text, label), and the number of labelled ids used.

        At most ``max_examples`` ids are sampled by hash, so their labels can be broadcast and no text is shuffled.
        Labels are 0 or 1. Rows with a null label or id are ignored, and an id with several labels gets the maximum.
        """
        valid_labels_df = (
            labels.selectExpr(
                f"CAST({quoted(self.id_col)} AS BIGINT) AS doc_id",
                f"CAST({quoted(label_col)} AS INT) AS label",
            )
            .filter("doc_id IS NOT NULL AND label IN (0, 1)")
            .groupBy("doc_id")
            .agg(expr("max(label) AS label"))
        )
        n_labelled = valid_labels_df.count()
        sampled_df = (
            valid_labels_df.filter(
                f"pmod(xxhash64(doc_id), {max(n_labelled, 1)}) < {max_examples}"
            )
            .orderBy(xxhash64("doc_id"))
            .limit(max_examples)
        )
        return self.texts.join(broadcast(sampled_df), "doc_id"), min(
            n_labelled, max_examples
        )
