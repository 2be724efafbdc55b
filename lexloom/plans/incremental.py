"""Incrementally annotate a table in monthly batches, writing to a single partitioned output."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexloom import storage
from lexloom.functions.sql import quoted, utc_date
from lexloom.sources.files import write_table
from lexloom.sources.records import as_struct


def monthly_batches(df: DataFrame, time_col: str) -> dict[str, DataFrame]:
    """Split ``df`` by the UTC month of ``time_col`` into batches keyed by yyyy-MM, oldest first.

    Each batch is a plain range filter, so predicate pushdown skips the files and row groups of other months.
    """
    quoted_col = quoted(time_col)
    months = (
        df.selectExpr(f"trunc({utc_date(quoted_col)}, 'month') AS first_day")
        .distinct()
        .collect()
    )
    if any(row.first_day is None for row in months):
        raise ValueError(f"Rows without {time_col} belong to no batch")

    def filter_month(month_start: date) -> DataFrame:
        next_month = (month_start + timedelta(days=31)).replace(day=1)
        return df.filter(
            f"{quoted_col} >= TIMESTAMP '{month_start} 00:00:00Z' AND {quoted_col} < TIMESTAMP '{next_month} 00:00:00Z'"
        )

    return {
        month_start.isoformat()[:7]: filter_month(month_start)
        for (month_start,) in sorted(months)
    }


@dataclass(frozen=True)
class BatchOutput:
    """A Parquet table with one partition per stored batch."""

    spark: SparkSession
    path: str
    batch_col: str = "batch_month"

    def submit(
        self,
        batch_id: str,
        batch_df: DataFrame,
        annotate: Callable[[DataFrame], DataFrame],
    ) -> bool:
        """Annotate and write a batch unless it is already stored with identical rows. Return whether it was written.

        Writes only this batch's partition, along with a digest of each input row. The partition is overwritten if the
        batch has new rows or an earlier write was interrupted. Raises ``ValueError`` if the batch omits stored rows.
        """
        partition_path = f"{self.path}/{self.batch_col}={batch_id}"
        digests_path = f"{partition_path}/_digests"
        digests_df = batch_df.selectExpr(
            "unhex(md5(to_json(struct(*), map('timeZone', 'UTC')))) AS digest"
        )
        if storage.is_complete(self.spark, digests_path):
            stored_digests_df = self.spark.read.schema(digests_df.schema).parquet(
                storage.escape_glob(digests_path)
            )
            diff_df = digests_df.selectExpr("*", "1 AS n").union(
                stored_digests_df.selectExpr("*", "-1")
            )
            min_diff, max_diff = (
                diff_df.groupBy("digest")
                .agg(F.sum("n").alias("n"))
                .agg(F.min("n"), F.max("n"))
                .first()
            )
            if (min_diff or 0) < 0:
                raise ValueError(
                    f"The batch {batch_id} lacks rows that were stored with it before; submit it whole"
                )
            if not max_diff:
                return False
        write_table(annotate(batch_df), partition_path, "parquet")
        return write_table(digests_df, digests_path, "parquet")

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all stored batches. Pass a full or partial ``schema`` to allow reading before any batch exists."""
        storage.make_folder(self.spark, self.path)
        reader = self.spark.read
        quoted_col = quoted(self.batch_col)
        if schema is not None:
            reader = reader.schema(
                StructType([*as_struct(schema)]).add(self.batch_col, "string")
            )
        stored_df = reader.parquet(storage.escape_glob(self.path))
        return stored_df.selectExpr(
            f"* EXCEPT ({quoted_col})", f"CAST({quoted_col} AS STRING) AS {quoted_col}"
        )
