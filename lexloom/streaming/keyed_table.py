"""A Parquet table with one current row per key, maintained by streaming upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lexloom import storage
from lexloom.aggregates import top_n_per_group
from lexloom.functions.sql import quoted

_BATCH_ID_COL = "changed_in_batch"
_SNAPSHOT_MARKER = "_SNAPSHOT"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that resolves each key to its latest row.

    Each batch writes only its changed rows to its own partition. Every ``snapshot_every`` batches, a full snapshot
    is written instead, so a read never merges more than that many partitions. ``n_partitions`` sets the number of
    state store partitions for the stream that writes to the table.
    """

    spark: SparkSession
    path: str
    key: str
    n_partitions: int = 256
    snapshot_every: int = 32

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of ``changes_df``. Idempotent per ``batch_id``, so it is safe to use in ``foreachBatch``."""
        prior_ids = self._batches_to_merge(before=batch_id)
        if len(prior_ids) < self.snapshot_every:
            changes_df.write.parquet(self._folder(batch_id), "overwrite")
        else:
            versions_df = self._versions(prior_ids).unionByName(
                changes_df.selectExpr("*", f"{batch_id} AS {_BATCH_ID_COL}")
            )
            self._latest(versions_df).write.parquet(self._folder(batch_id), "overwrite")
            storage.write_bytes(
                self.spark, f"{self._folder(batch_id)}/{_SNAPSHOT_MARKER}", b""
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key as of the last completed batch."""
        return self._latest(self._versions(self._batches_to_merge(before=float("inf"))))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/rows/{_BATCH_ID_COL}={batch_id}"

    def _batches_to_merge(self, before: float) -> list[int]:
        def list_batches_with_marker(marker: str) -> list[int]:
            paths = storage.glob(
                self.spark,
                f"{storage.escape_glob(self.path)}/rows/{_BATCH_ID_COL}=*/{marker}",
            )
            batch_ids = (
                int(path.removesuffix(f"/{marker}").rpartition("=")[2])
                for path in paths
            )
            return [batch_id for batch_id in batch_ids if batch_id < before]

        latest_snapshot_id = max(list_batches_with_marker(_SNAPSHOT_MARKER), default=0)
        return [
            batch_id
            for batch_id in list_batches_with_marker("_SUCCESS")
            if batch_id >= latest_snapshot_id
        ]

    def _versions(self, batch_ids: list[int]) -> DataFrame:
        paths = (storage.escape_glob(self._folder(batch_id)) for batch_id in batch_ids)
        return self.spark.read.option("basePath", f"{self.path}/rows").parquet(*paths)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            versions_df, [quoted(self.key)], f"{_BATCH_ID_COL} DESC", 1, "_rank"
        ).drop("_rank", _BATCH_ID_COL)
