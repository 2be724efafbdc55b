"""Group seed occurrences by seed, shuffling packed arrays instead of one row per occurrence.

Seeds are uniformly distributed 64-bit hashes, range-partitioned into shards. The few hot seeds are spread across all
shards by document hash, so that shard size does not depend on the corpus.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lexloom.llm.words import mixed

_SEEDS_PER_SHARD = 1 << 19
# A seed is hot if its occurrences would exceed this fraction of a shard.
_HOT_SHARE = 1 / 4
# Sample one in this many documents to detect hot seeds. This only affects partitioning, never the results.
_DOWNSAMPLE_FACTOR = 16

# Maps batches of documents to batches of (id, variant, seed) plus any additional columns.
SeedExtractor = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Shard:
    """The occurrences of a shard's hot or duplicated seeds, grouped by seed."""

    def __init__(self, occurrences: pa.Table, hot: np.ndarray):
        seeds = occurrences["seed"].to_numpy()
        order = np.argsort(seeds)
        is_repeat = np.diff(seeds := seeds[order]) == 0
        keep_indices = np.flatnonzero(
            np.append(is_repeat, False)
            | np.append(False, is_repeat)
            | np.isin(seeds, hot)
        )
        self._occurrences = occurrences
        self._rows = order[keep_indices]
        seeds = seeds[keep_indices]
        self._firsts = np.flatnonzero(np.append(True, ~is_repeat)[keep_indices])
        self._sizes = np.diff(self._firsts, append=len(keep_indices))
        self.n_alike = np.repeat(self._sizes, self._sizes)
        self.is_hot = np.isin(seeds, hot)
        self.hot_seeds = pa.array(seeds, mask=~self.is_hot)

    def __getitem__(self, column: str) -> np.ndarray:
        return self._occurrences[column].to_numpy()[self._rows]

    def over_seed(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` per seed with ``operation`` and repeat the result for each occurrence of that seed."""
        return np.repeat(operation.reduceat(values, self._firsts), self._sizes)

    @property
    def may_be_later(self) -> np.ndarray:
        """Boolean mask of the occurrences whose seed may also appear in an earlier document."""
        ids, variants = self["id"], self["variant"]
        has_variants = self.over_seed(np.minimum, variants) != self.over_seed(
            np.maximum, variants
        )
        return (ids > self.over_seed(np.minimum, ids)) | has_variants


def document_hashes(batch: pa.RecordBatch) -> np.ndarray:
    """Return a 64-bit hash of each row's id and variant."""
    ids, variants = (
        batch[name].to_numpy().view(np.uint64) for name in ("id", "variant")
    )
    return mixed(mixed(ids) + variants)


def map_shards(
    documents: DataFrame,
    extract_seeds: SeedExtractor,
    n_seeds: float,
    shard_fn: Callable[[Shard], pa.Table],
    schema: str,
) -> DataFrame:
    """Shard the documents' seeds and apply ``shard_fn`` to each shard. ``n_seeds`` is the estimated seed count."""
    n_shards = max(math.ceil(n_seeds / _SEEDS_PER_SHARD), 1)
    hot_seeds = (
        _detect_hot_seeds(documents, extract_seeds)
        if n_shards > 1
        else np.zeros(0, np.int64)
    )

    def partition_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, extract_seeds(batches)):
            shard_keys = batch["seed"].to_numpy().view(np.uint64)
            if len(hot_seeds):
                shard_keys = np.where(
                    np.isin(shard_keys.view(np.int64), hot_seeds),
                    document_hashes(batch),
                    shard_keys,
                )
            shard_ids = ((shard_keys >> 32) * n_shards >> 32).astype(
                np.min_scalar_type(n_shards)
            )
            batch, sizes = batch.take(
                np.argsort(shard_ids, kind="stable")
            ), np.bincount(shard_ids)
            nonempty_shards, offsets = np.flatnonzero(sizes), np.cumsum(sizes) - sizes
            parts = [
                _serialize_batch(batch.slice(offsets[shard], sizes[shard]))
                for shard in nonempty_shards
            ]
            yield pa.record_batch(
                {
                    "shard": nonempty_shards.astype(np.int32),
                    "part": pa.array(parts, pa.binary()),
                }
            )

    def process_shard(shard: pa.Table) -> pa.Table:
        # Workers are reused, and Arrow's memory pool would otherwise retain each worker's peak allocation.
        pa.default_memory_pool().release_unused()
        parts = [
            pa.ipc.open_stream(part.as_buffer()).read_next_batch()
            for part in shard["part"]
        ]
        return shard_fn(Shard(pa.Table.from_batches(parts), hot_seeds))

    shards = documents.mapInArrow(
        partition_seeds, "shard int, part binary"
    ).repartitionById(n_shards, "shard")
    return shards.groupBy("shard").applyInArrow(process_shard, schema)


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    with pa.ipc.new_stream(sink := pa.BufferOutputStream(), batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _detect_hot_seeds(documents: DataFrame, extract_seeds: SeedExtractor) -> np.ndarray:
    """Detect hot seeds from a sample of the documents. There are at most a few per shard."""

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in extract_seeds(batches):
            seeds, counts = np.unique(batch["seed"].to_numpy(), return_counts=True)
            yield pa.record_batch({"seed": seeds[counts > 1], "n": counts[counts > 1]})

    sample = documents.filter(f"pmod(hash(id, variant), {_DOWNSAMPLE_FACTOR}) = 0")
    counts = (
        sample.mapInArrow(count_repeats, "seed bigint, n bigint")
        .groupBy("seed")
        .agg(expr("sum(n) AS n"))
    )
    hot_seeds = counts.filter(
        f"n * {_DOWNSAMPLE_FACTOR} > {_SEEDS_PER_SHARD * _HOT_SHARE}"
    )
    return np.array([row.seed for row in hot_seeds.collect()], np.int64)
