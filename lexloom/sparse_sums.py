"""Sum sparse vectors across blocks of rows, returning to each block only the sums for its own keys.

Keys are uniformly distributed 64-bit hashes, range-partitioned into shards. Keys are deduplicated within each block,
so frequent keys do not cause skew. Keys and values are shuffled as packed arrays, one row per block and shard.
The keys are shuffled only once and reused for every vector that is aggregated over them.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PARTS_SCHEMA = "block int, shard int, values binary"


def shard_values(
    block_id: int, keys: np.ndarray, values: np.ndarray, n_shards: int
) -> pa.Table:
    """Split a block's ``values`` by key range into ``PARTS_SCHEMA`` rows.

    ``keys`` must be unsigned and sorted. ``values`` may be the keys themselves.
    """
    shard_ids, sizes = np.unique((keys >> 32) * n_shards >> 32, return_counts=True)
    id_columns = np.full(len(shard_ids), block_id, np.int32), shard_ids.astype(np.int32)
    return pa.table(
        [*id_columns, _pack_values(values, sizes)], ["block", "shard", "values"]
    )


def sum_by_key(values_df: DataFrame, keys_df: DataFrame, n_shards: int) -> DataFrame:
    """Replace each value in ``values_df`` with the sum for its key across all blocks.

    Both inputs and the result use ``PARTS_SCHEMA``, and ``keys_df`` must already be partitioned by ``shard``.
    Values must be non-negative, because a sum's sign bit flags that the key also occurs in an earlier block.
    """

    def sum_shard(key_table: pa.Table, value_table: pa.Table) -> pa.Table:
        key_table = key_table.sort_by("block")
        value_table = value_table.sort_by("block")
        key_indices = (
            pa.array(_unpack_values(key_table["values"], np.uint64))
            .dictionary_encode()
            .indices.to_numpy()
        )
        sums = np.bincount(
            key_indices, _unpack_values(value_table["values"], np.float64)
        )[key_indices]
        # Dictionary indices are assigned in order of first occurrence, so repeated keys never raise the running max.
        sums[np.diff(np.maximum.accumulate(key_indices), prepend=-1) == 0] *= -1
        sizes = pc.binary_length(value_table["values"]).to_numpy() // sums.itemsize
        return value_table.select(["block", "shard"]).append_column(
            "values", _pack_values(sums, sizes)
        )

    values_by_shard = values_df.repartitionById(n_shards, "shard").groupBy("shard")
    return (
        keys_df.groupBy("shard")
        .cogroup(values_by_shard)
        .applyInArrow(sum_shard, PARTS_SCHEMA)
    )


def unpack_sums(sums: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return one block's sums in sorted key order, and a mask of the keys that first occur in this block."""
    signed_sums = _unpack_values(sums.sort_by("shard")["values"], np.float64)
    return np.abs(signed_sums), ~np.signbit(signed_sums)


def _pack_values(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.array(
        [chunk.tobytes() for chunk in np.split(values, np.cumsum(sizes)[:-1])],
        pa.binary(),
    )


def _unpack_values(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
