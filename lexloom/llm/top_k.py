"""Exact top-k search by inner product, with block-max pruning (Mallia et al. 2024).

Each vector component is treated as a term. Candidates are split into blocks of consecutive documents, and each block
stores the maximum and minimum of every term alongside a forward index of its vectors. Summing a query's weights times
those extremes gives an upper bound on every score in the block. Blocks are scored in descending order of upper bound,
until the next bound falls below the current k-th best score.

Neither input has to be small. Candidates are indexed in shards and queries are grouped into batches, both of bounded
size. Each (shard, batch) pair is searched within one task, which emits only the pair's top k results per query.
"""

import io
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, floor, forall, lit, transform, when

from lexloom import storage
from lexloom.aggregates import top_n_per_group
from lexloom.functions.batches import list_lengths
from lexloom.functions.sql import quoted
from lexloom.salting import get_shuffle_partitions

_BLOCK_PAIRS_PER_TASK = 32
# Sized so that the blocks being scored at the same time fit in the CPU cache.
_VALUES_PER_BATCH = 1 << 18


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null or non-finite."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_size: int = 32,
    shard_size: int = 8192,
    batch_size: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's ``k`` candidates with the highest inner product.

    Vectors hold integers, and shorter ones are zero-padded. Ties go to the smaller id, ranks start at 1, and a query
    with fewer than ``k`` candidates returns all of them. Rows with a null id, vector or component are dropped. Rows
    are deduplicated by id, keeping the smallest vector. Other columns are ignored, and the result is empty if either
    input is. A result that overflows a 64-bit integer raises an error. The size parameters only affect performance.
    """
    if k < 1:
        raise ValueError("k must be positive")
    shards, n_shards = _pack_vectors(
        _vectors(candidates, id_col, vector_col),
        shard_size,
        lambda *arrays: BlockIndex.build(*arrays, block_size),
    )
    batches, n_batches = _pack_vectors(
        _vectors(queries, id_col, vector_col), batch_size, lambda *arrays: arrays
    )
    n_tasks = max(
        get_shuffle_partitions(candidates),
        math.ceil(n_shards * n_batches / _BLOCK_PAIRS_PER_TASK),
    )
    shards = shards.selectExpr(
        "part AS shard",
        f"explode(sequence(0, {n_batches - 1})) AS batch",
        "arrays AS index",
    )
    batches = batches.selectExpr(
        f"explode(sequence(0, {n_shards - 1})) AS shard",
        "part AS batch",
        "arrays AS asked",
    )
    join_key = ["shard", "batch"]
    pairs = shards.repartition(n_tasks, *join_key).join(
        batches.repartition(n_tasks, *join_key).hint("merge"), join_key
    )

    def search_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for index, query_batch in zip(record_batch["index"], record_batch["asked"]):
                index, (ids, vectors) = BlockIndex(*_unpack(index)), _unpack(
                    query_batch
                )
                result = index.search(ids, vectors, k, exclude_self)
                yield pa.record_batch(
                    {
                        "query_id": result.query_ids,
                        "vec_id": result.ids,
                        "score": result.scores,
                    }
                )

    hits = pairs.select("index", "asked").mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = top_n_per_group(hits, ["query_id"], "score DESC, vec_id", k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


class TopKResult(NamedTuple):
    """Unordered top-k candidates for a batch of queries, and the number of blocks scored."""

    query_ids: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    n_blocks_scored: int


class BlockIndex(NamedTuple):
    """Block-max index of one candidate shard. ``places`` maps (block, slot) to a position in the sorted ``ids``."""

    ids: np.ndarray
    places: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, block_size: int
    ) -> "BlockIndex":
        """Build the index, clustering vectors by their largest-magnitude term to tighten the block bounds."""
        dominant_terms = np.abs(vectors.astype(float)).argmax(axis=1)
        order = np.lexsort(
            (vectors[np.arange(len(ids)), dominant_terms], dominant_terms)
        )
        n_padding = -len(ids) % block_size
        positions = np.pad(order, (0, n_padding), constant_values=len(ids)).reshape(
            -1, block_size
        )
        forward = vectors[np.pad(order, (0, n_padding), "edge")].reshape(
            *positions.shape, -1
        )
        return cls(
            ids,
            positions.astype(np.int32),
            forward,
            forward.max(axis=1),
            forward.min(axis=1),
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, exclude_self: bool
    ) -> TopKResult:
        n_dims = min(queries.shape[1], self.forward.shape[2])
        n_ids = len(self.ids)
        score_limit = _max_abs(queries) * _max_abs(self.forward) * n_dims + 1
        score_dtype, key_dtype = _select_exact_dtypes(score_limit, n_ids)
        queries, forward, maxima, minima = (
            values[..., :n_dims].astype(score_dtype)
            for values in (queries, self.forward, self.maxima, self.minima)
        )
        # A sort key packs the score and tie-breaker into one integer. Every valid key is greater than `sentinel`.
        sentinel = -(score_limit + 1) * n_ids
        top_keys = np.full((len(queries), min(k, n_ids)), sentinel, key_dtype)
        self_pos = np.searchsorted(self.ids, query_ids)
        self_pos[~(exclude_self & np.isin(query_ids, self.ids))] = n_ids
        n_scored = 0
        step = max(1, _VALUES_PER_BATCH // forward[0].size)
        for start in range(0, len(queries), step):
            weights, best, excluded = (
                values[start : start + step] for values in (queries, top_keys, self_pos)
            )
            upper_bounds = (
                np.maximum(weights, 0) @ maxima.T + np.minimum(weights, 0) @ minima.T
            )
            active = np.arange(len(weights))
            for blocks in np.argsort(-upper_bounds, axis=1).T:
                active = active[
                    upper_bounds[active, blocks[active]] >= best[active, 0] // n_ids
                ]
                if not len(active):
                    break
                n_scored += len(active)
                scores = (forward[blocks[active]] @ weights[active, :, None])[
                    ..., 0
                ].astype(key_dtype)
                pos = self.places[blocks[active]]
                keys = scores * n_ids + (n_ids - 1 - pos)
                keys[(pos == n_ids) | (pos == excluded[active, None])] = sentinel
                better = keys.max(axis=1) > best[active, 0]
                best[active[better]] = np.sort(
                    np.hstack([best[active[better]], keys[better]])
                )[:, -best.shape[1] :]
        is_valid = top_keys > sentinel
        keys = top_keys[is_valid]
        pos = (n_ids - 1 - keys % n_ids).astype(np.int64)
        return TopKResult(
            query_ids[np.nonzero(is_valid)[0]],
            self.ids[pos],
            (keys // n_ids).astype(np.int64),
            n_scored,
        )


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def _select_exact_dtypes(score_limit: int, n_ids: int) -> tuple[type, type]:
    """Return the fastest dtypes that represent scores and sort keys exactly."""
    if score_limit >= 2**53 or (score_limit + 2) * n_ids >= 2**63:
        return object, object
    return np.float32 if score_limit < 2**24 else np.float64, np.int64


def _vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    columns = (
        f"CAST({quoted(id_col)} AS BIGINT) AS id",
        f"CAST({quoted(vector_col)} AS ARRAY<BIGINT>) AS vector",
    )
    return storage.materialize(
        df.selectExpr(*columns)
        .filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("id")
        .agg(expr("min(vector) AS vector"))
    )


def _pack_vectors(
    vectors: DataFrame, bucket_size: int, build_arrays: Callable[..., tuple]
) -> tuple[DataFrame, int]:
    """Hash vectors into buckets of about ``bucket_size`` rows and serialize each bucket.

    Return a (part, arrays) DataFrame and the bucket count. ``build_arrays`` receives the sorted ids and their vectors.
    """
    n_buckets = max(1, math.ceil(vectors.count() / bucket_size))

    def serialize_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("id")
        lists = bucket["vector"].combine_chunks()
        lengths = list_lengths(lists)
        values = lists.flatten().to_numpy()
        min_dtype = np.min_scalar_type(
            min(values.min(initial=-1), -1 - values.max(initial=0))
        )
        matrix = np.zeros((len(lengths), max(lengths.max(), 1)), min_dtype)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
        buffer = io.BytesIO()
        np.savez(buffer, *build_arrays(bucket["id"].to_numpy(), matrix))
        return pa.table({"part": bucket["part"][:1], "arrays": [buffer.getvalue()]})

    buckets = vectors.selectExpr(
        "*", f"pmod(hash(id, 'part'), {n_buckets}) AS part"
    ).groupBy("part")
    return buckets.applyInArrow(serialize_bucket, "part int, arrays binary"), n_buckets


def _unpack(arrays: pa.Scalar) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(arrays.as_py())).values())
