"""Distributed aggregations that are robust to data skew."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lexloom.functions.batches import iter_slices

_MAX_COLLECTED_SUMS = 16


def sum_over_batches(df: DataFrame, statistic: Callable[..., np.ndarray]) -> np.ndarray:
    """Sum a fixed-size ``statistic`` over the batches of ``df``, passing it the columns as Arrow arrays.

    Each task computes a partial sum. Partial sums are merged by tree aggregation, so no process
    receives more than about sixteen of them. Empty input returns a scalar 0.
    """

    def sum_and_serialize(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        buffer = io.BytesIO()
        np.save(buffer, sum(arrays))
        yield pa.record_batch({"total": [buffer.getvalue()]})

    def deserialize(totals: pa.Array) -> Iterator[np.ndarray]:
        return (np.load(io.BytesIO(total.as_py())) for total in totals)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_and_serialize(
            statistic(*columns)
            for batch in batches
            for columns in iter_slices(batch.columns)
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sum_and_serialize(
            partial_sum
            for batch in batches
            for partial_sum in deserialize(batch["total"])
        )

    partial_sums = df.mapInArrow(sum_partition, "total binary")
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > _MAX_COLLECTED_SUMS:
        n_partitions = math.ceil(n_partitions / _MAX_COLLECTED_SUMS)
        partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
            merge_partial_sums, "total binary"
        )
    return np.asarray(sum(deserialize(partial_sums.toArrow()["total"])))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per group by the SQL ``order_by``, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so even a heavily skewed group
    shuffles at most ``limit`` rows per task.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_col}",
    )
    return ranked.filter(f"{rank_col} <= {limit}")


def exact_median(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return (key, median) for an integer column, averaging the two middle values for even-sized groups.

    Avoids sorting entire groups. Values are counted in narrow log-scale buckets (a few thousand
    at most), and only the values in the buckets around the median are sorted.
    """
    counts = (
        df.groupBy(key_col, expr(f"{value_col} AS value"))
        .agg(expr("count(*) AS n"))
        .selectExpr("*", "floor(signum(value) * 100 * log1p(abs(value))) AS band")
    )
    median_buckets = (
        counts.groupBy(key_col, "band")
        .agg(expr("sum(n) AS in_band"))
        .selectExpr(
            "*",
            f"sum(in_band) OVER (PARTITION BY {key_col} ORDER BY band) - in_band AS below_band",
            f"sum(in_band) OVER (PARTITION BY {key_col}) AS total",
        )
        .filter("2 * below_band <= total AND 2 * (below_band + in_band) >= total")
    )
    return (
        counts.join(median_buckets, [key_col, "band"])
        .selectExpr(
            "*",
            f"below_band + sum(n) OVER (PARTITION BY {key_col}, band ORDER BY value) - n AS below",
        )
        .filter("2 * below <= total AND 2 * (below + n) >= total")
        .groupBy(key_col)
        .agg(expr("avg(value) AS median"))
    )
