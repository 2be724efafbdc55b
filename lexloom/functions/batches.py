"""Arrow batch functions and helpers for working with list arrays."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lexloom

# Pickle helper functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(lexloom)

# A token takes hundreds of bytes once it is embedded, so batches are processed in slices.
SLICE_BYTES = 1 << 20
# Each UDF call in a plan gets its own Python worker per core, so calls use even smaller slices.
CALL_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class BatchCall:
    """A function over Arrow list arrays, paired with the SQL array expressions that supply its arguments.

    Calls chained with ``then`` are fused into one Arrow UDF, so large intermediate values such as token
    vectors are never serialized back to the JVM. If ``function`` is None, the single argument is passed through.
    """

    function: Callable[..., pa.Array] | None
    arguments: tuple[str, ...]
    return_type: str

    def then(
        self, function: Callable[..., pa.Array], return_type: str, *arguments: str
    ) -> "BatchCall":
        """Return a call that applies ``function`` to this call's result and any additional ``arguments``."""
        inner = self.function
        n_inner_args = len(self.arguments)

        def chained(*arrays: pa.Array) -> pa.Array:
            return function(inner(*arrays[:n_inner_args]), *arrays[n_inner_args:])

        return BatchCall(
            chained if inner else function, self.arguments + arguments, return_type
        )

    def add_to(self, df: DataFrame, name: str) -> DataFrame:
        """Return ``df`` with the result of this call added as column ``name``."""
        function = self.function
        if function is None:
            return df.selectExpr("*", f"{self.arguments[0]} AS {name}")

        def batch_call(*arrays: pa.Array) -> pa.Array:
            result = pa.concat_arrays(
                [function(*slices) for slices in iter_slices(arrays, CALL_SLICE_BYTES)]
            )
            # Workers are reused, so each worker's Arrow memory pool would otherwise stay at its peak size.
            pa.default_memory_pool().release_unused()
            return result

        # Exploding a single-element array isolates the UDF in its own plan node. In a plain projection, Spark
        # would collapse it into the surrounding lambdas and then either re-evaluate it or fail to plan it.
        arg_columns = {
            f"{name}argument{i}": sql for i, sql in enumerate(self.arguments)
        }
        result = arrow_udf(batch_call, self.return_type)(*map(expr, arg_columns))
        return (
            df.selectExpr(
                "*", *(f"{sql} AS {column}" for column, sql in arg_columns.items())
            )
            .withColumn(name, explode(F.array(result)))
            .drop(*arg_columns)
        )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def iter_slices(
    arrays: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield aligned slices of equal-length arrays, about ``slice_bytes`` at a time."""
    n_rows = len(arrays[0])
    n_bytes = sum(array.nbytes for array in arrays)
    rows_per_slice = max(1, n_rows * slice_bytes // max(n_bytes, 1))
    for offset in range(0, n_rows, rows_per_slice):
        yield [array.slice(offset, rows_per_slice) for array in arrays]


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    return np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def run_starts(lists: pa.Array) -> np.ndarray:
    """Flag each element of the integer lists that is first in its list or differs from the previous element."""
    values = lists.flatten().fill_null(-1).to_numpy()
    sizes = list_lengths(lists)
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    is_start[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    return is_start


def search_sorted(keys: pa.Array, sorted_keys: pa.Array) -> pa.Array:
    """Return the index of each key in ``sorted_keys``, or null if it is not found.

    Uses binary search because ``index_in`` would rescan all of ``sorted_keys`` for every batch.
    """
    if not len(sorted_keys):
        return pa.nulls(len(keys), pa.int64())
    indices = np.zeros(len(keys), dtype=np.int64)
    step = 1 << len(sorted_keys).bit_length()
    while step := step // 2:
        probes = np.minimum(indices + step, len(sorted_keys) - 1)
        indices = np.where(
            pc.less_equal(sorted_keys.take(probes), keys), probes, indices
        )
    return pc.if_else(pc.equal(sorted_keys.take(indices), keys), indices, None)


def map_distinct(lists: pa.Array, function: Callable[[str], str]) -> pa.ListArray:
    """Apply ``function`` to every string in ``lists``, calling it only once per distinct value."""
    encoded = lists.flatten().dictionary_encode()
    mapped = pa.array(map(function, encoded.dictionary.to_pylist()), pa.string())
    return to_list_array(mapped.take(encoded.indices), list_lengths(lists))
