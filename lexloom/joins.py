"""Joins and lookups against model tables of any size.

The strategy depends on the table's measured size. Tables under ``spark.lexloom.broadcastBytes`` are
broadcast to avoid shuffling the input rows. Larger tables use a salted join to handle skew, because a
few words make up a large share of any corpus. Both strategies give the same result.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FloatType,
    IntegerType,
    StringType,
    StructType,
)

from lexloom.annotations import AnnotationFrame
from lexloom.functions.batches import (
    BatchCall,
    to_list_array,
    list_lengths,
    search_sorted,
)
from lexloom.functions.sql import quoted
from lexloom.salting import salted_join

BROADCAST_SETTING = "spark.lexloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 << 20

_FIELD_OVERHEAD_BYTES = 8
# Size of a broadcast join's hash table relative to the raw size of its values.
_HASH_TABLE_GROWTH = 4
_SUFFIX_CHARS = 3

Join = Callable[[DataFrame, DataFrame, Sequence[str], Sequence[str], str], DataFrame]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold: the maximum bytes of model data to hold in one process."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: DataFrame, size_factor: int = 1) -> bool:
    """Check whether the table's measured size times ``size_factor`` is below the broadcast threshold."""
    return value_bytes(table) * size_factor < broadcast_limit(table.sparkSession)


def value_bytes(table: DataFrame) -> int:
    """Compute the total uncompressed size of the table's values in bytes."""
    return table.selectExpr(f"coalesce(sum({row_bytes(table)}), 0)").first()[0]


def row_bytes(table: DataFrame) -> str:
    """Build a SQL expression for the size of a row's values in bytes."""
    sizes = (
        f"{_FIELD_OVERHEAD_BYTES}L + {_byte_size_sql(quoted(column.name), column.dataType)}"
        for column in table.schema
    )
    return " + ".join(sizes) or "0"


def _byte_size_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_sql(f"{value}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_size = _byte_size_sql("element", data_type.elementType)
        if element_size.isdigit():
            return f"{element_size}L * greatest(size({value}), 0)"
        return f"coalesce(aggregate({value}, 0L, (total, element) -> total + 4 + {element_size}), 0)"
    return "4" if isinstance(data_type, (FloatType, IntegerType)) else "8"


def _broadcast_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    return rows.join(F.broadcast(table), list(on), how)


def choose_join_strategy(table: DataFrame) -> Join:
    """Choose a join function for tables up to this size. It takes the same arguments as ``salted_join``."""
    return _broadcast_join if fits_broadcast(table, _HASH_TABLE_GROWTH) else salted_join


class Lookup:
    """A two-column lookup table (unique string key, value) that is sized and broadcast at most once.

    When a stage uses ``n_tables`` lookups at once, they share the broadcast threshold equally.
    """

    def __init__(self, table: DataFrame, n_tables: int = 1):
        self.table = table.toDF("key", "value").filter("key IS NOT NULL")
        self._n_tables = n_tables

    @cached_property
    def _copy(self) -> Broadcast | None:
        if not fits_broadcast(self.table, self._n_tables):
            return None
        columns = [
            column.combine_chunks()
            for column in self.table.toArrow().sort_by("key").columns
        ]
        return self.table.sparkSession.sparkContext.broadcast(columns)

    def values(
        self, frame: AnnotationFrame, keys: str, batch_keys: BatchCall | None = None
    ) -> BatchCall:
        """Look up each string in the array ``keys``, returning null for missing keys.

        ``batch_keys`` optionally derives the same keys from less data when the lookup runs within the batch.
        """
        broadcast = self._copy
        find_positions = self._positions
        return_type = ArrayType(self.table.schema["value"].dataType).simpleString()
        if broadcast is None:
            return BatchCall(
                None, (frame.define_by_join(keys, self._joined),), return_type
            )

        def lookup_in_broadcast(key_lists: pa.Array) -> pa.Array:
            table_keys, table_values = broadcast.value
            encoded_keys = key_lists.flatten().dictionary_encode()
            positions = find_positions(encoded_keys.dictionary, table_keys).take(
                encoded_keys.indices
            )
            return to_list_array(table_values.take(positions), list_lengths(key_lists))

        return (batch_keys or BatchCall(None, (keys,), "array<string>")).then(
            lookup_in_broadcast, return_type
        )

    @staticmethod
    def _positions(keys: pa.Array, table_keys: pa.Array) -> pa.Array:
        return search_sorted(keys, table_keys)

    def _joined(self, keys_df: DataFrame) -> DataFrame:
        return salted_join(keys_df, self.table, ["key"], ["row_id"])


class SuffixLookup(Lookup):
    """A lookup that falls back to a word's suffix (``ending_key``) when the word has no entry."""

    @staticmethod
    def ending_key(word: str) -> str:
        """Build SQL for the suffix key of ``word``. A leading space prevents collisions with whole words."""
        return f"concat(' ', substring({word}, -{_SUFFIX_CHARS}))"

    @staticmethod
    def _positions(keys: pa.Array, table_keys: pa.Array) -> pa.Array:
        suffix_keys = pc.binary_join_element_wise(
            "", pc.utf8_slice_codeunits(keys, -_SUFFIX_CHARS), " "
        )
        return pc.coalesce(
            search_sorted(keys, table_keys), search_sorted(suffix_keys, table_keys)
        )

    def _joined(self, keys_df: DataFrame) -> DataFrame:
        suffixes_df = self.table.filter("startswith(key, ' ')").toDF(
            "ending", "by_ending"
        )
        word_values_df = (
            super()
            ._joined(keys_df)
            .selectExpr("*", f"{self.ending_key('key')} AS ending")
        )
        joined_df = salted_join(word_values_df, suffixes_df, ["ending"], ["row_id"])
        return joined_df.selectExpr(
            "row_id", "position", "coalesce(value, by_ending) AS value"
        )
