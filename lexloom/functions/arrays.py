"""Spark SQL expressions for parallel arrays. Arguments and return values are SQL strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lexloom.functions.sql import let, quoted

_MIN_BLOCK_SIZE = 24


def running_totals(numbers: str, start: str = "0") -> str:
    """Return the inclusive cumulative sum of ``numbers``, offset by ``start``.

    Appending to an array copies it each time, so the input is split into small blocks, and each
    block starts from the total of the preceding blocks.
    """

    def prefix_sums(initial: str, values: str) -> str:
        merge_expr = "(_totals, _value) -> array_append(_totals, element_at(_totals, -1) + _value)"
        return f"aggregate({values}, array({initial}), {merge_expr})"

    block_sums = "transform(_blocks, _block -> aggregate(_block, 0, (_sum, _value) -> _sum + _value))"
    multi_block = let(
        f"flatten(transform(_blocks, (_block, _i) -> slice({prefix_sums('_starts[_i]', '_block')}, 2, _width)))",
        _width=f"greatest({_MIN_BLOCK_SIZE}, CAST(cbrt(size(_numbers)) AS INT))",
        _blocks="transform(sequence(1, size(_numbers), _width), _first -> slice(_numbers, _first, _width))",
        _starts=prefix_sums("_start", block_sums),
    )
    single_block = f"slice({prefix_sums('_start', '_numbers')}, 2, {_MIN_BLOCK_SIZE})"
    return let(
        f"if(size(_numbers) <= {_MIN_BLOCK_SIZE}, {single_block}, {multi_block})",
        _start=start,
        _numbers=numbers,
    )


def positions(values: str) -> str:
    """Return the zero-based index of each element of ``values``."""
    return f"transform({values}, (_value, _position) -> _position)"


def take_at(values: str, indexes: str) -> str:
    """Return the elements of ``values`` at the zero-based ``indexes``, with null for any index out of bounds."""
    return let(
        "transform(_indexes, _index -> get(_values, _index))",
        _indexes=indexes,
        _values=values,
    )


def keep(values: str, mask: str) -> str:
    """Filter ``values`` by a boolean ``mask``."""
    return let(
        "filter(_kept, (_value, _index) -> _flags[_index])", _kept=values, _flags=mask
    )


def replace_at(values: str, indexes: str, replacements: str) -> str:
    """Replace the elements of ``values`` at ``indexes``, which must be in ascending order."""
    segment_start = "coalesce(get(_indexes, _n - 1) + 1, 0)"
    segment = f"array_append(slice(_values, {segment_start} + 1, _indexes[_n] - {segment_start}), _new)"
    tail = "slice(_values, coalesce(array_max(_indexes) + 2, 1), size(_values))"
    return let(
        f"concat(flatten(transform({replacements}, (_new, _n) -> {segment})), {tail})",
        _values=values,
        _indexes=indexes,
    )


def repeat_per_group(values: str, groups: str) -> str:
    """Repeat each element of ``values`` once per element of the corresponding array in ``groups``."""
    return f"flatten(zip_with({values}, {groups}, (_value, _group) -> array_repeat(_value, size(_group))))"


def sizes(groups: str) -> str:
    """Return the length of each array in ``groups``."""
    return f"transform({groups}, _group -> size(_group))"


def regroup(values: str, group_sizes: str) -> str:
    """Split ``values`` into consecutive arrays of the given sizes; the inverse of ``flatten``."""
    return let(
        f"zip_with(_sizes, {running_totals('_sizes')}, (_size, _end) -> slice(_flat, _end - _size + 1, _size))",
        _flat=values,
        _sizes=group_sizes,
    )


def unnest(
    df: DataFrame, passthrough_cols: Sequence[str], position_col: str, /, **arrays: str
) -> DataFrame:
    """Explode the named arrays in parallel into one row per position, padding shorter arrays with null.

    Uses an outer explode followed by a filter. For an inner explode, Spark infers a non-empty
    filter and pushes it down to the scan, which would evaluate every array twice.
    """
    quoted_cols = [quoted(name) for name in passthrough_cols]
    aliases = {f"_array{i}": name for i, name in enumerate(arrays)}
    return (
        df.selectExpr(
            *quoted_cols,
            *(f"{arrays[name]} AS {alias}" for alias, name in aliases.items()),
        )
        .selectExpr(
            *quoted_cols,
            f"posexplode_outer(arrays_zip({', '.join(aliases)})) AS (_position, _item)",
        )
        .filter("_position IS NOT NULL")
        .selectExpr(
            *quoted_cols,
            f"_position AS {quoted(position_col)}",
            *(f"_item.{alias} AS {quoted(name)}" for alias, name in aliases.items()),
        )
    )
