"""Running sums and maxima over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, zeroifnull

_PARTS_PER_SECTION = 64


def exclusive_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    part_col: str,
    order_cols: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add a ``<name>_before`` column for each of ``sums`` and ``maxima``, aggregating the group's preceding rows.

    Rows are ordered by ``part_col``, a numeric column that splits a group into moderately sized ranges, and then by
    ``order_cols``. Each range is scanned independently and combined with the carry from preceding ranges. Range totals
    are scanned in sections the same way, so the group-wide scan only needs one row per section in a single task. For
    the first row of a group, sums are 0 and maxima are null.
    """
    aggregates = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    prefix_cols = [f"{name}_before" for name in aggregates]

    def compute_totals(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*group_cols, *keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
        )

    def scan_within(
        rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Combine each row's carry with the aggregate of preceding rows that have the same group and ``keys``."""
        window = (
            Window.partitionBy(*group_cols, *keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        columns = [
            zeroifnull(f"{name}_before") + zeroifnull(F.sum(name).over(window))
            for name in sums
        ]
        columns += [
            greatest(f"{name}_before", F.max(name).over(window)) for name in maxima
        ]
        return rows.withColumns(dict(zip(prefix_cols, columns)))

    def join_carry(rows: DataFrame, carry_df: DataFrame, key: str) -> DataFrame:
        return rows.join(
            carry_df.select(*group_cols, key, *prefix_cols), [*group_cols, key]
        )

    parts = compute_totals(df, part_col).withColumn(
        "_section", expr(f"{part_col} DIV {_PARTS_PER_SECTION}")
    )
    initial_carry = {
        f"{name}_before": lit(0 if name in sums else None) for name in aggregates
    }
    sections = scan_within(
        compute_totals(parts, "_section").withColumns(initial_carry), [], ["_section"]
    )
    parts = scan_within(
        join_carry(parts, sections, "_section"), ["_section"], [part_col]
    )
    return scan_within(join_carry(df, parts, part_col), [part_col], order_cols)
