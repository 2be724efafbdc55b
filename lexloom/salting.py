"""Salted joins that mitigate data skew caused by hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, expr

from lexloom.functions.sql import inline_table

_BUCKETS_PER_PARTITION = 4
_MIN_BUCKET_ROWS = 32


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(counts: DataFrame, key_hash: str) -> list[tuple[int, int]]:
    """Return (key hash, number of salts) for each key whose row count exceeds the bucket size.

    There are ``_BUCKETS_PER_PARTITION`` buckets per shuffle partition, which bounds the size of the result.
    """
    n_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(counts)
    totals = counts.groupBy(expr(f"{key_hash} AS key_hash")).agg(
        expr("sum(count) AS n")
    )
    bucket_size = totals.selectExpr(
        f"greatest(sum(n) / {n_buckets}, {_MIN_BUCKET_ROWS})"
    ).scalar()
    return (
        totals.select("key_hash", ceil(col("n") / bucket_size).alias("n_salts"))
        .filter("n_salts > 1")
        .collect()
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    condition: str = "true",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their rows across tasks.

    Key frequencies are computed first, unless ``counts`` provides the join keys with a ``count`` column. Only the
    hot-key rows of ``table`` are replicated. The salt is a hash of the ``spread_by`` columns, so it is
    deterministic across task retries.
    """
    join_keys = list(on)
    key_hash = f"xxhash64({', '.join(on)})"
    if hot_keys := find_hot_keys(
        rows.selectExpr(*on, "1 AS count") if counts is None else counts, key_hash
    ):
        salt_counts = broadcast(
            rows.sparkSession.sql(
                inline_table(hot_keys, _key_hash="bigint", _n_salts="bigint")
            )
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = df.join(salt_counts, expr(f"{key_hash} = _key_hash"), "left")
            return joined_df.selectExpr("*", f"{salt_expr} AS _salt").drop(
                "_key_hash", "_n_salts"
            )

        rows = add_salt(
            rows, f"pmod(xxhash64({', '.join(spread_by)}), coalesce(_n_salts, 1))"
        )
        table = add_salt(table, "explode(sequence(0L, coalesce(_n_salts, 1) - 1))")
        join_keys.append("_salt")
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    join_expr = " AND ".join(
        [*(f"{key} = {alias}" for key, alias in key_aliases.items()), f"({condition})"]
    )
    return rows.join(table.withColumnsRenamed(key_aliases), expr(join_expr), how).drop(
        "_salt", *key_aliases.values()
    )
