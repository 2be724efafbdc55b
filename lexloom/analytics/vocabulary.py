"""Corpus vocabulary statistics: exact counts and sketch-based estimates."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from lexloom.functions import text
from lexloom.functions.arrays import unnest
from lexloom.functions.sql import quoted

_DISTINCT_SKETCH_BITS = 14
_MERGE_TASKS = 256


def explode_with_first_flag(
    df: DataFrame, keep_cols: Sequence[str], array_col: str, output_col: str
) -> DataFrame:
    """Explode an array, setting ``is_first`` on one occurrence of each distinct value per input row.

    Counting the flags gives the number of rows containing a value without shuffling a row ID.
    """
    sorted_df = df.selectExpr(
        *map(quoted, keep_cols), f"sort_array({quoted(array_col)}) AS _ordered"
    )
    lagged = "concat(array(NULL), _ordered)"
    return unnest(
        sorted_df,
        keep_cols,
        "_place",
        _previous=f"slice({lagged}, 1, size(_ordered))",
        **{output_col: "_ordered"},
    ).selectExpr(
        *map(quoted, keep_cols),
        output_col,
        f"NOT ({output_col} <=> _previous) AS is_first",
    )


def term_counts(df: DataFrame, group_col: str, terms_col: str) -> DataFrame:
    """Compute document frequency (``n_documents``) and total count (``n_occurrences``) per group and ``term``."""
    return (
        explode_with_first_flag(df, [group_col], terms_col, "term")
        .groupBy(group_col, "term")
        .agg(
            expr("count_if(is_first) AS n_documents"), expr("count(*) AS n_occurrences")
        )
    )


def remove_stop_words_by_language(counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Drop (lang, term) rows where the term is a stop word in that language.

    Running the anti join after aggregation processes each term once instead of once per occurrence.
    """
    stop_words = lexicon.filter("entry_kind = 'stop'").selectExpr(
        "lang", "lower(form) AS term"
    )
    return counts.join(stop_words, ["lang", "term"], "anti")


def vocabulary_sizes(df: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Return exact row and token counts and an HLL estimate (~1% error) of distinct lowercased tokens per group."""
    tokens = df.selectExpr(
        quoted(group_col),
        f"posexplode_outer({text.tokens(quoted(text_col))}) AS (place, token)",
    )
    return tokens.groupBy(group_col).agg(
        expr("count_if(coalesce(place, 0) = 0) AS n_documents"),
        expr("count(token) AS n_tokens"),
        expr(
            f"hll_sketch_estimate(hll_sketch_agg(lower(token), {_DISTINCT_SKETCH_BITS})) AS approx_words"
        ),
    )


def frequent_terms(
    df: DataFrame, terms_col: str, min_share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Return (term, approx_count, total_terms) for every term with a relative frequency of at least ``min_share``.

    Terms below ``min_share - error`` are never reported, and each count is within ``error * total_terms``
    of the true count. Fixed-size frequent-item sketches are built in a single pass and merged in two stages,
    so the vocabulary itself is never shuffled.
    """
    if not 0 < error < min_share <= 1:
        raise ValueError("The shares must satisfy 0 < error < min_share <= 1")
    # A sketch with m counters has an error bound of 3.5 / m of the total; allow error / 2 in each direction.
    n_counters = math.ceil(7 / error)
    top_k = math.ceil(1 / (min_share - error))
    sketches = (
        df.selectExpr(
            f"spark_partition_id() % {_MERGE_TASKS} AS part",
            f"explode_outer({quoted(terms_col)}) AS term",
        )
        .filter("term IS NOT NULL")
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(term, {n_counters}) AS sketch"),
            expr("count(*) AS n"),
        )
    )
    # Group by a constant so a corpus with no terms yields no rows instead of an unusable sketch.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        expr("sum(n) AS total_terms"),
    )
    estimates = f"inline(approx_top_k_estimate(sketch, {min(top_k, n_counters)})) AS (term, approx_count)"
    is_frequent = f"approx_count >= {min_share - error / 2!r}D * total_terms"
    return merged.selectExpr(estimates, "total_terms").filter(is_frequent)


def length_quantiles(
    df: DataFrame, group_col: str, text_col: str, token_limit: int = 512
) -> DataFrame:
    """Summarize token lengths per group: row count, maximum, rows over ``token_limit`` and approximate p50/p90/p99."""
    return (
        df.selectExpr(
            quoted(group_col), f"size({text.tokens(quoted(text_col))}) AS n_tokens"
        )
        .groupBy(group_col)
        .agg(
            expr("count(*) AS n_rows"),
            expr("max(n_tokens) AS max_tokens"),
            expr(f"count_if(n_tokens > {token_limit}) AS n_over_limit"),
            expr(
                "percentile_approx(n_tokens, array(0.5, 0.9, 0.99), 2000) AS quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )
