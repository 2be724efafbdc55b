"""Prune a language model to the candidate tokens that a decoding run can select."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lexloom.decoding.draws import key_in_sql
from lexloom.decoding.settings import Decoding
from lexloom.joins import choose_join_strategy
from lexloom.models.ngrams import NgramModel
from lexloom.storage import materialize

# Equally likely followers are pooled once there are _MIN_POOL_SIZE of them. _MAX_POOL_SIZE is an approximate limit.
_MIN_POOL_SIZE = 8
_MAX_POOL_SIZE = 100_000


def build_candidates(model: NgramModel, rules: Decoding) -> DataFrame:
    """Return candidates as (context, next_token, log_chance, pool), plus (member, pool_size) if ties are pooled.

    ``pool`` is the key that seeds a candidate's random numbers. An unpooled candidate has its own key.
    """
    limit = rules.follower_limit
    singleton_pool_expr = f"{key_in_sql('next_token')} AS pool"
    followers_df = (model.top_followers(limit) if limit > 0 else model).followers
    if limit > 0 and rules.top_p == 1 and rules.beam_size == 1:
        # A single beam only compares followers within one context, so the scores need no normalization.
        return followers_df.selectExpr(
            "context",
            "next_token",
            f"ln(n_occurrences) / {rules.temperature!r}D AS log_chance",
            singleton_pool_expr,
        )

    tiers_df = materialize(_nucleus_tiers(followers_df, rules))
    nucleus_df = choose_join_strategy(tiers_df)(
        followers_df, tiers_df, ["context", "n_occurrences"], ["next_token"], "inner"
    )
    return (
        _assign_pools(nucleus_df)
        if rules.pools_ties
        else nucleus_df.selectExpr("*", singleton_pool_expr)
    ).drop("n_occurrences", "n_tied")


def _nucleus_tiers(followers_df: DataFrame, rules: Decoding) -> DataFrame:
    """Return the occurrence counts in each context's top-p nucleus, with ``n_tied`` and per-follower ``log_chance``.

    Followers are weighted by count ^ (1 / temperature). The nucleus is the smallest set of top followers
    covering ``top_p`` of a context's total weight, including ties. It is computed over each context's
    distinct counts, which have low cardinality even for the largest context.
    """
    preceding_weight = (
        "sum(weight) OVER (PARTITION BY context ORDER BY n_occurrences DESC) - weight"
    )
    return (
        followers_df.groupBy("context", "n_occurrences")
        .agg(expr("count(*) AS n_tied"))
        .selectExpr("*", "max(n_occurrences) OVER (PARTITION BY context) AS highest")
        .selectExpr(
            "*", f"ln(n_occurrences / highest) / {rules.temperature!r}D AS log_weight"
        )
        .selectExpr("*", "n_tied * exp(log_weight) AS weight")
        .selectExpr(
            "*",
            f"({preceding_weight}) / sum(weight) OVER (PARTITION BY context) AS share_above",
        )
        .filter(
            f"share_above < {rules.top_p!r}D * (1 - 1e-12)"
            if rules.top_p < 1
            else "true"
        )
        .selectExpr(
            "*",
            "log_weight - ln(sum(weight) OVER (PARTITION BY context)) AS log_chance",
        )
        .select("context", "n_occurrences", "n_tied", "log_chance")
    )


def _assign_pools(nucleus_df: DataFrame) -> DataFrame:
    bucket_expr = f"pmod(xxhash64(next_token), n_tied DIV {_MAX_POOL_SIZE} + 1)"
    pool_expr = f"if(n_tied < {_MIN_POOL_SIZE}, {key_in_sql('next_token')}, {key_in_sql('n_occurrences', bucket_expr)})"
    return nucleus_df.selectExpr("*", f"{pool_expr} AS pool").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY context, pool ORDER BY next_token) - 1L AS member",
        "count(*) OVER (PARTITION BY context, pool) AS pool_size",
    )
