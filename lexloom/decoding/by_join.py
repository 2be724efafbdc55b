"""Join-based decoding for models too large to fit in executor memory.

The model is pre-partitioned with one row per context, holding an array of its followers (candidate next tokens). Each
step joins the active beams to their contexts and selects within the matched row, so a single beam costs one shuffle per
step. Hot contexts, which many beams share, are broadcast instead. Finished prompts leave the active set every few steps.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from lexloom import storage
from lexloom.aggregates import top_n_per_group
from lexloom.decoding import draws
from lexloom.decoding.settings import Decoding
from lexloom.functions.sql import let, literal
from lexloom.joins import choose_join_strategy
from lexloom.salting import find_hot_keys, salted_join, get_shuffle_partitions

_PROMPT_KEY = ["row_id", "position"]
_BEAM_COLUMNS = [*_PROMPT_KEY, "context", "history", "n_new", "score", "state"]
_POOL_MEMBER_KEY = ["context", "pool", "member"]
_STEPS_PER_CHECKPOINT = 5


def decode(prompts: DataFrame, candidates: DataFrame, rules: Decoding) -> DataFrame:
    """Generate a continuation for each prompt.

    Maps (row_id, position, words, state) to (row_id, position, value), where ``value`` is the array of new tokens.
    """
    with storage.steps(prompts.sparkSession) as checkpoint:
        contexts, transitions_df = _link_next_contexts(candidates, rules, checkpoint)
        lookup_dfs = [
            _prepartition_for_join(_follower_rows(transitions_df, rules), ["context"])
        ]
        if rules.pools_ties:
            members_df = transitions_df.filter("member > 0").select(
                *_POOL_MEMBER_KEY, "next_token", "next_context"
            )
            lookup_dfs.append(_prepartition_for_join(members_df, _POOL_MEMBER_KEY))

        beams_df = _with_context(
            prompts, "words", "context", contexts, _PROMPT_KEY, rules
        ).selectExpr(
            *_PROMPT_KEY,
            "if(size(words) > 0, context, NULL) AS context",
            f"{'words' if rules.no_repeat_size else 'slice(words, 1, 0)'} AS history",
            "0 AS n_new",
            "0D AS score",
            "state",
        )
        with storage.persisted(*lookup_dfs):
            beams_df = _beam_search(
                checkpoint(beams_df), rules, checkpoint, *lookup_dfs
            )
        best_beams_df = top_n_per_group(
            beams_df, _PROMPT_KEY, "score / greatest(n_new, 1) DESC, state", 1, "rank"
        )
        return storage.materialize(
            best_beams_df.selectExpr(
                *_PROMPT_KEY,
                "slice(history, size(history) - n_new + 1, n_new) AS value",
            )
        )


def _link_next_contexts(
    candidates: DataFrame, rules: Decoding, checkpoint: storage.Store
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct contexts, and the candidates with ``next_context`` precomputed to avoid a join per step.

    The next context is nearly always the n-gram's own suffix. Only suffixes with no followers need a backoff lookup.
    """
    suffix_expr = f"substring_index(ltrim(concat(context, ' ', next_token)), ' ', -{rules.context_size})"
    suffixes_df = checkpoint(
        candidates.selectExpr(
            f"stack(2, context, true, {suffix_expr}, false) AS (context, has_followers)"
        )
        .groupBy("context")
        .agg(expr("bool_or(has_followers) AS has_followers"))
    )
    contexts, unseen_df = (
        suffixes_df.filter(f"has_followers = {flag}").select("context")
        for flag in ("true", "false")
    )
    shortened_df = _with_context(
        unseen_df, "split(context, ' ')", "shorter", contexts, ["context"], rules
    )
    backoff_df = checkpoint(shortened_df.toDF("end", "shorter"))
    transitions_df = choose_join_strategy(backoff_df)(
        candidates.selectExpr("*", f"{suffix_expr} AS end"),
        backoff_df,
        ["end"],
        ["context"],
        "left",
    )
    return contexts, transitions_df.selectExpr(
        *candidates.columns, "coalesce(shorter, `end`) AS next_context"
    )


def _beam_search(
    active_df: DataFrame,
    rules: Decoding,
    checkpoint: storage.Store,
    rows: DataFrame,
    members_df: DataFrame | None = None,
) -> DataFrame:
    is_active = "context IS NOT NULL"
    finished_dfs = []
    if rules.beam_size > 1:
        is_active = f"bool_or({is_active}) OVER (PARTITION BY {', '.join(_PROMPT_KEY)})"
    for start_step in range(0, rules.max_length, _STEPS_PER_CHECKPOINT):
        active_contexts_df = active_df.filter("context IS NOT NULL").selectExpr(
            "context", "1 AS count"
        )
        hot = (
            [key for key, _ in find_hot_keys(active_contexts_df, "xxhash64(context)")]
            if rules.has_few_options
            else []
        )
        hot_rows_df = checkpoint(rows.filter(_is_hot_context(hot))) if hot else None
        for _ in range(min(_STEPS_PER_CHECKPOINT, rules.max_length - start_step)):
            active_df = _advance_beams(
                _with_followers(active_df, rows, hot, hot_rows_df), members_df, rules
            )
        beams_df = checkpoint(active_df.selectExpr("*", f"{is_active} AS is_live"))
        finished_dfs.append(beams_df.filter("NOT is_live").select(_BEAM_COLUMNS))
        active_df = beams_df.filter("is_live").select(_BEAM_COLUMNS)
        if active_df.isEmpty():
            break
    return reduce(DataFrame.union, finished_dfs, active_df)


def _with_context(
    rows: DataFrame,
    words: str,
    name: str,
    contexts: DataFrame,
    salt_cols: list[str],
    rules: Decoding,
) -> DataFrame:
    """Add the column ``name``, holding the longest suffix of the array ``words`` that is a known context."""
    result_df = rows.selectExpr("*", f"'' AS {name}")
    lookup_df = contexts.selectExpr("context AS tail", "true AS is_context")
    for size in range(1, rules.context_size + 1):
        suffix_expr = f"if(size({words}) >= {size}, array_join(slice({words}, -{size}, {size}), ' '), NULL) AS tail"
        counts_df = rows.selectExpr(suffix_expr, "1 AS count")
        filtered_lookup_df = lookup_df.filter(f"contains(tail, ' ') = {size > 1}")
        joined_df = salted_join(
            result_df.selectExpr("*", suffix_expr),
            filtered_lookup_df,
            ["tail"],
            salt_cols,
            counts=counts_df,
        )
        result_df = joined_df.selectExpr(
            *rows.columns, f"if(is_context, tail, {name}) AS {name}"
        )
    return result_df


def _follower_rows(transitions_df: DataFrame, rules: Decoding) -> DataFrame:
    """Return (context, followers) rows, with followers sorted by descending probability.

    A pool is represented by its first member. If the number of followers is unbounded, each gets its own row.
    """
    pools_df = (
        transitions_df.filter("member = 0")
        if rules.pools_ties
        else transitions_df.selectExpr("*", "1L AS pool_size")
    )
    follower_struct = "struct(pool, pool_size, log_chance, next_token, next_context)"
    if rules.follower_limit == 1 or not rules.has_few_options:
        return pools_df.selectExpr("context", f"array({follower_struct}) AS followers")
    followers_expr = f"sort_array(collect_list(struct(-log_chance, next_token, {follower_struct} AS follower))).follower"
    by_context = pools_df.repartition(
        get_shuffle_partitions(transitions_df), "context"
    ).groupBy("context")
    return by_context.agg(expr(f"{followers_expr} AS followers"))


def _prepartition_for_join(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Repartition and sort by the join keys, so that only the prompts are shuffled after the first step."""
    return df.repartition(get_shuffle_partitions(df), *join_keys).sortWithinPartitions(
        *join_keys
    )


def _context_join_key(skip_condition: str) -> str:
    """Build the SQL join key. Beams that need no model lookup get a key based on ``row_id`` that matches no context."""
    return f"if(context IS NULL OR {skip_condition}, concat(' ', hex(row_id)), context)"


def _is_hot_context(hot: list[int]) -> str:
    return (
        f"xxhash64(context) IN ({', '.join(f'{key}L' for key in hot)})"
        if hot
        else "false"
    )


def _with_followers(
    beams_df: DataFrame,
    rows: DataFrame,
    hot: list[int],
    hot_rows_df: DataFrame | None = None,
) -> DataFrame:
    keyed_df = beams_df.selectExpr(
        "*", f"{_context_join_key(_is_hot_context(hot))} AS route"
    )
    joined_df = keyed_df.join(
        rows.toDF("route", "followers").hint("merge"), "route", "left"
    )
    if not hot:
        return joined_df
    hot_joined_df = joined_df.join(
        broadcast(hot_rows_df.toDF("context", "hot_followers")), "context", "left"
    )
    return hot_joined_df.withColumn("followers", coalesce("followers", "hot_followers"))


def _advance_beams(
    beams_df: DataFrame, members_df: DataFrame | None, rules: Decoding
) -> DataFrame:
    """Extend beams by one token and keep the best per prompt. Finished beams have a null context and are unchanged."""
    extensions_df = beams_df.selectExpr(
        *_BEAM_COLUMNS, f"inline_outer({_top_followers_sql(rules)})"
    )
    if not rules.has_few_options:
        has_extension = f"bool_or(pool IS NOT NULL) OVER (PARTITION BY {', '.join(_PROMPT_KEY)}, history)"
        extensions_df = (
            extensions_df.selectExpr("*", f"{has_extension} AS goes_on")
            .filter("pool IS NOT NULL OR NOT goes_on")
            .distinct()
        )
    if rules.beam_size > 1 or not rules.has_few_options:
        order_by = f"coalesce(demerit, -({_ranking_score_sql('score', '1', 'state', rules)})), next_token, coalesce(next_state, state)"
        extensions_df = top_n_per_group(
            extensions_df, _PROMPT_KEY, order_by, rules.beam_size, "rank"
        )
    if members_df is not None:
        sampled_df = extensions_df.selectExpr(
            "*", f"{draws.mix_in_sql('next_state', '1')} % pool_size AS member"
        )
        sampled_df = sampled_df.withColumn(
            "context", expr(_context_join_key("coalesce(member, 0) = 0"))
        )
        extensions_df = sampled_df.join(
            members_df.toDF(*_POOL_MEMBER_KEY, "own_token", "own_context").hint(
                "merge"
            ),
            _POOL_MEMBER_KEY,
            "left",
        )
        extensions_df = extensions_df.withColumns(
            {
                f"next_{x}": coalesce(f"own_{x}", f"next_{x}")
                for x in ("token", "context")
            }
        )
    return extensions_df.selectExpr(
        *_PROMPT_KEY,
        f"if({_is_stop_token('next_token', rules)}, NULL, next_context) AS context",
        "if(next_token IS NULL, history, array_append(history, next_token)) AS history",
        "if(next_token IS NULL, n_new, n_new + 1) AS n_new",
        "score + coalesce(log_chance, 0) AS score",
        "coalesce(next_state, state) AS state",
    )


def _top_followers_sql(rules: Decoding) -> str:
    """Build SQL for the top ``beam_size`` allowed ``followers``, with their negated ranking score and next RNG state."""
    allowed_expr, bindings = "followers", {}
    if rules.can_refuse:
        bindings["banned"] = _banned_tokens_sql(rules.no_repeat_size)
        if not rules.sample:
            allowed_expr = f"slice(followers, 1, size(banned) + {len(rules.stop_tokens) + rules.beam_size})"
        is_premature_stop = f"{_is_stop_token('f.next_token', rules)} AND n_new + 1 < {rules.min_length}"
        allowed_expr = f"filter({allowed_expr}, f -> NOT ({is_premature_stop} OR array_contains(banned, f.next_token)))"

    def build_score_sql(state: str) -> str:
        return _ranking_score_sql(
            "score + f.log_chance",
            "f.pool_size" if rules.pools_ties else "1",
            state,
            rules,
        )

    # Compare followers by numeric score first, and build full structs only for the top candidates.
    top_candidates = f"slice({allowed_expr}, 1, {rules.beam_size})"
    if rules.sample:
        states = draws.mix_each_in_sql("state", "allowed.pool")
        threshold = (
            f"get(sort_array(merits, false), {rules.beam_size - 1})"
            if rules.beam_size > 1
            else "array_max(merits)"
        )
        bindings |= {
            "allowed": allowed_expr,
            "merits": f"zip_with(allowed, {states}, (f, s) -> {build_score_sql('s')})",
            "bar": threshold,
        }
        top_candidates = (
            "if(bar IS NULL, allowed, filter(allowed, (f, i) -> merits[i] >= bar))"
        )
    next_state = draws.mix_in_sql("state", "f.pool")
    extension_struct = f"""struct(
        -({build_score_sql(next_state)}) AS demerit, f.next_token,
        {next_state} AS next_state, f.pool, f.pool_size, f.log_chance, f.next_context)"""
    return let(
        f"slice(sort_array(transform({top_candidates}, f -> {extension_struct})), 1, {rules.beam_size})",
        **bindings,
    )


def _banned_tokens_sql(size: int) -> str:
    """Build SQL for the tokens that would repeat an n-gram of length ``size`` already in ``history``."""
    if not size:
        return "CAST(array() AS ARRAY<STRING>)"
    prefix_bindings = {
        f"back{offset}": f"get(history, size(history) - {offset})"
        for offset in range(1, size)
    }
    prefix_conditions = [
        f"get(history, i - {offset}) = {name}"
        for offset, name in enumerate(prefix_bindings, start=1)
    ]
    return let(
        f"filter(history, (token, i) -> {' AND '.join(prefix_conditions) or 'true'})",
        **prefix_bindings,
    )


def _ranking_score_sql(score: str, pool_size: str, state: str, rules: Decoding) -> str:
    return (
        f"{score} + ln({pool_size}) + {draws.gumbel_in_sql(state)}"
        if rules.sample
        else score
    )


def _is_stop_token(token: str, rules: Decoding) -> str:
    return (
        f"{token} IN ({', '.join(map(literal, rules.stop_tokens))})"
        if rules.stop_tokens
        else "false"
    )
