"""Decoding with a model too large to broadcast, fetching only the contexts that the prompts reach.

Most steps use one of a few common contexts, so those are broadcast. In each pass, a block of prompts fetches the other
contexts it has requested and is decoded from the start. A prompt that reaches an unfetched context requests it and is
retried in the next pass; the rest are complete. The number of passes therefore depends on how many rare contexts a
prompt reaches, not on the text length, and the pending set shrinks as prompts finish. The output matches the full model's.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from lexloom import storage
from lexloom.decoding import by_join, in_batch
from lexloom.decoding.settings import Decoding
from lexloom.joins import broadcast_limit, row_bytes
from lexloom.models.ngrams import NgramModel

_PROMPT_COLUMNS = ["row_id", "position", "words", "state"]
_ATTEMPTS_SCHEMA = """row_id binary, position int, words array<string>, state bigint, asked array<string>,
    value array<string>, is_sure boolean, met array<string>"""
_MIN_BLOCK_PROMPTS = 1 << 10
_MAX_BLOCK_PROMPTS = 1 << 14
# Number of most frequent n-grams from which the common contexts are selected.
_FREQUENT_SEQUENCES = 1 << 17
# Per-task memory budgets for common and fetched contexts, as fractions of the broadcast limit.
_COMMON_SHARE = 1 / 16
_FETCHED_SHARE = 1 / 2
# Estimated size of one request in the hash table of a broadcast join.
_BYTES_PER_REQUEST = 128


def decode(
    prompts: DataFrame, model: NgramModel, candidates: DataFrame, rules: Decoding
) -> DataFrame:
    """Decode (row_id, position, words, state) to (row_id, position, value), where value holds the generated tokens.

    If even a small block exceeds the per-task memory budget, the pending prompts fall back to join-based decoding.
    """
    spark = prompts.sparkSession
    context_expr = (
        f"substring_index(array_join(words, ' '), ' ', -{rules.context_size})"
    )
    max_bytes = broadcast_limit(spark)
    size_expr = row_bytes(candidates)
    block_size = _MAX_BLOCK_PROMPTS
    if max_bytes <= 0:
        return by_join.decode(prompts, candidates, rules)
    with storage.steps(spark) as store:
        common = spark.sparkContext.broadcast(
            _collect_frequent_candidates(
                model, candidates, max_bytes * _COMMON_SHARE, store
            )
        )
        pending = prompts.selectExpr(
            *_PROMPT_COLUMNS, f"array({context_expr}) AS asked"
        )
        results = [prompts.selectExpr("row_id", "position", "words AS value").limit(0)]
        while (
            counts := pending.selectExpr(
                "count(*) AS prompts", "sum(size(asked)) AS asked"
            ).first()
        ).prompts:
            min_blocks = min(
                spark.sparkContext.defaultParallelism,
                counts.prompts // _MIN_BLOCK_PROMPTS,
            )
            n_blocks = max(math.ceil(counts.prompts / block_size), min_blocks)
            blocks = pending.selectExpr(
                "*", f"pmod(hash(row_id, position), {n_blocks}) AS block"
            )
            fetched = store(
                _fetched(
                    blocks,
                    candidates,
                    are_few=counts.asked * _BYTES_PER_REQUEST < max_bytes,
                )
            )
            block_stats = (
                fetched.groupBy("block")
                .agg(expr(f"sum({size_expr}) AS size"))
                .collect()
            )
            if all(row.size <= max_bytes * _FETCHED_SHARE for row in block_stats):
                prompt_groups, fetched_groups = (
                    df.repartitionById(n_blocks, "block").groupBy("block")
                    for df in (blocks, fetched)
                )
                attempts = store(
                    prompt_groups.cogroup(fetched_groups).applyInArrow(
                        partial(_decode_block, common, rules), _ATTEMPTS_SCHEMA
                    )
                )
                results.append(
                    attempts.filter("is_sure").select("row_id", "position", "value")
                )
                pending = attempts.filter("NOT is_sure").selectExpr(
                    *_PROMPT_COLUMNS, "array_union(asked, met) AS asked"
                )
            elif counts.prompts // n_blocks > _MIN_BLOCK_PROMPTS:
                block_size = max(counts.prompts // n_blocks // 4, _MIN_BLOCK_PROMPTS)
            else:
                results.append(
                    by_join.decode(pending.select(_PROMPT_COLUMNS), candidates, rules)
                )
                break
        common.unpersist()
        return storage.materialize(reduce(DataFrame.union, results))


def _collect_frequent_candidates(
    model: NgramModel, candidates: DataFrame, max_bytes: float, store: storage.Store
) -> pa.Table:
    """Collect all candidates for as many frequent contexts as fit in ``max_bytes``, by highest frequency per byte."""
    top_ngrams = model.followers.orderBy(desc("n_occurrences")).limit(
        _FREQUENT_SEQUENCES
    )
    contexts = top_ngrams.groupBy("context").agg(
        expr("sum(n_occurrences) AS frequency")
    )
    frequent_candidates = store(candidates.join(broadcast(contexts), "context"))
    sizes = frequent_candidates.groupBy("context", "frequency").agg(
        expr(f"sum({row_bytes(candidates)}) AS size")
    )
    ranked = (
        sizes.selectExpr("context", "size", "size / frequency AS cost")
        .toArrow()
        .sort_by("cost")
    )
    selected_contexts = ranked.select(["context"]).filter(
        np.cumsum(ranked["size"].to_numpy()) <= max_bytes
    )
    if not len(selected_contexts):
        return candidates.limit(0).toArrow()
    broadcast_contexts = broadcast(
        candidates.sparkSession.createDataFrame(selected_contexts)
    )
    return (
        frequent_candidates.join(broadcast_contexts, "context")
        .select(candidates.columns)
        .toArrow()
    )


def _fetched(blocks: DataFrame, candidates: DataFrame, are_few: bool) -> DataFrame:
    """Fetch each block's requested candidates. If ``are_few``, broadcast the requests to avoid shuffling the model."""
    requests = blocks.selectExpr("block", "explode(asked) AS context").distinct()
    return candidates.join(
        requests.hint("broadcast" if are_few else "shuffle_hash"), "context"
    )


def _decode_block(
    common: Broadcast, rules: Decoding, prompts: pa.Table, fetched: pa.Table
) -> pa.Table:
    """Decode one block of prompts and return rows matching ``_ATTEMPTS_SCHEMA``."""
    contexts = common.value["context"].unique()
    rare_candidates = fetched.filter(
        pc.invert(pc.is_in(fetched["context"], contexts))
    ).select(common.value.column_names)
    candidates = pa.concat_tables(
        [common.value, rare_candidates], promote_options="default"
    )
    words, states, requests = (
        prompts[name].combine_chunks() for name in ("words", "state", "asked")
    )
    decoded = in_batch.decode_with_partial_model(
        words,
        states.to_numpy(),
        candidates,
        requests.flatten().unique(),
        contexts,
        rules,
    )
    passthrough = prompts.select([*_PROMPT_COLUMNS, "asked"])
    return pa.table(
        [*passthrough.columns, *decoded],
        [*passthrough.column_names, "value", "is_sure", "met"],
    )
