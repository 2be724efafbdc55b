"""Evaluation of translations against references using corpus BLEU (Papineni et al., 2002)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lexloom import storage
from lexloom.functions import text
from lexloom.functions.sql import let, quoted
from lexloom.joins import choose_join_strategy

_NGRAM_ORDERS = range(1, 5)


def with_bleu(
    df: DataFrame, translation_col: str, reference_col: str, corpus_col: str
) -> DataFrame:
    """Add per-row ``n_tokens``, ``n_target_tokens`` and ``matches``, plus ``bleu`` per ``corpus_col`` group.

    Tokens are lowercased before comparison. ``matches`` holds the 1- to 4-gram match counts, with each n-gram
    clipped to its count in the reference. A corpus scores 0 if any n-gram order has no matches.
    """
    match_exprs = (
        f"size(array_intersect({_occurrences('_own', n)}, {_occurrences('_target', n)}))"
        for n in _NGRAM_ORDERS
    )
    stats_expr = let(
        f"struct(size(_own) AS n_tokens, size(_target) AS n_target_tokens, array({', '.join(match_exprs)}) AS matches)",
        _own=text.words(quoted(translation_col)),
        _target=text.words(quoted(reference_col)),
    )
    corpus_key = f"to_json(array({quoted(corpus_col)})) AS _corpus"
    row_stats = storage.materialize(
        df.selectExpr("*", f"inline(array({stats_expr}))", corpus_key)
    )
    precisions = " * ".join(
        f"try_divide(sum(matches[{n - 1}]), sum(greatest(n_tokens - {n - 1}, 0)))"
        for n in _NGRAM_ORDERS
    )
    brevity_penalty = (
        "least(1, exp(1 - try_divide(sum(n_target_tokens), sum(n_tokens))))"
    )
    bleu = expr(
        f"coalesce(pow({precisions}, 1 / {len(_NGRAM_ORDERS)}) * {brevity_penalty}, 0) AS bleu"
    )
    scores = row_stats.groupBy("_corpus").agg(bleu)
    return choose_join_strategy(scores)(
        row_stats, scores, ["_corpus"], [quoted(translation_col)], "inner"
    ).drop("_corpus")


def _occurrences(words: str, n: int) -> str:
    """Build SQL that suffixes each n-gram with its occurrence number, so a set intersection gives clipped counts."""
    ngrams = f"transform(slice({words}, {n}, size({words})), (_, i) -> array_join(slice({words}, i + 1, {n}), ' '))"
    numbered_ngrams = (
        "transform(sequence(1, run.n), copy -> concat(run.value, ' ', copy))"
    )
    return f"flatten(transform({text.value_counts(ngrams)}, run -> {numbered_ngrams}))"
