"""Learn a lexicon of insulting words and stems from document-level labels.

Spark counts every word and stem in the examples and keeps those associated with the toxic class as candidates. Entries
are then selected greedily by their gain in label likelihood, given the entries already selected. A word that only
co-occurs with an insult adds no gain and is excluded.
"""

import heapq
import itertools
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, log, zeroifnull

from lexloom import storage
from lexloom.functions.batches import create_small_df
from lexloom.functions.sql import literal

_STEM_LENGTHS = range(3, 9)
# Longer words are represented only by their stems.
_MAX_ENTRY_CHARS = 40
_WORD_PATTERN = r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)?"

# Pseudo-count: a prior weight is equivalent to this many labelled documents.
_PRIOR_DOCUMENTS = 2
# Minimum log-likelihood ratios: against the base rate to be a candidate, and against the other entries to be selected.
_MIN_EVIDENCE = 7.0
_MIN_GAIN = 3.0
# The probability that a document is toxic for reasons the lexicon does not cover.
_BACKGROUND_PROBABILITY = 0.01
# The weight of an entry that also occurs in clean documents: one mention is weak evidence, but two are sufficient.
_AMBIGUOUS_WEIGHT = 0.4
_CANDIDATE_WEIGHTS = np.linspace(1 / 12, 1, 12)


def word_and_stems(word: str) -> list[str]:
    """Return the entries that match a word: the word itself and its stems."""
    return [
        word,
        *(f"{word[:length]}*" for length in _STEM_LENGTHS if length <= len(word)),
    ]


def adapt_lexicon(
    priors: Mapping[str, float],
    examples: DataFrame,
    probability_scale: float,
    max_candidates: int,
) -> dict[str, float]:
    """Reweight the entries in ``priors`` using ``examples`` (text, label), and add new entries learned from them.

    One mention of an entry makes a document toxic with probability ``probability_scale`` times its weight. All
    candidates are evaluated in batches of ``max_candidates``, holding one count per current entry and toxic example.
    """
    with storage.steps(examples.sparkSession) as store:
        normalized_sql = """lower(replace(text, '’', "'"))"""
        distinct = store(examples.select("text", "label").distinct())
        words = distinct.selectExpr(
            "xxhash64(text) AS example",
            "label",
            f"array_distinct(regexp_extract_all({normalized_sql}, {literal(_WORD_PATTERN)}, 0)) AS words",
        ).selectExpr("example", "label", "explode_outer(words) AS word")
        vocabulary = words.groupBy("word").agg(
            expr("sum(label) AS toxic"), expr("sum(1 - label) AS clean")
        )
        counts = store(
            _explode_entries(vocabulary)
            .groupBy("entry")
            .agg(expr("sum(toxic) AS toxic"), expr("sum(clean) AS clean"))
        )
        weights = dict(priors)
        for entry, toxic, clean in counts.filter(
            col("entry").isin(list(priors))
        ).collect():
            weights[entry] = (toxic + _PRIOR_DOCUMENTS * priors[entry]) / (
                toxic + clean + _PRIOR_DOCUMENTS
            )
        for batch in itertools.batched(_candidates(counts), max_candidates):
            candidates = {entry: clean for entry, clean in batch if entry not in priors}
            mentions = _collect_mentions(
                _explode_entries(words.filter("label = 1")), [*weights, *candidates]
            )
            weights |= _select_entries(weights, candidates, mentions, probability_scale)
    return weights


def _explode_entries(words: DataFrame) -> DataFrame:
    entries = [f"if(length(word) <= {_MAX_ENTRY_CHARS}, word, NULL)"]
    entries += [
        f"if(length(word) >= {length}, left(word, {length}) || '*', NULL)"
        for length in _STEM_LENGTHS
    ]
    return words.selectExpr(
        "*", f"explode(array({', '.join(entries)})) AS entry"
    ).filter("entry IS NOT NULL")


def _candidates(counts: DataFrame) -> list[tuple[str, int]]:
    """Return (entry, clean count) for entries overrepresented in toxic documents, strongest evidence first."""
    base_rate = counts.selectExpr(
        "coalesce((sum(toxic) + 1) / (sum(toxic + clean) + 2), 0.5D)"
    ).first()[0]
    toxic = col("toxic")
    clean = col("clean")
    n = col("toxic") + col("clean")
    evidence = toxic * log(toxic / n / base_rate) + zeroifnull(
        clean * log(clean / n / (1 - base_rate))
    )
    candidates = counts.filter(
        (toxic >= max(base_rate, 0.5) * n) & (evidence >= _MIN_EVIDENCE)
    )
    return (
        candidates.orderBy(evidence.desc(), "entry").select("entry", "clean").collect()
    )


def _collect_mentions(
    occurrences: DataFrame, entries: list[str]
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Map each of ``entries`` that occurs to its zero-based example indices and the matching word count in each."""
    lookup = broadcast(
        create_small_df(
            occurrences.sparkSession,
            list(enumerate(entries)),
            "number int, entry string",
        )
    )
    counts_table = (
        occurrences.join(lookup, "entry").groupBy("number", "example").count().toArrow()
    )
    entry_ids, examples, counts = (column.to_numpy() for column in counts_table.columns)
    examples, order = np.unique(examples, return_inverse=True)[1], np.lexsort(
        (examples, entry_ids)
    )
    groups = np.split(order, np.flatnonzero(np.diff(entry_ids[order])) + 1)
    return {
        entries[entry_ids[group[0]]]: (examples[group], counts[group])
        for group in groups
        if len(group)
    }


def _select_entries(
    lexicon: Mapping[str, float],
    clean_mentions: Mapping[str, int],
    mentions: Mapping,
    scale: float,
) -> dict:
    """Select entries by greedy maximum likelihood under a noisy-OR. Gains only decrease, so they are updated lazily."""
    n_examples = 1 + max(
        (examples.max() for examples, _ in mentions.values()), default=0
    )
    clean_probs = np.full(n_examples, 1 - _BACKGROUND_PROBABILITY)
    n_mentions = np.zeros(n_examples, int)

    def add_to_model(entry: str, weight: float) -> None:
        examples, counts = mentions[entry]
        clean_probs[examples] *= (1 - scale * weight) ** counts
        n_mentions[examples] += counts

    def score_entry(entry: str) -> tuple[float, int, str, float]:
        """Return a heap item that sorts by highest gain, then by most specific entry."""
        (examples, counts), clean_factors = (
            mentions[entry],
            1 - scale * _CANDIDATE_WEIGHTS,
        )
        log_likelihoods = np.log1p(
            -clean_probs[examples] * clean_factors[:, None] ** counts
        ).sum(axis=1)
        gains = (
            log_likelihoods
            - np.log1p(-clean_probs[examples]).sum()
            + clean_mentions[entry] * np.log(clean_factors)
        )
        return (
            -gains.max(),
            -len(entry.rstrip("*")),
            entry,
            float(_CANDIDATE_WEIGHTS[gains.argmax()]),
        )

    for entry in sorted(lexicon.keys() & mentions.keys()):
        add_to_model(entry, lexicon[entry])
    heap = sorted(
        score_entry(entry) for entry in clean_mentions if len(mentions[entry][0]) > 1
    )
    selected = {}
    while heap and -heap[0][0] >= _MIN_GAIN:
        _, _, entry, weight = best = heapq.heappop(heap)
        if (rescored := score_entry(entry)) == best:
            selected[entry] = weight
            add_to_model(entry, weight)
        else:
            heapq.heappush(heap, rescored)

    def estimate_standalone_weight(entry: str) -> float:
        n_standalone = int((n_mentions[mentions[entry][0]] == 1).sum())
        return max(
            (n_standalone + 0.5) / (n_standalone + clean_mentions[entry] + 1) / scale,
            _AMBIGUOUS_WEIGHT,
        )

    return {
        entry: min(weight, estimate_standalone_weight(entry))
        for entry, weight in selected.items()
    }
