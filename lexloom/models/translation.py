"""Word translation probabilities, learned from parallel sentences (Brown et al., 1993, Model 1).

Sentence pairs are partitioned once into blocks of bounded cost. Word alignment links are only built inside a task:
each iteration shuffles one weight per distinct word pair in a block and sends the global sum back to that block.
"""

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lexloom import sparse_sums, storage
from lexloom.functions import text
from lexloom.functions.batches import list_lengths, concat_ranges
from lexloom.functions.sql import let, literal, quoted
from lexloom.joins import Lookup
from lexloom.models.labels import collect_labels
from lexloom.models.store import Model

_WORD_PAIR = ["target_lang", "source_word", "target_word"]
_LINKS_PER_PIECE = 1 << 14
# Larger blocks pre-aggregate more links per word pair before the shuffle. Each block is processed one slice at a time.
_LINKS_PER_BLOCK = 1 << 22
_LINKS_PER_SLICE = 1 << 16
# During training, words and word pairs are identified by 64-bit hashes.
_PAIR_MULTIPLIER = 0x9E3779B97F4A7C15

# Copy a name or number that also appears on the target side, unless another word is much more likely.
_COPY_PREFERENCE = 1.5


@dataclass(frozen=True)
class TranslationTable(Model):
    """Lowercased word translations; ``probabilities`` has (target_lang, source_word, target_word, probability)."""

    probabilities: DataFrame

    @classmethod
    def fit(
        cls,
        pairs: DataFrame,
        source_col: str,
        target_col: str,
        lang_col: str,
        iterations: int = 5,
        order_preference: float = 0.0,
    ) -> Self:
        """Fit each target language independently by expectation maximisation, starting from uniform probabilities.

        In each iteration, every target token distributes a weight of 1 over the source tokens of its
        sentence pair, in proportion to the current probabilities; each source word's weights are then
        normalised to sum to 1. A positive ``order_preference`` favours source tokens at a similar
        relative position in their sentence (Dyer et al., 2013); 4 works well for related languages.
        """
        if iterations < 1:
            raise ValueError("At least one iteration is needed")
        pieces_df = _pieces(
            pairs, source_col, target_col, lang_col, by_position=order_preference > 0
        )
        with storage.persisted(pieces_df), storage.steps(pairs.sparkSession):
            return cls(_fit_translation_table(pieces_df, iterations, order_preference))

    def languages(self) -> list[str]:
        return [
            row.label
            for row in collect_labels(
                self.probabilities.selectExpr("target_lang AS label").distinct()
            )
        ]

    def for_language(self, target_lang: str) -> Self:
        return type(self)(
            self.probabilities.filter(f"target_lang = {literal(target_lang)}")
        )

    @cached_property
    def best_words(self) -> Lookup:
        """Lookup of each source word's most likely translation; ties go to the word that sorts first."""
        score = f"CAST(probability * if(target_word = source_word, {_COPY_PREFERENCE}, 1) AS FLOAT)"
        best_word = expr(f"min(struct(-{score}, target_word)).target_word")
        return Lookup(self.probabilities.groupBy("source_word").agg(best_word))


def _pieces(
    pairs: DataFrame, source_col: str, target_col: str, lang_col: str, by_position: bool
) -> DataFrame:
    """Deduplicate sentence pairs, counting ``n_copies``, and split their target sides into pieces of bounded cost.

    Each side is an array of (word, no, n, place). Unless ``by_position`` is set, a word appears once, with its count.
    Pieces are partitioned by ``block``, which is hashed per piece so that a long pair is spread across tasks.
    """

    def tokenize(column: str) -> str:
        words = text.words(column)
        return (
            f"transform({words}, word -> struct(word AS value, 1 AS n))"
            if by_position
            else text.value_counts(words)
        )

    def count_tokens(words: str) -> str:
        return f"aggregate({words}.n, 0, (total, n) -> total + n) AS n_{words}"

    def build_entries(words: str, start: str) -> str:
        """Add hashes and relative positions. They are larger than the words, so this runs after the shuffle."""
        position = f"({start} + i - 0.5D) / n_{words}"
        entry = f"struct(w.value AS word, xxhash64(target_lang, w.value) AS no, w.n, {position} AS place)"
        return f"transform({words}, (w, i) -> {entry}) AS {words}"

    columns = {"target_lang": lang_col, "source": source_col, "target": target_col}
    valid_df = pairs.selectExpr(
        *(f"{quoted(column)} AS {alias}" for alias, column in columns.items())
    ).filter(
        f"target_lang IS NOT NULL AND {text.has_text('source')} AND {text.has_text('target')}"
    )
    n_links = valid_df.selectExpr(
        f"sum(1D * size({text.tokens('source')}) * size({text.tokens('target')}))"
    ).first()[0]
    n_blocks = max(
        math.ceil((n_links or 0) / _LINKS_PER_BLOCK),
        pairs.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        valid_df.groupBy(*columns)
        .agg(expr("count(*) AS n_copies"))
        .selectExpr(
            "*", f"{tokenize('source')} AS sources", f"{tokenize('target')} AS targets"
        )
        .selectExpr("*", count_tokens("sources"), count_tokens("targets"))
        .selectExpr(
            "*", f"CAST(ceil({_LINKS_PER_PIECE} / size(sources)) AS INT) AS width"
        )
        .selectExpr("*", "explode_outer(sequence(1, size(targets), width)) AS first")
        .selectExpr(
            f"pmod(hash(target_lang, source, target, first), {n_blocks}) AS block",
            "target_lang",
            "n_copies",
            "n_sources",
            "n_targets",
            "first",
            "sources",
            "slice(targets, first, width) AS targets",
        )
        .repartitionById(n_blocks, "block")
        .selectExpr(
            "block",
            "target_lang",
            "n_copies",
            build_entries("sources", "1"),
            build_entries("targets", "first"),
        )
    )


def _fit_translation_table(
    pieces_df: DataFrame, iterations: int, order_preference: float
) -> DataFrame:
    """Run the EM iterations and return a materialized table of word pairs with their final ``probability``."""
    n_blocks = pieces_df.rdd.getNumPartitions()

    def partial_sums(links: _AlignmentLinks, sums: pa.Table | None) -> pa.Table:
        return links.terms(sums, n_blocks)

    def map_blocks(
        func: Callable[..., pa.Table], schema: str, sums: DataFrame | None = None
    ) -> DataFrame:
        blocks = pieces_df.groupBy("block")
        if sums is None:
            return blocks.applyInArrow(
                lambda block: func(_AlignmentLinks(block, order_preference), None),
                schema,
            )
        cogrouped = blocks.cogroup(
            sums.repartitionById(n_blocks, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda block, totals: func(
                _AlignmentLinks(block, order_preference), totals
            ),
            schema,
        )

    lang_type = pieces_df.schema["target_lang"].dataType.simpleString()
    schema = f"target_lang {lang_type}, source_word string, target_word string, probability double"
    keys = map_blocks(
        lambda links, _: links.keys(n_blocks), sparse_sums.PARTS_SCHEMA
    ).repartitionById(n_blocks, "shard")
    with storage.persisted(keys):
        # Populate the cache so that Spark knows the keys' partitioning and does not shuffle them again.
        keys.count()
        sums = None
        for _ in range(iterations):
            sums = sparse_sums.sum_by_key(
                map_blocks(partial_sums, sparse_sums.PARTS_SCHEMA, sums), keys, n_blocks
            )
        return storage.materialize(
            map_blocks(_AlignmentLinks.named_probabilities, schema, sums)
        )


class _BlockSide:
    """The source or target entries of a block, with their vocabulary and each entry's index into it."""

    def __init__(self, entry_lists: pa.ChunkedArray):
        words, *numeric_columns = entry_lists.combine_chunks().flatten().flatten()
        hashes, self.counts, self.places = (
            column.to_numpy() for column in numeric_columns
        )
        distinct, self.firsts, self.numbers = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        self.hashes, self.words, self.sizes = (
            distinct.view(np.uint64),
            words.take(self.firsts),
            list_lengths(entry_lists),
        )
        self.pieces = np.repeat(np.arange(len(self.sizes)), self.sizes)


class _AlignmentLinks:
    """A block's candidate alignments: one link per (target, source) entry pair in each piece, ordered by target."""

    def __init__(self, block: pa.Table, order_preference: float):
        sources = _BlockSide(block["sources"])
        targets = _BlockSide(block["targets"])
        widths = sources.sizes[targets.pieces]
        source_offsets = (np.cumsum(sources.sizes) - sources.sizes)[targets.pieces]
        slice_bounds = np.flatnonzero(
            np.diff(np.cumsum(widths) // _LINKS_PER_SLICE, prepend=-1, append=-1)
        )
        self._slices, self._priors, pairs = (
            list(itertools.starmap(slice, itertools.pairwise(slice_bounds))),
            [],
            [],
        )
        for batch in self._slices:
            source_indices = concat_ranges(source_offsets[batch], widths[batch])
            distances = np.abs(
                sources.places[source_indices]
                - np.repeat(targets.places[batch], widths[batch])
            )
            self._priors.append(
                sources.counts[source_indices] * np.exp(-order_preference * distances)
            )
            pairs.append(
                sources.numbers[source_indices] << 32
                | np.repeat(targets.numbers[batch], widths[batch])
            )
        self._masses = block["n_copies"].to_numpy()[targets.pieces] * targets.counts
        pairs = pa.chunked_array(pairs).dictionary_encode().chunks
        self._pair_numbers = [chunk.indices.to_numpy() for chunk in pairs]
        self._pair_sources, self._pair_targets = np.divmod(
            pairs[-1].dictionary.to_numpy(), 1 << 32
        )
        self._block = block
        self._sources = sources
        self._targets = targets
        self._widths = widths
        # Arrow would otherwise retain the memory of the hash table used for dictionary encoding.
        pa.default_memory_pool().release_unused()

        pair_keys = (
            sources.hashes[self._pair_sources] * _PAIR_MULTIPLIER
            + targets.hashes[self._pair_targets]
        )
        self._keys = np.append(pair_keys, sources.hashes)
        self._key_order = np.argsort(self._keys)

    def keys(self, n_shards: int) -> pa.Table:
        """Return the sharded keys of the block's word pairs and source words."""
        return self._parts(self._keys, n_shards)

    def terms(self, sums: pa.Table | None, n_shards: int) -> pa.Table:
        """Return the block's partial weight sums for each of its word pairs and source words."""
        weights = self._weights(sums)
        return self._parts(
            np.append(weights, np.bincount(self._pair_sources, weights)), n_shards
        )

    def named_probabilities(self, sums: pa.Table) -> pa.Table:
        """Return word pairs as text with their probabilities, skipping pairs that occur in an earlier block."""
        languages = self._block["target_lang"].take(
            self._sources.pieces[self._sources.firsts][self._pair_sources]
        )
        words = self._sources.words.take(self._pair_sources), self._targets.words.take(
            self._pair_targets
        )
        probabilities, is_first = self._probabilities(sums)
        return pa.table(
            [languages, *words, probabilities], [*_WORD_PAIR, "probability"]
        ).filter(is_first)

    def _probabilities(self, sums: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return P(target | source) for each word pair, and whether this is the first block containing the pair."""
        totals = np.empty(len(self._keys))
        is_first = np.empty(len(self._keys), bool)
        n_pairs = len(self._pair_sources)
        totals[self._key_order], is_first[self._key_order] = sparse_sums.unpack_sums(
            sums
        )
        return (
            totals[:n_pairs] / totals[n_pairs:][self._pair_sources],
            is_first[:n_pairs],
        )

    def _parts(self, values: np.ndarray, n_shards: int) -> pa.Table:
        order = self._key_order
        return sparse_sums.shard_values(
            self._block["block"][0].as_py(), self._keys[order], values[order], n_shards
        )

    def _weights(self, sums: pa.Table | None) -> np.ndarray:
        """Compute expected word pair counts from the previous iteration's ``sums``, or uniform probabilities if None."""
        weights = np.zeros(len(self._pair_sources))
        probabilities = (
            np.ones(len(weights)) if sums is None else self._probabilities(sums)[0]
        )
        for batch, priors, pair_indices in zip(
            self._slices, self._priors, self._pair_numbers, strict=True
        ):
            scores = priors * probabilities[pair_indices]
            widths = self._widths[batch]
            scales = self._masses[batch] / np.add.reduceat(
                scores, np.cumsum(widths) - widths
            )
            np.add.at(weights, pair_indices, scores * np.repeat(scales, widths))
        return weights
