"""Context-based prefilter that prunes pairs of seed occurrences that cannot belong to a shared passage.

An edit changes at most two word bigrams, so the bigrams missing from a source give a lower bound on a passage's edit
distance (Ukkonen 1992). A passage of twice the minimum length has a half with at least the same identity, so only
shorter passages need to be searched for. The same bound is first applied to trigrams, against all other occurrences at
once, to drop those that cannot match any other. A frequent line therefore costs a sort rather than an all-pairs
comparison. When many occurrences pass these filters, their edit distances are computed in vectorised batches.
Hash collisions can only cause false positives.
"""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from lexloom.llm.chaining import seed_hashes
from lexloom.llm.words import mixed, concat_ranges

# Number of occurrences on each side of a pairwise comparison tile.
_TILE_SIZE = 128
# Below this many pairs, passing them through is cheaper than computing their edit distances.
_COUNT_FILTER_THRESHOLD = 4
# Edit distance takes the same number of array operations for any number of pairs, so pairs are batched across seeds.
_COUNT_BATCH_SIZE = 4096
# Sentinel hash reserved for words and bigrams outside the bounds of a text.
_OUT_OF_BOUNDS = 0


class HashedTexts:
    """16-bit word hashes for a batch of texts, where text i is ``words[bounds[i] : bounds[i + 1]]``."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, reach: int):
        padding = np.full(reach, _OUT_OF_BOUNDS, np.uint16)
        texts = np.split((words % 0xFFFF + 1).astype(np.uint16), bounds[1:-1])
        padded = np.concatenate(
            [padding, *(part for text in texts for part in (text, padding))]
        )
        self._stretches = sliding_window_view(padded, reach)
        self._reach = reach

    def around(
        self,
        rows: np.ndarray | int,
        positions: np.ndarray,
        repeats: np.ndarray | int = 1,
    ) -> np.ndarray:
        """Return the context of each seed in the texts ``rows``.

        A context holds the words before the seed, followed by the words starting at the last of its ``repeats``.
        """
        starts = positions + rows * self._reach
        return np.hstack(
            [
                self._stretches[starts],
                self._stretches[starts + self._reach + repeats - 1],
            ]
        )


@dataclass(frozen=True)
class PassagePrefilter:
    """Filter that keeps every candidate that could be a passage meeting ``min_words`` and ``min_identity``."""

    min_words: int
    min_identity: float

    @property
    def reach(self) -> int:
        """Context radius: how far from a seed the source of a passage shorter than twice ``min_words`` can extend."""
        return math.ceil(2 * self.min_words * (2 - self.min_identity))

    def contexts(self, words: np.ndarray, starts: Iterable[int]) -> list[bytes]:
        """Return the 16-bit hashes of the words within ``reach`` of each position in ``starts``."""
        texts = HashedTexts(words, np.array([0, len(words)]), self.reach)
        return [
            context.tobytes() for context in texts.around(0, np.fromiter(starts, int))
        ]

    def triples(
        self, words: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash of (words, side, seed) and an in-bounds flag for each trigram of the given contexts.

        The centre trigram hashes the same on both sides, since a run of repeated words can align at any shift.
        """
        keys = seed_hashes(words, 3)
        is_left = (np.arange(keys.shape[1]) < self.reach) & (
            keys != keys[:, [self.reach]]
        )
        keys = mixed(keys + is_left) + seeds.view(np.uint64)[:, None]
        return keys, (words[:, :-2] != _OUT_OF_BOUNDS) & (
            words[:, 2:] != _OUT_OF_BOUNDS
        )

    def has_triples(
        self,
        is_shared: np.ndarray,
        repeats: np.ndarray | int = 1,
        required_pos: np.ndarray | None = None,
    ) -> np.ndarray:
        """Check whether each row shares enough trigrams around its centre to be a passage or the source of one.

        An edit changes at most three trigrams, and each of a seed's ``repeats`` after the first may add a shared one.
        If ``required_pos`` is given, the passage must also contain the trigram at that position.
        """
        max_miss_rate = 3 * (1 - self.min_identity)
        bonus = 0 if required_pos is None else 8 * self.reach
        scores = is_shared + (max_miss_rate - 1.0)
        if required_pos is not None:
            scores[np.arange(len(scores)), required_pos] += bonus
        return (
            self._most_spare(scores, self.min_words - 2)
            + 2 * max_miss_rate
            + (repeats - 1)
            >= bonus - 1e-6
        )

    def matches(
        self,
        contexts: Sequence[bytes],
        ranks: np.ndarray,
        prev_words: np.ndarray,
        is_query: np.ndarray,
        seeds: Sequence[np.ndarray] | None = None,
        repeats: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the indices of (query occurrence, earlier occurrences that may share a passage with it).

        ``seeds`` holds the occurrence indices of each seed, sorted by document ``ranks``; by default all occurrences
        belong to one seed. Pairs with equal ``prev_words`` are skipped, since the preceding seed covers them.

        A context may represent several consecutive ``repeats`` of its seed. The output indices then count every
        repeat, and identify a source by its first repeat.
        """
        seeds = [np.arange(len(ranks))] if seeds is None else seeds
        repeats = np.ones(len(ranks), int) if repeats is None else repeats
        words = np.frombuffer(b"".join(contexts), np.uint16).reshape(len(ranks), -1)
        offsets = np.cumsum(repeats) - repeats
        pending = []
        n_pending = 0
        for pairs in self._candidates(
            words, ranks, prev_words, is_query, seeds, repeats
        ):
            for rows, shifts in self._spelled_out(pairs, repeats):
                candidates = np.column_stack(
                    [offsets[rows[0]] + shifts[0], offsets[rows[1]]]
                )
                if len(candidates) < _COUNT_FILTER_THRESHOLD:
                    yield from _group_by_occurrence(candidates)
                    continue
                pending.append(
                    (
                        candidates,
                        *(
                            self._shifted(words, repeats, *side)
                            for side in zip(rows, shifts)
                        ),
                    )
                )
                if (n_pending := n_pending + len(candidates)) >= _COUNT_BATCH_SIZE:
                    yield from self._counted(pending)
                    pending, n_pending = [], 0
        if pending:
            yield from self._counted(pending)

    def _candidates(
        self,
        words: np.ndarray,
        ranks: np.ndarray,
        prev_words: np.ndarray,
        is_query: np.ndarray,
        seeds: Sequence[np.ndarray],
        repeats: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the (query row, source row) pairs that share enough words to need an edit distance check.

        A passage contains a seed's first or last repeat, or lies between them, so checking those two is sufficient.
        """
        rows = np.concatenate(seeds)
        n_ends = np.minimum(repeats[rows], 2)
        groups = np.repeat(
            np.arange(len(seeds)), [len(members) for members in seeds]
        ).repeat(n_ends)
        rows = rows.repeat(n_ends)
        contexts = self._shifted(
            words, repeats, rows, concat_ranges(0, n_ends) * (repeats[rows] - 1)
        )
        candidates = self._in_company(contexts, groups, ranks[rows], is_query[rows])
        for members in np.split(
            candidates, np.flatnonzero(np.diff(groups[candidates])) + 1
        ):
            idx = rows[members]
            for queries, sources in self._with_room(
                contexts[members], ranks[idx], prev_words[idx], is_query[idx]
            ):
                query_ends = members[queries]
                queries = idx[queries]
                sources = idx[sources]
                mask = (repeats[queries] == 1) & (repeats[sources] == 1)
                mask |= np.minimum(repeats[queries], repeats[sources]) >= self.min_words
                run_pairs = np.flatnonzero(~mask)
                for start in range(0, len(run_pairs), _COUNT_BATCH_SIZE):
                    src_idx = sources[
                        batch := run_pairs[start : start + _COUNT_BATCH_SIZE]
                    ]
                    mask[batch] = self._aligns_somewhere(
                        contexts[query_ends[batch]], words[src_idx], repeats[src_idx]
                    )
                if mask.any():
                    yield np.array(
                        np.divmod(
                            np.unique(queries[mask] * len(ranks) + sources[mask]),
                            len(ranks),
                        )
                    )

    def _shifted(
        self,
        words: np.ndarray,
        repeats: np.ndarray,
        rows: np.ndarray,
        shifts: np.ndarray,
    ) -> np.ndarray:
        """Return the context of each row in ``rows``, centred on the repeat at offset ``shifts`` from its first."""
        contexts = words[rows]
        run_rows = np.flatnonzero(repeats[rows] > 1)
        centres = np.repeat(contexts[run_rows, self.reach, None], self.reach, axis=1)
        expanded = np.hstack(
            [
                contexts[run_rows, : self.reach],
                centres,
                contexts[run_rows, self.reach :],
            ]
        )
        n_before, n_after = np.minimum(
            [shifts[run_rows], repeats[rows[run_rows]] - 1 - shifts[run_rows]],
            self.reach,
        )
        windows = sliding_window_view(expanded, self.reach, axis=1)
        idx = np.arange(len(run_rows))
        contexts[run_rows] = np.hstack(
            [windows[idx, n_before], windows[idx, 2 * self.reach - n_after]]
        )
        return contexts

    def _spelled_out(
        self, pairs: np.ndarray, repeats: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (row pairs, shifts), pairing every repeat of either row with the other's first repeat.

        Source repeats beyond ``reach`` of both ends of their run have identical contexts, so only one is emitted.
        """
        n_query, n_source = repeats[pairs]
        n_skipped = np.maximum(n_source - 2 * self.reach - 1, 0)
        ends = np.cumsum(sizes := n_query + n_source - n_skipped - 1)
        for start in range(0, sizes.sum(), _COUNT_BATCH_SIZE):
            flat_idx = np.arange(start, min(start + _COUNT_BATCH_SIZE, ends[-1]))
            pair_idx = np.searchsorted(ends, flat_idx, "right")
            shifts = (
                flat_idx - (ends[pair_idx] - sizes[pair_idx]) - (n_query[pair_idx] - 1)
            )
            yield pairs[:, pair_idx], np.maximum(
                [-shifts, shifts + n_skipped[pair_idx] * (shifts > self.reach)], 0
            )

    def _in_company(
        self,
        words: np.ndarray,
        groups: np.ndarray,
        ranks: np.ndarray,
        is_query: np.ndarray,
    ) -> np.ndarray:
        """Return the rows that share enough trigrams with the rest of their group to be a passage or its source.

        An edit changes at most three trigrams. Dropping rows can disqualify others, so the filter is repeated as long
        as each pass removes at least a quarter of the remaining rows.
        """
        rows = np.arange(len(words))
        max_miss_rate = 3 * (1 - self.min_identity)
        while len(rows):
            is_shared = self._shared_triples(
                words[rows], groups[rows], ranks[rows], is_query[rows]
            )
            eligible = np.flatnonzero(
                is_shared.sum(axis=1) >= self.min_words * (1 - max_miss_rate) - 2.001
            )
            rows = rows[eligible[self.has_triples(is_shared[eligible])]]
            if 4 * len(rows) > 3 * len(is_shared):
                break
        return rows

    def _shared_triples(
        self,
        words: np.ndarray,
        groups: np.ndarray,
        ranks: np.ndarray,
        is_query: np.ndarray,
    ) -> np.ndarray:
        """Flag the trigrams that appear on the same side in both a query row and an earlier row of their group."""
        keys = seed_hashes(words, 3)
        keys[:, : self.reach] += mixed(2 * groups.astype(np.uint64))[:, None]
        keys[:, self.reach :] += mixed(2 * groups.astype(np.uint64) + 1)[:, None]
        # Store each key's position in its low bits so that equal trigrams sort in row order.
        is_shared = np.zeros(keys.shape, bool)
        pos_mask = np.uint64((1 << keys.size.bit_length()) - 1)
        keys &= ~pos_mask
        keys |= np.arange(keys.size, dtype=np.uint64).reshape(keys.shape)
        keys = np.sort(
            keys[(words[:, :-2] != _OUT_OF_BOUNDS) & (words[:, 2:] != _OUT_OF_BOUNDS)]
        )
        edges = np.flatnonzero(
            np.diff(keys[1:] ^ keys[:-1] <= pos_mask, prepend=False, append=False)
        )
        sizes = edges[1::2] - edges[::2] + 1
        positions = (keys[concat_ranges(edges[::2], sizes)] & pos_mask).view(np.int64)
        starts = np.cumsum(sizes) - sizes
        rows = positions // is_shared.shape[1]
        max_query_rank = np.maximum.reduceat(
            np.where(is_query, ranks, ranks.min())[rows], starts
        )
        is_shared.ravel()[positions] = np.repeat(
            max_query_rank > ranks[rows[starts]], sizes
        )
        return is_shared

    def _counted(
        self, pending: list[tuple[np.ndarray, ...]]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Filter batches of (index pairs, query words, source words) by edit distance and return the matches.

        A pair appears once per shift of its source's repeats, and matches if any of those shifts aligns.
        """
        pairs, words, sources = map(np.concatenate, zip(*pending))
        is_first = np.append(True, np.diff(pairs, axis=0).any(axis=1))
        pair_ids = np.cumsum(is_first) - 1
        is_match = np.zeros(is_first.sum(), bool)
        is_match[pair_ids[self._aligns_unshifted(words, sources)]] = True
        if (is_unmatched := ~is_match[pair_ids]).any():
            is_match[
                pair_ids[is_unmatched][
                    self._aligns(words[is_unmatched], sources[is_unmatched])
                ]
            ] = True
        return _group_by_occurrence(pairs[is_first][is_match])

    def _with_room(
        self,
        words: np.ndarray,
        ranks: np.ndarray,
        prev_words: np.ndarray,
        is_query: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the (query, source) pairs that share enough bigrams, for each tile of a single seed's sources."""
        bigrams = np.full_like(words, _OUT_OF_BOUNDS)
        w1 = words[:, :-1]
        w2 = words[:, 1:]
        np.maximum(
            w1 * 40502 + w2,
            1,
            out=bigrams[:, :-1],
            where=(w1 != _OUT_OF_BOUNDS) & (w2 != _OUT_OF_BOUNDS),
        )
        min_shared = self.min_words * (2 * self.min_identity - 1) - 1.001
        for source_start in range(0, len(bigrams), _TILE_SIZE):
            sources = np.arange(
                source_start, min(source_start + _TILE_SIZE, len(bigrams))
            )
            queries = np.flatnonzero(is_query & (ranks > ranks[source_start]))
            if not len(queries):
                break
            has_bigram, has_word = self._tables[:, : len(sources) << 16].reshape(
                2, -1, len(sources)
            )
            cells, word_cells = (
                (hashes[sources], (sources - source_start)[:, None])
                for hashes in (bigrams, words)
            )
            has_bigram[cells], has_bigram[_OUT_OF_BOUNDS] = (
                has_word[word_cells],
                has_word[_OUT_OF_BOUNDS],
            ) = (1, 0)
            candidates = []
            for query_start in range(0, len(queries), _TILE_SIZE):
                tile = queries[query_start : query_start + _TILE_SIZE]
                is_shared = has_bigram.take(bigrams[tile], axis=0)
                in_source = has_word.take(words[tile], axis=0)
                eligible = (ranks[tile, None] > ranks[sources]) & (
                    prev_words[tile, None] != prev_words[sources]
                )
                eligible &= (
                    in_source.sum(axis=1, dtype=self._count_type)
                    >= self.min_words * self.min_identity - 0.001
                )
                rows, columns = np.nonzero(
                    eligible
                    & (is_shared.sum(axis=1, dtype=self._count_type) >= min_shared)
                )
                if len(rows):
                    mask = self._has_words(in_source[rows, :, columns])
                    rows, columns = rows[mask], columns[mask]
                    mask = self._has_room(
                        is_shared[rows, :, columns],
                        bigrams[tile[rows]] != _OUT_OF_BOUNDS,
                    )
                    candidates.append([tile[rows[mask]], sources[columns[mask]]])
            has_bigram[cells] = has_word[word_cells] = 0
            if candidates:
                yield np.concatenate(candidates, axis=1)

    @cached_property
    def _tables(self) -> np.ndarray:
        return np.zeros((2, _TILE_SIZE << 16), np.uint8)

    @cached_property
    def _count_type(self) -> np.dtype:
        return np.min_scalar_type(2 * self.reach)

    def _has_room(self, is_shared: np.ndarray, in_bounds: np.ndarray) -> np.ndarray:
        """Check whether each row has a span of at least ``min_words`` around its centre with enough shared bigrams."""
        max_miss_rate = 2 * (1 - self.min_identity)
        scores = np.where(in_bounds, is_shared + (max_miss_rate - 1), -4 * self.reach)
        return self._most_spare(scores, self.min_words - 1) + max_miss_rate >= -1e-6

    def _has_words(self, in_source: np.ndarray) -> np.ndarray:
        """Check whether each row has a passage whose first word, last word and enough others occur in the source."""
        bits = np.ascontiguousarray(np.packbits(in_source, axis=1))
        patterns = pa.Array.from_buffers(
            pa.binary(bits.shape[1]), len(bits), [None, pa.py_buffer(bits)]
        )
        _, first_idx, inverse = np.unique(
            patterns.dictionary_encode().indices, return_index=True, return_inverse=True
        )
        distinct = in_source[first_idx]
        return (
            self._most_spare(
                distinct - float(self.min_identity), self.min_words, distinct
            )[inverse]
            >= -1e-6
        )

    def _most_spare(
        self, scores: np.ndarray, min_length: int, is_endpoint: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's maximum subarray sum over at least ``min_length`` scores around the centre.

        If ``is_endpoint`` is given, the subarray must start and end at positions where it is true.
        """
        centre = self.reach
        prefix_sums = np.zeros((len(scores), scores.shape[1] + 1))
        np.cumsum(scores, axis=1, out=prefix_sums[:, 1:])
        start_sums = prefix_sums[:, : centre + 1]
        end_sums = prefix_sums[:, centre - 1 :]
        if is_endpoint is not None:
            start_sums = np.where(is_endpoint[:, : centre + 1], start_sums, np.inf)
            end_sums = np.where(is_endpoint[:, centre - 2 :], end_sums, -np.inf)
        suffix_max = np.maximum.accumulate(end_sums[:, ::-1], axis=1)[:, ::-1]
        earliest_end = np.maximum(np.arange(centre + 1) + min_length - (centre - 1), 0)
        return (suffix_max[:, earliest_end] - start_sums).max(axis=1)

    def _aligns_unshifted(self, words: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Check whether each row pair aligns over exactly ``min_words`` around the centre using only substitutions."""
        size = self.min_words
        window = slice(self.reach - size, self.reach + size)
        is_match = (words[:, window] == sources[:, window]) & (
            words[:, window] != _OUT_OF_BOUNDS
        )
        edits = np.cumsum(~is_match, axis=1, dtype=self._count_type)
        starts = slice(size + 1)
        ends = slice(size - 1, None)
        within_budget = edits[:, ends] - edits[:, starts] <= int(
            (1 - self.min_identity) * size + 1e-6
        )
        return (within_budget & is_match[:, starts] & is_match[:, ends]).any(axis=1)

    def _aligns(self, words: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Check whether each row pair has a passage through the centre that starts and ends with matching words.

        The difference in how often the two rows have used the centre word is a lower bound on the edit distance.
        That bound alone rules out most shifts of a run of repeated words.
        """
        query, source, centres = (
            self._sides(words),
            self._sides(sources),
            np.tile(words[:, self.reach], 2),
        )
        deltas = (query == centres).view(np.int8) - (source == centres).view(np.int8)
        count_diff = np.zeros(len(centres), np.int32)
        min_edits = np.zeros((self.reach + 1, len(centres)), np.int32)
        for pos, delta in enumerate(deltas):
            count_diff += delta
            np.maximum(min_edits[pos], np.abs(count_diff), out=min_edits[pos + 1])
        if (mask := self._fits(min_edits)).any():
            query, source = (
                sides.compress(np.tile(mask, 2), axis=1) for sides in (query, source)
            )
            mask[mask] = self._fits(self._fewest_edits(query, source)[0])
        return mask

    def _aligns_somewhere(
        self, words: np.ndarray, sources: np.ndarray, source_repeats: np.ndarray
    ) -> np.ndarray:
        """Check whether each row pair could align at any shift of its repeated centre word.

        Removing that word from both rows adds no edits and makes all shifts equivalent. Each occurrence of the word
        in a passage beyond the source's count also costs an edit.
        """
        query = self._sides(words)
        source = self._sides(sources)
        centres = np.tile(words[:, self.reach], 2)

        def drop_word(sides: np.ndarray) -> np.ndarray:
            order = np.argsort(sides == centres, axis=0, kind="stable")
            return np.take_along_axis(
                np.where(sides == centres, _OUT_OF_BOUNDS, sides), order, axis=0
            )

        is_rep = np.pad(query == centres, ((1, 0), (0, 0)))
        n_query = np.cumsum(is_rep, axis=0)
        n_src = (sources == words[:, [self.reach]]).sum(axis=1) + source_repeats - 1
        pos = np.arange(len(is_rep))[:, None] - n_query
        anchored, unanchored = np.take_along_axis(
            self._fewest_edits(drop_word(query), drop_word(source)), pos[None], 1
        )
        edits = np.where(is_rep, unanchored, anchored)
        surplus = np.where(
            np.isinf(edits), np.inf, np.maximum(n_query - np.tile(n_src, 2), 0)
        )
        return self._fits(edits) & self._fits(surplus)

    def _sides(self, rows: np.ndarray) -> np.ndarray:
        """Split rows at the centre into columns that read outwards: all left halves, then all right halves."""
        return np.vstack(
            [rows[:, self.reach - 1 :: -1], rows[:, self.reach :]]
        ).T.copy()

    def _fewest_edits(self, query: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Compute the banded edit distance of every prefix, first with and then without requiring a final match."""
        band = math.ceil(2 * self.min_words * (1 - self.min_identity))
        source = np.pad(source, ((band, band), (0, 0)), constant_values=_OUT_OF_BOUNDS)
        # Running edit distances, indexed by diagonal (the source's offset). Distances above the band are capped.
        cap = np.min_scalar_type(4 * band + 4).type(band + 1)
        edits = np.full((2 * band + 1, query.shape[1]), cap)
        edits[band:] = np.arange(band + 1)[:, None]
        distances, active = np.full(
            (2, self.reach + 1, query.shape[1]), cap
        ), np.arange(query.shape[1])
        distances[:, 0] = 0
        for pos in range(1, self.reach + 1):
            is_match = (source[: len(edits)] == query[0]) & (query[0] != _OUT_OF_BOUNDS)
            distances[0, pos, active] = (edits + ~is_match * cap).min(axis=0)
            inserted, edits = edits[1:] + 1, edits + (~is_match & (edits < cap))
            np.minimum(edits[:-1], inserted, out=edits[:-1])
            for step in (1 << power for power in range(band.bit_length())):
                np.minimum(edits[step:], edits[:-step] + step, out=edits[step:])
            distances[1, pos, active] = min_edits = edits.min(axis=0)
            is_active = (min_edits < cap) & (query[0] != _OUT_OF_BOUNDS)
            query, source = query[1:], source[1:]
            if not (n_active := np.count_nonzero(is_active)):
                break
            # Drop inactive columns only when there are enough of them to justify copying the rest.
            if 3 * n_active < 2 * len(active):
                active, query, source, edits = (
                    a.compress(is_active, axis=-1)
                    for a in (active, query, source, edits)
                )
        return np.where(distances < cap, distances, np.inf)

    def _fits(self, edits: np.ndarray) -> np.ndarray:
        """Check whether each row has left and right extensions that together form a passage within the edit budget."""
        slack = (1 - self.min_identity) * np.arange(len(edits))[:, None] - edits
        left, best_right = np.hsplit(slack, 2)
        for pos in range(len(slack) - 1, 0, -1):
            np.maximum(best_right[pos - 1], best_right[pos], out=best_right[pos - 1])
        return (
            left + best_right[np.maximum(self.min_words - np.arange(len(left)), 0)]
        ).max(axis=0) >= -1e-6


def _group_by_occurrence(pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group consecutive (occurrence, source) rows with the same occurrence into (occurrence, sources)."""
    occurrences, sources = pairs.T
    bounds = np.flatnonzero(np.diff(occurrences, prepend=-1, append=-1)).tolist()
    return (
        (occurrences[start], sources[start:end])
        for start, end in itertools.pairwise(bounds)
    )
