"""Seed-chain-extend alignment for finding the passages that a text shares with a source.

Seeds on the same diagonal are merged into fragments. Fragments are linked into collinear chains, with a penalty
for the gaps between them (Abouelhoda and Ohlebusch 2005). Each chain is then aligned word by word: its gaps are
scored by edit distance (Myers 1999) and its ends extended by furthest-reaching edit paths (Ukkonen 1985).
"""

import itertools
import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Chain penalty per skipped word in either text. A matched word scores 1.
GAP_COST = 0.125
_ROUNDING_TOLERANCE = 1e-9
_HASH_BASE = 0x9E3779B97F4A7C15


class Fragment(NamedTuple):
    """An ungapped alignment of ``length`` words, at ``start`` in the text and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """A text span aligned to a source span with ``edits`` word edits. End positions are exclusive."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / (self.end - self.start)


def seed_hashes(words: np.ndarray, seed_words: int) -> np.ndarray:
    """Hash each n-gram of ``seed_words`` words along the last axis. The high bits are the best mixed."""
    words, n_seeds = words.astype(np.uint64), max(words.shape[-1] - seed_words + 1, 0)
    hashes = words[..., :n_seeds] * _HASH_BASE
    for offset in range(1, seed_words):
        hashes += words[..., offset : offset + n_seeds]
        hashes *= _HASH_BASE
    return hashes


def find_shared_fragments(
    words: np.ndarray,
    source: np.ndarray,
    seed_words: int,
    min_words: int,
    span_filter: Callable[[int, int], bool] = lambda start, end: True,
    prune_repeats: bool = False,
) -> list[Fragment]:
    """Find exact matches of at least ``seed_words`` words between the two texts, sorted by start.

    A match of ``min_words`` or more is a passage on its own and subsumes the matches it contains. Overlapping
    matches cannot be chained whole, so they are split. The result is empty if ``span_filter`` rejects the overall
    span. With ``prune_repeats``, single-word tandem repeats are reduced to a few unsplit passages.
    """

    def build_seed_keys(text: np.ndarray, sentinel: int) -> np.ndarray:
        """Pack each seed's hash (high bits) and preceding word (low bits). Matches start where only the words differ."""
        hashes = seed_hashes(text, seed_words)
        return hashes << 32 | np.append(sentinel, text)[: len(hashes)].astype(np.uint32)

    if min(len(words), len(source)) < seed_words:
        return []
    text_keys = build_seed_keys(words, 0)
    source_keys = build_seed_keys(source, 1)
    source_order = np.argsort(source_keys, kind="stable")
    source_keys = source_keys[source_order]
    text_order = np.argsort(text_keys)
    nearest = np.append(source_keys, source_keys[:1])[
        np.searchsorted(source_keys, text_keys[text_order] >> 32 << 32)
    ]
    shared_starts = np.sort(text_order[nearest >> 32 == text_keys[text_order] >> 32])
    if not len(shared_starts) or not span_filter(
        shared_starts[0], shared_starts[-1] + seed_words
    ):
        return []
    text_keys = text_keys[shared_starts]
    lower = np.searchsorted(source_keys, [text_keys >> 32 << 32, text_keys])
    upper = np.searchsorted(source_keys, [text_keys, text_keys | 0xFFFFFFFF], "right")
    match_starts = np.vstack([shared_starts, lower, upper])[
        :, (lower[0] < lower[1]) | (upper[0] < upper[1])
    ]
    fragments, covered_end = [], 0
    for start, hash_lo, key_lo, key_hi, hash_hi in match_starts.T.tolist():
        positions = (
            source_order[hash_lo:key_lo].tolist()
            + source_order[key_hi:hash_hi].tolist()
        )
        candidates = [
            (-_common_prefix_length(words[start:], source[position:]), position)
            for position in positions
        ]
        for neg_length, position in sorted(candidates):
            if (length := -neg_length) >= seed_words and start + length > covered_end:
                fragments.append(Fragment(start, position, length))
                covered_end = start + length if length >= min_words else covered_end
    fragments, repeats = (
        _prune_tandem_repeats(words, fragments, min_words)
        if prune_repeats
        else (fragments, [])
    )
    if not all(
        a.end <= b.start and a.source_end <= b.source_start
        for a, b in itertools.pairwise(fragments)
    ):
        fragments = [
            Fragment(start + offset, source_start + offset, end - offset)
            for start, source_start, length in fragments
            for offset, end in itertools.pairwise(
                [*range(0, min(length, min_words + 1), seed_words), length]
            )
        ]
    return sorted(fragments + repeats)


def _prune_tandem_repeats(
    words: np.ndarray, fragments: list[Fragment], min_words: int
) -> tuple[list[Fragment], ...]:
    """Return the non-repeat fragments and a minimal cover of long single-word repeats, which match at every shift."""
    n_changes = np.cumsum(words != np.roll(words, 1)).tolist()
    non_repeats = []
    cover = []
    for fragment in fragments:
        if n_changes[fragment.start] != n_changes[fragment.end - 1]:
            non_repeats.append(fragment)
        elif fragment.length >= min_words:
            if len(cover) > 1 and cover[-2].end >= fragment.start:
                cover.pop()
            cover.append(fragment)
    return non_repeats, cover


def _common_prefix_length(words: np.ndarray, source: np.ndarray) -> int:
    mismatches = words[: len(source)] != source[: len(words)]
    first_mismatch = int(mismatches.argmax())
    return first_mismatch if mismatches[first_mismatch] else len(mismatches)


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (value, index) entries."""

    def __init__(self, n_slots: int):
        self._nodes = [(-math.inf, -1)] * (n_slots + 1)

    def offer(self, slot: int, entry: tuple[float, int]) -> None:
        nodes, node = self._nodes, slot + 1
        while node < len(nodes) and entry > nodes[node]:
            nodes[node] = entry
            node += node & -node

    def best(self, n_slots: int) -> tuple[float, int]:
        nodes = self._nodes
        max_entry = nodes[n_slots]
        while n_slots := n_slots & n_slots - 1:
            if nodes[n_slots] > max_entry:
                max_entry = nodes[n_slots]
        return max_entry


def chain_fragments(fragments: Sequence[Fragment]) -> list[list[Fragment]]:
    """Partition ``fragments``, which must be sorted by start, into collinear chains, highest score first.

    Gap cost is linear in both texts, so a predecessor's priority is its score plus a term that depends only on its end.
    A sweep over the text inserts each fragment into the tree once it has ended, keyed by its end in the source.
    """
    ends = [start + length for start, _, length in fragments]
    source_ends = [source_start + length for _, source_start, length in fragments]
    slots = sorted(set(source_ends))
    pending = sorted(range(len(fragments)), key=ends.__getitem__, reverse=True)
    tree = _MaxFenwickTree(len(slots))
    scores = []
    predecessors = []
    for start, source_start, length in fragments:
        while ends[pending[-1]] <= start:
            index = pending.pop()
            priority = scores[index] + GAP_COST * (ends[index] + source_ends[index])
            tree.offer(bisect_left(slots, source_ends[index]), (priority, index))
        priority, index = tree.best(bisect_right(slots, source_start))
        gain = priority - GAP_COST * (start + source_start)
        scores.append(length + gain if gain > 0 else length)
        predecessors.append(index if gain > 0 else None)

    chains, unused = [], set(range(len(fragments)))
    for index in sorted(range(len(fragments)), key=scores.__getitem__, reverse=True):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(fragments[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align(
    words: np.ndarray,
    source: np.ndarray,
    chain: Sequence[Fragment],
    min_identity: float,
    min_words: int = 50,
    span_filter: Callable[[int, int], bool] = lambda start, end: True,
) -> Iterator[Alignment]:
    """Yield alignments for the maximal subchains that meet ``min_identity`` and pass ``span_filter``; they may overlap.

    A gap may contain any number of edits within the edit budget of the surrounding words. The remaining budget is used
    to extend the ends. A low-confidence extension is used only if the alignment would otherwise be too short.
    """
    max_edit_rate = 1 - min_identity
    for core in _maximal_alignments(words, source, chain, max_edit_rate):
        if not span_filter(core.start, core.end):
            continue
        left_exts = _extensions(
            words[: core.start][::-1],
            source[: core.source_start][::-1],
            max_edit_rate * min_words,
        )
        right_exts = _extensions(
            words[core.end :], source[core.source_end :], max_edit_rate * min_words
        )
        candidates = []
        for left, right in itertools.product(left_exts, right_exts):
            bounds = (
                core.start - left[0],
                core.end + right[0],
                core.source_start - left[1],
                core.source_end + right[1],
            )
            length = bounds[1] - bounds[0]
            edits = core.edits + left[2] + right[2]
            is_confident = left[3] and right[3]
            if edits <= max_edit_rate * length + _ROUNDING_TOLERANCE:
                candidates.append(
                    (
                        (
                            length >= min_words,
                            is_confident,
                            length * is_confident,
                            -edits,
                        ),
                        Alignment(*bounds, edits),
                    )
                )
        yield max(candidates, default=(None, core))[1]


def _maximal_alignments(
    words: np.ndarray,
    source: np.ndarray,
    chain: Sequence[Fragment],
    max_edit_rate: float,
) -> list[Alignment]:
    """Return alignments for the maximal subchains with at most ``max_edit_rate`` edits per word."""
    start = chain[0].start
    end = chain[-1].end
    source_start = chain[0].source_start
    source_end = chain[-1].source_end
    is_gapless = sum(frag.length for frag in chain) == end - start
    if (
        is_gapless
        and words[start:end].tobytes() == source[source_start:source_end].tobytes()
    ):
        return [Alignment(start, end, source_start, source_end, 0)]
    edits, edits_before, edits_after = 0, [], []
    for prev, frag in zip([None, *chain], chain):
        if prev:
            edits += _edit_distance(
                words[prev.end : frag.start],
                source[prev.source_end : frag.source_start],
            )
        edits_before.append(edits)
        edits += int(
            np.count_nonzero(
                words[frag.start : frag.end]
                != source[frag.source_start : frag.source_end]
            )
        )
        edits_after.append(edits)
    excess = [
        edits - max_edit_rate * frag.end for edits, frag in zip(edits_after, chain)
    ]
    suffix_min = list(itertools.accumulate(reversed(excess), min))[::-1]
    alignments, last_covered = [], -1
    for first, (edits, head) in enumerate(zip(edits_before, chain)):
        last = (
            bisect_right(
                suffix_min, edits - max_edit_rate * head.start + _ROUNDING_TOLERANCE
            )
            - 1
        )
        if last >= first and last > last_covered:
            tail, last_covered = chain[last], last
            alignments.append(
                Alignment(
                    head.start,
                    tail.end,
                    head.source_start,
                    tail.source_end,
                    edits_after[last] - edits,
                )
            )
    return alignments


def _wavefronts(
    words: Sequence[int], source: Sequence[int]
) -> Iterator[tuple[range, list[int]]]:
    """For 0, 1, ... edits, yield the diagonals (source minus text offset) and the furthest text offset on each."""
    n_words = len(words)
    n_source = len(source)
    diagonals = range(1)
    wavefront = [-1]
    for edits in range(max(n_words, n_source) + 1):
        min_diagonal = max(-edits, -n_words)
        previous = [-2] * (diagonals.start - min_diagonal + 1) + wavefront + [-2, -2]
        diagonals = range(min_diagonal, min(edits, n_source) + 1)
        wavefront = []
        for diagonal, offset, same_diag_offset, next_diag_offset in zip(
            diagonals, previous, previous[1:], previous[2:]
        ):
            if same_diag_offset >= offset:
                offset = same_diag_offset + 1
            if next_diag_offset >= offset:
                offset = next_diag_offset + 1
            limit = n_words if n_words < n_source - diagonal else n_source - diagonal
            while offset < limit and words[offset] == source[offset + diagonal]:
                offset += 1
            wavefront.append(offset if offset < limit else limit)
        yield diagonals, wavefront


def _edit_distance(words: np.ndarray, source: np.ndarray) -> int:
    """Compute the word-level edit distance, storing each column of the DP matrix as bit vectors of its deltas."""
    if not len(words) or not len(source):
        return len(words) + len(source)
    match_masks = {}
    for position, word in enumerate(words.tolist()):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    column_mask = (1 << len(words)) - 1
    vert_pos, vert_neg = column_mask, 0
    for word in source.tolist():
        equal = match_masks.get(word, 0) | vert_neg
        diag_zero = ((equal & vert_pos) + vert_pos) ^ vert_pos | equal
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = horiz_pos & diag_zero & column_mask
    return len(source) + vert_pos.bit_count() - vert_neg.bit_count()


def _extensions(
    words: np.ndarray, source: np.ndarray, max_excess_edits: float
) -> list[tuple[int, int, int, bool]]:
    """Return candidate extensions as (words, source words, edits, is_confident), each ending on a matching word.

    An extension is confident if at least half its words match or it reaches the end of both texts. The search stops
    once edits outnumber matches by more than ``max_excess_edits``; seeds beyond that point are handled by chaining.
    """
    extensions = [(0, 0, 0, True)]
    words, source, lookahead = (
        memoryview(words),
        memoryview(source),
        int(max_excess_edits + _ROUNDING_TOLERANCE) + 2,
    )
    if set(words[:lookahead]).isdisjoint(source[:lookahead]):
        return extensions
    for edits, (diagonals, wavefront) in enumerate(_wavefronts(words, source)):
        if 2 * edits - max(
            edits, *wavefront
        ) > max_excess_edits + _ROUNDING_TOLERANCE or extensions[-1][0] == len(words):
            break
        endpoints = [
            (offset, -abs(diagonal), diagonal)
            for diagonal, offset in zip(diagonals, wavefront)
            if offset > extensions[-1][0]
            and offset + diagonal > 0
            and words[offset - 1] == source[offset + diagonal - 1]
        ]
        if endpoints:
            offset, _, diagonal = max(endpoints)
            is_confident = offset >= 2 * edits or (offset, offset + diagonal) == (
                len(words),
                len(source),
            )
            extensions.append((offset, offset + diagonal, edits, is_confident))
    return extensions
