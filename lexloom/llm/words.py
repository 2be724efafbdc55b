"""Tokenize and hash Arrow text columns directly on their byte buffers, without materializing strings."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Hashing uses about 30 bytes of memory per byte of text.
SLICE_BYTES = 1 << 19

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_HASH_BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


_CASELESS_BYTE_HASHES = mixed(
    np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + 1
)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each ``values[start:end]``, using prefix sums for constant time per span."""
    n_values = len(values)
    powers = np.cumprod(np.full(n_values + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(n_values + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    inverse_power = np.uint64(pow(_HASH_BASE, -n_values - 2, 1 << 64))
    return mixed(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[n_values - starts]
        * inverse_power
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and its offsets: the start of each text, followed by the end of the last."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of similar byte size, each at most ``max_bytes`` plus one text."""
    if len(texts):
        offsets = get_text_buffers(texts)[1]
        n_slices = offsets[-1] // max_bytes + 1
        start_rows = np.searchsorted(
            offsets, np.arange(n_slices) * offsets[-1] // n_slices
        )
        bounds = np.unique(np.append(start_rows, len(texts))).tolist()
        yield from map(slice, bounds, bounds[1:])


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, delimited by ASCII whitespace and stored as byte spans of ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # The words of text i have indices bounds[i]:bounds[i + 1].
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = get_text_buffers(texts)
        is_space = _IS_SPACE[data]
        boundary_before = np.append(True, is_space)
        boundary_after = np.append(is_space, True)
        boundary_before[offsets] = boundary_after[offsets] = True
        starts = np.flatnonzero(boundary_before[:-1] & ~is_space)
        return cls(
            data,
            starts,
            np.flatnonzero(boundary_after[1:] & ~is_space) + 1,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, ignoring ASCII case."""
        return hash_spans(_CASELESS_BYTE_HASHES[self.data], self.starts, self.ends)

    def runs(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of length ``n_words`` within a single text."""
        ngram_counts = np.maximum(self.counts - n_words + 1, 0)
        return np.repeat(np.arange(len(ngram_counts)), ngram_counts), concat_ranges(
            self.bounds[:-1], ngram_counts
        )
