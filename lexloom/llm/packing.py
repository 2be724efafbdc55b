"""Packing tokenised documents into training sequences by minimum bin slack (Gupta and Ho 1999).

A document fills as many whole windows as it can, and its remainder is buffered in a pool. Each further window starts
with the longest buffered piece. A bitset subset-sum over the other pieces' lengths finds the total that comes closest
to filling it, and backtracking recovers how many pieces of each length make up that total.

Each task packs its own partition using a bounded pool, so neither text nor tokens are ever shuffled.
"""

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexloom import storage
from lexloom.llm.corpus import Corpus
from lexloom.llm.tokenizing import Encoder

_SCHEMA = """sequence_id bigint, n_tokens bigint, padded_length bigint, ids binary, pieces array<struct<
    doc_id: bigint, row_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""
_TOKENS_PER_BATCH = 1 << 19


class Piece(NamedTuple):
    """A contiguous slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = 2048,
    max_slack: int = 16,
    pool_windows: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every token of ``docs`` exactly once into rows of (sequence_id, n_tokens, padded_length, ids, pieces).

    Each document is encoded as its tokens followed by ``eos_id``; a null or empty text yields only that id. Every
    row is packed, including duplicates and rows with a null id, which a piece's ``row_id`` distinguishes. ``ids``
    holds little-endian unsigned 32-bit integers, padded with ``eos_id`` to ``window`` unless ``n_tokens`` is a power
    of two. Sequence ids are unique but not consecutive.

    A document that fits in the window is not split, unless the best fit would leave more than ``max_slack``
    positions unused: the longest buffered piece is then split to fill them. Set ``max_slack=window`` to disable
    this. The pool is packed once it holds enough tokens to fill ``pool_windows`` windows.
    """
    if window < 1 or max_slack < 0:
        raise ValueError("window must be positive and max_slack must not be negative")
    spark = docs.sparkSession
    schema = StructType.fromDDL(_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))
    tokenizer_broadcast = spark.sparkContext.broadcast(
        storage.read_text(spark, tokenizer_file)
    )

    def tokenize_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            row_keys = zip(batch["doc_id"].to_pylist(), batch["row_id"].to_pylist())
            for (doc_id, row_id), ids in zip(row_keys, encoder.encode(batch["text"])):
                yield Piece(
                    doc_id, row_id, len(ids) + 1, 0, np.append(ids, np.uint32(eos_id))
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        if (first_batch := next(batches, None)) is None:
            return
        windows = fill_windows(
            tokenize_documents(itertools.chain([first_batch], batches)),
            window,
            max_slack,
            pool_windows,
        )
        rows = (
            _build_sequence_row(*indexed_window, window, eos_id)
            for indexed_window in enumerate(windows, first_batch["row_id"][0].as_py())
        )
        for batch_rows in itertools.batched(rows, _TOKENS_PER_BATCH // window + 1):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    indexed_texts = Corpus(docs, id_col, text_col).texts.selectExpr(
        "*", "monotonically_increasing_id() AS row_id"
    )
    return indexed_texts.mapInArrow(pack_partition, schema)


def best_fit_lengths(counts: np.ndarray, capacity: int) -> Counter[int]:
    """Return the piece counts by length that best fill ``capacity``, preferring longer pieces.

    ``counts[length]`` is the number of available pieces of that length.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in np.flatnonzero(counts[: capacity + 1])[::-1].tolist():
        # Binary decomposition: groups of 1, 2, 4, ... pieces can sum to any count.
        remaining = min(int(counts[length]), capacity // length)
        group_size = 1
        while group_size := min(group_size, remaining):
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def fill_windows(
    documents: Iterable[Piece], window: int, max_slack: int, pool_windows: int
) -> Iterator[list[Piece]]:
    """Pack documents into windows and yield the pieces of each window."""
    pool = _PiecePool(window)
    for remainder in documents:
        while len(remainder.ids) > window:
            full_window, remainder = remainder.split(window)
            yield [full_window]
        # Copy the slice: a view would keep the whole document in memory while its remainder is buffered.
        pool.add(
            remainder._replace(ids=remainder.ids.copy())
            if remainder.start
            else remainder
        )
        if pool.n_tokens >= pool_windows * window:
            while pool.n_tokens >= window:
                yield pool.next_window(max_slack)
    while pool.n_tokens:
        yield pool.next_window(max_slack)


class _PiecePool:
    """A buffer of pieces to be packed, indexed by length."""

    def __init__(self, window: int):
        self.window, self.n_tokens = window, 0
        self._counts = np.zeros(window + 1, np.int64)
        self._pieces = defaultdict(list)

    def add(self, piece: Piece) -> None:
        self._pieces[len(piece.ids)].append(piece)
        self._counts[len(piece.ids)] += 1
        self.n_tokens += len(piece.ids)

    def _take(self, length: int) -> Piece:
        self._counts[length] -= 1
        self.n_tokens -= length
        return self._pieces[length].pop()

    def _take_longest(self) -> Piece:
        return self._take(int(np.flatnonzero(self._counts)[-1]))

    def next_window(self, max_slack: int) -> list[Piece]:
        pieces = [self._take_longest()]
        pieces += map(
            self._take,
            best_fit_lengths(self._counts, self.window - len(pieces[0].ids)).elements(),
        )
        slack = self.window - sum(len(piece.ids) for piece in pieces)
        if slack > max_slack and self.n_tokens:
            head, tail = self._take_longest().split(slack)
            pieces.append(head)
            self.add(tail)
        return pieces


def _build_sequence_row(
    sequence_id: int, pieces: list[Piece], window: int, pad_id: int
) -> tuple:
    *offsets, n_tokens = itertools.accumulate(
        (len(piece.ids) for piece in pieces), initial=0
    )
    padded_length = n_tokens if n_tokens.bit_count() == 1 else window
    padding = np.full(padded_length - n_tokens, pad_id, np.uint32)
    ids = np.concatenate([*(piece.ids for piece in pieces), padding], dtype="<u4")
    spans = [
        (p.doc_id, p.row_id, p.start, len(p.ids), p.doc_tokens, offset)
        for p, offset in zip(pieces, offsets)
    ]
    return sequence_id, n_tokens, padded_length, ids.tobytes(), spans
