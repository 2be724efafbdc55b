import itertools
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexloom.llm import queries
from lexloom.llm.packing import Piece, fill_windows, best_fit_lengths, pack_sequences
from lexloom.llm.tokenizing import Encoder, default_tokenizer_file
from tests.compare import read_table_rows
from tests.frames import get_physical_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)


def vocabulary(filename: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text()


def make_whole_text_encoder(tokenizer_json: str):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def plain_ids():
    return make_whole_text_encoder(vocabulary())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return Encoder(vocabulary(request.param)), make_whole_text_encoder(
        vocabulary(request.param)
    )


FRAGMENTS = [*"  \n\t\xa0\u2003\x85\x1c\0a'1é😀!", "  ", "the", "'s"]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=14).map(
            "".join
        )
        | st.text()
    )
)
def test_chunked_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, reference_encoder = encoders
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == list(map(reference_encoder, texts))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=10), st.integers(0, 40))
def test_best_fit_lengths_minimizes_slack(lengths, capacity):
    selected = best_fit_lengths(np.bincount(lengths, minlength=41), capacity)
    subset_sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in itertools.combinations(lengths, n)
    )
    assert selected <= Counter(lengths) and sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def get_packed_lengths(
    lengths: list[int], window: int, max_slack: int
) -> list[list[int]]:
    pieces = (
        Piece(n, n, length, 0, np.zeros(length, np.uint32))
        for n, length in enumerate(lengths)
    )
    return [
        [len(piece.ids) for piece in sequence]
        for sequence in fill_windows(pieces, window, max_slack, 100)
    ]


def test_packing_uses_fewer_windows_than_first_fit_decreasing():
    assert get_packed_lengths([5, 4, 4, 3, 2, 2], window=10, max_slack=10) == [
        [5, 2, 3],
        [4, 2, 4],
    ]


def test_pieces_are_split_only_to_stay_within_max_slack():
    assert get_packed_lengths([6] * 5, window=10, max_slack=10) == [[6]] * 5
    assert (
        list(map(sum, get_packed_lengths([6] * 5, window=10, max_slack=1))) == [10] * 3
    )


@pytest.mark.parametrize("pool_windows", [2, 2048])
def test_documents_round_trip_through_packed_sequences(spark, plain_ids, pool_windows):
    rows = make_edge_case_rows() + [(n, make_random_text(n, n)) for n in range(80)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    sequences = pack_sequences(
        docs_df, default_tokenizer_file(), 1, window=200, pool_windows=pool_windows
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    tokens_by_doc = defaultdict(list)
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (
            len(ids)
            == row.padded_length
            == (row.n_tokens if row.n_tokens.bit_count() == 1 else 200)
        )
        end_offsets = itertools.accumulate(p.length for p in row.pieces)
        assert [0, *end_offsets] == [*(p.offset for p in row.pieces), row.n_tokens]
        for p in row.pieces:
            tokens_by_doc[p.doc_id, p.doc_tokens, p.row_id] += enumerate(
                ids[p.offset : p.offset + p.length], p.start
            )
    reconstructed = Counter(
        (doc_id, n, tuple(sorted(ids))) for (doc_id, n, _), ids in tokens_by_doc.items()
    )
    expected = [(doc_id, [*plain_ids(text), 1]) for doc_id, text in rows]
    assert reconstructed == Counter(
        (doc_id, len(ids), tuple(enumerate(ids))) for doc_id, ids in expected
    )


def test_empty_input(spark):
    assert queries.packed_pieces(documents(spark, [])).isEmpty()


def test_query_packs_densely_without_shuffle(spark, data_dir, plain_ids):
    token_ids = {
        row["doc_id"]: np.array([*plain_ids(row["text"]), 1], "<u4")
        for row in read_table_rows(data_dir, "documents")
    }
    packed_df = queries.packed_documents(spark, data_dir)
    pieces = packed_df.collect()
    n_tokens = sum(map(len, token_ids.values()))
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    assert (
        sum(p.length for p in pieces)
        == n_tokens
        >= 0.995 * 2048 * len({p.sequence_id for p in pieces})
    )
    assert "Exchange" not in get_physical_plan(packed_df)
