import random

import numpy as np
import pytest

from lexloom.functions.batches import create_small_df
from lexloom.llm.token_counts import count_tokens, list_token_files
from tests.compare import assert_same_rows

END = 0x0102


def reference_counts(name: str, token_ids: list[int]) -> list[tuple]:
    rows, start = [], 0
    for pos, token in enumerate(token_ids):
        if token == END:
            rows.append((name, len(rows), start, pos - start, True))
            start = pos + 1
    return rows + [(name, len(rows), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<i4", 1 << 22)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, id_type, block_tokens
):
    rng = random.Random(0)
    files = {
        # Adjacent 0x0200 and 0x0001 tokens contain the separator's bytes at an unaligned offset.
        "mixed": [rng.choice([END, 0x0200, 0x0001, 7, 7, 7]) for _ in range(700)],
        "one long": [5] * 500 + [END],
        "open": [5] * 70,
        "separators": [END] * 14,
        "empty": [],
    }
    for name, token_ids in files.items():
        np.array(token_ids, id_type).tofile(tmp_path / name)
    counts = count_tokens(
        list_token_files(spark, str(tmp_path)), END, id_type, block_tokens
    )
    result_df = counts.selectExpr(
        "substring_index(path, '/', -1)",
        "ordinal",
        "start",
        "n_tokens",
        "is_terminated",
    )
    assert_same_rows(
        result_df,
        [
            row
            for name, token_ids in files.items()
            for row in reference_counts(name, token_ids)
        ],
    )


def test_ignores_nulls_duplicates_and_extra_columns_in_file_list(spark, tmp_path):
    path = str(tmp_path / "tokens.bin")
    np.array([3, END, 4], "<u2").tofile(path)
    rows = [
        (path, 6, 1, "a"),
        (path, 6, 2, None),
        (None, 6, 3, "c"),
        (path, None, 4, "d"),
    ]
    files = create_small_df(
        spark, rows, "path string, length int, block int, ends string"
    )
    assert_same_rows(count_tokens(files, END), reference_counts(path, [3, END, 4]))
    assert count_tokens(files.limit(0), END).isEmpty()


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="whole 2-byte ids"):
        count_tokens(list_token_files(spark, str(tmp_path)), END)
