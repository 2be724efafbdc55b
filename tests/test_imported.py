"""Tests for imported ONNX models, using a stub model that only does an embedding lookup per WordPiece token."""

import json

import numpy as np
import pytest

from lexloom.models.imported import ImportedModel
from lexloom.operators.imported import ImportedModelRunner
from lexloom.operators.tokens import tokenize_text
from lexloom.plans.stage_lists import StageList
from tests.frames import column, texts

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

WORDPIECE_VECTORS = {
    "[UNK]": [0, 0],
    "[CLS]": [0, 0],
    "bad": [4, 0],
    "good": [0, 4],
    "##ish": [2, 0],
}


def field(field_number, *parts):
    """Encode a short length-delimited protobuf field."""
    payload = b"".join(parts)
    return (
        bytes([field_number << 3 | 2, len(payload) | 0x80, len(payload) >> 7]) + payload
    )


@pytest.fixture
def export(tmp_path):
    shape_and_type = bytes([8, len(WORDPIECE_VECTORS), 8, 2, 16, 1])
    graph = field(
        7,
        field(
            1,
            field(1, b"table"),
            field(1, b"input_ids"),
            field(2, b"out"),
            field(4, b"Gather"),
        ),
        field(
            5,
            shape_and_type,
            field(8, b"table"),
            field(9, np.array([*WORDPIECE_VECTORS.values()], np.float32).tobytes()),
        ),
        field(11, field(1, b"input_ids"), field(2, field(1, bytes([8, 7])))),
        field(12, field(1, b"out"), field(2, field(1, bytes([8, 1])))),
    )
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "model.onnx").write_bytes(
        bytes([8, 8]) + graph + field(8, bytes([16, 17]))
    )
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordPiece(
            {piece: n for n, piece in enumerate(WORDPIECE_VECTORS)}
        )
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.save(str(export_dir / "tokenizer.json"))
    return export_dir


@pytest.mark.parametrize("batch_size", [1, 8])
def test_embeddings_are_mean_pooled_over_wordpieces_and_windows(
    spark, export, batch_size
):
    model = ImportedModel.from_export(spark, str(export), "tiny", max_tokens=3)
    stages = [
        ImportedModelRunner("document", "whole", model, batch_size=batch_size),
        ImportedModelRunner(
            "token", "each", model, per_token=True, batch_size=batch_size
        ),
    ]
    df = tokenize_text(
        texts(spark, ["x goodish x bad", None]), "text", *stages
    ).to_frame()
    assert column(df, "whole.embeddings") == [[[6 / 8, 4 / 8]], []]
    assert column(df, "each.embeddings") == [[[0, 0], [1, 2], [0, 0], [4, 0]], []]


def test_configured_stages_load_saved_model_by_name(spark, store, export):
    (export / "config.json").write_text(
        json.dumps({"id2label": {"1": "positive", "0": "negative"}})
    )
    store.save("moods", ImportedModel.from_export(spark, str(export), "moods"))
    (export / "model.onnx").write_bytes(b"")
    shared_params = {"inputCols": ["document", "token"], "model_name": "moods"}
    stages = [
        {
            "name": "document_assembler",
            "params": {"inputCol": "text", "outputCol": "document"},
        },
        {"name": "tokenizer", "params": {"inputCol": "document", "outputCol": "token"}},
        {
            "name": "sequence_classifier",
            "params": {"outputCol": "mood", **shared_params},
        },
        {"name": "token_classifier", "params": {"outputCol": "moods", **shared_params}},
        {"name": "finisher", "params": {"inputCols": ["mood", "moods"]}},
    ]
    df = StageList({"stages": stages}).run(texts(spark, ["good bad good"]), store)
    assert column(df, "array(mood, moods)") == [
        ["positive", "positive@negative@positive"]
    ]


def test_rejects_incomplete_export(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="model.onnx"):
        ImportedModel.from_export(spark, str(tmp_path), "tiny")
