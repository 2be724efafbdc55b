"""Tests for the memory footprint of a broadcast language model on a Python worker."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from lexloom.decoding import in_batch
from lexloom.decoding.settings import Decoding


@pytest.mark.parametrize(("sample", "bytes_per_context"), [(False, 24), (True, 56)])
def test_serialized_model_is_compact(sample, bytes_per_context):
    contexts = [f"w{n // 100} w{n % 100}" for n in range(10_000)]
    candidates = {
        "next_token": ["w1"] * 10_000,
        "log_chance": np.zeros(10_000),
        "pool": np.arange(10_000),
    }
    config = Decoding(
        2,
        0,
        5,
        sample,
        1.0,
        top_k=50,
        top_p=1.0,
        beam_size=1,
        no_repeat_size=0,
        stop_tokens=(),
    )
    model = in_batch._index_candidates(
        pa.table({"context": contexts, **candidates}), config
    )
    assert len(pickle.dumps(model)) < bytes_per_context * len(contexts)


def test_greedy_step_expands_only_the_best_allowed_candidates():
    config = Decoding(
        2,
        0,
        5,
        False,
        1.0,
        top_k=50,
        top_p=1.0,
        beam_size=1,
        no_repeat_size=2,
        stop_tokens=(),
    )
    candidates = {
        "next_token": [f"w{n:02}" for n in range(50)],
        "log_chance": np.arange(50.0) // 2,
    }
    model = in_batch._index_candidates(
        pa.table({"context": [""] * 50, "pool": np.arange(50), **candidates}), config
    )
    prompts = in_batch._encode_tokens(
        pa.array([["a"], ["a", "w48", "a", "w49", "a"]]), model
    )
    parents, pools = in_batch._expand_beams(
        model, config, np.zeros(2, int), prompts, np.zeros((2, 0), int)
    )
    assert parents.tolist() == [0, 1]
    assert model.vocabulary.take(
        model.tokens[model.first_entries[pools]]
    ).to_pylist() == ["w48", "w46"]
