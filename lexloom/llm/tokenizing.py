"""Encode texts as token ids using a vocabulary file in the JSON format of the ``tokenizers`` library."""

import itertools
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lexloom.llm.words import concat_ranges, get_text_buffers, iter_text_slices

_SLICE_BYTES = 24 << 20
_CHUNKS_PER_CALL = 256


def default_tokenizer_file() -> str:
    """Return the URI of the byte-level vocabulary in the directory set by environment variable ``TOKENIZER_DIR``."""
    return f"file:{Path(os.environ['TOKENIZER_DIR'], 'byte_bpe_50k.json').resolve()}"


class Encoder:
    """Encodes texts without special tokens; special token strings in the input are treated as ordinary text.

    In a plain byte-level vocabulary, no token spans a word and the space after it. In that case texts are split at
    those spaces and each distinct chunk is encoded once, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_byte_level = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text as a uint32 array."""
        if not self._is_byte_level:
            return (self._ids(text.as_py()) for text in texts)
        slices = iter_text_slices(texts, _SLICE_BYTES)
        return itertools.chain.from_iterable(
            self._encode_by_chunks(texts[rows]) for rows in slices
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        encoded = self._tokenizer.encode_batch_fast(
            [text], isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoded[0].ids, np.uint32)

    def _encode_by_chunks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        chunks, chunk_offsets = _dictionary_encode_chunks(texts)
        distinct = chunks.dictionary
        indices = chunks.indices.to_numpy()
        starts = range(0, len(distinct) + 1, _CHUNKS_PER_CALL)
        ids = np.concatenate(
            [
                self._ids(distinct[start : start + _CHUNKS_PER_CALL].to_pylist())
                for start in starts
            ]
        )
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            get_text_buffers(distinct)[1],
            side="right",
        )
        n_ids = np.diff(id_offsets)
        for start, end in itertools.pairwise(chunk_offsets):
            text_chunks = indices[start:end]
            yield ids[concat_ranges(id_offsets[text_chunks], n_ids[text_chunks])]


def _dictionary_encode_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, list[int]]:
    """Split texts before every space adjacent to a visible ASCII character.

    Return the dictionary-encoded chunks and the offset of each text's first chunk.
    """
    data, offsets = get_text_buffers(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (is_visible[:-2] | is_visible[2:]) & (data[1:-1] == 0x20)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks.dictionary_encode(), np.searchsorted(boundaries, offsets).tolist()


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and config["normalizer"] is None
        and not any(
            config["model"].get(affix)
            for affix in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in config["added_tokens"])
    )
