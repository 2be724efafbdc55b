"""Inference stage for imported ONNX models. Requires ``onnxruntime`` and ``tokenizers`` on the executors."""

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles

from lexloom import storage
from lexloom.annotations import (
    CATEGORY,
    DOCUMENT,
    NAMED_ENTITY,
    SENTENCE_EMBEDDINGS,
    TOKEN,
    WORD_EMBEDDINGS,
    Layer,
    AnnotationFrame,
)
from lexloom.functions import vectors
from lexloom.functions.batches import BatchCall, to_list_array, list_lengths, run_starts
from lexloom.models.imported import NETWORK_FILE, ImportedModel
from lexloom.operators.base import Annotator
from lexloom.operators.classifiers import attach_predictions


@dataclass(eq=False)
class ImportedModelRunner(Annotator):
    """Runs inference on whole documents, or on each sentence's tokens if ``per_token`` is set.

    Outputs predictions if the model has labels, and embeddings otherwise. Text over the model's token limit
    is split into windows whose outputs are averaged, so nothing is truncated. The network is loaded once per task.
    """

    model: ImportedModel
    per_token: bool = False
    batch_size: int = 32
    storage_ref: str | None = None

    def build(self, frame: AnnotationFrame) -> Layer:
        if self.batch_size < 1:
            raise ValueError("The batch size must be positive")
        model_dir = self._reachable_folder(frame)
        network = _OnnxNetwork(
            model_dir, self.model.tokenizer_file, self.model.max_tokens, self.batch_size
        )
        if self.per_token:
            spans = frame.find(self.input_cols, TOKEN)
            label_kind = NAMED_ENTITY
            embedding_kind = WORD_EMBEDDINGS
            outputs = BatchCall(
                network.per_token,
                (spans.result, spans.segment),
                vectors.FLOAT_EMBEDDINGS,
            )
        else:
            spans = frame.find(self.input_cols, DOCUMENT)
            label_kind = CATEGORY
            embedding_kind = SENTENCE_EMBEDDINGS
            outputs = BatchCall(
                network.per_document, (spans.result,), vectors.FLOAT_EMBEDDINGS
            )
        if self.model.labels:
            predict = partial(vectors.decide, labels=self.model.labels)
            return attach_predictions(
                frame, spans, label_kind, outputs.then(predict, vectors.PREDICTIONS)
            )
        storage_ref = self.storage_ref or self.model.storage_ref
        return replace(
            spans, kind=embedding_kind, embeddings=outputs, storage_ref=storage_ref
        )

    def _reachable_folder(self, frame: AnnotationFrame) -> str:
        """Return the model directory for executors: read a mounted path in place, otherwise use ``addFile``."""
        spark = frame.df.sparkSession
        model_uri = storage.qualify_path(spark, self.model.folder)
        if model_uri.startswith("file:"):
            return model_uri.removeprefix("file:")
        spark.sparkContext.addFile(model_uri, recursive=True)
        return model_uri.rpartition("/")[2]


@dataclass
class _OnnxNetwork:
    folder: str
    tokenizer_file: str
    max_tokens: int
    batch_size: int

    @cached_property
    def _loaded(self):
        import onnxruntime
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model_dir = (
            self.folder if os.path.isabs(self.folder) else SparkFiles.get(self.folder)
        )
        tokenizer = Tokenizer.from_file(os.path.join(model_dir, self.tokenizer_file))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", 1))
        return tokenizer, onnxruntime.InferenceSession(
            os.path.join(model_dir, NETWORK_FILE), options
        )

    def per_document(self, documents: pa.Array) -> pa.Array:
        texts = documents.flatten().to_pylist()
        sums = [0] * len(texts)
        subword_counts = np.zeros(len(texts))
        for text_idx, window, output in self._outputs(texts, pretokenized=False):
            sums[text_idx] += (
                output.sum(axis=0) if output.ndim == 2 else output * len(window)
            )
            subword_counts[text_idx] += len(window)
        return self._means(sums, subword_counts, list_lengths(documents))

    def per_token(self, tokens: pa.Array, segments: pa.Array) -> pa.Array:
        words = tokens.flatten()
        sentence_starts = np.flatnonzero(run_starts(segments))
        sentences = to_list_array(
            words, np.diff(sentence_starts, append=len(words))
        ).to_pylist()
        sums = [0] * len(words)
        subword_counts = np.zeros(len(words))
        for sentence_idx, window, output in self._outputs(sentences, pretokenized=True):
            if output.ndim != 2:
                raise ValueError(
                    "This network gives one output per text and cannot label tokens"
                )
            for word_idx, vector in zip(window.word_ids, output):
                if word_idx is not None:
                    sums[sentence_starts[sentence_idx] + word_idx] += vector
                    subword_counts[sentence_starts[sentence_idx] + word_idx] += 1
        return self._means(sums, subword_counts, list_lengths(tokens))

    def _outputs(self, texts: list, pretokenized: bool) -> Iterator[tuple]:
        """Yield (text index, window, output) tuples. Windows are batched by length to avoid padding."""
        tokenizer, windows = self._loaded[0], []
        for text_idx, encoding in enumerate(
            tokenizer.encode_batch(texts, pretokenized, add_special_tokens=False)
        ):
            encoding.truncate(
                self.max_tokens - tokenizer.num_special_tokens_to_add(False)
            )
            first_window = tokenizer.post_process(encoding)
            windows += [
                (text_idx, window)
                for window in (first_window, *first_window.overflowing)
                if len(window)
            ]
        windows.sort(key=lambda item: len(item[1]))
        for _, bucket in groupby(windows, key=lambda item: len(item[1])):
            bucket = list(bucket)
            for start in range(0, len(bucket), self.batch_size):
                batch = bucket[start : start + self.batch_size]
                outputs = self._run(
                    np.array([window.ids for _, window in batch], dtype=np.int64)
                )
                yield from ((*item, output) for item, output in zip(batch, outputs))

    def _run(self, ids: np.ndarray) -> np.ndarray:
        session = self._loaded[1]
        inputs = {
            "input_ids": ids,
            "attention_mask": np.ones_like(ids),
            "token_type_ids": np.zeros_like(ids),
        }
        return session.run(
            None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
        )[0]

    def _means(
        self, sums: list, subword_counts: np.ndarray, row_sizes: np.ndarray
    ) -> pa.Array:
        output_dim = self._run(np.zeros((1, 1), dtype=np.int64)).shape[-1]
        means = np.zeros((len(sums), output_dim), dtype=np.float32)
        for i, total in enumerate(sums):
            means[i] = total / max(subword_counts[i], 1)
        return vectors.to_embeddings(means, subword_counts, row_sizes)
