"""Pretrained neural text models imported from ONNX exports."""

import json
import uuid
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import SparkSession

from lexloom import storage
from lexloom.models.store import Model

NETWORK_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
CONFIG_FILE = "config.json"
LABELS_FILE = "labels.txt"
# Some exporters write the tokenizer and labels to a separate subfolder.
ASSETS_FOLDER = "assets/"


@dataclass(frozen=True)
class ImportedModel(Model):
    """An ONNX export whose ``folder`` contains the network, its tokenizer and, for classifiers, its ``labels``.

    The network takes ``input_ids`` and, optionally, ``attention_mask`` and ``token_type_ids``. Its
    first output contains one vector per text or one per input position.
    """

    folder: str
    export_id: str
    labels: list[str]
    max_tokens: int
    storage_ref: str
    tokenizer_file: str = TOKENIZER_FILE

    @classmethod
    def from_export(
        cls, spark: SparkSession, folder: str, storage_ref: str, max_tokens: int = 512
    ) -> Self:
        """Validate and load an export. Labels come from the config's ``id2label`` or a labels file (one per line)."""

        def find_file(name: str) -> str | None:
            return next(
                (
                    p
                    for p in (name, ASSETS_FOLDER + name)
                    if storage.exists(spark, f"{folder}/{p}")
                ),
                None,
            )

        def read_file(name: str) -> str:
            return (
                storage.read_text(spark, f"{folder}/{find_file(name)}")
                if find_file(name)
                else ""
            )

        for name in (NETWORK_FILE, TOKENIZER_FILE):
            if not find_file(name):
                raise FileNotFoundError(f"The export {folder} has no {name}")
        config = json.loads(read_file(CONFIG_FILE) or "{}")
        id2label = config.get("id2label", {})
        labels = [id2label[idx] for idx in sorted(id2label, key=int)] or read_file(
            LABELS_FILE
        ).strip().splitlines()
        max_tokens = min(max_tokens, config.get("max_position_embeddings", max_tokens))
        return cls(
            folder,
            f"export-{uuid.uuid4().hex}",
            labels,
            max_tokens,
            storage_ref,
            find_file(TOKENIZER_FILE),
        )

    def save_files(self, spark: SparkSession, folder: str) -> None:
        # Executors fetch folders into the same directory, so each export needs a unique name.
        storage.copy(spark, self.folder, f"{folder}/{self.export_id}")

    def with_files_in(self, folder: str) -> Self:
        return replace(self, folder=f"{folder}/{self.export_id}")
