"""Save and load a configured stage and its model using the ``pyspark.ml`` pipeline persistence layout."""

import json
from dataclasses import fields

from pyspark.ml.util import MLReader, MLWriter

from lexloom import storage
from lexloom.models.store import ModelStore

_METADATA_FILE = "metadata/part-00000"
_MODEL_FOLDER = "model"


def _class_name(kind: type) -> str:
    return f"{kind.__module__}.{kind.__name__}"


class StageWriter(MLWriter):
    def __init__(self, stage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        spark, stage = self.sparkSession, self._stage
        params = {field.name: getattr(stage, field.name) for field in fields(stage)}
        if _MODEL_FOLDER in params:
            ModelStore(spark, path).save(_MODEL_FOLDER, params.pop(_MODEL_FOLDER))
        metadata = {
            "class": _class_name(type(stage)),
            "uid": stage.uid,
            "sparkVersion": spark.version,
        }
        storage.write_bytes(
            spark,
            f"{path}/{_METADATA_FILE}",
            json.dumps(metadata | {"paramMap": params}).encode(),
        )


class StageReader(MLReader):
    def __init__(self, kind: type):
        super().__init__()
        self._kind = kind

    def load(self, path: str):
        spark, stage_cls = self.sparkSession, self._kind
        if not storage.exists(spark, f"{path}/{_METADATA_FILE}"):
            raise FileNotFoundError(f"{path} holds no saved stage")
        metadata = json.loads(storage.read_text(spark, f"{path}/{_METADATA_FILE}"))
        if metadata["class"] != _class_name(stage_cls):
            raise ValueError(
                f"{path} holds a {metadata['class']}, not a {stage_cls.__name__}"
            )
        store = ModelStore(spark, path)
        model_kwargs = {
            _MODEL_FOLDER: store.load(field.type, _MODEL_FOLDER)
            for field in fields(stage_cls)
            if field.name == _MODEL_FOLDER
        }
        return stage_cls(**metadata["paramMap"], **model_kwargs)._resetUid(
            metadata["uid"]
        )
