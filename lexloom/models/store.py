"""Save and load models by name and language."""

import json
import re
from dataclasses import dataclass, field, fields
from typing import Self, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lexloom import storage

MULTILINGUAL = "xx"

_MANIFEST = "_model.json"
_PATH_PART = re.compile(r"[^\W_][\w.+-]*")


class UnknownModel(LookupError):
    """Raised when no model of the requested type is saved under the given name."""


@dataclass(frozen=True)
class Model:
    """Base dataclass for models. DataFrame fields are saved as Parquet and all other fields as JSON."""

    @classmethod
    def from_store_tables(
        cls, store: "ModelStore", name: str, lang: str
    ) -> Self | None:
        """Load the model from the store's vector or lexicon table, if this model type supports it."""
        return None

    def save_files(self, spark: SparkSession, directory: str) -> None:
        """Copy any files the model needs into ``directory``."""

    def with_files_in(self, directory: str) -> Self:
        """Return the model configured to read the files that ``save_files`` wrote to ``directory``."""
        return self


M = TypeVar("M", bound=Model)


@dataclass(frozen=True)
class ModelStore:
    """A versioned model store in the directory ``root``, with two optional fallback tables.

    ``vectors`` holds word vectors and linear classifiers as (model_name, entry, storage_ref,
    weights, bias). ``lexicon`` holds stop words and lemmas as (entry_kind, lang, form, lemma).
    """

    spark: SparkSession
    root: str
    vectors: DataFrame | None = None
    lexicon: DataFrame | None = None
    _loaded: dict[tuple, Model | None] = field(
        default_factory=dict, init=False, repr=False
    )

    def save(self, name: str, model: Model, lang: str = "en") -> None:
        """Save ``model``, superseding any earlier version with the same name and language.

        Each save uses a new version directory and writes the manifest last, so a failed save
        leaves the previous version active and jobs reading that version are unaffected.
        """
        model_dir = self._home(name, lang)
        version_dir = f"{model_dir}/v{self._highest_version(model_dir) + 1}"
        model.save_files(self.spark, version_dir)
        manifest = {"kind": type(model).__name__, "settings": {}, "tables": {}}
        for model_field in fields(model):
            value = getattr(model, model_field.name)
            if isinstance(value, DataFrame):
                value.write.parquet(f"{version_dir}/{model_field.name}")
                manifest["tables"][model_field.name] = value.schema.jsonValue()
            else:
                manifest["settings"][model_field.name] = value
        storage.write_bytes(
            self.spark,
            f"{version_dir}/{_MANIFEST}.partial",
            json.dumps(manifest).encode(),
        )
        storage.rename(
            self.spark,
            f"{version_dir}/{_MANIFEST}.partial",
            f"{version_dir}/{_MANIFEST}",
        )

    def load(self, kind: type[M], name: str, lang: str = "en") -> M:
        """Load the model saved as ``name`` for ``lang``, falling back to the multilingual model.

        Models are cached, so stages that load the same model share one instance and one broadcast copy.
        """
        version_dir = self._folder(name, lang)
        cache_key = (kind, version_dir or (name, lang))
        if cache_key not in self._loaded:
            self._loaded[cache_key] = (
                self._read(kind, name, version_dir)
                if version_dir
                else kind.from_store_tables(self, name, lang)
            )
        if self._loaded[cache_key] is None:
            raise UnknownModel(
                f"No {kind.__name__} is saved as {name!r} for the language {lang!r}"
            )
        return self._loaded[cache_key]

    def holds(self, kind: type[Model], name: str, lang: str = "en") -> bool:
        """Return whether ``load`` would find a model of this type in the store's directory."""
        version_dir = self._folder(name, lang)
        return (
            bool(version_dir) and self._manifest(version_dir)["kind"] == kind.__name__
        )

    def _folder(self, name: str, lang: str) -> str | None:
        for model_dir in (self._home(name, lang), self._home(name, MULTILINGUAL)):
            if version := self._highest_version(model_dir, holding=f"/{_MANIFEST}"):
                return f"{model_dir}/v{version}"
        return None

    def _manifest(self, version_dir: str) -> dict:
        return json.loads(storage.read_text(self.spark, f"{version_dir}/{_MANIFEST}"))

    def _home(self, name: str, lang: str) -> str:
        for part in (name, lang):
            if not _PATH_PART.fullmatch(part):
                raise ValueError(
                    f"{part!r} cannot name a model or language; use letters, digits and _ . + -"
                )
        return f"{self.root}/{name}/{lang}"

    def _highest_version(self, model_dir: str, holding: str = "") -> int:
        paths = storage.glob(self.spark, f"{model_dir}/v[0-9]*{holding}")
        return max(
            (int(path.removesuffix(holding).rpartition("/v")[2]) for path in paths),
            default=0,
        )

    def _read(self, kind: type[M], name: str, version_dir: str) -> M:
        manifest = self._manifest(version_dir)
        if manifest["kind"] != kind.__name__:
            raise UnknownModel(
                f"The model {name!r} is a {manifest['kind']}, not a {kind.__name__}"
            )
        tables = {
            table_name: self.spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{version_dir}/{table_name}"
            )
            for table_name, schema in manifest["tables"].items()
        }
        return kind(**manifest["settings"], **tables).with_files_in(version_dir)
