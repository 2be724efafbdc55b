"""Pipeline stage lists declared in JSON, and a catalogue to look them up by model key.

Each stage is declared as ``{"name": ..., "params": {...}}``. The stage class is resolved by name prefix,
so ``tokenizer_chunk`` is a tokenizer. Parameters map to the class's fields, in camel or snake case,
and stages are connected by column names. A stage that needs a model loads ``model_name`` for
``lang`` from the model store; ``model_name`` defaults to the stage name.
"""

import copy
import json
import re
from collections.abc import Sequence
from dataclasses import MISSING, dataclass, fields
from importlib import resources
from typing import Any, Self

from pyspark.sql import DataFrame

from lexloom.annotations import AnnotationFrame
from lexloom.models.imported import ImportedModel
from lexloom.models.lexicon import LEXICON
from lexloom.models.store import ModelStore
from lexloom.operators.answering import QuestionAnswerer
from lexloom.operators.base import Stage, annotate
from lexloom.operators.chunks import Chunk2Doc, NerConverter, TagAssembler
from lexloom.operators.classifiers import (
    LanguageDetector,
    NerTagger,
    SentimentClassifier,
    SequenceClassifier,
    TokenClassifier,
)
from lexloom.operators.documents import (
    DocumentAssembler,
    DocumentNormalizer,
    MultiDocumentAssembler,
    SentenceDetector,
)
from lexloom.operators.embeddings import (
    ContextualEmbeddings,
    SentenceEmbeddings,
    WordEmbeddings,
)
from lexloom.operators.finishers import EmbeddingsFinisher, Finisher
from lexloom.operators.generation import TextGenerator
from lexloom.operators.imported import ImportedModelRunner
from lexloom.operators.spelling import SpellChecker
from lexloom.operators.tokens import (
    Lemmatizer,
    Normalizer,
    Stemmer,
    StopWordsCleaner,
    Tokenizer,
)
from lexloom.operators.translation import Translator

# Accepted name prefixes for each stage class. Neural architecture names are only aliases for the
# corresponding task; inference always uses the model loaded from the store.
STAGE_NAMES: dict[type[Stage], tuple[str, ...]] = {
    DocumentAssembler: ("document_assembler",),
    MultiDocumentAssembler: ("multi_document_assembler",),
    DocumentNormalizer: ("document_normalizer",),
    SentenceDetector: ("sentence_detector",),
    Tokenizer: ("tokenizer",),
    Normalizer: ("normalizer",),
    StopWordsCleaner: ("stopwords_cleaner",),
    Stemmer: ("stemmer",),
    Lemmatizer: ("lemmatizer",),
    SpellChecker: ("spell_checker",),
    WordEmbeddings: ("word_embeddings",),
    ContextualEmbeddings: ("contextual_embeddings", "bert_embeddings"),
    SentenceEmbeddings: (
        "sentence_embeddings",
        "knowledge",
        "universal_sentence_encoder",
        "10dimensions_knowledge",
    ),
    LanguageDetector: ("language_detector",),
    SentimentClassifier: ("sentiment",),
    SequenceClassifier: (
        "sequence_classifier",
        "bert_for_sequence_classification",
        "bert_sequence_classifier",
        "bert_classifier",
    ),
    NerTagger: ("ner_tagger", "ner_dl"),
    TokenClassifier: ("token_classifier", "roberta"),
    TagAssembler: ("tag_assembler",),
    NerConverter: ("ner_converter",),
    Chunk2Doc: ("chunk2doc",),
    Translator: ("translator", "marian_transformer"),
    TextGenerator: ("text_generator", "gpt2", "llama"),
    QuestionAnswerer: ("question_answering",),
    ImportedModelRunner: ("imported_model",),
    Finisher: ("finisher",),
    EmbeddingsFinisher: ("embeddings_finisher",),
}

# Stages that can be backed by an imported model, mapped to whether that model runs per token.
_NETWORK_TASKS = {
    WordEmbeddings: True,
    ContextualEmbeddings: True,
    TokenClassifier: True,
    SentenceEmbeddings: False,
    SequenceClassifier: False,
    LanguageDetector: False,
}

_DEFAULT_PARAMETERS = {
    SentenceDetector: {"input_cols": ["document"]},
    StopWordsCleaner: {"model_name": LEXICON},
    Lemmatizer: {"model_name": LEXICON},
    Finisher: {"input_cols": []},
}
_PARAMETER_ALIASES = {
    "input_col": "input_cols",
    "pretrained": "model_name",
    "pretrained_model": "model_name",
}
_MODEL_PARAMETERS = ("model_name", "lang", "engine")


class InvalidStageListError(ValueError):
    """Raised when a declaration has an unknown stage or invalid stage parameters."""


@dataclass(frozen=True)
class DeclaredStage:
    """A validated stage declaration: its name, its class and its parameters keyed by field name."""

    name: str
    kind: type[Stage]
    params: dict[str, Any]

    @classmethod
    def parse(cls, declaration: dict[str, Any]) -> Self:
        name = declaration.get("name")
        if not name:
            raise InvalidStageListError(f"The stage {declaration} has no name")
        stage_cls = next(
            (
                candidate
                for candidate, prefixes in STAGE_NAMES.items()
                if name.startswith(prefixes)
            ),
            None,
        )
        if stage_cls is None:
            known_prefixes = ", ".join(prefixes[0] for prefixes in STAGE_NAMES.values())
            raise InvalidStageListError(
                f"The stage name {name!r} does not begin with one of {known_prefixes}"
            )
        params = {
            "model_name": name,
            "lang": "en",
            **_DEFAULT_PARAMETERS.get(stage_cls, {}),
        }
        params |= {
            _field_name(key): value
            for key, value in declaration.get("params", {}).items()
        }
        field_defaults = {
            field.name: field.default
            for field in fields(stage_cls)
            if field.name != "model"
        }
        if unknown := params.keys() - field_defaults.keys() - set(_MODEL_PARAMETERS):
            raise InvalidStageListError(
                f"The stage {name!r} has no parameter {', '.join(sorted(unknown))}"
            )
        if missing := [
            key
            for key, default in field_defaults.items()
            if default is MISSING and key not in params
        ]:
            raise InvalidStageListError(
                f"The stage {name!r} lacks the parameter {', '.join(missing)}"
            )
        return cls(name, stage_cls, params)

    @property
    def model_kind(self) -> type | None:
        return next(
            (field.type for field in fields(self.kind) if field.name == "model"), None
        )

    @property
    def model_name(self) -> str:
        return self.params["model_name"]

    def build(self, store: ModelStore | None) -> Stage:
        params = {
            key: value
            for key, value in self.params.items()
            if key not in _MODEL_PARAMETERS
        }
        if not self.model_kind:
            return self.kind(**params)
        if store is None:
            raise InvalidStageListError(f"The stage {self.name!r} needs a model store")
        store_key = self.model_name, self.params["lang"]
        if self.kind in _NETWORK_TASKS and store.holds(ImportedModel, *store_key):
            # The imported model's own tokenizer handles case sensitivity.
            params.pop("case_sensitive", None)
            imported_model = store.load(ImportedModel, *store_key)
            return ImportedModelRunner(
                model=imported_model, per_token=_NETWORK_TASKS[self.kind], **params
            )
        if self.kind is ContextualEmbeddings:
            params.setdefault("storage_ref", self.model_name)
        return self.kind(model=store.load(self.model_kind, *store_key), **params)


def _field_name(key: str) -> str:
    snake_case = re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", key).lower()
    return _PARAMETER_ALIASES.get(snake_case, snake_case)


@dataclass(frozen=True)
class StageList:
    """An ordered list of stages. Names and parameters are validated on construction, before any job runs."""

    declaration: dict[str, Any]

    def __post_init__(self) -> None:
        if not self.stages:
            raise InvalidStageListError("The stage list is empty")

    @property
    def stages(self) -> list[DeclaredStage]:
        return [
            DeclaredStage.parse(stage) for stage in self.declaration.get("stages") or []
        ]

    def reading(self, text_col: str) -> Self:
        """Return a copy with the first stage's input column set to ``text_col``."""
        declaration = copy.deepcopy(self.declaration)
        first_stage = declaration["stages"][0]
        other_params = {
            key: value
            for key, value in first_stage["params"].items()
            if _field_name(key) != "input_cols"
        }
        first_stage["params"] = {"inputCol": text_col, **other_params}
        return type(self)(declaration)

    def build(self, store: ModelStore | None = None) -> list[Stage]:
        """Instantiate the stages and load their models."""
        return [stage.build(store) for stage in self.stages]

    def run(self, df: DataFrame, store: ModelStore | None = None) -> DataFrame:
        """Add the stage outputs to a batch or streaming DataFrame, dropping intermediate columns."""
        stages = self.build(store)
        return drop_intermediate_columns(annotate(df, stages), stages)


def drop_intermediate_columns(
    frame: AnnotationFrame, stages: Sequence[Stage]
) -> DataFrame:
    """The table on ``sheet`` without the annotation columns that only fed later stages."""
    last_writers = {name: stage for stage in stages for name in stage.outputs}
    frame.drop(
        [
            name
            for name in frame.annotation_columns
            if name in last_writers and last_writers[name].is_scratch
        ]
    )
    return frame.to_frame()


@dataclass(frozen=True)
class Catalogue:
    """Stage lists indexed by model key, loaded from JSON of the form ``{"models": {key: {"stages": [...]}}}``."""

    declarations: dict[str, dict[str, Any]]

    @classmethod
    def from_json(cls, text: str) -> Self:
        return cls(json.loads(text)["models"])

    @classmethod
    def presets(cls) -> Self:
        """Load the stage lists bundled with the library."""
        return cls.from_json(
            resources.files(__package__)
            .joinpath("presets.json")
            .read_text(encoding="utf-8")
        )

    def __getitem__(self, model_key: str) -> StageList:
        if model_key not in self.declarations:
            raise InvalidStageListError(
                f"The model key {model_key!r} is not one of {', '.join(self.declarations)}"
            )
        return StageList(self.declarations[model_key])
