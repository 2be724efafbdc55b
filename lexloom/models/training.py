"""Train and save the models referenced by stage lists, using the tables in a data directory."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lexloom import tables
from lexloom.concurrency import run_concurrently
from lexloom.functions.sql import literal
from lexloom.models.answers import AnswerSpans
from lexloom.models.classifiers import BagOfWords, LanguageProfiles, TokenLabelModel
from lexloom.models.embeddings import WordVectors
from lexloom.models.labels import NoExamplesError, filter_fully_tagged
from lexloom.models.linear import (
    MAX_PASSES,
    LinearClassifier,
    fit_document_classifier,
    fit_token_tagger,
)
from lexloom.models.ngrams import NgramModel
from lexloom.models.spelling import SpellingModel
from lexloom.models.store import MULTILINGUAL, M, Model, ModelStore, UnknownModel
from lexloom.models.translation import TranslationTable
from lexloom.operators import classifiers
from lexloom.operators.answering import QuestionAnswerer
from lexloom.operators.base import annotate, as_list
from lexloom.operators.documents import DocumentAssembler, MultiDocumentAssembler
from lexloom.operators.embeddings import (
    ContextualEmbeddings,
    SentenceEmbeddings,
    WordEmbeddings,
)
from lexloom.operators.spelling import SpellChecker
from lexloom.operators.tokens import tokenize_text
from lexloom.plans.stage_lists import Catalogue, DeclaredStage, StageList

STATIC_VECTORS = "static_32"
CONTEXTUAL_SPACE = "contextual_32"


@dataclass(frozen=True)
class Trainer:
    """Trains models, saves them to ``store`` and returns the reloaded copies.

    Labels are only read from rows whose ``data_split`` is 'train'. Training a tagger raises an
    error if it does not converge within ``max_passes``.
    """

    data_dir: str
    store: ModelStore
    translation_iterations: int = 5
    max_passes: int = MAX_PASSES
    vectors_name: str = STATIC_VECTORS
    contextual_space: str = CONTEXTUAL_SPACE

    @classmethod
    def for_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a trainer with its own new model store."""
        return cls(data_dir, tables.open_model_store(spark, data_dir))

    def learn(
        self,
        catalogue: Catalogue,
        model_keys: Iterable[str] = (),
        retrain: bool = False,
    ) -> list[str]:
        """Train the models required by the stage lists in ``model_keys`` (default: all) and return their names.

        Each model is saved under the name and language its stage specifies. Existing models are skipped unless
        ``retrain`` is set. If any model can be neither trained nor loaded, this fails before training starts.
        """
        tasks = {}
        for stage_list in (
            catalogue[key] for key in list(model_keys) or catalogue.declarations
        ):
            for stage in (stage for stage in stage_list.stages if stage.model_kind):
                train_fn = self._recipe(stage, stage_list)
                store_key = (stage.model_name, stage.params["lang"])
                can_load = self._can_load(stage)
                if not (train_fn or can_load):
                    raise UnknownModel(
                        f"The model {stage.model_name!r} can be neither learned nor loaded"
                    )
                if train_fn and (retrain or not can_load):
                    tasks[store_key] = partial(train_fn, *store_key)
        run_concurrently(self.store.spark, tasks.values())
        return [name for name, _ in tasks]

    def _can_load(self, stage: DeclaredStage) -> bool:
        try:
            stage.build(self.store)
        except UnknownModel:
            return False
        return True

    def _recipe(
        self, stage: DeclaredStage, stage_list: StageList
    ) -> Callable[[str, str], Model] | None:
        """Look up the training function by stage type, or by model name for translation and generation.

        Linear models are trained on the vectors from their upstream embedding stage.
        """
        inputs = as_list(stage.params["input_cols"])
        embedder = next(
            (
                s
                for s in stage_list.stages
                if s.model_kind is WordVectors and s.params["output_col"] in inputs
            ),
            stage,
        )
        storage_ref = embedder.params.get("storage_ref", embedder.model_name)
        linear_trainer = replace(
            self, vectors_name=embedder.model_name, contextual_space=storage_ref
        )
        train_tagger = (
            linear_trainer.contextual_tagger
            if embedder.kind is ContextualEmbeddings
            else linear_trainer.static_tagger
        )
        by_stage_type = {
            classifiers.LanguageDetector: self.languages,
            classifiers.SentimentClassifier: linear_trainer.review_sentiment,
            classifiers.SequenceClassifier: self.identity_classes,
            classifiers.NerTagger: train_tagger,
            classifiers.TokenClassifier: self.fine_labels,
            SpellChecker: self.spelling,
            QuestionAnswerer: self.answers,
        }
        by_model_name = {
            (TranslationTable, "translation_en_es"): partial(self.translation, "es"),
            (TranslationTable, "translation_en_fr"): partial(self.translation, "fr"),
            (NgramModel, "reviews"): self.review_language,
            (NgramModel, "statements"): self.statement_language,
        }
        return by_stage_type.get(stage.kind) or by_model_name.get(
            (stage.model_kind, stage.model_name)
        )

    def table(self, name: str) -> DataFrame:
        return tables.load(self.store.spark, self.data_dir, name)

    def train_rows(self, name: str) -> DataFrame:
        return self.table(name).filter("data_split = 'train'")

    def keep(self, name: str, model: M, lang: str = "en") -> M:
        """Save ``model`` and return the reloaded copy, which no longer depends on the training data."""
        self.store.save(name, model, lang)
        return self.store.load(type(model), name, lang)

    def languages(
        self, name: str = "language_detector", lang: str = MULTILINGUAL
    ) -> LanguageProfiles:
        return self.keep(
            name,
            LanguageProfiles.fit(self.train_rows("reviews"), "content", "lang"),
            lang,
        )

    def spelling(self, name: str = "spell_checker", lang: str = "en") -> SpellingModel:
        return self.keep(
            name,
            SpellingModel.fit(self.train_rows("statements"), "text", "proofread"),
            lang,
        )

    def answers(
        self, name: str = "question_answering", lang: str = "en"
    ) -> AnswerSpans:
        """Train the answer span model, falling back to a heuristic if there are no labelled answers."""
        assembler = MultiDocumentAssembler(["question", "context"], ["asked", "given"])
        try:
            model = AnswerSpans.fit(
                annotate(self.train_rows("qa_pairs"), [assembler]),
                "asked",
                "given",
                "marked_span",
            )
        except NoExamplesError:
            model = AnswerSpans.untrained(self.store.spark)
        return self.keep(name, model, lang)

    def fit_translation(self, target_lang: str | None = None) -> TranslationTable:
        """Fit a translation table from English to ``target_lang`` (default: all languages in the parallel texts).

        Alignment is guided by word order. The model is not saved.
        """
        pairs = self.train_rows("parallel_texts")
        if target_lang:
            pairs = pairs.filter(f"target_lang = {literal(target_lang)}")
        columns = "source_text", "target_text", "target_lang"
        return TranslationTable.fit(
            pairs, *columns, iterations=self.translation_iterations, order_preference=4
        )

    def translation(
        self, target_lang: str, name: str | None = None, lang: str = "en"
    ) -> TranslationTable:
        return self.keep(
            name or f"translation_en_{target_lang}",
            self.fit_translation(target_lang),
            lang,
        )

    def review_sentiment(
        self, name: str = "review_sentiment", lang: str = "en"
    ) -> LinearClassifier:
        """Train a polarity classifier on the mean word vectors of the deduplicated English reviews."""
        reviews = self.train_rows("reviews").filter(
            "lang = 'en' AND polarity IN ('positive', 'negative')"
        )
        stages = [
            DocumentAssembler("content", "document"),
            SentenceEmbeddings("document", "vector", self._vectors),
        ]
        annotated = annotate(reviews, stages)
        return self.keep(
            name,
            fit_document_classifier(
                annotated, "vector", "polarity", id_col="review_id"
            ),
            lang,
        )

    def identity_classes(
        self, name: str = "identity_classes", lang: str = "en"
    ) -> BagOfWords:
        return self.keep(
            name,
            BagOfWords.fit(self.train_rows("statements"), "text", "identity_class"),
            lang,
        )

    def static_tagger(
        self, name: str = "static_tagger", lang: str = "en", **fit_kwargs
    ) -> LinearClassifier:
        """Train an entity tagger on static word vectors, passing ``fit_kwargs`` to ``fit_token_tagger``."""
        annotated = tokenize_text(
            self._tagged("entity_tags"),
            "text",
            WordEmbeddings("token", "vector", self._vectors),
        )
        tagger = fit_token_tagger(
            annotated, "vector", "entity_tags", max_passes=self.max_passes, **fit_kwargs
        )
        return self.keep(name, tagger, lang)

    def contextual_tagger(
        self,
        name: str = "contextual_tagger",
        lang: str = "en",
        also_tagged: Iterable[str] = (),
    ) -> LinearClassifier:
        """Train an entity tagger on contextual embeddings.

        ``also_tagged`` lists additional tag columns that must be complete for a row to be used in training.
        """
        embeddings = ContextualEmbeddings(
            "token", "vector", self._vectors, storage_ref=self.contextual_space
        )
        annotated = tokenize_text(
            self._tagged("entity_tags", *also_tagged),
            "text",
            embeddings,
            by_sentence=True,
        )
        return self.keep(
            name,
            fit_token_tagger(
                annotated, "vector", "entity_tags", max_passes=self.max_passes
            ),
            lang,
        )

    def fine_labels(
        self,
        name: str = "fine_labels",
        lang: str = "en",
        also_tagged: Iterable[str] = (),
    ) -> TokenLabelModel:
        annotated = tokenize_text(self._tagged("fine_tags", *also_tagged), "text")
        return self.keep(
            name, TokenLabelModel.fit(annotated, "token", "fine_tags"), lang
        )

    def entity_cascade(self) -> None:
        """Train the contextual tagger and the fine-grained label model on the same rows."""
        train_fns = [self.contextual_tagger, self.fine_labels]
        tag_cols = ["entity_tags", "fine_tags"]
        run_concurrently(
            self.store.spark,
            [partial(train_fn, also_tagged=tag_cols) for train_fn in train_fns],
        )

    def fit_review_language(self) -> NgramModel:
        """Fit an n-gram language model on all English reviews without saving it. No labels are used."""
        return NgramModel.fit(self.table("reviews").filter("lang = 'en'"), "content")

    def review_language(self, name: str = "reviews", lang: str = "en") -> NgramModel:
        return self.keep(name, self.fit_review_language(), lang)

    def statement_language(
        self, name: str = "statements", lang: str = "en"
    ) -> NgramModel:
        return self.keep(name, NgramModel.fit(self.table("statements"), "text"), lang)

    @property
    def _vectors(self) -> WordVectors:
        return self.store.load(WordVectors, self.vectors_name)

    def _tagged(self, *tag_cols: str) -> DataFrame:
        return filter_fully_tagged(self.train_rows("tagged_texts"), *tag_cols)
