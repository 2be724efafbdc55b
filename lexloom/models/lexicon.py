"""Stop word lists and lemma dictionaries."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from lexloom.functions.batches import create_small_df
from lexloom.functions.sql import literal
from lexloom.joins import Lookup
from lexloom.models.store import Model, ModelStore

# Model name used to load word lists from a store's lexicon table.
LEXICON = "lexicon"

# Stop word lists up to this size are inlined into the query plan, which keeps the stage in the JVM.
MAX_INLINE_WORDS = 2000

# Maps language codes to Spark's built-in stop word lists.
_SPARK_STOP_LISTS = {
    "da": "danish",
    "de": "german",
    "en": "english",
    "es": "spanish",
    "fi": "finnish",
    "fr": "french",
    "hu": "hungarian",
    "it": "italian",
    "nl": "dutch",
    "no": "norwegian",
    "pt": "portuguese",
    "ru": "russian",
    "sv": "swedish",
    "tr": "turkish",
}


def _filter_entries(lexicon: DataFrame, kind: str, lang: str) -> DataFrame:
    return lexicon.filter(
        f"entry_kind = {literal(kind)} AND lang = {literal(lang)} AND form IS NOT NULL"
    )


@dataclass(frozen=True)
class StopWords(Model):
    """A stop word list. ``words`` has a single ``word`` column and may contain duplicates."""

    words: DataFrame

    @property
    def spellings(self) -> DataFrame:
        return self.words.filter("word IS NOT NULL").selectExpr(
            "word", "lower(word) AS lowered"
        )

    @cached_property
    def short_list(self) -> list[Row] | None:
        """The collected ``spellings`` rows, or None if there are too many to inline in a query."""
        rows = self.spellings.take(MAX_INLINE_WORDS + 1)
        return rows if len(rows) <= MAX_INLINE_WORDS else None

    @classmethod
    def of(cls, spark: SparkSession, words: Iterable[str]) -> Self:
        return cls(create_small_df(spark, [(word,) for word in words], "word string"))

    @classmethod
    def from_store_tables(cls, store: ModelStore, name: str, lang: str) -> Self | None:
        """Load the lexicon's stop words for ``lang``, or Spark's built-in list if the store has no lexicon."""
        if name != LEXICON:
            return None
        if store.lexicon is not None:
            return cls(
                _filter_entries(store.lexicon, "stop", lang).selectExpr("form AS word")
            )
        if lang in _SPARK_STOP_LISTS:
            return cls.of(
                store.spark,
                StopWordsRemover.loadDefaultStopWords(_SPARK_STOP_LISTS[lang]),
            )
        return None


@dataclass(frozen=True)
class LemmaDictionary(Model):
    """A lemma lookup table. ``lemmas`` maps each lowercase ``form`` to a single ``lemma``."""

    lemmas: DataFrame

    @cached_property
    def by_form(self) -> Lookup:
        return Lookup(self.lemmas)

    @classmethod
    def from_pairs(cls, pairs: DataFrame) -> Self:
        """Build a dictionary from (form, lemma) rows, keeping the lexicographically smallest lemma for each form."""
        valid_pairs = pairs.filter("form IS NOT NULL AND lemma IS NOT NULL")
        return cls(
            valid_pairs.groupBy(expr("lower(form) AS form")).agg(
                expr("min(lemma) AS lemma")
            )
        )

    @classmethod
    def from_store_tables(cls, store: ModelStore, name: str, lang: str) -> Self | None:
        if name != LEXICON or store.lexicon is None:
            return None
        return cls.from_pairs(_filter_entries(store.lexicon, "lemma", lang))
