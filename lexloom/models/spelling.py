"""A spelling correction model based on vocabulary, bigram and correction counts."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lexloom.functions import text
from lexloom.functions.sql import quoted
from lexloom.joins import Lookup
from lexloom.models.store import Model
from lexloom.storage import checkpoint

_KEY_CHARS = 32
_N_LOOKUPS = 3
_IS_SINGLE_WORD = "NOT contains(key, ' ')"


def is_word(token: str) -> str:
    return rf"({token} RLIKE '\\p{{L}}' AND {token} NOT RLIKE '\\p{{N}}')"


def deletion_keys(word: str) -> str:
    """Build a SQL expression for the word's prefix and every single-character deletion of that prefix.

    Words at edit distance 1 share at least one key, regardless of their length or the position of the edit.
    """
    word = f"left({word}, {_KEY_CHARS})"
    deletions = f"transform(sequence(1, length({word})), _at -> overlay({word} PLACING '' FROM _at FOR 1))"
    return f"array_distinct(array_append({deletions}, {word}))"


def pair_key(first: str, second: str) -> str:
    return f"concat({first}, ' ', {second})"


def correction_key(original: str, corrected: str) -> str:
    return f"concat({original}, ' > ', {corrected})"


@dataclass(frozen=True)
class SpellingModel(Model):
    """Lower-cased token counts for a noisy-channel spell checker (Kernighan et al., 1990).

    ``counts`` stores (key, n) for the unigrams and bigrams in proofread text and for the corrections
    made by proofreaders. ``similar`` maps each deletion ``key`` to its candidate ``words``.
    """

    counts: DataFrame
    similar: DataFrame
    n_tokens: int

    @classmethod
    def fit(cls, df: DataFrame, text_col: str, proofread_col: str) -> Self:
        tokens_df = df.selectExpr(
            f"{text.words(quoted(text_col))} AS typed",
            f"{text.words(quoted(proofread_col))} AS meant",
        )
        bigrams = f"zip_with(meant, slice(meant, 2, size(meant)), (a, b) -> {pair_key('a', 'b')})"
        corrections = f"zip_with(typed, meant, (a, b) -> if(a != b, {correction_key('a', 'b')}, NULL))"
        keys = f"array_compact(concat(meant, {bigrams}, if(size(typed) = size(meant), {corrections}, array())))"
        counts = checkpoint(
            tokens_df.selectExpr(f"explode({keys}) AS key")
            .groupBy("key")
            .agg(expr("count(*) AS n"))
        )
        vocabulary = counts.filter(_IS_SINGLE_WORD)
        deletion_index = (
            vocabulary.filter(is_word("key"))
            .selectExpr("key AS word")
            .selectExpr(f"explode({deletion_keys('word')}) AS key", "word")
            .groupBy("key")
            .agg(expr("collect_list(word) AS words"))
        )
        return cls(
            counts, deletion_index, vocabulary.selectExpr("sum(n)").first()[0] or 1
        )

    @cached_property
    def word_counts(self) -> Lookup:
        return Lookup(self.counts.filter(_IS_SINGLE_WORD), _N_LOOKUPS)

    @cached_property
    def all_counts(self) -> Lookup:
        return Lookup(self.counts, _N_LOOKUPS)

    @cached_property
    def similar_words(self) -> Lookup:
        return Lookup(self.similar, _N_LOOKUPS)
