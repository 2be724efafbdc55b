"""Toxicity scoring with a weighted finite-state grammar that evaluates clauses rather than isolated words.

A lexicon maps each word to weighted tags, and the grammar in ``abuse_grammar`` finds the best match for a clause.
Only clauses in which a multi-pattern search finds an insult or a violence term are parsed, since no others can match.
The default lexicon contains English insults. Fitting on labelled documents reweights them and adds insults from any
other language.
"""

import math
import re
from bisect import bisect
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lexloom.llm import abuse_grammar as grammar
from lexloom.llm.corpus import Corpus, text_or_empty
from lexloom.llm.slur_lexicon import adapt_lexicon, word_and_stems

_TOKEN = re.compile(
    r"""(?P<opening>[“«„]|(?<![^\s(])"(?=\S))|(?P<closing>["”»])|[^\W_]+(?:'[^\W_]+)?|,"""
)
_CLAUSE_END = re.compile(r"[.!?;](?=\s)|\n")
_RESULT_SCHEMA = "score double, clauses array<struct<kind: string, word: string, score: double, clause: string>>"


def _default_slur_weights() -> dict[str, float]:
    return {
        word: weight
        for weight, words in grammar.SLURS.items()
        for word in words.split()
    }


@dataclass(frozen=True)
class ToxicityScorer:
    """Scores text for toxicity using a slur lexicon and an abuse grammar.

    ``slurs`` maps lowercase words, or stems of three to eight characters followed by ``*``, to weights from 0 to 1.
    """

    slurs: Mapping[str, float] = field(default_factory=_default_slur_weights)
    rules: grammar.AbuseGrammar = grammar.AbuseGrammar()

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_examples: int = 50_000,
        max_candidates: int = 5_000,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "ToxicityScorer":
        """Return a copy with its lexicon fitted to a hash-based sample of up to ``max_examples`` labelled documents.

        New entries are selected from all words and stems associated with toxic texts, ``max_candidates`` at a time.
        Texts are deduplicated and null labels are ignored. If there are no labels, the lexicon is unchanged.
        """
        examples, _ = Corpus(docs, id_col, text_col).examples(
            labels, label_col, max_examples
        )
        return replace(
            self,
            slurs=adapt_lexicon(
                self.slurs, examples, self.rules.bare_insult, max_candidates
            ),
        )

    def verdict(self, text: Column) -> Column:
        """Return a (score, clauses) struct: the probability that any clause is abusive, and all matching clauses."""
        slurs = dict(self.slurs)
        rules = self.rules
        schema = StructType.fromDDL(_RESULT_SCHEMA)
        arrow_type = to_arrow_type(schema)

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            parser = _ClauseParser(slurs, rules)
            for texts in batches:
                yield pa.array(
                    [parser.verdict(text.as_py() or "") for text in texts], arrow_type
                )

        return arrow_udf(score_batches, schema)(text)

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return (doc_id, score, clauses) for every row, regardless of its id. Null or empty text scores 0.

        Scores depend only on the text, so identical texts get identical scores. Each entry in ``clauses`` is a
        (kind, word, score, clause) struct with lowercased text.
        """
        texts = Corpus(docs, id_col, text_col).texts
        return texts.select(
            "doc_id", self.verdict(col("text")).alias("verdict")
        ).select("doc_id", "verdict.*")

    def drop_toxic(
        self, docs: DataFrame, threshold: float, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving duplicates and all columns."""
        return docs.where(self.verdict(text_or_empty(text_col))["score"] < threshold)


class _ClauseParser:
    def __init__(self, slurs: Mapping[str, float], rules: grammar.AbuseGrammar):
        self._slurs = slurs
        self._transducer = rules.compile()
        self._cues = {
            word: cue
            for cue, words in grammar.CUE_WORDS.items()
            for word in words.split()
        }
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry in (*slurs, *grammar.CUE_WORDS[grammar.VIOLENCE].split()):
            self._triggers.add_word(entry.rstrip("*"))
        self._triggers.make_automaton()

    def verdict(self, text: str) -> tuple[float, list[tuple]]:
        matches = list(
            filter(
                None,
                map(
                    self._best_match,
                    self._suspect_clauses(text.lower().replace("’", "'")),
                ),
            )
        )
        return 1.0 - math.prod(1 - score for _, _, score, _ in matches), matches

    def _suspect_clauses(self, text: str) -> list[str]:
        starts = (end + 1 - length for end, length in self._triggers.iter(text))
        word_starts = [
            start for start in starts if not (start and text[start - 1].isalnum())
        ]
        if not word_starts:
            return []
        bounds = [0, *(match.end() for match in _CLAUSE_END.finditer(text)), len(text)]
        return [
            text[bounds[i - 1] : bounds[i]].strip()
            for i in sorted({bisect(bounds, pos) for pos in word_starts})
        ]

    def _best_match(self, clause: str) -> tuple[str, str, float, str] | None:
        tokens = list(_TOKEN.finditer(clause))
        score, outputs = self._transducer.best_path(map(self._readings, tokens))
        heads = (
            (kind, token[0], score, clause)
            for kind, token in zip(outputs, tokens)
            if kind in grammar.HEADS
        )
        return next(heads) if score else None

    def _readings(self, token: re.Match) -> list[tuple[str, float]]:
        """Return the candidate (tag, weight) pairs for a token.

        A potential head word is also tagged as an ordinary word, so that a different word can head the match.
        """
        if token.lastgroup:
            return [
                (
                    (
                        grammar.OPENING_QUOTE
                        if token.lastgroup == "opening"
                        else grammar.CLOSING_QUOTE
                    ),
                    1.0,
                )
            ]
        word = token[0]
        tags = [(self._cues.get(word, grammar.OTHER), 1.0)]
        if tags[0][0] == grammar.VIOLENCE:
            tags.append((grammar.OTHER, 1.0))
        if weight := sum(self._slurs.get(entry, 0) for entry in word_and_stems(word)):
            tags.append((grammar.SLUR, min(weight, 1.0)))
        return tags
