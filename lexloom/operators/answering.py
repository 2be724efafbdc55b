"""Extractive question answering stage."""

from dataclasses import dataclass

from lexloom.annotations import CHUNK, TOKEN, Layer, AnnotationFrame
from lexloom.functions import arrays, text
from lexloom.functions.sql import let
from lexloom.models.answers import INSIDE, START, AnswerSpans, score_sentences
from lexloom.operators.base import Annotator
from lexloom.operators.chunks import source_text
from lexloom.operators.documents import split_documents

# Log odds added to a token's start score per unit of sentence relevance.
_RELEVANCE_WEIGHT = 40


@dataclass(eq=False)
class QuestionAnswerer(Annotator):
    """Extracts a span of whole tokens from the context as the answer; the inputs are question and context.

    The entire context is searched, regardless of length. A row with no question or no context gets
    no answer; every other row gets exactly one.
    """

    model: AnswerSpans

    def build(self, frame: AnnotationFrame) -> Layer:
        if len(self.input_cols) != 2:
            raise ValueError(
                "Question answering takes two inputs: the question and its context"
            )
        question, sentences = score_sentences(frame, *self.input_cols)
        tokens = split_documents(frame, sentences, text.TOKEN, TOKEN)
        scores = (
            frame.define(self.model.token_scores(frame, question, tokens)) + ".vector"
        )
        span = frame.define(self._span(scores, tokens))
        begins = frame.define(arrays.take_at(tokens.begin, f"{span}.first"))
        ends = frame.define(arrays.take_at(tokens.end, f"{span}.last"))
        results = frame.define(
            text.cut(source_text(frame.layer(self.input_cols[1])), begins, ends)
        )
        sentence = frame.define(arrays.take_at(tokens.sentence, f"{span}.first"))
        return Layer(CHUNK, results, begins, ends, {"sentence": sentence})

    def _span(self, scores: str, tokens: Layer) -> str:
        """Build SQL for an array of at most one (first, last): the best start, extended over ``INSIDE`` tokens."""
        start_odds = f"{self._odds(START)} + {_RELEVANCE_WEIGHT} * relevance"
        is_span_end = "NOT coalesce(get(goes_on, i + 1) AND get(sentences, i + 1) = sentences[i], false)"
        last_index = f"filter(sequence(first, size(odds) - 1), i -> {is_span_end})[0]"
        span = let(
            f"array(named_struct('first', first, 'last', {last_index}))",
            odds=f"zip_with({scores}, {tokens.metadata['relevance']}, (score, relevance) -> {start_odds})",
            first="CAST(array_position(odds, array_max(odds)) AS INT) - 1",
            goes_on=f"transform({scores}, score -> {self._odds(INSIDE)} > 0)",
            sentences=tokens.sentence,
        )
        return f"if(size({scores}) = 0, array(), {span})"

    def _odds(self, label: str) -> str:
        """Build SQL for the margin of ``label`` over the best other label in the ``score`` array."""
        label_indices = {name: index for index, name in enumerate(self.model.labels)}
        if label not in label_indices or len(label_indices) == 1:
            return "0D"
        other_scores = ", ".join(
            f"score[{index}]" for name, index in label_indices.items() if name != label
        )
        return f"(score[{label_indices[label]}] - array_max(array({other_scores})))"
