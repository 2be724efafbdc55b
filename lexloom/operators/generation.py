"""Text generation stage."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from lexloom.annotations import DOCUMENT, Layer, AnnotationFrame
from lexloom.decoding import draws, in_batch, on_demand
from lexloom.decoding.candidates import build_candidates
from lexloom.decoding.settings import Decoding
from lexloom.functions import arrays, text
from lexloom.functions.sql import literal
from lexloom.joins import fits_broadcast
from lexloom.models.ngrams import NgramModel
from lexloom.operators.base import Annotator, as_list
from lexloom.storage import materialize


@dataclass(eq=False)
class TextGenerator(Annotator):
    """Generates a continuation of each document with a language model, joining new tokens with single spaces.

    Without ``do_sample``, or at temperature 0, the most likely allowed next token is chosen. ``top_k``
    (disabled if 0 or less) and ``top_p`` limit the candidate tokens. If ``chat_markers`` is set to the
    user and assistant turn headers, only the last user message is used as the prompt.

    Sampling depends on ``seed`` and the row's ``seed_cols`` (all plain columns by default), and never
    on partitioning. An empty continuation produces no annotation; the ``n_tokens`` metadata holds
    the number of generated tokens.
    """

    model: NgramModel
    min_output_length: int = 0
    max_output_length: int = 50
    do_sample: bool = False
    temperature: float = 1.0
    top_k: int = 50
    top_p: float = 1.0
    beam_size: int = 1
    no_repeat_ngram_size: int = 0
    stop_tokens: Sequence[str] = ()
    chat_markers: Sequence[str] = ()
    seed: int = 42
    seed_cols: Sequence[str] = ()

    def build(self, frame: AnnotationFrame) -> Layer:
        documents = frame.find(self.input_cols, DOCUMENT)
        settings = self._rules()
        prompts = f"""zip_with({documents.result}, {self._states(frame, documents)},
            (document, state) -> named_struct('words', {text.words(self._message('document'))}, 'state', state))"""
        candidates_df = materialize(build_candidates(self.model, settings))
        if fits_broadcast(candidates_df):
            new_tokens = frame.define(
                in_batch.make_decoder(prompts, candidates_df, settings)
            )
        else:
            decode = partial(
                on_demand.decode,
                model=self.model,
                candidates=candidates_df,
                rules=settings,
            )
            new_tokens = frame.define_by_join(
                prompts, lambda df: decode(df.select("row_id", "position", "key.*"))
            )
        results = frame.define(
            f"transform({new_tokens}, tokens -> array_join(tokens, ' '))"
        )
        generated = Layer(
            DOCUMENT,
            results,
            begin=frame.define(f"array_repeat(0, size({results}))"),
            end=frame.define(f"transform({results}, result -> length(result) - 1)"),
            metadata={
                **documents.metadata,
                "n_tokens": frame.define(arrays.sizes(new_tokens)),
            },
        )
        return frame.filtered(generated, results, "result -> result != ''")

    def _rules(self) -> Decoding:
        return Decoding(
            context_size=self.model.order - 1,
            min_length=self.min_output_length,
            max_length=self.max_output_length,
            sample=self.do_sample and self.temperature > 0,
            temperature=self.temperature or 1.0,
            top_k=self.top_k,
            top_p=self.top_p,
            beam_size=self.beam_size,
            no_repeat_size=self.no_repeat_ngram_size,
            stop_tokens=tuple(token.lower() for token in as_list(self.stop_tokens)),
        )

    def _message(self, document: str) -> str:
        if not self.chat_markers:
            return document
        user_marker, assistant_marker = map(literal, self.chat_markers)
        last_turn = f"substring_index(substring_index({document}, {user_marker}, -1), {assistant_marker}, 1)"
        return f"if(contains({document}, {user_marker}), {last_turn}, {document})"

    def _states(self, frame: AnnotationFrame, documents: Layer) -> str:
        """Build SQL for each document's initial RNG state, which is constant when sampling is disabled."""
        if not self._rules().sample:
            return f"array_repeat(0L, size({documents.result}))"
        columns = [
            frame.column(name)
            for name in as_list(self.seed_cols) or frame.plain_columns
        ]
        fields = ", ".join(
            f"'{index}', {column}" for index, column in enumerate(columns)
        )
        row_state = f"xxhash64({self.seed}L, to_json(named_struct({fields}), map('timeZone', 'UTC')))"
        document_state = f"pmod(xxhash64(state, i), {draws.N_STATES})"
        return f"transform(array_repeat({row_state}, size({documents.result})), (state, i) -> {document_state})"
