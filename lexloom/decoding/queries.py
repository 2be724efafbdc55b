"""Built-in queries that generate text for a data directory's prompts using a language model trained on its reviews."""

from pyspark.sql import DataFrame, SparkSession

from lexloom.models.training import Trainer
from lexloom.operators.base import annotate
from lexloom.operators.documents import DocumentAssembler
from lexloom.operators.generation import TextGenerator


def _continuations(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return (prompt_id, generation, n_tokens) for each prompt; generation is null if nothing was generated."""
    trainer = Trainer.for_folder(spark, data_dir)
    generator = TextGenerator(
        "document",
        "generated",
        trainer.review_language(),
        max_output_length=50,
        **settings,
    )
    annotated = annotate(
        trainer.table("prompts"), [DocumentAssembler("text", "document"), generator]
    )
    generated = annotated.layer("generated")
    return annotated.select(
        "prompt_id",
        generation=f"get({generated.result}, 0)",
        n_tokens=f"coalesce(get({generated.metadata['n_tokens']}, 0), 0)",
    )


def greedy_continuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate up to 50 tokens per prompt, always choosing the most frequent next token."""
    return _continuations(spark, data_dir).drop("n_tokens")


def continuations_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue each prompt, always choosing the most frequent next token that does not repeat a trigram."""
    return _continuations(
        spark, data_dir, do_sample=True, temperature=0, top_k=50, no_repeat_ngram_size=3
    )


def chat_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a reply to each prompt's last user message using four beams, stopping at the first period."""
    replies = _continuations(
        spark,
        data_dir,
        chat_markers=["<|user|>", "<|assistant|>"],
        do_sample=True,
        beam_size=4,
        temperature=0.6,
        top_k=-1,
        top_p=0.9,
        stop_tokens=["."],
    )
    return replies.drop("n_tokens")
