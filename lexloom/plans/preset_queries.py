"""Example queries that train a preset's models, run the preset from the catalogue and save its output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lexloom import storage
from lexloom.concurrency import run_concurrently
from lexloom.models.training import Trainer
from lexloom.operators.rows import pair_labels
from lexloom.plans.stage_lists import Catalogue
from lexloom.sources.files import save_and_read

_HELD_OUT = "data_split = 'test'"


def _run(
    trainer: Trainer, model_key: str, df: DataFrame, text_col: str = "text"
) -> DataFrame:
    return Catalogue.presets()[model_key].reading(text_col).run(df, trainer.store)


def _run_and_save(
    trainer: Trainer, model_key: str, df: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Run a preset, save its output along with the input columns, and read it back."""
    path = f"{storage.new_scratch_path(df.sparkSession, 'output')}/{model_key}_processed.parquet"
    return save_and_read(_run(trainer, model_key, df, text_col), path)


def _union_texts(trainer: Trainer, *sources: tuple[str, str, str, str]) -> DataFrame:
    """Union ``sources`` into (origin, source_id, text) rows. Each source is (table, ID column, text column, filter)."""
    source_dfs = (
        trainer.table(table)
        .filter(condition)
        .selectExpr(
            f"'{table}' AS origin", f"{id_col} AS source_id", f"{text_col} AS text"
        )
        for table, id_col, text_col, condition in sources
    )
    return reduce(DataFrame.unionByName, source_dfs)


def _translation_sources(target_lang: str) -> list[tuple[str, str, str, str]]:
    return [
        ("mixed_rows", "row_id", "text_column1", "true"),
        (
            "parallel_texts",
            "pair_id",
            "source_text",
            f"{_HELD_OUT} AND target_lang = '{target_lang}'",
        ),
    ]


def _load_texts_to_tag(trainer: Trainer) -> DataFrame:
    return _union_texts(
        trainer,
        ("reviews", "review_id", "content", "true"),
        ("tagged_texts", "text_id", "text", _HELD_OUT),
    )


def _run_translation(spark: SparkSession, data_dir: str, target_lang: str) -> DataFrame:
    trainer = Trainer.for_folder(spark, data_dir)
    trainer.translation(target_lang)
    texts_df = _union_texts(trainer, *_translation_sources(target_lang))
    return _run_and_save(trainer, f"translate_{target_lang}", texts_df).drop("text")


def french_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the ``mixed_rows`` sentences and the held-out parallel texts into French."""
    return _run_translation(spark, data_dir, "fr")


def spanish_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the ``mixed_rows`` sentences and the held-out parallel texts into Spanish."""
    return _run_translation(spark, data_dir, "es")


def translations_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate texts from three tables into Spanish and predict their sentiment in a single two-branch pipeline."""
    trainer = Trainer.for_folder(spark, data_dir)
    trainer.learn(Catalogue.presets(), ["custom"])
    review_source = ("reviews", "review_id", "content", f"{_HELD_OUT} AND lang = 'en'")
    return _run_and_save(
        trainer,
        "custom",
        _union_texts(trainer, *_translation_sources("es"), review_source),
    ).drop("text")


def statement_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the identity class of each statement."""
    trainer = Trainer.for_folder(spark, data_dir)
    trainer.identity_classes()
    return _run_and_save(trainer, "classify", trainer.table("statements")).select(
        "statement_id", "class"
    )


def learned_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review as positive or negative using a model fitted on the English training reviews."""
    trainer = Trainer.for_folder(spark, data_dir)
    trainer.review_sentiment()
    predictions_df = _run_and_save(
        trainer, "sentiment", trainer.table("reviews"), "content"
    )
    return predictions_df.select("review_id", "finished_sentiment")


def entities_from_static_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entities and their types from each tagged text using a tagger with static word embeddings."""
    trainer = Trainer.for_folder(spark, data_dir)
    trainer.static_tagger()
    return _run_and_save(trainer, "ner_static", trainer.table("tagged_texts")).select(
        "text_id",
        "finished_ner_chunk",
        "finished_ner_chunk_metadata",
        "finished_word_embeddings",
    )


def entities_from_contextual_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict token tags and entities for the reviews and the held-out tagged texts."""
    trainer = Trainer.for_folder(spark, data_dir)
    trainer.contextual_tagger()
    return _run_and_save(trainer, "ner_contextual", _load_texts_to_tag(trainer)).drop(
        "text"
    )


def entities_with_fine_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entities from the reviews and held-out tagged texts, with a fine-grained label per entity token."""
    trainer = Trainer.for_folder(spark, data_dir)
    trainer.entity_cascade()
    return _run_and_save(trainer, "ner_cascade", _load_texts_to_tag(trainer)).drop(
        "text"
    )


def entity_token_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entity token in the tagged texts, with its second-pass label."""
    trainer = Trainer.for_folder(spark, data_dir)
    trainer.entity_cascade()
    entities_df = _run(trainer, "ner_cascade_arrays", trainer.table("tagged_texts"))
    return pair_labels(entities_df, ["text_id"], "entity_tokens", "fine_labels")


def results_of_trained_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a catalogue's models in one call, then return review languages, corrected statements and answers."""
    trainer = Trainer.for_folder(spark, data_dir)
    catalogue = Catalogue(
        {
            key: Catalogue.presets().declarations[key]
            for key in ("language", "spelling", "answers")
        }
    )
    trainer.learn(catalogue)
    runs = [
        (catalogue["language"].reading("content"), "reviews", "review_id", "language"),
        (catalogue["spelling"], "statements", "statement_id", "corrected"),
        (catalogue["answers"], "qa_pairs", "qa_id", "answer"),
    ]
    result_dfs = (
        stage_list.run(trainer.table(table), trainer.store).selectExpr(
            f"'{table}' AS origin",
            f"{id_col} AS source_id",
            f"nullif({output_col}, '') AS result",
        )
        for stage_list, table, id_col, output_col in runs
    )
    return reduce(DataFrame.union, result_dfs)


def sampled_continuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a continuation for each prompt from the language model trained on the reviews."""
    trainer = Trainer.for_folder(spark, data_dir)
    trainer.review_language()
    generated_df = _run_and_save(trainer, "generate", trainer.table("prompts"))
    return generated_df.selectExpr(
        "prompt_id", "nullif(generated_text, '') AS generated_text"
    )


def continuations_from_named_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a continuation for each prompt using whichever of two saved language models the preset names."""
    trainer = Trainer.for_folder(spark, data_dir)
    run_concurrently(spark, [trainer.review_language, trainer.statement_language])
    generated_df = _run_and_save(trainer, "generate_named", trainer.table("prompts"))
    return generated_df.selectExpr("prompt_id", "nullif(generation, '') AS generation")
