"""The command line: ``python -m lexloom <command>``. Cluster settings come from Spark's own configuration."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lexloom import storage, tables
from lexloom.models.embeddings import WordVectors
from lexloom.models.imported import ImportedModel
from lexloom.models.store import ModelStore
from lexloom.models.training import Trainer
from lexloom.operators import rows
from lexloom.plans import reports
from lexloom.plans.job import RunRequest, Workspace, run_job
from lexloom.plans.stage_lists import Catalogue
from lexloom.sources import files, shards, synthetic
from lexloom.sources.database import SqlSource


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lexloom").setLevel(logging.INFO)
    options.command(SparkSession.builder.getOrCreate(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lexloom", description="Text analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        function, *positional: str, with_store: bool = False
    ) -> argparse.ArgumentParser:
        name = function.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        sub.set_defaults(command=function)
        for argument in positional:
            sub.add_argument(argument)
        if with_store:
            sub.add_argument(
                "--models", default="models", help="folder of the model store"
            )
            sub.add_argument(
                "--data",
                help="folder with the tables model_vectors and lexicon, and those to train on",
            )
        return sub

    run = command(_run, "model_key", "input", with_store=True)
    run.add_argument(
        "--sql",
        action="store_true",
        help="the input is a JSON file with database and query settings",
    )
    run.add_argument("--catalogue", help="JSON file with your own stage lists")
    run.add_argument(
        "--text-col", help="column to read instead of the one that the stage list names"
    )
    run.add_argument(
        "--partitions", type=int, default=0, help="0 leaves the rows as they are read"
    )
    run.add_argument("--percent", type=float, default=100)
    run.add_argument("--seed", type=int, default=42)
    run.add_argument("--format", help="instead of the input's extension")
    run.add_argument(
        "--schema",
        help="such as 'id bigint, text string'; saves the pass that infers types",
    )
    run.add_argument("--delimiter", default=",")
    run.add_argument("--output-dir", default="output")
    run.add_argument("--report-dir", default="reports")
    run.add_argument("--no-save", action="store_true")
    run.add_argument(
        "--parquet",
        action="store_true",
        help="save Parquet instead of the input's format",
    )
    run.add_argument("--time-stages", action="store_true")

    train = command(_train, with_store=True)
    train.add_argument(
        "model_keys", nargs="*", help="by default all stage lists of the catalogue"
    )
    train.add_argument("--catalogue", help="JSON file with your own stage lists")
    train.add_argument(
        "--again",
        action="store_true",
        help="also replace the models that are saved already",
    )
    train.add_argument(
        "--translation-iterations", type=int, default=Trainer.translation_iterations
    )
    train.add_argument(
        "--max-passes",
        type=int,
        default=Trainer.max_passes,
        help="a tagger must converge in so many",
    )

    command(_import_vectors, "name", "input", with_store=True)
    command(_import_network, "name", "export", with_store=True)
    command(_convert, "root", "output").add_argument(
        "--files", type=int, default=1, help="0: one per task"
    )
    command(_compact, "source", "output").add_argument("--files", type=int)
    trial = command(_trial_table, "output")
    trial.add_argument("--rows", type=int, default=100)
    trial.add_argument("--seed", type=int, default=42)
    command(_profile, "input")
    command(_runs, "report_dir")
    return parser


def _open_store(spark: SparkSession, options: argparse.Namespace) -> ModelStore:
    return (
        tables.open_model_store(spark, options.data, options.models)
        if options.data
        else ModelStore(spark, options.models)
    )


def _load_catalogue(spark: SparkSession, options: argparse.Namespace) -> Catalogue:
    if not options.catalogue:
        return Catalogue.presets()
    return Catalogue.from_json(storage.read_text(spark, options.catalogue))


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a stage list over a file or a SQL query, save the result and write a report."""
    source = options.input
    if options.sql:
        source = SqlSource.from_settings(
            json.loads(storage.read_text(spark, options.input))
        )
    request = RunRequest(
        source,
        options.model_key,
        num_partitions=options.partitions,
        percent=options.percent,
        save_output=not options.no_save,
        parquet_only=options.parquet,
        text_col=options.text_col,
        seed=options.seed,
        file_format=options.format,
        schema=options.schema,
        delimiter=options.delimiter,
        time_stages=options.time_stages,
    )
    workspace = Workspace(
        options.output_dir,
        options.report_dir,
        _open_store(spark, options),
        _load_catalogue(spark, options),
    )
    result = run_job(spark, request, workspace)
    for title, preview in (
        ("Input", result.input_preview),
        ("Output", result.output_preview),
    ):
        print(f"{title} preview:", *(f"  {row!s:.200}" for row in preview), sep="\n")
    print(f"{result.summary['input_rows']} rows in {result.summary['duration_sec']} s")
    print(f"Output: {result.output_path}\nReport: {result.report_folder}")


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Learn and save the models that stage lists need, from the tables in --data."""
    if not options.data:
        raise SystemExit("train needs --data")
    trainer = Trainer(
        options.data,
        _open_store(spark, options),
        options.translation_iterations,
        options.max_passes,
    )
    learned = trainer.learn(
        _load_catalogue(spark, options), options.model_keys, options.again
    )
    print(
        f"Saved in {options.models}: {', '.join(learned) or 'nothing; every model that is needed is there'}"
    )


def _import_vectors(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save word vectors from a text file as a named model."""
    _open_store(spark, options).save(
        options.name,
        WordVectors.from_text(spark, options.input, storage_ref=options.name),
    )


def _import_network(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save an ONNX export with its tokenizer as a named model."""
    network = ImportedModel.from_export(spark, options.export, storage_ref=options.name)
    _open_store(spark, options).save(options.name, network)


def _convert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a tree of JSON-lines shards into a filtered Parquet data set."""
    shards.convert_to_parquet(spark, options.root, options.output, options.files)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the part files of a saved table."""
    files.compact(spark, options.source, options.output, n_files=options.files)


def _trial_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Make a mixed-type table of any size."""
    files.write_table(
        synthetic.trial_table(spark, options.rows, options.seed), options.output
    )


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a table's columns, row count and partitions."""
    table = files.read_table(spark, options.input)
    rows.profile(table).drop("schema_json").show(len(table.columns), truncate=False)
    print(table.schema.json())


def _runs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the summaries of the runs in a report folder."""
    summaries = reports.read_summaries(spark, options.report_dir)
    summaries.select(
        "run_tag", "input_type", "input_rows", "duration_sec", "error"
    ).show(100, truncate=60)
