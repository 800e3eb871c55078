"""The command line: generate a dataset, train a model, ask it for advice or run any job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pitchframe.ml import workflows
from pitchframe.ml.scoring import ADVICE_OUTPUTS, with_advice
from pitchframe.ml.training import TrainingSettings
from pitchframe.operators.dataset import (
    DEFAULT_ROWS,
    DEFAULT_SEED,
    describe_dataset,
    generate_situations,
)
from pitchframe.plans import (
    dataset,
    intake,
    live,
    matches,
    models,
    play,
    runs,
    tracking,
    training,
)
from pitchframe.schemas import FEATURES
from pitchframe.session import build_session
from pitchframe.sources.dataset_csv import write_dataset
from pitchframe.sources.inputs import create_local_df

_JOB_OPTIONS = ("out_dir", "model_dir", "rows", "match_seconds")
_TRAINING_OPTIONS = ("epochs", "seed", "shard_rows")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``pitchframe.plans``, keyed by name."""
    return {
        name: function
        for module in (
            dataset,
            training,
            models,
            runs,
            tracking,
            matches,
            play,
            intake,
            live,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _build_training_settings(options: argparse.Namespace) -> TrainingSettings:
    return TrainingSettings(**_get_provided_options(options, _TRAINING_OPTIONS))


def _get_provided_options(options: argparse.Namespace, names: Sequence[str]) -> dict:
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


def _run(options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    job_params = inspect.signature(job).parameters.keys()
    if "settings" in job_params:
        job_kwargs = {
            **_get_provided_options(options, _JOB_OPTIONS),
            "settings": _build_training_settings(options),
        }
    else:
        job_kwargs = _get_provided_options(options, _JOB_OPTIONS + _TRAINING_OPTIONS)
    for name in job_kwargs.keys() - job_params:
        raise SystemExit(f"{options.job} takes no --{name.replace('_', '-')}")
    result_df = job(build_session(options.master), options.data_dir, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=False)


def _generate(options: argparse.Namespace) -> None:
    ids_df = build_session(options.master).range(options.rows)
    situations_df = generate_situations(ids_df, options.seed)
    print(
        f"{write_dataset(situations_df, options.dataset_dir)} holds {describe_dataset(situations_df)}"
    )


def _train(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    model_dir = options.model_dir
    settings = _build_training_settings(options)
    if options.table:
        workflows.train_predictor(
            spark.read.parquet(options.table), model_dir, settings
        )
    else:
        workflows.generate_and_train(
            spark, options.rows, model_dir, options.dataset_dir, settings
        )
    print(workflows.model_report(spark, model_dir))


def _advise(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    schema = ", ".join(f"{name} double" for name in FEATURES)
    situation_df = create_local_df(
        spark, [[getattr(options, name) for name in FEATURES]], schema
    )
    dirs = options.model_dir, options.dataset_dir
    predictor = workflows.load_or_generate(
        spark, options.rows, *dirs, _build_training_settings(options)
    )
    advice_df = with_advice(situation_df, predictor)
    advice_df.select(*ADVICE_OUTPUTS).show(truncate=False, vertical=True)
    print(workflows.model_status(spark, options.model_dir))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitchframe", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        command_parser.set_defaults(action=action)
        return command_parser

    add_command("jobs", _list_jobs, "list the jobs")

    run_parser = add_command("run", _run, "run a job on a folder of tables")
    run_parser.add_argument("job", choices=jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--out-dir", help="where a job that writes keeps its tables"
    )
    run_parser.add_argument(
        "--model-dir", help="advise with this model instead of the newest saved one"
    )
    run_parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    run_parser.add_argument(
        "--rows", type=int, help="situations to generate if there is no model"
    )
    run_parser.add_argument(
        "--match-seconds", type=float, help="the seconds that stand for 90 minutes"
    )
    run_parser.add_argument("--seed", type=int)

    generate_parser = add_command(
        "generate", _generate, "generate labelled situations as CSV"
    )
    train_parser = add_command("train", _train, "train, evaluate and save the model")
    train_parser.add_argument(
        "--table", help="learn from this Parquet table instead of generated rows"
    )
    advise_parser = add_command(
        "advise", _advise, "ask the model about a situation, training it if need be"
    )
    for name in FEATURES:
        advise_parser.add_argument(name, type=float)

    for subparser in (generate_parser, train_parser, advise_parser):
        subparser.add_argument("--rows", type=int, default=DEFAULT_ROWS)
        subparser.add_argument("--seed", type=int, default=DEFAULT_SEED)
        subparser.add_argument("--dataset-dir", default="data")
    for model_subparser in (train_parser, advise_parser):
        model_subparser.add_argument("--model-dir", default="models")
    for training_subparser in (run_parser, train_parser, advise_parser):
        training_subparser.add_argument("--epochs", type=int)
        training_subparser.add_argument(
            "--shard-rows", type=int, help="rows learned from between averagings"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected command."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("pitchframe").setLevel(logging.INFO)
    try:
        options.action(options)
    except (FileExistsError, FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"pitchframe: {exc}") from exc
