"""Student placement analytics on Spark. Every command prints the first rows of its result."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame

from cohortlens.catalog import all_queries
from cohortlens.experiments import EXPERIMENTS
from cohortlens.jobs.forms import PREDICTION_COLUMNS, Form
from cohortlens.jobs.ingest import ingest_csv_folder
from cohortlens.jobs.overview import publish_overview
from cohortlens.jobs.scoring import publish_best_models, score_requests
from cohortlens.jobs.training import SELECTION_RULES, TrainingPlan, run_training
from cohortlens.ml.spaces import Grid, parse_dimension
from cohortlens.schema import INPUT_NAMES, INPUTS
from cohortlens.session import get_session
from cohortlens.sources.store import Table
from cohortlens.streaming.runner import Pace
from cohortlens.streaming.students import watch_csv_folder

_EXPERIMENTS = {experiment.task: experiment for experiment in EXPERIMENTS}
_PYTHON_TYPES = {"string": str, "double": float, "int": int}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On a missing file or invalid setting, exit with a message instead of a stack trace."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        result = options.command(options)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is not None:
        result.show(truncate=40)


def _train(options: argparse.Namespace) -> DataFrame:
    """Tune, rank and publish a task's models, or resume an interrupted training job."""
    experiment = _EXPERIMENTS[options.task]
    plan = TrainingPlan.quick(experiment) if options.quick else TrainingPlan(experiment)
    search_spaces = (
        json.loads(Path(options.spaces).read_text("utf-8")) if options.spaces else {}
    )
    grids = {
        model: Grid(values) for model, values in search_spaces.get("grids", {}).items()
    }
    bounds = {
        model: {name: parse_dimension(spec) for name, spec in specs.items()}
        for model, specs in search_spaces.get("bounds", {}).items()
    }
    plan = replace(
        plan,
        model_names=tuple(options.models),
        grids={**plan.grids, **grids},
        bounds={**plan.bounds, **bounds},
        n_trials=plan.n_trials if options.trials is None else options.trials,
        select_by=options.select_by,
    )
    return run_training(get_session(), plan, options.dataset, options.output)


def _publish(options: argparse.Namespace) -> None:
    """Promote the best classifier and regressor from a training directory to serving."""
    publish_best_models(get_session(), options.training_dir, options.serving_dir)


def _score(options: argparse.Namespace) -> DataFrame:
    """Score a table of prediction requests."""
    return score_requests(
        get_session(), options.requests, options.models, options.output, options.dataset
    )


def _predict(options: argparse.Namespace) -> None:
    """Score one form and print the label, probabilities, salary and comparison. Omitted inputs use defaults."""
    fields = {
        name: value for name, value in vars(options).items() if name in INPUT_NAMES
    }
    prediction = Form.load(get_session(), options.models, options.dataset).answer(
        fields, "Regression"
    )
    for df in (
        prediction.summary.select(*PREDICTION_COLUMNS),
        prediction.probabilities,
        prediction.comparison,
    ):
        if not df.isEmpty():
            df.show(truncate=40)


def _overview(options: argparse.Namespace) -> DataFrame:
    """Publish the overview tables of the first dataset that exists."""
    return publish_overview(get_session(), options.datasets, options.output)


def _ingest(options: argparse.Namespace) -> DataFrame:
    """Load CSV exports into a typed table and quarantine malformed lines."""
    return ingest_csv_folder(get_session(), options.csv, options.output)


def _watch(options: argparse.Namespace) -> DataFrame:
    """Stream CSV exports from a directory, keeping each student's most recently delivered record."""
    return watch_csv_folder(
        get_session(),
        options.csv,
        options.output,
        Pace(options.files_per_batch, options.every),
    )


def _run(options: argparse.Namespace) -> DataFrame:
    """Run a report, batch job or streaming query on a data directory."""
    query = all_queries()[options.name]
    spark = get_session()
    optional_kwargs = {
        "output_dir": options.output,
        "pace": Pace(options.files_per_batch, options.every),
    }
    kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    result = query(spark, options.data_dir, **kwargs)
    if options.output and "output_dir" not in kwargs:
        return Table(spark, f"{options.output}/{options.name}").replace(result).read()
    return result


def _list(_: argparse.Namespace) -> None:
    """List the available reports, batch jobs and streaming queries."""
    for name, query in all_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    sub = {}
    for command in (
        _train,
        _publish,
        _score,
        _predict,
        _overview,
        _ingest,
        _watch,
        _run,
        _list,
    ):
        sub[command] = commands.add_parser(
            command.__name__[1:], help=command.__doc__, description=command.__doc__
        )
        sub[command].set_defaults(command=command)

    sub[_train].add_argument("task", choices=_EXPERIMENTS)
    sub[_train].add_argument(
        "dataset", help="students as Parquet or as CSV with header; a file or a folder"
    )
    sub[_train].add_argument(
        "--quick",
        action="store_true",
        help="small grids and five trials, not the full search",
    )
    sub[_train].add_argument("--trials", type=int, help="trials per search")
    sub[_train].add_argument(
        "--models", nargs="+", default=(), help="train only these models"
    )
    sub[_train].add_argument(
        "--spaces", help="a JSON file with 'grids' and 'bounds' by model name"
    )
    sub[_train].add_argument(
        "--select-by",
        choices=SELECTION_RULES,
        default="test",
        help="the score that ranks runs",
    )
    sub[_publish].add_argument("training_dir")
    sub[_publish].add_argument("serving_dir")
    sub[_score].add_argument("requests", help="form submissions as Parquet")
    for field in INPUTS:
        flag = f"--{field.name.replace('_', '-')}"
        sub[_predict].add_argument(
            flag, type=_PYTHON_TYPES[field.dtype], metavar="VALUE"
        )
    sub[_overview].add_argument(
        "datasets", nargs="+", help="candidate paths, in order of preference"
    )
    sub[_run].add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    sub[_run].add_argument("data_dir", help="the folder that holds the input tables")

    for command in (_ingest, _watch):
        sub[command].add_argument("csv", help="a folder of CSV exports")
    for command in (_score, _predict):
        sub[command].add_argument("--models", required=True, help="the serving folder")
        sub[command].add_argument(
            "--dataset",
            help="students to compare with; without them fixed values are used",
        )
    for command in (_train, _score, _overview, _ingest, _watch, _run):
        sub[command].add_argument(
            "--output", required=command is not _run, help="the folder to publish in"
        )
    for command in (_watch, _run):
        sub[command].add_argument(
            "--every",
            help="keep a stream running and poll at this interval, such as '1 minute'",
        )
        sub[command].add_argument(
            "--files-per-batch",
            type=int,
            help="the most files that a stream takes at once",
        )
    return parser
