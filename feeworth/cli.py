"""Command-line interface: `python -m feeworth NAME --input FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feeworth import jobs, plans, streaming
from feeworth.assumptions import Assumptions
from feeworth.errors import InputError
from feeworth.jobs.datasets import DATASET_SOURCES
from feeworth.jobs.supplied import REPORTED_MODELS
from feeworth.session import build_session
from feeworth.workspace import Workspace

MAX_DISPLAY_ROWS = 20
ASSUMPTION_NAMES = ", ".join(field.name for field in dataclasses.fields(Assumptions))

# Command-line options. A command exposes an option if its function has a parameter of the same name.
OPTIONS = {
    "stage": {"help": "run this stage again, and stop after it"},
    "model_dir": {
        "help": "a model that a training job saved, in place of the saved_trees input"
    },
    "settings": {
        "type": json.loads,
        "help": "JSON object of Spark ML parameters to override",
    },
    "assumptions": {
        "type": json.loads,
        "help": f"JSON object of any of {ASSUMPTION_NAMES}",
    },
    "scenarios": {
        "type": json.loads,
        "help": "JSON object of scenario names, each with its assumptions",
    },
    "dataset": {
        "help": f"the path of a dataset CSV, or one of the output folder's: {', '.join(DATASET_SOURCES)}"
    },
    "prices_dir": {
        "help": "price files, or a price table that another job wrote, in place of the nav_feed input"
    },
    "date_layouts": {
        "type": json.loads,
        "help": "JSON list of date layouts, or object of them by input or path",
    },
    "report_on": {
        "choices": REPORTED_MODELS,
        "help": "the boosted model to explain and backtest",
    },
    "max_training_rows": {
        "type": int,
        "help": "fit on a sample of at most this many rows; all by default",
    },
    "order": {
        "nargs": "+",
        "help": "columns by which rows are ordered before the 80/20 split",
    },
    "batches": {"type": int, "help": "number of spans of publication time"},
    "depths": {"type": int, "nargs": "+", "help": "tree depths to try"},
    "lengths": {"type": int, "nargs": "+", "help": "numbers of trees to try"},
}


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, streams and analyses by name: functions whose signature starts with `(spark, input_dir)`."""
    commands = {}
    for package in (jobs, streaming, plans):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "input_dir",
                ]:
                    commands[name] = function
    return commands


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per discovered function, using its docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="feeworth", description="Do regular fund plans earn their commission?"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="NAME")
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for tables, models and reports"
        )
        subparser.add_argument(
            "--master", help="Spark master URL, if not given by spark-submit"
        )
        subparser.add_argument(
            "--superseded",
            action="store_true",
            help="also list the folders that may be removed",
        )
        for option in sorted(OPTIONS.keys() & inspect.signature(function).parameters):
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **OPTIONS[option],
            )
    return parser


def run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run one command. Jobs write their own outputs; analysis results are written under the command name."""
    function = discover_commands()[arguments.command]
    options = {
        name: value for name, value in vars(arguments).items() if name in OPTIONS
    }
    if "output_dir" in inspect.signature(function).parameters:
        return function(spark, arguments.input, arguments.output, **options)
    workspace = Workspace(spark, arguments.input, arguments.output)
    return workspace.write(
        arguments.command, function(spark, arguments.input, **options)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command, show the first rows of its result, and print each output's current path."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("feeworth").setLevel(logging.INFO)
    spark = build_session(arguments.master)
    try:
        run(spark, arguments).show(MAX_DISPLAY_ROWS)
    except InputError as error:
        raise SystemExit(f"feeworth: {error}") from error
    for output in Workspace(spark, arguments.input, arguments.output).outputs():
        print("current", output.current().path)
        for path in output.superseded() if arguments.superseded else []:
            print("superseded", path)
