"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flockwise.flights import FEATURES
from flockwise.incremental.csv_loads import CsvLoads
from flockwise.jobs.fit import fit_csv
from flockwise.jobs.label import label_csv, load_saved_centers, load_saved_model
from flockwise.jobs.scale import scale_csv
from flockwise.jobs.seed import draw_seed_file
from flockwise.jobs.sweep import sweep_csv
from flockwise.jobs.word_count import count_file_words
from flockwise.jobs.workflow import raw_to_models
from flockwise.operators.features import finite_points
from flockwise.operators.scaling import SCALERS
from flockwise.plans import TOPICS, inputs
from flockwise.session import build_session
from flockwise.sources.tables import stream_table, write_table
from flockwise.sources.text_files import stream_lines
from flockwise.streaming.csv_ingest import CsvIngest
from flockwise.streaming.daily_clusters import DailyClusters
from flockwise.streaming.flight_scores import FlightScores
from flockwise.streaming.online_kmeans import OnlineKMeans
from flockwise.streaming.word_counts import WordCounts

# Options are passed to the job function as keyword arguments; omitted options use the function's defaults.
_OPTIONS = {
    "features": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "feature columns, in the order of a center's values",
    },
    "keep": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "other columns to carry over into the result",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on a bad cell or line instead of setting it aside",
    },
    "method": {"choices": sorted(SCALERS), "help": "how to scale (default: minmax)"},
    "multiline": {"action": "store_true", "help": "quoted cells may hold line breaks"},
    "k": {"type": int, "help": "number of clusters (default: 25)"},
    "ks": {
        "type": int,
        "nargs": "+",
        "metavar": "K",
        "help": "numbers of clusters (default: 2 to 20)",
    },
    "k-list": {
        "dest": "k_list_path",
        "metavar": "FILE",
        "help": "one k per line; a repeated k is a restart",
    },
    "seeds": {
        "dest": "seeds_path",
        "metavar": "FILE",
        "help": "start from the first usable line of this seed file",
    },
    "restarts": {"type": int, "help": "seed sets per k (default: 1)"},
    "seed": {"type": int, "help": "random seed"},
    "tolerance": {
        "type": float,
        "help": "stop once the centers move less than this in total (default: 0.001)",
    },
    "max-iterations": {
        "type": int,
        "help": "stop after this many iterations (default: 200 for fit, else 100)",
    },
    "seeds-name": {
        "metavar": "NAME",
        "help": "the seed file within the input folder (default: seeds)",
    },
    "points-name": {
        "metavar": "NAME",
        "help": "the points within the input folder (default: points)",
    },
    "headerless-width": {
        "type": int,
        "metavar": "N",
        "help": "the points have N columns and no header",
    },
    "all-features": {
        "action": "store_true",
        "help": "count the last feature in distances too",
    },
    "store": {
        "metavar": "FOLDER",
        "help": "where to keep models, quarantines and state (default: a scratch folder)",
    },
    "model": {
        "metavar": "FOLDER",
        "help": "data folder with the tables start_centers and scaler_stats",
    },
    "scaled": {"metavar": "FOLDER", "help": "the output folder of the scale command"},
    "fitted": {"metavar": "FOLDER", "help": "the output folder of the fit command"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as '1 minute' (default: stop when caught up)",
    },
    "files-per-batch": {
        "type": int,
        "metavar": "N",
        "help": "take at most N new files into a batch",
    },
}


def _load_csv(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    loader = CsvLoads(spark, output_path)
    loader.load(input_path)
    return loader.audit()


def _sweep(spark: SparkSession, **options) -> DataFrame:
    return sweep_csv(spark, **options).costs.orderBy("config_id")


def _watch(
    spark: SparkSession,
    kind: str,
    input_path: str,
    output_path: str,
    model: str | None = None,
    scaled: str | None = None,
    fitted: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    if kind in ("csv", "words"):
        job = (CsvIngest if kind == "csv" else WordCounts)(spark, output_path)
        stream = stream_lines(spark, input_path, files_per_batch)
    elif kind == "scores":
        if not (model or scaled and fitted):
            raise SystemExit("watch scores needs --scaled and --fitted, or --model")
        scorer = (
            inputs.saved_model(spark, model)
            if model
            else load_saved_model(spark, scaled, fitted)
        )
        job = FlightScores(spark, output_path, scorer)
        stream = stream_table(spark, input_path, "flights", files_per_batch)
    else:
        if not (model or fitted):
            raise SystemExit(f"watch {kind} needs --fitted or --model")
        centers = (
            inputs.start_centers(spark, model)
            if model
            else load_saved_centers(spark, fitted, len(FEATURES))
        )
        job = (DailyClusters if kind == "days" else OnlineKMeans)(
            spark, output_path, centers
        )
        stream = finite_points(
            stream_table(spark, input_path, "flight_points", files_per_batch), FEATURES
        )
    job.start(stream, every).awaitTermination()
    return job.read()


def plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in plans, keyed by name."""
    modules = [importlib.import_module(f"flockwise.plans.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run_plan(
    spark: SparkSession, plan: str, input_path: str, output_path: str, **options
) -> DataFrame:
    query = plans()[plan]
    if unknown_options := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{plan} takes no --{min(unknown_options)}")
    return write_table(query(spark, input_path, **options), output_path)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``job`` to its handler function."""
    parser = argparse.ArgumentParser(
        prog="flockwise", description="Clustering jobs for large tables on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str,
        job: Callable,
        summary: str,
        options: str = "",
        required: str = "",
        **pos_args: dict,
    ) -> None:
        command = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        command.set_defaults(job=job)
        for argument, settings in pos_args.items():
            command.add_argument(argument, **settings)
        command.add_argument("input_path", metavar="INPUT")
        command.add_argument("output_path", metavar="OUTPUT")
        for option in (*required.split(), *options.split()):
            command.add_argument(
                f"--{option}", required=option in required.split(), **_OPTIONS[option]
            )

    fit_opts = "features strict tolerance max-iterations"
    sweep_opts = "seeds-name points-name headerless-width"
    add(
        "scale",
        scale_csv,
        "scale the features of raw CSV files",
        "features keep method multiline strict",
    )
    add(
        "seed",
        draw_seed_file,
        "draw initial centers and write a seed file",
        "ks restarts k-list features seed strict",
    )
    add(
        "fit",
        fit_csv,
        "fit one model from a random start or a seed file",
        f"k seed seeds multiline {fit_opts}",
    )
    add(
        "sweep",
        _sweep,
        "fit every line of a seed file",
        f"{sweep_opts} all-features {fit_opts}",
    )
    add(
        "label",
        label_csv,
        "label raw CSV files with a saved scale and fit",
        "keep multiline strict",
        "scaled fitted",
    )
    add(
        "workflow",
        raw_to_models,
        "from raw CSV to the best model per k",
        f"multiline seed {fit_opts}",
        "k-list",
    )
    add("word-count", count_file_words, "count the words in text files")
    add("load-csv", _load_csv, "load CSV deliveries into a typed table, with an audit")
    kinds = {"choices": ["csv", "words", "scores", "days", "centers"]}
    add(
        "watch",
        _watch,
        "process files as they arrive",
        "model scaled fitted every files-per-batch",
        kind=kinds,
    )
    names = {
        "choices": sorted(plans()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    }
    add(
        "plan",
        _run_plan,
        "run a ready-made query over a data folder into a Parquet table",
        "store k seed",
        plan=names,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flockwise").setLevel(logging.INFO)
    job = options.pop("job")
    job(build_session("flockwise"), **options).show(25)
