"""Command-line interface with one subcommand per job and stream, plus one for running individual queries."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from ludomine import plans
from ludomine.errors import LudomineError
from ludomine.jobs import (
    basic_models,
    catalogue_merge,
    clustering,
    csv_folder,
    ensemble_models,
    model_scoring,
    pattern_mining,
    preparation,
)
from ludomine.plans.features import model_features
from ludomine.plans.patterns import MiningSettings
from ludomine.runtime import build_local_session, build_session
from ludomine.sources.outputs import OutputFolder
from ludomine.streaming import daily_profile, scoring, upsert

PREVIEW_ROWS = 10

STREAMS = {
    "stream-clean": scoring.stream_clean_updates,
    "stream-profile": daily_profile.stream_daily_profile,
    "stream-upsert": upsert.stream_upsert_games,
    "stream-ratings": scoring.stream_rating_scores,
    "stream-clusters": scoring.stream_cluster_assignment,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Omitted options are suppressed so that each job's own defaults apply."""
    parser = argparse.ArgumentParser(
        prog="ludomine", description="Data mining for tabletop-game catalogues."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable[..., DataFrame], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(run=run)
        subparser.add_argument(
            "--output", dest="output_dir", required=True, help="folder for the results"
        )
        subparser.add_argument(
            "--local",
            metavar="MEMORY",
            help="run on this machine with this much memory, as in 8g",
        )
        return subparser

    def add_job(
        name: str, run: Callable[..., DataFrame], summary: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, run, summary)
        subparser.add_argument(
            "--input",
            dest="input_path",
            required=True,
            help="Parquet or CSV file or folder",
        )
        id_group = subparser.add_mutually_exclusive_group()
        id_group.add_argument(
            "--id-column", help="column with a unique whole number per game (game_id)"
        )
        id_group.add_argument(
            "--no-id",
            dest="id_column",
            action="store_const",
            const=None,
            help="number the rows instead",
        )
        return subparser

    command = add_command("load-csv", csv_folder.run, csv_folder.__doc__)
    command.add_argument(
        "--input", dest="input_path", required=True, help="CSV file or folder"
    )

    command = add_command(
        "merge", catalogue_merge.catalogue_merge_job, catalogue_merge.__doc__
    )
    command.add_argument(
        "--data", dest="data_dir", required=True, help="folder with the four tables"
    )

    command = add_job("prepare", preparation.run, preparation.__doc__)
    command.add_argument(
        "--correlation-threshold",
        type=float,
        help="list pairs correlated beyond this (0.85)",
    )
    command.add_argument(
        "--notes",
        dest="notes_path",
        help="table of variable_name, decision, justification",
    )
    command.add_argument(
        "--keep-language-ease",
        action="store_true",
        help="keep that score, which is often blank",
    )

    command = add_job("cluster", clustering.run, clustering.__doc__)
    command.add_argument("--k-min", type=int, help="fewest clusters to try (2)")
    command.add_argument("--k-max", type=int, help="most clusters to try (12)")
    command.add_argument(
        "--tree-sample", type=int, help="games in the dendrogram (1500)"
    )
    command.add_argument(
        "--include-ranks",
        action="store_true",
        help="use rank columns, which leak the rating",
    )

    add_job("model-features", model_features, model_features.__doc__)
    add_job("ensemble-models", ensemble_models.run, ensemble_models.__doc__)

    command = add_job("score", model_scoring.run, model_scoring.__doc__)
    command.add_argument(
        "--models",
        dest="models_dir",
        required=True,
        help="output folder of ensemble-models",
    )

    command = add_job("basic-models", basic_models.run, basic_models.__doc__)
    command.add_argument(
        "--target", help="regression target (num_owned, else game_weight)"
    )

    command = add_job("mine-patterns", _mine_patterns, pattern_mining.__doc__)
    command.add_argument(
        "--rating-column", help="column that the rules predict (rating)"
    )
    command.add_argument(
        "--binned-columns", nargs="*", help="numeric columns to cut into quantile bins"
    )
    command.add_argument("--bins", dest="n_bins", type=int, help="bins per column (4)")
    command.add_argument("--max-length", type=int, help="most items in a set (3)")
    command.add_argument(
        "--supports", nargs="+", type=float, help="minimum supports (0.01 0.02 0.03)"
    )
    command.add_argument(
        "--confidences",
        nargs="+",
        type=float,
        help="minimum confidences (0.3 0.4 0.5 0.6)",
    )
    command.add_argument(
        "--rule-cap", type=int, help="most rules written per confidence (5000)"
    )

    for name, stream in STREAMS.items():
        command = add_command(name, stream, stream.__doc__.splitlines()[0])
        command.add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="folder with games and game_updates",
        )

    command = add_command(
        "query",
        _run_query,
        "Run one query over a data folder and store its result as Parquet.",
    )
    command.add_argument(
        "name", choices=queries(), metavar="name", help="one of the queries below"
    )
    command.add_argument(
        "--data", dest="data_dir", required=True, help="folder of Parquet tables"
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name:27}{query.__doc__}" for name, query in queries().items()
    )
    return parser


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in `ludomine.plans` that take `data_dir` and return a DataFrame, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            is_public = function.__module__ == module.name and not name.startswith("_")
            hints = function.__annotations__
            if is_public and "data_dir" in hints and hints["return"] == "DataFrame":
                queries_by_name[name] = function
    return queries_by_name


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    query = queries()[name]
    query_kwargs = (
        {"output_dir": output_dir} if "output_dir" in query.__annotations__ else {}
    )
    return OutputFolder.at(spark, output_dir, name).store(
        f"{name}.parquet", query(spark, data_dir, **query_kwargs)
    )


def _mine_patterns(spark: SparkSession, **options: object) -> DataFrame:
    overrides = {
        field.name: options.pop(field.name)
        for field in fields(MiningSettings)
        if field.name in options
    }
    return pattern_mining.run(spark, settings=MiningSettings(**overrides), **options)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print a preview of its result, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = (
        build_local_session(options.pop("local"))
        if "local" in options
        else build_session()
    )
    try:
        options.pop("run")(spark, **options).show(PREVIEW_ROWS)
    except LudomineError as error:
        print(f"ludomine: {error}", file=sys.stderr)
        return 1
    print(f"Results are in {options['output_dir']}")
    return 0
