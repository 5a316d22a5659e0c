"""Command-line interface: ``python -m promolift <command>``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolift.models.classifiers import PARAM_GRID
from promolift.models.learners import BoostedClassifier
from promolift.operators.training_table import LIFT_THRESHOLD
from promolift.plans.campaign import Campaign
from promolift.plans.exploration import Exploration
from promolift.plans.impact import impact_from_files
from promolift.plans.ingest import import_delivery
from promolift.plans.study import STAGES, StudyPipeline
from promolift.queries.catalogue import discover_queries
from promolift.session import build_session
from promolift.sources.inputs import Inputs


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import JSON-lines files into a data folder, quarantining bad lines."""
    return import_delivery(
        spark, args.portfolio, args.profile, args.transcript, args.output
    ).account


def _lift(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Go from JSON-lines files of catalogue and events to the saved impact table."""
    return impact_from_files(spark, args.portfolio, args.transcript, args.output)


def _study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the impact, profile and model tables and both classifiers, resuming an earlier run."""
    inputs = Inputs.in_folder(spark, args.data)
    classifier = BoostedClassifier(rounds=args.rounds)
    pipeline = StudyPipeline(
        spark,
        inputs,
        args.output,
        args.as_of,
        args.threshold,
        classifier,
        PARAM_GRID if args.tune else None,
    )
    return pipeline.run(args.force, args.stop_after)


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile the inputs, describe lift, and try out regressors and classifiers."""
    campaign = Campaign.read(spark, Inputs.in_folder(spark, args.data), args.as_of)
    return Exploration(
        campaign, args.output, boosted=BoostedClassifier(rounds=args.rounds)
    ).run()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the queries that `list` shows."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="promolift", description="Measure and predict the lift of offers."
    )
    parser.add_argument(
        "--master", help="Spark master; by default whatever spark-submit sets"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the name and purpose of every query.")

    def add_command(name: str, job, *path_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="LOCATION")
        return subparser

    add_command("import", _import, "portfolio", "profile", "transcript", "output")
    add_command("lift", _lift, "portfolio", "transcript", "output")

    study = add_command("study", _study, "data", "output")
    explore = add_command("explore", _explore, "data", "output")
    for subparser in (study, explore):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="count tenure up to this day",
        )
        subparser.add_argument(
            "--rounds",
            type=int,
            default=BoostedClassifier.rounds,
            help="the number of boosted trees",
        )
    study.add_argument(
        "--threshold",
        type=float,
        default=LIFT_THRESHOLD,
        help="the lift above which an offer worked",
    )
    study.add_argument(
        "--tune",
        action="store_true",
        help="choose the boosting settings by cross-validation",
    )
    study.add_argument(
        "--force",
        action="append",
        default=[],
        choices=STAGES,
        help="redo this stage and its users",
    )
    study.add_argument("--stop-after", default=STAGES[-1], choices=STAGES)

    query = add_command("query", _query, "data")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--output",
        metavar="LOCATION",
        help="write the result to this new Parquet folder",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    if not all("=" in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    args.job(spark, args).show(args.show, truncate=False)
