"""Command-line interface for running the full pipeline, a single stage or a built-in job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelcast.models.training import NetworkTrainer
from reelcast.models.trees import TreeTrainer
from reelcast.plans import (
    credits,
    deliveries,
    discovery,
    extensions,
    features,
    ingest,
    quality,
    ratings,
    runs,
    scoring,
    titles,
    training,
    vectors,
)
from reelcast.session import build_session
from reelcast.sources.tables import VersionedTable
from reelcast.streaming import ratings as rating_streams
from reelcast.streaming import titles as title_streams

_JOB_MODULES = (
    ingest,
    discovery,
    deliveries,
    quality,
    titles,
    ratings,
    credits,
    features,
    vectors,
    training,
    scoring,
    extensions,
    runs,
    rating_streams,
    title_streams,
)
_TRAINERS = {"network": NetworkTrainer(), "trees": TreeTrainer()}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and its subcommands."""
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--input", required=True, help="the delivered folder of text files"
    )
    input_parser.add_argument(
        "--by-header",
        action="store_true",
        help="find CSV fields by header name, not by position",
    )
    input_parser.add_argument(
        "--multiline-json",
        action="store_true",
        help="read each JSON file as one document",
    )
    romanize_parser = argparse.ArgumentParser(add_help=False)
    romanize_parser.add_argument(
        "--romanize",
        action="store_true",
        help="transliterate other scripts instead of dropping them",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        required=True,
        help="the folder in which the stages store their results",
    )
    model_parser = argparse.ArgumentParser(add_help=False)
    model_parser.add_argument(
        "--family",
        choices=_TRAINERS,
        default="network",
        help="the kind of model to train",
    )

    parser = argparse.ArgumentParser(
        prog="reelcast", description="Movie features and label predictions on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "run",
        parents=[input_parser, output_parser, romanize_parser, model_parser],
        help="all four stages",
    )
    subparsers.add_parser(
        "ingest",
        parents=[input_parser, output_parser],
        help="stage 1: files to raw tables",
    )
    subparsers.add_parser(
        "features",
        parents=[output_parser, romanize_parser],
        help="stage 2: raw tables to features",
    )
    subparsers.add_parser(
        "train",
        parents=[output_parser, model_parser],
        help="stage 3: features to models",
    )
    subparsers.add_parser(
        "score",
        parents=[output_parser],
        help="stage 4: features and models to label files",
    )
    score_delivery_parser = subparsers.add_parser(
        "score-delivery",
        parents=[input_parser, output_parser],
        help="label without training",
    )
    score_delivery_parser.add_argument(
        "--models", required=True, help="the models folder of an earlier run"
    )
    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query the raw tables of an ingest by name"
    )
    sql_parser.add_argument("query", help="the text of the query")
    job_parser = subparsers.add_parser(
        "job", help="one ready-made job on a folder of Parquet tables"
    )
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see the command 'jobs'"
    )
    job_parser.add_argument("--tables", required=True, help="the folder of raw tables")
    job_parser.add_argument(
        "--output",
        help="where the job keeps what it stores, and its result as 'result'",
    )
    subparsers.add_parser("jobs", help="list the ready-made jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelcast").setLevel(logging.INFO)
    result_df = _run_command(build_session(), options)
    if result_df is not None:
        result_df.show(truncate=40)


def _run_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    if options.command == "job":
        return run_job(
            spark, discover_jobs()[options.name], options.tables, options.output
        )
    run = runs.PipelineRun(spark, options.output)
    match options.command:
        case "run":
            return run.all_stages(
                options.input,
                _TRAINERS[options.family],
                options.romanize,
                **_get_read_options(options),
            )
        case "ingest":
            return run.ingest(options.input, **_get_read_options(options)).report()
        case "features":
            run.build_features(options.romanize)
        case "train":
            run.train(_TRAINERS[options.family])
        case "score":
            return run.score()
        case "score-delivery":
            return runs.score_delivery(
                spark,
                options.input,
                options.models,
                options.output,
                **_get_read_options(options),
            )
        case "sql":
            return discovery.query_layer(spark, f"{options.output}/raw", options.query)
    return None


def _get_read_options(options: argparse.Namespace) -> dict[str, bool]:
    return {"by_header": options.by_header, "multiline_json": options.multiline_json}


def run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    """Run a built-in job. If ``output_dir`` is set, persist the job's artifacts and result there."""
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, data_dir, output_dir=output_dir)
        if accepts_output_dir
        else job(spark, data_dir)
    )
    return (
        VersionedTable(spark, f"{output_dir}/result").replace(result_df)
        if output_dir
        else result_df
    )
