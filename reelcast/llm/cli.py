"""Command-line interface for running a corpus job on a directory of tables or converting web archives."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelcast.cli import run_job
from reelcast.llm import jobs
from reelcast.llm.derivatives import build_derivatives
from reelcast.llm.warc import list_archives
from reelcast.session import build_session

JOBS = (
    jobs.quality_verdicts,
    jobs.near_duplicates,
    jobs.benchmark_overlaps,
    jobs.personal_data_spans,
    jobs.language_model_scores,
    jobs.token_counts,
    jobs.packed_sequences,
    jobs.stored_token_ids,
    jobs.shuffled_shards,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job and one for web archive conversion."""
    parser = argparse.ArgumentParser(
        prog="reelcast.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.add_argument(
            "--tables", required=True, help="the folder that holds documents.parquet"
        )
        job_parser.add_argument(
            "--output",
            help="where the job keeps what it stores, and its result as 'result'",
        )
        job_parser.set_defaults(job=job)
    derivatives_parser = subparsers.add_parser(
        "derivatives",
        help="Convert WARC files into metadata (WAT) and text (WET) files.",
    )
    derivatives_parser.add_argument(
        "--archives", required=True, help="the folder of .warc and .warc.gz files"
    )
    derivatives_parser.add_argument(
        "--output", required=True, help="where the derived files and their manifest go"
    )
    derivatives_parser.set_defaults(job=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = build_parser().parse_args(argv)
    _run_command(build_session(), options).show(truncate=40)


def _run_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.job:
        return run_job(spark, options.job, options.tables, options.output)
    return build_derivatives(list_archives(spark, options.archives), options.output)
