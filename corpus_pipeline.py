"""Build training sequences from raw documents: filter, deduplicate, decontaminate, mask PII and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All stages
except the last preserve the input columns, including extra ones. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelcast.llm.corpus import read_table
from reelcast.llm.decontamination import drop_contaminated
from reelcast.llm.jobs import packed_tokens
from reelcast.llm.personal_data import PersonalData
from reelcast.llm.quality import Cascade
from reelcast.llm.simhash import drop_near_duplicates
from reelcast.llm.stages import run_stages
from reelcast.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text. IDs are ignored."""
    return Cascade.fit(docs).filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping each group's smallest ID (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose own text overlaps the benchmark. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars``. All rows are kept; those without PII are unchanged."""
    return PersonalData.find(docs).mask(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token IDs of every row into 4,096-token sequences, treating null text as empty."""
    return packed_tokens(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_into_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = False
) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    If ``output_dir`` is set, results are persisted there by stage name; the ``pii`` output is the cleaned corpus.
    ``resume`` continues after the last completed stage of a previous run, unless the input tables have changed.
    """
    return run_stages(
        spark,
        STAGES,
        sf_dir,
        output_dir,
        reads=("documents", "benchmark"),
        resume=resume,
    )


def main() -> None:
    """Run the pipeline from the command line and show the first rows of the packed output."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder in which the stages store their results",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that a stopped run has completed",
    )
    options = parser.parse_args()
    run(build_session(), options.tables, options.output, resume=options.resume).show()


if __name__ == "__main__":
    main()
