"""Run a pipeline of stages over a corpus, checkpointing each stage so that an interrupted run can resume."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.corpus import read_table
from reelcast.sources.scratch import resolve_output_folder, scratch_scope
from reelcast.sources.tables import VersionedTable

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
    *,
    reads: Sequence[str] = ("documents",),
    resume: bool = False,
) -> DataFrame:
    """Apply the stages to ``documents`` in ``data_dir`` and return the last stage's output table.

    Each stage overwrites the Parquet table ``output_dir/name``, which the next stage reads. The stage's scratch
    data is then cleaned up. Without ``output_dir``, the tables last until the application ends.

    With ``resume``, a stage is skipped if its table is complete and was built from the current version of the
    upstream table. The first stage is skipped only if no file of the tables in ``reads`` has changed. Changes to
    a stage's code are not detected, so resume only with the code that started the run.
    """
    folder = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, data_dir, "documents")
    source_version = output_dir and " ".join(
        _fingerprint_input_files(read_table(spark, data_dir, name)) for name in reads
    )
    for name, stage in stages:
        table = VersionedTable(spark, f"{folder}/{name}")
        checkpoint = table.versions.latest() if resume else None
        if checkpoint is None or checkpoint.notes.get("source") != source_version:
            with scratch_scope(spark):
                table.replace(stage(spark, docs, data_dir), source=source_version)
        docs = table.read()
        source_version = table.versions.current().name
    return docs


def _fingerprint_input_files(df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the files backing ``df``'s rows. Reads no data columns."""
    file_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return str(
        df.select(file_hash.alias("file")).distinct().agg(F.bit_xor("file")).first()[0]
    )
