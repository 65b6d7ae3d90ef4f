"""Scratch folders on storage shared across the cluster."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from reelcast.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting unset; it then works in that machine's
    temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return checkpoint_dir or tempfile.gettempdir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context when it exits. Results must be written elsewhere first."""
    with files.short_lived_folder(
        spark, shared_folder(spark), "reelcast-work"
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this context instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, deleted when the enclosing :func:`scratch_scope` or the application exits."""
    if scope_dir := _scope.get():
        return files.make_unique_folder(spark, scope_dir, purpose)
    return make_app_scoped_folder(spark, purpose)


def make_app_scoped_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, deleted when the application exits."""
    return files.make_temporary_folder(
        spark, shared_folder(spark), f"reelcast-{purpose}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a temporary folder that is deleted when the application exits."""
    return output_dir or make_app_scoped_folder(spark, "output")
