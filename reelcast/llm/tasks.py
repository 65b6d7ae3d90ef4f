"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

import gc
import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelcast.sources import files
from reelcast.sources.scratch import make_app_scoped_folder

# Intermediate arrays use tens of bytes per byte of text, so this limit bounds a task's memory usage.
SLICE_BYTES = 2 * 2**20

Batches = Iterable[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already submitted as an archive."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{make_app_scoped_folder(spark, 'code')}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield lists of columns in ``schema`` order."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value for actions run inside the ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@cache
def freeze_loaded_modules() -> None:
    """Exclude already loaded objects from the full garbage collection after each task. Runs once per worker."""
    gc.freeze()


def choose_task_count(spark: SparkSession, n_items: int, items_per_task: int) -> int:
    """Choose a task count for small but expensive items that uses every core without overloading any task."""
    return max(
        min(n_items, 2 * spark.sparkContext.defaultParallelism),
        n_items // items_per_task,
        1,
    )


def iter_bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    cumulative = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            int(
                np.searchsorted(
                    cumulative, cumulative[start] - sizes[start] + limit, "right"
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_ranges(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` each, without splitting any text."""
    return iter_bounded_ranges(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def iter_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones, bounded by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_ranges(batch["text"]):
            yield batch[row_slice]
