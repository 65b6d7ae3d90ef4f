"""Binary file I/O for Spark tasks on the cluster's shared storage.

Each task attempt writes to unique file names. A file is committed only once a manifest lists it, and
Spark commits the manifest rows of exactly one attempt, so task failures and duplicate attempts are safe.
"""

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelcast.llm.tasks import choose_task_count


def attempt_file_name(file_index: int, suffix: str) -> str:
    """Return a file name that is unique to this task attempt and sorts by partition id, then ``file_index``."""
    return f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex[:12]}{suffix}"


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def repartition_files(listing: DataFrame, files_per_task: int) -> DataFrame:
    """Repartition a listing (one row per file) by file count, since its byte size does not reflect the workload."""
    return listing.repartition(
        choose_task_count(listing.sparkSession, listing.count(), files_per_task)
    )
