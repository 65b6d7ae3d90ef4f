"""Read and write text files as a table of numbered lines: ``file_name``, ``line_no`` (1-based) and ``line_text``.

A large file may also be a folder of ``part-*`` files, as Spark writes them, ordered by file name.
Files are selected by glob patterns made of letters, digits, ``-_.`` and the ``*`` wildcard.
"""

import re
from collections.abc import Callable, Sequence
from fnmatch import fnmatchcase
from functools import cached_property, reduce
from operator import or_
from pathlib import PurePosixPath
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.operators.joins import GroupStatistics
from reelcast.sources import files
from reelcast.sources.ordered import range_partition
from reelcast.sources.scratch import make_scratch_folder
from reelcast.sources.tables import materialize, read_parquet, write_parquet
from reelcast.sources.versions import COMPLETION_MARKER

# Line separator used by write_lines. Read its output with this separator to preserve CR characters as data.
LINE_FEED = "\n"

# At 128 MB per block, this limit covers 125 TB of one kind of file.
MAX_BROADCAST_BLOCKS = 1_000_000

# Lines are numbered in blocks of 2**14.
LINE_BLOCK_BITS = 14

# Extra columns stored in the Parquet files written by TextFolder.load that are not part of the table schema.
LANDING_COLUMNS = ("_path", "_block_start", "_counter", "line_text", "reason")

# Number of low bits in monotonically_increasing_id() that hold the per-task row counter.
_ROW_COUNTER_BITS = 33

# A line can be an entire JSON document. Small row groups stop readers and writers from buffering thousands of them.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

_PARTITION_PREFIX = "file_name="
# Marker files that indicate a completed write.
_MARKERS = ("_SUCCESS", COMPLETION_MARKER)

LineParser = Callable[[DataFrame], DataFrame]


def file_name_matches(*patterns: str) -> Column:
    """Return a predicate that is true when ``file_name`` matches any of the patterns."""
    name = F.col("file_name")
    escaped_patterns = (re.sub(r"[%_\\]", r"\\\g<0>", pattern) for pattern in patterns)
    return reduce(
        or_,
        (name.like(pattern.replace("*", "%")) for pattern in escaped_patterns),
        F.lit(False),
    )


class TextFolder:
    """Reader for the text files in a folder.

    By default, lines are split on LF, CRLF and CR; ``line_separator`` overrides this.
    With ``whole_files``, each file is read as a single line.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        line_separator: str | None = None,
        whole_files: bool = False,
    ):
        if not files.is_folder(spark, folder):
            raise NotADirectoryError(f"{folder} is not a folder")
        self.spark = spark
        self.folder = folder
        self._options = {
            "wholetext": whole_files,
            "lineSep": line_separator,
            "recursiveFileLookup": True,
        }
        self._plain_names = [
            name
            for name in files.list_file_names(spark, folder)
            if name not in _MARKERS
        ]
        self._visible = self._open(folder)

    def names(self) -> DataFrame:
        """Return the ``file_name`` of every file, including empty and hidden files, without opening any."""
        top_level_df = self.spark.createDataFrame(
            pa.table({"file_name": pa.array(self._plain_names, pa.string())})
        )
        return top_level_df.union(
            self._listing.where(_path_matches(["*"])).select(
                _first_path_segment(F.col("_path"))
            )
        ).distinct()

    def first_line(self, patterns: Sequence[str]) -> DataFrame:
        """Return the first ``line_text`` of the first matching file in name order, if any."""
        path = F.col("_path")
        (first_path,) = (
            self._listing.where(_path_matches(patterns)).agg(F.min(path)).first()
        )
        return (
            self._visible.where((path == first_path) & (F.col("_block_start") == 0))
            .select("line_text")
            .limit(1)
        )

    @cached_property
    def _listing(self) -> DataFrame:
        listing_df = self.spark.read.load(
            self.folder, format="binaryFile", recursiveFileLookup=True
        )
        return listing_df.select(self._relative_path(self.folder))

    def lines(
        self, patterns: Sequence[str] = ("*",), parse: LineParser = lambda df: df
    ) -> DataFrame:
        """Return the numbered lines of the matching files. Each is read once, and no other files are opened.

        Spark splits large files into blocks whose starting line numbers are unknown. Lines are therefore
        staged in scratch storage with a counter that increments within each block, and the per-block line
        counts convert that counter to a line number without shuffling the lines. ``parse`` is applied to
        ``file_name`` and ``line_text`` before staging, so it also runs only once; it must return one row per line.
        """
        return _with_line_numbers(
            materialize(
                self._counted(patterns, parse), "lines", **_SMALL_ROW_GROUP_OPTIONS
            )
        )

    def load(
        self, patterns: Sequence[str], parse: LineParser, path: str, has_header: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Parse the matching files and write the valid rows (null ``reason``) to a new table at ``path`` in one pass.

        Returns the table and the rejected lines with their line numbers. Both are staged in one partitioned write.
        Valid rows are rewritten only if a header parses as a valid row and has to be filtered out.
        """
        with files.short_lived_folder(
            self.spark, path.rpartition("/")[0], "_landing"
        ) as staging_dir:
            parsed_df = self._counted(patterns, parse).withColumn(
                "outcome", F.expr("nvl2(reason, 'bad', 'good')")
            )
            lines_df = _with_line_numbers(
                write_parquet(parsed_df, f"{staging_dir}/lines", ["outcome"])
            )
            rejected_df = materialize(lines_df.where("outcome = 'bad'"), "bad-lines")
            valid_df = lines_df.where("outcome = 'good'")
            schema = valid_df.drop(
                "file_name", "line_no", "outcome", *LANDING_COLUMNS
            ).schema
            if has_header and valid_df.where("line_no = 1").count():
                return (
                    write_parquet(
                        valid_df.where("line_no > 1").select(schema.names), path
                    ),
                    rejected_df,
                )
            if not files.exists(
                self.spark, valid_path := f"{staging_dir}/lines/outcome=good"
            ):
                return write_parquet(valid_df.select(schema.names), path), rejected_df
            files.rename(self.spark, valid_path, path)
            return read_parquet(self.spark, schema, path), rejected_df

    def _counted(self, patterns: Sequence[str], parse: LineParser) -> DataFrame:
        matching_df = self._visible.where(_path_matches(patterns))
        hidden_names = (
            name for name in self._plain_names if name.startswith(("_", "."))
        )
        if hidden_matches := [
            name
            for name in hidden_names
            if any(fnmatchcase(name, pattern) for pattern in patterns)
        ]:
            matching_df = matching_df.union(
                self._open(self._visible_copies(hidden_matches))
            )
        extra_columns = {
            "file_name": _first_path_segment(F.col("_path")),
            "_counter": F.monotonically_increasing_id(),
        }
        return parse(matching_df.withColumns(extra_columns)).drop("file_name")

    def _visible_copies(self, hidden_names: Sequence[str]) -> str:
        """Copy hidden files to a scratch folder, since Spark's readers skip names starting with ``_`` or ``.``."""
        scratch_dir = make_scratch_folder(self.spark, "hidden-files")
        for name in hidden_names:
            part_path = f"{scratch_dir}/{_PARTITION_PREFIX}{quote(name, safe='')}/part-0{PurePosixPath(name).suffix}"
            files.copy(self.spark, f"{self.folder}/{name}", part_path)
        return scratch_dir

    def _open(self, folder: str) -> DataFrame:
        return self.spark.read.text(folder, **self._options).select(
            self._relative_path(folder),
            F.col("_metadata.file_block_start").alias("_block_start"),
            F.col("value").alias("line_text"),
        )

    def _relative_path(self, folder: str) -> Column:
        # Slice by bytes rather than characters to avoid scanning the folder prefix for every row.
        start = len(files.uri(self.spark, folder).encode()) + 2
        return F.expr(f"string(substr(binary(_metadata.file_path), {start}))").alias(
            "_path"
        )


def _with_line_numbers(staged_df: DataFrame) -> DataFrame:
    """Replace the block and counter columns of staged lines with ``file_name`` and ``line_no``."""
    task_id = F.shiftright("_counter", _ROW_COUNTER_BITS)
    block_key = {"_task": task_id, "_block": F.xxhash64("_path", "_block_start")}
    cumulative_lines = (
        "sum(n_lines) OVER (PARTITION BY file_name ORDER BY _path, _block_start)"
    )
    block_offsets_df = (
        staged_df.groupBy("_path", "_block_start")
        .agg(F.min("_counter").alias("_counter"), F.count("*").alias("n_lines"))
        .withColumns(block_key | {"file_name": _first_path_segment(F.col("_path"))})
        .selectExpr(
            *block_key,
            "file_name",
            f"{cumulative_lines} - n_lines + 1 - _counter AS _shift",
        )
    )
    joined_df = GroupStatistics(
        block_offsets_df, list(block_key), MAX_BROADCAST_BLOCKS
    ).attach(staged_df.withColumns(block_key))
    data_columns = (
        "* EXCEPT (file_name, _path, _block_start, _counter, _task, _block, _shift)"
    )
    return joined_df.selectExpr(
        "file_name", "_counter + _shift AS line_no", data_columns
    )


def _path_matches(patterns: Sequence[str]) -> Column:
    """Return a predicate that uses only file metadata, so Spark can prune files before opening them."""
    name_regex = "|".join(
        "[^/]*".join(map(re.escape, pattern.split("*"))) for pattern in patterns
    )
    return F.col("_path").rlike(
        rf"\A({_PARTITION_PREFIX})?+({name_regex})(/part-[^/]*)?\z"
    )


def _first_path_segment(path: Column) -> Column:
    """Decode the first segment of a relative URI. Partition values are encoded twice: by Spark, then in the URI."""
    segment = F.substring_index(path, "/", 1)
    is_partition = segment.startswith(_PARTITION_PREFIX)
    value = F.substr(segment, F.lit(len(_PARTITION_PREFIX) + 1))
    return F.when(is_partition, _url_decode(value, times=2)).otherwise(
        _url_decode(segment, times=1)
    )


def _url_decode(text: Column, times: int) -> Column:
    decoded = text
    for _ in range(times):
        decoded = F.url_decode(F.replace(decoded, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)


def write_lines(lines_df: DataFrame, folder: str, split_files: bool = True) -> None:
    """Write a table of lines to a new folder of text files that :class:`TextFolder` can read back.

    With ``split_files``, large files are written as parallel part files. Range partitioning on a hash of the file
    name avoids skew: files with few but very long lines, such as JSON documents, do not all go to one task.
    """
    name_hash = F.xxhash64("file_name")
    partitioned_df = (
        range_partition(lines_df, name_hash, "line_no")
        if split_files
        else lines_df.repartition(name_hash)
    )
    sorted_df = partitioned_df.sortWithinPartitions("file_name", "line_no")
    sorted_df.select("file_name", "line_text").write.partitionBy("file_name").text(
        folder
    )


def line_block() -> Column:
    """Return a key that groups lines into bounded blocks in ``file_name``, ``line_no`` order, for row numbering."""
    return F.struct("file_name", F.shiftright("line_no", LINE_BLOCK_BITS))
