"""Parquet tables with atomic overwrite, append and upsert."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelcast.functions.names import quote_identifier
from reelcast.sources import files
from reelcast.sources.scratch import (
    resolve_output_folder,
    make_scratch_folder,
    scratch_scope,
    shared_folder,
)
from reelcast.sources.versions import SingleWriterFolder, Version, VersionedFolder

# When a table exceeds this many parts, its newer parts are compacted into one.
MAX_PARTS = 16

# Jobs with data-dependent schemas fail above this column count, which would overwhelm Spark's query planner.
MAX_COLUMNS = 10_000

_VERSION_COLUMN = "_written_in"


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: Any
) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and return a DataFrame that reads it back."""
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    return read_parquet(rows.sparkSession, rows.schema, path)


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet folders with an explicit schema, keeping partition columns in schema order."""
    df = spark.read.schema(schema).parquet(*paths)
    return (
        df
        if df.columns == schema.names
        else df.select([quote_identifier(name) for name in schema.names])
    )


def materialize(rows: DataFrame, purpose: str, **options: Any) -> DataFrame:
    """Write ``rows`` to shared scratch storage so that a plan can reuse them without recomputation."""
    return write_parquet(
        rows, f"{make_scratch_folder(rows.sparkSession, purpose)}/rows", **options
    )


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Like :func:`materialize` for the result of ``build``, but also delete its intermediate scratch data."""
    path = f"{make_scratch_folder(spark, purpose)}/rows"
    with scratch_scope(spark):
        return write_parquet(build(), path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but scoped to a ``with`` block, such as one streaming micro-batch.

    Spark has size statistics for materialized data, so it broadcasts a small batch when joining it to a
    large table. The large table is then scanned but not shuffled.
    """
    with files.short_lived_folder(
        rows.sparkSession, shared_folder(rows.sparkSession), "reelcast-batch"
    ) as folder:
        yield write_parquet(rows, f"{folder}/rows")


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).where(F.lit(False))


def union_all(
    spark: SparkSession, schema: str, parts: Iterable[DataFrame]
) -> DataFrame:
    """Union zero or more DataFrames, matching their columns to ``schema`` by position."""
    return reduce(DataFrame.union, parts, empty_dataframe(spark, schema))


class VersionedTable:
    """A table whose changes are committed atomically.

    Each commit writes its rows to a new version of the folder, along with a manifest of the versions
    that now make up the table. Data files are immutable.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.versions = VersionedFolder(spark, path)

    def read(self) -> DataFrame:
        """Return the current snapshot; later commits do not affect the returned DataFrame."""
        current = self.versions.current()
        return self._scan(_schema(current), _part_paths(self.path, current))

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written data. ``notes`` are saved as version metadata."""
        return self._add_part(rows, earlier_parts=[], **notes)

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by position and casting to the table schema. Duplicates are kept."""
        current = self.versions.current()
        schema = _schema(current)
        if len(rows.columns) != len(schema):
            raise ValueError(
                f"cannot append {len(rows.columns)} columns to a table of {len(schema)}"
            )
        typed_df = rows.toDF(*schema.names).select(
            [F.col(field.name).cast(field.dataType) for field in schema]
        )
        self._add_part(typed_df, current.notes["parts"])
        if len(current.notes["parts"]) >= MAX_PARTS:
            retained_parts, paths_to_compact = _parts_to_compact(self.versions)
            self._add_part(self._scan(schema, paths_to_compact), retained_parts)

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        return reduce(
            DataFrame.union, (read_parquet(self.spark, schema, path) for path in paths)
        )

    def _add_part(
        self, rows: DataFrame, earlier_parts: list[str], **notes: Any
    ) -> DataFrame:
        with self.versions.publish(schema=rows.schema.jsonValue(), **notes) as version:
            version.notes["parts"] = [*earlier_parts, version.name]
            return write_parquet(rows, version.path, self.partition_by)


def store(
    rows: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``name`` in a job's output folder and return the written data."""
    spark = rows.sparkSession
    return VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/{name}", partition_by
    ).replace(rows)


def store_by_split(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Like :func:`store`, but partitioned by ``split`` so that splits can be read separately."""
    return store(rows, output_dir, name, partition_by=["split"])


class BatchId(NamedTuple):
    """Identifies a batch merged into a keyed table by its source feed and sequence number in that feed."""

    feed: str
    number: int = 0


class KeyedTable:
    """A merge-on-read table that supports upserts, with a declared schema and one row per non-null key.

    A merge writes only the changed rows, and reads return the latest row for each key. Applied batch IDs
    are committed atomically with the data, so a replayed batch is always detected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.versions = VersionedFolder(spark, path)

    def owned(self) -> "KeyedTable":
        """Return a handle for a stream that is the sole writer, so batch cost does not grow with the version count."""
        table = copy(self)
        table.versions = SingleWriterFolder(self.spark, self.path)
        return table

    def read(self) -> DataFrame:
        """Return the latest row for each key, or an empty DataFrame if nothing has been written."""
        paths = self._current_paths()
        if len(paths) < 2:
            return self._scan(paths).drop(_VERSION_COLUMN)
        # The base (oldest) part usually holds most of the table, so anti-join it and keep it out of the window.
        base_df = self._scan(paths[:1])
        updates_df = self._scan(paths[1:])
        return self._newest(updates_df).unionByName(
            base_df.join(updates_df, self.key, "left_anti").drop(_VERSION_COLUMN)
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in ``keys_df``."""
        return self._newest(
            self._scan(self._current_paths()).join(keys_df, self.key, "left_semi")
        )

    def changes(self) -> DataFrame:
        """Return the change log: every upserted row in the retained versions."""
        merge_paths = [
            version.path
            for version in self.versions.history()
            if version.notes["is_merge"]
        ]
        return self._scan(merge_paths).drop(_VERSION_COLUMN)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, whose keys must be unique, and reset the applied batch IDs."""
        self._add_part(rows, earlier_parts=[], applied={}, is_merge=False)

    def has_applied(self, batch_id: BatchId) -> bool:
        """Return whether this batch, or a later one from the same feed, has already been applied."""
        return _is_applied(batch_id, self.versions.latest())

    def merge(self, rows: DataFrame, batch_id: BatchId | None = None) -> bool:
        """Upsert ``rows``, whose keys must be unique. Skip the write and return ``False`` for a replayed batch."""
        latest = self.versions.latest()
        parts, applied_batches = (
            (latest.notes["parts"], latest.notes["applied"]) if latest else ([], {})
        )
        if batch_id:
            if _is_applied(batch_id, latest):
                return False
            applied_batches = applied_batches | {batch_id.feed: batch_id.number}
        self._add_part(rows, parts, applied=applied_batches, is_merge=True)
        if len(parts) >= MAX_PARTS:
            retained_parts, paths_to_compact = _parts_to_compact(self.versions)
            self._add_part(
                self._newest(self._scan(paths_to_compact)),
                retained_parts,
                applied=applied_batches,
                is_merge=False,
            )
        return True

    def _add_part(
        self, rows: DataFrame, earlier_parts: list[str], **notes: Any
    ) -> None:
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in self.schema
        }:
            raise ValueError(
                f"rows of {rows.schema.simpleString()} do not fit {self.schema.simpleString()}"
            )
        with self.versions.publish(**notes) as version:
            version.notes["parts"] = [*earlier_parts, version.name]
            rows.withColumn(_VERSION_COLUMN, F.lit(version.number)).write.parquet(
                version.path
            )

    def _current_paths(self) -> list[str]:
        latest = self.versions.latest()
        return _part_paths(self.path, latest) if latest else []

    def _newest(self, rows: DataFrame) -> DataFrame:
        max_version = F.max(_VERSION_COLUMN).over(Window.partitionBy(self.key))
        return (
            rows.withColumn("_newest", max_version)
            .where(f"{_VERSION_COLUMN} = _newest")
            .drop(_VERSION_COLUMN, "_newest")
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        versioned_schema = StructType([*self.schema]).add(_VERSION_COLUMN, "integer")
        return (
            read_parquet(self.spark, versioned_schema, *paths)
            if paths
            else empty_dataframe(self.spark, versioned_schema)
        )


def _parts_to_compact(versions: VersionedFolder) -> tuple[list[str], list[str]]:
    """Return the names of the parts to retain and the paths of the parts to compact.

    Starting from the oldest, parts are retained as long as each is larger than all later parts combined.
    """
    current = versions.current()
    paths = _part_paths(versions.path, current)
    sizes = [files.size(versions.spark, path) for path in paths]
    n_retained = next(
        index
        for index, size in enumerate(sizes)
        if index == MAX_PARTS // 2 or size <= sum(sizes[index + 1 :])
    )
    return current.notes["parts"][:n_retained], paths[n_retained:]


def _is_applied(batch_id: BatchId, version: Version | None) -> bool:
    return (
        version is not None
        and version.notes["applied"].get(batch_id.feed, -1) >= batch_id.number
    )


def _schema(version: Version) -> StructType:
    return StructType.fromJson(version.notes["schema"])


def _part_paths(table_path: str, version: Version) -> list[str]:
    return [f"{table_path}/{part}" for part in version.notes["parts"]]
