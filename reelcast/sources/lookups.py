"""Bucketed lookup tables for stream-static joins, where lookup cost scales with the micro-batch size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.sources.tables import VersionedTable, materialized

ROWS_PER_BUCKET = 250_000
# A batch's keys are broadcast, as 8-byte hashes, only if its row count is within this limit.
MAX_BROADCAST_KEYS = 5_000_000

_BUCKET_COLUMN = "key_bucket"


class LookupTable:
    """A table hash-bucketed by key, with one file per bucket. Null keys are treated like any other key."""

    def __init__(self, spark: SparkSession, path: str):
        table = VersionedTable(spark, path)
        notes = table.versions.current().notes
        self.key = notes["key"]
        self._n_buckets = notes["n_buckets"]
        self._bucketed = table.read()

    @classmethod
    def write(cls, df: DataFrame, path: str, key: Sequence[str]) -> "LookupTable":
        """Overwrite the table with ``df``."""
        with materialized(df) as materialized_df:
            n_buckets = max(math.ceil(materialized_df.count() / ROWS_PER_BUCKET), 1)
            bucketed_df = materialized_df.withColumn(
                _BUCKET_COLUMN, _bucket_id(key, n_buckets)
            ).repartitionById(n_buckets, _BUCKET_COLUMN)
            VersionedTable(df.sparkSession, path, [_BUCKET_COLUMN]).replace(
                bucketed_df, key=list(key), n_buckets=n_buckets
            )
        return cls(df.sparkSession, path)

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._bucketed.drop(_BUCKET_COLUMN)

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows needed to join with a materialized batch, reading only their buckets, without a shuffle."""
        n_keys, bucket_ids = batch_df.agg(
            F.count("*"), F.collect_set(_bucket_id(self.key, self._n_buckets))
        ).first()
        key_hashes_df = batch_df.select(F.xxhash64(*self.key).alias("_wanted"))
        if n_keys <= MAX_BROADCAST_KEYS:
            key_hashes_df = F.broadcast(key_hashes_df)
        pruned_df = self._bucketed.where(
            f"{_BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
        ).drop(_BUCKET_COLUMN)
        return pruned_df.join(
            key_hashes_df, F.xxhash64(*self.key) == F.col("_wanted"), "left_semi"
        )


def _bucket_id(key: Sequence[str], n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(n_buckets)).cast("int")
