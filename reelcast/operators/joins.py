"""Joins that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.sources.tables import materialize

# Statistics are broadcast only if their measured size is within both limits.
MAX_BROADCAST_ROWS = 10_000
MAX_BROADCAST_BYTES = 64 * 2**20

# Any key outside the MAX_HOT_KEYS most frequent accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1_000
ROWS_PER_SALT = 1_000
MAX_SALTS = 4_096


class GroupStatistics:
    """A lookup table with one row per group, such as means per split.

    The table is computed once, on construction, and its size determines the join strategy: a small table
    is broadcast to avoid shuffling the data, and a large one uses a salted join.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ):
        self.by = list(by)
        self.value_columns = [
            column for column in rows.columns if column not in self.by
        ]
        head = rows.limit(max_broadcast_rows + 1).toArrow()
        self.is_small = (
            head.num_rows <= max_broadcast_rows and head.nbytes <= MAX_BROADCAST_BYTES
        )
        self.rows = (
            rows.sparkSession.createDataFrame(head)
            if self.is_small
            else materialize(rows, "statistics")
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add the group's statistics to each row, or nulls if the group is unknown. Null keys form a group."""
        if not self.by:
            values = self.rows.first() or dict.fromkeys(self.value_columns)
            return rows.withColumns(
                {
                    name: F.lit(values[name]).cast(dtype)
                    for name, dtype in self.rows.dtypes
                }
            )
        if self.is_small:
            return join_null_safe(rows, F.broadcast(self.rows), self.by, "left")
        return join_skewed(
            rows, self.rows, self.by, "left", spread_by=rows.columns, match_nulls=True
        )


def join_null_safe(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on identically named columns, using null-safe equality."""
    key_aliases = {column: f"_other_{column}" for column in on}
    condition = reduce(
        and_, (F.equal_null(column, alias) for column, alias in key_aliases.items())
    )
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_skewed(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    match_nulls: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys in ``rows`` to mitigate skew.

    Each hot key gets a number of salts proportional to its row count. Its rows are salted by the hash of
    ``spread_by``, and its matching rows in ``other`` are replicated once per salt. Other keys are not replicated.
    The hashes of at most ``MAX_HOT_KEYS`` keys are collected once, eagerly during this call, and broadcast.
    Passing ``key_counts`` (``on`` and ``n_rows``) skips the counting pass; it affects load balancing, never the result.

    If either side is within Spark's broadcast threshold, skew cannot overload a task, so a regular join is used.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")
    join_fn = join_null_safe if match_nulls else DataFrame.join
    if _inputs_fit_broadcast_threshold(other) or _inputs_fit_broadcast_threshold(rows):
        return join_fn(rows, other, list(on), how)

    if key_counts is None:
        key_counts = rows.groupBy(*on).agg(F.count("*").alias("n_rows"))
    key_hash = F.xxhash64(*on)
    required_salts = F.least(
        F.ceil(F.max("n_rows") / ROWS_PER_SALT), F.lit(MAX_SALTS)
    ).cast("int")
    hot_keys = (
        key_counts.where(F.col("n_rows") > ROWS_PER_SALT)
        .groupBy(key_hash.alias("_hot_key"))
        .agg(F.max("n_rows").alias("n_rows"), required_salts.alias("_salts"))
        .orderBy(F.desc("n_rows"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if not hot_keys:
        return join_fn(rows, other, list(on), how)

    values_sql = ", ".join(f"({key}L, {n_salts})" for key, _, n_salts in hot_keys)
    hot_keys_df = F.broadcast(
        rows.sparkSession.sql(f"VALUES {values_sql} AS hot(_hot_key, _salts)")
    )
    is_hot = key_hash == F.col("_hot_key")
    salt_count = F.coalesce("_salts", F.lit(1))
    salted_df = rows.join(hot_keys_df, is_hot, "left").withColumn(
        "_salt", F.pmod(F.hash(*spread_by), salt_count)
    )
    replicated_df = other.join(hot_keys_df, is_hot, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    helper_cols = ("_hot_key", "_salts")
    return join_fn(
        salted_df.drop(*helper_cols),
        replicated_df.drop(*helper_cols),
        [*on, "_salt"],
        how,
    ).drop("_salt")


def _inputs_fit_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether the total estimated size of a DataFrame's inputs is within Spark's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(
            leaf_nodes.apply(index).stats().sizeInBytes()
            for index in range(leaf_nodes.size())
        )
        <= threshold
    )


def join_features(
    base_df: DataFrame,
    key: str,
    required: Iterable[DataFrame] = (),
    optional: Iterable[DataFrame] = (),
    *,
    keep_orphans: bool = False,
) -> DataFrame:
    """Join feature tables onto ``base_df``. Each table must have at most one row per key.

    Keys missing from a required table are dropped; keys missing from an optional table get nulls.
    With ``keep_orphans``, keys found only in an optional table are kept too. Without it,
    the joins share one partitioning, so each table is shuffled once.
    """
    for features_df in optional:
        base_df = base_df.join(features_df, key, "full" if keep_orphans else "left")
    for features_df in required:
        base_df = base_df.join(features_df, key)
    return base_df
