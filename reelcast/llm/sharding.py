"""Shuffle a corpus into training shards with a two-pass external shuffle, using only DataFrame operations.

A seeded hash distributes the rows uniformly into buckets that fit in memory, and each bucket is permuted
with a Fisher-Yates shuffle. Concatenating the buckets gives a uniformly random permutation of all rows
(Sanders, 1998). Rows are then assigned to shards round-robin in that order.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.llm.bloom import BloomFilter
from reelcast.llm.frames import let, with_exclusive_prefix_sum
from reelcast.operators.ordering import add_row_numbers_by_sequence
from reelcast.sources.scratch import scratch_scope
from reelcast.sources.tables import VersionedTable, materialize

BUCKETS_PER_BLOCK = 4_096
# Estimated per-row overhead, excluding the text. It also bounds the number of rows in a bucket.
ROW_BYTES = 128


def shuffle_into_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Write the rows to ``folder`` in random order, partitioned by shard, and return the written table.

    Adds the columns ``shard`` and ``slot`` (a contiguous, zero-based index within the shard), replacing input
    columns of the same names. Shard sizes differ by at most one row. The order depends on the ids, the texts and
    the arguments, not on the partitioning. Text is sent over the network once, or twice for duplicate rows.

    Null and empty texts, null ids and duplicate rows are all kept. Duplicate texts and rows are distributed like
    any others, but the relative order of duplicate rows is unspecified. Empty input produces an empty table.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    shuffle_key = F.xxhash64(F.lit(seed).cast("long"), "doc_id", "text").alias(
        "scatter"
    )
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    ).alias("size")
    with scratch_scope(docs.sparkSession):
        rows = docs.select(shuffle_key, size, F.struct("*").alias("row"))
        rows, sizes = _salt_duplicate_rows(rows, materialize(rows.drop("row"), "sizes"))
        n_buckets = math.ceil((sizes.agg(F.sum("size")).first()[0] or 1) / bucket_bytes)
        bucket = F.pmod("scatter", F.lit(n_buckets)).alias("bucket")
        index_in_bucket = (
            F.row_number().over(Window.partitionBy("bucket").orderBy("scatter")) - 1
        )
        position = F.col("first_position") + F.col("places")[F.col("arrival")]
        shard = (position % n_shards).cast("int")
        slot = F.call_function("div", position, F.lit(n_shards))
        shuffled = (
            rows.withColumn("bucket", bucket)
            .withColumn("arrival", index_in_bucket)
            .join(
                _compute_bucket_permutations(sizes.select(bucket), seed).hint("merge"),
                "bucket",
            )
            .select(
                F.col("row")
                .withField("shard", shard)
                .withField("slot", slot)
                .alias("row")
            )
            .select("row.*")
            .sortWithinPartitions("shard", "slot")
        )
        return VersionedTable(
            docs.sparkSession, folder, partition_by=["shard"]
        ).replace(shuffled)


def _salt_duplicate_rows(
    rows: DataFrame, sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt shared hashes so that duplicate rows do not skew a single bucket.

    Duplicates differ only by position, so they must be materialized for both passes to agree. A Bloom filter lets
    other rows skip that step. The first row per hash is left unsalted, so false positives do not affect the order.
    """
    shared_hashes = materialize(
        sizes.groupBy("scatter").count().where("count > 1"), "shared-hashes"
    )
    if (n_shared := shared_hashes.count()) == 0:
        return rows, sizes
    bloom = BloomFilter(shared_hashes, F.col("scatter"), n_shared)
    candidates = materialize(
        bloom.possible_members(rows).withColumn(
            "row_id", F.monotonically_increasing_id()
        ),
        "rows",
    )
    numbered = add_row_numbers_by_sequence(
        candidates.drop("row"), "repeat", by=["scatter"], sequence="row_id"
    )
    salted_key = F.expr("if(repeat = 0, scatter, xxhash64(scatter, repeat))").alias(
        "scatter"
    )
    salted = materialize(numbered.select("row_id", salted_key, "size"), "sizes")
    return (
        bloom.others(rows).unionByName(
            candidates.select("row_id", "row").join(salted, "row_id").drop("row_id")
        ),
        bloom.others(sizes).unionByName(salted.drop("row_id")),
    )


def _compute_bucket_permutations(buckets: DataFrame, seed: int) -> DataFrame:
    """Return each bucket's global start offset and the permutation of its rows."""
    counts = buckets.groupBy("bucket").agg(F.count("*").alias("n_rows"))
    counts = counts.withColumn("block", F.floor(F.col("bucket") / BUCKETS_PER_BLOCK))
    offsets = with_exclusive_prefix_sum(
        counts, "first_position", size="n_rows", block="block", order="bucket"
    )

    def draw_index(step: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed).cast("long"), "bucket", step), step + 1)

    permutation = fisher_yates_positions(F.col("n_rows"), draw_index).alias("places")
    return offsets.repartition("bucket").select("bucket", "first_position", permutation)


def fisher_yates_positions(n: Column, draw_index: Callable[[Column], Column]) -> Column:
    """Return the final position of each of ``n`` items after a Fisher-Yates shuffle.

    The shuffle swaps positions ``step`` and ``draw_index(step)`` for ``step`` from ``n - 1`` down to 0.

    Spark arrays are immutable, so sequential swaps would take quadratic time. Instead, each item is traced
    through the same swaps (Shun et al., 2015). Once an item reaches a position, the next step that draws that
    position swaps it into its final position. If there is no such step, the item moves at the step equal to its
    position. Sorting the placements finds those next steps, and pointer doubling resolves the chains of moves.
    """

    def build_placements(positions: Column) -> Column:
        swaps = F.transform(
            positions,
            lambda step: F.struct(draw_index(step).alias("place"), step.alias("step")),
        )
        initial = F.transform(
            positions, lambda pos: F.struct(pos.alias("place"), (n + pos).alias("step"))
        )
        return F.sort_array(F.concat(swaps, initial))

    def build_pointers(placements: Column) -> Column:
        """Return a pointer per placement, in step order: the step of the next move, or ``-1 - final position``."""

        def build_pointer(placement: Column, index: Column) -> Column:
            successor = F.get(placements, index - 1)
            pointer = (
                F.when(successor["place"] == placement["place"], -1 - successor["step"])
                .when(placement["step"] == placement["place"], -1 - placement["place"])
                .otherwise(placement["place"])
            )
            return F.struct(
                placement["step"].alias("step"), pointer.cast("int").alias("fate")
            )

        return F.sort_array(F.transform(placements, build_pointer))["fate"]

    def jump_pointers(pointers: Column, _: Column) -> Column:
        return F.transform(
            pointers,
            lambda pointer: F.when(pointer < 0, pointer).otherwise(
                F.get(pointers, pointer)
            ),
        )

    initial_pointers = let(
        build_placements(F.sequence(F.lit(0).cast("long"), n - 1)), build_pointers
    )
    resolved = F.aggregate(
        F.sequence(F.lit(0), F.length(F.bin(n))), initial_pointers, jump_pointers
    )
    return F.transform(
        F.slice(resolved, (n + 1).cast("int"), n.cast("int")),
        lambda pointer: -1 - pointer,
    )
