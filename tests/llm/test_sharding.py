"""Tests that the external shuffle preserves all rows, balances shards and matches a Fisher-Yates shuffle."""

import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reelcast.llm import jobs
from reelcast.llm.sharding import fisher_yates_positions, shuffle_into_shards
from reelcast.sources.tables import materialize
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_rows_equal, collect_tuples


def test_job_preserves_rows_in_balanced_shards_with_contiguous_slots(
    spark, mixed_corpus, mixed_rows
):
    shuffled_df = jobs.shuffled_shards(spark, mixed_corpus)
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in mixed_rows]
    assert_rows_equal(
        shuffled_df.drop("shard", "slot"),
        [(i, len(b) + 1, zlib.crc32(b), "rows", None) for i, b in encoded_rows],
    )
    assert_rows_equal(
        shuffled_df.select("shard", "slot"),
        [(i % 8, i // 8) for i in range(len(mixed_rows))],
    )


def test_positions_match_sequential_fisher_yates(spark):
    rng = random.Random(0)
    cases = [
        [rng.randint(0, step) for step in range(n)] for n in [*range(1, 40), 2_000]
    ]
    cases += [list(range(64)), [0] * 64, [0, *range(63)]]
    draws_df = spark.createDataFrame(list(zip(cases)), "draws array<long>")
    positions_col = fisher_yates_positions(
        F.size("draws").cast("long"), lambda step: F.col("draws")[step]
    )
    for case, positions in collect_tuples(draws_df.select("draws", positions_col)):
        items = list(range(len(case)))
        for i, j in reversed(list(enumerate(case))):
            items[i], items[j] = items[j], items[i]
        assert [items[position] for position in positions] == list(range(len(case)))


def test_order_is_random_and_reproducible_from_seed(spark, like_a_cluster, tmp_path):
    docs = documents(
        spark, [(i, "copy" if i % 3 else f"text {i}") for i in range(6_000)]
    )

    def get_shuffled_ids(df, seed, bucket_bytes=20_000):
        shuffled_df = shuffle_into_shards(
            df, str(tmp_path), 5, seed=seed, bucket_bytes=bucket_bytes
        )
        assignments = sorted(
            collect_tuples(shuffled_df.select("slot", "shard", "doc_id"))
        )
        assert [row[:2] for row in assignments] == [divmod(i, 5) for i in range(6_000)]
        return [doc_id for _, _, doc_id in assignments]

    shuffled_ids = get_shuffled_ids(docs, 1)
    assert (
        shuffled_ids
        == get_shuffled_ids(docs.repartition(7), 1)
        != get_shuffled_ids(docs, 2)
    )
    assert abs(np.corrcoef(shuffled_ids, range(6_000))[0, 1]) < 0.05
    assert abs(np.mean(np.diff(shuffled_ids) > 0) - 0.5) < 0.02
    assert sorted(get_shuffled_ids(docs, 1, bucket_bytes=50)) == list(range(6_000))


def test_duplicate_rows_are_distributed_uniformly(spark, like_a_cluster, tmp_path):
    docs = documents(
        spark, [(i, "text") if i % 3 else (None, "again") for i in range(3_000)]
    )
    shuffled_df = shuffle_into_shards(docs, str(tmp_path), 1, bucket_bytes=20_000)
    assert_rows_equal(shuffled_df.select("slot"), list(zip(range(3_000))))
    decile_counts = Counter(
        slot // 300
        for (slot,) in collect_tuples(
            shuffled_df.where("text = 'again'").select("slot")
        )
    )
    assert decile_counts.total() == 1_000 and max(decile_counts.values()) < 135


def test_only_duplicate_rows_are_materialized(spark, tmp_path, monkeypatch):
    materialized_counts = []

    def spy_materialize(df, purpose):
        materialized_df = materialize(df, purpose)
        if "row" in materialized_df.columns:
            materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("reelcast.llm.sharding.materialize", spy_materialize)
    rows = [(i, f"text {i}") for i in [*range(2_000), 7, 7, 8]]
    docs = documents(spark, rows)
    shuffled_df = shuffle_into_shards(docs, str(tmp_path), 3, bucket_bytes=20_000)
    assert materialized_counts == [5]
    assert_rows_equal(shuffled_df.select("doc_id", "text"), rows)
    assert_rows_equal(
        shuffle_into_shards(docs.repartition(5), str(tmp_path), 3, bucket_bytes=20_000),
        collect_tuples(shuffled_df),
    )


def test_preserves_extra_columns_and_overwrites_conflicting_output_columns(
    spark, tmp_path
):
    docs = with_conflicting_columns(documents(spark, [(1, "a"), (2, None)]))
    docs = docs.withColumn("odd.name", F.lit(1))
    shuffled_df = shuffle_into_shards(docs, str(tmp_path), 2)
    assert shuffled_df.columns == docs.columns
    assert Counter(collect_tuples(shuffled_df.select("bucket", "shard", "slot"))) == {
        ("bucket", 0, 0): 1,
        ("bucket", 1, 0): 1,
    }
