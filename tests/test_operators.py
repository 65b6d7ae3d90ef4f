"""Tests for the generic operators on small datasets with nulls, duplicates and key skew."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelcast.operators import (
    cleaning,
    encoding,
    evaluation,
    joins,
    means,
    ordering,
    profiling,
    reshaping,
    scaling,
)
from reelcast.operators.enrichment import run_sql
from tests.support import (
    NAN,
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_tuples,
)


def max_partition_fraction(df):
    sizes = Counter(
        partition_id
        for (partition_id, *_) in collect_tuples(df.select(F.spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("span", [10_000, 2**30, 2**45, 2**63 - 1])
def test_row_numbers_match_sort_order_for_sparse_sequences(spark, span):
    rng = random.Random(span)
    rows = [
        (rng.choice(["a", "a", "b", None]), pos)
        for pos in {rng.randint(-span, span) for _ in range(3000)}
    ]
    expected, group_counts = [], Counter()
    for group, pos in sorted(rows, key=lambda row: row[1]):
        group_counts[group] += 1
        expected.append((group, pos, group_counts[group]))
    df = make_df(spark, rows, "group string, place bigint")
    assert_rows_equal(
        ordering.add_row_numbers_by_sequence(
            df, "slot", by=["group"], sequence="place", start=1
        ),
        expected,
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_row_numbering_distributes_single_group_across_partitions(spark):
    df = spark.range(400_000).withColumn("group", F.expr("if(id >= 0, 'only', NULL)"))
    numbered_df = ordering.add_row_numbers_by_sequence(
        df, "place", by=["group"], sequence="id"
    )
    assert max_partition_fraction(numbered_df) < 0.3
    assert numbered_df.where("place <> id").isEmpty()


def test_first_and_last_per_key_respect_ordering_and_preserve_nulls(spark):
    df = make_df(
        spark,
        [("a", 5, "x"), ("a", 2, None), ("a", 9, "z"), (None, 1, "y")],
        "key string, pos int, who string",
    )
    assert_rows_equal(
        ordering.first_per_key(df, ["key"], ["pos"], count_as="n"),
        [("a", 2, None, 3), (None, 1, "y", 1)],
    )
    assert_rows_equal(
        ordering.last_per_key(df, ["key"], ["pos"]), [("a", 9, "z"), (None, 1, "y")]
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_nested_loop_join(spark, how, match_nulls):
    left_rows = [
        (row_id, (1, None, row_id % 50)[row_id % 3]) for row_id in range(12_000)
    ]
    right_rows = [
        (1, "hot"),
        (1, "hot again"),
        (None, "null"),
        (7, "rare"),
        (99, "unused"),
    ]
    expected = []
    for row_id, key in left_rows:
        matches = [
            name
            for right_key, name in right_rows
            if key == right_key and (match_nulls or key is not None)
        ]
        expected += [
            (row_id, key, name) for name in matches or ([None] if how == "left" else [])
        ]
    left_df = make_df(spark, left_rows, "id int, key int")
    right_df = make_df(spark, right_rows, "key int, name string")
    joined_df = joins.join_skewed(
        left_df, right_df, ["key"], how, spread_by=["id"], match_nulls=match_nulls
    )
    assert_rows_equal(joined_df.select("id", "key", "name"), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(200_000).withColumn("key", F.expr("if(id % 2 = 0, 0, id)"))
    right_df = spark.range(200_000).selectExpr("id AS key", "id * 2 AS value")
    assert max_partition_fraction(left_df.join(right_df, "key", "left")) > 0.5
    assert (
        max_partition_fraction(
            joins.join_skewed(left_df, right_df, ["key"], "left", spread_by=["id"])
        )
        < 0.25
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("limit", [2, 3])
def test_statistics_are_broadcast_only_within_row_limit(spark, limit):
    stats_df = make_df(spark, [("a", 1), ("b", 2), (None, 3)], "group string, size int")
    statistics = joins.GroupStatistics(stats_df, ["group"], max_broadcast_rows=limit)
    joined_df = statistics.attach(
        make_df(spark, [("a",), (None,), ("new",)], "group string")
    )
    assert (
        statistics.is_small
        == (limit == 3)
        == ("SortMergeJoin" not in get_physical_plan(joined_df))
    )
    assert_rows_equal(joined_df, [("a", 1), (None, 3), ("new", None)])


def test_only_required_features_drop_unmatched_keys(spark):
    base_df = make_df(spark, [("a", 1), ("b", 2), ("c", 3)], "key string, base int")
    required_df = make_df(spark, [("a", None), ("b", 5)], "key string, needed int")
    optional_df = make_df(
        spark, [("a", 7), ("c", 8), ("d", 9)], "key string, extra int"
    )
    joined_df = joins.join_features(base_df, "key", [required_df], [optional_df])
    assert_rows_equal(
        joined_df.select("key", "needed", "extra"), [("a", None, 7), ("b", 5, None)]
    )
    with_orphans_df = joins.join_features(
        base_df, "key", optional=[optional_df], keep_orphans=True
    )
    assert_rows_equal(
        with_orphans_df, [("a", 1, 7), ("b", 2, None), ("c", 3, 8), ("d", None, 9)]
    )


def test_clean_column_filters_splits_and_passes_nulls_to_cleaner(spark):
    df = make_df(
        spark,
        [("a", "train", "x"), ("b", "train", None), ("c", "test", "z")],
        "id string, split string, v string",
    )
    to_upper = cleaning.make_udf_cleaner(
        lambda value: "NONE" if value is None else value.upper(), "string"
    )
    cleaned_df = cleaning.clean_column(df, "v", to_upper, key="id", splits=["train"])
    assert_rows_equal(cleaned_df, [("a", "train", "X"), ("b", "train", "NONE")])
    assert "BatchEvalPython" not in get_physical_plan(cleaned_df)
    assert_rows_equal(cleaning.clean_column(df, "v", key="id"), collect_tuples(df))
    assert_rows_equal(cleaning.clean_column(df, "v", key="id", splits=[]), [])


def test_imputation_with_group_and_global_means(spark):
    df = make_df(
        spark,
        [("a", 1.0), ("a", 2.0), ("a", None), ("b", None), (None, 6.0), (None, None)],
        "g string, v double",
    )
    observed = [("a", 1.0), ("a", 2.0), (None, 6.0)]
    assert_rows_equal(
        cleaning.impute_means(df, ["v"], by=["g"]),
        [*observed, ("a", 1.5), ("b", None), (None, 6.0)],
    )
    assert_rows_equal(
        cleaning.impute_means(df, ["v"]),
        [*observed, ("a", 3.0), ("b", 3.0), (None, 3.0)],
    )


def test_pooled_mean_is_weighted_by_count_and_includes_duplicate_links(spark):
    ratings_df = make_df(
        spark,
        [(1, 2.0), (2, 3.0), (2, 4.0), (2, NAN), (3, None), (4, 5.0)],
        "id int, v double",
    )
    links_df = make_df(
        spark,
        [(1, "x"), (2, "x"), (1, "y"), (1, "y"), (2, "y"), (3, "z"), (4, None)],
        "id int, title string",
    )
    bridge_df = means.build_weighted_bridge(links_df, "id", "title")
    pooled_df = means.rollup_totals(
        means.aggregate_totals_by_key(ratings_df, "id", "v"), bridge_df, "id", "title"
    )
    assert_rows_equal(
        pooled_df.select("title", "n_values", means.mean()),
        [("x", 3, 3.0), ("y", 4, 2.75), ("z", 0, None)],
    )


def test_target_encoding_matches_group_means_of_imputed_targets(spark):
    rng = random.Random(3)
    categories = ["a", "", None]
    targets = [1.5, 20.0, 300.0, None, NAN]
    rows = [
        (row_id, rng.choice(categories), rng.choice(categories), rng.choice(targets))
        for row_id in range(200)
    ]
    observed = [target for *_, target in rows if target in targets[:3]]
    groups = defaultdict(list)
    for _, first, second, target in rows:
        groups[first, second].append(
            target if target in observed else sum(observed) / len(observed)
        )
    expected = [
        (row_id, sum(groups[first, second]) / len(groups[first, second]))
        for row_id, first, second, _ in rows
    ]

    df = make_df(spark, rows, "id int, first string, second string, target double")
    encoder = encoding.fit_target_encoding(df, ["first", "second"], "target")
    assert_rows_equal(
        encoder.encode(df, "code", row_id="id").select("id", "code"), expected
    )
    unseen_df = make_df(
        spark, [(0, "new", None)], "id int, first string, second string"
    )
    assert_rows_equal(
        encoder.encode_new(unseen_df, "code", row_id="id").select("seen", "code"),
        [(False, sum(observed) / len(observed))],
    )


def test_standardize_uses_population_stddev(spark):
    values = [100.0, 300.0, 450.0, 800.0, 600.0, None]
    scaled = collect_tuples(
        scaling.standardize(
            make_df(spark, [(value,) for value in values], "v double"), ["v"]
        )
    )
    assert [value for (value,) in scaled] == pytest.approx(
        [-1.453296, -0.622841, 0, 1.453296, 0.622841, None], abs=1e-6
    )


def test_means_constant_within_rounding_error_scale_to_zero(spark):
    df = make_df(
        spark,
        [("a", 7.0), ("a", 7.0), ("b", 0.1 + 0.2), ("b", 0.3), ("c", 0.0), ("d", None)],
        "g string, v double",
    )
    expected = [("a", 0.0), ("a", 0.0), ("b", 0.0), ("b", 0.0), ("c", 0.0), ("d", None)]
    assert_rows_equal(
        scaling.standardize(df, ["v"], by=["g"], computed_means=["v"]), expected
    )


def test_standardize_handles_large_values_with_small_variance(spark):
    df = make_df(spark, [(1e13,), (1e13 + 2,)], "v double")
    assert_rows_equal(scaling.standardize(df, ["v"]), [(-1.0,), (1.0,)])


def test_classification_metrics(spark):
    rows = [
        ("m", True, 0.9),
        ("m", False, 0.2),
        ("m", True, 0.4),
        ("m", False, 0.7),
        ("m", True, 0.6),
        ("sure", True, 0.0),
    ]
    metrics_df = evaluation.classification_metrics(
        make_df(spark, rows, "name string, label boolean, probability double"), ["name"]
    )
    typical_metrics, overconfident_metrics = sorted(collect_tuples(metrics_df))
    assert typical_metrics == pytest.approx(
        ("m", 5, 0.591919, 0.6, 2, 1, 1, 1), abs=1e-6
    )
    assert overconfident_metrics == pytest.approx(
        ("sure", 1, 16.118096, 0.0, 0, 0, 0, 1), abs=1e-6
    )


def test_class_counts_rank_false_first_on_tie(spark):
    df = make_df(
        spark,
        [("a", True), ("a", False), ("b", True), ("b", True), ("b", False)],
        "g string, label boolean",
    )
    expected = [
        ("a", False, 1, 0.5, 1),
        ("a", True, 1, 0.5, 2),
        ("b", True, 2, 2 / 3, 1),
        ("b", False, 1, 1 / 3, 2),
    ]
    assert_rows_equal(evaluation.class_counts(df, "label", ["g"], "n"), expected)


def test_holdout_depends_only_on_key_and_seed(spark):
    keys_df = spark.range(40_000).selectExpr("format_string('tt%07d', id) AS key")

    def get_holdout_keys(df, fraction, seed):
        return set(
            collect_tuples(df.where(evaluation.is_holdout_key("key", fraction, seed)))
        )

    holdout_keys = get_holdout_keys(keys_df, 0.2, 1)
    assert abs(len(holdout_keys) - 8_000) <= 400
    assert holdout_keys == get_holdout_keys(keys_df.repartition(3), 0.2, 1)
    assert abs(len(holdout_keys & get_holdout_keys(keys_df, 0.2, 2)) - 1_600) <= 200
    assert [len(get_holdout_keys(keys_df, fraction, 1)) for fraction in (0, 1)] == [
        0,
        40_000,
    ]


@pytest.mark.parametrize("width", [2, 5])
def test_pivot_pads_short_lists_without_truncating_long_ones(spark, width):
    lists = {"long": [9.0, None, 7.0, 8.0, 1.0], "short": [4.0]}
    rows = [
        (key, pos, value)
        for key, values in lists.items()
        for pos, value in enumerate(values, 1)
    ]
    df = make_df(spark, rows[::-1], "key string, place int, value double")
    wide_df = reshaping.pivot_by_position(
        df, key=["key"], place="place", value="value", prefix="w", width=width
    )
    assert wide_df.columns == [
        "key",
        "page",
        "n_places",
        *(f"w{pos + 1}" for pos in range(width)),
    ]
    assert_rows_equal(
        wide_df.where("key = 'short'"), [("short", 0, 1, 4.0, *[None] * (width - 1))]
    )
    assert_rows_equal(
        reshaping.pivoted_to_array(wide_df, "values", paged=width < 5),
        list(lists.items()),
    )


def test_run_sql_resolves_input_tables_and_drops_temp_views(spark):
    tables = {"scores": make_df(spark, [(1, "aa"), (2, "b")], "id int, text string")}
    sql = "WITH kept AS (SELECT * FROM scores WHERE text RLIKE 'a{2}') SELECT id, text AS Word FROM kept -- note\n;"
    assert_rows_equal(run_sql(spark, sql, tables, ["id", "word"]), [(1, "aa")])
    assert spark.catalog.listTables() == []
    with pytest.raises(ValueError, match="must return"):
        run_sql(spark, sql, tables, ["id", "absent"])


def test_frequent_keys_are_found_regardless_of_partition_distribution(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id >= 98990 THEN -2 WHEN id < 900 THEN -3 ELSE id END AS key"
    df = (
        spark.range(0, 100_000, numPartitions=7)
        .selectExpr(key_expr)
        .union(spark.range(500).selectExpr("NULL"))
    )
    assert_rows_equal(
        profiling.find_frequent_keys(df, "key", 0.01),
        [(-1, 1000, 100_000), (-2, 1000, 100_000)],
    )


def test_quantiles_are_exact_across_ranges_with_skewed_values(spark, like_a_cluster):
    groups = {
        "large": [i * i % 1_009 if i % 3 else 500 for i in range(3_001)],
        None: [4, -2],
        "single": [7],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [("no values", None)]
    percentages = [0, 1, 33, 50, 99, 100]
    expected = [
        (
            group,
            pct,
            len(values),
            sorted(values)[max(-(-len(values) * pct // 100), 1) - 1],
        )
        for group, values in groups.items()
        for pct in percentages
    ]
    df = make_df(spark, rows, "name string, value bigint")
    assert_rows_equal(
        ordering.quantiles(df, "value", by=["name"], percentages=percentages), expected
    )
