"""Tests for readers and writers: round trips, ordering, and atomicity of failed writes."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelcast.sources import documents, files, tables
from reelcast.sources.csv_exports import read_exports, write_exports
from reelcast.sources.delimited import read_csv
from reelcast.sources.feature_store import FeatureStore, unpivot_features
from reelcast.sources.label_files import read_labels, replace_labels
from reelcast.sources.lines import LINE_FEED, TextFolder, write_lines
from reelcast.sources.scratch import make_scratch_folder
from reelcast.sources.tables import BatchId, KeyedTable, VersionedTable
from reelcast.sources.versions import VersionedFolder
from tests.support import (
    assert_rows_equal,
    make_df,
    numbered_lines,
    settings,
    get_file_mtimes,
    collect_tuples,
)

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


def with_failing_column(df, column):
    """Return the DataFrame with `column` set to raise an error when evaluated."""
    return df.repartition(2).withColumn(
        column, F.when(F.rand() < 2, F.raise_error("lost")).otherwise(F.col(column))
    )


@pytest.mark.parametrize("max_blocks", [1000, 2], ids=["broadcast", "shuffled"])
def test_line_numbers_are_preserved_across_file_blocks(
    spark, tmp_path, monkeypatch, max_blocks
):
    monkeypatch.setattr("reelcast.sources.lines.MAX_BROADCAST_BLOCKS", max_blocks)
    content = {
        "a b%20+.txt": [
            f"línea {number}" if number % 7 else "" for number in range(3000)
        ],
        "b.txt": ["only"],
    }
    folder = tmp_path / "delivery ü 50%"
    folder.mkdir()
    for name, lines in content.items():
        (folder / name).write_text("\n".join(lines), encoding="utf-8")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        assert_rows_equal(
            TextFolder(spark, str(folder)).lines(), numbered_lines(content)
        )


def test_only_matching_files_are_opened(spark, tmp_path):
    (tmp_path / "train-1.csv").write_bytes(b"one\r\ntwo\r\n")
    (tmp_path / "Train-2.csv").write_text("other case")
    # Synthetic file: it is not a valid gzip archive, so reading it would fail.
    (tmp_path / "backup.gz").write_text("broken")
    assert_rows_equal(
        TextFolder(spark, str(tmp_path)).lines(["train*"]),
        [("train-1.csv", 1, "one"), ("train-1.csv", 2, "two")],
    )


@pytest.mark.parametrize("name", ["train.csv", "absent"])
def test_text_folder_rejects_non_directory_paths(spark, tmp_path, name):
    (tmp_path / "train.csv").write_text("line")
    with pytest.raises(NotADirectoryError):
        TextFolder(spark, str(tmp_path / name))


@pytest.mark.usefixtures("like_a_cluster")
def test_lines_round_trip_through_multiple_part_files(spark, tmp_path):
    content = {
        "long.csv": [f" {number}\r" for number in range(5000)],
        "_a:b=c %41+é.json": ["", "{}"],
        ".hidden": ["x"],
    }
    rows = numbered_lines(content)
    random.Random(1).shuffle(rows)
    write_lines(make_df(spark, rows, LINE_SCHEMA), str(tmp_path / "files"))
    folder = TextFolder(spark, str(tmp_path / "files"), LINE_FEED)
    assert len(list(tmp_path.glob("files/file_name=long.csv/part-*"))) > 1
    assert_rows_equal(folder.lines(), rows)
    assert_rows_equal(folder.names(), [(name,) for name in content])


def test_csv_schema_is_inferred_across_all_shards(spark, tmp_path):
    (tmp_path / "s-1.csv").write_text(',"release year",avg.votes,seen\n0,1999,5,True\n')
    (tmp_path / "s-2.csv").write_text("a,b,c,d\n1,\\N,2.5,NA\n,2001,1,False\n")
    df = read_csv(TextFolder(spark, str(tmp_path)), "s-*.csv")
    assert df.dtypes == [
        ("_c0", "bigint"),
        ("release year", "string"),
        ("avg.votes", "double"),
        ("seen", "boolean"),
    ]
    assert_rows_equal(
        df, [(0, "1999", 5.0, True), (1, "\\N", 2.5, None), (None, "2001", 1.0, False)]
    )
    (tmp_path / "s-3.csv").write_text("a,b,c,d\n1,2\n")
    with pytest.raises(Exception, match="s-3.csv, line 2"):
        read_csv(TextFolder(spark, str(tmp_path)), "s-*.csv").collect()


def test_json_validation_matches_python_parser(spark):
    # Synthetic inputs: every possible truncation of a document, plus documents with trailing text.
    document = '[{"a":"x\\"]","b":[1,{"c":null}]},{}]'
    texts = [document[:end] for end in range(len(document) + 1)] + [
        document + suffix for suffix in (" ", "]", ",1", " x", document)
    ]
    texts += [
        "null",
        "12",
        '"text"',
        "{'a':1}",
        "[1,]",
        '{"a":1,"a":2}',
        '[{"a":NaN}]',
        '[],["end"]',
    ]
    texts += [f'{{"k":{document}}}'[:end] for end in range(len(document) + 7)]

    def is_valid(text):
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    checked_df = documents.check_documents(
        make_df(
            spark, [(text, text) for text in texts], "text string, line_text string"
        )
    )
    assert_rows_equal(
        checked_df.select("text", F.isnull("reason")),
        [(text, is_valid(text)) for text in texts],
    )


def test_both_json_layouts_preserve_document_order(spark):
    content = {
        "1.json": [
            '{"k":{"10":"x","2":"y","0":"z"},"note":"n","v":{"0":3,"10":1,"9":4}}'
        ],
        "2.json": ['[{"v":"\\u00e9","k":"p"},7,"{}",null,{"other":[]}]'],
    }
    df = documents.explode_documents(
        documents.check_documents(make_df(spark, numbered_lines(content), LINE_SCHEMA)),
        "pos",
    )
    expected = [
        (0, "x", "1"),
        (1, "y", None),
        (2, "z", "3"),
        (3, None, "4"),
        (4, "p", "é"),
        (5, None, None),
    ]
    assert_rows_equal(
        df.select("pos", documents.member("k"), documents.member("v")), expected
    )


def test_version_is_visible_only_after_commit(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.current()
    with folder.publish(author="first"):
        assert folder.latest() is None
    with pytest.raises(InterruptedError), folder.publish(author="second"):
        raise InterruptedError
    assert folder.current().notes == {"author": "first"}


def test_replace_overwrites_all_rows_and_schema(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=["split"])
    table.replace(make_df(spark, [("train", 1), ("007", 2)], "split string, v int"))
    assert_rows_equal(table.read(), [("train", 1), ("007", 2)])
    table.replace(make_df(spark, [], "split string, w double"))
    assert (
        table.read().dtypes == [("split", "string"), ("w", "double")]
        and table.read().isEmpty()
    )
    assert table.versions.superseded() == [str(min(tmp_path.iterdir()))]


def test_append_matches_columns_by_position_and_preserves_existing_files(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(make_df(spark, [("a", 1.5)], "key string, value double"))
    mtimes_before = get_file_mtimes(tmp_path)
    table.append(make_df(spark, [(7, "2"), (7, "2")], "value int, key string"))
    assert_rows_equal(table.read(), [("a", 1.5), ("7", 2.0), ("7", 2.0)])
    assert (
        mtimes_before.items() <= get_file_mtimes(tmp_path).items()
        and table.versions.superseded() == []
    )
    with pytest.raises(ValueError, match="cannot append 1 columns"):
        table.append(make_df(spark, [("a",)], "key string"))


def test_appends_compact_small_parts_without_rewriting_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(50_000))
    (large_part,) = table.versions.current().notes["parts"]
    for _ in range(5):
        table.append(make_df(spark, [(-1,)], "id bigint"))
    parts = table.versions.current().notes["parts"]
    assert len(parts) <= 3 and parts[0] == large_part and table.read().count() == 50_005


def test_keyed_table_skips_replayed_batches_and_recovers_from_failed_merge(
    spark, tmp_path
):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    assert_rows_equal(table.read(), [])
    table.replace(make_df(spark, [("a", 1), ("b", 2)], schema))
    updates_df = make_df(spark, [("b", None), ("c", 3)], schema)
    with pytest.raises(Exception, match="lost"):
        table.merge(with_failing_column(updates_df, "value"), BatchId("feed", 0))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
    assert table.merge(updates_df, BatchId("feed", 0))
    assert not table.merge(make_df(spark, [("a", 99)], schema), BatchId("feed", 0))
    assert_rows_equal(table.read(), [("a", 1), ("b", None), ("c", 3)])
    with pytest.raises(ValueError, match="do not fit"):
        table.merge(make_df(spark, [("a", 1.0)], "key string, value double"))


def test_compaction_preserves_rows_change_log_and_applied_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    schema = "key int, value int"
    changes = [(batch_no % 3, batch_no) for batch_no in range(6)]
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    for batch_no, change in enumerate(changes):
        table.merge(make_df(spark, [change], schema), BatchId("feed", batch_no))
    assert len(table.versions.current().notes["parts"]) <= 3
    assert_rows_equal(table.read(), changes[-3:])
    assert_rows_equal(table.changes(), changes)
    log_paths = {
        version.path
        for version in table.versions.history()
        if version.notes["is_merge"]
    }
    assert log_paths.isdisjoint(table.versions.superseded()) and log_paths & set(
        table.versions.superseded(keep_change_log=False)
    )
    assert not table.merge(make_df(spark, [(0, 0)], schema), BatchId("feed", 2))


def test_single_writer_does_not_relist_versions(spark, tmp_path, monkeypatch):
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    writer = table.owned()
    writer.merge(make_df(spark, [(1, 1)], schema), BatchId("feed", 0))
    with monkeypatch.context() as patch:
        patch.setattr(files, "list_names", None)
        assert writer.has_applied(BatchId("feed", 0)) and writer.merge(
            make_df(spark, [(1, 2)], schema), BatchId("feed", 1)
        )
    assert_rows_equal(table.read(), [(1, 2)])


def test_csv_exports_preserve_nulls_and_full_precision(spark, tmp_path):
    rows = [
        ("train", "a", 1 / 3),
        ("train", ' "b", ', None),
        ("test", "NA", 1.2345678901234567e300),
    ]
    df = make_df(spark, rows, "split string, id string, score double").coalesce(1)
    write_exports(df, str(tmp_path), key="id", feature="score")
    (tmp_path / "train_other.csv").write_text("id,other\nx,1\n")
    (part,) = tmp_path.glob("train_score.csv/part-*")
    assert part.read_text().splitlines() == [
        "id,score",
        "a,0.3333333333333333",
        '" ""b"", ",NA',
    ]
    loaded_df = read_exports(spark, str(tmp_path), key="id", features=["score"])
    assert set(collect_tuples(loaded_df.drop("feature"))) == set(rows)


def test_feature_store_discovers_tables_by_name(spark, tmp_path):
    df = make_df(
        spark,
        [("train", "a", 1), ("train", "b", None), ("test", "c", 3)],
        "split string, id string, v int",
    )
    numeric_features = {
        "base": F.col("v"),
        "n_odd": F.col("v") * 2,
        "myRatings": F.col("v") * 3,
    }
    feature_filters = {"n_odd": F.col("split") == "train", "myRatings": F.col("v") > 0}
    long_df = unpivot_features(
        df, ["split", "id"], numeric_features, {"name": F.upper("id")}, feature_filters
    )
    store = FeatureStore.build(
        long_df,
        str(tmp_path),
        key="id",
        text_features=["name"],
        in_every_split=["n_odd"],
    )

    assert (
        store.features("test")
        == store.features("train")
        == ["base", "myRatings", "n_odd", "name"]
    )
    assert_rows_equal(store.table("train", "name"), [("a", "A"), ("b", "B")])
    wide_df = store.assemble("train", anchor="name").select(
        "id", "base", "n_odd", "myRatings"
    )
    assert_rows_equal(wide_df, [("a", 1.0, 2.0, 3.0), ("b", None, None, None)])
    assert store.assemble("test", anchor="base").isEmpty()
    with pytest.raises(ValueError, match="no feature absent"):
        store.assemble("train", anchor="absent")
    assert FeatureStore.build(
        long_df.where("id = 'c' AND feature = 'base'"), str(tmp_path), key="id"
    ).table_names == ["test_base"]


@pytest.mark.usefixtures("like_a_cluster")
def test_label_files_preserve_input_order_across_parts(spark, tmp_path):
    rng = random.Random(2)
    scores = [rng.random() for _ in range(4000)]
    rows = [("test", position * 3, score) for position, score in enumerate(scores)]
    rng.shuffle(rows)
    schema = "split string, seq int, score double"
    replace_labels(
        make_df(spark, [("stale", 0, 0.0)], schema),
        str(tmp_path),
        score="score",
        order="seq",
    )
    folder = replace_labels(
        make_df(spark, rows, schema), str(tmp_path), score="score", order="seq"
    )

    expected = [str(score >= 0.5) for score in scores]
    parts = sorted(Path(folder).glob("test_predictions/part-*"))
    assert (
        len(parts) > 1
        and "".join(part.read_text() for part in parts).splitlines() == expected
    )
    assert_rows_equal(
        read_labels(spark, folder), numbered_lines({"test_predictions": expected})
    )


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "state.json")
    files.write_json(spark, path, {"é": [0.1]})
    with pytest.raises(FileExistsError):
        files.write_json(spark, path, {})
    assert files.read_json(spark, path) == {"é": [0.1]}


def test_scratch_folder_is_created_under_shared_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: str(tmp_path))
    assert Path(make_scratch_folder(spark, "test")).parent == tmp_path


def test_scratch_folder_requires_shared_folder_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        make_scratch_folder(spark, "test")
