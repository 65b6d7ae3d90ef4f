"""Tests that directory ingestion drops no files or columns. Inputs are synthetic, some intentionally malformed."""

import json

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelcast.functions.times import MAX_SECONDS
from reelcast.plans import discovery, ingest, ratings
from reelcast.plans.layouts import SINGLE_TABLES
from reelcast.sources import documents
from reelcast.sources.lines import TextFolder
from tests.support import (
    assert_rows_equal,
    make_df,
    numbered_lines,
    settings,
    write_tables,
)
from tests.test_stored_outputs import HEADER, write_input_files


def test_all_routed_files_are_ingested_and_queryable_by_table_name(spark, tmp_path):
    files = {
        "train-1.csv": f"{HEADER},label\ntt0000001,A,,1,2,3,4,True\n",
        "train-2.csv": "",
        "acting.json": '[{"movie":"tt0000001","actor":"a1","place":1},{"actor":"a2","movie":"tt0000001"}]',
        "_awards-1.json": '{"movie":{"0":"tt0000001"},"won":{"0":true,"1":false}}',
        "titles.json": '[{"note":"not the titles"}]',
        "movies.dat": "1::A (2000)::War\n",
    }
    input_dir = write_input_files(tmp_path / "in", files)
    raw_dir = str(tmp_path / "raw")
    write_input_files(tmp_path / "in/test_old", {"notes.txt": "h\ntt2,not,a,1,2,3,4\n"})
    write_input_files(
        tmp_path / "in/validation.csv",
        {"part-0": "h\ntt3,B,,1,2,3,4\n", "readme.txt": "tt4,C,,1,2,3,4\n"},
    )

    assert_rows_equal(
        ingest.ingest(spark, input_dir, raw_dir).report(),
        [
            ("train", 2, 1, 0, 1),
            ("validation", 1, 1, 0, 1),
            ("acting", 1, 2, 0, 1),
            ("_awards", 1, 2, 0, 1),
            ("titles", 1, 1, 0, 0),
            ("mt_genres", 1, 1, 0, 1),
        ],
    )
    sql = "SELECT actor, place, won FROM acting JOIN _awards USING (movie) JOIN Train ON tconst = movie"
    assert_rows_equal(
        discovery.query_layer(spark, raw_dir, sql),
        [("a1", 1, True), ("a2", None, True)],
    )
    sql = "SELECT title_no, count(actor) n FROM mt_genres JOIN acting ON endswith(movie, string(title_no)) GROUP BY 1"
    layer_dir = ingest.open_raw_catalog(spark, raw_dir).folder
    assert_rows_equal(
        ratings.sql_enrichment(spark, layer_dir, sql=sql, feature="n"),
        [("tt0000001", "train", 2)],
    )


def test_json_tables_preserve_all_column_names_and_values(spark, tmp_path):
    files = {
        "t-1.json": [
            '[{"a":1,"A":"1","a":2,',
            ' "row_pos":{"s":["x\\"",1.5,null]}},{"":"\\\\N","A":3,"d.e":0.5}]',
        ],
        "t-2.json": ['{"A":{"z":"lost"},"never":{},"A":{"9":"{}","1":true}}'],
        "t-3.json": ['[{"lost":1},2]'],
        "t-4.json": ['{"lost":{"0":1},"other":"{}"}'],
        "t-5.json": ["null"],
        "t-6.json": ['[{"lost":1}'],
    }
    expected_rows = [
        {"a": "2", "A": "1", "row_pos": '{"s":["x\\"",1.5,null]}'},
        {"": "\\N", "A": "3", "d.e": "0.5"},
        {"A": "{}"},
        {"A": "true"},
    ]
    columns = ["a", "A", "row_pos", "", "d.e", "never"]
    cells_df = discovery.load_json_tables(
        spark, write_tables(tmp_path, dump_lines=numbered_lines(files)), str(tmp_path)
    )
    assert_rows_equal(
        cells_df,
        [
            ("t", row_pos, name, row.get(name))
            for row_pos, row in enumerate(expected_rows)
            for name in columns
        ],
    )
    layer_dir = str(tmp_path / "json_tables")
    assert {("a_2", "bigint"), ("d.e", "double")} < set(
        discovery.query_layer(spark, layer_dir, "FROM t").dtypes
    )
    assert_rows_equal(
        discovery.query_layer(
            spark, layer_dir, "SELECT file_name, reason FROM quarantine"
        ),
        [
            ("t-3.json", "bad_layout"),
            ("t-4.json", "bad_layout"),
            ("t-5.json", "bad_layout"),
            ("t-6.json", "bad_json"),
        ],
    )


def test_infers_schema_from_first_shard(spark, tmp_path):
    files = {
        "s-1": ",n,N,big\n0,1,x,1234567890123456789\n",
        "s-2": "other\n1,2.5,y,1\n2,3\n,4,z,0.5\n",
    }
    layer_dir = str(tmp_path / "layer")
    tables = discovery.load_csv_folder(
        spark,
        write_input_files(tmp_path / "in", files),
        layer_dir,
        {"s": "s-*", "none": "x*"},
    )
    assert tables.keys() == {"s"} and tables["s"].columns == [
        "row_pos",
        "_2",
        "n",
        "N_2",
        "big",
    ]
    assert_rows_equal(
        tables["s"], [(0, 0, 1, "x", 1234567890123456789.0), (1, None, 4, "z", 0.5)]
    )
    quarantine_df = discovery.query_layer(
        spark, layer_dir, "SELECT line_no, reason, line_text FROM quarantine"
    )
    assert_rows_equal(
        quarantine_df, [(2, "bad_value", "1,2.5,y,1"), (3, "field_count", "2,3")]
    )


def test_converts_epoch_seconds_and_preserves_out_of_range_values(spark, tmp_path):
    in_range = [1365029107000, -(10**11), MAX_SECONDS, -MAX_SECONDS]
    out_of_range = MAX_SECONDS + 1
    lines = numbered_lines(
        {
            "ratings.dat": [
                f"1::1::8::{seconds}" for seconds in (*in_range, out_of_range)
            ]
        }
    )
    ratings_df = ingest.load_delimited_ratings(
        spark, write_tables(tmp_path, dump_lines=lines), str(tmp_path)
    )
    assert_rows_equal(
        ratings_df.select(F.unix_seconds("rated_at")), list(zip([*in_range, None]))
    )
    sql = "SELECT rated_at_seconds FROM mt_ratings WHERE rated_at IS NULL"
    assert_rows_equal(
        discovery.query_layer(spark, str(tmp_path / "delimited_ratings"), sql),
        [(out_of_range,)],
    )


@pytest.mark.parametrize(
    ("header", "n_writes"), [("user,movie,rating,time", 1), ("9,9,9,9", 2)]
)
def test_valid_ratings_are_written_once_unless_header_parses_as_data(
    spark, tmp_path, monkeypatch, header, n_writes
):
    lines = [
        header,
        *(
            "cut" if line_no == 700 else f"{line_no},1,4.0,"
            for line_no in range(2, 1000)
        ),
    ]
    source = TextFolder(
        spark, write_input_files(tmp_path / "in", {"ratings.csv": "\n".join(lines)})
    )
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_rows(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        valid_df, quarantine_df = SINGLE_TABLES["ml_ratings"].load(
            source, str(tmp_path / "table")
        )
    assert_rows_equal(
        valid_df.select("user_id"),
        [(user_id,) for user_id in range(2, 1000) if user_id != 700],
    )
    assert_rows_equal(quarantine_df.select("line_no", "line_text"), [(700, "cut")])
    assert sum(n_rows > 2 for n_rows in row_counts) == n_writes


@pytest.mark.usefixtures("like_a_cluster")
def test_large_json_document_is_processed_by_multiple_tasks(spark):
    text = json.dumps([{"n": i} for i in range(100_000)])
    lines_df = make_df(
        spark,
        [("big.json", 1, text)],
        "file_name string, line_no bigint, line_text string",
    )
    exploded_df = documents.explode_documents(
        documents.check_documents(lines_df), "pos"
    )
    result = (
        exploded_df.select(
            "pos", documents.member("n"), F.spark_partition_id().alias("task")
        )
        .toArrow()
        .sort_by("pos")
    )
    assert (
        result["n"].to_pylist() == list(map(str, range(100_000)))
        and len(result["task"].unique()) > 2
    )
