"""Tests for streaming jobs across micro-batches: late data, restarts, and batch replays."""

from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count

import pyarrow.parquet as pq

from reelcast.plans.scoring import load_imported_networks
from reelcast.sources.catalog import SCHEMAS, Catalog
from reelcast.streaming import ratings, titles
from reelcast.streaming.feeds import read_feed
from tests.support import (
    NAN,
    make_arrow_table,
    assert_rows_equal,
    executed_plans,
    collect_tuples,
)

JANUARY = datetime(2020, 1, 31, 23, tzinfo=UTC)
MARCH = datetime(2020, 3, 1, tzinfo=UTC)


class InputDirectory:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, parent_dir, table_name):
        self.folder = parent_dir / table_name
        self.table = table_name
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_feed(spark, str(self.folder), table_name)

    def send(self, query, *rows):
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[self.table]), self.folder / "_draft"
        )
        (self.folder / "_draft").rename(self.folder / f"{next(self.numbers)}.parquet")
        query.processAllAvailable()


@contextmanager
def running(query):
    try:
        yield query
    finally:
        query.stop()


def delete_last_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the sink wrote the last batch."""
    last_commit = max(
        job_dir.glob("progress/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_means_do_not_double_count_replayed_batch(spark, tmp_path):
    source = InputDirectory(spark, tmp_path, "mt_ratings")
    job_dir = tmp_path / "job"
    table = ratings.mt_means_table(spark, str(job_dir))
    with running(ratings.start_mt_means(source.stream, str(job_dir))) as query:
        source.send(query, (1, 3, 8.0, MARCH), (1, 4, NAN, None))
        assert_rows_equal(
            table.read(), [("tt0000003", 1, 8.0, MARCH), ("tt0000004", 0, None, None)]
        )
        source.send(query, (2, 3, 4.0, JANUARY))
    delete_last_commit(job_dir)
    with running(ratings.start_mt_means(source.stream, str(job_dir))) as query:
        source.send(query, (2, 3, 3.0, None))
    assert_rows_equal(
        table.read(), [("tt0000003", 3, 5.0, MARCH), ("tt0000004", 0, None, None)]
    )


def test_title_switches_to_ml_ratings_once_available(spark, worked_example, tmp_path):
    ml_source = InputDirectory(spark, tmp_path, "ml_ratings")
    mt_source = InputDirectory(spark, tmp_path, "mt_ratings")
    job_dir = tmp_path / "job"
    args = (
        ml_source.stream,
        mt_source.stream,
        Catalog(spark, worked_example),
        str(job_dir),
    )
    with running(ratings.start_merged_ratings(*args)) as query:
        mt_source.send(query, (1, 2, 9.0, None), (1, 1, 6.0, None))
        ml_source.send(query, (1, 11, NAN, None))
        assert ("tt0000002", "train", "mt", 1, 9.0) in collect_tuples(
            ratings.read_current_ratings(spark, str(job_dir))
        )
        ml_source.send(query, (1, 11, 2.0, None))
    delete_last_commit(job_dir)
    with running(ratings.start_merged_ratings(*args)) as query, executed_plans(
        spark
    ) as operators:
        ml_source.send(query, (1, 12, 3.0, None))
    assert not any(
        name == "Scan parquet" and "_written_in" in description
        for name, description in operators
    )
    expected = [
        ("tt0000002", "train", "ml", 2, 2.5),
        ("tt0000001", "train", "mt", 1, 6.0),
    ]
    assert_rows_equal(ratings.read_current_ratings(spark, str(job_dir)), expected)
    assert (
        ratings.rating_totals_table(spark, str(job_dir))
        .changes()
        .where("tconst = 'tt0000001'")
        .count()
        == 1
    )


def test_late_rating_updates_its_event_time_month(spark, worked_example, tmp_path):
    source = InputDirectory(spark, tmp_path, "ml_ratings")
    job_dir = str(tmp_path / "job")
    with running(
        ratings.start_monthly_monitor(
            source.stream, Catalog(spark, worked_example).ml_links, job_dir
        )
    ) as query:
        source.send(query, (1, 10, 4.0, JANUARY), (1, 77, NAN, MARCH))
        source.send(query, (1, 77, 1.0, JANUARY), (1, 10, 2.0, None))
    expected = [
        ("2020-01", 2, 0, 1, 2.5),
        ("2020-03", 1, 1, 1, None),
        ("unknown", 1, 0, 0, 2.0),
    ]
    assert_rows_equal(ratings.read_monthly_report(spark, job_dir), expected)


def test_late_first_credit_reassigns_director_group(spark, worked_example, tmp_path):
    source = InputDirectory(spark, tmp_path, "directing")
    job_dir = str(tmp_path / "job")
    test_titles_df = Catalog(spark, worked_example).only_splits("test").titles
    with running(titles.start_first_directors(source.stream, job_dir)) as query:
        source.send(query, (5, "tt0000006", "d1"), (6, "tt0000007", "d1"))
        expected_before = [
            ("tt0000006", "test", "d1", 20.0),
            ("tt0000007", "test", "d1", 20.0),
        ]
        assert_rows_equal(
            titles.compute_current_directors(test_titles_df, job_dir), expected_before
        )
        source.send(query, (1, "tt0000006", None), (9, "tt0000007", "d2"))
    expected_after = [
        ("tt0000006", "test", None, 30.0),
        ("tt0000007", "test", "d1", 10.0),
    ]
    assert_rows_equal(
        titles.compute_current_directors(test_titles_df, job_dir), expected_after
    )


def test_title_lines_are_ingested_exactly_once(spark, tmp_path):
    source = InputDirectory(spark, tmp_path, "dump_lines")
    job_dir = tmp_path / "job"
    # Synthetic input: one valid line and one truncated line.
    valid_line = "tt1,A,,1,2,3,4"
    truncated_line = "tt2,cut"
    with running(titles.start_title_ingest(source.stream, str(job_dir))) as query:
        source.send(query, ("test.csv", 2, valid_line), ("test.csv", 3, truncated_line))
    delete_last_commit(job_dir)
    with running(titles.start_title_ingest(source.stream, str(job_dir))) as query:
        source.send(query, ("test.csv", 1, valid_line), ("test.csv", 4, valid_line))
    assert_rows_equal(
        titles.read_ingested_titles(spark, str(job_dir)).select("tconst"),
        [("tt1",), ("tt1",)],
    )
    assert_rows_equal(
        titles.read_quarantined_title_lines(spark, str(job_dir)),
        [("test.csv", 3, "field_count", truncated_line)],
    )


def test_previously_unseen_title_is_scored_with_its_rating(
    spark, worked_example, tmp_path
):
    catalog = Catalog(spark, worked_example)
    lookup_dir = str(tmp_path / "lookups")
    job_dir = tmp_path / "job"
    titles.store_scoring_lookups(catalog, lookup_dir)
    source = InputDirectory(spark, tmp_path, "titles")
    args = (source.stream, load_imported_networks(catalog), lookup_dir, str(job_dir))
    title_fields = (0, "New", None, "2020", None, "90", 5.0, None)
    with running(titles.start_title_scoring(*args)) as query:
        source.send(
            query,
            ("tt0000099", "test", *title_fields),
            ("tt0000098", "train", *title_fields),
        )
    delete_last_commit(job_dir)
    with running(titles.start_title_scoring(*args)) as query:
        source.send(query, ("tt0000097", "test", *title_fields))
    predictions_df = titles.read_streamed_predictions(spark, str(job_dir)).select(
        "tconst", "model_name"
    )
    assert_rows_equal(
        predictions_df, [("tt0000099", "with_rating"), ("tt0000097", "without_rating")]
    )


def test_backfill_runs_multiple_batches_and_is_idempotent(spark, supplied, tmp_path):
    first_run_rows = collect_tuples(
        ratings.stream_mt_rating_means(spark, supplied, str(tmp_path))
    )
    assert_rows_equal(
        ratings.stream_mt_rating_means(spark, supplied, str(tmp_path)), first_run_rows
    )
    assert len(list(tmp_path.glob("*/progress/commits/[0-9]*"))) == 3
