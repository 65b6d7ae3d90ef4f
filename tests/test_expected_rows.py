"""Check jobs against hand-computed rows to catch errors shared by a job and its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from math import exp

import pyarrow.parquet as pq
import pytest

from reelcast.plans import (
    deliveries,
    discovery,
    ingest,
    quality,
    ratings,
    scoring,
    vectors,
)
from reelcast.sources.catalog import SCHEMAS, table_path
from tests.support import (
    NAN,
    make_arrow_table,
    assert_rows_equal,
    numbered_lines,
    write_tables,
)

NULL_MARKER = "\\N"

# Synthetic input files with intentionally malformed lines.
FILES = {
    "train-10.csv": [
        "k,p,o,s,e,r,v,l",
        "tt0000005,A,,1999,NA,90,12,True",
        "tt0000009,B,,2001,,91,7,false",
    ],
    "train-2.csv": ["key", "tt0000009,C,,\\N,,92,1.5,", "cut"],
    "links.csv": ["m,t", "1,005", "1,005", "2,", "3,x"],
    "ratings.csv": ["u,m,r,t", "7,1,4.5,60", "7,2,NaN,", "7,9,1,1", ",1,1,1"],
    "ratings.dat": ["\ufeff1::05::8::0", "", "2::9::::60", "2::5::6::", "3::5::ten::1"],
    "movies.dat": ["5::A: b (1999)::War||Drama|War", "009::::War", "6::cut"],
    "directing.json": [
        '{"movie":{"1":"tt0000005","0":"tt0000009"},"director":{"0":"d","1":"d"}}'
    ],
    "writing-1.json": ['[{"movie":NaN}]'],
    "notes.txt": ["skipped"],
}
TABLES = {
    "titles": [
        ("tt0000001", "train", 1, "A", None, "2000", "2005", "80", 1.9, False),
        ("tt0000002", "train", 2, "B", None, "2002", "", "120", NAN, True),
        ("t3", "train", 3, "C", None, None, NULL_MARKER, "95 min", 4.0, None),
        (
            "tt0000004",
            "test",
            4,
            "Moscow",
            "Москва",
            "1990",
            NULL_MARKER,
            "110",
            None,
            None,
        ),
        ("tt0000005", "test", 5, "E", None, "1990", NULL_MARKER, "130", None, None),
    ],
    "directing": [(1, None, "d"), (2, "tt9", "d"), (3, "tt9", "d")],
    "writing": [(1, "tt0000001", "w"), (2, "tt0000002", "w")],
    "ml_links": [(1, 1), (2, 2), (3, None), (4, 77)],
    "ml_ratings": [
        (1, 1, 1.0, None),
        (1, 1, 3.0, None),
        (1, 2, 4.0, None),
        (1, 8, 5.0, None),
    ],
    "mt_ratings": [(1, 1, 9.0, None), (1, 2, 3.0, None), (1, None, 1.0, None)],
    "dump_lines": numbered_lines(FILES),
}
MINUTE = datetime(1970, 1, 1, 0, 1, tzinfo=UTC)


def sigmoid(value):
    return 1 / (1 + exp(-value))


def make_cell_rows(table, columns, *rows):
    return [
        (
            table,
            row_pos,
            col_pos,
            name,
            dtype,
            *((None, value) if dtype == "text" else (value, None)),
        )
        for row_pos, row in enumerate(rows)
        for col_pos, ((name, dtype), value) in enumerate(
            zip(columns.items(), row, strict=True)
        )
    ]


TRAIN_TYPES = dict(
    zip("kposervl", "text text empty integer empty integer integer boolean".split())
)
EXPECTED = {
    ingest.route_dump_files: [
        ("train-10.csv", "train", "csv", 0, 3),
        ("train-2.csv", "train", "csv", 1, 3),
        ("links.csv", "ml_links", "csv", 0, 5),
        ("ratings.csv", "ml_ratings", "csv", 0, 5),
        ("ratings.dat", "mt_ratings", "dat", 0, 5),
        ("movies.dat", "mt_genres", "dat", 0, 3),
        ("directing.json", "directing", "json", 0, 1),
        ("writing-1.json", "writing", "json", 0, 1),
        ("notes.txt", None, None, None, 1),
    ],
    ingest.infer_csv_schemas: [
        *(
            ("train-10.csv", col_pos, name, dtype, 2 if dtype == "empty" else 0, False)
            for col_pos, (name, dtype) in enumerate(TRAIN_TYPES.items())
        ),
        ("train-2.csv", 0, "key", "text", 0, False),
        ("links.csv", 0, "m", "integer", 0, None),
        ("links.csv", 1, "t", "text", 1, None),
        ("ratings.csv", 0, "u", "integer", 1, None),
        ("ratings.csv", 1, "m", "integer", 0, None),
        ("ratings.csv", 2, "r", "decimal", 1, None),
        ("ratings.csv", 3, "t", "integer", 1, None),
    ],
    ingest.quarantine_bad_lines: [
        ("train-2.csv", 3, "train", "field_count", "cut"),
        ("links.csv", 5, "ml_links", "bad_value", "3,x"),
        ("ratings.csv", 5, "ml_ratings", "missing_key", ",1,1,1"),
        ("ratings.dat", 5, "mt_ratings", "bad_value", "3::5::ten::1"),
        ("movies.dat", 3, "mt_genres", "field_count", "6::cut"),
        ("writing-1.json", 1, "writing", "bad_json", '[{"movie":NaN}]'),
    ],
    ingest.load_delimited_ratings: [
        (1, 5, 8.0, MINUTE.replace(minute=0)),
        (2, 9, None, MINUTE),
        (2, 5, 6.0, None),
    ],
    ingest.load_genre_lists: [(5, "A: b (1999)", "War||Drama|War"), (9, None, "War")],
    ingest.load_linked_ratings: [
        (7, 1, 5, 4.5, MINUTE),
        (7, 1, 5, 4.5, MINUTE),
        (7, 2, None, None, None),
    ],
    discovery.query_raw_layer: [
        ("train", "War", 2, 2, 7.0, 1),
        ("train", "Drama", 1, 2, 7.0, 1),
    ],
    discovery.load_json_tables: [
        ("directing", 0, "movie", "tt0000005"),
        ("directing", 1, "movie", "tt0000009"),
        ("directing", 0, "director", "d"),
        ("directing", 1, "director", "d"),
    ],
    discovery.load_inferred_shards: [
        *make_cell_rows(
            "train",
            TRAIN_TYPES | {"o": "text", "e": "text"},
            ("tt0000005", "A", None, 1999.0, None, 90.0, 12.0, 1.0),
            ("tt0000009", "B", None, 2001.0, None, 91.0, 7.0, 0.0),
        ),
        *make_cell_rows(
            "ml_links",
            {"m": "integer", "t": "text"},
            (1.0, "005"),
            (1.0, "005"),
            (2.0, None),
            (3.0, "x"),
        ),
        *make_cell_rows(
            "ml_ratings",
            {"u": "integer", "m": "integer", "r": "decimal", "t": "integer"},
            *[
                (7.0, 1.0, 4.5, 60.0),
                (7.0, 2.0, None, None),
                (7.0, 9.0, 1.0, 1.0),
                (None, 1.0, 1.0, 1.0),
            ],
        ),
    ],
    deliveries.repeated_title_keys: [
        ("tt0000005", 1, 1, 2, True),
        ("tt0000009", 0, 2, 1, False),
    ],
    quality.validate_titles: [
        ("tt0000002", "end_year", "train", "not_integer", ""),
        ("t3", "tconst", "train", "bad_key", "t3"),
        ("t3", "start_year", "train", "null_value", None),
        ("t3", "runtime_minutes", "train", "not_integer", "95 min"),
        ("t3", "label", "train", "null_value", None),
    ],
    quality.missing_value_profile: [
        ("train", "start_year", 1, 0, 2, 0, 2001.0),
        ("train", "end_year", 0, 1, 1, 1, 2005.0),
        ("train", "runtime_minutes", 0, 0, 2, 1, 100.0),
        ("train", "num_votes", 0, 1, 2, 0, 2.5),
        ("test", "start_year", 0, 0, 2, 0, 1990.0),
        ("test", "end_year", 0, 2, 0, 0, None),
        ("test", "runtime_minutes", 0, 0, 2, 0, 120.0),
        ("test", "num_votes", 2, 0, 0, 0, None),
    ],
    quality.audit_join_keys: [
        ("directing.movie", 3, 1, 2, 1, 2),
        ("writing.movie", 2, 0, 0, 0, 1),
        ("ml_ratings.movie_id", 4, 0, 1, 1, 2),
        ("ml_links.title_no", 4, 1, 1, 1, 1),
        ("mt_ratings.title_no", 3, 1, 0, 0, 1),
    ],
    ratings.rating_source_agreement: [("train", 2, 6.0, 3.0, -1.0, -3.0)],
    scoring.rating_model_gain: [("ml", 2, 0.0, 1.0, 2)],
    scoring.scaling_label_flips: [
        ("tt0000004", "test", "without_rating", sigmoid(-1), sigmoid(0.5), True),
        ("tt0000005", "test", "without_rating", sigmoid(1), sigmoid(1.5), False),
    ],
    scoring.score_with_saved_cleaning: [
        ("fold", "test", 0, "tt0000004", 0, "without_rating", sigmoid(-1), False),
        ("fold", "test", 1, "tt0000005", 0, "without_rating", sigmoid(1), True),
        ("romanize", "test", 0, "tt0000004", 1, "without_rating", sigmoid(2), True),
        ("romanize", "test", 1, "tt0000005", 0, "without_rating", sigmoid(-2), False),
    ],
    vectors.scale_with_train_statistics: [
        (
            "tt0000004",
            "test",
            "without_rating",
            0.0,
            0.0,
            None,
            0.0,
            0.5,
            -11.0,
            0.0,
            0.0,
        ),
        (
            "tt0000005",
            "test",
            "without_rating",
            0.0,
            0.0,
            None,
            0.0,
            1.5,
            -11.0,
            0.0,
            0.0,
        ),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run each job with single-unit networks: one favors long or renamed titles, the other short ones."""
    data_dir = write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)
    coefficients = {
        "with_rating": {"runtime_minutes": -1.0},
        "without_rating": {"runtime_minutes": 1.0, "renamed": 3.0},
    }
    weights = [
        (name, 1, 1, input_no, coefficients[name].get(column, 0.0))
        for name, columns in vectors.MODEL_INPUTS.items()
        for input_no, column in enumerate(["bias", *columns])
    ]
    pq.write_table(
        make_arrow_table(weights, SCHEMAS["model_weights"]),
        table_path(data_dir, "model_weights"),
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in EXPECTED
        }


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert_rows_equal(results[job].result(), EXPECTED[job])
