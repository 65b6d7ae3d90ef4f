"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelcast.sources.catalog import SCHEMAS, table_path

NAN = float("nan")

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    return pa.table(columns)


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the raw tables as Parquet and return the directory path.

    Omitted tables are written empty. Model weights are always copied from the sample data.
    """
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(folder), name),
        )
    weights = pq.read_table(table_path(get_sample_data_dir("sf0.001"), "model_weights"))
    pq.write_table(weights, table_path(str(folder), "model_weights"))
    return str(folder)


def numbered_lines(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return pa.table(conn.sql(sql))


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(result: DataFrame | pa.Table, expected: Sequence[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    actual = collect_tuples(result)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(got, wanted), f"{got} instead of {wanted}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the result of running the query in DuckDB."""
    actual = result.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert _schema_signature(actual) == _schema_signature(
        expected
    ), f"{_schema_signature(actual)} instead of {_schema_signature(expected)}"
    assert_rows_equal(actual, collect_tuples(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def read_label_lines(folder: Path, split: str) -> list[str]:
    part_files = sorted(folder.glob(f"{split}_predictions/part-*"))
    return "".join(path.read_text() for path in part_files).splitlines()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession):
    """Capture the plan operators of every query executed in the block.

    The yielded list is populated with (name, description) tuples only after the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    operators = []

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    first_execution_id = get_last_execution_id() + 1
    yield operators
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        operators += [
            (nodes.apply(i).name().strip(), nodes.apply(i).desc())
            for i in range(nodes.size())
        ]


def _schema_signature(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with floats last, so rounding errors only affect the order of otherwise equal rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
