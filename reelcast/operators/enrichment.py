"""Run user-supplied SQL against DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelcast.functions.names import quote_identifier


def run_sql(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Run a query that can reference ``tables`` by name, and select ``columns`` (all by default).

    The tables are exposed as CTEs scoped to this query, so they neither affect nor depend on the session's views.
    """
    query = sql.strip().removesuffix(";")
    if tables:
        ctes = ", ".join(
            f"{quote_identifier(name)} AS (FROM {{table_{index}}})"
            for index, name in enumerate(tables)
        )
        escaped_query = query.replace("{", "{{").replace("}", "}}")
        query = f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)"
    result_df = spark.sql(
        query, **{f"table_{index}": df for index, df in enumerate(tables.values())}
    )

    result_cols = {column.lower() for column in result_df.columns}
    missing_cols = [column for column in columns if column.lower() not in result_cols]
    if missing_cols:
        raise ValueError(
            f"the query must return {missing_cols}, but it returns {result_df.columns}"
        )
    return result_df.select(*columns) if columns else result_df
