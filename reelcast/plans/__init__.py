"""Movie pipeline jobs: ingestion, feature engineering, training, scoring and reporting.

Each module defines reusable steps that take DataFrames and paths, followed by job entry points that
take ``(spark, data_dir)``, where ``data_dir`` contains the tables in :mod:`reelcast.sources.catalog`.
Jobs that write output also take ``output_dir``, which defaults to a scratch directory.

The ``*_sql`` modules compute the same results in DuckDB SQL as an independent reference implementation.
"""
