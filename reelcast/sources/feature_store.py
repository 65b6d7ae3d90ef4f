"""Feature store with one keyed table, named ``SPLIT_FEATURE``, for each split and feature."""

import re
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

from reelcast.sources import files
from reelcast.sources.ordered import list_partition_values
from reelcast.sources.tables import empty_dataframe, read_parquet, write_parquet
from reelcast.sources.versions import Version, VersionedFolder

# Features with this suffix are optional: they do not need a row for every key.
OPTIONAL_SUFFIX = "Ratings"


def unpivot_features(
    df: DataFrame,
    id_columns: Sequence[str],
    numeric_columns: Mapping[str, Column],
    text_columns: Mapping[str, Column] | None = None,
    feature_filters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Unpivot from wide to long format: ``id_columns``, ``feature``, ``number_value``, ``text_value``.

    Each input row yields one row per feature, including null values, unless ``feature_filters`` excludes it.
    """
    null_number = F.lit(None).cast("double")
    null_text = F.lit(None).cast("string")
    default_filter = F.lit(True)
    values = {
        name: (value.cast("double"), null_text)
        for name, value in numeric_columns.items()
    }
    values |= {
        name: (null_number, value) for name, value in (text_columns or {}).items()
    }
    stack_args = []
    for name, (number, text) in values.items():
        stack_args += [
            F.lit(name),
            number,
            text,
            (feature_filters or {}).get(name, default_filter),
        ]
    stacked = F.stack(F.lit(len(values)), *stack_args).alias(
        "feature", "number_value", "text_value", "_present"
    )
    return df.select(*id_columns, stacked).where("_present").drop("_present")


class FeatureStore:
    """A snapshot of the feature tables in a folder: the latest build plus any tables added since.

    ``types`` maps each feature to its data type, and ``text_features`` lists the non-numeric features.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.notes = VersionedFolder(spark, path).current().notes
        self.key: str = self.notes["key"]
        self.types: dict[str, str] = self.notes["types"]
        self.text_features: list[str] = self.notes["text_features"]
        self.table_names = sorted(self.notes["tables"])

    @classmethod
    def build(
        cls,
        values_df: DataFrame,
        path: str,
        *,
        key: str,
        text_features: Collection[str] = (),
        in_every_split: Collection[str] = (),
        **notes: Any,
    ) -> "FeatureStore":
        """Overwrite the entire store with the output of :func:`unpivot_features` in a single write.

        Features listed in ``in_every_split`` get a table even in splits where they have no rows.
        ``notes`` are saved as store metadata.
        """
        spark = values_df.sparkSession
        tables_df = _with_table_name(values_df)
        notes |= {
            "key": key,
            "text_features": list(text_features),
            "schema": tables_df.schema.jsonValue(),
            "tables": {},
        }
        with VersionedFolder(spark, path).publish(**notes) as version:
            tables_df.write.partitionBy("table_name").parquet(version.path)
            written_tables = list_partition_values(spark, version.path, "table_name")
            table_names = {
                *written_tables,
                *(
                    f"{_split_from_table_name(name)}_{feature}"
                    for name in written_tables
                    for feature in in_every_split
                ),
            }
            features = {
                *in_every_split,
                *(name.partition("_")[2] for name in table_names),
            }
            version.notes["types"] = {
                feature: "string" if feature in text_features else "double"
                for feature in features
            }
            _register_tables(spark, version, table_names)
        return cls(spark, path)

    def add(self, df: DataFrame, feature: str, splits: Sequence[str]) -> "FeatureStore":
        """Add or replace a feature's tables in the given splits and return the updated store.

        ``df`` must contain the key, ``split`` and the column named by ``feature``. No other table is read or written.
        """
        current_store = FeatureStore(self.spark, self.path)
        data_type = df.select(feature).schema[0].dataType
        current_store._check_addition(feature, data_type.simpleString(), splits)
        is_text = not isinstance(data_type, NumericType | BooleanType)
        notes = current_store.notes | {
            "types": current_store.types | {feature: data_type.simpleString()},
            "text_features": sorted(
                {*current_store.text_features} - {feature}
                | ({feature} if is_text else set())
            ),
        }
        numeric_columns, text_columns = (
            ({}, {feature: F.col(feature).cast("string")})
            if is_text
            else ({feature: F.col(feature)}, {})
        )
        values_df = unpivot_features(
            df.where(F.col("split").isin(list(splits))),
            ["split", self.key],
            numeric_columns,
            text_columns,
        )
        with VersionedFolder(self.spark, self.path).publish(**notes) as version:
            written_df = write_parquet(
                _with_table_name(values_df), version.path, ["table_name"]
            )
            if (
                duplicate := written_df.groupBy("table_name", self.key)
                .count()
                .where("count > 1")
                .first()
            ):
                raise ValueError(
                    f"{duplicate[0]} would hold the key {duplicate[1]} more than once"
                )
            _register_tables(
                self.spark, version, {f"{split}_{feature}" for split in splits}
            )
        return FeatureStore(self.spark, self.path)

    @property
    def values(self) -> DataFrame:
        """The union of all feature tables, in long format."""
        return self._scan(self.table_names)

    def splits(self) -> list[str]:
        """Return the splits that have at least one table."""
        return sorted(set(map(_split_from_table_name, self.table_names)))

    def features(self, split: str) -> list[str]:
        """Return a split's feature names in alphabetical order."""
        return [
            name.removeprefix(f"{split}_")
            for name in self.table_names
            if name.startswith(f"{split}_")
        ]

    def table(self, split: str, feature: str, *extra_columns: str) -> DataFrame:
        """Return the key and value of one feature in one split, reading only that table's files."""
        df = self._scan([f"{split}_{feature}"])
        return df.select(self.key, *extra_columns, self._value(feature).alias(feature))

    def assemble(
        self, splits: str | Sequence[str], anchor: str, *anchor_columns: str
    ) -> DataFrame:
        """Pivot to one row per split and key, with a column for each feature in the store, in a single shuffle.

        A key is kept only if it appears in the ``anchor`` table and every other table of its split, except
        optional features (suffix ``Ratings``). A feature is null in splits that have no table for it.
        """
        features_by_split = {
            split: self.features(split)
            for split in ([splits] if isinstance(splits, str) else splits)
        }
        n_required = F.lit(0)
        for split, features in features_by_split.items():
            if anchor not in features:
                raise ValueError(
                    f"split {split} has no feature {anchor}, only {features}"
                )
            required = {
                anchor,
                *(
                    feature
                    for feature in features
                    if not feature.endswith(OPTIONAL_SUFFIX)
                ),
            }
            n_required = F.when(F.col("split") == split, len(required)).otherwise(
                n_required
            )

        def pivot_feature(feature: str, value: Column, name: str) -> Column:
            return F.max(
                F.when(F.col("_place") == feature_indices[feature], value)
            ).alias(name)

        feature_indices = {
            feature: index
            for index, feature in enumerate(sorted({anchor, *self.types}), 1)
        }
        feature_index = F.array_position(F.lit(list(feature_indices)), F.col("feature"))
        is_required = (F.col("feature") == anchor) | ~F.col("feature").endswith(
            OPTIONAL_SUFFIX
        )
        return (
            self._scan(
                [
                    f"{split}_{feature}"
                    for split, features in features_by_split.items()
                    for feature in features
                ]
            )
            .withColumns({"_place": feature_index, "_is_required": is_required})
            # Each task reads one table at a time, so map-side aggregation would only widen the shuffled rows.
            .repartition(self.key, "split")
            # Spark uses sort-based aggregation for strings. Most keys share a prefix, so hashes compare much faster.
            .groupBy(F.xxhash64(self.key).alias("_hash"), self.key, "split")
            .agg(
                F.count_if("_is_required").alias("_n_required"),
                *(
                    pivot_feature(anchor, F.col(column), column)
                    for column in anchor_columns
                ),
                *(
                    pivot_feature(feature, self._value(feature), feature)
                    for feature in sorted(self.types)
                ),
            )
            .where(F.col("_n_required") == n_required)
            .drop("_hash", "_n_required")
        )

    def _check_addition(
        self, feature: str, data_type: str, splits: Sequence[str]
    ) -> None:
        reserved_names = {
            name.lower() for name in (self.key, "split", *self.types.keys() - {feature})
        }
        if (
            not re.fullmatch(r"[A-Za-z]\w*", feature)
            or feature.lower() in reserved_names
        ):
            raise ValueError(f"{feature} is no plain name, or is taken")
        if "<" in data_type:
            raise ValueError(f"a feature holds single values, not {data_type}")
        unchanged_splits = [
            split
            for split in self.splits()
            if split not in splits and feature in self.features(split)
        ]
        if unchanged_splits and self.types[feature] != data_type:
            raise ValueError(
                f"{feature} is stored as {self.types[feature]} in {unchanged_splits}, not as {data_type}"
            )

    def _value(self, feature: str) -> Column:
        return F.col(
            "text_value" if feature in self.text_features else "number_value"
        ).cast(self.types[feature])

    def _scan(self, table_names: Collection[str]) -> DataFrame:
        """Read each table from the latest version that wrote it and union the results."""
        schema = StructType.fromJson(self.notes["schema"])
        scans = []
        for part in self.notes["parts"]:
            if part_tables := [
                name for name in table_names if self.notes["tables"].get(name) == part
            ]:
                part_df = read_parquet(self.spark, schema, f"{self.path}/{part}")
                scans.append(part_df.where(F.col("table_name").isin(part_tables)))
        return (
            reduce(DataFrame.union, scans)
            if scans
            else empty_dataframe(self.spark, schema)
        )


def _with_table_name(values_df: DataFrame) -> DataFrame:
    return values_df.withColumn("table_name", F.concat_ws("_", "split", "feature"))


def _register_tables(
    spark: SparkSession, version: Version, table_names: set[str]
) -> None:
    """Register the tables in the version's metadata and create partition folders for the empty ones."""
    for name in table_names.difference(
        list_partition_values(spark, version.path, "table_name")
    ):
        files.make_folder(spark, f"{version.path}/table_name={quote(name, safe='')}")
    version.notes["tables"] = version.notes["tables"] | dict.fromkeys(
        table_names, version.name
    )
    version.notes["parts"] = sorted(set(version.notes["tables"].values()))


def _split_from_table_name(table_name: str) -> str:
    """Return the split name before the first underscore, so feature names may contain underscores."""
    return table_name.partition("_")[0]
