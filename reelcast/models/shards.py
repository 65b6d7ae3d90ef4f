"""Training data split into cached shards of bounded size, for iterative jobs."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.models.network import to_feature_matrix

SHARD_ROWS = 8_192

# Tree aggregation fan-in: the maximum number of vectors per model summed by one task or by the driver.
FAN_IN = 64

# Each task processes a group of shards from one model. Groups only grow toward SHARDS_PER_GROUP
# once the model has MIN_GROUPS of them, to preserve parallelism.
SHARDS_PER_GROUP = 16
MIN_GROUPS = 8

_PACKED_SCHEMA = (
    "model_name string, width int, shards array<long>, numbers array<binary>"
)
_PARTIAL_SUM_SCHEMA = "model_name string, shard long, numbers binary"


@dataclass(frozen=True, eq=False)
class Shard:
    """A block of training rows for one model, sorted by key."""

    model_name: str
    number: int
    features: np.ndarray
    targets: np.ndarray


@dataclass(frozen=True)
class ShardGroupFunction:
    """A function that processes several shards of one model at once and returns one result per shard."""

    compute: Callable[[list[Shard]], Iterable[np.ndarray]]


class Shards:
    """Context manager that caches each model's feature vectors, shuffled once into shards of about ``shard_rows``.

    A row's shard and its position in that shard depend only on its key and the row count. Results are
    therefore independent of input partitioning and cluster size, and a shard lost to an executor failure
    is recomputed identically.
    """

    def __init__(self, features_df: DataFrame, key: str, shard_rows: int = SHARD_ROWS):
        self.n_rows: dict[str, int] = dict(
            features_df.groupBy("model_name").count().collect()
        )
        self._n_shards = {
            name: ceil(n_rows / shard_rows) for name, n_rows in self.n_rows.items()
        }

        shard_id = F.lit(0)
        partition_id = F.lit(0)
        n_partitions = 0
        for name, n_shards in sorted(self._n_shards.items()):
            is_model = F.col("model_name") == name
            n_groups = max(min(n_shards, MIN_GROUPS), ceil(n_shards / SHARDS_PER_GROUP))
            shard_id = F.when(
                is_model, F.pmod(F.xxhash64(key), F.lit(n_shards))
            ).otherwise(shard_id)
            partition_id = F.when(
                is_model, F.col("shard") % n_groups + n_partitions
            ).otherwise(partition_id)
            n_partitions += n_groups
        self._packed = (
            features_df.withColumn("shard", shard_id.cast("long"))
            .select("model_name", "shard", F.col(key).alias("key"), "features", "label")
            .withColumn("partition", partition_id.cast("int"))
            .repartitionById(max(n_partitions, 1), "partition")
            .groupBy("partition")
            .applyInArrow(_pack_shards, _PACKED_SCHEMA)
        )

    def __enter__(self) -> "Shards":
        self._packed.persist()
        return self

    def __exit__(self, *_) -> None:
        self._packed.unpersist()

    def sum(
        self, compute: Callable[[Shard], np.ndarray] | ShardGroupFunction
    ) -> dict[str, np.ndarray]:
        """Run ``compute`` on every shard and sum the results per model, using tree aggregation in a fixed order."""
        compute_group = (
            compute.compute
            if isinstance(compute, ShardGroupFunction)
            else partial(map, compute)
        )

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shards in map(_unpack_shards, batch.to_pylist()):
                    for shard, result in zip(
                        shards, compute_group(shards), strict=True
                    ):
                        yield _build_partial_sum_batch(
                            shard.model_name, shard.number, result
                        )

        partial_sums = self._packed.mapInArrow(
            compute_partial_sums, _PARTIAL_SUM_SCHEMA
        )
        n_partial_sums = max(self._n_shards.values(), default=0)
        while n_partial_sums > FAN_IN:
            with_parent_df = partial_sums.withColumn(
                "parent", F.expr(f"shard DIV {FAN_IN}")
            )
            partial_sums = with_parent_df.groupBy("model_name", "parent").applyInArrow(
                _merge_partial_sums, _PARTIAL_SUM_SCHEMA
            )
            n_partial_sums = ceil(n_partial_sums / FAN_IN)
        rows = [row.asDict() for row in partial_sums.collect()]
        return {
            name: _sum_in_shard_order(
                [row for row in rows if row["model_name"] == name]
            )
            for name in self.n_rows
        }


def _pack_shards(rows: pa.Table) -> pa.Table:
    rows = rows.combine_chunks().sort_by([("shard", "ascending"), ("key", "ascending")])
    n_features = len(rows["features"][0])
    matrix = np.column_stack(
        [
            to_feature_matrix(rows["features"], n_features),
            rows["label"].to_numpy().astype(float),
        ]
    )
    shard_ids, offsets = np.unique(rows["shard"].to_numpy(), return_index=True)
    return (
        rows.select(["model_name"])
        .slice(0, 1)
        .append_column("width", pa.array([n_features], pa.int32()))
        .append_column("shards", pa.array([shard_ids.tolist()]))
        .append_column(
            "numbers",
            pa.array([[block.tobytes() for block in np.split(matrix, offsets[1:])]]),
        )
    )


def _unpack_shards(group: dict) -> list[Shard]:
    blocks = (
        np.frombuffer(buffer).reshape(-1, group["width"] + 1)
        for buffer in group["numbers"]
    )
    return [
        Shard(group["model_name"], shard_id, block[:, :-1], block[:, -1])
        for shard_id, block in zip(group["shards"], blocks)
    ]


def _build_partial_sum_batch(
    model_name: str, shard: int, vector: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"model_name": [model_name], "shard": [shard], "numbers": [vector.tobytes()]}
    )


def _merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
    rows = partial_sums.to_pylist()
    return pa.table(
        _build_partial_sum_batch(
            rows[0]["model_name"], rows[0]["parent"], _sum_in_shard_order(rows)
        )
    )


def _sum_in_shard_order(rows: list[dict]) -> np.ndarray:
    return np.sum(
        [
            np.frombuffer(row["numbers"])
            for row in sorted(rows, key=lambda row: row["shard"])
        ],
        axis=0,
    )
