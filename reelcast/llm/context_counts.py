"""Context-word co-occurrence counts, stored as a sharded table that scales with the corpus.

A pair is a 64-bit context hash and a target. Pairs are range-partitioned into shards by context and shuffled in
packets: one Spark row holds all distinct pairs of a text block for one shard. A hot pair therefore costs one entry per
block, and a task holds one shard at a time. No pair is dropped, and no count is collected or broadcast.

The pairs and their lookup results are several times larger than the source text, so they are processed in a few
sequential waves, and each wave's shuffle files are freed before the next. The counts are summarized and written once,
and never shuffled again.
"""

import posixpath
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.llm import task_files
from reelcast.llm.context_mixing import aggregate_pair_counts, deduplicate_pairs
from reelcast.llm.pair_packets import (
    Answers,
    pack_arrays,
    pack_pairs,
    pair_count,
    unpack_arrays,
    unpack_pairs,
)
from reelcast.llm.tasks import (
    Batches,
    freeze_loaded_modules,
    map_batches,
    session_setting,
    choose_task_count,
    iter_text_batches,
)
from reelcast.llm.words import Parts, lengths_to_offsets, pick
from reelcast.sources import files
from reelcast.sources.scratch import (
    make_scratch_folder,
    scratch_scope,
    shared_folder,
    short_lived_shuffles,
)
from reelcast.sources.tables import materialize, read_parquet, write_parquet

# These settings tune memory use, disk use and load balancing. They never affect the result.
PAIRS_PER_SHARD = 2**20
GROUPS_PER_TASK = 16
# Each counting wave scans all blocks and each lookup wave all counts, so the number of waves is capped.
# Counting waves end at these fractions of the shards. The second is smaller because stored counts use space by then.
COUNTING_WAVES = (0.6, 1.0)
LOOKUP_WAVES = 10
MIN_WAVE_BYTES = 4 * 2**20
# By default Spark transfers 64 MB of packets per Arrow batch, allocating new memory in both the JVM and Python.
BATCH_BYTES = 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKET_SCHEMA = "shard long, block long, packet binary"
# Sentinel used as the shard ID of a block's text and the block ID of a shard's counts, so these rows sort first.
_FIRST = -1
_INT_LIST_TYPE = pa.list_(pa.int32())

PairExtractor = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class ContextCounts:
    """A table with one row per shard, holding the path of that shard's count summary file."""

    table: DataFrame
    n_shards: int

    @classmethod
    def count(
        cls,
        texts: DataFrame,
        encode: Callable,
        extract_pairs: PairExtractor,
        summarize: Callable,
        n_pairs: int,
    ) -> "ContextCounts":
        """Count the pairs in ``texts``. ``n_pairs`` is the estimated total, including duplicates.

        ``encode`` converts a batch of texts into a block, the record batch passed to ``extract_pairs``.
        ``summarize(pairs, counts)`` takes a shard's sorted pairs and returns the flat arrays to persist.
        """
        spark = texts.sparkSession
        n_shards = choose_task_count(spark, n_pairs, PAIRS_PER_SHARD)
        folder = make_scratch_folder(spark, "context-counts")
        uri = files.uri(spark, folder)

        def count_block_pairs(
            start_shard: int, end_shard: int, batches: Batches
        ) -> Iterator[list]:
            low, high = _compute_shard_bounds(n_shards)[[start_shard, end_shard]]
            for row in _iter_rows(batches):
                pairs, counts = aggregate_pair_counts(
                    _filter_by_context_range(extract_pairs(_read_block(row)), low, high)
                )
                if len(counts):
                    yield _partition_into_packets(pairs, counts, n_shards, _FIRST)

        def merge_shard_counts(batches: Batches) -> Iterator[list]:
            for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
                pairs, counts = unpack_pairs([])
                for _, packets in _batch_packets(rows):
                    new_pairs, new_counts = unpack_pairs(packets)
                    if len(counts):
                        new_pairs = np.hstack([pairs, new_pairs])
                        new_counts = np.append(counts, new_counts)
                    pairs, counts = aggregate_pair_counts(new_pairs, new_counts)
                path = f"{uri}/shards/{task_files.attempt_file_name(shard, '.counts')}"
                with task_files.create(path) as file:
                    file.write(*pack_arrays([summarize(pairs, counts)]))
                yield [[shard], [_FIRST], [path.encode()]]

        def build_count_wave(
            blocks: DataFrame, n_blocks: int, start_shard: int, end_shard: int
        ) -> DataFrame:
            packets = map_batches(
                _repartition_and_sort(blocks, n_blocks, "block", "shard"),
                partial(count_block_pairs, start_shard, end_shard),
                _PACKET_SCHEMA,
            )
            return map_batches(
                _repartition_and_sort(
                    packets, end_shard - start_shard, "shard", "block"
                ),
                merge_shard_counts,
                _PACKET_SCHEMA,
            )

        wave_bounds = sorted(
            {0, *(round(fraction * n_shards) for fraction in COUNTING_WAVES)}
        )
        with scratch_scope(spark), closing(
            _iter_block_waves(texts, encode, n_piles=1)
        ) as block_waves:
            blocks = next(block_waves)
            return cls(
                _materialize_waves(
                    spark,
                    (
                        build_count_wave(*blocks, *wave)
                        for wave in pairwise(wave_bounds)
                    ),
                    folder,
                ),
                n_shards,
            )

    def consult(
        self,
        docs: DataFrame,
        encode: Callable,
        extract_pairs: PairExtractor,
        build_lookup: Callable,
        finalize: Callable,
        schema: str,
    ) -> DataFrame:
        """Look up the pairs of ``docs`` in the counts and join the results back to the documents.

        ``encode`` converts a batch of ``docs`` into a block, which is passed to ``extract_pairs`` and ``finalize``.
        ``build_lookup(summary)`` takes a shard's summary, or ``None`` if it has no counts, and returns a function
        mapping sorted pairs to their ``Answers``. ``finalize(block, answers, indices)`` takes the results for a block's
        distinct pairs and each original pair's index into them, and returns the columns of ``schema``. The output is
        materialized, with a unique ``row_id`` per row.
        """
        spark, n_shards = docs.sparkSession, self.n_shards

        def build_requests(batches: Batches) -> Iterator[list]:
            for row in _iter_rows(batches):
                pairs, indices = deduplicate_pairs(extract_pairs(_read_block(row)))
                yield _partition_into_packets(
                    pairs, np.zeros(pairs.shape[1], np.uint8), n_shards, row["block"]
                )
                # Pass the index file's path through under a negative shard ID, which sorts before the block's text.
                yield [
                    [_FIRST - row["block"]],
                    [row["block"]],
                    [_write_indices(indices, row).encode()],
                ]

        def look_up_pairs(batches: Batches) -> Iterator[list]:
            for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
                summary = None
                for is_summary, group_rows in groupby(
                    rows, lambda row: row["block"] == _FIRST
                ):
                    if shard < 0:
                        yield from (
                            [[shard], [row["block"]], [row["packet"]]]
                            for row in group_rows
                        )
                    elif is_summary:
                        summary = _read_arrays(next(group_rows))
                    else:
                        lookup = build_lookup(summary)
                        for block_ids, packets in _batch_packets(group_rows):
                            query_pairs, indices = deduplicate_pairs(
                                unpack_pairs(packets)[0]
                            )
                            responses = lookup(query_pairs).pack(
                                indices, list(map(pair_count, packets))
                            )
                            yield [[shard] * len(block_ids), block_ids, responses]

        def finalize_blocks(batches: Batches) -> Iterator[list]:
            for _, (index_row, block_row, *responses) in groupby(
                _iter_rows(batches), itemgetter("block")
            ):
                yield finalize(
                    _read_block(block_row),
                    Answers.unpack(map(itemgetter("packet"), responses)),
                    _read_indices(index_row),
                )

        def build_lookup_wave(
            wave_id: int, blocks: DataFrame, n_blocks: int
        ) -> DataFrame:
            requests = map_batches(
                _repartition_and_sort(blocks, n_blocks, "block", "shard"),
                build_requests,
                _PACKET_SCHEMA,
            )
            by_shard = _repartition_and_sort(
                self.table.unionByName(requests), n_shards, "shard", "block"
            )
            responses = blocks.unionByName(
                map_batches(by_shard, look_up_pairs, _PACKET_SCHEMA)
            )
            result_df = map_batches(
                _repartition_and_sort(responses, n_blocks, "block", "shard"),
                finalize_blocks,
                schema,
            )
            return result_df.withColumn(
                "row_id", F.monotonically_increasing_id() * LOOKUP_WAVES + wave_id
            )

        folder = make_scratch_folder(spark, "answered")
        with scratch_scope(spark), closing(
            _iter_block_waves(docs, encode, LOOKUP_WAVES)
        ) as waves:
            return _materialize_waves(
                spark,
                (
                    build_lookup_wave(wave_id, *wave)
                    for wave_id, wave in enumerate(waves)
                ),
                folder,
            )


def _iter_block_waves(
    docs: DataFrame, encode: Callable, n_piles: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the block paths and block count of each wave (at least one). Advancing deletes the previous wave's files.

    Blocks are persisted so that a retried task reads the same documents for a given block ID. They are distributed
    round-robin over ``n_piles`` buckets, and each wave takes enough buckets to justify the overhead of its jobs.
    """
    spark = docs.sparkSession

    def write_blocks(batches: Batches) -> Iterator[list]:
        for batch_index, batch in enumerate(iter_text_batches(batches)):
            bucket = (TaskContext.get().partitionId() + batch_index) % len(uris)
            path = (
                f"{uris[bucket]}/{task_files.attempt_file_name(batch_index, '.block')}"
            )
            with task_files.create(path) as file:
                size = file.write(_serialize_block(encode(batch)))
            yield [[bucket], [path.encode()], [size]]

    with ExitStack() as stack:
        bucket_stacks = [stack.enter_context(ExitStack()) for _ in range(n_piles)]
        make_temp_folder = partial(
            files.short_lived_folder, spark, shared_folder(spark), "reelcast-blocks"
        )
        uris = [
            files.uri(spark, bucket_stack.enter_context(make_temp_folder()))
            for bucket_stack in bucket_stacks
        ]
        manifest = materialize(
            map_batches(docs, write_blocks, "pile long, packet binary, size long"),
            "blocks",
        )
        bucket_stats = (
            manifest.groupBy("pile").agg(F.count("*"), F.sum("size")).collect()
        )
        n_waves = min(
            max(sum(size for *_, size in bucket_stats) // MIN_WAVE_BYTES, 1),
            len(bucket_stacks),
        )
        for wave_id in range(n_waves):
            # This window sees only one row per block. Consecutive IDs spread the blocks evenly across tasks.
            block_id = F.row_number().over(
                Window.partitionBy(F.col("pile") % n_waves).orderBy("packet")
            )
            columns = (
                F.lit(_FIRST).cast("long").alias("shard"),
                block_id.cast("long").alias("block"),
                "packet",
            )
            n_blocks = sum(
                n for bucket, n, _ in bucket_stats if bucket % n_waves == wave_id
            )
            yield manifest.where(F.col("pile") % n_waves == wave_id).select(
                *columns
            ), n_blocks
            for bucket_stack in bucket_stacks[wave_id::n_waves]:
                bucket_stack.close()


def _materialize_waves(
    spark: SparkSession, waves: Iterable[DataFrame], folder: str
) -> DataFrame:
    """Write each wave to Parquet and return their union. Only one wave has shuffle files at a time."""
    paths = []
    with short_lived_shuffles(spark), session_setting(
        spark, _BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES)
    ):
        for wave_id, wave_df in enumerate(waves):
            paths.append(f"{folder}/wave-{wave_id}")
            schema = write_parquet(wave_df, paths[-1], compression="zstd").schema
    return read_parquet(spark, schema, *paths)


def _repartition_and_sort(
    packets: DataFrame, n_groups: int, key: str, sort_key: str
) -> DataFrame:
    n_tasks = choose_task_count(packets.sparkSession, n_groups, GROUPS_PER_TASK)
    return packets.repartitionById(
        n_tasks, (F.col(key) % n_tasks).cast("int")
    ).sortWithinPartitions(key, sort_key)


def _compute_shard_bounds(n_shards: int) -> np.ndarray:
    """Return the ``n_shards + 1`` shard boundaries, as the upper 32 bits of a context hash."""
    return (np.arange(n_shards + 1, dtype=np.uint64) << 32) // n_shards


def _filter_by_context_range(
    pairs: np.ndarray, low: np.uint64, high: np.uint64
) -> np.ndarray:
    return pick(
        pairs, (pairs[0] >= int(low) << 32) & (pairs[0] <= (int(high) << 32) - 1)
    )


def _partition_into_packets(
    pairs: np.ndarray, counts: np.ndarray, n_shards: int, block_id: int
) -> list:
    """Split sorted pairs into one packet per non-empty shard. Shards are context ranges, so order is preserved."""
    starts = np.searchsorted(pairs[0], _compute_shard_bounds(n_shards)[:-1] << 32)
    shards = np.flatnonzero(np.diff(starts, append=len(counts)))
    return [shards, [block_id] * len(shards), pack_pairs(pairs, counts, starts[shards])]


def _batch_packets(rows: Iterable[dict]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield the rows' block IDs and packets in batches of about ``PAIRS_PER_SHARD`` pairs."""
    block_ids, packets, n_pairs = [], [], 0
    for row in rows:
        block_ids.append(row["block"])
        packets.append(row["packet"])
        if (n_pairs := n_pairs + pair_count(packets[-1])) >= PAIRS_PER_SHARD:
            yield block_ids, packets
            block_ids, packets, n_pairs = [], [], 0
    if packets:
        yield block_ids, packets


def _iter_rows(batches: Batches) -> Iterator[dict]:
    """Iterate over a task's rows as dicts. Loaded modules are frozen first because waves run many short tasks."""
    freeze_loaded_modules()
    return (
        row
        for batch in batches
        for i in range(0, len(batch), 16)
        for row in batch[i : i + 16].to_pylist()
    )


def _serialize_block(block: pa.RecordBatch) -> bytes:
    """Serialize integer lists as their lengths and :func:`_split_high_low_bits`, and other columns as Parquet."""
    arrays = []
    for col_index, column in enumerate(block.columns):
        if (
            column.type == _INT_LIST_TYPE
            and not column.null_count + column.values.null_count
        ):
            lists = Parts.of_lists(column)
            arrays += [
                np.array([col_index]),
                lists.counts,
                *_split_high_low_bits(lists.values.to_numpy().view(np.uint32)),
            ]
            block = block.set_column(
                col_index, block.schema.names[col_index], pa.nulls(len(block))
            )
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(block),
        sink,
        compression=None,
        use_dictionary=False,
        write_statistics=False,
    )
    return next(pack_arrays([[np.frombuffer(sink.getvalue(), np.uint8), *arrays]]))


def _read_block(row: dict) -> pa.RecordBatch:
    parquet_bytes, *arrays = _read_arrays(row)
    block = (
        pq.ParquetFile(pa.py_buffer(parquet_bytes))
        .read(use_threads=False)
        .combine_chunks()
        .to_batches()[0]
    )
    for (col_index,), lengths, *high_low_bits in batched(arrays, 4):
        lists = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), _merge_high_low_bits(*high_low_bits, np.int32)
        )
        block = block.set_column(col_index, block.schema.names[col_index], lists)
    return block


def _read_arrays(row: dict) -> list[np.ndarray]:
    with task_files.open_file(row["packet"].decode()) as file:
        return next(unpack_arrays([file.read()]))


def _write_indices(indices: np.ndarray, block_row: dict) -> str:
    """Write the indices next to the block's file, so both are deleted together, and return the new path."""
    path = f"{posixpath.dirname(block_row['packet'].decode())}/{task_files.attempt_file_name(block_row['block'], '.places')}"
    with task_files.create(path) as file:
        file.write(*pack_arrays([_split_high_low_bits(indices)]))
    return path


def _read_indices(row: dict) -> np.ndarray:
    return _merge_high_low_bits(*_read_arrays(row), np.intp)


def _split_high_low_bits(values: np.ndarray) -> list[np.ndarray]:
    """Split integers into their high bits, which compress well, and their low 16 bits, which barely compress."""
    high_bits = values >> 16
    return [
        high_bits.astype(np.min_scalar_type(high_bits.max(initial=0))),
        values.astype(np.uint16),
    ]


def _merge_high_low_bits(
    high_bits: np.ndarray, low_bits: np.ndarray, dtype: type
) -> np.ndarray:
    values = np.left_shift(high_bits, 16, dtype=dtype)
    values |= low_bits
    return values
