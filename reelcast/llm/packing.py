"""Bin-pack tokenized documents into training sequences, splitting only documents longer than one sequence."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.bin_completion import pack_items
from reelcast.llm.corpus import select_id_and_text
from reelcast.llm.tasks import (
    Batches,
    map_batches,
    ship_package,
    choose_task_count,
    iter_text_batches,
)
from reelcast.llm.tokens import ids_as_binary, read_definition, worker_encoder
from reelcast.llm.words import lengths_to_offsets
from reelcast.operators.joins import GroupStatistics
from reelcast.sources.tables import materialize

PIECES_PER_GROUP = 4_096
GROUPS_PER_TASK = 32
MAX_SEARCH_STEPS = 200_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "row_id long, lot long, length long, sequence_id long, offset long, is_emptiest boolean"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Each row has the ``doc_id``, the ``piece`` index, the ``start`` and ``length`` of its tokens in the
    document, and the ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields one
    piece containing only ``end_id``. Rows with a null or duplicate id are processed like any other.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    definition = read_definition(tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Iterator[list]:
        for batch in iter_text_batches(batches):
            ids, doc_offsets = worker_encoder(definition).encode(batch["text"], end_id)
            n_pieces = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]
            piece_offsets = np.append(
                doc_offsets[doc_idx] + piece_idx * capacity, len(ids)
            )
            yield [
                batch["doc_id"].take(doc_idx),
                piece_idx,
                piece_idx * capacity,
                np.diff(piece_offsets),
                ids_as_binary(ids, piece_offsets),
            ]

    return map_batches(select_id_and_text(docs), tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    group_pieces: int = PIECES_PER_GROUP,
    max_steps: int = MAX_SEARCH_STEPS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass
    through, except that the two output columns are overwritten. Pieces are hashed into groups of about
    ``group_pieces``, each a random sample of the lengths, and each group is packed by bin completion within
    one task. The search stops after ``max_steps`` with the best packing found, which is never worse than
    best-fit decreasing. A second pass repacks the least-filled sequence of every group together, so grouping
    loses almost no packing efficiency.

    Length ties are broken by piece hash, so with unique ids the result does not depend on the partitioning.
    Pieces with null or duplicate ids are all placed. Empty input returns no rows.
    """
    ship_package(pieces.sparkSession)
    row_id = F.monotonically_increasing_id().alias("row_id")
    piece_hash = F.xxhash64("doc_id", "piece", "length").alias("lot")
    indexed_pieces = materialize(
        pieces.select(row_id, piece_hash, "length", F.struct("*").alias("row")),
        "pieces",
    )
    first_pass = materialize(
        _pack_groups(indexed_pieces, 0, capacity, group_pieces, max_steps), "places"
    )
    second_pass = _pack_groups(
        first_pass.where("is_emptiest"), 1, capacity, group_pieces, max_steps
    )
    placements = (
        first_pass.where("NOT is_emptiest")
        .union(second_pass)
        .select("row_id", "sequence_id", "offset")
    )
    output_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed_pieces.join(placements, "row_id")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _pack_groups(
    items: DataFrame, pass_index: int, capacity: int, group_pieces: int, max_steps: int
) -> DataFrame:
    """Hash the items into groups and pack each one. Pass 0 assigns even sequence ids and pass 1 odd ones."""
    n_groups = max(math.ceil(items.count() / group_pieces), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("lot", "ascending"), ("row_id", "ascending")])
        sequences = pack_items(group["length"].to_pylist(), capacity, max_steps)
        packed = group.take(np.concatenate(sequences))
        sequence_bounds = lengths_to_offsets([len(sequence) for sequence in sequences])
        sequence_idx = np.repeat(np.arange(len(sequences)), np.diff(sequence_bounds))
        token_offsets = lengths_to_offsets(packed["length"].to_numpy())
        return pa.table(
            {name: packed[name] for name in ("row_id", "lot", "length")}
            | {
                "sequence_id": 2 * (sequence_idx * n_groups + group["group"][0].as_py())
                + pass_index,
                "offset": token_offsets[:-1]
                - token_offsets[sequence_bounds][sequence_idx],
                "is_emptiest": sequence_idx
                == np.argmin(np.diff(token_offsets[sequence_bounds])),
            }
        )

    group_id = F.pmod(F.xxhash64("lot", F.lit(pass_index)), F.lit(n_groups)).alias(
        "group"
    )
    grouped = items.select("row_id", "lot", F.col("length").cast("long"), group_id)
    # Duplicate pieces share a hash and can skew a group. Redistribute the rows of oversized groups by row id.
    oversized_groups = (
        grouped.groupBy("group").count().where(F.col("count") > 2 * group_pieces)
    )
    balanced_group_id = F.nvl2(
        "count", F.pmod(F.xxhash64("row_id"), F.lit(n_groups)), "group"
    )
    balanced = (
        GroupStatistics(oversized_groups, ["group"])
        .attach(grouped)
        .withColumn("group", balanced_group_id)
    )
    n_tasks = choose_task_count(items.sparkSession, n_groups, GROUPS_PER_TASK)
    return (
        balanced.drop("count")
        .repartition(n_tasks, "group")
        .groupBy("group")
        .applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
