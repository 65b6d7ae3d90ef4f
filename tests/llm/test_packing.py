"""Tests that bin completion is optimal and packed sequences contain every token exactly once."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from reelcast.llm import jobs
from reelcast.llm.bin_completion import (
    pack_best_fit_decreasing,
    compute_bin_lower_bound,
    pack_items,
)
from reelcast.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tests.llm.support import (
    WORD_FILE,
    documents,
    encode_with_reference_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_tuples


def optimal_bin_count(sizes, capacity):
    """Return the optimal bin count using bitmask DP, minimizing (bin count, last bin load) for each subset."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(sizes)):
        transitions = (
            (best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for (n, load), size in transitions
            )
        )
    return best[-1][0]


def count_valid_sequences(packed_df, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_bin_completion_is_optimal_and_improves_on_best_fit():
    rng, n_improved = random.Random(0), 0
    for _ in range(400):
        sizes = [rng.randint(rng.choice([2, 8]), 22) for _ in range(rng.randint(1, 10))]
        bins = pack_items(sizes, 40, max_steps=10**6)
        assert sorted(sum(bins, [])) == list(range(len(sizes)))
        assert all(sum(sizes[item] for item in items) <= 40 for items in bins)
        assert (
            compute_bin_lower_bound(sizes, 40)
            <= len(bins)
            == optimal_bin_count(sizes, 40)
        )
        n_improved += len(bins) < len(pack_best_fit_decreasing(sizes, 40))
    assert n_improved > 3


def test_zero_step_budget_returns_initial_solution():
    sizes = [5, 4, 3, 3, 3, 2]
    assert (
        len(pack_items(sizes, 10, max_steps=0)),
        len(pack_items(sizes, 10, max_steps=100)),
    ) == (3, 2)
    with pytest.raises(ValueError):
        pack_items([11], 10, max_steps=0)


def test_job_splits_only_long_documents_and_minimizes_sequence_count(
    spark, mixed_corpus, mixed_rows
):
    expected = []
    for (doc_id, _), ids in zip(
        mixed_rows,
        encode_with_reference_tokenizer(WORD_FILE, [text for _, text in mixed_rows]),
    ):
        for piece, start in enumerate(range(0, len(ids) + 1, 4096)):
            piece_tokens = np.array((ids + [1])[start : start + 4096], "<u4")
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    packed_df = jobs.packed_sequences(spark, mixed_corpus)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert count_valid_sequences(packed_df, 4096) == math.ceil(
        sum(row[3] for row in expected) / 4096
    )


def test_grouped_packing_beats_global_best_fit_regardless_of_partitioning(
    spark, like_a_cluster
):
    rng = random.Random(1)
    rows = [(i, 0, 30 if i % 3 == 0 else rng.randint(1, 60)) for i in range(3_000)]
    pieces_df = make_df(spark, rows, "doc_id bigint, piece int, length bigint")
    packed_df = pack_pieces(pieces_df, 100, group_pieces=200)
    assert count_valid_sequences(packed_df, 100) < len(
        pack_best_fit_decreasing([row[2] for row in rows], 100)
    )
    assert_rows_equal(
        pack_pieces(pieces_df.repartition(5), 100, group_pieces=200),
        collect_tuples(packed_df),
    )


def test_duplicate_pieces_are_distributed_across_groups(spark):
    rows = [(None, 0, 60)] * 1_000 + [(i, 0, 20) for i in range(2_000)]
    packed_df = pack_pieces(
        make_df(spark, rows, "doc_id bigint, piece int, length bigint"),
        100,
        group_pieces=300,
    )
    # If all large pieces were in one group, few small ones could fill the gaps, requiring over 1,300 sequences.
    assert packed_df.count() == 3_000 and count_valid_sequences(packed_df, 100) < 1_050


def test_document_tokens_round_trip_through_assembled_sequences(spark):
    texts = [generate_text(i, i) for i in range(12)]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, list(enumerate(texts)))),
        WORD_FILE,
        64,
        end_id=1,
    )
    tokens_by_doc = {}
    for _, ids, doc_ids, offsets in collect_tuples(
        assemble_sequences(pack_pieces(pieces_df, 64))
    ):
        tokens_by_doc |= zip(
            doc_ids,
            (
                tokens.tolist()
                for tokens in np.split(np.frombuffer(ids, "<u4"), offsets[1:])
            ),
        )
    assert tokens_by_doc == {
        i: ids + [1]
        for i, ids in enumerate(encode_with_reference_tokenizer(WORD_FILE, texts))
    }
