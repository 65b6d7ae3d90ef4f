"""Token counts for every document prefix, to support truncation and token budget queries without re-encoding."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.corpus import select_id_and_text
from reelcast.llm.prefix_encoding import check_supported, worker_counter
from reelcast.llm.tasks import Batches, map_batches, ship_package, iter_text_batches
from reelcast.llm.tokens import read_definition
from reelcast.llm.words import lengths_to_offsets


def count_prefixes(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_counts`` for each row, without a shuffle.

    ``prefix_counts`` maps each prefix length in characters to the token count of that prefix encoded on its
    own; ``n_tokens`` is its last entry. It is stored as compressed 16-bit deltas and read by the functions
    below. Each special token in a text counts as one token. Null or empty text has no tokens, and rows with
    null or duplicate ids are each counted.
    """
    definition = read_definition(tokenizer_path)
    check_supported(definition)

    def count_tokens(batches: Batches) -> Iterator[list]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in iter_text_batches(batches):
            deltas, offsets = worker_counter(definition).changes(batch["text"])
            blobs = [
                compressor.compress(chunk)
                for chunk in np.split(deltas.astype("<i2", copy=False), offsets[1:-1])
            ]
            yield [
                batch["doc_id"],
                pc.binary_length(batch["text"]),
                np.diff(lengths_to_offsets(deltas)[offsets]),
                blobs,
            ]

    return map_batches(
        select_id_and_text(docs),
        count_tokens,
        "doc_id long, n_bytes long, n_tokens long, prefix_counts binary",
    )


def unpack_counts(blob: bytes) -> np.ndarray:
    """Decode a ``prefix_counts`` value into the token counts for prefixes of 0, 1, 2, ... characters."""
    return lengths_to_offsets(np.frombuffer(zstandard.decompress(blob), "<i2"))


def tokens_in_prefix(prefix_counts: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the whole text if it is shorter."""
    return _query_prefix_counts(
        prefix_counts,
        n_chars,
        lambda counts, length: counts[min(length, len(counts) - 1)],
    )


def longest_prefix_within(prefix_counts: Column | str, budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most ``budget`` tokens."""
    return _query_prefix_counts(
        prefix_counts, budget, lambda counts, limit: np.flatnonzero(counts <= limit)[-1]
    )


def _query_prefix_counts(
    prefix_counts: Column | str,
    limit: Column | int,
    query: Callable[[np.ndarray, int], int],
) -> Column:
    """Apply ``query`` to each row's counts and limit. Null inputs return null; negative limits are clamped to 0."""
    ship_package(SparkSession.active())

    @F.arrow_udf("long")
    def run_query(blobs: pa.Array, limits: pa.Array) -> pa.Array:
        rows = zip(blobs.to_pylist(), limits.to_pylist())
        results = [
            None if None in row else query(unpack_counts(row[0]), max(row[1], 0))
            for row in rows
        ]
        return pa.array(results, pa.int64())

    return run_query(prefix_counts, F.lit(limit).cast("long"))
