"""Tests for chunked tokenization, wavelet shards and prefix counts against the reference tokenizer."""

import json
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from reelcast.llm import jobs, tokens
from reelcast.llm.prefix_encoding import PrefixCounter
from reelcast.llm.token_counts import (
    count_prefixes,
    longest_prefix_within,
    tokens_in_prefix,
)
from reelcast.llm.token_store import TokenStore
from reelcast.llm.wavelet import Shard, WaveletMatrix
from tests.llm.support import (
    BYTE_FILE,
    EDGE_CASE_DOCS,
    WORD_FILE,
    documents,
    encode_with_reference_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u180e\u2003\u3000'rvelsdtmA1.<|>é\u0301ß日😀"]
FRAGMENTS += ["  ", "'re", "the", "<|endoftext|>", "---"]


def generate_edge_case_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)]


@pytest.mark.parametrize("path", [WORD_FILE, BYTE_FILE])
def test_chunked_encoding_matches_reference_when_cache_overflows(path, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 20_000)
    texts = generate_edge_case_texts(4_000) + [text or "" for _, text in EDGE_CASE_DOCS]
    encoder = tokens.Encoder(tokens.read_definition(path))
    actual = []
    for start in range(0, len(texts), 100):
        ids, offsets = encoder.encode(pa.array(texts)[start : start + 100])
        actual += [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
    assert actual == encode_with_reference_tokenizer(path, texts)


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    config = json.loads(Path(BYTE_FILE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        tokens.read_definition(str(tmp_path / "spaced.json"))
    with pytest.raises(ValueError, match="byte-level"):
        count_prefixes(documents(spark, []), WORD_FILE)


@pytest.mark.parametrize(
    ("length", "n_ids"), [(1, 1), (64, 2), (1_000, 50), (70_000, 70_000)]
)
def test_wavelet_queries_match_plain_array(length, n_ids):
    ids = (
        np.random.default_rng(0)
        .integers(0, n_ids, length)
        .astype(np.min_scalar_type(n_ids))
    )
    matrix = Shard.from_bytes(
        Shard(pa.array([7]), np.array([0, length]), WaveletMatrix.of(ids)).to_bytes()
    ).tokens
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    query_ids = [*ids[:20].tolist(), 0, 3, 2**20]
    start, stop = length // 3, length // 2
    assert matrix.count(np.array(query_ids), start, stop).tolist() == [
        ids[start:stop].tolist().count(t) for t in query_ids
    ]
    for token in query_ids:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )


def test_rejects_corrupt_shard():
    content = bytearray(
        Shard(
            pa.array([1]), np.array([0, 9]), WaveletMatrix.of(np.arange(9))
        ).to_bytes()
    )
    content[-6] ^= 1  # Flip a bit to simulate corruption.
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(content))


def test_stored_token_ids_returns_all_documents_in_id_order(
    spark, like_a_cluster, mixed_corpus, mixed_rows
):
    rows = sorted(
        collect_tuples(jobs.stored_token_ids(spark, mixed_corpus)),
        key=lambda row: row[1],
    )
    reference_ids = [
        ids + [2]
        for ids in encode_with_reference_tokenizer(
            WORD_FILE, [text for _, text in mixed_rows]
        )
    ]
    expected = [
        (row[0], len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids in zip(mixed_rows, reference_ids)
    ]
    assert sorted(((doc_id, *rest) for doc_id, _, *rest in rows), key=repr) == sorted(
        expected, key=repr
    )
    doc_ids, starts, lengths, _ = zip(*rows)
    assert doc_ids[:2] == (None, None) and list(doc_ids[2:]) == sorted(doc_ids[2:])
    assert list(starts) == np.cumsum([0, *lengths[:-1]]).tolist()


def test_store_queries_read_only_files_in_manifest(spark, like_a_cluster, tmp_path):
    texts = [generate_text(i, 10 + 40 * (i == 7)) for i in range(60)]
    docs_df = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    TokenStore.write(docs_df, str(tmp_path), WORD_FILE, end_id=2, shard_tokens=100)
    # Simulate a partial file left behind by a failed task.
    (next(tmp_path.glob("*/shards")) / "0000000-00000-lost.wavelet").write_bytes(
        b"half a file"
    )
    store = TokenStore(spark, str(tmp_path))
    assert (
        store.manifest.count() > 10
        and store.manifest.where("n_tokens > 100 AND n_docs > 1").isEmpty()
    )

    reference_ids = encode_with_reference_tokenizer(WORD_FILE, texts)
    token_rows = [
        (doc_id, offset, token)
        for doc_id, ids in enumerate(reference_ids)
        for offset, token in enumerate(ids + [2])
    ]
    positions = [0, 17, 1_000, len(token_rows) - 1]
    assert_rows_equal(
        store.tokens_at([-1, *positions, len(token_rows)]),
        [(pos, token_rows[pos][2]) for pos in positions],
    )
    token = token_rows[17][2]
    occurrences = [
        (pos, doc_id, offset)
        for pos, (doc_id, offset, candidate) in enumerate(token_rows)
        if candidate == token
    ]
    assert_rows_equal(store.occurrences(token), occurrences)
    assert_rows_equal(
        store.count([2, token, 10**6]), [(2, 60), (token, len(occurrences)), (10**6, 0)]
    )


def test_prefix_counts_match_reference_tokenizer():
    texts = generate_edge_case_texts(3_000) + [
        generate_text(1),
        "-" * 300,
        " " * 70 + "x",
        EDGE_CASE_DOCS[5][1],
        EDGE_CASE_DOCS[6][1],
    ]
    deltas, offsets = PrefixCounter(tokens.read_definition(BYTE_FILE)).changes(
        pa.array(texts)
    )
    actual = np.concatenate(
        [np.cumsum(doc_deltas) for doc_deltas in np.split(deltas, offsets[1:-1])]
    )
    prefixes = [text[:end] for text in texts for end in range(1, len(text) + 1)]
    expected = map(len, encode_with_reference_tokenizer(BYTE_FILE, prefixes))
    assert [
        prefix
        for prefix, n, n_expected in zip(prefixes, actual, expected, strict=True)
        if n != n_expected
    ] == []


def test_token_counts_job_matches_reference_tokenizer(spark, mixed_corpus, mixed_rows):
    counts = map(
        len,
        encode_with_reference_tokenizer(BYTE_FILE, [text for _, text in mixed_rows]),
    )
    expected = [
        (doc_id, len((text or "").encode()), n, n > 1024)
        for (doc_id, text), n in zip(mixed_rows, counts)
    ]
    assert_rows_equal(
        jobs.token_counts(spark, mixed_corpus)
        .toArrow()
        .drop_columns("chars_within_limit"),
        expected,
    )


def test_token_budget_queries_handle_non_monotonic_counts(spark):
    text = "The extraordinarily misunderstood café"
    counts = [
        len(ids)
        for ids in encode_with_reference_tokenizer(
            BYTE_FILE, [text[:end] for end in range(len(text) + 1)]
        )
    ]
    assert min(np.diff(counts)) < 0
    counts_df = count_prefixes(
        with_conflicting_columns(documents(spark, [(1, text)])), BYTE_FILE
    )
    queries_df = counts_df.withColumn("amount", F.explode(F.lit([None, *range(45)])))
    query_fns = (tokens_in_prefix, longest_prefix_within)
    result_df = queries_df.select(
        "amount", *(fn("prefix_counts", queries_df.amount) for fn in query_fns)
    )
    expected = [
        (
            n,
            counts[: n + 1][-1],
            max(end for end, count in enumerate(counts) if count <= n),
        )
        for n in range(45)
    ]
    assert_rows_equal(result_df, [(None, None, None), *expected])


def test_duplicate_rows_are_distributed_across_write_tasks(
    spark, like_a_cluster, tmp_path
):
    docs_df = spark.range(0, 1_200, 1, 12).selectExpr(
        "if(id % 2 = 0, 600, id) AS doc_id", "'the same text' AS text"
    )
    store = TokenStore.write(docs_df, str(tmp_path), WORD_FILE, end_id=2)
    assert (
        max(
            n_docs
            for _, n_docs in collect_tuples(
                store.manifest.groupBy("task").sum("n_docs")
            )
        )
        < 300
    )
    ranked_ids = enumerate(sorted(collect_tuples(docs_df.select("doc_id"))))
    assert_rows_equal(
        store.documents().select("doc_id", "start"),
        [(doc_id, 4 * i) for i, (doc_id,) in ranked_ids],
    )
