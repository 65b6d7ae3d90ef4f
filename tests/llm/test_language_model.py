"""Tests that the language model is normalized, adapts online, and beats a unigram baseline on held-out text."""

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from itertools import product

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from reelcast.llm import context_mixing, jobs, jobs_sql
from reelcast.llm.context_mixing import (
    Code,
    Predictors,
    aggregate_pair_counts,
    deduplicate_pairs,
    compute_escape_shares,
)
from reelcast.llm.count_trees import PATH_BITS, CountTrees, build_count_trees
from reelcast.llm.language_model import END_TOKEN, Alphabet, LanguageModel
from reelcast.llm.pair_packets import pack_pairs, unpack_pairs
from reelcast.sources.scratch import SHUFFLE_CLEANUP_SETTING
from tests.llm.support import EDGE_CASE_DOCS, documents, with_conflicting_columns
from tests.support import assert_rows_equal, get_sample_data_dir, collect_tuples

N_SYMBOLS = 61


def generate_markov_sequence(seed, length):
    """Generate a first-order Markov sequence in which each symbol usually determines the next."""
    rng, symbols = random.Random(seed), [0]
    while len(symbols) < length:
        likely_next = (7 * symbols[-1] + 1) % N_SYMBOLS
        symbols.append(likely_next if rng.random() < 0.8 else rng.randrange(N_SYMBOLS))
    return symbols


@pytest.fixture(scope="module")
def log_probability():
    predictors = Predictors.of(np.bincount(generate_markov_sequence(0, 20_000)) + 0.5)
    train_pairs = predictors.pairs(
        np.array(generate_markov_sequence(0, 20_000)), np.array([0, 20_000])
    )

    def score_docs(docs):
        symbols = np.concatenate(docs)
        offsets = np.cumsum([0, *map(len, docs)])
        pairs, inverse = deduplicate_pairs(
            np.hstack([train_pairs, predictors.pairs(symbols, offsets)])
        )
        train_indices, query_indices = np.split(inverse, [train_pairs.shape[1]])
        evidence = predictors.evidence(
            pairs, np.bincount(train_indices, minlength=pairs.shape[1])
        )
        return predictors.log_probabilities(evidence, query_indices, symbols, offsets)

    return score_docs


@pytest.mark.parametrize("length", [1, 7, 100])
def test_continuation_probabilities_sum_to_one(log_probability, length):
    prefix = generate_markov_sequence(1, length)
    prefix_log_prob, *extended_log_probs = log_probability(
        [
            prefix,
            *([*prefix, *suffix] for suffix in product(range(N_SYMBOLS), repeat=2)),
        ]
    )
    assert np.exp(extended_log_probs - prefix_log_prob).sum() == pytest.approx(
        1, abs=1e-3
    )


def test_mixer_downweights_unreliable_contexts(log_probability):
    noise = random.Random(2).choices(range(N_SYMBOLS), k=4_000)
    chunked_log_prob = log_probability(
        [noise[start : start + 8] for start in range(0, 4_000, 8)]
    ).sum()
    assert (
        log_probability([generate_markov_sequence(3, 4_000)])[0]
        > 0.5 * log_probability([noise])[0]
        > 0.5 * 0.9 * chunked_log_prob
    )


def test_huffman_codes_fit_in_machine_word_with_skewed_weights():
    code = Code.huffman(1.1 ** -np.arange(5_000))
    assert (
        code.lengths.max() < 16 and len(set(zip(code.nibbles, code.lengths))) == 5_000
    )


def test_job_matches_sql_baseline_and_beats_it_on_held_out_text(spark):
    data_dir = get_sample_data_dir("sf0.01")
    scores = jobs.language_model_scores(spark, data_dir).toArrow()
    held_out = scores.filter(scores["held_out"])
    expected_ids = [
        doc_id
        for doc_id in scores["doc_id"].to_pylist()
        if zlib.crc32(b"%d" % doc_id) % 5 == 1
    ]
    assert held_out["doc_id"].to_pylist() == expected_ids
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        conn.register("held_out", pa.table({"doc_id": expected_ids}))
        expected = pa.table(conn.sql(jobs_sql.UNIGRAM_SCORES))
    assert_rows_equal(scores.select(expected.column_names), collect_tuples(expected))
    assert (
        np.mean(held_out["score"].to_numpy() > held_out["base_score"].to_numpy()) > 0.9
    )


def test_base_score_matches_reference_for_edge_cases_and_rare_tokens(
    spark, like_a_cluster
):
    tokenized_docs = [
        [*(text or "").encode().lower().split(), b""] for _, text in EDGE_CASE_DOCS
    ]
    counts = Counter(token for tokens in tokenized_docs[:10] for token in tokens)
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            sum(math.log10((counts[t] + 0.5) / total) for t in tokens),
        )
        for (doc_id, _), tokens in zip(EDGE_CASE_DOCS, tokenized_docs)
    ]
    model = LanguageModel.fit(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS[:10])), max_symbols=3
    )
    scores_df = model.score(with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)))
    assert_rows_equal(
        scores_df.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    assert all(
        score < 0 < bits < math.inf
        for score, bits in collect_tuples(scores_df.select("score", "bits_per_byte"))
    )


def test_shuffled_and_unknown_words_score_worse_regardless_of_partitioning(spark):
    def to_text(symbols):
        return " ".join(f"word{symbol}" for symbol in symbols)

    train_df = documents(
        spark, [(i, to_text(generate_markov_sequence(i, 200))) for i in range(100)]
    )
    fluent = generate_markov_sequence(-999, 200)
    texts = [
        to_text(fluent),
        to_text(random.Random(0).sample(fluent, 200)),
        to_text(range(100, 300)),
    ]
    eval_df = documents(spark, list(enumerate(texts)))
    scores = sorted(collect_tuples(LanguageModel.fit(train_df).score(eval_df)))
    assert 2 * scores[0][-1] < scores[1][-1] < 8 < scores[2][-1]
    assert_rows_equal(
        LanguageModel.fit(train_df.repartition(7)).score(eval_df.repartition(3)), scores
    )


def test_held_out_gain_is_robust_to_unrelated_training_text(spark):
    rng = random.Random(0)
    phrases = [f"left{i} right{i}" for i in range(2_000)]
    related = [" ".join(rng.sample(phrases, len(phrases))) for _ in range(5)]
    unrelated = [
        " ".join(f"n{rng.randrange(20_000)}" for _ in range(5_000)) for _ in range(400)
    ]
    matched_df = documents(spark, list(enumerate(phrases)))

    def compute_gain(texts):
        scores_df = LanguageModel.fit(documents(spark, list(enumerate(texts)))).score(
            matched_df.union(mismatched_df)
        )
        scores_by_id = dict(collect_tuples(scores_df.select("doc_id", "score")))
        return np.mean([scores_by_id[i] - scores_by_id[-1 - i] for i in range(2_000)])

    mismatched_df = documents(
        spark, [(-1 - i, f"left{i} right{(i + 1_000) % 2_000}") for i in range(2_000)]
    )
    assert compute_gain(related + unrelated) > 0.9 * compute_gain(related) > 0.5


def test_out_of_vocabulary_words_work_as_context_and_target(spark):
    train_df = documents(
        spark, [(i, f"left{i % 20} right{i % 20}") for i in range(1_000)]
    )
    eval_df = documents(spark, [(0, "left3 right3"), (1, "left3 right4")])
    scores = dict(
        collect_tuples(
            LanguageModel.fit(train_df, max_symbols=1)
            .score(eval_df)
            .select("doc_id", "score")
        )
    )
    assert scores[0] > scores[1] + 1


def test_escape_shares_sum_to_one():
    predictors = Predictors.of(np.ones(2))
    hashes = np.random.default_rng(0).integers(2**64, size=61, dtype=np.uint64)
    words = np.array(
        generate_markov_sequence(0, 3_000)
        + [word for last in range(N_SYMBOLS) for word in (0, 1, last)]
    )
    all_pairs = predictors.pairs(
        np.ones(len(words), int), np.r_[0, 3_000 : len(words) + 1 : 3], hashes[words]
    )
    pairs, inverse = deduplicate_pairs(all_pairs)
    counts = np.bincount(
        inverse.reshape(3, -1)[:, :3_000].ravel(), minlength=pairs.shape[1]
    )
    word_shares, backoff_shares = compute_escape_shares(
        predictors.evidence(pairs, counts), inverse, np.arange(3_002, len(words), 3)
    )
    assert (word_shares + backoff_shares / N_SYMBOLS).sum() == pytest.approx(
        1
    ) and word_shares.argmax() == 8


def test_scores_are_independent_of_shard_count(spark, monkeypatch):
    docs = documents(
        spark,
        [(i, " ".join(map(str, generate_markov_sequence(i, 100)))) for i in range(30)],
    )
    expected = collect_tuples(
        LanguageModel.fit(docs.where("doc_id < 20"), max_symbols=30).score(docs)
    )
    monkeypatch.setattr("reelcast.llm.context_counts.PAIRS_PER_SHARD", 16)
    assert_rows_equal(
        LanguageModel.fit(docs.where("doc_id < 20"), max_symbols=30).score(docs),
        expected,
    )


def test_scores_are_independent_of_wave_count(spark, monkeypatch):
    docs = documents(
        spark,
        [(i, " ".join(map(str, generate_markov_sequence(i, 100)))) for i in range(30)],
    ).repartition(5)
    model = LanguageModel.fit(docs.where("doc_id < 20"), 30)
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    expected = collect_tuples(model.score(docs))
    monkeypatch.setattr("reelcast.llm.context_counts.MIN_WAVE_BYTES", 1)
    assert_rows_equal(model.score(docs), expected)
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting


def test_scratch_disk_usage_is_bounded_relative_to_input_size(
    spark, tmp_path, monkeypatch
):
    # Synthetic vocabulary with a long tail: a few frequent words and many rare ones.
    word_ids_by_doc = (
        (30_000 ** np.random.default_rng(0).random((2_000, 500))).astype(int).tolist()
    )
    texts = [
        " ".join(f"word{word_id}" for word_id in word_ids)
        for word_ids in word_ids_by_doc
    ]
    documents(spark, list(enumerate(texts))).repartition(8).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    monkeypatch.setattr("reelcast.llm.context_counts.MIN_WAVE_BYTES", 1, raising=False)
    scratch_dirs = [
        tmp_path,
        *spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs(),
    ]

    def iter_file_sizes():
        for parent, _, names in (
            entry for directory in scratch_dirs for entry in os.walk(directory)
        ):
            for name in names:
                with suppress(FileNotFoundError):
                    yield (parent, name), os.path.getsize(f"{parent}/{name}")

    existing_files = dict(iter_file_sizes())
    peak_bytes = 0
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            lambda: collect_tuples(LanguageModel.fit(docs).score(docs))
        )
        while wait([future], timeout=0.1).not_done:
            peak_bytes = max(
                peak_bytes,
                sum(
                    size
                    for path, size in iter_file_sizes()
                    if path not in existing_files
                ),
            )
    assert len(future.result()) == len(texts) and 0 < peak_bytes < 4 * sum(
        map(len, texts)
    )


def test_pairs_with_equal_high_bits_are_sorted_and_packed_losslessly():
    rng = np.random.default_rng(0)
    values = rng.integers(2**64, size=6, dtype=np.uint64)
    values = np.concatenate(
        [values, values ^ 1, values ^ 2**39, np.array([0, 1, 2**64 - 1], np.uint64)]
    )
    all_pairs = rng.choice(values, (2, 1_000))
    pairs, inverse = deduplicate_pairs(all_pairs)
    assert np.array_equal(pairs, np.unique(all_pairs, axis=1)) and np.array_equal(
        pairs[:, inverse], all_pairs
    )

    counts = rng.choice([0, 1, 62, 63, 64, 2**40], pairs.shape[1])
    unpacked_pairs, unpacked_counts = unpack_pairs(
        pack_pairs(pairs, counts, [0, 1, 7, 200])
    )
    assert np.array_equal(unpacked_pairs, pairs) and np.array_equal(
        unpacked_counts, counts
    )


def test_fit_scans_input_once_for_tokens_and_once_for_contexts(spark):
    docs = documents(
        spark,
        [(i, " ".join(map(str, generate_markov_sequence(i, 100)))) for i in range(30)],
    )
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    LanguageModel.fit(docs.mapInArrow(count_rows, docs.schema))
    assert n_rows_read.value == 2 * 30


def test_lookup_does_not_scan_all_words_in_context():
    predictors = Predictors.of(np.ones(100_000))
    symbols = np.arange(200_000) // 2 * (np.arange(200_000) % 2)
    pair_counts = aggregate_pair_counts(
        predictors.pairs(symbols, np.array([0, len(symbols)]))
    )
    lookup = predictors.answerer(predictors.summarize(*pair_counts))
    query_pairs, _ = deduplicate_pairs(
        predictors.pairs(np.array([0, 7]), np.array([0, 2]))
    )
    expected = lookup(query_pairs).values
    tracemalloc.start()
    try:
        values, (_, peak_bytes) = (
            lookup(query_pairs).values,
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert len(values) and np.array_equal(values, expected) and peak_bytes < 100_000


@pytest.mark.parametrize("largest", [1, 255, 2**40])
def test_count_trees_match_brute_force_prefix_counts(largest):
    rng = np.random.default_rng(0)
    predictors = Predictors.of(1.1 ** -np.arange(300))
    sizes = [1] * 20 + [2, 3, 10, 200]
    ranks = np.concatenate(
        [np.sort(rng.choice(300, size, replace=False)) for size in sizes]
    )
    contexts = np.repeat(np.arange(len(sizes), dtype=np.uint64) * 2 + 1, sizes)
    counts = rng.choice([1, min(254, largest), largest], len(ranks))
    trees = CountTrees.of(
        build_count_trees(
            contexts, predictors.paths[ranks], predictors.lengths[ranks], counts
        )
    )
    assert (trees.roots(np.arange(len(sizes) + 1, dtype=np.uint64) * 2) == -1).all()

    for context in np.unique(contexts):
        context_ranks, context_counts = (
            ranks[contexts == context],
            counts[contexts == context],
        )
        path_diffs, pending = predictors.paths[:, None] ^ predictors.paths[
            context_ranks
        ], np.arange(300)
        steps = trees.walk(
            trees.roots(np.full(300, context)), predictors.paths, predictors.lengths
        )
        for depth, (singletons, active, _, runs, actual) in enumerate(steps):
            expected = np.array(
                [
                    (path_diffs >> PATH_BITS - 4 * depth - bits == 0) @ context_counts
                    for bits in range(5)
                ]
            )
            assert sorted([*singletons, *active]) == list(pending) and np.array_equal(
                actual[:, runs], expected[:, active]
            )
            assert (expected[:, singletons] == 1).all() and np.isin(
                singletons, context_ranks
            ).all()
            pending = active[
                (expected[4, active] > 0) & (predictors.lengths[active] > depth + 1)
            ]
        assert not len(pending)


def make_alphabet(tokens):
    return Alphabet(
        pa.array(tokens, pa.string()),
        np.ones(len(tokens)),
        Predictors.of(np.ones(len(tokens) + 1)),
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_encode_does_not_scan_entire_alphabet():
    alphabet = make_alphabet([END_TOKEN, *map(str, range(1, 100_000))])
    batch = pa.record_batch({"text": ["7 new 99999"]})
    assert alphabet.encode(batch)["symbols"].to_pylist() == [[7, 100_000, 99_999, 0]]
    assert measure_peak_memory(lambda: alphabet.encode(batch)) < 50_000


def test_deduplicate_pairs_copies_input_only_once():
    pairs = np.random.default_rng(0).integers(2**64, size=(2, 500_000), dtype=np.uint64)
    assert measure_peak_memory(lambda: deduplicate_pairs(pairs)) < 2.5 * pairs.nbytes


@pytest.mark.parametrize("known", [slice(0), slice(0, None, 2), slice(1, None, 2)])
def test_encode_matches_per_word_lookup(known):
    # Synthetic words that differ only in length or trailing bytes.
    words = [
        END_TOKEN,
        *(
            "a" * n + suffix
            for n in range(20)
            for suffix in ("a", "b", "\0", "\x08", "\x0e", "é", "\xa0")
        ),
    ]
    tokens, rng = words[known], random.Random(0)
    texts = [
        "".join(word + rng.choice(" \t\n\v\f\r") for word in words),
        "",
        "  AB\r\n\nb",
        " ",
        "a",
        "",
    ]
    for batch_texts in (texts, texts[1:], texts[1:2], texts[3:4]):
        encoded = make_alphabet(tokens).encode(
            pa.record_batch({"text": ["left out", *batch_texts]})[1:]
        )
        for text, row in zip(batch_texts, encoded.to_pylist(), strict=True):
            expected_words = [
                *map(bytes.decode, text.encode().lower().split()),
                END_TOKEN,
            ]
            assert row["symbols"] == [
                [*tokens, word].index(word) for word in expected_words
            ]
            assert row["rare"] == [
                word for word in expected_words if word not in tokens
            ]


def test_quantized_log_odds_match_double_precision_reference():
    rng = np.random.default_rng(0)
    counts = np.sort(rng.integers(1_000, size=(5, 1_000_000)), axis=0)[::-1]
    prior_counts = rng.uniform(0.01, 16, (8, 1_000_000)).astype(np.float32)
    odds = (1 + counts[1:] / prior_counts[:4]) / (
        1 - np.diff(counts, axis=0) / prior_counts[4:]
    )
    expected_steps = np.rint(
        np.log(odds.astype(np.float32)) * context_mixing.STEPS_PER_NAT
    ).clip(-127, 127)
    assert np.array_equal(
        context_mixing._quantize_count_odds(counts, prior_counts).view(np.int8),
        expected_steps.T.ravel(),
    )


def test_mixed_length_batch_scores_match_individual_scores(log_probability):
    docs = [
        generate_markov_sequence(length, length)
        for length in (40_000, 1, 9, 16, 17, 130, 255, 10)
    ]
    assert log_probability(docs).tolist() == [log_probability([doc])[0] for doc in docs]


def test_fit_and_score_preserve_arrow_batch_size_config(spark):
    docs = documents(spark, [(0, "a b a")])
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    LanguageModel.fit(docs).score(docs)
    assert spark.conf.get(conf_key) == spark.newSession().conf.get(conf_key)
