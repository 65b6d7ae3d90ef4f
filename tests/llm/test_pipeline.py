"""Tests that each pipeline stage applies its decisions and every job handles an empty corpus."""

import zlib

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.udf import UserDefinedFunction

import corpus_pipeline
from reelcast.llm import jobs
from reelcast.llm.corpus import document_key, read_table, apply_decisions
from reelcast.llm.packing import assemble_sequences
from reelcast.sources.tables import VersionedTable, materialize
from tests.llm.support import (
    EDGE_CASE_DOCS,
    WORD_FILE,
    documents,
    encode_with_reference_tokenizer,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_tuples

BENCHMARK_ITEM = generate_text(100, 20)
# The email address is synthetic.
INPUT_DOCS = [
    (1, generate_text(1)),
    (2, "too short"),
    (3, generate_text(1).upper().lower() + "\n"),
    (
        4,
        f"{generate_text(4)} {BENCHMARK_ITEM.replace(BENCHMARK_ITEM.split()[9], 'changed')} {generate_text(5)}",
    ),
    (5, f"{generate_text(6)} someone@example.org"),
    (6, generate_text(7, 2_000)),
]
EXPECTED_CLEAN_DOCS = [
    (1, generate_text(1)),
    (5, f"{generate_text(6)} [EMAIL]"),
    (6, generate_text(7, 2_000)),
]

NATIVE_JOBS = [jobs.personal_data_spans, jobs.shuffled_shards, jobs.benchmark_overlaps]
OTHER_JOBS = [
    jobs.near_duplicates,
    jobs.stored_token_ids,
    jobs.language_model_scores,
    jobs.quality_verdicts,
    jobs.packed_sequences,
    jobs.token_counts,
    corpus_pipeline.run,
]


def test_pipeline_packs_only_clean_masked_documents(spark, tmp_path):
    expected = [
        (doc_id, zlib.crc32(np.array((ids + [1])[start : start + 4096], "<u4")))
        for (doc_id, _), ids in zip(
            EXPECTED_CLEAN_DOCS,
            encode_with_reference_tokenizer(
                WORD_FILE, [text for _, text in EXPECTED_CLEAN_DOCS]
            ),
        )
        for start in range(0, len(ids) + 1, 4096)
    ]
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, INPUT_DOCS, [(0, BENCHMARK_ITEM)]),
        f"{tmp_path}/out",
    )
    assert_rows_equal(packed_df.select("doc_id", "ids_crc32"), expected)
    assert_rows_equal(
        VersionedTable(spark, f"{tmp_path}/out/pii").read().select("doc_id", "text"),
        EXPECTED_CLEAN_DOCS,
    )


def test_packing_stage_output_includes_token_ids(spark):
    packed_df = corpus_pipeline.pack_into_sequences(
        spark, documents(spark, EXPECTED_CLEAN_DOCS[:2]), ""
    )
    tokens_by_doc = dict(
        zip(
            [1, 5],
            encode_with_reference_tokenizer(
                WORD_FILE, [text for _, text in EXPECTED_CLEAN_DOCS[:2]]
            ),
        )
    )
    sequences = assemble_sequences(packed_df).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == [1, 5]
    for row in sequences:
        assert np.frombuffer(row.ids, "<u4").tolist() == [
            token for doc_id in row.doc_ids for token in [*tokens_by_doc[doc_id], 1]
        ]


def test_all_stages_handle_edge_cases_and_conflicting_columns(
    spark, like_a_cluster, tmp_path
):
    data_dir = write_corpus(
        tmp_path,
        EDGE_CASE_DOCS + [(doc_id + 100, text) for doc_id, text in INPUT_DOCS],
        [(0, BENCHMARK_ITEM)],
    )
    docs = with_conflicting_columns(read_table(spark, data_dir, "documents")).drop(
        "odd.name"
    )
    *cleaned_dfs, packed_df = (
        materialize(stage(spark, docs, data_dir), name)
        for name, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs.dtypes for df in cleaned_dfs)
    assert [df.count() for df in cleaned_dfs] == [12, 17, 22, 23]
    assert collect_tuples(
        cleaned_dfs[-1].exceptAll(docs).select("doc_id", "n_chars")
    ) == [(105, len(EXPECTED_CLEAN_DOCS[1][1]))]
    assert packed_df.where("piece = 0").count() == 23


@pytest.mark.parametrize(
    ("max_keys", "most_revised"),
    [(100, 12), (0, 1_000)],
    ids=["filtered", "too many keys"],
)
def test_apply_decisions_prefilters_documents_before_shuffle(
    spark, monkeypatch, max_keys, most_revised
):
    monkeypatch.setattr("reelcast.llm.corpus.MAX_USEFUL_KEYS", max_keys)
    docs = documents(spark, [(i, "text") for i in range(1_000)])
    decisions_df = docs.where("doc_id < 10").select(document_key())

    def drop_flagged(candidates_df):
        assert 10 <= candidates_df.count() <= most_revised
        return candidates_df.join(decisions_df, "key", "left_anti")

    assert_rows_equal(
        apply_decisions(docs, decisions_df, drop_flagged),
        [(i, "text") for i in range(10, 1_000)],
    )


@pytest.mark.parametrize("job", OTHER_JOBS)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("job", NATIVE_JOBS)
def test_native_jobs_handle_empty_corpus_without_python_workers(
    spark, empty_corpus, monkeypatch, job
):
    for name in ("mapInArrow", "mapInPandas", "rdd"):
        monkeypatch.setattr(DataFrame, name, None)
    monkeypatch.setattr(UserDefinedFunction, "__call__", None)
    monkeypatch.setattr(spark, "createDataFrame", None)
    assert job(spark, empty_corpus).collect() == []
