"""Tests that spaced-seed matching finds exactly the same overlaps as a brute-force search of all alignments."""

import random
from itertools import combinations

import pytest
import regex

from reelcast.llm import decontamination, jobs
from reelcast.llm.decontamination import (
    TOKEN,
    SeedFamily,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.support import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_tuples


def tokenize(text):
    return regex.findall(TOKEN, (text or "").lower())


def reference_overlaps(doc, item):
    for offset in {
        doc_pos - item_pos
        for doc_pos, doc_token in enumerate(doc)
        for item_pos, item_token in enumerate(item)
        if doc_token == item_token
    }:
        aligned = dict(enumerate(doc, -offset))
        matches = [pos for pos, token in enumerate(item) if aligned.get(pos) == token]
        windows = (
            [pos for pos in matches if start <= pos < start + 13] for start in matches
        )
        min_matches = {8: 7, 9: 7, 10: 8, 11: 9}.get(len(item), min(10, len(item)))
        if matching_windows := [
            window for window in windows if len(window) >= min_matches
        ]:
            first = matching_windows[0][0]
            last = matching_windows[-1][-1]
            yield first + offset, first, last + 1 - first, max(
                map(len, matching_windows)
            )


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, "item_id bigint, text string")


def reference_corpus_overlaps(docs, items):
    return [
        (doc_id, item_id, *overlap)
        for doc_id, text in docs
        for item_id, item in items
        for overlap in reference_overlaps(tokenize(text), tokenize(item))
    ]


@pytest.mark.parametrize(
    "max_partners",
    [decontamination.MAX_PLAIN_PARTNERS, 0],
    ids=["plain seeds", "longer seeds"],
)
def test_overlaps_match_brute_force_reference(
    spark, like_a_cluster, monkeypatch, max_partners
):
    monkeypatch.setattr(decontamination, "MAX_PLAIN_PARTNERS", max_partners)
    rng = random.Random(0)
    items = [(i, generate_text(1_000 + i, 6 + i)) for i in range(25)]
    docs = []
    for doc_id in range(400):
        substitution_rate = rng.choice([0, 0.1, 0.25, 0.4])
        passage = [
            "other" if rng.random() < substitution_rate else word
            for word in rng.choice(items)[1].split()
        ]
        quoted = ", ".join(passage[rng.choice([0, 0, 3]) :]).title()
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 4)} {quoted}\n{generate_text(-doc_id - 500, doc_id % 3)}",
            )
        )
    expected = reference_corpus_overlaps(docs, items)
    assert {row[-1] for row in expected} == {6, 7, 8, 9, 10, 11, 12, 13}
    assert_rows_equal(
        find_overlaps(documents(spark, docs), make_benchmark_df(spark, items)), expected
    )


@pytest.mark.parametrize(
    "max_partners",
    [decontamination.MAX_PLAIN_PARTNERS, 0],
    ids=["plain seeds", "longer seeds"],
)
def test_short_items_match_exactly_or_within_substitution_limit(
    spark, monkeypatch, max_partners
):
    monkeypatch.setattr(decontamination, "MAX_PLAIN_PARTNERS", max_partners)
    items = [
        (length, " ".join(f"w{length}x{pos}" for pos in range(length)))
        for length in range(1, 13)
    ]
    docs, clean_docs = [], []
    for length, item in items:
        max_substitutions = {8: 1, 9: 2, 10: 2, 11: 2, 12: 2}.get(length, 0)
        for substituted in (
            positions
            for count in range(max_substitutions + 2)
            for positions in combinations(range(length), count)
        ):
            words = [
                "other" if pos in substituted else word
                for pos, word in enumerate(item.split())
            ]
            docs.append((len(docs), " ".join(["before"] * (len(docs) % 2) + words)))
            if len(substituted) > max_substitutions:
                clean_docs.append(docs[-1])
    assert_rows_equal(
        drop_contaminated(documents(spark, docs), make_benchmark_df(spark, items)),
        clean_docs,
    )


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    original_verify = decontamination._verified
    hit_counts = []

    def count_and_verify(hits, family):
        hit_counts.append(hits.count())
        return original_verify(hits, family)

    monkeypatch.setattr(decontamination, "_verified", count_and_verify)
    phrase = "which of the following statements is true"
    items = [
        (i, f"{generate_text(i, 3)} {phrase} {generate_text(1_000 + i, 9)}")
        for i in range(100)
    ]
    docs = [
        (i, f"{generate_text(2_000 + i, 9)} {phrase} {generate_text(3_000 + i, 9)}")
        for i in range(100)
    ]
    docs += [
        (100, items[5][1]),
        (101, items[6][1].replace(items[6][1].split()[11], "other")),
    ]
    expected = reference_corpus_overlaps(docs, items)
    assert_rows_equal(
        find_overlaps(documents(spark, docs), make_benchmark_df(spark, items)), expected
    )
    assert [row[:2] for row in expected] == [(100, 5), (101, 6)]
    assert hit_counts[0] < len(docs) * len(items) / 5


def test_job_finds_documents_containing_benchmark_items(
    spark, mixed_corpus, mixed_rows
):
    items = [
        (item_id, " ".join(tokenize(text)))
        for item_id, text in read_sample_rows("benchmark", ["item_id", "text"])
    ]
    texts = [(doc_id, " ".join(tokenize(text))) for doc_id, text in mixed_rows]
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    assert (
        set(
            collect_tuples(
                jobs.benchmark_overlaps(spark, mixed_corpus).select("doc_id", "item_id")
            )
        )
        == expected
        != set()
    )


def test_drops_contaminated_rows_by_text_not_doc_id(spark):
    item = generate_text(1, 20)
    clean_docs = [
        (1, generate_text(2)),
        (1, generate_text(2)),
        (None, generate_text(3)),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_docs, (1, item), (None, f"{item} " * 500)])
    )
    result = drop_contaminated(
        docs, make_benchmark_df(spark, [(None, item), (None, item), (2, None), (3, "")])
    )
    assert result.dtypes == docs.dtypes
    assert_rows_equal(result.select("doc_id", "text"), clean_docs)
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 7


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SeedFamily(masks=("11111",))
