"""Tests for PII detection, pattern bootstrapping and masking. All identifiers are synthetic."""

import hashlib
import random
import re

import pytest

from reelcast.llm import jobs
from reelcast.llm.personal_data import BootstrapConfig, PersonalData
from tests.llm.support import documents, with_conflicting_columns, write_corpus
from tests.support import assert_rows_equal, make_df, collect_tuples

REFERENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = (
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def test_detected_spans_match_reference_regexes(spark, tmp_path, mixed_rows):
    rng = random.Random(0)
    fragments = [*"..  --@+()_%a1😀é\n", "x@y.org", "10.0.0.255", "256", "007"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-0199"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(1_500)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 30_000,
        "a@b" + ".c" * 20_000,
        "me@example.org 😀 " * 3_000,
        "+1" + " " * 9_000,
    ]
    rows = mixed_rows + list(enumerate(texts, 1_000))
    rows += [(None, "a@b.c"), (None, " 1.2.3.4"), (5, "a@b.c"), (5, "a@b.c")]
    expected, spans_by_digest = [], {}
    for doc_id, text in rows:
        spans = reference_pii_spans(text or "")
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        digest = hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        spans_by_digest[digest] = formatted_spans
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_PII_PATTERNS
                ),
                digest,
            )
        )
    result = jobs.personal_data_spans(spark, write_corpus(tmp_path, rows)).toArrow()
    assert_rows_equal(result.drop_columns("spans"), expected)
    for *_, digest, spans in collect_tuples(result):
        assert [
            span for span in spans.split(",") if span in spans_by_digest[digest]
        ] == spans_by_digest[digest]


def test_bootstrapping_discovers_unseen_formats_from_seeds(spark, like_a_cluster):
    def format_local_phone(number):
        return f"0555 01{number:02d} 77"

    texts = [f"Please ring +44 555 0100 {number:03d} soon" for number in range(120)]
    texts += [f"Please ring {format_local_phone(number)} soon" for number in range(20)]
    # This context contains no seeds, so it can only be learned from numbers discovered via the first context.
    texts += [
        f"Our fax {format_local_phone(number)} works" for number in [*range(20), 99]
    ]
    texts += [f"See invoice 2024-{number:04d} below" for number in range(30)]
    texts += ["See invoice +44 555 0100 001 below"] * 99
    docs = documents(spark, list(enumerate(texts)))

    def get_discovered_values(pii):
        spans = collect_tuples(
            pii.spans.where("is_discovered").select(
                "key.doc_id", "kind", "start", "end"
            )
        )
        return {(kind, texts[doc_id][start:end]) for doc_id, kind, start, end in spans}

    pii = PersonalData.find(docs)
    assert get_discovered_values(pii) == {
        ("phone", format_local_phone(number)) for number in [*range(20), 99]
    }
    scores = dict(collect_tuples(pii.patterns.select("pattern", "score")))
    assert scores["ring _"] > scores["fax _"] and "invoice _" not in scores
    assert ("phone", format_local_phone(99)) not in get_discovered_values(
        PersonalData.find(docs, settings=BootstrapConfig(max_iterations=1))
    )


def test_bootstrapping_converges_on_long_pattern_chain(spark):
    cues = ["alpha", "bravo", "charlie", "delta", "echo", "foxtrot"]
    texts = [
        f"{cue}: EMP-{i:04d}"
        for hop, cue in enumerate(cues)
        for i in range(100 + 10 * hop, 210 + 10 * hop)
    ]
    docs = documents(spark, list(enumerate(texts)))
    seeds_df = make_df(
        spark,
        [("staff", f"emp-{i:04d}") for i in range(100, 200)],
        "kind string, value string",
    )
    pii = PersonalData.find(docs, seeds_df, BootstrapConfig(min_confidence=0.83))
    assert (
        collect_tuples(pii.mask(docs).select("text").where("text LIKE '%EMP%'")) == []
    )
    with pytest.warns(UserWarning, match="not settled"):
        PersonalData.find(
            docs, seeds_df, BootstrapConfig(min_confidence=0.83, max_iterations=1)
        )


def test_custom_seeds_define_new_pii_kind(spark):
    docs = documents(spark, [(i, f"badge: EMP-{i:04d}") for i in range(10)])
    seeds_df = make_df(
        spark,
        [("staff", f"emp-{i:04d}") for i in range(8)] + [(None, None)],
        "kind string, value string",
    )
    masked_df = PersonalData.find(
        docs, seeds_df, BootstrapConfig(seed_patterns={})
    ).mask(docs)
    assert_rows_equal(masked_df, [(i, "badge: [STAFF]") for i in range(10)])


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = [
        (1, "😀 a@b.org, é 10.0.0.1.", "😀 [EMAIL], é [IP]."),
        (1, "😀 a@b.org, é 10.0.0.1.", "😀 [EMAIL], é [IP]."),
        (1, "nothing in 2024, version 1.2.3", "nothing in 2024, version 1.2.3"),
        (None, "1.2.3.4@b.org", "[EMAIL]"),
        (2, "+1 555 010 0199@b.org!", "[PHONE]!"),
        (3, 'TOKEN = "0a1b2c3d4e5f"\n', 'TOKEN = "[SECRET]"\n'),
        (4, None, None),
        (5, "", ""),
    ]
    docs = with_conflicting_columns(documents(spark, cases))
    masked_df = PersonalData.find(docs).mask(docs)
    assert masked_df.dtypes == docs.dtypes
    assert_rows_equal(
        masked_df.select("doc_id", "text", "masked"),
        [(doc_id, text, "masked") for doc_id, _, text in cases],
    )
