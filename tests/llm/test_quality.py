"""Tests for quality metrics, verdicts and rule ordering in the filter cascade."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa

from reelcast.llm import jobs, jobs_sql
from reelcast.llm.quality import Cascade, Rule, RuleStep, blocked_words, order_rules
from reelcast.llm.text_measures import Texts
from tests.llm.support import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_sample_data_dir, collect_tuples


def reference_quality_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated_words,
    )
    return *counts, len(words) < 50 or 2 * n_repeated_words > len(words)


def test_metrics_match_reference(spark, mixed_corpus, mixed_rows):
    expected = [
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in mixed_rows
    ]
    assert_rows_equal(jobs.quality_verdicts(spark, mixed_corpus).drop("kept"), expected)


def test_verdicts_match_sql_and_agree_with_labels(spark):
    data_dir = get_sample_data_dir("sf0.01")
    verdicts = jobs.quality_verdicts(spark, data_dir).toArrow()
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        assert_rows_equal(verdicts, conn.sql(jobs_sql.QUALITY_VERDICTS).fetchall())
    labels = dict(read_sample_rows("labels", ["doc_id", "quality"], "sf0.01"))
    labeled_rows = [
        row
        for row in verdicts.to_pylist()
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert (
        np.mean([row["kept"] == labels[row["doc_id"]] for row in labeled_rows]) > 0.99
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = generate_text(1).split()
    text_by_rule = {
        "too_few_words": generate_text(1, 49),
        "repeated_phrases": " ".join(words[:10] * 8),
        "repeated_lines": generate_text(1) + "\nmenu" * 5,
        "too_many_symbols": "# ".join(words),
        "words_too_short": " ".join(chr(0x4E00 + i) for i in range(80)),
        "words_too_long": " ".join(word * 5 for word in words),
        "too_few_letters": " ".join(words + [str(i + 100) for i in range(80)]),
        "shouting": generate_text(1).upper(),
        None: generate_text(1, 50),
    }
    docs = documents(spark, list(enumerate(text_by_rule.values())))
    assert_rows_equal(
        Cascade.fit(docs).judge(docs),
        [(i, name is None, name) for i, name in enumerate(text_by_rule)],
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("dear", "cheap", "shadowed", "other")]
    rejected = np.array(
        [[1, 1, 1, 0]] * 4 + [[1, 0, 0, 0]] * 2 + [[0, 0, 0, 1]] + [[0, 0, 0, 0]] * 3,
        bool,
    )
    steps = order_rules(rules, np.array([100.0, 1.0, 2.0, 3.0]), rejected)
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("cheap", 0.4),
        ("other", 1 / 6),
        ("dear", 0.4),
        ("shadowed", 0.0),
    ]


def test_later_rules_skip_already_rejected_texts():
    seen = []

    def spy_predicate(texts):
        seen.extend(zip(texts.values.to_pylist(), texts.word_chars))
        return texts.n_words > 2

    cascade = Cascade(
        [
            RuleStep(blocked_words(["Spam"]), 0, 0),
            RuleStep(Rule("long", spy_predicate), 0, 0),
        ]
    )
    rule_names = cascade.first_rejections(
        Texts(pa.array(["buy SPAM!", "a bc", "spammer d e"]))
    )
    assert rule_names.tolist() == ["blocked_words", None, "long"]
    assert seen == [("a bc", 3), ("spammer d e", 9)]


def test_filter_preserves_schema_and_duplicate_rows(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (1, generate_text(1)),
                (1, generate_text(1)),
                (None, generate_text(2)),
                (3, None),
            ],
        )
    )
    filtered_df = Cascade.fit(docs).filter(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(collect_tuples(filtered_df.select("doc_id", "kept"))) == {
        (1, "kept"): 2,
        (None, "kept"): 1,
    }
