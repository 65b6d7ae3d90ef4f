"""Document quality rules, applied as a short-circuit cascade.

A document is kept if no rule rejects it, so rule order affects only the cost of filtering. Each rule's
cost and rejection rate are profiled on a sample, and the rule with the most rejections per second runs
first. Each later rule evaluates only the documents that passed all earlier rules.
"""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.llm.corpus import sanitize_text
from reelcast.llm.tasks import (
    Batches,
    map_batches,
    ship_package,
    iter_text_ranges,
    iter_text_batches,
)
from reelcast.llm.text_measures import Texts

SAMPLE_ROWS = 2_000
# Repartition the sample into a few tasks so that tiny batches do not distort the timings.
PROFILING_TASKS = 4


@dataclass(frozen=True)
class Rule:
    """A named, vectorized predicate that flags texts to reject, evaluating each text independently."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


# Thresholds loosely follow Rae et al., 2021. The rules use no word list, so they suit any space-delimited script.
DEFAULT_RULES = (
    Rule("too_few_words", lambda texts: texts.n_words < 50),
    Rule(
        "repeated_phrases",
        lambda texts: 100 * texts.n_repeat_words > 50 * texts.n_words,
    ),
    Rule(
        "repeated_lines",
        lambda texts: 100 * texts.n_dup_lines > 50 * texts.lines.counts,
    ),
    Rule("too_many_symbols", lambda texts: 100 * texts.n_symbols > 10 * texts.n_words),
    Rule("words_too_short", lambda texts: texts.word_chars < 2 * texts.n_words),
    Rule("words_too_long", lambda texts: texts.word_chars > 15 * texts.n_words),
    Rule(
        "too_few_letters",
        lambda texts: 100 * texts.n_lettered_words < 70 * texts.n_words,
    ),
    Rule("shouting", lambda texts: 100 * texts.n_capitals > 40 * texts.n_bytes),
)


def blocked_words(words: Iterable[str], max_occurrences: int = 0) -> Rule:
    """Build a rule that rejects texts with too many blocked words, ignoring case and surrounding punctuation."""
    blocklist = pa.array([word.lower() for word in words], pa.string())

    def rejects(texts: Texts) -> np.ndarray:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts.words.values.dictionary), r"^\pP+|\pP+$", ""
        )
        return (
            texts.sum_over_words(pc.is_in(normalized, value_set=blocklist))
            > max_occurrences
        )

    return Rule("blocked_words", rejects)


@dataclass(frozen=True)
class RuleStep:
    """A cascade step: a rule, its cost in seconds per document, and the fraction of its input that it rejects."""

    rule: Rule
    cost: float
    selectivity: float


@dataclass(frozen=True)
class Cascade:
    """Quality rules in execution order."""

    steps: Sequence[RuleStep]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rules: Sequence[Rule] = DEFAULT_RULES,
        sample_rows: int = SAMPLE_ROWS,
    ) -> "Cascade":
        """Order the rules by their cost and rejection rate on a sample of about ``sample_rows`` documents."""

        def profile_batches(batches: Batches) -> Iterator[list]:
            for batch in iter_text_batches(batches):
                seconds, rejected = zip(
                    *(_profile_rule(rule, Texts(batch["text"])) for rule in rules)
                )
                yield [
                    [np.array(seconds) / len(batch)] * len(batch),
                    np.transpose(rejected).tolist(),
                ]

        if not rules:
            return cls([])
        fraction = min(1.0, sample_rows / max(docs.count(), 1))
        sample = (
            docs.select(sanitize_text().alias("text"))
            .sample(fraction, seed=0)
            .repartition(PROFILING_TASKS)
        )
        rows = map_batches(
            sample, profile_batches, "seconds array<double>, rejected array<boolean>"
        ).collect()
        costs = (
            np.mean([row.seconds for row in rows], axis=0)
            if rows
            else np.ones(len(rules))
        )
        return cls(
            order_rules(
                rules,
                costs,
                np.array([row.rejected for row in rows], bool).reshape(-1, len(rules)),
            )
        )

    def judge(self, docs: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
        """Return ``doc_id``, the requested :class:`Texts` metrics, ``kept`` and ``rejected_by`` for each row.

        ``kept`` never depends on the sample or the timings. The rule named in ``rejected_by`` does when several
        rules would reject a document. Null text is treated as empty, and duplicate rows each get a result.
        """
        ship_package(docs.sparkSession)
        verdicts = docs.select(
            "doc_id", self._verdict(measures).alias("verdict")
        ).select("doc_id", "verdict.*")
        return verdicts.select(
            "doc_id", *measures, F.isnull("rejected_by").alias("kept"), "rejected_by"
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, with all their columns. Requires no shuffle."""
        ship_package(docs.sparkSession)
        return docs.where(self._verdict(())["rejected_by"].isNull())

    def first_rejections(self, texts: Texts) -> np.ndarray:
        """Return the name of the first rule that rejects each text, or ``None`` if the text passes."""
        rule_names = np.full(len(texts), None)
        remaining = np.arange(len(texts))
        for step in self.steps:
            if not len(texts):
                break
            rejected = step.rule.rejects(texts)
            if rejected.any():
                rule_names[remaining[rejected]] = step.rule.name
                texts = texts.where(~rejected)
                remaining = remaining[~rejected]
        return rule_names

    def _verdict(self, measures: Sequence[str]) -> Column:
        def evaluate_slice(texts: Texts) -> pa.Array:
            counts = [pa.array(getattr(texts, name), pa.int64()) for name in measures]
            rule_names = pa.array(self.first_rejections(texts), pa.string())
            return pa.StructArray.from_arrays(
                [*counts, rule_names], [*measures, "rejected_by"]
            )

        @F.arrow_udf(
            ", ".join([*(f"{name} long" for name in measures), "rejected_by string"])
        )
        def evaluate_rules(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    evaluate_slice(Texts(texts[row_slice]))
                    for row_slice in iter_text_ranges(texts)
                ]
            )

        return evaluate_rules(sanitize_text())


def order_rules(
    rules: Sequence[Rule], costs: np.ndarray, rejected: np.ndarray
) -> list[RuleStep]:
    """Greedily order the rules by rejections per unit cost on the sampled documents not yet rejected.

    ``rejected`` has a row per document and a column per rule. Ties go to the cheaper, then the earlier rule.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejection_rates = rejected.sum(axis=0) / max(len(rejected), 1)
        scores = rejection_rates / np.maximum(costs, 1e-12)
        *_, best = min((-scores[index], costs[index], index) for index in remaining)
        steps.append(
            RuleStep(rules[best], float(costs[best]), float(rejection_rates[best]))
        )
        remaining.remove(best)
        rejected = rejected[~rejected[:, best]]
    return steps


def _profile_rule(rule: Rule, texts: Texts) -> tuple[float, np.ndarray]:
    start = time.thread_time()
    rejected = rule.rejects(texts)
    return time.thread_time() - start, rejected
