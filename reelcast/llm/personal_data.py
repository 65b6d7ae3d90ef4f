"""Detect and mask PII by bootstrapped contextual extraction, using only DataFrame operations.

Well-formed email addresses, IP addresses, card numbers and phone numbers are the seeds. The words around each
identifier form context patterns. Patterns and identifiers make up a bipartite graph and are scored alternately
(Agichtein and Gravano, 2000): a pattern is trusted if most of its identifiers are known to be of one kind, and
a trusted pattern labels the identifiers it matches. For example, ``call me on _`` can then detect phone numbers
in formats that the PII regexes do not cover.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.llm.corpus import document_key, apply_decisions
from reelcast.llm.frames import let
from reelcast.llm.mentions import PII_PATTERNS, find_mentions, hash_identifier
from reelcast.operators.joins import join_skewed
from reelcast.sources.tables import materialize, materialize_with_cleanup

# Secrets have no fixed format to seed from, so these patterns are trusted from the start.
SECRET_PATTERNS = (
    "token: _",
    "password: _",
    "secret: _",
    "api key: _",
    "access key: _",
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that determine when a context pattern is trusted.

    A pattern's confidence is the total score of its identifiers of one kind, divided by the sum of its total
    identifier count and the smoothing term ``doubt``. Identifiers are deduplicated, so duplicate documents add
    no evidence. Scoring runs until convergence, with a warning if ``max_iterations`` is reached first.
    """

    min_confidence: float = 0.6
    min_support: int = 5
    doubt: float = 2.0
    max_iterations: int | None = None
    seed_patterns: Mapping[str, str] = field(
        default_factory=lambda: dict.fromkeys(SECRET_PATTERNS, "secret")
    )


@dataclass(frozen=True)
class PersonalData:
    """PII detection results for a corpus: the trusted ``patterns`` (pattern, kind, score) and one row per span."""

    patterns: DataFrame
    spans: DataFrame

    @classmethod
    def find(
        cls,
        docs: DataFrame,
        seeds: DataFrame | None = None,
        settings: BootstrapConfig = BootstrapConfig(),
    ) -> "PersonalData":
        """Learn the patterns from all documents and apply them. ``seeds`` (kind, value) adds known identifiers.

        Null and empty texts produce no spans. Rows with null or duplicate ids are distinguished by their text,
        and duplicate rows count once. Score ties resolve to the kind that sorts last alphabetically.
        """
        mentions = materialize(find_mentions(docs), "mentions")
        regex_matches = mentions.where("kind IS NOT NULL").withColumn(
            "score", F.lit(1.0)
        )
        seed_instances = regex_matches.select("instance", "kind", "score")
        if seeds is not None:
            seed_instances = seed_instances.union(
                seeds.select("value", "kind")
                .dropna()
                .select(hash_identifier("value"), "kind", F.lit(1.0))
            )
        occurrences = mentions.withColumn("pattern", F.explode("patterns"))
        edges = occurrences.select("pattern", "instance").distinct()
        patterns = materialize_with_cleanup(
            docs.sparkSession,
            lambda: _bootstrap_trusted_patterns(edges, seed_instances, settings),
            "trusted",
        )

        candidates = occurrences.where("kind IS NULL").select(
            "key", "start", "end", "pattern"
        )
        matched_candidates = join_skewed(
            candidates, patterns, ["pattern"], "inner", spread_by=["key", "start"]
        )
        discovered_spans = _select_best_kind(
            matched_candidates, "key", "start", "end"
        ).withColumn("is_discovered", F.lit(True))
        regex_spans = regex_matches.withColumn("is_discovered", F.lit(False)).select(
            discovered_spans.columns
        )
        return cls(patterns, regex_spans.union(discovered_spans))

    def per_document(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for every row, with spans sorted by start and then kind.

        Offsets are in code points, and the end is exclusive.
        """
        rank = F.array_position(F.lit(list(PII_PATTERNS)), F.col("kind")).alias("rank")
        sorted_spans = F.sort_array(
            F.collect_list(
                F.struct("start", rank, "end", "kind", "score", "is_discovered")
            )
        )
        spans_by_doc = self.spans.groupBy("key").agg(
            F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias(
                "spans"
            )
        )
        docs_with_spans = docs.select(document_key()).join(spans_by_doc, "key", "left")
        return docs_with_spans.select(
            "key.doc_id", F.coalesce("spans", F.array()).alias("spans")
        )

    def mask(self, docs: DataFrame, length_column: str | None = None) -> DataFrame:
        """Return all rows with each span in ``text`` replaced by its kind, such as ``[EMAIL]``.

        Overlapping spans are merged. For modified texts, ``length_column`` is set to the new character count.
        """
        span_window = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind")
        previous_end = F.coalesce(
            F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )
        redaction = F.when(
            F.col("start") >= F.col("resume"), F.struct("start", "resume", "kind")
        )
        redactions = (
            self.spans.withColumn("resume", previous_end)
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_list(redaction)).alias("cuts"),
                F.max("end").alias("last_end"),
            )
        )
        redactions = materialize(redactions, "cuts")
        masked_text = F.when(
            F.isnotnull("cuts"), let(F.split("row.text", ""), _mask_spans)
        )
        row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
        if length_column:
            length = F.length("masked").cast(docs.schema[length_column].dataType)
            row = row.withField(
                length_column, F.coalesce(length, F.col("row")[length_column])
            )

        def apply_redactions(df: DataFrame) -> DataFrame:
            return (
                df.join(redactions, "key", "left")
                .withColumn("masked", masked_text)
                .select(row.alias("row"))
            )

        return apply_decisions(docs, redactions, apply_redactions)


def _mask_spans(characters: Column) -> Column:
    """Rebuild the text with its spans masked.

    Slices a character array because it allows random access, whereas a substring has to scan a long text.
    """

    def slice_text(start: Column, end: Column) -> Column:
        return F.array_join(
            F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")), ""
        )

    def mask_segment(redaction: Column) -> Column:
        return F.concat(
            slice_text(redaction["resume"], redaction["start"]),
            F.lit("["),
            F.upper(redaction["kind"]),
            F.lit("]"),
        )

    return F.concat(
        F.array_join(F.transform("cuts", mask_segment), ""),
        slice_text(F.col("last_end"), F.size(characters)),
    )


def _bootstrap_trusted_patterns(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Alternately score patterns and identifiers until no pattern changes its kind or score.

    Scores are rounded, so the pattern table must eventually repeat. If it cycles instead of converging,
    the patterns from every iteration in the cycle are trusted.
    """
    edges = materialize(edges, "pattern-graph")
    seeds = materialize(_select_best_kind(seeds, "instance"), "seeds")
    seed_kind_map = F.create_map(
        *(F.lit(text) for pair in settings.seed_patterns.items() for text in pair)
    )
    seed_kind = F.try_element_at(
        seed_kind_map.cast("map<string, string>"), F.col("pattern")
    )
    is_eligible = (F.col("n_rows") >= settings.min_support) | seed_kind.isNotNull()
    pattern_counts = materialize(
        edges.groupBy("pattern").agg(F.count("*").alias("n_rows")).where(is_eligible),
        "sizes",
    )
    seed_patterns = pattern_counts.select(
        "pattern", seed_kind.alias("kind"), F.lit(1.0).alias("score")
    ).dropna()

    patterns = seed_patterns
    history = {_checksum_patterns(seed_patterns): seed_patterns}
    while settings.max_iterations is None or len(history) <= settings.max_iterations:
        trusted_edges = join_skewed(
            edges,
            patterns,
            ["pattern"],
            "inner",
            spread_by=["instance"],
            key_counts=pattern_counts,
        )
        instances = _select_best_kind(
            seeds.unionByName(trusted_edges.drop("pattern")), "instance"
        )
        scored_patterns = (
            join_skewed(edges, instances, ["instance"], "inner", spread_by=["pattern"])
            .groupBy("pattern", "kind")
            .agg(F.sum("score").alias("evidence"), F.count("*").alias("support"))
            .where(F.col("support") >= settings.min_support)
            .join(pattern_counts, "pattern")
            .select(
                "pattern",
                "kind",
                (F.col("evidence") / (F.col("n_rows") + settings.doubt)).alias("score"),
            )
            .withColumn("score", F.round("score", 9))
            .where(F.col("score") >= settings.min_confidence)
        )
        patterns = materialize(
            _select_best_kind(seed_patterns.union(scored_patterns), "pattern"),
            "patterns",
        )
        if (checksum := _checksum_patterns(patterns)) in history:
            cycle_patterns = list(history.values())[list(history).index(checksum) + 1 :]
            return _select_best_kind(
                reduce(DataFrame.union, cycle_patterns, patterns), "pattern"
            )
        history[checksum] = patterns
    warnings.warn(
        f"the patterns had not settled after {settings.max_iterations} iterations",
        stacklevel=2,
    )
    return patterns


def _checksum_patterns(patterns: DataFrame) -> tuple:
    return tuple(
        patterns.agg(
            F.count("*"), F.bit_xor(F.xxhash64("pattern", "kind", "score"))
        ).first()
    )


def _select_best_kind(scores: DataFrame, *key: str) -> DataFrame:
    best = F.max(F.struct("score", "kind")).alias("best")
    return scores.groupBy(*key).agg(best).select(*key, "best.kind", "best.score")
