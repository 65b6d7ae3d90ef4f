"""Train a context-mixing language model on a corpus and score documents in bits per byte.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended to each document.
Frequent tokens map to symbols predicted by :mod:`reelcast.llm.context_mixing`. Rare tokens share an escape
symbol, within which they are predicted from the same contexts, backing off to their smoothed counts.
Contexts always use the original token, never the escape. Only frequent tokens are broadcast. The full vocabulary
and all context counts remain Spark tables that are joined to the documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcast.llm.context_counts import ContextCounts
from reelcast.llm.context_mixing import CONTEXTS, Predictors, compute_escape_shares
from reelcast.llm.corpus import select_id_and_text, sanitize_text
from reelcast.llm.pair_packets import Answers
from reelcast.llm.tasks import (
    Batches,
    map_batches,
    session_setting,
    iter_text_ranges,
    iter_text_batches,
)
from reelcast.llm.word_index import WordIndex, hash_words
from reelcast.llm.words import (
    Parts,
    lengths_to_offsets,
    pick,
    split_words,
    split_words_and_whitespace,
)
from reelcast.operators.joins import join_skewed
from reelcast.session import RECOMMENDED_SETTINGS
from reelcast.sources.scratch import short_lived_shuffles
from reelcast.sources.tables import materialize

# Words are never empty, so the empty string is a safe sentinel for the end token.
END_TOKEN = ""
PSEUDOCOUNT = 0.5

MAX_SYMBOLS = 2**18
MAX_SYMBOL_BYTES = 64

MAX_COUNTS_IN_MEMORY = 1_000_000
# Fraction of documents sampled to estimate hot keys among the rare tokens.
HOT_KEY_SAMPLE_FRACTION = 0.01

_HASH_JOIN_CONFIG_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


@dataclass(frozen=True)
class Alphabet:
    """Frequent tokens and their counts. The escape symbol has id ``len(tokens)``."""

    tokens: pa.Array
    counts: np.ndarray
    predictors: Predictors

    def symbols_of(self, tokens: pa.Array) -> np.ndarray:
        """Return the symbol id of each token."""
        return self._index.places_of(tokens)

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace the ``text`` column with ``n_bytes``, ``symbols`` and ``rare`` (the tokens encoded as escapes)."""
        parts = split_words_and_whitespace(pc.ascii_lower(batch["text"]))
        symbols = self._index.places_of(parts.values, step=2)
        offsets = parts.bounds // 2
        escapes, (end_id,) = np.flatnonzero(
            symbols == len(self.tokens)
        ), self.symbols_of(pa.array([END_TOKEN]))
        rare_tokens = parts.values.take(2 * escapes)
        rare_offsets = np.searchsorted(escapes, offsets)
        if end_id == len(self.tokens):
            indices, rare_offsets = _append_end_per_text(
                np.arange(len(rare_tokens)), rare_offsets, len(rare_tokens)
            )
            rare_tokens = _append_end_token(rare_tokens).take(indices)
        symbols, offsets = _append_end_per_text(symbols, offsets, end_id)
        return (
            batch.drop_columns("text")
            .append_column("n_bytes", pc.binary_length(batch["text"]))
            .append_column("symbols", pa.ListArray.from_arrays(offsets, symbols))
            .append_column(
                "rare",
                pa.ListArray.from_arrays(rare_offsets, rare_tokens.cast(pa.string())),
            )
        )

    def pairs_of(self, encoded: pa.RecordBatch) -> np.ndarray:
        """Return the (context, target) pairs for a batch of encoded texts."""
        texts = Parts.of_lists(encoded["symbols"])
        symbols = texts.values.to_numpy()
        word_hashes = pick(self._hashes, symbols)
        word_hashes[np.flatnonzero(symbols == len(self.tokens))] = hash_words(
            encoded["rare"].flatten()
        )
        return self.predictors.pairs(symbols, texts.bounds, word_hashes)

    @cached_property
    def _index(self) -> WordIndex:
        return WordIndex.of(self.tokens)

    @cached_property
    def _hashes(self) -> np.ndarray:
        return np.append(hash_words(self.tokens), np.uint64(0))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the ``vocabulary`` (token, n), its totals, and the counts for all contexts."""

    vocabulary: DataFrame
    n_tokens: int
    smoothed_total: float
    alphabet: Broadcast[Alphabet]
    contexts: ContextCounts

    @classmethod
    def fit(cls, docs: DataFrame, max_symbols: int = MAX_SYMBOLS) -> "LanguageModel":
        """Fit the model by counting tokens, then their contexts, across all documents.

        A null text contributes only an end token, and rows are not deduplicated. With an empty corpus, every
        token is unknown. Each context has its own counts, regardless of corpus size.
        """
        texts = docs.select(sanitize_text().alias("text"))
        # Tokens are already counted per task, so a partial aggregation before the shuffle would gain nothing.
        partial_counts = map_batches(texts, _count_tokens, "token string, n long")
        token_counts = (
            partial_counts.repartition("token")
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )
        with short_lived_shuffles(docs.sparkSession):
            vocabulary = materialize(token_counts, "vocabulary", compression="zstd")
        n_tokens, n_distinct = vocabulary.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
        ).first()
        smoothed_total = n_tokens + PSEUDOCOUNT * (n_distinct + 1)

        top_tokens = _get_top_tokens(vocabulary, max_symbols)
        counts = top_tokens["n"].to_numpy()
        predictors = Predictors.of(
            np.append(
                counts + PSEUDOCOUNT, smoothed_total - np.sum(counts + PSEUDOCOUNT)
            )
        )
        alphabet = Alphabet(top_tokens["token"].combine_chunks(), counts, predictors)
        broadcast_alphabet = docs.sparkSession.sparkContext.broadcast(alphabet)
        contexts = ContextCounts.count(
            texts,
            lambda batch: broadcast_alphabet.value.encode(batch),
            lambda batch: broadcast_alphabet.value.pairs_of(batch),
            lambda pairs, counts: broadcast_alphabet.value.predictors.summarize(
                pairs, counts
            ),
            n_tokens * (len(CONTEXTS) - 1),
        )
        return cls(vocabulary, n_tokens, smoothed_total, broadcast_alphabet, contexts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``bits_per_byte`` for each row.

        ``score`` is the log10 probability of the tokens under the model, and ``base_score`` is the smoothed unigram
        baseline. Both treat all out-of-vocabulary words as one token. ``bits_per_byte`` adds eight bits for each
        byte of such a word and for its terminator, and counts the end token as one byte. Null text is treated as
        empty. Rows are scored independently, even if they share an id.
        """
        partial_scores = self._mix(docs)
        packed_rare = partial_scores.where(F.isnotnull("rare_tokens")).select(
            "row_id", "rare_tokens", "rare_shares"
        )
        rare_tokens = map_batches(
            packed_rare,
            _explode_rare_tokens,
            "row_id long, token string, own double, rest double",
        )
        sampled = partial_scores.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).select(
            F.explode(F.split("rare_tokens", " ")).alias("token")
        )
        frequencies = sampled.groupBy("token").agg(
            (F.count("*") / HOT_KEY_SAMPLE_FRACTION).alias("n_rows")
        )
        escape_total = self.smoothed_total - float(
            np.sum(self.alphabet.value.counts + PSEUDOCOUNT)
        )
        smoothed_count = F.coalesce("n", F.lit(0)) + PSEUDOCOUNT
        rare_sums = (
            join_skewed(
                rare_tokens,
                self.vocabulary,
                ["token"],
                "left",
                spread_by=["row_id"],
                key_counts=frequencies,
            )
            .groupBy("row_id")
            .agg(
                F.count_if(F.isnull("n")).alias("n_unknown"),
                F.sum(F.log10(smoothed_count)).alias("rare_log_counts"),
                F.sum(
                    F.log10(
                        F.col("own") + F.col("rest") * smoothed_count / escape_total
                    )
                ).alias("rare_log_shares"),
                F.sum(F.when(F.isnull("n"), F.octet_length("token") + 1)).alias(
                    "spelled_bytes"
                ),
            )
        )
        # Let AQE choose a shuffled hash join when the vocabulary partitions are small, to avoid sorting the tokens.
        with session_setting(
            docs.sparkSession,
            _HASH_JOIN_CONFIG_KEY,
            RECOMMENDED_SETTINGS[_HASH_JOIN_CONFIG_KEY],
        ):
            rare_sums = materialize(rare_sums, "rare-sums")
        baseline = (
            F.col("log_counts")
            + F.col("rare_log_counts")
            - F.col("n_tokens") * math.log10(self.smoothed_total)
        )
        score = F.col("log_symbols") + F.col("rare_log_shares")
        bits = 8 * F.col("spelled_bytes") - score * math.log2(10)
        return (
            partial_scores.join(rare_sums, "row_id", "left")
            .fillna(0, rare_sums.columns)
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_tokens") - F.col("n_unknown")).alias("n_known"),
                baseline.alias("base_score"),
                score.alias("score"),
                (bits / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
            )
        )

    def _mix(self, docs: DataFrame) -> DataFrame:
        """Materialize each document's ``row_id``, partial scores, and the rare tokens that need the vocabulary join."""
        broadcast_alphabet = self.alphabet

        def score_batch(
            batch: pa.RecordBatch, evidence: Answers, indices: np.ndarray
        ) -> list:
            alphabet = broadcast_alphabet.value
            log_counts = np.append(np.log10(alphabet.counts + PSEUDOCOUNT), 0)
            texts = Parts.of_lists(batch["symbols"])
            symbols = texts.values.to_numpy()
            offsets = texts.bounds
            escapes = np.flatnonzero(symbols == len(alphabet.tokens))
            return [
                batch["doc_id"],
                batch["n_bytes"],
                np.diff(offsets),
                np.add.reduceat(pick(log_counts, symbols), offsets[:-1]),
                alphabet.predictors.log_probabilities(
                    evidence, indices, symbols, offsets
                )
                / math.log(10),
                *_pack_rare_tokens(
                    batch["rare"], compute_escape_shares(evidence, indices, escapes)
                ),
            ]

        totals_schema = (
            "n_bytes long, n_tokens long, log_counts double, log_symbols double"
        )
        return self.contexts.consult(
            select_id_and_text(docs),
            lambda batch: broadcast_alphabet.value.encode(batch),
            lambda batch: broadcast_alphabet.value.pairs_of(batch),
            lambda summary: broadcast_alphabet.value.predictors.answerer(summary),
            score_batch,
            f"doc_id long, {totals_schema}, rare_tokens string, rare_shares binary",
        )


def _append_end_token(words: pa.Array) -> pa.Array:
    return pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])


def _append_end_per_text(
    values: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text and return the updated values and offsets."""
    return np.insert(values, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _pack_rare_tokens(tokens: pa.Array, shares: list[np.ndarray]) -> list[pa.Array]:
    """Pack each document's rare tokens into a space-delimited string (null if none) and their share pairs into bytes.

    Spark writes these two columns much faster than an array of structs.
    """
    sizes = pc.list_value_length(tokens).to_numpy()
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(sizes) * 16),
        pa.py_buffer(np.column_stack(shares).tobytes()),
    ]
    joined = pc.if_else(sizes > 0, pc.binary_join(tokens, " "), None)
    return [joined, pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)]


def _explode_rare_tokens(batches: Batches) -> Iterator[list]:
    """Explode the output of :func:`_pack_rare_tokens` into one row per token."""
    for batch in batches:
        for docs in (batch[rows] for rows in iter_text_ranges(batch["rare_shares"])):
            tokens = Parts.of_lists(pc.split_pattern(docs["rare_tokens"], " "))
            context_probs, backoff_weights = (
                np.frombuffer(b"".join(docs["rare_shares"].to_pylist()))
                .reshape(-1, 2)
                .T
            )
            yield [
                docs["row_id"].take(tokens.owners),
                tokens.values,
                context_probs,
                backoff_weights,
            ]


def _count_tokens(batches: Batches) -> Iterator[list]:
    def merge_counts(partial_counts: list[tuple[pa.Array, np.ndarray]]) -> list:
        tokens, counts = zip(*partial_counts)
        encoded = pc.dictionary_encode(pa.concat_arrays(tokens))
        return [
            encoded.dictionary,
            np.bincount(encoded.indices.to_numpy(), np.concatenate(counts)).astype(
                np.int64
            ),
        ]

    buffer = []
    for batch in iter_text_batches(batches):
        distinct_words, word_ids = split_words(pc.ascii_lower(batch["text"])).numbered()
        buffer.append(
            (
                _append_end_token(distinct_words),
                np.append(np.bincount(word_ids), len(batch)),
            )
        )
        if (
            sum(max(len(tokens), tokens.nbytes // 16) for tokens, _ in buffer)
            > MAX_COUNTS_IN_MEMORY
        ):
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _get_top_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return all short tokens that meet a count threshold, chosen so that at most ``limit`` qualify.

    Tokens seen only once are excluded so that they serve as a proxy for unseen tokens.
    """
    eligible = vocabulary.where(
        (F.col("n") > 1) & (F.octet_length("token") <= MAX_SYMBOL_BYTES)
    )
    # The unpartitioned window is safe: N tokens have fewer than sqrt(2 N) distinct counts.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("n")))
    histogram = eligible.groupBy("n").count().withColumn("at_least", cumulative_count)
    min_count = histogram.where(F.col("at_least") <= limit).agg(F.min("n")).first()[0]
    return eligible.where(F.col("n") >= F.lit(min_count)).toArrow().sort_by("token")
