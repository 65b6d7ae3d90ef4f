"""Predefined jobs. Each applies one operator with its production settings to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.corpus import read_table
from reelcast.llm.decontamination import find_overlaps
from reelcast.llm.language_model import LanguageModel
from reelcast.llm.mentions import PII_PATTERNS
from reelcast.llm.packing import tokenize_into_pieces, pack_pieces
from reelcast.llm.personal_data import PersonalData
from reelcast.llm.quality import Cascade
from reelcast.llm.sharding import shuffle_into_shards
from reelcast.llm.simhash import find_near_duplicate_groups
from reelcast.llm.token_counts import count_prefixes, longest_prefix_within
from reelcast.llm.token_store import TokenStore
from reelcast.llm.tokens import resolve_tokenizer_path
from reelcast.sources.scratch import resolve_output_folder
from reelcast.sources.tables import store

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 4_096
TOKEN_LIMIT = 1_024
N_SHARDS = 8


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes the cascade."""
    docs = read_table(spark, data_dir, "documents")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return (
        Cascade.fit(docs)
        .judge(docs, counts)
        .select("doc_id", *counts, base_failed.alias("base_failed"), "kept")
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle the documents into eight shards with equal row counts and return a manifest of the written rows."""
    folder = f"{resolve_output_folder(spark, output_dir)}/shards"
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents"), folder, N_SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids as wavelet shards, then read back each document's offset, length and checksum."""
    folder = f"{resolve_output_folder(spark, output_dir)}/token_store"
    store = TokenStore.write(
        read_table(spark, data_dir, "documents"),
        folder,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS, end_id=1
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    return pack_pieces(_build_checksummed_pieces(docs).drop("ids"), SEQUENCE_TOKENS)


def packed_tokens(docs: DataFrame) -> DataFrame:
    """Return the packing plan with each piece's ``ids``, for :func:`reelcast.llm.packing.assemble_sequences`."""
    return pack_pieces(_build_checksummed_pieces(docs), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every overlap between a document and a benchmark passage. Uncontaminated documents are omitted."""
    return find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: ~span.is_discovered)
    digest = F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256")
    pii = PersonalData.find(docs).per_document(docs)
    return pii.select(
        "doc_id",
        *map(count_spans, PII_PATTERNS),
        digest,
        serialize_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on an 80% split. Rows with a null id go to the training set."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = LanguageModel.fit(docs.where(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = ("base_score", "score", "bits_per_byte")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        *scores,
    )


def token_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store per-prefix token counts and return each document's size and longest prefix length within 1,024 tokens."""
    prefix_counts = count_prefixes(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    stored_counts = store(prefix_counts, output_dir, "prefix_counts")
    chars_within_limit = longest_prefix_within("prefix_counts", TOKEN_LIMIT).alias(
        "chars_within_limit"
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return stored_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, chars_within_limit
    )
