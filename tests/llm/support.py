"""Small test corpora and helpers. All texts, addresses and numbers here are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelcast.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from reelcast.llm.tokens import resolve_tokenizer_path
from tests.support import make_arrow_table, make_df, get_sample_data_dir

WORD_FILE = resolve_tokenizer_path(WORD_TOKENIZER)
BYTE_FILE = resolve_tokenizer_path(BYTE_TOKENIZER)

# Names the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row row_id text_hash fingerprint root repeat bucket scatter arrival places shard slot verdict kept "
    "tokens token seed position start end kind value matches spans cuts masked length piece ids score n"
).split()


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate random text that passes the quality rules and shares no passage with text from other seeds."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñ".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "One"),
    (5, "  Two\tWORDS  "),
    (
        6,
        "É é İ ΣΊΣΥΦΟΣ J\u030c e\u0301 \u0301x no\u00a0break\u00a0  \u2003 \u3000 "
        "x\x1c \x1f y\x00z 日本語 😀👍🏽 \ufeffend\u2028 ",
    ),
    (
        7,
        "it's we're  they'll\n\n've <|endoftext|>  <|endoftext|>x <|startoftext|> <|endoftext 12345\r\n",
    ),
    (8, "a b c " * 40 + "\nsame line\n \nsame line\n \nsame line \n"),
    (9, generate_text(9)),
    (9, generate_text(9)),
    (9, generate_text(10)),
    (None, generate_text(11)),
    (None, None),
    (-(2**63), generate_text(12)),
    (2**63 - 1, generate_text(9)),
    (20, generate_text(13, 30_000)),
    (21, "x" * 20_000 + " " + "7" * 20_000 + " " * 5_000 + "-" * 5_000),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES),
        F.create_map().alias("odd.name"),
    )


def read_sample_rows(
    name: str, columns: Sequence[str], scale: str = "sf0.001"
) -> list[tuple]:
    table = pq.read_table(
        f"{get_sample_data_dir(scale)}/{name}.parquet", columns=columns
    )
    return list(zip(*table.to_pydict().values()))


def write_corpus(
    folder: Path, docs: Sequence[tuple], benchmark: Sequence[tuple] = ()
) -> str:
    table = make_arrow_table(docs, "doc_id bigint, text string")
    table = table.append_column("lang", pa.nulls(len(docs), pa.string()))
    table = table.append_column(
        "n_chars",
        pa.array([text and len(text) or None for _, text in docs], pa.int64()),
    )
    pq.write_table(table, folder / "documents.parquet")
    pq.write_table(
        make_arrow_table(benchmark, "item_id bigint, text string"),
        folder / "benchmark.parquet",
    )
    return str(folder)


def encode_with_reference_tokenizer(
    path: str, texts: Sequence[str | None]
) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]
