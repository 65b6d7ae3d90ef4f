"""Store a tokenized corpus as binary shard files, each a self-indexing wavelet matrix."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm import task_files
from reelcast.llm.corpus import select_id_and_text
from reelcast.llm.frames import with_exclusive_prefix_sum
from reelcast.llm.tasks import (
    Batches,
    iter_bounded_ranges,
    map_batches,
    iter_text_batches,
)
from reelcast.llm.tokens import ids_as_binary, read_definition, worker_encoder
from reelcast.llm.wavelet import Shard, WaveletMatrix
from reelcast.llm.words import lengths_to_offsets
from reelcast.sources import files
from reelcast.sources.tables import materialized
from reelcast.sources.versions import VersionedFolder

SHARD_TOKENS = 2**22
SHARDS_PER_TASK = 8

_MANIFEST_SCHEMA = "task int, number int, file string, n_docs long, n_tokens long"


class TokenStore:
    """The latest complete version of a token store. Positions are token offsets from the start of the corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.uri = files.uri(
            spark, path := VersionedFolder(spark, folder).current().path
        )
        self.manifest = spark.read.parquet(f"{path}/manifest")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize the documents, append ``end_id`` to each, and store them in ascending ``doc_id`` order.

        A shard holds whole documents totalling at most ``shard_tokens`` tokens, or one oversized document.
        Null or empty text is stored as just ``end_id``. Null ids sort first, and rows with duplicate ids are
        all kept, ordered by a hash of their text. Empty input produces a store with no shards.
        """
        spark = docs.sparkSession
        definition = read_definition(tokenizer_path)
        # Duplicate rows are interchangeable. Sorting by source partition lets them span several tasks.
        texts = select_id_and_text(docs, F.spark_partition_id().alias("origin"))
        sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        with VersionedFolder(spark, folder).publish(end_id=end_id) as version:
            uri = files.uri(spark, version.path)

            def write_shards(batches: Batches) -> Iterator[list]:
                for index, shard in enumerate(
                    _iter_shards(batches, definition, end_id, shard_tokens)
                ):
                    name = f"shards/{task_files.attempt_file_name(index, '.wavelet')}"
                    with task_files.create(f"{uri}/{name}") as file:
                        file.write(shard.to_bytes())
                    entry = (
                        TaskContext.get().partitionId(),
                        index,
                        name,
                        len(shard.doc_ids),
                        shard.tokens.length,
                    )
                    yield [[value] for value in entry]

            with materialized(
                map_batches(sorted_texts, write_shards, _MANIFEST_SCHEMA)
            ) as entries:
                manifest = with_exclusive_prefix_sum(
                    entries, "start", size="n_tokens", block="task", order="number"
                )
                manifest.write.parquet(f"{version.path}/manifest")
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

        def read_documents(shard: Shard, start: int) -> list:
            token_ids = ids_as_binary(shard.tokens.decode(), shard.bounds)
            return [
                shard.doc_ids,
                start + shard.bounds[:-1],
                np.diff(shard.bounds),
                token_ids,
            ]

        return self._map_shards(
            self.manifest,
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token`` at each in-range ``position``, reading only the shards that contain one."""
        requested = np.array(positions, np.int64)

        def read_tokens(shard: Shard, start: int) -> list:
            matching_positions = requested[
                (start <= requested) & (requested < start + shard.tokens.length)
            ]
            return [matching_positions, shard.tokens.access(matching_positions - start)]

        first = F.col("start")
        last = F.col("start") + F.col("n_tokens") - 1
        matching_shards = self.manifest.where(
            F.exists(F.lit(requested), lambda pos: pos.between(first, last))
        )
        return self._map_shards(
            matching_shards, read_tokens, "position long, token long"
        )

    def count(self, tokens: Iterable[int]) -> DataFrame:
        """Return ``n_occurrences`` for each ``token``, using only rank queries."""
        token_ids = np.array(sorted(set(tokens)), np.int64)
        counts = self._map_shards(
            self.manifest,
            lambda shard, _: [token_ids, shard.tokens.count(token_ids)],
            "token long, n long",
        )
        return counts.groupBy("token").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` in that document."""

        def find_occurrences(shard: Shard, start: int) -> list:
            positions = shard.tokens.occurrences(token)
            doc_idx = np.searchsorted(shard.bounds, positions, "right") - 1
            return [
                start + positions,
                shard.doc_ids.take(doc_idx),
                positions - shard.bounds[doc_idx],
            ]

        return self._map_shards(
            self.manifest, find_occurrences, "position long, doc_id long, offset long"
        )

    def _map_shards(
        self, entries: DataFrame, func: Callable[[Shard, int], list], schema: str
    ) -> DataFrame:
        uri = self.uri

        def process_shards(batches: Batches) -> Iterator[list]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with task_files.open_file(f"{uri}/{entry['file']}") as file:
                    shard = Shard.from_bytes(file.read())
                yield func(shard, entry["start"])

        return map_batches(
            task_files.repartition_files(
                entries.select("file", "start"), SHARDS_PER_TASK
            ),
            process_shards,
            schema,
        )


def _iter_shards(
    batches: Batches, definition: str, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    """Tokenize a partition's documents into shards, yielding each shard once the next document would not fit."""
    doc_ids = pa.array([], pa.int64())
    lengths = np.zeros(0, np.int64)
    token_ids = np.zeros(0, np.uint8)
    for batch in iter_text_batches(batches):
        new_token_ids, new_offsets = worker_encoder(definition).encode(
            batch["text"], end_id
        )
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        lengths = np.concatenate([lengths, np.diff(new_offsets)])
        token_ids = np.concatenate([token_ids, new_token_ids])
        offsets = lengths_to_offsets(lengths)
        *full_slices, remainder = iter_bounded_ranges(lengths, shard_tokens)
        for doc_slice in full_slices:
            tokens = WaveletMatrix.of(
                token_ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
            )
            yield Shard(
                doc_ids[doc_slice], lengths_to_offsets(lengths[doc_slice]), tokens
            )
        doc_ids = doc_ids[remainder]
        lengths = lengths[remainder]
        token_ids = token_ids[offsets[remainder.start] :]
    if len(lengths):
        yield Shard(doc_ids, lengths_to_offsets(lengths), WaveletMatrix.of(token_ids))
