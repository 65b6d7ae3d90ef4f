"""Spark source and sink for web archives (WARC 1.1). Tasks stream whole files, one record at a time."""

import hashlib
import re
import string
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm import task_files
from reelcast.llm.tasks import SLICE_BYTES, Batches, map_batches
from reelcast.llm.words import Parts
from reelcast.sources import files
from reelcast.sources.tables import write_parquet
from reelcast.sources.versions import VersionedFolder

FILE_BYTES = 256 * 2**20
MAX_HEADER_BYTES = 16 * 2**20
# Unused input is copied whenever a gzip member ends, so keep each read to about the size of a few members.
READ_BYTES = 2**14

_RECORD_SCHEMA = "path string, number long, headers array<struct<name: string, value: string>>, block binary"
_COMPUTED_HEADERS = ("content-length", "warc-block-digest")
_RECORD_HEADER_PATTERN = re.compile(rb"\s*+WARC/[^\n]*+\n((?:[^\r\n][^\n]*+\n)*+)\r?\n")
_GZIP_WBITS = zlib.MAX_WBITS | 16
_BASE32 = string.ascii_uppercase + "234567"
_BASE32_PAIRS = [first + second for first in _BASE32 for second in _BASE32]

Headers = Sequence[tuple[str, str]]


class Record(NamedTuple):
    """A WARC record: ordered headers, which may repeat, and a content block."""

    headers: Headers
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize as a gzip member, recomputing the content length and block digest. Null headers are omitted."""
        lines = [
            f"{name}: {value}".replace("\r", " ").replace("\n", " ")
            for name, value in self.headers
            if name and value is not None and name.lower() not in _COMPUTED_HEADERS
        ]
        computed_headers = f"WARC-Block-Digest: {digest(self.block)}\r\nContent-Length: {len(self.block)}\r\n\r\n"
        header_bytes = "\r\n".join(["WARC/1.1", *lines, computed_headers]).encode()
        return zlib.compress(
            header_bytes + self.block + b"\r\n\r\n", level=1, wbits=_GZIP_WBITS
        )


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + _encode_base32(hashlib.sha1(content).digest())


def matches_digest(content: bytes, expected_digest: str | None) -> bool | None:
    """Check content against a Base32 or hex digest. Return ``None`` for a missing digest or unsupported algorithm."""
    algorithm, _, expected = (expected_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = getattr(hashlib, algorithm)(content).digest()
    return (
        expected == actual.hex()
        or expected.rstrip("=") == _encode_base32(actual).lower()
    )


def _encode_base32(content: bytes) -> str:
    """Encode as unpadded Base32. The standard library's encoder takes longer than hashing a page."""
    n_bits = 8 * len(content)
    bits = int.from_bytes(content) << 10
    return "".join(
        [_BASE32_PAIRS[bits >> shift & 1023] for shift in range(n_bits, 0, -10)]
    )[: (n_bits + 4) // 5]


def get_header_value(headers: Headers, name: str) -> str | None:
    """Return the value of the first header with this name (case-insensitive), or ``None``."""
    name = name.lower()
    return next(
        (value for header_name, value in headers if header_name.lower() == name), None
    )


def parse_headers(raw_headers: bytes) -> Headers:
    """Parse ``name: value`` lines, unfolding indented continuation lines."""
    text = raw_headers.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = re.sub(r"\r?\n[ \t]+", " ", text)
    fields = [line.partition(":") for line in text.split("\n") if line]
    return [(name.strip(), value.strip()) for name, _, value in fields]


def stream_records(uri: str) -> Iterator[Record]:
    """Yield the records of a plain or gzipped file. If it is corrupt, yield the preceding records and then raise."""
    buffer, record_size = bytearray(), 0
    for chunk in _iter_decompressed(uri):
        buffer += chunk
        while len(buffer) >= record_size:
            if not (header_match := _RECORD_HEADER_PATTERN.match(buffer)):
                if len(buffer) > MAX_HEADER_BYTES:
                    raise ValueError(f"expected a record, not {bytes(buffer[:40])}")
                break
            headers = parse_headers(header_match[1])
            if not (
                content_length := get_header_value(headers, "Content-Length") or ""
            ).isdecimal():
                raise ValueError("a record has no length")
            record_size = header_match.end() + int(content_length)
            if len(buffer) >= record_size:
                yield Record(headers, bytes(buffer[header_match.end() : record_size]))
                del buffer[:record_size]
                record_size = 0
    if buffer.strip():
        raise ValueError(
            f"the file ends in a cut-off record or other content: {bytes(buffer[:40])}"
        )


def _iter_decompressed(uri: str) -> Iterator[bytes]:
    with task_files.open_file(uri) as file:
        is_gzipped, decompressor = file.read_at(2, 0) == b"\x1f\x8b", None
        file.seek(0)
        chunks = iter(
            partial(pa.BufferedInputStream(file, 2**20).read, READ_BYTES), b""
        )
        if not is_gzipped:
            yield from chunks
            return
        for chunk in chunks:
            while chunk:
                decompressor = decompressor or zlib.decompressobj(_GZIP_WBITS)
                yield decompressor.decompress(chunk)
                chunk, decompressor = decompressor.unused_data, (
                    None if decompressor.eof else decompressor
                )
        if decompressor:
            raise EOFError("the file ends within a gzip member")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file in a folder."""
    files_df = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files_df.select(F.col("_metadata.file_path").alias("path"))


def read_records(archives_df: DataFrame) -> DataFrame:
    """Read all records from the files listed in the ``path`` column.

    The output columns are ``path``, ``number`` (the record's index in its file), ``headers`` and ``block``.
    """

    def read_partition(batches: Batches) -> Iterator[list]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for record_index, record in enumerate(stream_records(path)):
                rows.append((path, record_index, *record))
                buffered_bytes += len(record.block) + sum(
                    len(name) + len(value) for name, value in record.headers
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield map(list, zip(*rows))
                    rows, buffered_bytes = [], 0
        if rows:
            yield map(list, zip(*rows))

    return map_batches(
        task_files.repartition_files(archives_df.select("path").dropna(), 1),
        read_partition,
        _RECORD_SCHEMA,
    )


def header(name: str) -> Column:
    """Return a column with the value of the first header with this name (case-insensitive), or null."""
    return F.get(
        F.filter("headers", lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def write_records(
    records_df: DataFrame, folder: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write ``headers`` and ``block`` to WARC files of about ``file_bytes`` and return each file's ``path``.

    Null headers and blocks are treated as empty.
    """
    spark = records_df.sparkSession
    with VersionedFolder(spark, folder).publish() as version:
        uri = files.uri(spark, version.path)

        def write_partition(batches: Batches) -> Iterator[list]:
            members = (
                record.to_bytes()
                for batch in batches
                for record in _iter_batch_records(batch)
            )
            for file_index, first_member in enumerate(members):
                path = (
                    f"{uri}/warc/{task_files.attempt_file_name(file_index, '.warc.gz')}"
                )
                with task_files.create(path) as file:
                    for member in chain([first_member], members):
                        file.write(member)
                        if file.tell() >= file_bytes:
                            break
                yield [[path]]

        manifest_df = map_batches(
            records_df.select("headers", "block"), write_partition, "path string"
        )
        return write_parquet(manifest_df, f"{version.path}/manifest")


def _iter_batch_records(batch: pa.RecordBatch) -> Iterator[Record]:
    headers = Parts.of_lists(batch["headers"])
    fields = zip(
        *(column.to_numpy(zero_copy_only=False) for column in headers.values.flatten())
    )
    for n_fields, block in zip(headers.counts.tolist(), batch["block"]):
        yield Record(list(islice(fields, n_fields)), block.as_py() or b"")
