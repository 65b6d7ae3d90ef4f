"""Generate web archive derivatives: one metadata (WAT) file and one plain text (WET) file per WARC file."""

import json
import uuid
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame

from reelcast.llm import task_files
from reelcast.llm.tasks import Batches, map_batches
from reelcast.llm.warc import (
    Record,
    digest,
    get_header_value,
    matches_digest,
    stream_records,
)
from reelcast.llm.web_pages import Response
from reelcast.sources import files
from reelcast.sources.tables import write_parquet
from reelcast.sources.versions import VersionedFolder

_MANIFEST_SCHEMA = "source string, metadata_path string, text_path string, n_responses long, n_texts long, damage string"


def build_derivatives(archives: DataFrame, folder: str) -> DataFrame:
    """Convert the WARC files in the ``path`` column, then write and return a manifest with one row per file.

    The manifest lists both output paths and the response and text counts. For a corrupt file, responses before
    the corruption are converted and ``damage`` holds the error message. Null paths are skipped, paths are
    deduplicated, and empty input produces an empty manifest. Records are never shuffled.
    """
    spark = archives.sparkSession
    with VersionedFolder(spark, folder).publish() as version:
        uri = files.uri(spark, version.path)

        def convert_partition(batches: Batches) -> Iterator[list]:
            for index, source_path in enumerate(
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                name = task_files.attempt_file_name(index, ".warc")
                output_paths = f"{uri}/wat/{name}.wat.gz", f"{uri}/wet/{name}.wet.gz"
                yield [
                    [value]
                    for value in (
                        source_path,
                        *output_paths,
                        *_convert_file(source_path, *output_paths),
                    )
                ]

        sources = task_files.repartition_files(
            archives.select("path").dropna().distinct(), 1
        )
        return write_parquet(
            map_batches(sources, convert_partition, _MANIFEST_SCHEMA),
            f"{version.path}/manifest",
        )


def derive_records(
    source: Record, file_name: str, record_number: int
) -> tuple[Record, Record | None]:
    """Return a response's metadata record and its conversion record, which is None if there is no text.

    Both reference the response in ``WARC-Refers-To`` and inherit its URI, date, digests and custom headers. The
    metadata record also references the conversion record. Its JSON body contains all WARC and HTTP headers in
    order, the digest validation results, and either the page's title and links or the reason there is no text.
    Record ids are derived from the response's id and content, so reruns are deterministic. A response without
    an id is referenced by its digest. Responses are not deduplicated.
    """
    response = Response.parse(source.block)
    try:
        page, parse_error = response.page(), None
    except ValueError as error:
        page, parse_error = None, str(error)

    fields = {name.lower(): value for name, value in reversed(source.headers)}
    block_digest = fields.get("warc-block-digest") or digest(source.block)
    source_id = fields.get("warc-record-id") or f"<urn:{block_digest}>"
    inherited_headers = [
        ("WARC-Date", fields.get("warc-date")),
        ("WARC-Target-URI", fields.get("warc-target-uri")),
        ("WARC-Refers-To", source_id),
        ("WARC-Truncated", fields.get("warc-truncated")),
        ("Source-Block-Digest", block_digest),
        (
            "Source-Payload-Digest",
            fields.get("warc-payload-digest") or digest(response.payload),
        ),
        *(
            (name, value)
            for name, value in source.headers
            if not name.lower().startswith(("warc-", "content-"))
        ),
    ]

    def build_record_id(warc_type: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {source_id} {block_digest}').urn}>"

    def build_record(
        warc_type: str,
        content_type: str,
        content: str,
        *extra_headers: tuple[str, str | None],
    ) -> Record:
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", build_record_id(warc_type)),
            *extra_headers,
        ]
        return Record(
            [*headers, *inherited_headers, ("Content-Type", content_type)],
            content.encode(errors="replace"),
        )

    metadata_body = {
        "container": {"file": file_name, "record_number": record_number},
        "warc": {
            "headers": source.headers,
            "block_digest_ok": matches_digest(
                source.block, fields.get("warc-block-digest")
            ),
            "payload_digest_ok": matches_digest(
                response.payload, fields.get("warc-payload-digest")
            ),
        },
        "http": {
            "status": response.status_line,
            "headers": response.headers,
            "payload_bytes": len(response.payload),
        },
        "page": page
        and {"title": page.title, "metas": page.metas, "links": page.links},
        "problem": parse_error,
    }
    concurrent_to_header = (
        "WARC-Concurrent-To",
        page and build_record_id("conversion"),
    )
    metadata = build_record(
        "metadata", "application/json", json.dumps(metadata_body), concurrent_to_header
    )
    return metadata, page and build_record(
        "conversion", "text/plain; charset=utf-8", page.text
    )


def _convert_file(
    source_path: str, metadata_path: str, text_path: str
) -> tuple[int, int, str | None]:
    n_responses = n_texts = 0
    with task_files.create(metadata_path) as metadata_file, task_files.create(
        text_path
    ) as text_file:
        try:
            for record_number, record in enumerate(stream_records(source_path)):
                if get_header_value(record.headers, "WARC-Type") == "response":
                    metadata, conversion = derive_records(
                        record, source_path.rpartition("/")[2], record_number
                    )
                    metadata_file.write(metadata.to_bytes())
                    n_responses += 1
                    if conversion:
                        text_file.write(conversion.to_bytes())
                        n_texts += 1
        except (ValueError, EOFError, zlib.error) as error:
            return n_responses, n_texts, str(error)
    return n_responses, n_texts, None
