"""Tests that the CLI runs jobs and persists their output."""

import pytest

from reelcast.llm import cli
from reelcast.llm.warc import Record, stream_records
from reelcast.sources.tables import VersionedTable
from tests.llm.support import write_corpus
from tests.support import assert_rows_equal


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_persists_output_files_and_result(spark, tmp_path):
    rows = [(1, "one"), (2, None)]
    cli.main(
        [
            "shuffled_shards",
            "--tables",
            write_corpus(tmp_path, rows),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_rows_equal(
        VersionedTable(spark, f"{tmp_path}/out/shards").read().select("doc_id", "text"),
        rows,
    )
    assert_rows_equal(
        VersionedTable(spark, f"{tmp_path}/out/result").read().select("doc_id", "size"),
        [(1, 4), (2, 1)],
    )


def test_converts_warc_folder_to_wet(tmp_path):
    # Synthetic HTTP response.
    response = Record(
        [("WARC-Type", "response")],
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Hello</p>",
    )
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/one.warc.gz").write_bytes(response.to_bytes())
    cli.main(
        [
            "derivatives",
            "--archives",
            f"{tmp_path}/crawl",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    (wet_file,) = tmp_path.glob("out/*/wet/*.wet.gz")
    assert [record.block for record in stream_records(wet_file.as_uri())] == [b"Hello"]
