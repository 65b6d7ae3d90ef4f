"""Tests that an interrupted run resumes after its last completed stage and never reuses stale output."""

import pytest

from reelcast.llm.stages import run_stages
from reelcast.sources.tables import VersionedTable
from tests.llm.support import write_corpus
from tests.support import assert_rows_equal


class RecordingPipeline:
    """Three-stage test pipeline in which each stage appends its name to every text and records that it ran."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.output = str(folder / "out")
        write_corpus(folder, [(1, "x"), (None, "")])

    def run(self, stop_at=None, names="abc", **options):
        self.ran = ""

        def make_stage(name):
            def append_name(spark, docs, data_dir):
                if name == stop_at:
                    raise InterruptedError(name)
                self.ran += name
                return docs.selectExpr("doc_id", f"text || '{name}' AS text")

            return name, append_name

        return run_stages(
            self.spark,
            list(map(make_stage, names)),
            str(self.folder),
            self.output,
            **options,
        )


@pytest.fixture
def chain(spark, tmp_path):
    return RecordingPipeline(spark, tmp_path)


def test_interrupted_run_resumes_after_last_completed_stage(spark, chain):
    with pytest.raises(InterruptedError):
        chain.run(stop_at="c")
    assert_rows_equal(
        VersionedTable(spark, f"{chain.output}/b").read(), [(1, "xab"), (None, "ab")]
    )
    assert_rows_equal(chain.run(resume=True), [(1, "xabc"), (None, "abc")])
    assert chain.ran == "c"
    chain.run()
    assert chain.ran == "abc"


def test_changed_input_invalidates_stage_outputs(chain):
    chain.run()
    write_corpus(chain.folder, [(2, "other ")])
    with pytest.raises(InterruptedError):
        chain.run(stop_at="b", resume=True)
    assert_rows_equal(chain.run(resume=True), [(2, "other abc")])
    assert chain.ran == "bc"


def test_inserting_stage_reruns_downstream_stages(chain):
    chain.run(names="ac")
    assert_rows_equal(chain.run(resume=True), [(1, "xabc"), (None, "abc")])
    assert chain.ran == "bc"
