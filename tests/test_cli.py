"""In-process tests for the command-line interface."""

import pytest

from reelcast import cli
from reelcast.plans.scoring import read_predictions
from reelcast.sources.catalog import Catalog
from reelcast.sources.tables import VersionedTable
from tests.support import assert_rows_equal, collect_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_jobs_command_lists_names_and_descriptions(capsys):
    cli.main(["jobs"])
    assert "impute_votes: Truncate vote counts" in capsys.readouterr().out


def test_job_command_writes_result(spark, worked_example, tmp_path):
    cli.main(
        ["job", "cohort_counts", "--tables", worked_example, "--output", str(tmp_path)]
    )
    expected = [
        ("train", 3, 2, 5, 0, 5),
        ("validation", 0, 0, 0, 1, 1),
        ("test", 0, 1, 1, 1, 2),
    ]
    assert_rows_equal(VersionedTable(spark, str(tmp_path / "result")).read(), expected)


def test_pipeline_stages_run_individually_on_text_files(spark, supplied, tmp_path):
    input_dir = tmp_path / "delivery"
    output_dir = str(tmp_path / "output")
    rescore_dir = str(tmp_path / "again")
    input_dir.mkdir()
    for file_name, _, line in sorted(
        collect_tuples(Catalog(spark, supplied).dump_lines)
    ):
        with (input_dir / file_name).open("a", encoding="utf-8") as file:
            print(line, file=file)
    # Add a synthetic title that counts as renamed only if its original title is transliterated.
    (input_dir / "test-extra.csv").write_text(
        "header\ntt1,Moscow,Москва,1990,,90,40\n", encoding="utf-8"
    )

    for command in (
        ["ingest", "--input", str(input_dir)],
        ["features", "--romanize"],
        ["train"],
        ["score"],
    ):
        cli.main([*command, "--output", output_dir])
    rescore_command = [
        "score-delivery",
        "--input",
        str(input_dir),
        "--models",
        f"{output_dir}/models",
    ]
    cli.main([*rescore_command, "--output", rescore_dir])

    columns = ("split", "row_pos", "tconst", "probability")
    scored_df, rescored_df = (
        read_predictions(spark, f"{path}/scores").select(*columns)
        for path in (output_dir, rescore_dir)
    )
    assert not scored_df.isEmpty()
    assert_rows_equal(rescored_df, collect_tuples(scored_df))
