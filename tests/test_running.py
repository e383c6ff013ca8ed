"""Tests for versioned output folders, session helpers and the CLI."""

from types import SimpleNamespace

import pytest

from tabwright import cli, session
from tabwright.models.forest import ForestSettings
from tabwright.sources.outputs import OutputFolder, publish
from tests.odd_tables import VALID_LINE
from tests.support import read_published_table


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    with publish(spark, str(tmp_path)) as output:
        output.write("numbers", spark.range(1))
    with pytest.raises(RuntimeError), publish(spark, str(tmp_path)) as output:
        output.write("numbers", spark.range(2))
        raise RuntimeError("stopped")
    assert read_published_table(spark, tmp_path, "numbers").count() == 1

    with publish(spark, str(tmp_path)) as output:
        output.write("numbers", spark.range(3))
    assert read_published_table(spark, tmp_path, "numbers").count() == 3
    assert [
        version.number for version in OutputFolder(spark, str(tmp_path)).versions()
    ] == [0, 1]


def test_compaction_covers_full_history_with_few_versions(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    contents_by_version = {}
    for number in range(45):
        compacted = [
            n
            for version in folder.absorbed_by(number)
            for n in contents_by_version[version.number]
        ]
        with folder.new_version() as version:
            contents_by_version[version.number] = [*compacted, number]
    covering_versions = [version.number for version in folder.covering(folder.count())]
    assert covering_versions == [31, 39, 43, 44]
    assert [
        n for number in covering_versions for n in contents_by_version[number]
    ] == list(range(45))
    assert [version.number for version in folder.versions()] == list(range(45))


def test_latest_raises_without_committed_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        OutputFolder(spark, str(tmp_path / "absent")).latest()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared/scratch/"}
    )
    assert session.get_shared_dir(configured_spark) == "/shared/scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_defaults_do_not_override_session_config(spark):
    configured_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.pivotMaxValues"
    with session.unless_set(spark, {configured_key: "Asia/Tokyo", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "UTC",
            "7",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "UTC",
        None,
    )


def test_cli_prints_and_publishes_report(spark, tables, tmp_path, capsys):
    assert cli.main(["regression_metrics", tables, str(tmp_path)]) == 0
    assert "rmse" in capsys.readouterr().out
    assert read_published_table(spark, tmp_path, "regression_metrics").count() == 1


def test_cli_prints_groups_in_sorted_order(spark, tables, capsys):
    assert cli.main(["salary_mean_by_numeric_value", tables]) == 0
    printed_rows = [
        line.split("|")[1:3] for line in capsys.readouterr().out.splitlines()[3:23]
    ]
    assert {name.strip() for name, _ in printed_rows} == {"assists"}
    assert printed_rows == sorted(printed_rows, key=lambda row: float(row[1]))


def test_cli_passes_options_to_job(spark):
    def job(spark, data_dir, forest=ForestSettings(), values=(1, 2), score="mae"):
        """Assert that the parsed CLI options are passed as arguments."""
        assert (forest, values, score) == (ForestSettings(7, 0.1), [3, 0.5], "r2")
        return spark.range(1)

    options = (
        "--n-trees 7 --min-leaf-share 0.1 --values 3 0.5 --score r2 --show 0".split()
    )
    assert cli.main(["job", "anywhere", *options], {"job": job}) == 0


def test_cli_reports_data_validation_failure(spark, tmp_path, capsys):
    (tmp_path / "players.csv").write_text(VALID_LINE)
    assert cli.main(["salary_study", str(tmp_path)]) == 1
    assert "refused the data" in capsys.readouterr().err


def test_cli_help_lists_batch_and_streaming_jobs_but_not_helpers(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    text = capsys.readouterr().out
    assert (
        "salary_study" in text
        and "stream_daily_errors" in text
        and "salary_rows" not in text
    )
