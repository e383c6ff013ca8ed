"""Test the jobs that read CSV exports. The malformed lines are synthetic test data."""

import math

import pytest

from tabwright import UnfitData
from tabwright.models.forest import ForestSettings
from tabwright.operators.ordering import with_content_key
from tabwright.plans import exploration, ingest, study
from tabwright.sources.outputs import OutputFolder
from tabwright.sources.tables import COUNT_AND_SALARY_COLUMNS
from tests.odd_tables import VALID_LINE
from tests.support import (
    assert_same_rows,
    predict_least_squares,
    preprocess_in_pandas,
    read_published_table,
    count_input_records,
    collect_stage_metrics,
    to_pandas,
    get_well_formed_rows,
    write_csv_exports,
)


def test_load_keeps_only_well_formed_lines_and_is_idempotent(
    spark, any_tables, tmp_path
):
    input_dir = write_csv_exports(any_tables, tmp_path / "exports")
    expected = get_well_formed_rows(any_tables)
    for _ in range(2):
        loaded_df = ingest.load_season_files(spark, input_dir, str(tmp_path / "out"))
        assert_same_rows(loaded_df.drop("export"), expected)
    assert (
        read_published_table(spark, tmp_path / "out", "seasons").count()
        == expected.num_rows
    )


@pytest.mark.parametrize("form", ["{}", "file://{}/"])
def test_quarantine_records_source_and_rejection_reason(spark, tmp_path, form):
    input_dir = tmp_path / "in box 2024"
    (input_dir / "bulk-7").mkdir(parents=True)
    malformed_line = VALID_LINE.replace("426", "4.5")
    (input_dir / "bulk-7" / "part-1.csv").write_text(
        f"{VALID_LINE}\n{malformed_line}\n"
    )
    (input_dir / "players.csv").write_bytes(
        f"AtBat,Hits\r\n{VALID_LINE}\r\n\r\n1,2".encode()
    )

    seasons_df = ingest.load_season_files(
        spark, form.format(input_dir), str(tmp_path / "out")
    )
    assert set(seasons_df.select("file_id", "new_league").collect()) == {
        (7, "N"),
        (None, "N"),
    }
    assert sorted(
        read_published_table(spark, tmp_path / "out", "quarantine").collect()
    ) == [
        ("bulk-7", 7, malformed_line, "malformed number"),
        ("players.csv", None, "1,2", "2 fields instead of 20"),
    ]


def test_exploration_matches_pandas_and_publishes_plot_tables(
    spark, any_tables, tmp_path
):
    input_dir = write_csv_exports(any_tables, tmp_path / "exports")
    output_dir = tmp_path / "out"
    report_df = exploration.explore_seasons(spark, input_dir, str(output_dir))
    actual = to_pandas(report_df, ["report", "column_name", "item"])["amount"]
    seasons = get_well_formed_rows(any_tables).to_pandas(integer_object_nulls=True)

    percentages = 100 * seasons["league"].value_counts() / len(seasons)
    summary = seasons["salary"].describe([0.95])[["count", "std", "95%"]]
    means = seasons.groupby("years_played")["salary"].mean().rename(str)
    assert actual["role", "assists"].to_dict() == {
        "numeric": seasons["assists"].nunique()
    }
    assert actual["share", "league"].to_dict() == pytest.approx(percentages.to_dict())
    assert list(actual["summary", "salary"][["count", "std", "p95"]]) == pytest.approx(
        list(summary)
    )
    assert actual["salary_mean", "years_played"].to_dict() == pytest.approx(
        dict(means), nan_ok=True
    )
    plot_tables = ("salary_histogram", "log_salary_histogram", "box_plots")
    assert [
        read_published_table(spark, output_dir, name).count() for name in plot_tables
    ] == [100, 50, 17]


def test_study_matches_pandas_and_publishes_all_tables(spark, tables, tmp_path):
    input_dir = write_csv_exports(tables, tmp_path / "exports")
    output_dir = tmp_path / "out"
    scores = to_pandas(study.salary_study(spark, input_dir, str(output_dir)), "model")

    published_df = read_published_table(spark, output_dir, "seasons")
    seasons = to_pandas(
        with_content_key(published_df.select("export", *COUNT_AND_SALARY_COLUMNS)),
        "row_id",
    )
    test_predictions = to_pandas(
        read_published_table(spark, output_dir, "predictions"), "row_id"
    )
    features, target = preprocess_in_pandas(seasons, seasons)
    test_ids = test_predictions.index
    linear_predictions = predict_least_squares(
        features.drop(test_ids), target.drop(test_ids), features.loc[test_ids]
    )
    n_test = math.ceil(len(seasons) / 5)
    assert len(test_ids) == n_test
    for model, predictions in (
        ("linear", linear_predictions),
        ("forest", test_predictions["forest_prediction"]),
    ):
        residuals = target[test_ids] - predictions
        mse = (residuals**2).mean()
        metrics = [
            mse,
            mse**0.5,
            residuals.abs().mean(),
            1 - mse / target[test_ids].var(ddof=0),
        ]
        assert list(scores.loc[model]) == pytest.approx(
            [len(seasons) - n_test, n_test, *metrics]
        )

    expected_counts = {
        "roles": 20,
        "summaries": 17,
        "salary_limits": 3,
        "salary_correlations": 16,
        "coefficients": 20,
        "importances": 19,
        "fit_line": 1,
        "gaps": to_pandas(published_df).isna().any().sum(),
    }
    assert {
        name: read_published_table(spark, output_dir, name).count()
        for name in expected_counts
    } == expected_counts


@pytest.mark.parametrize(
    ("salary", "complaint"),
    [("-5", "lower limit"), ("NA", "no values"), ("100", "edges")],
)
def test_study_publishes_nothing_when_input_is_rejected(
    spark, tmp_path, salary, complaint
):
    export_path = tmp_path / "players.csv"
    export_path.write_text(VALID_LINE.replace(",100,", f",{salary},"))
    with pytest.raises(UnfitData, match=complaint):
        study.salary_study(spark, str(export_path), str(tmp_path / "out"))
    assert OutputFolder(spark, str(tmp_path / "out")).versions() == []


def test_load_reads_each_line_once(spark, tmp_path):
    (tmp_path / "players.csv").write_text(f"{VALID_LINE}\nbroken\n" * 500)
    assert (
        count_input_records(
            spark, lambda: ingest.load_season_files(spark, str(tmp_path))
        )
        == 1000
    )


def test_many_small_files_are_listed_and_read_by_few_tasks(spark, tmp_path):
    for file_id in range(400):
        (tmp_path / f"export-{file_id}").mkdir()
        (tmp_path / f"export-{file_id}" / "part-1.csv").write_text(VALID_LINE)
    loaded_dfs = []
    task_counts = collect_stage_metrics(
        spark,
        lambda: loaded_dfs.append(ingest.load_season_files(spark, str(tmp_path))),
        "numTasks",
    )
    assert sum(task_counts) < 50 and len(loaded_dfs[0].inputFiles()) < 8
    assert sorted(row.file_id for row in loaded_dfs[0].collect()) == list(range(400))


def test_study_is_independent_of_input_partitioning(spark, tables, tmp_path):
    input_dir = write_csv_exports(tables, tmp_path / "exports")
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", 6000)
    expected, actual = (
        to_pandas(
            study.salary_study(session, input_dir, forest=ForestSettings(5, 0.05)),
            "model",
        )
        for session in (spark, small_partition_session)
    )
    assert expected.to_numpy() == pytest.approx(actual.to_numpy())
