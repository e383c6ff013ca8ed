"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabwright.plans import ingest_sql
from tabwright.sources.outputs import OutputFolder, OutputVersion
from tabwright.sources.tables import COUNT_COLUMNS
from tabwright.streaming import clubs, loading, monitoring, results_sql
from tabwright.streaming.runtime import Pace
from tests.odd_tables import VALID_LINE, write_parts
from tests.support import (
    assert_same_rows,
    predict_least_squares,
    parse_archived_lines,
    read_pandas,
    count_input_records,
    run_sql,
    to_pandas,
    get_well_formed_rows,
    write_csv_exports,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def delete_last_commit(output: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = output / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_restart(spark, job, source_dir: str, feed: str, work_dir: Path):
    """Run a job, simulate a crash, truncate the history, then restart with late and duplicate rows."""
    data_dir = work_dir / "data"
    output_dir = work_dir / "out"
    events = pq.read_table(f"{source_dir}/{feed}.parquet")
    write_parts(
        events.slice(events.num_rows // 3), data_dir / f"{feed}.parquet", n_parts=2
    )
    history = pq.read_table(f"{source_dir}/player_seasons.parquet")
    pq.write_table(history, data_dir / "player_seasons.parquet")
    job(spark, str(data_dir), str(output_dir), ONE_FILE_PER_BATCH)

    delete_last_commit(output_dir)
    pq.write_table(history.slice(0, 0), data_dir / "player_seasons.parquet")
    write_parts(
        events.slice(0, 2 * events.num_rows // 3),
        data_dir / f"{feed}.parquet",
        n_parts=2,
    )
    return job(spark, str(data_dir), str(output_dir), ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    ("job", "feed", "statement"),
    [
        (
            monitoring.stream_column_profile,
            "season_updates",
            results_sql.UPDATE_PROFILE,
        ),
        (
            monitoring.stream_outlier_alerts,
            "season_updates",
            results_sql.OUTLIER_ALERTS,
        ),
        (monitoring.stream_daily_errors, "scout_reports", results_sql.DAILY_ERRORS),
    ],
    ids=["profile", "alerts", "daily_errors"],
)
def test_includes_late_rows_and_drops_duplicates(
    spark, odd_tables, tmp_path, job, feed, statement
):
    result = run_with_restart(spark, job, odd_tables, feed, tmp_path)
    assert_same_rows(result, run_sql(odd_tables, statement))


def test_each_update_is_scored_exactly_once_by_initial_model(
    spark, odd_tables, tmp_path
):
    job = monitoring.stream_score_salaries
    feature_cols = list(COUNT_COLUMNS)
    result = run_with_restart(spark, job, odd_tables, "season_updates", tmp_path)
    history = read_pandas(odd_tables, "player_seasons").dropna(subset="salary")
    updates = read_pandas(odd_tables, "season_updates").groupby("update_id").first()
    means = history[feature_cols].mean()
    features = history[feature_cols].fillna(means)
    expected = predict_least_squares(features, history["salary"], updates.fillna(means))
    np.testing.assert_allclose(
        to_pandas(result, "update_id")["predicted_salary"], expected
    )


def test_current_records_match_batch_merge_of_all_updates(spark, odd_tables, tmp_path):
    job = clubs.stream_salary_by_club
    result = run_with_restart(spark, job, odd_tables, "season_updates", tmp_path)
    assert_same_rows(result, run_sql(odd_tables, results_sql.CURRENT_SALARY_BY_CLUB))
    merged = run_sql(odd_tables, ingest_sql.MERGED_SEASONS).drop_columns(
        "last_update_id"
    )
    assert_same_rows(
        clubs.read_current_records(OutputFolder(spark, str(tmp_path / "out"))), merged
    )


def test_upsert_avoids_full_scan_and_keeps_precision_after_replacing_outlier(
    spark, tmp_path
):
    history_df = spark.range(80_000).selectExpr(
        "id record_id", "id % 2 club_id", "0.1D salary"
    )
    history_df.write.parquet(f"{tmp_path}/player_seasons.parquet")
    schema = "record_id long, club_id long, salary double, update_id long, changed_at timestamp"

    def apply_update(update_id: int, club_id: int, salary: float) -> list:
        update_df = spark.createDataFrame(
            [(7, club_id, salary, update_id, None)], schema
        )
        update_df.write.mode("append").parquet(f"{tmp_path}/season_updates.parquet")
        club_salary_df = clubs.stream_salary_by_club(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return sorted(club_salary_df.collect())

    assert apply_update(1, 0, 4e300)[0] == pytest.approx(
        (0, 40_001, 40_001, 4e300 / 40_001)
    )
    assert 0 < count_input_records(spark, lambda: apply_update(2, 5, 3.0)) < 80_000 / 20
    assert apply_update(3, 1, 0.1) == [
        (0, 40_000, 40_000, 0.1),
        (1, 40_000, 40_000, 0.1),
    ]


def test_load_stats_are_per_file_regardless_of_file_name(spark, tmp_path):
    names = ["2024-01.csv", "2024-02.csv", "east.csv", "north.csv", "west.csv"]
    for n_lines, name in enumerate(names, start=1):
        (tmp_path / name).write_text(f"{VALID_LINE}\n" * n_lines)
    stats_df = loading.stream_load_season_files(
        spark, str(tmp_path), pace=ONE_FILE_PER_BATCH
    )
    assert sorted(stats_df.select("n_loaded", "export").collect()) == list(
        enumerate(names, start=1)
    )


def test_load_recovers_from_partial_batch_failure(
    spark, odd_tables, tmp_path, monkeypatch
):
    input_dir = write_csv_exports(odd_tables, tmp_path / "in", slice(2))
    output_dir = str(tmp_path / "out")
    loading.stream_load_season_files(spark, input_dir, output_dir)
    folder = OutputFolder(spark, output_dir)
    count_before = folder.read_all("seasons").count()

    write_csv_exports(odd_tables, tmp_path / "in", slice(2, None))
    original_write = OutputVersion.write

    def fail_on_stats_write(version, name, df):
        if name == "tally":
            raise OSError("disk full")
        return original_write(version, name, df)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(OutputVersion, "write", fail_on_stats_write)
        loading.stream_load_season_files(spark, input_dir, output_dir)
    assert folder.read_all("seasons").count() == count_before

    load_stats = to_pandas(
        loading.stream_load_season_files(spark, input_dir, output_dir), "file_id"
    )
    by_file = parse_archived_lines(odd_tables).to_pandas().groupby("file_id")
    counts = by_file["status"].value_counts().unstack(fill_value=0)
    n_null_salary = counts["loaded"] - by_file["salary"].count()
    expected = [
        counts["skipped"],
        counts["loaded"],
        counts["quarantined"],
        n_null_salary,
        by_file["salary"].mean(),
    ]
    np.testing.assert_allclose(load_stats.drop(columns="export").T, expected)
    assert_same_rows(
        folder.read_all("seasons").drop("export"), get_well_formed_rows(odd_tables)
    )
    assert folder.read_all("quarantine").count() == counts["quarantined"].sum()


def test_profile_is_readable_while_stream_runs(spark, tables, tmp_path):
    updates = pq.read_table(f"{tables}/season_updates.parquet")
    feed_dir = tmp_path / "season_updates.parquet"
    folder = OutputFolder(spark, str(tmp_path / "out"))

    def await_update_count(batch_id: int) -> int:
        deadline = time.monotonic() + 120
        while not folder.has(batch_id):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)
        row = folder.latest().read("profile").first()
        return row.n_values + row.n_null

    write_parts(updates.slice(0, 1), feed_dir, n_parts=1)
    pq.write_table(updates, tmp_path / "next.parquet")
    job = monitoring.stream_column_profile
    trigger = Pace(interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, str(tmp_path), folder.path, trigger)
        try:
            assert await_update_count(0) == 1
            (tmp_path / "next.parquet").rename(feed_dir / "next.parquet")
            assert await_update_count(1) == len(updates["update_id"].unique())
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 17


def test_empty_input_dir_returns_empty_load_stats(spark, tmp_path):
    assert loading.stream_load_season_files(spark, str(tmp_path)).count() == 0


def test_daily_errors_use_utc_regardless_of_session_time_zone(spark, tables):
    auckland_spark = spark.newSession()
    auckland_spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    daily_errors_df = monitoring.stream_daily_errors(auckland_spark, tables)
    assert_same_rows(daily_errors_df, run_sql(tables, results_sql.DAILY_ERRORS))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (monitoring.stream_column_profile, None),
        (monitoring.stream_outlier_alerts, results_sql.OUTLIER_ALERTS),
        (clubs.stream_salary_by_club, results_sql.CURRENT_SALARY_BY_CLUB),
    ],
    ids=["profile", "alerts", "clubs"],
)
def test_handles_empty_feed(spark, tables, tmp_path, job, statement):
    shutil.copy(f"{tables}/player_seasons.parquet", tmp_path)
    empty_updates = pq.read_table(f"{tables}/season_updates.parquet").slice(0, 0)
    pq.write_table(empty_updates, tmp_path / "season_updates.parquet")
    result = job(spark, str(tmp_path))
    if statement:
        assert_same_rows(result, run_sql(str(tmp_path), statement))
    else:
        assert [row[1:] for row in result.collect()] == [
            (0, 0, None, None, None, None)
        ] * 17
