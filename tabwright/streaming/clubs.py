"""Incrementally maintain the current season records and per-club salary aggregates under updates.

The table is a history snapshot, written once, plus a few runs of the latest updates per key, all
bucketed by ``record_id``. A batch reads only the buckets containing its keys. It subtracts the
before images from the club totals and adds the after images, so its cost scales with the batch
size rather than the history size.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, max_by, struct, when

from tabwright.functions import sql
from tabwright.operators.upsert import get_latest_per_key, upsert
from tabwright.session import cached, run_concurrently
from tabwright.sources.keyed import BucketedTable, hash_bucket_expr
from tabwright.sources.outputs import OutputFolder, OutputVersion
from tabwright.sources.tables import UPDATE_ORDER, read_table
from tabwright.streaming.runtime import Pace, publish_batches, read_table_stream

_KEY = "record_id"


def stream_salary_by_club(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the mean salary per club as updates change salaries and move records between clubs.

    Upserts each batch into the season table (see ``read_current_records``) and publishes ``clubs``
    in the same version.
    """
    folder = OutputFolder.at(spark, output_dir)
    if not _get_history_folder(folder).has(0):
        _write_initial_snapshot(
            read_table(spark, data_dir, "player_seasons"), _get_history_folder(folder)
        )
    history = _get_history_folder(folder).latest()

    def upsert_batch(batch_df: DataFrame, version: OutputVersion) -> None:
        prior_versions = folder.covering(version.number)
        with cached(get_latest_per_key(batch_df, _KEY, UPDATE_ORDER)) as latest_updates:
            deltas = _compute_salary_deltas(
                latest_updates,
                _open_records_table(history),
                [*map(_open_records_table, prior_versions)],
            )
            totals = [history, *prior_versions][-1].read("totals").union(deltas)
            runs_to_compact = [
                _open_records_table(run).read()
                for run in folder.absorbed_by(version.number)
            ]
            merged_run = reduce(DataFrame.unionByName, runs_to_compact, latest_updates)
            _write_version(
                version,
                get_latest_per_key(merged_run, _KEY, UPDATE_ORDER),
                merged_run.count(),
                totals,
            )

    updates = read_table_stream(spark, data_dir, "season_updates", pace).filter(
        f"{_KEY} IS NOT NULL"
    )
    publish_batches(updates, folder, upsert_batch, pace)
    return (folder.latest() if folder.has(0) else history).read("clubs")


def read_current_records(folder: OutputFolder) -> DataFrame:
    """Return the season table as of the last committed batch."""
    snapshot = _open_records_table(_get_history_folder(folder).latest()).read()
    runs = [
        _open_records_table(version).read()
        for version in folder.covering(folder.count())
    ]
    if not runs:
        return snapshot
    latest_updates = get_latest_per_key(
        reduce(DataFrame.unionByName, runs), _KEY, UPDATE_ORDER
    )
    return upsert(snapshot, latest_updates.select(snapshot.columns), _KEY)


def _write_initial_snapshot(seasons: DataFrame, folder: OutputFolder) -> None:
    with folder.new_version(0) as version:
        _write_version(
            version,
            seasons,
            seasons.count(),
            _compute_signed_salaries(seasons.withColumn("sign", lit(1))),
        )


def _write_version(
    version: OutputVersion, records: DataFrame, n_records: int, amounts: DataFrame
) -> None:
    def write_records() -> None:
        BucketedTable.write(records, _KEY, version.path_of("records"), n_records)

    def write_club_aggregates() -> None:
        sums = (F.sum(name).alias(name) for name in ("n_rows", "n_salaries", "amount"))
        totals = amounts.groupBy("club_id", "unit").agg(*sums).filter("n_rows > 0")
        by_club = version.write("totals", totals).groupBy("club_id")
        mean = expr(
            "try_divide(sum(double(amount) * unit), sum(n_salaries)) AS salary_mean"
        )
        counts = (F.sum(name).alias(name) for name in ("n_rows", "n_salaries"))
        version.write("clubs", by_club.agg(*counts, mean))

    run_concurrently(version.spark, write_records, write_club_aggregates)


def _compute_salary_deltas(
    latest_updates: DataFrame, history: BucketedTable, runs: Sequence[BucketedTable]
) -> DataFrame:
    """Return signed salaries for a batch's keys: before images subtract and after images add."""
    max_buckets = max(table.n_buckets for table in (history, *runs))
    buckets = [
        bucket
        for (bucket,) in latest_updates.select(hash_bucket_expr(_KEY, max_buckets))
        .distinct()
        .collect()
    ]
    candidates = latest_updates.withColumn("is_new", lit(True))
    for table in (history, *runs):
        candidates = candidates.unionByName(
            table.read(buckets), allowMissingColumns=True
        )

    # History rows have null ordering columns, so they sort as the oldest.
    image = struct("club_id", "salary")
    order_key = struct(*UPDATE_ORDER)
    before_image = max_by(image, when(isnull("is_new"), order_key))
    after_image = max_by(image, order_key)
    affected_records = candidates.join(latest_updates.select(_KEY), _KEY, "left_semi")
    image_pairs = affected_records.groupBy(_KEY).agg(
        before_image.alias("old"), after_image.alias("new")
    )
    signed_images = image_pairs.selectExpr("stack(2, -1, old, 1, new) AS (sign, image)")
    return _compute_signed_salaries(signed_images.select("sign", "image.*"))


def _compute_signed_salaries(signed_images: DataFrame) -> DataFrame:
    """Return each row image's contribution to its club's totals, negated if ``sign`` is -1.

    A salary is stored as a decimal ``amount`` times a ``unit`` chosen for its magnitude. Decimal
    sums are exact, so retracting even an extreme salary leaves no rounding error.
    """
    club_salaries = signed_images.filter("club_id IS NOT NULL").withColumn(
        "salary", expr(sql.finite("salary"))
    )
    unit = "pow(1e6, greatest(floor(log10(abs(salary)) / 6), -50))"
    return club_salaries.selectExpr(
        *("club_id", f"{unit} AS unit", "bigint(sign) AS n_rows"),
        "IF(salary IS NULL, 0L, sign) AS n_salaries",
        f"CAST(sign * salary / {unit} AS decimal(38, 18)) AS amount",
    )


def _get_history_folder(folder: OutputFolder) -> OutputFolder:
    return OutputFolder(folder.spark, f"{folder.path}/history")


def _open_records_table(version: OutputVersion) -> BucketedTable:
    return BucketedTable.open(version.spark, version.path_of("records"))
