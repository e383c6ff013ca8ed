"""Shared test helpers."""

import re
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tabwright.sources.outputs import OutputFolder
from tabwright.sources.tables import COUNT_COLUMNS, SEASON_SCHEMA


def table(spark: SparkSession, **columns) -> DataFrame:
    """Create a small DataFrame with a zero-based ``id``. All-null columns are cast to double."""
    arrays = {name: pa.array(column) for name, column in columns.items()}
    typed_arrays = {
        name: a.cast(pa.float64()) if a.type == pa.null() else a
        for name, a in arrays.items()
    }
    ids = pa.array(range(len(next(iter(typed_arrays.values())))), pa.int64())
    return spark.createDataFrame(pa.table({"id": ids, **typed_arrays}))


def read_published_table(spark: SparkSession, output_dir: Path, name: str) -> DataFrame:
    """Read a table from the latest complete version in a job's output directory."""
    return OutputFolder(spark, str(output_dir)).latest().read(name)


def count_input_records(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of records read from files across all tasks."""
    return sum(collect_stage_metrics(spark, action, "inputRecords"))


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> list[int]:
    """Return the given Spark metric for each stage that runs during ``action``."""
    context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    action()
    metric_values = []
    for stage_id in range(first_stage_id, get_next_stage_id()):
        # Long-running sessions evict skipped stages early. They read no input, so ignore them.
        with suppress(Py4JJavaError):
            metric_values.append(
                getattr(context.statusStore().lastStageAttempt(stage_id), metric)()
            )
    return metric_values


def least_squares(features, target, penalty: float = 0.0) -> tuple[np.ndarray, float]:
    """Fit all rows with NumPy and return the minimum-norm coefficients and the intercept."""
    x = np.asarray(features, float)
    y = np.asarray(target, float)
    augmented_x = np.vstack([x - x.mean(axis=0), np.sqrt(penalty) * np.eye(x.shape[1])])
    coefficients = np.linalg.lstsq(augmented_x, np.pad(y - y.mean(), (0, x.shape[1])))[
        0
    ]
    return coefficients, y.mean() - x.mean(axis=0) @ coefficients


def predict_least_squares(
    features: pd.DataFrame, target: pd.Series, new_features: pd.DataFrame
) -> pd.Series:
    """Return least-squares predictions for ``new_features``, scaling features for precision."""
    scale = features.std().replace(0, 1)
    coefficients, intercept = least_squares(features / scale, target)
    return (new_features[features.columns] / scale) @ coefficients + intercept


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(statement))


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read a table into pandas, replacing infinities with NaN."""
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return pdf.assign(**pdf.select_dtypes(float).replace([np.inf, -np.inf], np.nan))


def to_pandas(df: DataFrame, index: str | list[str] | None = None) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, indexed and sorted by ``index`` if given."""
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(index).sort_index() if index else pdf


def values(df: DataFrame, column: str, by: str = "id") -> list:
    """Collect a small DataFrame and return one column's values, sorted by the ``by`` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[by])]


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match in any row order. Null differs from NaN."""
    actual_table = actual.toArrow()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual_table, expected = actual_table.sort_by(sort_keys), expected.sort_by(
        sort_keys
    )
    for field in fields_floats_last:
        actual_col = actual_table[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_array_equal(
                actual_col.is_null(), expected_col.is_null(), err_msg=field.name
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def preprocess_in_pandas(
    train_pdf: pd.DataFrame, pdf: pd.DataFrame
) -> tuple[pd.DataFrame, pd.Series]:
    """Fit on ``train_pdf`` and return the 19 unscaled features and cleaned salary for ``pdf``."""
    count_cols = list(COUNT_COLUMNS)
    q1, q3 = train_pdf["salary"].quantile([0.25, 0.75])
    salary_bounds = max(0, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)

    def build_features(records: pd.DataFrame) -> pd.DataFrame:
        x = records[count_cols].astype(float).fillna(train_pdf[count_cols].mean())
        return x.assign(
            hm_run_ratio=x["hm_run"] / x["at_bat"].replace(0, np.nan),
            stat_product=x["hm_run"] * x["walks"] * x["c_hm_run"] * x["put_outs"],
        )

    train_features = build_features(train_pdf)
    features = build_features(pdf).fillna(train_features.mean())
    bin_edges = train_features["stat_product"].quantile([0.2, 0.4, 0.6, 0.8])
    features["tier"] = bin_edges.searchsorted(features["stat_product"])
    return features, pdf["salary"].clip(*salary_bounds).fillna(
        train_pdf["salary"].clip(*salary_bounds).mean()
    )


def write_csv_exports(
    data_dir: str, output_dir: Path, file_slice: slice = slice(None)
) -> str:
    """Recreate the CSV files archived in ``season_lines``, optionally limited by ``file_slice``."""
    output_dir.mkdir(exist_ok=True)
    lines = pd.read_parquet(f"{data_dir}/season_lines.parquet").sort_values("line_no")
    for file_id, texts in list(lines.groupby("file_id")["line_text"])[file_slice]:
        (output_dir / f"export-{file_id}.csv").write_text(
            "\n".join(texts) + "\n", encoding="utf-8"
        )
    return str(output_dir)


def parse_archived_lines(data_dir: str) -> pa.Table:
    """Parse each archived line into a ``status`` and, if it is well-formed, its typed fields."""

    def parse_field(text: str, data_type: str):
        if text in ("NA", "N/A", ""):
            return None
        if data_type == "string":
            return text
        if not re.fullmatch(r"-?[0-9]{1,18}(\.[0-9]+)?", text):
            raise ValueError(text)
        return int(text) if data_type == "bigint" else float(text)

    def parse_line(line: str) -> dict:
        if not line or line.startswith("AtBat,"):
            return {"status": "skipped"}
        try:
            fields = zip(SEASON_SCHEMA, line.split(","), strict=True)
            record = {
                f.name: parse_field(text, f.dataType.simpleString())
                for f, text in fields
            }
        except ValueError:
            return {"status": "quarantined"}
        return {"status": "loaded", **record}

    lines = pd.read_parquet(f"{data_dir}/season_lines.parquet").itertuples()
    rows = [{"file_id": line.file_id, **parse_line(line.line_text)} for line in lines]
    columns = [
        ("status", pa.string()),
        ("file_id", pa.int64()),
        *to_arrow_schema(SEASON_SCHEMA),
    ]
    return pa.Table.from_pylist(rows, pa.schema(columns))


def get_well_formed_rows(data_dir: str) -> pa.Table:
    """Return the rows expected from loading the archived lines."""
    return (
        parse_archived_lines(data_dir)
        .filter(pc.field("status") == "loaded")
        .drop_columns("status")
    )
