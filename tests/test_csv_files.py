"""Test the generic CSV reader against pandas. All files, including malformed ones, are synthetic."""

import pandas as pd
import pytest

from tabwright import UnfitData
from tabwright.plans import ingest
from tabwright.sources.csv_files import CsvFiles, read_csv
from tests.support import read_published_table, collect_stage_metrics

CSV_SAMPLES = {
    "quotes": 'id,name,pay\n1,"Joe ""Bull"", Jr",100\n2,"two\nlines",\n3,"a\\",7\n4,"""",""\n',
    "windows": '\N{BYTE ORDER MARK}"id","name"\r\n"1","a\r\n\r\nb"\r\n\r\n2, # x \r\n3\r\n"4"\r\n',
    "blanks": " \t\n\na,b\n\n\n1,x\n  \n,\n2,y",
    "truth": "a,b,c,d\nTrue,true,1,True\nFALSE,NA,True,maybe\n",
    "padded": "a,b,c,d\n 1,2.5 ,+007, NA\n-2 , 1e3,0,1\n",
    "gaps": "a,b,c\n#NA,-NaN,none\n1.#IND,2.5,-\n",
    "large": "a,b,c\n9223372036854775807,1234567890123456789012,-inf\n1,1,Infinity\n",
    "names": "a,,a,b.c\n1,2,3,4\n",
    "single": 'only\n1\n"2"\n\n3\n',
}


@pytest.mark.parametrize("name", CSV_SAMPLES)
def test_read_csv_matches_pandas(spark, tmp_path, name):
    path = tmp_path / "any.csv"
    path.write_bytes(CSV_SAMPLES[name].encode())
    actual = read_csv(spark, str(path))
    expected = pd.read_csv(path)
    assert actual.columns == list(expected)
    expected_rows = (
        expected.astype(object).where(expected.notna(), None).itertuples(index=False)
    )
    assert set(actual.collect()) == set(expected_rows) and actual.count() == len(
        expected
    )


def test_infers_schema_with_mixed_null_tokens(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text(
        'a;b.c;text;void;t\n1;N/A;"x;y";;true\nNA;-1e3;na;NA\n3000000000;.5;;;False\n'
    )
    df = read_csv(spark, str(path), separator=";", multi_line=False)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
        "boolean",
    ]
    assert df.collect() == [
        (1, None, "x;y", None, True),
        (None, -1000, "na", None, None),
        (3_000_000_000, 0.5, None, None, False),
    ]


def test_columns_are_matched_by_name_across_files(spark, tmp_path):
    for name, text in zip(
        "abc", ["hits,pay\n1,100\n", "Pay,club,hits\n200,x,2\n", "age\n"]
    ):
        (tmp_path / f"{name}.csv").write_text(text)
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["hits", "pay", "club", "age"]
    assert sorted(df.collect()) == [(1, 100, None, None), (2, 200, "x", None)]


def test_rows_with_extra_fields_are_rejected_or_quarantined(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text("id,pay\n1,100\n2,1,500\nx,7,\n")
    with pytest.raises(UnfitData, match="surplus"):
        read_csv(spark, str(path))
    assert ingest.load_csv_files(spark, str(path), str(tmp_path / "out")).collect() == [
        (1, 100)
    ]
    quarantined_rows = read_published_table(
        spark, tmp_path / "out", "quarantine"
    ).collect()
    assert sorted(row.fields for row in quarantined_rows) == [
        ["2", "1", "500"],
        ["x", "7", ""],
    ]


def test_header_scan_memory_does_not_grow_with_file_size(spark, tmp_path):
    def measure_peak_memory(n_records: int) -> int:
        path = tmp_path / f"{n_records}.csv"
        path.write_text("a,b\n" + f"1,{'x' * 300}\n" * n_records)
        stage_peaks = collect_stage_metrics(
            spark, lambda: CsvFiles.scan(spark, str(path)), "peakExecutionMemory"
        )
        return max(stage_peaks)

    assert measure_peak_memory(150_000) < measure_peak_memory(10) + 2**20
