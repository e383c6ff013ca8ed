"""Generate edge-case tables with hot keys, nulls, infinities, huge counts and unusual strings.

All injected values, including the malformed lines, are synthetic test data.
"""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_VALUES = {
    pa.float64(): [None, math.nan, math.inf, -math.inf, -0.0, 0.0],
    pa.int64(): [None, 0, -1, 4_000_000],
    pa.int32(): [None, 0, 2, -7],
    pa.string(): [
        None,
        "",
        "Rare",
        "nan",
        "a",
        "A ",
        "x.`y`",
        "it's",
        "￮",
        "\U0001d54d",
    ],
}

# Per table: the key column and the hot values, each assigned to about a third of the rows.
# The key seeds the RNG so that duplicate rows get identical changes.
KEYS_AND_HOT_VALUES = {
    "player_seasons": ("record_id", {"club_id": 1, "salary": 300.0, "agency": "Hot"}),
    "season_updates": ("update_id", {"record_id": 10_001}),
    "scout_reports": ("report_id", {"scout_id": 1, "star_chance": 0.1}),
    "batting_splits": ("record_id", {"home_hits": 50}),
    "events": ("event_id", {"value": 20.0}),
}

VALID_LINE = "426,104,3,50,32,53,2,580,150,5,68,49,63,N,E,140,316,18,100,N"
EDGE_CASE_LINES = [
    *(
        VALID_LINE.replace("426", count)
        for count in ("+5", "1e3", " 7", "4.0", "na", "٣")
    ),
    *(VALID_LINE.replace("426", count) for count in ("-0", "007", "N/A")),
    *(
        VALID_LINE.replace("316", count)
        for count in ("9" * 18, "9" * 17 + "8", "9" * 19)
    ),
    *(
        VALID_LINE.replace(",100,", salary)
        for salary in (",1.,", ",.5,", ",NaN,", ",-0.0,", ",007.50,")
    ),
    VALID_LINE.replace("N,E", '"N,E"'),
    VALID_LINE.replace("N,E", " n ,NA"),
    VALID_LINE.replace("N,E", "N\rx,E"),
    VALID_LINE + ",",
    VALID_LINE + " ",
    "," * 19,
    " ",
    "AtBat",
    "AtBat,",
    "",
]


def write_edge_case_tables(source: str, target: Path) -> None:
    """Inject edge cases into each table and write it as a directory of three Parquet files."""
    for name, (key, hot_values) in KEYS_AND_HOT_VALUES.items():
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = [
            _inject_edge_cases(row, table.schema, key, hot_values)
            for row in table.to_pylist()
        ]
        write_parts(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )

    lines = pq.read_table(f"{source}/season_lines.parquet")
    numbered_lines = [
        (8, 1, ""),
        *((9, line_no, text) for line_no, text in enumerate(EDGE_CASE_LINES, start=1)),
    ]
    edge_case_rows = [dict(zip(lines.column_names, line)) for line in numbered_lines]
    all_lines = pa.concat_tables(
        [lines, pa.Table.from_pylist(edge_case_rows, lines.schema)]
    )
    write_parts(all_lines, target / "season_lines.parquet")


def write_parts(table: pa.Table, output_dir: Path, n_parts: int = 3) -> None:
    """Distribute rows round-robin across ``n_parts`` new Parquet part files."""
    output_dir.mkdir(parents=True, exist_ok=True)
    n_existing = len(list(output_dir.iterdir()))
    for part in range(n_parts):
        row_indices = pa.array(range(part, table.num_rows, n_parts), pa.int64())
        pq.write_table(
            table.take(row_indices), output_dir / f"part-{n_existing + part}.parquet"
        )


def _inject_edge_cases(
    row: dict, schema: pa.Schema, key: str, hot_values: dict
) -> dict:
    rng = random.Random(row[key])
    for field in schema:
        if field.name in hot_values and rng.random() < 1 / 3:
            row[field.name] = hot_values[field.name]
        elif field.name not in (key, "sent_at") and rng.random() < 0.02:
            row[field.name] = rng.choice(EDGE_CASE_VALUES.get(field.type, [None]))
    return row
