"""Small extracts with deliberately corrupted values. All of the data is synthetic."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from furrow.layout import (
    ANIMAL_COLUMNS,
    EXTRACT_LAYOUT,
    REGISTER_MEASURES,
    REGISTER_YEARS,
)

LOOKUP_TABLES = ("crop_groups", "extract_headers")
HOT_FARM_NO = 99_999

NUMBER_TEXTS = [
    *(
        "1'200.5",
        " 7\t",
        "+.5",
        "3.",
        "1e2",
        "-4",
        "0",
        "-0",
        "Inf",
        "-Inf",
        "NaN",
        "3000000000",
    ),
    *("", "NA", "1,5", "2f", "0x10", "inf", "1’200", "5\n", "٣", "--1", "'"),
]
DATE_TEXTS = [
    *(
        "2020/2/29",
        "2021-02-29",
        "0000-01-01",
        "1500-06-01",
        "2018-12-31",
        "2019-01-01T00:00",
    ),
    *(
        "2026-01-05",
        "2023-1-123",
        "2022-13-01",
        " 2020-01-01",
        "01.02.2020",
        "2020",
        "",
    ),
]
CATEGORY_TEXTS = [
    "",
    " ",
    "NA",
    "ja",
    "Ja ",
    "é",
    "é",
    "\U0001f404",
    "\uffee",
    "a'b\"c\\",
    "x/y=z",
]
DOUBLES = [math.nan, math.inf, -math.inf, 0.0, -0.0, -0.5, -1.0, 1.0, 25.0]

_NUMBER_COLUMNS = {
    *REGISTER_MEASURES,
    *REGISTER_YEARS,
    *ANIMAL_COLUMNS,
    "milk_kg",
    "ha",
}

_MILK_HEADER = "BBS ID (as number),Jahr,Milch kg"
_CROP_HEADER = "ha,Kultur++,Jahr,BBS ID (as number)"
EDGE_CASE_FILES = [
    ("milk_records", ""),
    ("milk_records", "\ufeff"),
    ("milk_records", f"\r\n\n{_MILK_HEADER}"),
    ("milk_records", f"{_MILK_HEADER},Jahr,,only here\n"),
    ("milk_records", f'\ufeff{_MILK_HEADER},Jahr\r\n+7, 2020\t,"1\'5""\r\n\r\n,0",x'),
    ("milk_records", f'{_MILK_HEADER}\r\n \r\n""\r\n,,'),
    (
        "milk_records",
        f"{_MILK_HEADER}\n9223372036854775808,2147483648,\\\n1.0,NA, NA \n1,2,3,4",
    ),
    ("milk_records", _MILK_HEADER.replace(",", ";") + "\n1;2020;5\n"),
    (
        "crop_areas",
        f"{_CROP_HEADER},seen\nInf, Silomais ,NA,,2020-02-29\n-Inf,Silomais,,,\n",
    ),
    (
        "crop_areas",
        f"{_CROP_HEADER}\nx,Kartoffeln,2020,1\n2,Kartoffeln,2020,1\nTotal\n",
    ),
    ("crop_areas", "ha,Kultur\n1,Silomais\n"),
    ("crop_areas", ""),
    ("Milk records/2020 +ü%.v1", f"{_MILK_HEADER}\n1,2020,5\n"),
    ("", "a\n1\n"),
]


def _edge_case_values(field: pa.Field) -> list:
    if field.name in _NUMBER_COLUMNS:
        return NUMBER_TEXTS
    by_name = {
        "farm_no": [-1, 0, 2**62],
        "survey_year": [2026, 0, -5, 2**31 - 1],
        "cantonal_id": ["NA", "a_2020", ""],
        "inspection_date": DATE_TEXTS,
    }
    by_type = {
        pa.string(): CATEGORY_TEXTS,
        pa.float64(): DOUBLES,
        pa.int32(): [0, 2, -1],
    }
    return by_name.get(field.name) or by_type.get(field.type, [None])


def _corrupt_table(name: str, table: pa.Table, rng: random.Random) -> list[dict]:
    rows = table.to_pylist()
    rows += [dict(row) for row in rng.sample(rows, len(rows) // 12)]
    rng.shuffle(rows)
    for line_no, row in enumerate(rows, -20):
        if (
            name in ("inspections", "crop_areas", "milk_records")
            and rng.random() < 1 / 3
        ):
            row["farm_no"] = HOT_FARM_NO
        for field in table.schema:
            if rng.random() < 0.04:
                row[field.name] = rng.choice(
                    [None, rng.choice(_edge_case_values(field))]
                )
        if "line_no" in row:
            row["line_no"] = line_no
    return rows


def _add_edge_case_files(files: pa.Table) -> list[dict]:
    rows = files.to_pylist()
    return rows + [
        {**rows[0], "file_no": file_no, "extract_name": extract, "file_text": text}
        for file_no, (extract, text) in enumerate(EDGE_CASE_FILES, -3)
    ]


def _write_tables(source_dir: str, output_dir: Path, transform) -> str:
    for name in (*EXTRACT_LAYOUT, "extract_files", *LOOKUP_TABLES):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name not in LOOKUP_TABLES:
            table = pa.Table.from_pylist(transform(name, table), table.schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(source_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Copy the tables, adding nulls, invalid values, duplicates and skew.

    One hot farm key gets about a third of the inspection, crop and milk rows.
    """
    rng = random.Random(seed)

    def add_edge_cases(name: str, table: pa.Table) -> list[dict]:
        return (
            _add_edge_case_files(table)
            if name == "extract_files"
            else _corrupt_table(name, table, rng)
        )

    return _write_tables(source_dir, output_dir, add_edge_cases)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    return _write_tables(source_dir, output_dir, lambda name, table: [])
