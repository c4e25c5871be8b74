"""Reference parser for the raw extract files, built on Python's csv module."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from furrow.layout import EXTRACT_LAYOUT
from tests.support import Rows

_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Inf|NaN")
_ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "double": "float64",
    "string": "string",
}


def parse_value(text: str, type_name: str):
    if text in ("", "NA"):
        return None
    if type_name == "string":
        return text
    if type_name == "double":
        cleaned = text.replace("'", "").strip(" \t")
        return float(cleaned) if _NUMBER.fullmatch(cleaned) else None
    limit = 2 ** (63 if type_name == "bigint" else 31)
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit
        else None
    )


@dataclass
class ReferenceFile:
    file_no: int
    extract_name: str
    text: str

    def __post_init__(self):
        text = self.text.removeprefix("\ufeff")
        self.delimiter = ";" if self.extract_name == "land_use" else ","
        if self.extract_name in ("animals_year_round", "animals_summering"):
            self.delimiter = max(";,\t|", key=text.lstrip("\r\n").split("\n")[0].count)
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=self.delimiter)
        lines = [
            [field.strip(" \t") for field in fields] for fields in reader if fields
        ]
        self.headers, *self.records = lines or [[]]
        self.fields = EXTRACT_LAYOUT.get(self.extract_name, ())
        self.listed = {field.header for field in self.fields}
        self.accepted = bool(self.listed) and self.listed <= set(self.headers)
        self.regular = {
            record_no: record
            for record_no, record in enumerate(self.records, 1)
            if len(record) == len(self.headers)
        }

    def verdict(self) -> dict:
        return {
            "file_no": self.file_no,
            "extract_name": self.extract_name,
            "accepted": self.accepted,
            "missing_headers": len(self.listed - set(self.headers)),
            "extra_headers": len(set(self.headers) - self.listed),
            "records": len(self.records),
            "ragged_records": len(self.records) - len(self.regular),
        }

    def rows(self) -> Rows:
        return [
            {"file_no": self.file_no, "record_no": record_no}
            | {
                f.name: parse_value(record[self.headers.index(f.header)], f.type)
                for f in self.fields
            }
            for record_no, record in self.regular.items()
            if self.accepted
        ]


def load_reference_files(tables_dir: str, *extracts: str) -> list[ReferenceFile]:
    rows = (
        pq.read_table(f"{tables_dir}/extract_files.parquet")
        .sort_by("file_no")
        .to_pylist()
    )
    files = (
        ReferenceFile(row["file_no"], row["extract_name"], row["file_text"])
        for row in rows
    )
    return [file for file in files if not extracts or file.extract_name in extracts]


def _is_date(text: str) -> bool:
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def reference_types(files: list[ReferenceFile]) -> Rows:
    columns = defaultdict(list)
    for file in files:
        for header in set(file.headers) if file.accepted else ():
            raw_values = [
                record[file.headers.index(header)] for record in file.regular.values()
            ]
            columns[file.extract_name, header, header in file.listed] += raw_values
    type_checks = {
        "empty": lambda text: False,
        "bigint": lambda text: parse_value(text, "bigint") is not None,
        "double": lambda text: "'" not in text
        and parse_value(text, "double") is not None,
        "date": _is_date,
        "string": lambda text: True,
    }
    rows = []
    for (extract, header, in_layout), raw_values in columns.items():
        values = [text for text in raw_values if parse_value(text, "string")]
        rows.append(
            {
                "extract_name": extract,
                "header_text": header,
                "inferred_type": next(
                    name for name in type_checks if all(map(type_checks[name], values))
                ),
                "listed": in_layout,
                "value_count": len(values),
                "null_count": len(raw_values) - len(values),
            }
        )
    return rows


def reference_cells(files: list[ReferenceFile], declared_types: dict) -> Rows:
    inferred_types = defaultdict(dict)
    for row in reference_types(files):
        inferred_types[row["extract_name"]][row["header_text"]] = row["inferred_type"]
    cells = []
    for file in files:
        for header in set(file.headers) if file.accepted else ():
            dtype = declared_types.get(file.extract_name, {}).get(
                header, inferred_types[file.extract_name][header]
            )
            for record_no, record in file.regular.items():
                value = parse_value(
                    record[file.headers.index(header)], dtype.replace("date", "string")
                )
                cell = {
                    "file_no": file.file_no,
                    "record_no": record_no,
                    "header_text": header,
                }
                cell |= {"extract_name": file.extract_name, "column_type": dtype}
                cell |= {
                    f"{name}_value": None
                    for name in ("bigint", "double", "date", "string")
                }
                if value is not None:
                    cell[f"{dtype}_value"] = (
                        date.fromisoformat(value) if dtype == "date" else value
                    )
                cells.append(cell)
    return cells


def write_loaded_tables(tables_dir: str, output_dir: Path) -> str:
    """Parse the raw extract files and write their records as the eight Parquet extract tables."""
    output_dir.mkdir()
    for name, fields in EXTRACT_LAYOUT.items():
        records = (
            row
            for file in load_reference_files(tables_dir, name)
            for row in file.rows()
        )
        rows = [row | {"line_no": line_no} for line_no, row in enumerate(records)]
        schema = pa.schema(
            {"line_no": "int64"} | {f.name: _ARROW_TYPES[f.type] for f in fields}
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    pq.write_table(
        pq.read_table(f"{tables_dir}/crop_groups.parquet"),
        output_dir / "crop_groups.parquet",
    )
    return str(output_dir)
