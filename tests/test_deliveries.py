"""Test ingestion of delivered files. All file contents and the secret are synthetic."""

import csv
import io
import random
from datetime import date
from math import inf, nan

import pytest

from furrow import cli
from furrow.files import empty_files
from furrow.functions.pseudonyms import Pseudonymizer
from furrow.layout import EXTRACT_LAYOUT, PANEL_COLUMNS
from furrow.sources import queries
from furrow.sources.cells import unpivot_extracts
from furrow.sources.delimited import read_delimited
from furrow.sources.deliveries import Deliveries
from furrow.sources.panel_store import PanelStore
from tests.plain_files import (
    ReferenceFile,
    reference_cells,
    load_reference_files,
    reference_types,
)
from tests.support import (
    assert_same_rows,
    get_query_plan,
    pseudonym,
    collect_rows,
    collect_stage_metrics,
    collect_column,
)


def test_validation_results_match_reference_parser(spark, tables):
    expected = [file.verdict() for file in load_reference_files(tables)]
    assert_same_rows(queries.validate_extract_files(spark, tables), expected)


def test_inferred_types_match_reference_parser(spark, tables):
    assert_same_rows(
        queries.infer_extract_types(spark, tables),
        reference_types(load_reference_files(tables)),
    )


def test_unpivoted_cells_match_reference_parser(spark, awkward_tables):
    declared_types = {"land_use": {"Andere Elemente": "double", "Zone": "bigint"}}
    files_df = spark.read.parquet(f"{awkward_tables}/extract_files.parquet")
    deliveries = Deliveries.from_texts(files_df)
    expected = reference_cells(load_reference_files(awkward_tables), declared_types)
    assert_same_rows(
        unpivot_extracts(spark, deliveries.typed_extracts(declared_types)), expected
    )


def random_herd_file(rng: random.Random, num_records: int, delimiter: str) -> str:
    headers = [field.header for field in EXTRACT_LAYOUT["animals_summering"]] + ["note"]
    rng.shuffle(headers)
    cells = [
        "7",
        " 2020 ",
        "",
        "NA",
        "0'5",
        'say "x"',
        '"',
        "a\nb",
        "\r\n\r\n",
        ";,|\t",
        "\\",
        "ü",
    ]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    line_end = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer, delimiter=delimiter, quoting=quoting, lineterminator=line_end
    )
    writer.writerow(headers)
    for _ in range(num_records):
        writer.writerow(
            rng.choices(cells, k=rng.choice([len(headers)] * 9 + [0, 3, 20]))
        )
    prefix = rng.choice(["", "\ufeff", line_end])
    return prefix + buffer.getvalue().removesuffix(rng.choice(["", line_end]))


@pytest.mark.parametrize("split", ["128m", "9000"])
def test_parsing_is_independent_of_split_size(spark, settings, tmp_path, split):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split,
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(3)
    delimiter_by_size = {0: ";", 5: ",", 700: "\t", 900: ",", 5_000: "|"}
    files = [
        ReferenceFile(
            num_records,
            "animals_summering",
            random_herd_file(rng, num_records, delimiter),
        )
        for num_records, delimiter in delimiter_by_size.items()
    ] + [ReferenceFile(-1, "animals_summering", "")]
    input_dir = tmp_path / "in box 100%"
    input_dir.mkdir()
    for file in files:
        (input_dir / f"{file.file_no}_{file.extract_name}.csv").write_bytes(
            file.text.encode()
        )

    deliveries = Deliveries.from_files(spark, str(input_dir))
    records_df = deliveries.records("animals_summering").drop(
        "file_name", "extract_name", "delimiter"
    )
    assert_same_rows(records_df, [row for file in files for row in file.rows()])
    checked_columns = ["file_no", "accepted", "records", "ragged_records"]
    expected = [
        {name: file.verdict()[name] for name in checked_columns} for file in files
    ]
    validation_df = deliveries.validate(
        f"{tmp_path}/quarantine", empty_files(spark, str(input_dir))
    )
    assert_same_rows(validation_df.select(checked_columns), expected)


def make_milk_file(values):
    return "\n".join(
        ["Jahr,Milch kg,BBS ID (as number)", *(f"2020,{value},1" for value in values)]
    )


def test_unescaped_quotes_in_file_text_do_not_drop_records(spark):
    edge_cases = {
        '5" pipe': '5" pipe',
        'a""b': 'a""b',
        '\t"b"\t': "b",
        '"x\n""y"""': 'x\n"y"',
        '"z': '"z',
    }
    raw_values, expected = (
        [*values, *map(str, range(1_000))]
        for values in (edge_cases, edge_cases.values())
    )
    file_rows = [(1, "milk_records", make_milk_file(raw_values))]
    files_df = spark.createDataFrame(
        file_rows, ["file_no", "extract_name", "file_text"]
    )
    records_df = (
        Deliveries.from_texts(files_df).records("milk_records").orderBy("record_no")
    )
    assert collect_column(records_df, "milk_kg") == expected


def test_parses_files_once_and_quarantines_record_with_unclosed_quote(spark, tmp_path):
    edge_cases = {
        '5" pipe': '5" pipe',
        'a""b': 'a""b',
        '"b"\t': "b",
        '"x\n""y"""': 'x\n"y"',
        "#": "#",
    }
    (tmp_path / "milk_records.csv").write_text(make_milk_file([*edge_cases, '"z', "7"]))
    deliveries = Deliveries.from_files(spark, str(tmp_path)).parsed()
    records_df = deliveries.records("milk_records").orderBy("record_no")
    assert collect_column(records_df, "milk_kg") == list(edge_cases.values())
    assert "Text" not in get_query_plan(records_df) and "CSV" not in get_query_plan(
        records_df
    )
    deliveries.validate(f"{tmp_path}/quarantine")
    ragged_df = spark.read.parquet(f"{tmp_path}/quarantine/ragged_records")
    assert collect_column(ragged_df, "record") == ['2020,"z,1\n2020,7,1']


@pytest.mark.parametrize("others", [0, 30_000])
def test_long_field_is_not_truncated_at_any_file_size(spark, tmp_path, others):
    remark = 'say "x",\r\n' * 950_000
    lines = [
        "id,remark",
        '1,"' + remark.replace('"', '""') + '"',
        *["2," + "y" * 300] * others,
    ]
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode())
    expected = [(1, remark)] + [(2, "y" * 300)] * others
    assert read_delimited(spark, str(tmp_path)).collect() == expected


def test_reads_multiline_headers_and_single_column_files(spark, tmp_path):
    (tmp_path / "a[1].csv").write_bytes('\ufeff\r\n"kg,\nnet",id\r\n5,1\r\n'.encode())
    (tmp_path / "b.csv").write_bytes(b'id\r\n\r\n2\r\n""\n')
    (tmp_path / "c.csv").write_bytes(b"\r\n\n")
    expected = [
        {"id": 1, "kg,\nnet": 5},
        {"id": 2, "kg,\nnet": None},
        {"id": None, "kg,\nnet": None},
    ]
    assert_same_rows(read_delimited(spark, str(tmp_path)), expected)


def test_read_delimited_unions_by_header_and_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id;Anz. tot;day;blank\n1; 2 ;2020-02-29;\n2;NA;;NA\n"
    )
    (tmp_path / "b.csv").write_text('id|day|Anz. tot|blank\n3|2021-01-01|"0.5"\n')
    df = read_delimited(spark, str(tmp_path), delimiter=None, types={"blank": "double"})
    assert df.columns == ["id", "Anz. tot", "day", "blank"]
    assert [type_name for _, type_name in df.dtypes] == [
        "bigint",
        "double",
        "date",
        "double",
    ]
    assert sorted(df.collect()) == [
        (1, 2.0, date(2020, 2, 29), None),
        (2, None, None, None),
        (3, 0.5, date(2021, 1, 1), None),
    ]


# Sample extracts listing only the fields under test; all other fields get a placeholder value.
SMALL_EXTRACTS = {
    "inspections": """farm_no,inspection_date,current_fail,previous_fail
        101,2020-03-01,0,NA  101,2020-09-15,0.25,0  101,2021-05-05,1,0.25  102,2019-01-01,0,1
        102,2018-12-31,1,0  103,2020-06-30,25,0  104,2020-07-01,0.5,0  105,NA,0,0""",
    "farm_structure": """
        farm_no,cantonal_id,survey_year,ln_ha,farmer_birth_year,has_structures,has_summer_structures
        101,BE1,2020,20,1'975,1,NA  101,BE1,2021,1'000,1'975,0,0
        102,ZH2,2019,0,0,0,NA  103,VS3,2020,10,1980,0,1""",
    "nutrient_flows": """cantonal_id,survey_year,hof_ntot,rec_ntot
        BE1,2020,-120.5,NA  VS3,2020,40,7  TI4,2020,9,9""",
    "milk_records": """farm_no,survey_year,milk_kg
        101,2020,120'000  101,2020,999  102,2019,NA  102,2019,500  104,2020,3'500""",
    "land_use": "farm_no,survey_year,grass_area,trees  101,2020,0.5,NA  103,2020,0.25,2",
    "crop_areas": """farm_no,survey_year,crop_label,ha
        101,2020,Brotgetreide,3  101,2020,Brotgetreide,2  101,2020,Unbekannt,4
        101,2021,Kartoffeln,1'000  102,2019,Brotgetreide,1  103,2020,Brotgetreide,2
        103,2020,Brotgetreide,NA  104,2020,Kartoffeln,5""",
    "animals_year_round": "farm_no,survey_year,cattle,pigs  101,2020,0.75,NA  103,2020,1,0",
    "animals_summering": "farm_no,survey_year,pigs,cattle  103,2020,0.25,0.5",
}
CHECKED_COLUMNS = (
    """farm result previous LN farmerBirthYear structures hofNtot recNtot milk
    grassArea trees breadCereals potatos cattle pigs""".split()
)
EXPECTED_SMALL_PANEL = [
    (
        "101",
        "Pass",
        None,
        20.0,
        1975,
        True,
        -120.5,
        0.0,
        12e4,
        50.0,
        0.0,
        25.0,
        0.0,
        75.0,
        0.0,
    ),
    (
        "101",
        "Fail",
        "Pass",
        20.0,
        1975,
        True,
        -120.5,
        0.0,
        12e4,
        50.0,
        0.0,
        25.0,
        0.0,
        75.0,
        0.0,
    ),
    (
        "101",
        "Fail",
        "Fail",
        1e3,
        1975,
        False,
        0.0,
        0.0,
        0.0,
        None,
        None,
        0.0,
        100.0,
        None,
        None,
    ),
    (
        "102",
        "Pass",
        "Fail",
        0.0,
        None,
        None,
        0.0,
        0.0,
        0.0,
        None,
        None,
        inf,
        nan,
        None,
        None,
    ),
    (
        "103",
        None,
        "Pass",
        10.0,
        1980,
        True,
        40.0,
        7.0,
        0.0,
        25.0,
        200.0,
        None,
        0.0,
        100.0,
        0.0,
    ),
    (
        "103",
        None,
        "Pass",
        10.0,
        1980,
        True,
        40.0,
        7.0,
        0.0,
        25.0,
        200.0,
        None,
        0.0,
        50.0,
        25.0,
    ),
    ("104", "Fail", "Pass", *[None] * 5, 3500.0, *[None] * 6),
]


def write_small_extracts(input_dir):
    input_dir.mkdir()
    for name, fields in EXTRACT_LAYOUT.items():
        sample_rows = csv.DictReader(SMALL_EXTRACTS[name].split())
        lines = [[*(field.header for field in fields), "Hofname"]]
        lines += [
            [*(row.get(field.name, "1") for field in fields), "Sonnhalde"]
            for row in sample_rows
        ]
        delimiter = ";" if name in ("land_use", "animals_year_round") else ","
        (input_dir / f"{name}.csv").write_text("\n".join(map(delimiter.join, lines)))


def test_cli_builds_panel_erases_farms_and_splits_end_to_end(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    key_file = tmp_path / "key"
    output_dir = tmp_path / "output"
    write_small_extracts(input_dir)
    (input_dir / "2_milk_records.csv").write_text("BBS ID (as number),Jahr\n103,2020\n")
    (input_dir / "3_milk_records.csv").write_text(
        "Jahr,BBS ID (as number),Milch kg\n2020,104,1\nTotal"
    )
    key_file.write_text("made-up secret\n")
    for _ in range(2):
        cli.main(
            [
                "build",
                f"--input={input_dir}",
                f"--key-file={key_file}",
                f"--output={output_dir}",
            ]
        )

    panel_df = PanelStore(spark, f"{output_dir}/panel").rows()
    key = Pseudonymizer("made-up secret")
    expected = [
        dict(zip(CHECKED_COLUMNS, (pseudonym(farm, key), *rest)))
        for farm, *rest in EXPECTED_SMALL_PANEL
    ]
    assert tuple(panel_df.columns) == PANEL_COLUMNS and len(panel_df.columns) == 76
    assert_same_rows(panel_df.select(CHECKED_COLUMNS), expected)

    rejected_df = spark.read.parquet(f"{output_dir}/quarantine/rejected_files")
    assert collect_column(rejected_df, "missing") == [["Milch kg"]]
    (ragged_row,) = collect_rows(
        spark.read.parquet(f"{output_dir}/quarantine/ragged_records")
    )
    assert (ragged_row["file_no"], ragged_row["record_no"], ragged_row["record"]) == (
        3,
        2,
        "Total",
    )
    output_bytes = b"".join(
        path.read_bytes() for path in output_dir.rglob("*") if path.is_file()
    )
    assert b"made-up secret" not in output_bytes and b"Sonnhalde" not in output_bytes

    (tmp_path / "leavers").write_text("101\n999\n")
    panel_arg = f"--panel={output_dir}/panel"
    cli.main(
        ["erase", panel_arg, f"--farms={tmp_path}/leavers", f"--key-file={key_file}"]
    )
    assert_same_rows(
        PanelStore(spark, f"{output_dir}/panel").rows().select(CHECKED_COLUMNS),
        expected[3:],
    )
    cli.main(
        [
            "split",
            panel_arg,
            "--theme=1",
            f"--output={output_dir}",
            "--predictors",
            "previous",
        ]
    )
    split_dfs = (
        spark.read.parquet(f"{output_dir}/{split}") for split in ("train", "test")
    )
    split_values = [collect_column(df, "previous") for df in split_dfs]
    assert sorted(split_values) == [[1], [2]]


def test_file_listing_avoids_one_task_per_file(spark, tmp_path):
    num_files = 20 * spark.sparkContext.defaultParallelism + 40
    for n in range(num_files):
        (tmp_path / f"{n}.csv").write_text(f"a,b\n{n},x\n")
    values = []
    stages = collect_stage_metrics(
        spark,
        lambda: values.extend(collect_column(read_delimited(spark, str(tmp_path)))),
    )
    assert sorted(values) == list(range(num_files))
    assert max(stage.numTasks() for stage in stages) < num_files / 4
