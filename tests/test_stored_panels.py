"""The panel store through stops at every step, and the jobs that need only a stored panel."""

from collections import Counter, defaultdict
from functools import partial
from itertools import count
from math import nan

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, raise_error

from furrow import layout
from furrow.audits.versions import compare_panels
from furrow.functions.pseudonyms import DEMO_KEY, SECOND_DEMO_KEY
from furrow.operators.categories import get_level_metadata
from furrow.plans import exports, queries, sql, updates
from furrow.plans.extension import extend_panel
from furrow.sources import panel_store
from furrow.sources.panel_store import PanelStore
from furrow.workspace import create_small_df
from tests.support import (
    assert_same_rows,
    sum_metric,
    pseudonym,
    collect_rows,
    collect_stage_metrics,
    collect_column,
)

OLD_ROWS = [(farm, year, "old") for farm in range(8) for year in (2020, 2021)]
NEW_ROWS = [(0, 2021, "new")]


def make_panel_df(spark, rows):
    keyed = [
        (pseudonym(f"{n}_{y}"), pseudonym(str(n)), n, y, theme) for n, y, theme in rows
    ]
    return create_small_df(
        spark, keyed, "ID string, farm string, n int, year int, theme string"
    )


def make_levels_df(spark, *themes):
    return create_small_df(
        spark, [("theme", t) for t in themes], "column_name string, level string"
    )


def read_store_contents(store):
    rows = store.rows().select("n", "year", "theme").collect()
    return sorted(rows), sorted(
        collect_column(store.levels().filter("column_name = 'theme'"), "level")
    )


@pytest.fixture
def store(spark, tmp_path):
    stored = PanelStore(spark, str(tmp_path))
    stored.write(
        make_panel_df(spark, OLD_ROWS),
        make_levels_df(spark, "old"),
        DEMO_KEY,
        buckets=4,
    )
    return stored


UPDATES = {
    "rebuild": (
        lambda store, rows, levels: store.write(rows, levels, DEMO_KEY),
        NEW_ROWS,
    ),
    "refresh": (
        lambda store, rows, levels: store.replace_years(rows, [2021], levels, DEMO_KEY),
        NEW_ROWS + OLD_ROWS[::2],
    ),
    "merge": (
        lambda store, rows, levels: store.replace_farm_years(rows, levels, DEMO_KEY),
        NEW_ROWS + OLD_ROWS[:1] + OLD_ROWS[2:],
    ),
}


@pytest.mark.parametrize("name", UPDATES)
def test_a_failed_update_leaves_one_whole_panel(
    spark, store, tmp_path, monkeypatch, name
):
    update, updated = UPDATES[name]
    rows = make_panel_df(spark, NEW_ROWS)
    levels = make_levels_df(spark, "new", "old")
    lost = raise_error("lost").cast("string")
    lost_rows = rows.withColumn("theme", lost)
    lost_levels = levels.withColumn("level", lost)
    for broken in [(lost_rows, levels), (rows, lost_levels)]:
        with pytest.raises(Exception, match="lost"):
            update(store, *broken)
        assert read_store_contents(store) == (OLD_ROWS, ["old"])

    write_files = PanelStore._write_files

    def stop_between_rows_and_levels(self, path, rows, levels, **options):
        is_copying = path == str(tmp_path)
        write_files(self, path, rows, lost_levels if is_copying else levels, **options)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(PanelStore, "_write_files", stop_between_rows_and_levels)
        update(store, rows, levels)
    assert read_store_contents(store) == (sorted(updated), ["new", "old"])
    update(store, rows, levels)
    assert read_store_contents(store) == (sorted(updated), ["new", "old"])
    assert spark.read.parquet(f"{tmp_path}/rows").count() == len(updated)


def test_one_late_row_rewrites_one_bucket_of_one_year(spark, store):
    before = set(store.rows().inputFiles())
    store.replace_farm_years(
        make_panel_df(spark, NEW_ROWS), make_levels_df(spark, "new", "old"), DEMO_KEY
    )
    assert len(before) > 4 and len(before - set(store.rows().inputFiles())) == 1


def test_erased_farms_are_in_no_file(spark, store, tmp_path):
    listed = create_small_df(
        spark, [(n,) for n in (*range(1, 8), 7, 99, None)], "farm_no bigint"
    )
    assert updates.erase_farms(store, listed, DEMO_KEY) == (7, 14)
    assert updates.erase_farms(store, listed, DEMO_KEY) == (0, 0)
    assert read_store_contents(store) == (OLD_ROWS[:2], ["old"])
    all_files = spark.read.parquet(f"{tmp_path}/rows", recursiveFileLookup=True)
    assert collect_column(all_files, "n") == [0, 0]


def read_farms_on_disk(folder):
    tables = (pq.ParquetFile(path).read() for path in folder.rglob("*.parquet"))
    return {
        n
        for table in tables
        if "n" in table.schema.names
        for n in table["n"].to_pylist()
    }


def make_farm_numbers_df(spark, *numbers):
    return create_small_df(spark, [(n,) for n in numbers], "farm_no bigint")


@pytest.mark.parametrize("name", [*UPDATES, "erasure"])
def test_an_erasure_reaches_what_a_killed_writer_left(
    spark, store, tmp_path, monkeypatch, name
):
    def killed_at(moment):
        # From that moment on, the writer can neither commit nor tidy up.
        def step(act, *arguments):
            if next(steps) >= moment:
                raise InterruptedError
            act(*arguments)

        steps = count()
        for action in (panel_store.write_json, panel_store._write_nothing):
            patch.setattr(panel_store, action.__name__, partial(step, action))

    for moment in range(3):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            killed_at(moment)
            if name == "erasure":
                updates.erase_farms(
                    store, make_farm_numbers_df(spark, 7 - moment), DEMO_KEY
                )
            else:
                UPDATES[name][0](
                    store, make_panel_df(spark, OLD_ROWS), make_levels_df(spark, "old")
                )
        updates.erase_farms(store, make_farm_numbers_df(spark, moment), DEMO_KEY)
        assert moment not in read_farms_on_disk(tmp_path) >= {3, 4}
        assert not read_farms_on_disk(tmp_path / "staged")


def test_an_erasure_reaches_the_files_of_a_killed_spark_job(spark, store, tmp_path):
    make_panel_df(spark, [(99, 2020, "old")]).write.parquet(
        f"{tmp_path}/rows/.spark-staging-1"
    )
    assert updates.erase_farms(store, make_farm_numbers_df(spark, 99), DEMO_KEY) == (
        0,
        0,
    )
    assert read_farms_on_disk(tmp_path) == set(range(8)) and read_store_contents(
        store
    ) == (OLD_ROWS, ["old"])


def test_level_counts_follow_replaced_parts_without_a_pass_over_the_rows(
    spark, store, tmp_path
):
    def usage():
        return dict(store.level_usage().select("level", "row_count").collect())

    counts = set((tmp_path / "counts").rglob("*.parquet"))
    store.replace_farm_years(make_panel_df(spark, NEW_ROWS), None, DEMO_KEY)
    assert len(counts - set((tmp_path / "counts").rglob("*.parquet"))) == 1
    assert usage() == {"old": 15, "new": 1, "2020": 8, "2021": 8}
    store.replace_years(
        make_panel_df(spark, [(0, 2022, "rare")]), [2021, 2022], None, DEMO_KEY
    )
    assert usage() == {"old": 8, "rare": 1, "2020": 8, "2022": 1}
    updates.erase_farms(store, make_farm_numbers_df(spark, 0), DEMO_KEY)
    for file in (tmp_path / "rows").rglob("*.parquet"):
        file.write_text("made unreadable for the test")
    assert usage() == {"old": 7, "rare": 0, "2020": 7, "2022": 0}


def test_finding_a_farm_reads_a_small_part_of_the_panel(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(panel_store.ROW_FILE_OPTIONS, "parquet.block.size", 100_000)
    rows = make_panel_df(
        spark, [(n, year, "old") for year in (2020, 2021) for n in range(20_000)]
    )
    built, streamed = (
        PanelStore(spark, f"{tmp_path}/{name}") for name in ("built", "streamed")
    )
    built.write(rows.coalesce(1), make_levels_df(spark), DEMO_KEY, buckets=2)
    streamed.append(rows.coalesce(1), make_levels_df(spark), DEMO_KEY, batch_id=0)
    for store in (built, streamed):
        found = updates.find_farms(
            store, make_farm_numbers_df(spark, 77, 77, None, -1), DEMO_KEY
        )
        assert sum_metric(found, "FileScan", "numOutputRows") < 40_000 / 20
        assert collect_column(found, "n") == [77, 77]
    many = updates.find_farms(
        built, make_farm_numbers_df(spark, *range(-500, 500)), DEMO_KEY
    )
    assert sorted(collect_column(many, "n")) == sorted([*range(500)] * 2)


def test_a_further_source_may_clash_with_any_name(spark, store):
    names = ["no", "season", "THEME", "theme", "theme_x", "Year", "part", "id"]
    given = [(0, 2020, None, "a", 1, 2, 3, 4), (0, 2020, "z", "b", 5, 6, 7, 8)]
    source = spark.createDataFrame(given).toDF(*names)
    with pytest.raises(ValueError, match="another secret"):
        extend_panel(store, store, source, SECOND_DEMO_KEY, "no", "season")
    with pytest.raises(ValueError, match="identify"):
        extend_panel(
            store, store, source.toDF(*names[:-1], "Farm_no"), DEMO_KEY, "no", "season"
        )

    extend_panel(store, store, source, DEMO_KEY, "no", "season")
    added = ["theme_x_x", "THEME_y", "theme_y_y", "theme_x", "Year_y", "part_y", "id_y"]
    assert store.rows().columns == ["ID", "farm", "n", "year", *added]
    assert Counter(store.rows().select(added).collect()) == {
        ("old", *given[1][2:]): 1,
        ("old", *[None] * 6): 15,
    }
    assert ("theme_x_x", "old", 1, 16) in store.level_usage().collect()
    with pytest.raises(ValueError, match="differ"):
        store.replace_farm_years(make_panel_df(spark, NEW_ROWS), None, DEMO_KEY)


def test_each_export_carries_all_levels_and_a_second_run_replaces_them(
    spark, store, tmp_path
):
    exports.export_partitions(store, str(tmp_path), by="n")
    themes = ["AV", "av", "AV ", "", None, "unknown"]
    rows = make_panel_df(spark, [(n, 2020, theme) for n, theme in enumerate(themes)])
    store.write(rows, make_levels_df(spark, "unused"), DEMO_KEY)
    exports.export_partitions(store, str(tmp_path), by="theme")

    parts = [
        spark.read.parquet(str(folder))
        for folder in (tmp_path / "exports").glob("export=*")
    ]
    assert sorted(collect_column(part, "n") for part in parts) == [
        [n] for n in range(len(themes))
    ]
    for part in parts:
        assert part.columns == rows.columns
        narrowed = part.filter("n > 0").select("theme")
        assert get_level_metadata(narrowed) == {
            "theme": ["", "AV", "AV ", "av", "unknown", "unused"]
        }


def test_a_batch_is_unseen_until_it_is_complete_and_is_never_stored_twice(
    spark, tmp_path
):
    store = PanelStore(spark, str(tmp_path))
    store.append(
        make_panel_df(spark, OLD_ROWS),
        make_levels_df(spark, "old"),
        DEMO_KEY,
        batch_id=0,
    )
    rows = make_panel_df(spark, NEW_ROWS)
    levels = make_levels_df(spark, "new", "old")
    with pytest.raises(Exception, match="lost"):
        store.append(
            rows, levels.filter("raise_error('lost') IS NULL"), DEMO_KEY, batch_id=1
        )
    assert read_store_contents(store) == (OLD_ROWS, ["old"])
    for _ in range(2):
        store.append(rows, levels, DEMO_KEY, batch_id=1)
    assert read_store_contents(store) == (sorted(OLD_ROWS + NEW_ROWS), ["new", "old"])


def reference_panel_diff(old, new):
    def comparable(name, value):
        rounded = (
            float(np.float32(value)) if value and name in layout.CROP_COLUMNS else value
        )
        return repr(rounded + 0.0 if isinstance(value, float) else value)

    sides = defaultdict(lambda: (Counter(), Counter()))
    for side, rows in enumerate((old, new)):
        for row in rows:
            sides[row["ID"]][side][
                tuple(comparable(*cell) for cell in row.items())
            ] += 1
    compared = []
    for farm_year, (before, after) in sides.items():
        statuses = {"added": not before, "removed": not after, "same": before == after}
        columns = zip(layout.PANEL_COLUMNS, zip(*before), zip(*after))
        compared.append(
            {
                "ID": farm_year,
                "status": next(
                    (status for status, holds in statuses.items() if holds), "changed"
                ),
                "old_rows": before.total(),
                "new_rows": after.total(),
                "changed_columns": sorted(
                    name for name, a, b in columns if set(a) != set(b)
                ),
            }
        )
    return compared


def test_comparing_two_versions(spark):
    def version(*rows):
        given = create_small_df(
            spark, rows, "ID string, theme string, LN double, alps double"
        )
        absent = [name for name in layout.PANEL_COLUMNS if name not in given.columns]
        return given.withColumns(dict.fromkeys(absent, lit(1.0))).select(
            *layout.PANEL_COLUMNS
        )

    old = version(
        *[("same", None, nan, 0.1), ("same", "a", -0.0, None), ("gone", "a", 1.0, 1.0)],
        *[
            ("twice", "a", 1.0, 1.0),
            ("edited", "a", 0.0, 1.0),
            ("edited", "b", None, 1.0),
        ],
    )
    new = version(
        *[
            ("same", "a", 0.0, None),
            ("same", None, nan, 0.1 + 1e-12),
            ("come", "a", 1.0, 1.0),
        ],
        *[("twice", "a", 1.0, 1.0)] * 2 + [("edited", "A", -0.0, 1.0)],
    )
    compared = compare_panels(old, new)
    assert sorted(compared.collect()) == [
        ("come", "added", 0, 1, []),
        ("edited", "changed", 2, 1, ["LN", "theme"]),
        ("gone", "removed", 1, 0, []),
        ("same", "same", 2, 2, []),
        ("twice", "changed", 1, 2, []),
    ]
    assert_same_rows(
        compared, reference_panel_diff(collect_rows(old), collect_rows(new))
    )


def test_unchanged_rows_are_compared_without_being_shuffled(spark):
    values = (
        f"double(hash(id, '{name}')) AS {name}" for name in layout.PANEL_COLUMNS[1:]
    )
    rows = spark.range(10_000).selectExpr("string(id DIV 10) AS ID", *values)
    # In one farm-year, a value trades places with the null beside it.
    old, new = (
        rows.withColumns({"LN": expr(f"IF(ID = '7', {first}, LN)")}).withColumns(
            {"SAK": expr(f"IF(ID = '7', {second}, SAK)")}
        )
        for first, second in (("1D", "NULL"), ("NULL", "1D"))
    )
    found = []
    stages = collect_stage_metrics(
        spark, lambda: found.extend(compare_panels(old, new).collect())
    )
    differing = [row for row in found if row.status != "same"]
    assert len(found) == 1_000 and differing == [
        ("7", "changed", 10, 10, ["LN", "SAK"])
    ]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 50 * 10_000
