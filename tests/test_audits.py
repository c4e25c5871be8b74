"""Test audits against reference SQL, and approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from furrow.audits import queries, sql
from tests.support import assert_same_rows, run_reference_sql, job_name, collect_rows

REFERENCE_SQL = {
    queries.audit_lost_values: sql.LOST_VALUES,
    queries.audit_repeated_keys: sql.REPEATED_KEYS,
    queries.audit_join_fanout: sql.JOIN_FANOUT,
    queries.audit_source_coverage: sql.SOURCE_COVERAGE,
    queries.audit_bridge_keys: sql.BRIDGE_KEYS,
    queries.audit_previous_outcome: sql.PREVIOUS_OUTCOMES,
    queries.heavy_farm_keys: sql.HEAVY_FARMS,
    queries.reconcile_crop_area: sql.CROP_AREA_BALANCE,
    queries.column_cardinality: sql.PANEL_CARDINALITY,
    queries.drop_constant_columns: sql.INFORMATIVE_COLUMNS,
    queries.complete_case_loss: sql.COMPLETE_CASE_LOSS,
    queries.panel_profile: sql.MEASURE_PROFILE,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=job_name)
def test_audit_matches_reference_sql(spark, tables, job):
    assert_same_rows(job(spark, tables), run_reference_sql(tables, REFERENCE_SQL[job]))


@pytest.mark.parametrize(
    "job, statement, estimate, slack",
    [
        (
            queries.approx_column_cardinality,
            sql.EXACT_REGISTER_CARDINALITY,
            "distinct_values",
            1,
        ),
        (queries.approx_distinct_farms, sql.EXACT_GROWER_COUNTS, "farms", 2),
    ],
    ids=["columns", "growers"],
)
def test_approx_distinct_counts_are_within_five_percent(
    spark, tables, job, statement, estimate, slack
):
    def index_by_group(rows):
        return {
            tuple(v for c, v in row.items() if c != estimate): row[estimate]
            for row in rows
        }

    approx_counts = index_by_group(collect_rows(job(spark, tables)))
    exact_counts = index_by_group(run_reference_sql(tables, statement))
    assert approx_counts.keys() == exact_counts.keys()
    for group, exact_count in exact_counts.items():
        assert abs(approx_counts[group] - exact_count) <= max(
            0.05 * exact_count, slack
        ), group


def test_approx_crop_quantiles_are_within_rank_tolerance(spark, tables):
    areas = {
        (row["crop_name"], row["survey_year"]): row["areas"]
        for row in run_reference_sql(tables, sql.SORTED_CROP_AREAS)
    }
    quantiles = queries.approx_crop_quantiles(spark, tables).collect()
    assert len(quantiles) == 5 * len(areas)
    for crop, year, percent, count, hectares in quantiles:
        values = areas[crop, year]
        assert count == len(values) and hectares in values
        assert bisect_left(values, hectares) <= (percent / 100 + 0.002) * count + 1
        assert bisect_right(values, hectares) >= (percent / 100 - 0.002) * count - 1


def test_writes_every_lost_value_with_farm_number(spark, awkward_tables, tmp_path):
    counts = collect_rows(
        queries.audit_lost_values(spark, awkward_tables, str(tmp_path / "lost"))
    )
    lost_df = spark.read.parquet(str(tmp_path / "lost" / "lost_values"))
    assert lost_df.columns == ["table_name", "farm_no", "column_name", "raw_value"]
    assert lost_df.count() == sum(row["lost_count"] for row in counts) > 0


def test_writes_selected_theme_without_constant_columns(spark, sample_tables, tmp_path):
    output = str(tmp_path)
    report_df = queries.drop_constant_columns(
        spark, sample_tables, output=output, theme="soil"
    )
    retained_columns = report_df.filter("theme = 'soil' AND kept").collect()
    written_df = spark.read.parquet(str(tmp_path / "informative_rows"))
    assert set(written_df.columns) == {row.column_name for row in retained_columns}
    assert (
        "theme" not in written_df.columns
        and written_df.count() == retained_columns[0].complete_rows
    )
