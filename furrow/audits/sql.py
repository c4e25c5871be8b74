"""DuckDB reference queries that define the expected audit results."""

from furrow import layout
from furrow.audits.keys import UNIQUE_KEY_EXTRACTS, YEARLY_EXTRACTS
from furrow.audits.queries import LOSS_CANDIDATES
from furrow.functions.sql import (
    DATED_INSPECTIONS,
    FIRST_REGISTER_ROWS,
    KNOWN_CROPS,
    RECENT_INSPECTIONS,
    date,
    render_each,
    finite,
    key,
    number,
    outcome,
)
from furrow.plans.sql import PANEL


def _lost_values_sql(table: str, column: str, parse=number) -> str:
    is_lost = f"{column} IS NOT NULL AND {parse(column)} IS NULL"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({column}) AS null_count, count(*) FILTER ({is_lost}) AS lost_count,
    count(DISTINCT {column}) FILTER ({is_lost}) AS lost_distinct
FROM {table}"""


def _known_label_sql(column: str) -> str:
    return f"nullif({column} IN (SELECT crop_label FROM crop_groups), false)"


LOST_VALUES = " UNION ALL ".join(
    [
        *(
            _lost_values_sql("farm_structure", name)
            for name in layout.REGISTER_MEASURES
        ),
        *(_lost_values_sql("farm_structure", name) for name in layout.REGISTER_YEARS),
        _lost_values_sql("milk_records", "milk_kg"),
        _lost_values_sql("crop_areas", "ha"),
        _lost_values_sql("crop_areas", "crop_label", _known_label_sql),
        *(
            _lost_values_sql(herd, name)
            for herd in layout.HERD_EXTRACTS
            for name in layout.ANIMAL_COLUMNS
        ),
        _lost_values_sql("inspections", "inspection_date", date),
        _lost_values_sql("inspections", "current_fail", outcome),
        _lost_values_sql("inspections", "previous_fail", outcome),
    ]
)


def _duplicate_keys_sql(table: str) -> str:
    columns = [field.name for field in layout.EXTRACT_LAYOUT[table]]
    return f"""
SELECT '{table}' AS table_name, {key(columns[0])} AS key_text, count(*) AS row_count,
    count(DISTINCT row({", ".join(columns)})) AS versions
FROM {table} GROUP BY key_text HAVING count(*) > 1"""


REPEATED_KEYS = " UNION ALL ".join(map(_duplicate_keys_sql, UNIQUE_KEY_EXTRACTS))

_FARM_YEAR_JOIN_CONDITION = (
    "s.farm_no IS NOT DISTINCT FROM i.farm_no AND s.survey_year = i.year"
)

JOIN_FANOUT = f"""
SELECT *, inspection_rows * greatest(bridged_rows, 1) * greatest(area_rows, 1)
    * greatest(animal_rows, 1) AS panel_rows
FROM (
    SELECT i.*,
        (SELECT count(*) FROM farm_structure s WHERE {_FARM_YEAR_JOIN_CONDITION}) AS structure_rows,
        (SELECT count(*) FROM farm_structure s LEFT JOIN nutrient_flows n
            ON {key("s.cantonal_id", "s.survey_year")} = {key("n.cantonal_id", "n.survey_year")}
            WHERE {_FARM_YEAR_JOIN_CONDITION}) AS bridged_rows,
        (SELECT count(*) FROM land_use s WHERE {_FARM_YEAR_JOIN_CONDITION}) AS area_rows,
        (SELECT count(*) FROM animals_year_round s WHERE {_FARM_YEAR_JOIN_CONDITION})
            + (SELECT count(*) FROM animals_summering s WHERE {_FARM_YEAR_JOIN_CONDITION}) AS animal_rows
    FROM (SELECT farm_no, year, count(*) AS inspection_rows
          FROM {RECENT_INSPECTIONS} GROUP BY ALL) i)
WHERE panel_rows > inspection_rows"""

_COVERAGE_SOURCES = {name: name for name in YEARLY_EXTRACTS} | {
    "nutrient_flows": "farm_structure JOIN nutrient_flows USING (cantonal_id, survey_year)"
}
_COVERAGE_TEMPLATE = """
    SELECT year, '{0}' AS table_name, count(i.farm_no) AS inspected_farms,
        count(*) FILTER (i.farm_no = h.farm_no) AS matched_farms,
        count(h.farm_no) FILTER (i.farm_no IS NULL) AS unused_farms
    FROM inspected i
    FULL JOIN (SELECT DISTINCT farm_no, survey_year AS year FROM {1}) h USING (farm_no, year)
    GROUP BY year"""

SOURCE_COVERAGE = f"""
WITH inspected AS (SELECT DISTINCT farm_no, year FROM {RECENT_INSPECTIONS})
SELECT *, matched_farms / inspected_farms AS coverage
FROM ({render_each(_COVERAGE_TEMPLATE, _COVERAGE_SOURCES, " UNION ALL ")}) WHERE inspected_farms > 0"""

BRIDGE_KEYS = f"""
SELECT key_text, if(count(s.line_no) = 0, 'orphan', 'shared') AS problem, nutrient_rows,
    count(s.line_no) AS structure_rows,
    count(DISTINCT coalesce(s.farm_no::varchar, 'NA')) FILTER (s.line_no IS NOT NULL) AS farms
FROM (SELECT {key("cantonal_id")} AS key_text, count(*) AS nutrient_rows
      FROM nutrient_flows GROUP BY ALL)
LEFT JOIN farm_structure s ON key_text = {key("cantonal_id")}
GROUP BY key_text, nutrient_rows HAVING farms <> 1"""

_SKEWED_KEYS_TEMPLATE = """(
    SELECT '{0}' AS table_name, farm_no, sum(count(*)) OVER ()::bigint AS table_rows,
        count(*) AS estimated_rows
    FROM {0} WHERE farm_no IS NOT NULL GROUP BY farm_no
    QUALIFY estimated_rows * 100 >= table_rows)"""

HEAVY_FARMS = render_each(
    _SKEWED_KEYS_TEMPLATE, ["crop_areas", "inspections", "milk_records"], " UNION ALL "
)

PREVIOUS_OUTCOMES = f"""
WITH dated AS (SELECT * FROM {DATED_INSPECTIONS} WHERE farm_no IS NOT NULL AND theme IS NOT NULL)
SELECT i.line_no, e.line_no AS earlier_line_no, i.previous, e.result AS earlier_result,
    CASE WHEN e.line_no IS NULL THEN 'no_history' WHEN i.previous = e.result THEN 'agrees'
        WHEN i.previous <> e.result THEN 'differs' ELSE 'unknown' END AS status
FROM dated i LEFT JOIN dated e ON e.farm_no = i.farm_no AND e.theme = i.theme AND e.date < i.date
WHERE i.year >= 2019
QUALIFY row_number() OVER (PARTITION BY i.line_no ORDER BY e.date DESC, e.line_no DESC) = 1"""

CROP_AREA_BALANCE = f"""
SELECT farm_no, survey_year, count(crop_name) AS crop_rows,
    count(crop_name) - count(ha) AS bad_rows, area AS registered_ha, sum(ha) AS crop_ha,
    CASE WHEN area > 0 THEN sum(ha) / area * 100 END AS covered_percent
FROM (SELECT farm_no, survey_year FROM farm_structure
      UNION SELECT farm_no, survey_year FROM crop_areas)
LEFT JOIN {FIRST_REGISTER_ROWS} USING (farm_no, survey_year)
LEFT JOIN (SELECT * FROM {KNOWN_CROPS} WHERE crop_name NOT IN ('nonAgArea', 'alps'))
    USING (farm_no, survey_year)
WHERE farm_no IS NOT NULL AND survey_year IS NOT NULL
GROUP BY farm_no, survey_year, area"""

_COMPARISON_EXPRS = {
    name: f"{name}::float" if name in layout.CROP_COLUMNS else f'"{name}"'
    for name in layout.PANEL_COLUMNS
}
_DISTINCT_COUNT_TEMPLATE = """
    SELECT '{0}' AS column_name, count(*) AS distinct_values
    FROM (SELECT DISTINCT {1} FROM panel)"""

PANEL_CARDINALITY = f"""
WITH panel AS MATERIALIZED ({PANEL}) {render_each(_DISTINCT_COUNT_TEMPLATE, _COMPARISON_EXPRS, " UNION ALL ")}"""

_IS_MISSING_EXPRS = {
    name: (
        f"coalesce(isnan({name}), true)"
        if name in layout.MEASURE_COLUMNS
        else f'("{name}" IS NULL)'
    )
    for name in layout.PANEL_COLUMNS
}
_INFORMATIVE_COLUMN_TEMPLATE = """
    SELECT theme, '{0}' AS column_name, count(*) AS complete_rows, count(DISTINCT "{0}") > 1 AS kept
    FROM complete GROUP BY theme"""

INFORMATIVE_COLUMNS = f"""
WITH complete AS MATERIALIZED (SELECT * FROM ({PANEL}) WHERE NOT ({render_each("{1}", _IS_MISSING_EXPRS, " OR ")}))
{render_each(_INFORMATIVE_COLUMN_TEMPLATE, layout.PANEL_COLUMNS, " UNION ALL ")}"""

_CANDIDATE_MISSING_EXPRS = {name: _IS_MISSING_EXPRS[name] for name in LOSS_CANDIDATES}
_CASE_LOSS_TEMPLATE = """
    SELECT theme, '{0}' AS column_name, count(*) AS theme_rows,
        count(*) FILTER (gaps = 0) AS complete_rows, count(*) FILTER ({1}) AS missing_rows,
        count(*) FILTER ({1} AND gaps = 1) AS regained_rows
    FROM themed GROUP BY theme"""

COMPLETE_CASE_LOSS = f"""
WITH themed AS MATERIALIZED (
    SELECT *, {render_each("{1}::integer", _CANDIDATE_MISSING_EXPRS, " + ")} AS gaps FROM ({PANEL}) WHERE theme IS NOT NULL)
{render_each(_CASE_LOSS_TEMPLATE, _CANDIDATE_MISSING_EXPRS, " UNION ALL ")}"""

MEASURE_PROFILE = f"""
SELECT year, column_name, count(*) - count(v) AS null_count,
    count(*) FILTER (isnan(v)) AS nan_count, count(*) FILTER (isinf(v)) AS infinite_count,
    count({finite("v")}) AS finite_count, min({finite("v")}) AS minimum,
    max({finite("v")}) AS maximum, avg({finite("v")}) AS mean
FROM ({PANEL}) UNPIVOT INCLUDE NULLS (v FOR column_name IN ({render_each("{0}", layout.MEASURE_COLUMNS)}))
GROUP BY year, column_name"""

_RAW_CARDINALITY_TEMPLATE = """
    SELECT '{0}' AS column_name, count(*) - count({0}) AS null_count,
        count(DISTINCT row({0})) AS distinct_values, distinct_values < 2 AS is_constant
    FROM farm_structure"""

EXACT_REGISTER_CARDINALITY = render_each(
    _RAW_CARDINALITY_TEMPLATE,
    [f.name for f in layout.EXTRACT_LAYOUT["farm_structure"]],
    " UNION ALL ",
)

EXACT_GROWER_COUNTS = f"""
SELECT crop_name, survey_year, count(*) AS row_count, count(DISTINCT farm_no) AS farms
FROM {KNOWN_CROPS} WHERE farm_no IS NOT NULL AND survey_year IS NOT NULL
GROUP BY CUBE (crop_name, survey_year)"""

SORTED_CROP_AREAS = f"""
SELECT crop_name, survey_year, list(ha ORDER BY ha) AS areas
FROM {KNOWN_CROPS} WHERE survey_year IS NOT NULL AND ha IS NOT NULL GROUP BY ALL"""
