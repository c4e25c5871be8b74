"""DuckDB reference queries for the expected output of the panel jobs, with plaintext keys."""

from furrow import layout
from furrow.functions.sql import (
    RECENT_INSPECTIONS,
    render_each,
    key,
    number,
    zero_if_missing,
    whole,
)

PREPARED_INSPECTIONS = f"""
SELECT {key(year="year")} AS ID, farm_no::varchar AS farm, date, year, inspection_type AS type,
    theme, result, previous
FROM {RECENT_INSPECTIONS}"""

PREPARED_STRUCTURE = f"""
SELECT {key()} AS ID, {key("cantonal_id")} AS KTID,
    {render_each('{0} AS "{1}"', layout.REGISTER_CATEGORIES)},
    {render_each(number("{0}") + " AS {1}", layout.REGISTER_MEASURES)},
    {render_each("nullif(" + whole("{0}") + ", 0) AS {1}", layout.REGISTER_YEARS)},
    has_structures <> 0 OR has_summer_structures <> 0 AS structures
FROM farm_structure"""

STRUCTURE_WITH_NUTRIENTS = f"""
SELECT s.* EXCLUDE (KTID), {render_each(zero_if_missing("{0}") + " AS {1}", layout.NUTRIENT_NAMES)}
FROM ({PREPARED_STRUCTURE}) s LEFT JOIN nutrient_flows ON KTID = {key("cantonal_id")}"""

PREPARED_MILK = f"""
SELECT {key()} AS ID, {number("milk_kg")} AS milk FROM milk_records
QUALIFY row_number() OVER (PARTITION BY farm_no, survey_year ORDER BY line_no) = 1"""

PREPARED_AREA = f"""
SELECT {key()} AS ID, {render_each(zero_if_missing("{0}") + " * 100 AS {1}", layout.AREA_NAMES)} FROM land_use"""

_CROP_SUM = """
    CASE WHEN count(*) FILTER (crop_name = '{0}' AND hectares IS NULL) = 0
    THEN coalesce(sum(hectares) FILTER (crop_name = '{0}'), 0) END AS {0}"""

PREPARED_CROPS = f"""
SELECT ID, {render_each(_CROP_SUM, layout.CROP_COLUMNS)}
FROM (SELECT {key()} AS ID, crop_name, {number("ha")} AS hectares
      FROM crop_areas LEFT JOIN crop_groups USING (crop_label))
GROUP BY ID"""

PREPARED_ANIMALS = f"""
SELECT {key()} AS ID, {render_each(zero_if_missing(number("{0}")) + " * 100 AS {0}", layout.ANIMAL_COLUMNS)}
FROM (SELECT * FROM animals_year_round UNION ALL BY NAME SELECT * FROM animals_summering)"""


def _join_attributes_sql(base_sql: str, area_sql: str = PREPARED_AREA) -> str:
    crop_shares = render_each("{0} / LN * 100 AS {0}", layout.CROP_COLUMNS)
    return f"""
SELECT * REPLACE ({zero_if_missing("milk")} AS milk, {crop_shares})
FROM ({base_sql})
LEFT JOIN ({PREPARED_MILK}) USING (ID)
LEFT JOIN ({area_sql}) USING (ID)
LEFT JOIN ({PREPARED_CROPS}) USING (ID)
LEFT JOIN ({PREPARED_ANIMALS}) USING (ID)"""


PANEL = _join_attributes_sql(
    f"SELECT * FROM ({PREPARED_INSPECTIONS}) LEFT JOIN ({STRUCTURE_WITH_NUTRIENTS}) USING (ID)"
)

_STRUCTURE_WITH_EXTRAS = STRUCTURE_WITH_NUTRIENTS.replace(
    "AS structures", "AS structures, line_no AS structure_line_no"
).replace("(KTID),", "(KTID), nutrient_flows.canton AS nutrient_canton,")
_LAND_EXTRAS = render_each(
    zero_if_missing("{0}") + " * 100 AS {0}", ["other_elements", "total_area"]
)
_WITH_EXTRAS = _join_attributes_sql(
    f"SELECT * FROM ({PREPARED_INSPECTIONS}) LEFT JOIN ({_STRUCTURE_WITH_EXTRAS}) USING (ID)",
    PREPARED_AREA.replace(" FROM land_use", f", {_LAND_EXTRAS} FROM land_use"),
)
_EXTRAS = "structure_line_no, nutrient_canton, other_elements, total_area"
PANEL_WITH_EXTRA_COLUMNS = (
    f"SELECT * EXCLUDE ({_EXTRAS}), {_EXTRAS} FROM ({_WITH_EXTRAS})"
)

_EXITED_FARMS = """
SELECT farm_no::varchar AS farm FROM farm_structure GROUP BY ALL HAVING max(survey_year) < 2023"""
PANEL_OF_EXITED_FARMS = (
    f"SELECT * FROM ({PANEL}) SEMI JOIN ({_EXITED_FARMS}) USING (farm)"
)
PANEL_WITHOUT_EXITED_FARMS = (
    f"SELECT * FROM ({PANEL}) ANTI JOIN ({_EXITED_FARMS}) USING (farm)"
)

REGISTER_PANEL = _join_attributes_sql(f"""
SELECT ID, split_part(ID, '_', 1) AS farm, try_cast(split_part(ID, '_', 2) AS integer) AS year,
    * EXCLUDE (ID)
FROM ({STRUCTURE_WITH_NUTRIENTS}) WHERE farm <> 'NA' AND year >= 2019""")

INSPECTED_KEYS = f"""
SELECT DISTINCT ID AS old_id, ID AS new_id, farm AS old_farm, farm AS new_farm
FROM ({PREPARED_INSPECTIONS})"""

_LEVEL_SOURCES = {
    **dict.fromkeys(["year", "type", "theme"], "prepared"),
    **dict.fromkeys([*layout.REGISTER_CATEGORIES.values(), "structures"], "register"),
}
_CELLS = """SELECT '{0}' AS column_name, "{0}"::varchar AS level FROM """

LEVEL_USAGE = f"""
WITH panel AS MATERIALIZED ({PANEL}),
prepared AS ({PREPARED_INSPECTIONS}),
register AS ({PREPARED_STRUCTURE}),
levels AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY level)::integer AS code
    FROM ({render_each(_CELLS + "{1}", _LEVEL_SOURCES, " UNION ")}) WHERE level IS NOT NULL
    UNION ALL VALUES
        ('result', 'Pass', 1), ('result', 'Fail', 2),
        ('previous', 'Pass', 1), ('previous', 'Fail', 2)),
used AS ({render_each(_CELLS + "panel", [*_LEVEL_SOURCES, *layout.OUTCOME_COLUMNS], " UNION ALL ")})
SELECT levels.column_name, levels.level, code, count(used.level) AS row_count
FROM levels LEFT JOIN used USING (column_name, level) GROUP BY ALL"""

_YEAR_CELLS = (
    """SELECT year, '{0}' AS column_name, "{0}"::varchar AS level FROM panel"""
)

LEVEL_DRIFT = f"""
WITH panel AS MATERIALIZED ({PANEL}),
counts AS (
    SELECT *, n / sum(n) OVER (PARTITION BY column_name, year) AS share
    FROM (SELECT *, count(*) AS n FROM ({render_each(_YEAR_CELLS, layout.CATEGORY_COLUMNS, " UNION ALL ")})
          WHERE column_name <> 'year' GROUP BY ALL)),
steps AS (SELECT year, lag(year) OVER (ORDER BY year) AS earlier_year FROM panel GROUP BY year),
compared AS (
    SELECT column_name, s.year, earlier_year, level,
        max(n) FILTER (c.year = s.year) AS later, max(n) FILTER (c.year < s.year) AS earlier,
        sum(CASE WHEN c.year = s.year THEN share ELSE -share END) AS change
    FROM steps s JOIN counts c ON c.year BETWEEN earlier_year AND s.year GROUP BY ALL)
SELECT column_name, year, earlier_year, sum(later)::bigint AS row_count, count(later) AS levels,
    count(*) - count(earlier) AS new_levels, count(*) - count(later) AS lost_levels,
    sum(abs(change)) / 2 AS moved_share
FROM compared GROUP BY ALL"""

WATER_PANEL = f"SELECT * FROM ({PANEL}) WHERE theme = 'water'"

PANEL_WITH_ADDITIONAL_SOURCE = f"""
SELECT p.* RENAME (zone AS zone_x), l.canton AS Kanton, farm_zone AS Zone_y, total_area AS Total
FROM ({PANEL}) p LEFT JOIN (
    SELECT *, {key()} AS ID FROM land_use
    QUALIFY row_number() OVER (PARTITION BY farm_no, survey_year
        ORDER BY canton NULLS LAST, farm_zone NULLS LAST, total_area NULLS LAST) = 1
) l ON p.ID = l.ID"""

_CANTON_CELLS = (
    """SELECT canton, '{0}' AS column_name, "{0}"::varchar AS level FROM stored"""
)

LEVEL_USAGE_BY_CANTON = f"""
WITH stored AS MATERIALIZED ({PANEL}),
lists AS (SELECT column_name, list(level ORDER BY code) AS own FROM ({LEVEL_USAGE}) GROUP BY ALL),
cells AS (
    SELECT canton, column_name, list(level) AS held
    FROM ({render_each(_CANTON_CELLS, layout.CATEGORY_COLUMNS, " UNION ALL ")}) GROUP BY ALL)
SELECT canton, column_name, coalesce(own, []) AS levels,
    list_transform(levels, lambda l: len(list_filter(held, lambda v: v = l))) AS level_counts,
    len(held) - list_count(held) AS null_count
FROM cells LEFT JOIN lists USING (column_name)"""

_IMPUTABLE_COLUMNS = sorted(set(layout.PANEL_PREDICTORS) - {"year"})
_IMPUTABLE_CATEGORICAL_COLUMNS = [
    name for name in _IMPUTABLE_COLUMNS if name in layout.CATEGORY_COLUMNS
]
_IMPUTABLE_NUMERIC_COLUMNS = [
    name for name in _IMPUTABLE_COLUMNS if name not in layout.CATEGORY_COLUMNS
]
_LOWER_MEDIAN = """
    list_sort(list({0}) FILTER (isfinite({0})))[(count(*) FILTER (isfinite({0})) + 1) // 2]
    AS {0}"""
_MOST_FREQUENT = """
    (SELECT "{0}" FROM panel own WHERE own.year = every.year AND "{0}" IS NOT NULL
     GROUP BY "{0}" ORDER BY count(*) DESC, "{0}" LIMIT 1) AS "{0}\""""
_IS_IMPUTED = """(p."{0}" IS NULL OR typeof(p."{0}") = 'DOUBLE' AND p."{0}"::varchar LIKE '%nan')
    AND t."{0}" IS NOT NULL"""
_IMPUTED_VALUES = render_each(
    "CASE WHEN " + _IS_IMPUTED + ' THEN t."{0}" ELSE p."{0}" END AS "{0}"',
    _IMPUTABLE_COLUMNS,
)
_IMPUTED_COLUMN_NAMES = render_each(
    "CASE WHEN " + _IS_IMPUTED + " THEN '{0}' END", _IMPUTABLE_COLUMNS
)

IMPUTED_PANEL = f"""
WITH panel AS MATERIALIZED ({PANEL}),
typical AS (
    SELECT year, {render_each(_LOWER_MEDIAN, _IMPUTABLE_NUMERIC_COLUMNS)},
        {render_each(_MOST_FREQUENT, _IMPUTABLE_CATEGORICAL_COLUMNS)}
    FROM panel every GROUP BY year)
SELECT p.* REPLACE ({_IMPUTED_VALUES}),
    list_filter([{_IMPUTED_COLUMN_NAMES}], lambda name: name IS NOT NULL) AS filled_columns
FROM panel p JOIN typical t ON p.year = t.year"""

_COMPLETE_FOR_SPLIT = f"""
    {render_each("{0} IS NOT NULL", ["farm", "result", "previous", "type", "canton"], " AND ")}
    AND DZ IS NOT NULL AND organic IS NOT NULL AND NOT isnan(LN) AND NOT isnan(GVE)"""

COMPLETE_BIODIVERSITY_ROWS = f"""
SELECT farm, result, previous, type, canton, DZ, organic, LN, GVE, milk, nonAgArea
FROM ({PANEL}) WHERE theme = 'biodiversity' AND NOT isnan(nonAgArea) AND {_COMPLETE_FOR_SPLIT}"""

COMPLETE_ROWS_BY_THEME_AND_FARM = f"""
SELECT theme, farm, count(*) AS row_count
FROM ({PANEL}) WHERE theme IS NOT NULL AND {_COMPLETE_FOR_SPLIT} GROUP BY ALL"""
