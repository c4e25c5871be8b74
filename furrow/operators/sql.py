"""DuckDB reference SQL for the expected results of the individual operator queries."""

from furrow import layout
from furrow.functions.sql import (
    RECENT_INSPECTIONS,
    date,
    render_each,
    finite,
    key,
    number,
    zero_if_missing,
    outcome,
    whole,
)

RENAMED_NUTRIENTS = f"""
SELECT cantonal_id, survey_year, canton, {render_each("{0} AS {1}", layout.NUTRIENT_NAMES)}
FROM nutrient_flows"""

LOCATION_AND_SIZE = (
    "SELECT line_no, canton, farm_zone, ln_ha, sak, gve FROM farm_structure"
)

UNLOCATED_LAND_USE = "SELECT * EXCLUDE (farm_no, canton, farm_zone) FROM land_use"

RECENT_CROPS = "SELECT * FROM crop_areas WHERE survey_year >= 2019"

WATER_INSPECTIONS = (
    "SELECT * EXCLUDE (recorded_at, remark) FROM inspections WHERE theme = 'water'"
)

COMPLETE_NUTRIENTS = f"""
SELECT * FROM nutrient_flows
WHERE cantonal_id IS NOT NULL AND survey_year IS NOT NULL AND canton IS NOT NULL
    AND {render_each("NOT isnan({0})", layout.NUTRIENT_NAMES, " AND ")}"""

REGISTER_MEASURES = f"""
SELECT line_no, {render_each(number("{0}") + " AS {0}", layout.REGISTER_MEASURES)} FROM farm_structure"""

REGISTER_YEARS = f"""
SELECT line_no, {render_each(whole("{0}") + " AS {0}", layout.REGISTER_YEARS)} FROM farm_structure"""

KNOWN_REGISTER_YEARS = f"""
SELECT line_no, {render_each("nullif({0}, 0) AS {0}", layout.REGISTER_YEARS)} FROM ({REGISTER_YEARS})"""

INSPECTION_DATES = (
    f"SELECT line_no, {date('inspection_date')} AS inspection_date FROM inspections"
)

INSPECTION_YEARS = (
    f"SELECT *, year(inspection_date)::integer AS year FROM ({INSPECTION_DATES})"
)

OUTCOME_CODES = f"""
SELECT line_no, ceil({finite("current_fail")})::bigint AS result,
    ceil({finite("previous_fail")})::bigint AS previous
FROM inspections"""

OUTCOME_LABELS = f"""
SELECT line_no, {outcome("current_fail")} AS result, {outcome("previous_fail")} AS previous
FROM inspections"""

ANY_STRUCTURES = """
SELECT line_no, has_structures <> 0 OR has_summer_structures <> 0 AS structures
FROM farm_structure"""

FILLED_NUTRIENTS = f"""
SELECT cantonal_id, survey_year, canton, {render_each(zero_if_missing("{0}") + " AS {0}", layout.NUTRIENT_NAMES)}
FROM nutrient_flows"""

LAND_PERCENTAGES = f"""
SELECT farm_no, survey_year, {render_each("{0} * 100 AS {0}", layout.AREA_NAMES)} FROM land_use"""

TRANSLATED_CROPS = """
SELECT farm_no, survey_year, crop_name AS crop_label, ha
FROM crop_areas LEFT JOIN crop_groups USING (crop_label)"""

AVAILABLE_NITROGEN = """
SELECT cantonal_id, survey_year, hof_ntot, hof_neff / hof_ntot * 100 AS hof_neff
FROM nutrient_flows"""

MILK_KEYS = f"SELECT line_no, {key()} AS ID FROM milk_records"

INSPECTION_FARMS = "SELECT line_no, farm_no::varchar AS farm FROM inspections"

REGISTER_BESIDE_LAND_USE = """
SELECT s.line_no, s.farm_no, s.survey_year, s.canton AS canton_x, l.canton AS canton_y,
    s.farm_zone AS farm_zone_x, l.farm_zone AS farm_zone_y, l.total_area,
    l.present IS NOT NULL AS matched,
    coalesce(s.canton <> l.canton, false) OR coalesce(s.farm_zone <> l.farm_zone, false) AS conflict
FROM farm_structure s LEFT JOIN (SELECT *, true AS present FROM land_use) l
    ON s.farm_no IS NOT DISTINCT FROM l.farm_no
    AND s.survey_year IS NOT DISTINCT FROM l.survey_year"""

_REGISTER_WITH_FLOWS = """
farm_structure s LEFT JOIN nutrient_flows n
    ON s.cantonal_id IS NOT DISTINCT FROM n.cantonal_id
    AND s.survey_year IS NOT DISTINCT FROM n.survey_year"""

REGISTER_DELIVERIES = f"""
SELECT line_no, s.cantonal_id, s.survey_year,
    {zero_if_missing("hof_deliv")} AS hof_deliv, {zero_if_missing("rec_deliv")} AS rec_deliv
FROM {_REGISTER_WITH_FLOWS}"""

INSPECTION_NITROGEN = f"""
SELECT i.line_no, i.farm_no, i.year AS survey_year, hof_ntot, rec_ntot
FROM {RECENT_INSPECTIONS} i LEFT JOIN ({_REGISTER_WITH_FLOWS})
    ON i.farm_no IS NOT DISTINCT FROM s.farm_no AND i.year = s.survey_year"""

CROP_NITROGEN = f"""
SELECT c.*, hof_ntot, rec_ntot
FROM crop_areas c LEFT JOIN ({_REGISTER_WITH_FLOWS})
    ON c.farm_no IS NOT DISTINCT FROM s.farm_no
    AND c.survey_year IS NOT DISTINCT FROM s.survey_year"""

CROPS_BY_INSPECTION = f"""
SELECT *, EXISTS (
    SELECT 1 FROM {RECENT_INSPECTIONS} i WHERE i.farm_no IS NOT DISTINCT FROM c.farm_no
) AS inspected
FROM crop_areas c"""

STACKED_HERDS = (
    "SELECT * FROM animals_year_round UNION ALL BY NAME SELECT * FROM animals_summering"
)

FIRST_MILK_RECORDS = """
SELECT * FROM milk_records
WHERE line_no IN (SELECT min(line_no) FROM milk_records GROUP BY farm_no, survey_year)"""

YEARLY_HECTARE_CELLS = f"""
WITH records AS (
    SELECT farm_no, coalesce(survey_year::varchar, 'NA') AS column_name, {number("ha")} AS ha
    FROM crop_areas),
zeros AS (
    SELECT farm_no, unnest((SELECT list(DISTINCT column_name) FROM records)), 0
    FROM (SELECT DISTINCT farm_no FROM records))
SELECT farm_no, column_name, CASE WHEN count(ha) = count(*) THEN sum(ha) END AS hectares
FROM (SELECT * FROM records UNION ALL SELECT * FROM zeros) GROUP BY ALL"""

LABELLED_HECTARE_CELLS = f"""
SELECT farm_no, survey_year, (count(*) OVER (PARTITION BY farm_no, survey_year))::integer AS labels,
    label, CASE WHEN count(ha) = count(*) THEN sum(ha) END AS hectares
FROM (SELECT farm_no, survey_year, coalesce(crop_label, 'NA') AS label, {number("ha")} AS ha
      FROM crop_areas)
GROUP BY farm_no, survey_year, label"""

_CODE = "CASE WHEN {0} IS NOT NULL THEN dense_rank() OVER (ORDER BY {0} NULLS LAST) END::integer"

CATEGORY_CODES = f"""
SELECT line_no, {render_each(_CODE + " AS {0}", layout.REGISTER_CATEGORIES)} FROM farm_structure"""

INSPECTED_FARMS = (
    "SELECT farm_no, count(*) AS row_count FROM inspections GROUP BY farm_no"
)
