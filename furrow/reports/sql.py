"""Reference implementations of the reports in DuckDB SQL."""

from furrow.functions.sql import (
    DATED_INSPECTIONS,
    FAIL_COUNT_EXPR,
    FIRST_REGISTER_ROWS,
    INSPECTIONS_WITH_RESULT,
    KNOWN_CROPS,
    RECENT_INSPECTIONS,
    render_each,
    finite,
    number,
)
from furrow.layout import REGISTER_CATEGORIES
from furrow.plans.sql import PREPARED_INSPECTIONS

_INSPECTIONS_WITH_REGISTER = (
    f"{INSPECTIONS_WITH_RESULT} JOIN {FIRST_REGISTER_ROWS} USING (farm_no, year)"
)

FARM_YEAR_OUTCOMES = f"""
SELECT ID, farm, year, count(*) AS inspection_count, count(*) FILTER (result = 'Pass') AS passed,
    {FAIL_COUNT_EXPR} AS failed, count(DISTINCT theme) AS themes, count(DISTINCT date) AS visits,
    min(date) AS first_date, max(date) AS last_date, min(result) AS result
FROM ({PREPARED_INSPECTIONS}) WHERE farm IS NOT NULL GROUP BY ID, farm, year"""

FAILURE_RATE_CUBE = f"""
SELECT ['year+canton+theme', 'year+canton', 'year+theme', 'year', 'canton+theme', 'canton',
        'theme', 'total'][grouping(year, canton, theme) + 1] AS grouped_by,
    year, canton, theme, count(*) AS inspection_count, {FAIL_COUNT_EXPR} AS failed,
    count(DISTINCT farm_no) AS farms, {FAIL_COUNT_EXPR} / count(*) AS failure_rate
FROM {INSPECTIONS_WITH_RESULT} LEFT JOIN {FIRST_REGISTER_ROWS} USING (farm_no, year)
GROUP BY CUBE (year, canton, theme) HAVING count(*) > 0"""

OUTCOME_TRANSITIONS = f"""
SELECT *, pass_fail / nullif(pass_pass + pass_fail, 0) AS rate_after_pass,
    fail_fail / nullif(fail_pass + fail_fail, 0) AS rate_after_fail,
    rate_after_fail / nullif(rate_after_pass, 0) AS risk_ratio
FROM (
    SELECT theme, inspection_type,
        count(*) FILTER (previous = 'Pass' AND result = 'Pass') AS pass_pass,
        count(*) FILTER (previous = 'Pass' AND result = 'Fail') AS pass_fail,
        count(*) FILTER (previous = 'Fail' AND result = 'Pass') AS fail_pass,
        count(*) FILTER (previous = 'Fail' AND result = 'Fail') AS fail_fail
    FROM {INSPECTIONS_WITH_RESULT} WHERE previous IS NOT NULL GROUP BY ALL)"""

CATEGORY_ODDS = f"""
WITH levels AS (
    SELECT column_name, level, {FAIL_COUNT_EXPR} AS failed, count(*) - {FAIL_COUNT_EXPR} AS passed
    FROM (SELECT result, {render_each("{0}", REGISTER_CATEGORIES)} FROM {_INSPECTIONS_WITH_REGISTER})
    UNPIVOT (level FOR column_name IN ({render_each("{0}", REGISTER_CATEGORIES)}))
    GROUP BY column_name, level),
tables AS (
    SELECT *, (sum(failed) OVER same_column - failed)::bigint AS other_failed,
        (sum(passed) OVER same_column - passed)::bigint AS other_passed
    FROM levels WINDOW same_column AS (PARTITION BY column_name)),
corrected AS (
    SELECT *, failed::double + 0.5 AS a, passed::double + 0.5 AS b,
        other_failed::double + 0.5 AS c, other_passed::double + 0.5 AS d
    FROM tables)
SELECT * EXCLUDE (a, b, c, d), a * d / (b * c) AS odds_ratio,
    odds_ratio / exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS odds_low,
    odds_ratio * exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS odds_high
FROM corrected"""

SIZE_DECILES = f"""
SELECT year, decile, count(*) AS inspection_count, {FAIL_COUNT_EXPR} AS failed,
    {FAIL_COUNT_EXPR} / count(*) AS failure_rate, min(area) AS min_ha, max(area) AS max_ha
FROM (
    SELECT year, result, area, (10 * (rank() OVER (PARTITION BY year ORDER BY area) - 1)
        // count(*) OVER (PARTITION BY year) + 1)::integer AS decile
    FROM {_INSPECTIONS_WITH_REGISTER} WHERE area IS NOT NULL)
GROUP BY year, decile"""

THEME_CO_FAILURE = f"""
WITH verdicts AS (
    SELECT farm_no, year, theme, bool_or(result = 'Fail') AS failed
    FROM {INSPECTIONS_WITH_RESULT} GROUP BY ALL)
SELECT *, failed_both * farm_years / nullif(failed_a * failed_b, 0) AS lift
FROM (
    SELECT a.theme AS theme_a, b.theme AS theme_b, count(*) AS farm_years,
        count(*) FILTER (a.failed) AS failed_a, count(*) FILTER (b.failed) AS failed_b,
        count(*) FILTER (a.failed AND b.failed) AS failed_both
    FROM verdicts a JOIN verdicts b USING (farm_no, year) WHERE a.theme < b.theme GROUP BY ALL)"""

INSPECTION_HISTORY = f"""
SELECT i.line_no, count(e.line_no) AS earlier_count,
    count(*) FILTER (e.result = 'Fail') AS earlier_failed,
    count(*) FILTER (e.result = 'Fail' AND i.date - e.date <= 1095) AS recent_failed,
    min(i.date - e.date)::integer AS days_since_last,
    (min(i.date - e.date) FILTER (e.result = 'Fail'))::integer AS days_since_failure
FROM {RECENT_INSPECTIONS} i
LEFT JOIN {DATED_INSPECTIONS} e ON e.farm_no = i.farm_no AND e.date < i.date
WHERE i.farm_no IS NOT NULL GROUP BY i.line_no"""

FOLLOW_UPS = f"""
SELECT i.line_no, first(s.line_no ORDER BY s.date, s.line_no) AS next_line_no,
    first(s.result ORDER BY s.date, s.line_no) AS next_result,
    min(s.date - i.date)::integer AS days_to_next,
    (min(s.date - i.date) FILTER (s.result = 'Pass'))::integer AS days_to_pass
FROM {INSPECTIONS_WITH_RESULT} i
LEFT JOIN {INSPECTIONS_WITH_RESULT} s ON s.farm_no = i.farm_no AND s.theme = i.theme AND s.date > i.date
WHERE i.result = 'Fail' AND i.farm_no IS NOT NULL AND i.theme IS NOT NULL GROUP BY i.line_no"""

OVERDUE_FARMS = f"""
WITH dated AS {DATED_INSPECTIONS}
SELECT farm_no, canton,
    (SELECT min(survey_year) FROM farm_structure s WHERE s.farm_no = r.farm_no) AS registered_since,
    (SELECT max(date) FROM dated i WHERE i.farm_no = r.farm_no AND i.year < 2022) AS last_date
FROM {FIRST_REGISTER_ROWS} r
WHERE r.year = 2025 AND NOT EXISTS (
    SELECT 1 FROM dated i WHERE i.farm_no = r.farm_no AND i.year BETWEEN 2022 AND 2025)"""

LATEST_STRUCTURE = f"""
SELECT i.line_no, i.year, s.line_no AS structure_line_no, s.survey_year AS structure_year,
    s.canton, {number("s.ln_ha")} AS LN, {number("s.gve")} AS GVE
FROM {RECENT_INSPECTIONS} i
LEFT JOIN farm_structure s ON s.farm_no = i.farm_no AND s.survey_year <= i.year
QUALIFY row_number() OVER (PARTITION BY i.line_no ORDER BY s.survey_year DESC, s.line_no) = 1"""

STRUCTURE_SPELLS = f"""
WITH runs AS (
    SELECT *, year - row_number() OVER (
        PARTITION BY farm_no, farm_type, legal_form, organic ORDER BY year) AS run
    FROM {FIRST_REGISTER_ROWS}),
spells AS (
    SELECT farm_no, min(year) AS first_year, max(year) AS last_year, farm_type, legal_form, organic
    FROM runs GROUP BY farm_no, farm_type, legal_form, organic, run)
SELECT *, CASE WHEN lag(last_year) OVER farm IS NULL THEN 'entry'
    WHEN lag(last_year) OVER farm = first_year - 1 THEN 'change' ELSE 'return' END AS began_by
FROM spells WINDOW farm AS (PARTITION BY farm_no ORDER BY first_year)"""

TOP_NITROGEN_IMPORTERS = f"""
SELECT canton, survey_year, row_number() OVER (
        PARTITION BY canton, survey_year ORDER BY nitrogen_kg / area DESC, farm_no
    )::integer AS place, farm_no, nitrogen_kg, nitrogen_kg / area AS kg_per_ha
FROM (
    SELECT r.canton, survey_year, farm_no, area, round(sum(
        coalesce({finite("hof_ntot")}, 0) + coalesce({finite("rec_ntot")}, 0)), 3) AS nitrogen_kg
    FROM {FIRST_REGISTER_ROWS} r JOIN nutrient_flows USING (cantonal_id, survey_year)
    WHERE r.canton IS NOT NULL AND area > 0 GROUP BY ALL)
WHERE nitrogen_kg > 0 QUALIFY place <= 10"""

DENSITY_OUTLIERS = f"""
WITH densities AS (
    SELECT farm_no, survey_year, farm_zone,
        count(*) OVER (PARTITION BY farm_zone, survey_year) AS peers, livestock / area AS density,
        median(livestock / area) OVER (PARTITION BY farm_zone, survey_year) AS peer_median
    FROM {FIRST_REGISTER_ROWS} WHERE farm_zone IS NOT NULL AND area > 0 AND livestock > 0)
SELECT *,
    median(abs(density - peer_median)) OVER (PARTITION BY farm_zone, survey_year) AS peer_deviation
FROM densities QUALIFY peer_deviation > 0 AND density > peer_median + 5 * peer_deviation"""

REGIONAL_CROP_TRENDS = f"""
WITH totals AS (
    SELECT canton, survey_year, crop_name, count(DISTINCT farm_no) AS farms, sum(ha) AS hectares
    FROM {KNOWN_CROPS} JOIN {FIRST_REGISTER_ROWS} USING (farm_no, survey_year)
    WHERE ha > 0 AND canton IS NOT NULL GROUP BY ALL)
SELECT t.*,
    t.hectares / sum(t.hectares) OVER (PARTITION BY t.canton, t.survey_year) * 100 AS share_percent,
    p.hectares AS previous_hectares
FROM totals t LEFT JOIN totals p
    ON p.canton = t.canton AND p.crop_name = t.crop_name AND p.survey_year = t.survey_year - 1"""

LINKED_FARMS = """
WITH RECURSIVE holdings AS (
    SELECT DISTINCT farm_no, cantonal_id FROM farm_structure WHERE farm_no IS NOT NULL),
links AS (
    SELECT DISTINCT a.farm_no AS a, b.farm_no AS b
    FROM holdings a JOIN holdings b USING (cantonal_id)),
reached AS (
    SELECT DISTINCT farm_no AS origin, farm_no FROM holdings
    UNION SELECT origin, b FROM reached JOIN links ON a = farm_no)
SELECT origin AS farm_no, min(farm_no) AS group_no, count(DISTINCT farm_no) AS group_farms,
    count(DISTINCT cantonal_id) AS group_cantonal_ids
FROM reached JOIN holdings USING (farm_no) GROUP BY origin"""
