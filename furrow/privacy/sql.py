"""DuckDB reference queries for the expected output of the privacy jobs before noise is added."""

from furrow.functions.sql import FIRST_REGISTER_ROWS, INSPECTIONS_WITH_RESULT, finite
from furrow.plans.sql import PREPARED_INSPECTIONS, PREPARED_STRUCTURE

CLASS_SIZES = f"""
SELECT *, sum(farms) OVER (PARTITION BY year ORDER BY class_size)
    / sum(farms) OVER (PARTITION BY year) AS cumulative_share
FROM (
    SELECT year, class_size, count(*) AS classes, count(*) * class_size AS farms
    FROM (
        SELECT year, count(DISTINCT farm) AS class_size
        FROM ({PREPARED_INSPECTIONS}) JOIN ({PREPARED_STRUCTURE}) USING (ID)
        WHERE farm IS NOT NULL
        GROUP BY year, canton, "zone", farmType, farmerBirthYear, floor({finite("LN")} / 10))
    GROUP BY year, class_size)"""

_COARSE_INSPECTIONS = f"""(
    SELECT farm_no, year, farm_zone, coalesce(organic = 'Ja', false) AS is_organic,
        CASE WHEN area >= 30 THEN 'large' WHEN area >= 10 THEN 'medium'
            WHEN area < 10 THEN 'small' ELSE 'unknown' END AS size_class, theme, result
    FROM {INSPECTIONS_WITH_RESULT} JOIN {FIRST_REGISTER_ROWS} USING (farm_no, year))"""

RELEASED_RECORDS = f"""
SELECT * EXCLUDE (farm_no) FROM {_COARSE_INSPECTIONS}
QUALIFY count(DISTINCT farm_no) OVER (PARTITION BY year, farm_zone, is_organic, size_class) >= 5"""

TRUE_FAILURE_COUNTS = f"""
SELECT year, size_class, is_organic, result, count(*) AS farms
FROM (SELECT farm_no, year, size_class, is_organic, min(result) AS result
      FROM {_COARSE_INSPECTIONS} WHERE year <= 2025 GROUP BY ALL)
GROUP BY ALL"""
