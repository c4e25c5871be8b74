"""DuckDB SQL reference implementation of the value parsing rules.

The other ``sql`` modules use these fragments to build reference queries, which favor simplicity
over scalability. Tests compare each job's output with its reference query. DuckDB has no BLAKE2b,
so the queries use plaintext keys where the jobs use hashes.
"""


def number(column: str) -> str:
    cleaned = f"trim(replace({column}, '''', ''), ' ' || chr(9))"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Inf|NaN"
    return f"(CASE WHEN regexp_full_match({cleaned}, '{pattern}') THEN try_cast({cleaned} AS double) END)"


def finite(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def zero_if_missing(expr: str) -> str:
    return f"(CASE WHEN NOT isnan({expr}) THEN {expr} ELSE 0 END)"


def whole(column: str) -> str:
    return f"try_cast(trunc({finite(number(column))}) AS integer)"


def date(column: str) -> str:
    date_prefix = (
        f"regexp_extract({column}, '^[0-9]{{4}}[-/][0-9]{{1,2}}[-/][0-9]{{1,2}}')"
    )
    parsed_date = f"try_cast(replace({date_prefix}, '/', '-') AS date)"
    return f"(CASE WHEN {column} NOT LIKE '0000%' THEN {parsed_date} END)"


def outcome(column: str) -> str:
    return f"(CASE ceil({column}) WHEN 0 THEN 'Pass' WHEN 1 THEN 'Fail' END)"


def key(identifier: str = "farm_no", year: str = "survey_year") -> str:
    return f"(coalesce({identifier}::varchar, 'NA') || '_' || coalesce({year}::varchar, 'NA'))"


def render_each(template: str, names, separator: str = ", ") -> str:
    """Render ``template`` for each name (``{0}``) and any dict value (``{1}``), then join."""
    format_args = (
        names.items() if isinstance(names, dict) else ((name,) for name in names)
    )
    return separator.join(template.format(*args) for args in format_args)


DATED_INSPECTIONS = f"""(
    SELECT *, year(date)::integer AS year,
        {outcome("current_fail")} AS result, {outcome("previous_fail")} AS previous
    FROM (SELECT *, {date("inspection_date")} AS date FROM inspections)
    WHERE date IS NOT NULL)"""

RECENT_INSPECTIONS = f"(SELECT * FROM {DATED_INSPECTIONS} WHERE year >= 2019)"

INSPECTIONS_WITH_RESULT = (
    f"(SELECT * FROM {RECENT_INSPECTIONS} WHERE result IS NOT NULL)"
)

FIRST_REGISTER_ROWS = f"""(
    SELECT *, survey_year AS year,
        {finite(number("ln_ha"))} AS area, {finite(number("gve"))} AS livestock
    FROM farm_structure
    WHERE farm_no IS NOT NULL AND survey_year IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY farm_no, survey_year))"""

KNOWN_CROPS = f"""(
    SELECT farm_no, survey_year, crop_name, {finite(number("ha"))} AS ha
    FROM crop_areas JOIN crop_groups USING (crop_label))"""

FAIL_COUNT_EXPR = "count(*) FILTER (result = 'Fail')"
