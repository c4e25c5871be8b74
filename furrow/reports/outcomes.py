"""Reports on inspection failure rates and associated factors.

Inspections are aggregated by farm-year before being joined to the register, so farms with many
inspections do not skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exp,
    expr,
    grouping,
    isnotnull,
    sort_array,
    sqrt,
    struct,
    when,
)

from furrow.functions.pseudonyms import KeyFunction
from furrow.layout import FAIL, MEASURE_COLUMNS, PASS, REGISTER_CATEGORIES
from furrow.operators.cleaning import parse_finite
from furrow.operators.correlation import pairwise_correlations
from furrow.operators.identity import pseudonymize_entity, pseudonymize_key
from furrow.operators.joins import left_enrich_default, lookup_join
from furrow.operators.ranking import with_running_total
from furrow.operators.reshape import unpivot
from furrow.plans.records import (
    FARM_YEAR,
    dated_inspections,
    first_register_rows,
    inspections_with_result,
    outcome_counts,
    result_label,
    outcome_sum_aggregates,
    with_failure_rate,
)
from furrow.sources.extracts import Extracts

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def _outcomes_with_register_columns(
    extracts: Extracts, columns: Sequence[str]
) -> DataFrame:
    """Join each farm-year's outcome counts to ``columns`` from its first register row."""
    counts = outcome_counts(inspections_with_result(extracts["inspections"]), FARM_YEAR)
    return counts.join(first_register_rows(extracts, columns), FARM_YEAR)


def farm_year_outcomes(extracts: Extracts, key_fn: KeyFunction) -> DataFrame:
    """Return one row per inspected farm-year, marked as failed if any inspection failed."""
    outcomes = (
        dated_inspections(extracts["inspections"])
        .filter(isnotnull("farm_no"))
        .groupBy(*FARM_YEAR)
        .agg(
            count("*").alias("inspection_count"),
            count_if(~col("is_failure")).alias("passed"),
            count_if("is_failure").alias("failed"),
            count_distinct("theme").alias("themes"),
            count_distinct("date").alias("visits"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            result_label(F.max("is_failure")).alias("result"),
        )
    )
    pseudonymized = pseudonymize_entity(
        pseudonymize_key(outcomes, *FARM_YEAR, key_fn), "farm_no", key_fn
    )
    return pseudonymized.select("ID", "farm", *outcomes.drop("farm_no").columns)


def failure_rate_cube(extracts: Extracts) -> DataFrame:
    """Compute failure rates and exact farm counts by year, canton and theme, with all subtotals."""
    dimensions = ["year", "canton", "theme"]
    counts = outcome_counts(
        inspections_with_result(extracts["inspections"]), [*FARM_YEAR, "theme"]
    )
    with_canton = lookup_join(
        counts, first_register_rows(extracts, ["canton"]), FARM_YEAR, "left"
    )
    grouping_label = concat_ws(
        "+", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    cube = with_canton.cube(*dimensions).agg(
        when(grouping_label == "", "total")
        .otherwise(grouping_label)
        .alias("grouped_by"),
        *outcome_sum_aggregates(),
        count_distinct("farm_no").alias("farms"),
    )
    return with_failure_rate(
        cube.select("grouped_by", *dimensions, "inspection_count", "failed", "farms")
    )


def outcome_transitions(extracts: Extracts) -> DataFrame:
    """Compare failure rates after a failure and after a pass, by theme and inspection type."""
    transition_counts = (
        count_if((col("previous") == previous) & (col("result") == current)).alias(
            f"{previous}_{current}".lower()
        )
        for previous in (PASS, FAIL)
        for current in (PASS, FAIL)
    )
    return (
        inspections_with_result(extracts["inspections"])
        .filter(isnotnull("previous"))
        .groupBy("theme", "inspection_type")
        .agg(*transition_counts)
        .withColumn(
            "rate_after_pass", expr("try_divide(pass_fail, pass_pass + pass_fail)")
        )
        .withColumn(
            "rate_after_fail", expr("try_divide(fail_fail, fail_pass + fail_fail)")
        )
        .withColumn("risk_ratio", expr("try_divide(rate_after_fail, rate_after_pass)"))
    )


def category_risk_odds(extracts: Extracts) -> DataFrame:
    """Compute the failure odds ratio of each register level versus its column's other levels.

    Adding 0.5 to every cell of the contingency table (Haldane-Anscombe correction) keeps the ratio
    and its confidence interval finite for rare levels.
    """
    columns = list(REGISTER_CATEGORIES)
    outcomes = _outcomes_with_register_columns(extracts, columns)
    level_counts = (
        unpivot(outcomes, ["inspection_count", "failed"], columns, "level")
        .filter(isnotnull("level"))
        .groupBy("column_name", "level")
        .agg(
            F.sum("failed").alias("failed"),
            expr("sum(inspection_count - failed) AS passed"),
        )
    )
    totals = level_counts.groupBy("column_name").agg(
        F.sum("failed").alias("all_failed"), F.sum("passed").alias("all_passed")
    )
    contingency = lookup_join(level_counts, totals, "column_name").selectExpr(
        *level_counts.columns,
        "all_failed - failed AS other_failed",
        "all_passed - passed AS other_passed",
    )
    a, b, c, d = (col(name) + 0.5 for name in contingency.columns[2:])
    ratio = a * d / (b * c)
    ci_factor = exp(Z_95 * sqrt(1 / a + 1 / b + 1 / c + 1 / d))
    return contingency.withColumns(
        {
            "odds_ratio": ratio,
            "odds_low": ratio / ci_factor,
            "odds_high": ratio * ci_factor,
        }
    )


def failure_by_size_decile(extracts: Extracts) -> DataFrame:
    """Compute yearly failure rates by exact decile of farm area, weighted by inspection count.

    Farms with the same area are assigned to the same decile.
    """
    counts_by_area = (
        parse_finite(_outcomes_with_register_columns(extracts, ["ln_ha"]), ["ln_ha"])
        .filter(isnotnull("ln_ha"))
        .groupBy("year", "ln_ha")
        .agg(*outcome_sum_aggregates())
    )
    return (
        with_running_total(counts_by_area, ["year"], ["ln_ha"], "inspection_count")
        .groupBy("year", expr("int(10 * before DIV total + 1) AS decile"))
        .agg(
            *outcome_sum_aggregates(),
            F.min("ln_ha").alias("min_ha"),
            F.max("ln_ha").alias("max_ha"),
        )
        .transform(with_failure_rate)
        .select(
            "year",
            "decile",
            "inspection_count",
            "failed",
            "failure_rate",
            "min_ha",
            "max_ha",
        )
    )


def measure_correlations(panel: DataFrame) -> DataFrame:
    """Compute pairwise correlations among the panel's measures and the ``failed`` indicator."""
    failed = (col("result") == FAIL).cast("double").alias("failed")
    return pairwise_correlations(panel.select(*MEASURE_COLUMNS, failed))


def theme_co_failure(extracts: Extracts, themes_per_block: int = 64) -> DataFrame:
    """Compute the co-failure lift for each pair of themes inspected in the same farm-year.

    A pattern is a farm-year's outcome for each theme. Farm-years are counted by pattern first, so
    theme pairs are generated once per distinct pattern rather than per farm or inspection. If a
    farm-year has more than ``themes_per_block`` themes, they are hashed into blocks and each pair
    of blocks forms a pattern.
    """
    theme_outcomes = (
        inspections_with_result(extracts["inspections"])
        .filter("farm_no IS NOT NULL AND theme IS NOT NULL")
        .groupBy(*FARM_YEAR, "theme")
        .agg(F.max("is_failure").alias("failed"))
    )
    block_counts = theme_outcomes.groupBy(*FARM_YEAR).agg(
        expr(f"ceil(count(*) / {themes_per_block}) blocks")
    )
    patterns = (
        left_enrich_default(
            theme_outcomes, block_counts.filter("blocks > 1"), FARM_YEAR, 1, unique=True
        )
        .withColumn("block", expr("pmod(hash(theme), blocks)"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .groupBy(*FARM_YEAR, "low", "high")
        .agg(
            sort_array(collect_list(struct("theme", "failed", "block"))).alias(
                "verdicts"
            )
        )
        .groupBy("verdicts", expr("low = high AS is_one_block"))
        .agg(count("*").alias("weight"))
    )
    later_themes_expr = "explode(slice(verdicts, position + 2, size(verdicts))) AS b"
    return (
        patterns.selectExpr("*", "posexplode(verdicts) AS (position, a)")
        .selectExpr("weight", "is_one_block", "a", later_themes_expr)
        .filter("is_one_block OR a.block <> b.block")
        .groupBy(col("a.theme").alias("theme_a"), col("b.theme").alias("theme_b"))
        .agg(
            expr("sum(weight) AS farm_years"),
            expr("sum(if(a.failed, weight, 0)) AS failed_a"),
            expr("sum(if(b.failed, weight, 0)) AS failed_b"),
            expr("sum(if(a.failed AND b.failed, weight, 0)) AS failed_both"),
        )
        .withColumn(
            "lift",
            expr(
                "try_divide(failed_both, failed_a) * try_divide(farm_years, failed_b)"
            ),
        )
    )
