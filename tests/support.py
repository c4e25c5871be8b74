"""Test helpers: reference results from DuckDB and plain Python, and order-insensitive comparisons."""

from __future__ import annotations

import hashlib
import hmac
import io
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from furrow import layout
from furrow.functions.pseudonyms import DEMO_KEY, Pseudonymizer

Rows = list[dict]


def run_reference_sql(tables_dir: str, statement: str) -> Rows:
    """Run a statement in an in-process DuckDB with a view for each Parquet table in ``tables_dir``."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(statement)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, column: str | None = None) -> list:
    return [row[column or 0] for row in df.collect()]


def pseudonym(text: str | None, key: Pseudonymizer = DEMO_KEY) -> str | None:
    if text is None:
        return None
    return hmac.new(key.secret.encode(), text.encode(), hashlib.blake2b).hexdigest()


def pseudonymize_rows(
    rows: Rows, columns=("ID", "KTID", "farm"), key: Pseudonymizer = DEMO_KEY
) -> Rows:
    """Return the rows with their plaintext identifiers replaced by pseudonyms."""
    return [
        row | {c: pseudonym(row[c], key) for c in columns if c in row} for row in rows
    ]


def unpack_panel(df: DataFrame) -> Rows:
    """Collect a packed panel, expanding its four array columns back into individual columns."""
    packed_columns = {
        "nutrients": layout.NUTRIENT_COLUMNS,
        "area": layout.AREA_COLUMNS,
        "crops": layout.CROP_COLUMNS,
        "animals": layout.ANIMAL_COLUMNS,
    }

    def expand_column(name, value):
        return (
            zip(packed_columns[name], value, strict=True)
            if name in packed_columns
            else [(name, value)]
        )

    return [
        dict(cell for item in row.items() for cell in expand_column(*item))
        for row in collect_rows(df)
    ]


def same_value(a, b, tolerance: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return (a != a and b != b) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance
        )
    return a == b


def assert_same_values(actual: list, expected: list) -> None:
    assert len(actual) == len(expected) and all(map(same_value, actual, expected)), (
        actual,
        expected,
    )


def _sort_key(row: dict) -> tuple:
    exact = [repr(value) for value in row.values() if not isinstance(value, float)]
    rounded = [
        f"{value + 0.0:.7g}" for value in row.values() if isinstance(value, float)
    ]
    return exact, rounded


def assert_same_rows(actual: DataFrame | Rows, expected: Rows) -> None:
    """Assert that the columns match in order and the rows, including duplicates, match in any order."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        if actual_row != expected_row:
            diff = {
                c: (actual_row[c], expected_row[c])
                for c in actual_row
                if not same_value(actual_row[c], expected_row[c])
            }
            assert not diff, f"(actual, expected) {diff} in {actual_row}"


def assert_80_20_farm_split(df, group_columns=()):
    assignments = df.select(*group_columns, "farm", "is_train").distinct().toPandas()
    assert not assignments.duplicated([*group_columns, "farm"]).any()
    for _, farms in assignments.groupby(list(group_columns) or (lambda row: "all")):
        assert farms.is_train.sum() == len(farms) * 4 // 5


def area_under_curve(labels, scores) -> float:
    labels = pd.Series(list(labels))
    ranks = pd.Series(list(scores)).rank()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def collect_plan_metrics(df: DataFrame) -> list[tuple[str, dict[str, int], list[str]]]:
    """Execute ``df`` and return each physical plan node's description, metrics and ancestor names."""

    def walk(node, ancestors):
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.executedPlan(), ancestors)
        if node.nodeName().endswith("QueryStage"):
            return walk(node.plan(), ancestors)
        metrics = {
            name: metric.value() for name, metric in as_java(node.metrics()).items()
        }
        subtrees = (
            walk(child, [*ancestors, node.nodeName()])
            for child in as_java(node.children())
        )
        return sum(subtrees, [(node.simpleString(100), metrics, ancestors)])

    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    df.toArrow()
    return walk(df._jdf.queryExecution().executedPlan(), [])


def sum_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    return sum(
        metrics[metric]
        for text, metrics, _ in collect_plan_metrics(df)
        if text.startswith(node_prefix)
    )


@contextmanager
def no_job_starts(spark):
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)


def collect_stage_metrics(spark, action) -> list:
    """Run ``action`` and return its stage metrics from the driver's in-memory status store."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_ids = filter(sc.statusTracker().getStageInfo, sorted(stage_ids))
    return list(map(sc._jsc.sc().statusStore().lastStageAttempt, tracked_ids))


def job_name(job) -> str:
    return job.__name__
