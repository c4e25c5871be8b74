"""Type inference and validation for the delivered files in the ``extract_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.sources.deliveries import Deliveries
from furrow.sources.extracts import read_layout, read_table
from furrow.workspace import scratch_path


def _load_deliveries(spark: SparkSession, tables_dir: str) -> Deliveries:
    files = read_table(spark, tables_dir, "extract_files")
    return Deliveries.from_texts(files, read_layout(spark, tables_dir))


def infer_extract_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the type of each delivered column across all files and values."""
    return _load_deliveries(spark, tables_dir).infer_types()


def validate_extract_files(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each delivered file's headers, and quarantine rejected files and ragged records."""
    results = _load_deliveries(spark, tables_dir).validate(
        output or scratch_path(spark, "quarantine")
    )
    return results.selectExpr(
        "file_no",
        "extract_name",
        "accepted",
        "size(missing) AS missing_headers",
        "size(extra) AS extra_headers",
        "records",
        "ragged_records",
    )
