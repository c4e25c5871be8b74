"""Read CSV files with varying delimiters and columns using Spark's CSV source.

Spark applies one schema by position to all files in a read. Files are therefore grouped by
delimiter and column count, and each group is read as plain strings, which callers resolve by name.
Each file is streamed by a single task in ``multiLine`` mode regardless of size, because quoted line
breaks can only be identified by parsing from the start of the file.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, size

from furrow.files import escape_glob
from furrow.operators.joins import union_sources
from furrow.session import bind_to_session, clone_session
from furrow.workspace import run_concurrently, create_small_df

# Target input size per task, and the estimated cost of opening a file, both in bytes.
TASK_BYTES, OPENING_BYTES = 64 * 2**20, 2**19

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# An explicit lineSep preserves line endings inside quotes; the CR of a CRLF is stripped afterwards.
_CSV_OPTIONS = {"multiLine": True, "lineSep": "\n", "escape": '"'}
_RECORD_SCHEMA = "file_path string, fields array<string>, record string, record_no long, is_last boolean"


def scan_records(files_df: DataFrame) -> DataFrame:
    """Read each ``file_path`` using its ``delimiter``, expecting one field per ``headers`` entry.

    Returns ``file_path``, ``fields``, and ``record_no``, which is 0 for the header. Empty lines are
    skipped. ``record`` holds the raw text if the field count does not match, and is otherwise null.
    ``is_last`` marks each file's last record, and also the last record of each Arrow batch.

    File paths are collected to the driver, where Spark plans all file scans; file contents are not.
    """
    by_format = files_df.groupBy("delimiter", size("headers").alias("width"))
    scan_cost = F.sum(col("file_size") + OPENING_BYTES).alias("bytes")
    groups = (
        by_format.agg(collect_list("file_path"), scan_cost)
        .filter("width > 0")
        .collect()
    )
    if not groups:
        return create_small_df(files_df.sparkSession, [], _RECORD_SCHEMA)
    spark = files_df.sparkSession
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    # By default Spark lists each path in its own task, whose overhead far exceeds the listing cost.
    listing_session = clone_session(spark, {_LISTING_PARALLELISM_KEY: parallelism})
    scans = run_concurrently(
        *(partial(_scan, listing_session, *group[:-1]) for group in groups)
    )
    # Spark spreads every read over all cores, so coalesce to keep the task count down when there
    # are many small groups.
    num_tasks = max(parallelism, sum(group.bytes for group in groups) // TASK_BYTES)
    return (
        bind_to_session(union_sources(*scans), spark)
        .coalesce(num_tasks)
        .mapInArrow(_add_record_numbers, _RECORD_SCHEMA)
    )


def _scan(
    spark: SparkSession, delimiter: str, width: int, uris: list[str]
) -> DataFrame:
    *leading_cols, last_col = columns = [f"field{i}" for i in range(width)]
    schema = ", ".join(f"{name} string" for name in [*columns, "record"])
    paths = [escape_glob(unquote(uri)) for uri in uris]
    strip_cr_expr = f"IF(endswith({last_col}, chr(13)), left({last_col}, length({last_col}) - 1), {last_col})"
    reader = spark.read.option("columnNameOfCorruptRecord", "record")
    return reader.csv(paths, schema, sep=delimiter, **_CSV_OPTIONS).selectExpr(
        "_metadata.file_path",
        f"array({', '.join([*leading_cols, strip_cr_expr])}) AS fields",
        "record",
        f"field0 <=> chr(13) AND ({width} = 1 OR record <=> '') AS is_empty",
    )


def _add_record_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each file's records in read order, avoiding a sort or shuffle."""
    last_path, next_record_no = None, 0
    for batch in batches:
        batch = batch.filter(pc.invert(batch["is_empty"])).drop_columns("is_empty")
        if not len(batch):
            continue
        path_runs = pc.run_end_encode(batch["file_path"])
        run_ends = path_runs.run_ends.to_numpy()
        row_indices = np.arange(len(batch))
        run_starts = np.append(
            -next_record_no if path_runs.values[0].as_py() == last_path else 0,
            run_ends[:-1],
        )
        record_numbers = row_indices - np.repeat(
            run_starts, np.diff(run_ends, prepend=0)
        )
        last_path = path_runs.values[-1].as_py()
        next_record_no = record_numbers[-1] + 1
        numbered_batch = batch.append_column("record_no", pa.array(record_numbers))
        yield numbered_batch.append_column(
            "is_last", pa.array(np.isin(row_indices + 1, run_ends))
        )
