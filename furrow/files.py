"""File listing and small-file JSON I/O for any Hadoop-compatible file system.

PySpark has no API for these operations, so direct Hadoop API calls are confined to this module.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

# Above this many input files in a directory, fetch the directory's total size in one call.
_MAX_INDIVIDUAL_FILE_LOOKUPS = 16


def empty_files(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """Return the URL-encoded ``file_name`` of each zero-byte file, which scans silently skip.

    Anti-joins Spark's file listing against the scanned rows. The listing is fetched from the JVM
    as a single string and no file is opened, so one task per core is enough for any file count.
    """
    files_df = spark.read.load(directory, "binaryFile", pathGlobFilter=pattern)
    listing = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        " ", files_df._jdf.inputFiles()
    )
    listed_df = spark.createDataFrame(
        pa.table({"file_path": pa.array(listing.split(" "))})
    )
    file_name = substring_index("file_path", "/", -1).alias("file_name")
    parallelism = spark.sparkContext.defaultParallelism
    scanned_df = (
        files_df.select("_metadata.file_path").select(file_name).coalesce(parallelism)
    )
    return (
        listed_df.filter("file_path <> ''")
        .select(file_name)
        .join(scanned_df, "file_name", "left_anti")
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total input file size of ``df``. Directories with many inputs count in full."""
    paths_by_dir, total_bytes = defaultdict(list), 0
    for path in map(unquote, df.inputFiles()):
        paths_by_dir[path.rpartition("/")[0]].append(path)
    for directory, paths in paths_by_dir.items():
        for path in (
            paths if len(paths) <= _MAX_INDIVIDUAL_FILE_LOOKUPS else [directory]
        ):
            file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
            total_bytes += file_system.getContentSummary(hadoop_path).getLength()
    return total_bytes


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths in ``directory`` that match a glob pattern, including hidden ones."""
    file_system, glob = resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    ]


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a small JSON file, or return None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON file atomically, so readers never see partial content."""
    file_system, temp_path = resolve_hadoop_path(
        spark, f"{path}.{uuid.uuid4().hex}.draft"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    move_file(spark, temp_path.toString(), path)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a file within its file system, overwriting any existing target."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    if not file_system.exists(target_path.getParent()):
        file_system.mkdirs(target_path.getParent())
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
    file_context = hadoop_fs.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    file_context.rename(
        resolve_hadoop_path(spark, source)[1], target_path, rename_options
    )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
