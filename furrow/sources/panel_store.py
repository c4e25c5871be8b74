"""Storage for the panel: typed rows partitioned by year, and their categorical levels.

``rows/`` is sorted by farm within each file and has a Bloom filter on that column, so a farm lookup
skips nearly all row groups. ``counts/`` has the same partitioning and holds level counts per
partition. It is replaced along with the rows, so listing levels never needs a full scan.
``levels/`` declares additional levels, such as those of farms that were never inspected.

Rows and levels are updated atomically. An update first writes all replacement data to ``staged/``
and commits by recording this in ``table.json``. It then copies the data over the old files and
clears ``staged/``, so only one version remains. Until then, readers get the replaced partitions
from staging. After a crash at any point, readers therefore see either the complete old panel or
the complete new one, and the next writer completes the update.

Large partitions are moved instead of copied: their old directories are truncated, and the staged
files are moved in one by one. During the move, readers combine both locations.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, format_string, lit, pmod, when
from pyspark.sql.types import StructType

from furrow.files import input_bytes, glob_paths, move_file, read_json, write_json
from furrow.functions.pseudonyms import Pseudonymizer
from furrow.functions.values import translate
from furrow.layout import CATEGORY_COLUMNS, FAIL, OUTCOME_COLUMNS, PASS
from furrow.operators.categories import count_levels, assign_level_codes
from furrow.operators.columns import select_columns
from furrow.operators.joins import lookup_join, union_sources
from furrow.operators.key_filters import (
    bloom_filter,
    collect_keys_if_small,
    build_key_filter,
    list_filter,
)
from furrow.session import with_small_tasks, scan_in_small_tasks
from furrow.workspace import (
    collect_bounded,
    materialize,
    run_concurrently,
    scratch_scope,
)

# Partition column within each year: the farm's hash bucket, or the streaming batch ID.
PART = "part"
LAYOUT_COLUMNS = ("ID", "farm", "year", PART)
MAX_FOLDERS = 1_000_000
# A merge compacts partitions up to this average size into one file each. Larger ones are not shuffled.
SMALL_FOLDER_BYTES = 4 * 2**20

ROW_FILE_OPTIONS = {
    # Pseudonyms are hex strings, which the default codec cannot compress.
    "compression": "zstd",
    "parquet.block.size": 32 * 2**20,
    "parquet.bloom.filter.enabled#farm": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}
_LEVEL_KEY = ["column_name", "level"]

State = dict[str, Any]


class PanelStore:
    """A panel stored as plain Parquet at ``path``. Supports only one writer at a time.

    Only a fingerprint of the secret is stored, to prevent mixing pseudonyms from different
    secrets in one panel. Write methods take the declared ``levels``; passing None keeps the
    stored ones. Values that occur in the rows always count as levels.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._staging = f"{path}/staged"

    def exists(self) -> bool:
        return read_json(self._spark, f"{self._path}/table.json") is not None

    @property
    def categories(self) -> Mapping[str, str]:
        """Mapping from each categorical column to its name in a standard panel."""
        return self._state()["categories"]

    @property
    def buckets(self) -> int:
        state = self._state()
        return 1 if state["streamed"] else state["parts"]

    def rows(self) -> DataFrame:
        return self._placed_rows(self._state()).drop(PART)

    def rows_of_farms(self, farms: DataFrame) -> DataFrame:
        """Return the rows for the given ``farm`` pseudonyms. Small lookups skip other row groups."""
        return self._placed_rows_of(farms).drop(PART)

    def levels(self) -> DataFrame:
        """Return all categorical levels, used or not, as ``column_name``, ``level`` and ``code``.

        Codes follow code point order, except that outcomes have Pass before Fail.
        """
        return self.level_usage().drop("row_count")

    def level_usage(self) -> DataFrame:
        """Return the :meth:`levels` with the ``row_count`` of stored rows for each."""
        outcome_cols = [
            name
            for name, standard_name in self.categories.items()
            if standard_name in OUTCOME_COLUMNS
        ]
        outcome_code = when(
            col("column_name").isin(outcome_cols),
            translate("level", {PASS: 1, FAIL: 2}),
        )
        coded_levels = assign_level_codes(self._level_counts(self._state()))
        return coded_levels.select(
            *_LEVEL_KEY, coalesce(outcome_code, "code").alias("code"), "row_count"
        )

    def yearly_level_counts(self) -> DataFrame:
        """Return the ``row_count`` per ``year``, ``column_name`` and used ``level``, including null."""
        by_level = self._part_counts(self._state()).groupBy("year", *_LEVEL_KEY)
        return by_level.agg(F.sum("row_count").alias("row_count"))

    def declared_levels(self) -> DataFrame:
        state = self._state()
        path = self._staging if "staged" in state else self._path
        reader = self._spark.read.schema(
            f"column_name string, level string, {PART} int"
        )
        return (
            reader.parquet(f"{path}/levels")
            .filter(col(PART) < state["parts"])
            .drop(PART)
        )

    def require_key(self, key: Pseudonymizer) -> None:
        """Raise unless the panel exists and was pseudonymised with ``key``."""
        if self._state()["key_fingerprint"] != key.fingerprint:
            raise ValueError("The stored panel was pseudonymised under another secret.")

    def write(
        self,
        rows: DataFrame,
        levels: DataFrame,
        key: Pseudonymizer,
        buckets: int = 1,
        categories: Mapping[str, str] | None = None,
    ) -> None:
        """Write a panel with ``buckets`` partitions per year, overwriting any existing one."""
        state = _new_state(rows, key, buckets, streamed=False, categories=categories)
        if self.exists():
            self.finish_update()
            self._replace(state, _assign_buckets(rows, buckets), levels, folders=None)
        else:
            self._write_files(self._path, _assign_buckets(rows, buckets), levels)
            self._write_counts(self._scan(self._path, state), state, keep_others=False)
            self._commit(state)

    def append(
        self,
        rows: DataFrame,
        levels: DataFrame | None,
        key: Pseudonymizer,
        batch_id: int,
    ) -> None:
        """Append a micro-batch and its levels. Batch IDs start at 0, and replays are skipped."""
        if batch_id or self.exists():
            self.require_key(key)
            stored_state = self.finish_update()
            if not stored_state["streamed"]:
                raise ValueError(
                    "A stream cannot add to a panel that was built in one run."
                )
            if batch_id < stored_state["parts"]:
                return
        state = _new_state(rows, key, batch_id + 1, streamed=True)
        self._write_files(
            self._path, rows.withColumn(PART, lit(batch_id)), levels, batch_id
        )
        written_df = self._scan(self._path, state, f"year=*/{PART}={batch_id}")
        self._write_counts(written_df, state, keep_others=True)
        self._commit(state)

    def replace_years(
        self,
        rows: DataFrame,
        years: Sequence[int],
        levels: DataFrame | None,
        key: Pseudonymizer,
    ) -> None:
        """Overwrite the partitions of ``years`` with their ``rows``, leaving other years untouched."""
        state = self._state_for_update(rows, key)
        in_years = col("year").isin(list(years))
        folders = [
            f"year={year}/{PART}={n}"
            for year, n in product(years, range(state["parts"]))
        ]
        self._replace(
            state,
            _assign_buckets(rows.filter(in_years), state["parts"]),
            levels,
            folders,
        )

    def replace_farm_years(
        self, rows: DataFrame, levels: DataFrame | None, key: Pseudonymizer
    ) -> None:
        """Upsert by ``ID``, replacing all rows of each and rewriting only the affected partitions."""
        state = self._state_for_update(rows, key)
        with scratch_scope(self._spark):
            bucketed_df = with_small_tasks(_assign_buckets(rows, state["parts"]))
            changes = materialize(bucketed_df, "changes", self._spark)
            folders = _list_partition_dirs(changes)
            existing_df = self._placed_rows(state).filter(_folder().isin(folders))
            changed_ids = materialize(changes.select("ID").distinct(), "touched")
            filtered_df, anti_joined_df = _exclude_keys(existing_df, changed_ids)
            if _has_small_partitions(existing_df):
                merged_df = _rebalance_by_partition(
                    union_sources(filtered_df, anti_joined_df, changes)
                )
            else:
                merged_df = union_sources(
                    filtered_df, _rebalance_by_partition(anti_joined_df), changes
                )
            self._replace(state, merged_df, levels, folders)

    def remove_farms(self, farms: DataFrame) -> None:
        """Delete all rows for the given ``farm`` pseudonyms by rewriting the affected partitions.

        All levels are retained. Orphan files left by a killed writer may also contain these farms,
        so the whole panel is rewritten if any are found.
        """
        state = self.finish_update()
        existing_df = self._placed_rows(state)
        folders = None
        orphan_glob = f"{{_temporary,.spark-staging-*,year=*/{PART}={state['parts']}}}"
        if not glob_paths(self._spark, f"{self._path}/rows", orphan_glob):
            folders = _list_partition_dirs(self._placed_rows_of(farms))
            existing_df = existing_df.filter(_folder().isin(folders))
        if folders != []:
            remaining_df = union_sources(
                *_exclude_keys(existing_df, farms.select("farm"))
            )
            self._replace(state, remaining_df, self._level_counts(state), folders)

    def finish_update(self) -> State:
        """Apply any pending staged update, clear staging and return the resulting state."""
        state = self._state()
        if staged := state.get("staged"):
            if not staged.get("moving"):
                self._overwrite_replaced(state)
            if staged.get("moving"):
                self._move_staged_rows()
            del state["staged"]
            self._commit(state)
        if glob_paths(self._spark, self._staging, "{rows,levels}"):
            _write_nothing(self._spark.range(0), self._staging)
        return state

    def _overwrite_replaced(self, state: State) -> None:
        """Copy the staged update. Large row partitions are only truncated and marked for moving."""
        staged = state["staged"]
        rows = self._scan(self._staging, state)
        in_place = staged["folders"] is not None
        should_move = not _has_small_partitions(rows)
        rows_to_copy = rows.limit(0) if should_move else rows
        levels = self.declared_levels()
        run_concurrently(
            partial(
                self._write_files, self._path, rows_to_copy, levels, in_place=in_place
            ),
            partial(self._write_counts, rows, state, in_place),
        )
        # Dynamic partition overwrite skips partitions with no new rows, so truncate them explicitly.
        for folder in staged["folders" if should_move and in_place else "emptied"]:
            _write_nothing(rows.drop("year", PART), f"{self._path}/rows/{folder}")
        for folder in staged["emptied"]:
            counts = _count_levels(rows, state).drop("year", PART)
            _write_nothing(counts, f"{self._path}/counts/{folder}")
        if should_move:
            staged["moving"] = True
            self._commit(state)

    def _move_staged_rows(self) -> None:
        for file in glob_paths(
            self._spark, self._staging, f"rows/year=*/{PART}=*/*.parquet"
        ):
            move_file(self._spark, file, "/".join([self._path, *file.split("/")[-4:]]))

    def _replace(
        self,
        state: State,
        rows: DataFrame,
        levels: DataFrame | None,
        folders: list[str] | None,
    ) -> None:
        """Atomically replace the levels and the rows in ``folders`` (all rows if None)."""
        levels = self.declared_levels() if levels is None else levels
        try:
            self._write_files(self._staging, rows, levels)
            written_folders = (
                _list_partition_dirs(self._scan(self._staging, state))
                if folders
                else ()
            )
            staged = {
                "folders": folders,
                "emptied": sorted(set(folders or ()) - set(written_folders)),
            }
            self._commit(state | {"staged": staged})
        finally:
            self.finish_update()

    def _write_files(
        self,
        path: str,
        rows: DataFrame,
        levels: DataFrame | None,
        batch_id: int | None = None,
        in_place: bool = False,
    ) -> None:
        """Write rows and levels. A batch keeps other partitions of both, ``in_place`` only of rows."""
        is_batch = batch_id is not None

        def write_rows() -> None:
            output_df = rows if is_batch else with_small_tasks(rows)
            sorted_df = output_df.sortWithinPartitions("year", PART, "farm")
            keep_others = is_batch or in_place
            options = ROW_FILE_OPTIONS | _dictionary_encoding_options(rows)
            _write_table(
                sorted_df, f"{path}/rows", ["year", PART], keep_others, **options
            )

        def write_levels() -> None:
            if levels is not None:
                levels_df = levels.select(*_LEVEL_KEY, lit(batch_id or 0).alias(PART))
                _write_table(levels_df, f"{path}/levels", [PART], is_batch)

        run_concurrently(write_rows, write_levels)

    def _write_counts(self, placed: DataFrame, state: State, keep_others: bool) -> None:
        counts = _rebalance_by_partition(_count_levels(placed, state))
        _write_table(counts, f"{self._path}/counts", ["year", PART], keep_others)

    def _placed_rows(self, state: State) -> DataFrame:
        return self._with_staged(
            state, partial(self._scan, self._path, state), lambda rows: rows
        )

    def _placed_rows_of(self, farms: DataFrame) -> DataFrame:
        panel_df = self._placed_rows(self._state())
        farms = farms.select("farm")
        if (farm_keys := collect_keys_if_small(farms)) is None:
            candidates = panel_df.filter(bloom_filter(farms)(col("farm")))
            return lookup_join(candidates, farms, "farm", "left_semi")
        if (buckets := self.buckets) > 1:
            panel_df = panel_df.filter(
                col(PART).isin([_bucket(lit(f), buckets) for f in farm_keys])
            )
        return panel_df.filter(list_filter(farm_keys)(col("farm")))

    def _part_counts(self, state: State) -> DataFrame:
        schema = (
            f"column_name string, level string, row_count bigint, year int, {PART} int"
        )
        read_stored = partial(
            self._spark.read.schema(schema).parquet, f"{self._path}/counts"
        )
        counts = self._with_staged(
            state, read_stored, partial(_count_levels, state=state)
        )
        return counts.filter(col(PART) < state["parts"])

    def _level_counts(self, state: State) -> DataFrame:
        used = self._part_counts(state).drop("year", PART).dropna()
        declared = self.declared_levels().withColumn("row_count", lit(0))
        return (
            union_sources(used, declared)
            .groupBy(_LEVEL_KEY)
            .agg(expr("sum(row_count) row_count"))
        )

    def _with_staged(
        self,
        state: State,
        read_stored: Callable[[], DataFrame],
        transform_staged: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Read a stored table, deriving any replaced partitions from the staged rows."""
        if not (staged := state.get("staged")):
            return read_stored()
        replacements = transform_staged(self._staged_rows(state))
        if staged["folders"] is None:
            return replacements
        return union_sources(
            read_stored().filter(~_folder().isin(staged["folders"])), replacements
        )

    def _staged_rows(self, state: State) -> DataFrame:
        rows = self._scan(self._staging, state)
        folders = state["staged"]["folders"]
        if not state["staged"].get("moving"):
            return rows
        is_replaced = lit(True) if folders is None else _folder().isin(folders)
        return union_sources(rows, self._scan(self._path, state).filter(is_replaced))

    def _scan(
        self, path: str, state: State, partition_glob: str | None = None
    ) -> DataFrame:
        """Read the rows under ``path``. ``partition_glob`` limits file listing to matching partitions."""
        schema = StructType.fromJson(state["schema"]).add(PART, "integer")
        root = f"{path}/rows"
        folders = (
            glob_paths(self._spark, root, partition_glob) if partition_glob else [root]
        )

        def scan(spark: SparkSession) -> DataFrame:
            return spark.read.schema(schema).option("basePath", root).parquet(*folders)

        rows = scan_in_small_tasks(self._spark, scan)
        return select_columns(rows, schema.names).filter(col(PART) < state["parts"])

    def _state_for_update(self, rows: DataFrame, key: Pseudonymizer) -> State:
        self.require_key(key)
        state = self.finish_update()
        if state["streamed"]:
            raise ValueError(
                "A streamed panel gets new inspections only from its stream."
            )
        if mismatched_cols := set(rows.columns) ^ set(
            StructType.fromJson(state["schema"]).names
        ):
            raise ValueError(
                f"The update and the stored panel differ in {sorted(mismatched_cols)}."
            )
        return state

    def _state(self) -> State:
        state = read_json(self._spark, f"{self._path}/table.json")
        if state is None:
            raise FileNotFoundError(f"No complete panel is stored at {self._path}.")
        return state

    def _commit(self, state: State) -> None:
        write_json(self._spark, f"{self._path}/table.json", state)


def _new_state(
    rows: DataFrame,
    key: Pseudonymizer,
    parts: int,
    streamed: bool,
    categories: Mapping[str, str] | None = None,
) -> State:
    default_categories = {
        name: name for name in CATEGORY_COLUMNS if name in rows.columns
    }
    metadata = {"schema": rows.schema.jsonValue(), "key_fingerprint": key.fingerprint}
    return metadata | {
        "parts": parts,
        "streamed": streamed,
        "categories": categories or default_categories,
    }


def _dictionary_encoding_options(rows: DataFrame) -> dict[str, bool]:
    """Disable dictionary encoding for doubles and ``ID``; the codec compresses their adjacent repeats."""
    names = [name for name, dtype in rows.dtypes if dtype == "double" or name == "ID"]
    return {f"parquet.enable.dictionary#{name}": False for name in names}


def _count_levels(placed: DataFrame, state: State) -> DataFrame:
    counts = count_levels(placed, list(state["categories"]), by=["year", PART])
    return counts.select(*_LEVEL_KEY, "row_count", "year", PART)


def _exclude_keys(placed: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows that match no key in the single-column ``keys``, as two DataFrames.

    The first holds the vast majority, which a scan filter shows cannot match. Only the remaining
    candidates go through an anti join, which produces the second.
    """
    (join_key,) = keys.columns
    may_match = coalesce(build_key_filter(keys)(col(join_key)), lit(False))
    return placed.filter(~may_match), lookup_join(
        placed.filter(may_match), keys, join_key, "left_anti"
    )


def _has_small_partitions(placed: DataFrame) -> bool:
    folders = {path.rpartition("/")[0] for path in placed.inputFiles()}
    return input_bytes(placed) <= len(folders) * SMALL_FOLDER_BYTES


def _bucket(farm: Column, buckets: int) -> Column:
    return pmod(F.hash(farm), lit(buckets))


def _assign_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    if buckets < 1:
        raise ValueError("A panel needs one bucket at least.")
    bucketed_df = rows.withColumn(PART, _bucket(col("farm"), buckets))
    return _rebalance_by_partition(bucketed_df) if buckets > 1 else bucketed_df


def _rebalance_by_partition(placed: DataFrame) -> DataFrame:
    """Rebalance by the partition columns, so tasks do not each write a small file per partition."""
    return placed.hint("rebalance", "year", PART)


def _folder() -> Column:
    return format_string(f"year=%d/{PART}=%d", "year", PART)


def _list_partition_dirs(placed: DataFrame) -> list[str]:
    folders = placed.select("year", PART).distinct().select(_folder())
    return [
        row[0] for row in collect_bounded(folders, MAX_FOLDERS, "parts of the panel")
    ]


def _write_table(
    df: DataFrame, path: str, partition_by: list[str], keep_others: bool, **options: Any
) -> None:
    writer = df.write.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.options(**options).parquet(path, mode="overwrite", partitionBy=partition_by)


def _write_nothing(like: DataFrame, path: str) -> None:
    like.limit(0).write.parquet(path, mode="overwrite")
