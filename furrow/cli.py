"""The command line: build the panel, work on a stored one, or run a job on extract tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from furrow.audits.versions import compare_panels
from furrow.functions.pseudonyms import Pseudonymizer
from furrow.layout import FIRST_YEAR, PANEL_PREDICTORS
from furrow.models.failure import explain_failure_risk, predict_failure
from furrow.operators.sampling import DEFAULT_SEED, DEFAULT_SHARE
from furrow.plans.exports import export_partitions
from furrow.plans.extension import extend_panel
from furrow.plans.from_files import build_panel_from_files
from furrow.plans.prepared import PreparedSources, prepare_sources, prepare_years
from furrow.plans.splits import split_stored_panel
from furrow.plans.updates import (
    erase_farms,
    find_farms,
    merge_inspections,
    refresh_years,
)
from furrow.session import create_session
from furrow.sources.extracts import Extracts
from furrow.sources.panel_store import PanelStore
from furrow.workspace import SHARED_FOLDER_SETTING, save_table, scratch_scope

_PACKAGES = ("plans", "sources", "audits", "reports", "privacy", "models", "operators")

# Maps each job parameter that takes a key to the CLI option for its key file.
_KEY_OPTIONS = {"key": "--key-file", "new_key": "--new-key-file"}


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a ``queries`` module, keyed by name."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on extract tables, keyed by name."""
    modules = (import_module(f"furrow.{package}.queries") for package in _PACKAGES)
    return {
        name: job for module in modules for name, job in discover_jobs(module).items()
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="furrow", description=__doc__)
    parser.add_argument(
        "--scratch", help=f"shared folder, if {SHARED_FOLDER_SETTING} is not set"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' knows")

    build = subparsers.add_parser(
        "build", help="turn delivered files into the stored panel"
    )
    build.add_argument("--input", required=True, help="folder of delivered files")
    build.add_argument(
        "--key-file", required=True, help="file whose first line is the secret"
    )
    build.add_argument(
        "--output", required=True, help="folder for the panel and the quarantine"
    )
    build.add_argument("--first-year", type=int, default=FIRST_YEAR)
    build.set_defaults(action=_build)

    run = subparsers.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=list(jobs()), metavar="JOB")
    run.add_argument("--tables", required=True, help="folder of Parquet extract tables")
    run.add_argument(
        "--output", required=True, help="folder for 'result' and any side products"
    )
    for name, option in _KEY_OPTIONS.items():
        run.add_argument(option, dest=name, help="file whose first line is the secret")
    run.set_defaults(action=_run)

    def add_panel_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text)
        command.add_argument(
            "--panel", required=True, help="folder of the stored panel"
        )
        command.set_defaults(action=action)
        return command

    for command in (
        add_panel_command(
            "split", _split, "write one theme's numeric train and test tables"
        ),
        add_panel_command(
            "predict", _model, "train a failure model and score all labelled rows"
        ),
        add_panel_command(
            "explain", _model, "divide every row's risk among the predictors"
        ),
    ):
        is_split = command.get_default("action") is _split
        command.add_argument(
            "--theme", required=is_split, help="use only this inspection theme"
        )
        command.add_argument("--output", required=True)
        command.add_argument("--predictors", nargs="+", default=PANEL_PREDICTORS)
        command.add_argument("--training-share", type=float, default=DEFAULT_SHARE)
        command.add_argument("--seed", type=int, default=DEFAULT_SEED)

    compare = add_panel_command(
        "compare", _compare, "list what a rebuilt panel would change"
    )
    compare.add_argument("--new-panel", required=True)
    compare.add_argument("--output", required=True)

    erase = add_panel_command("erase", _erase, "remove farms from the panel for good")
    find = add_panel_command("find", _find, "write all rows of some farms")
    export = add_panel_command(
        "export", _export, "write each canton's part with all levels"
    )
    export.add_argument(
        "--by", default="canton", help="the column whose values get a part each"
    )
    extend = add_panel_command(
        "extend", _extend, "write the panel with a further source's columns"
    )
    extend.add_argument(
        "--source", required=True, help="Parquet table by farm and year"
    )
    extend.add_argument(
        "--on", nargs=2, default=["farm_no", "survey_year"], metavar="COLUMN"
    )
    refresh = add_panel_command("refresh", _update, "rebuild some years")
    refresh.add_argument("--years", required=True, nargs="+", type=int)
    merge = add_panel_command("merge", _update, "bring in new and late inspections")
    merge.add_argument(
        "--batch", required=True, help="Parquet table of those inspections"
    )

    prepare = subparsers.add_parser(
        "prepare", help="store the sources for refreshes and merges"
    )
    prepare.add_argument("--years", nargs="+", type=int, help="prepare only these anew")
    prepare.add_argument("--buckets", type=int)
    prepare.set_defaults(action=_prepare)

    for command in (erase, find):
        command.add_argument(
            "--farms", required=True, help="text file, one farm number per line"
        )
    for command in (erase, find, extend, refresh, merge):
        command.add_argument(
            "--key-file", required=True, help="its first line is the secret"
        )
    for command in (find, export, extend, prepare):
        command.add_argument("--output", required=True)
    for command in (prepare, refresh, merge):
        command.add_argument(
            "--tables", required=True, help="folder of Parquet extract tables"
        )
        command.add_argument("--first-year", type=int, default=FIRST_YEAR)
    for command in (refresh, merge):
        command.add_argument("--sources", help="folder that 'prepare' has written")
    return parser


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    build_panel_from_files(
        spark, options.input, options.key_file, options.output, options.first_year
    )


def _split(spark: SparkSession, options: argparse.Namespace) -> None:
    split_args = (
        options.theme,
        options.predictors,
        options.training_share,
        options.seed,
    )
    split = split_stored_panel(PanelStore(spark, options.panel), *split_args)
    save_table(split.train, options.output, "train")
    save_table(split.test, options.output, "test")


def _model(spark: SparkSession, options: argparse.Namespace) -> None:
    df = PanelStore(spark, options.panel).rows()
    filtered_df = df if options.theme is None else df.filter(df.theme == options.theme)
    job = predict_failure if options.command == "predict" else explain_failure_risk
    job(
        filtered_df,
        options.output,
        options.predictors,
        options.training_share,
        options.seed,
    )


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    old_df, new_df = (
        PanelStore(spark, path).rows() for path in (options.panel, options.new_panel)
    )
    save_table(compare_panels(old_df, new_df), options.output, "result")


def _load_farm_request(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[PanelStore, DataFrame, Pseudonymizer]:
    farms_df = spark.read.csv(options.farms, "farm_no bigint", mode="FAILFAST")
    return (
        PanelStore(spark, options.panel),
        farms_df,
        Pseudonymizer.resolve(key_file=options.key_file),
    )


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    erasure = erase_farms(*_load_farm_request(spark, options))
    print(f"Erased {erasure.farms} farms with {erasure.rows} rows.")


def _find(spark: SparkSession, options: argparse.Namespace) -> None:
    save_table(
        find_farms(*_load_farm_request(spark, options)), options.output, "result"
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    export_partitions(PanelStore(spark, options.panel), options.output, options.by)


def _extend(spark: SparkSession, options: argparse.Namespace) -> None:
    stores = (PanelStore(spark, path) for path in (options.panel, options.output))
    pseudonymizer = Pseudonymizer.resolve(key_file=options.key_file)
    extend_panel(
        *stores, spark.read.parquet(options.source), pseudonymizer, *options.on
    )


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    extracts = Extracts.from_tables(spark, options.tables)
    if options.years:
        prepare_years(extracts, options.output, options.years)
    else:
        prepare_sources(extracts, options.output, options.buckets, options.first_year)


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    store = PanelStore(spark, options.panel)
    extracts = Extracts.from_tables(spark, options.tables)
    pseudonymizer = Pseudonymizer.resolve(key_file=options.key_file)
    sources = PreparedSources.open(spark, options.sources) if options.sources else None
    kwargs = {"first_year": options.first_year, "sources": sources}
    if options.command == "refresh":
        refresh_years(store, extracts, pseudonymizer, options.years, **kwargs)
    else:
        merge_inspections(
            store, extracts, pseudonymizer, spark.read.parquet(options.batch), **kwargs
        )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    parameters = inspect.signature(job).parameters
    kwargs = {"output": options.output} if "output" in parameters else {}
    for name in _KEY_OPTIONS.keys() & parameters.keys():
        # Require an explicit key file so the CLI never falls back to the demo keys.
        if getattr(options, name) is None:
            raise SystemExit(f"{options.job} needs {_KEY_OPTIONS[name]}.")
        kwargs[name] = Pseudonymizer.resolve(key_file=getattr(options, name))
    save_table(job(spark, options.tables, **kwargs), options.output, "result")


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        print(
            "\n".join(
                f"{name:28}{job.__doc__.splitlines()[0]}"
                for name, job in jobs().items()
            )
        )
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("furrow").setLevel(logging.INFO)
    spark = create_session()
    if options.scratch and not spark.conf.get(SHARED_FOLDER_SETTING, None):
        spark.sparkContext.setCheckpointDir(options.scratch)
    with scratch_scope(spark):
        options.action(spark, options)
