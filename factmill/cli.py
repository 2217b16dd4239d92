"""Runs recipes and inspects tables from the command line."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factmill.errors import FactmillError
from factmill.jobs.catalogue import discover_jobs
from factmill.model import Run
from factmill.operators.checks import run_counts
from factmill.operators.columns import select_from
from factmill.operators.stamps import written_by
from factmill.plans.reading import read_recipe_file, read_recipe_folder
from factmill.plans.runner import Runner
from factmill.session import build_session
from factmill.sources.raw import RawTables, Split, database_tables, file_tables
from factmill.sources.store import FactStore


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if ``spark`` is not provided."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(spark or build_session(), options)
    except FactmillError as error:
        sys.exit(f"factmill: {error}")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a recipe file, or a folder of recipes in filename order, as a single run."""
    if options.recipes.endswith(".json"):
        recipes = [read_recipe_file(spark, options.recipes)]
    else:
        recipes = read_recipe_folder(spark, options.recipes)
    runner = Runner(spark, options.namespace, _get_raw_tables(spark, options))
    run = Run(options.run_id, options.start, options.end)
    if options.dry_run:
        draft = runner.draft(run).apply(*recipes)
        for fact_id in dict.fromkeys(recipe.target_id for recipe in recipes):
            print(f"rows of {fact_id} that would bear run id {run.id}:")
            _show(written_by(draft.read(fact_id), run.id), options)
        return
    for step in runner.run_all(
        recipes, run, resume=options.resume, audit=True, fuse=options.fuse
    ):
        counts = ", ".join(
            f"run {row.run_id}: {row.count_records}" for row in step.run_counts
        )
        status = "skipped" if step.skipped else "done"
        print(
            f"{step.recipe}: {status}; rows of {step.fact_id} by {counts or 'run: none'}"
        )


def _show_fact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a stored fact table, its row counts per run, or its quarantined raw rows."""
    store = FactStore(spark, options.namespace)
    read_fn = store.quarantined if options.view == "quarantine" else store.read
    df = read_fn(options.fact_id)
    if options.view == "runs":
        df = run_counts(df)
    _show(
        select_from(df, options.fact_id, options.query) if options.query else df,
        options,
    )


def _preview_raw_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a raw table or the result of a query on it."""
    df = _get_raw_tables(spark, options)(options.table)
    _show(
        select_from(df, options.table, options.query) if options.query else df, options
    )


def _list_jobs() -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job."""
    job = discover_jobs()[options.name]
    if options.between and "run" not in inspect.signature(job).parameters:
        raise FactmillError(f"the job {options.name!r} takes no date range")
    job_kwargs = {"run": Run(1, *options.between)} if options.between else {}
    result_df = job(spark, options.data_dir, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df, options)


def _get_raw_tables(spark: SparkSession, options: argparse.Namespace) -> RawTables:
    if options.raw_folder:
        return file_tables(spark, options.raw_folder, file_format=options.format)
    if options.jdbc_url:
        splits = {table: Split(*split_args) for table, *split_args in options.split}
        return database_tables(spark, options.jdbc_url, splits=splits)
    return spark.table


def _show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.explain:
        df.explain("formatted")
    df.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="factmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--rows", type=int, default=100, help="how many rows to show"
        )
        subparser.add_argument(
            "--explain", action="store_true", help="also show Spark's plan for them"
        )
        return subparser

    run_parser = add_command("run", _run)
    preview_parser = add_command("preview", _preview_raw_table)
    for command_parser in (run_parser, preview_parser):
        source_group = command_parser.add_mutually_exclusive_group()
        source_group.add_argument(
            "--raw-folder", help="read raw tables here instead of in the catalog"
        )
        source_group.add_argument(
            "--jdbc-url", help="read raw tables from this database"
        )
        command_parser.add_argument(
            "--format", default="parquet", help="format of the files in the folder"
        )
        command_parser.add_argument(
            "--split",
            nargs=5,
            action="append",
            default=[],
            metavar=("TABLE", "COLUMN", "LOWER", "UPPER", "TASKS"),
            help="spread the read of a database table over tasks",
        )
    run_parser.add_argument("recipes")
    run_parser.add_argument("--namespace", help="folder of the facts")
    run_parser.add_argument("--run-id", type=int, default=Run.id)
    run_parser.add_argument(
        "--start", type=dt.date.fromisoformat, default=Run.start, help="first day"
    )
    run_parser.add_argument(
        "--end", type=dt.date.fromisoformat, default=Run.end, help="day after last"
    )
    run_parser.add_argument(
        "--dry-run", action="store_true", help="show the outcome without storing it"
    )
    run_parser.add_argument(
        "--fuse", action="store_true", help="write neighbouring blends back at once"
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="skip what a stopped attempt committed"
    )
    preview_parser.add_argument("table")
    preview_parser.add_argument("--query", help="Spark SQL that selects from the table")

    fact_parser = add_command("fact", _show_fact)
    fact_parser.add_argument("namespace")
    fact_parser.add_argument("fact_id")
    fact_parser.add_argument(
        "--view", choices=("rows", "runs", "quarantine"), default="rows"
    )
    fact_parser.add_argument(
        "--query", help="Spark SQL that selects from that view by the fact's id"
    )

    job_parser = add_command("job", _run_job)
    job_parser.formatter_class, job_parser.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _list_jobs(),
    )
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="one of the jobs below"
    )
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--between", nargs=2, type=dt.date.fromisoformat, metavar=("START", "END")
    )
    job_parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    return parser
