"""Command-line interface: ``python -m matchlake COMMAND``."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from matchlake.jobs import discover_jobs
from matchlake.plans.loads import GOLD_TABLES, append_to_database, backfill, load_pages
from matchlake.plans.marts import MART_SOURCES, publish_mart
from matchlake.plans.upkeep import (
    Check,
    Model,
    publish_models,
    repair_drift,
    run_checks,
)
from matchlake.session import build_session
from matchlake.sources.database import Database
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake, Week
from matchlake.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Every write is logged with its row count."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("matchlake").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a job and show or save its result."""
    job = discover_jobs()[arguments.job]
    options = dict(arguments.set)
    valid_options = list(inspect.signature(job).parameters)[2:]
    if unknown_options := sorted(set(options) - set(valid_options)):
        raise SystemExit(
            f"{arguments.job} takes {valid_options}, not {unknown_options}"
        )
    if "out_dir" in valid_options:
        options["out_dir"] = arguments.output
    _save_or_show(
        job(_create_session(arguments), arguments.input, **options), arguments
    )


def _ingest_pages(arguments: argparse.Namespace) -> None:
    """Ingest the selected weeks from stored pages into the warehouse and rebuild both marts."""
    load_pages(
        Inputs(_create_session(arguments), arguments.input),
        arguments.output,
        arguments.weeks,
    )
    _rebuild_marts(arguments)


def _run_backfill(arguments: argparse.Namespace) -> None:
    """Backfill the lake and warehouse from extracted match documents for the selected weeks."""
    backfill(
        _create_session(arguments),
        arguments.input,
        arguments.output,
        arguments.weeks,
        arguments.resume,
    )


def _rebuild_marts(arguments: argparse.Namespace) -> None:
    """Rebuild both marts from the warehouse."""
    warehouse = _open_warehouse(arguments)
    for mart in MART_SOURCES:
        publish_mart(warehouse, mart)


def _export_to_database(arguments: argparse.Namespace) -> None:
    """Append the selected weeks of the gold tables to a SQL database, using DATABASE_USER and DATABASE_PASSWORD."""
    spark = _create_session(arguments)
    credentials = {
        name: os.environ.get(f"DATABASE_{name.upper()}")
        for name in ("user", "password")
    }
    database = Database(
        spark,
        arguments.url,
        {name: value for name, value in credentials.items() if value},
    )
    append_to_database(
        spark,
        arguments.input,
        database,
        arguments.output,
        arguments.tables,
        arguments.weeks,
    )


def _publish_models(arguments: argparse.Namespace) -> None:
    """Publish each file's SELECT statement as a view or table named after the file."""
    models = [
        Model(
            file.stem,
            file.read_text("utf-8"),
            "table" if file.stem in arguments.tables else "view",
        )
        for file in arguments.files
    ]
    publish_models(_open_warehouse(arguments), models)


def _run_checks(arguments: argparse.Namespace) -> None:
    """Run unique and not_null checks on the warehouse and exit with an error if any fail."""
    lake = Lake.within(_create_session(arguments), arguments.output)
    results = run_checks(_open_warehouse(arguments), lake, arguments.checks)
    results.show(len(arguments.checks), truncate=False)
    if not results.where("NOT passed").isEmpty():
        raise SystemExit(
            f"the rows that fail are in {lake.path('quarantine', 'failed_checks')}"
        )


def _repair_warehouse(arguments: argparse.Namespace) -> None:
    """Overwrite warehouse weeks that have drifted from the lake's gold layer."""
    lake = Lake.within(_create_session(arguments), arguments.output)
    _save_or_show(repair_drift(lake, _open_warehouse(arguments)), arguments)


def _run_sql(arguments: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse, or list its tables if no query is given."""
    warehouse = _open_warehouse(arguments)
    if arguments.sql:
        _save_or_show(warehouse.ask(arguments.sql, dict(arguments.set)), arguments)
        return
    for schema in (warehouse.gold, warehouse.analytics):
        for table, columns in schema.describe().items():
            print(f"{schema.name}.{table}({', '.join(map(' '.join, columns.items()))})")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchlake")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True)

    input_args, output_args, week_args, result_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    input_args.add_argument("--input", required=True, help="folder of input tables")
    output_args.add_argument(
        "--output", required=True, help="folder of the lake and the warehouse"
    )
    week_args.add_argument(
        "--weeks",
        type=_parse_week,
        nargs="+",
        help="WEEK or COMPETITION/SEASON/WEEK; default all",
    )
    result_args.add_argument(
        "--set", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    result_args.add_argument(
        "--save", help="write all result rows to this new Parquet folder"
    )
    result_args.add_argument(
        "--show", type=int, default=20, help="how many rows to print otherwise"
    )

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run_job, input_args, result_args)
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    run_parser.add_argument("--output", help="where a job that writes keeps its tables")
    add_command("pages", _ingest_pages, input_args, output_args, week_args)
    backfill_parser = add_command(
        "backfill", _run_backfill, input_args, output_args, week_args
    )
    backfill_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip finished weeks that have not changed",
    )
    database_parser = add_command(
        "database", _export_to_database, input_args, output_args, week_args
    )
    database_parser.add_argument("--url", required=True, help="JDBC url")
    database_parser.add_argument(
        "--tables", nargs="+", choices=GOLD_TABLES, default=GOLD_TABLES
    )
    add_command("marts", _rebuild_marts, output_args)
    models_parser = add_command("models", _publish_models, output_args)
    models_parser.add_argument("files", type=Path, nargs="+", metavar="NAME.sql")
    models_parser.add_argument(
        "--tables",
        nargs="+",
        default=[],
        metavar="NAME",
        help="models to store as tables",
    )
    check_parser = add_command("check", _run_checks, output_args)
    check_parser.add_argument(
        "checks", type=_parse_check, nargs="+", metavar="TABLE:RULE:COLUMNS"
    )
    add_command("repair", _repair_warehouse, output_args, result_args)
    add_command("sql", _run_sql, output_args, result_args).add_argument(
        "sql", nargs="?"
    )
    return parser


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master)


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse.within(_create_session(arguments), arguments.output)
    warehouse.gold.declare_stored()
    warehouse.analytics.declare_stored()
    return warehouse


def _save_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        df.show(arguments.show, truncate=False)


def _parse_setting(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON (e.g. ``5``, ``true``) or falling back to a string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _parse_check(text: str) -> Check:
    table, rule, columns = text.split(":")
    return Check(table, rule, columns.split(","))


def _parse_week(text: str) -> Week:
    if "/" not in text:
        return int(text)
    competition, season, week = map(int, text.split("/"))
    return competition, season, week
