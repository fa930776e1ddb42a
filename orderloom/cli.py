"""The command line: refresh the layers, merge deliveries, publish reports, ask SQL or run a ready-made query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import audited, bronze, gold, incremental, medallion
from orderloom.plans.inspection import check_headers
from orderloom.queries import catalogue
from orderloom.runtime.session import local_session
from orderloom.sources.feeds import FEED_SCHEMAS, ORDERS
from orderloom.sources.landing import RawCsv, read_typed
from orderloom.sources.warehouse import Warehouse


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse.open(spark, options.database, options.location)


def _run_check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return check_headers(RawCsv(spark, options.landing, list(FEED_SCHEMAS)))


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = _open_warehouse(spark, options)
    if options.clean_only:
        return audited.publish(options.landing, warehouse)
    (medallion.resume if options.resume else medallion.refresh)(
        options.landing, warehouse
    )
    return medallion.build_refresh_report(warehouse)


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = _open_warehouse(spark, options)
    delivery = read_typed(spark, options.delivery, ORDERS, options.format)
    incremental.merge_delivery(delivery, bronze.read_bronze_feeds(warehouse), warehouse)
    bronze.append_order_files(delivery, warehouse)
    return medallion.compute_table_metrics(warehouse)


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return gold.publish(_open_warehouse(spark, options))


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _open_warehouse(spark, options).sql(options.statement)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = catalogue()[options.name]
    if options.database and "warehouse" in inspect.signature(query).parameters:
        return query(spark, options.data, _open_warehouse(spark, options))
    return query(spark, options.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, help_text: str, needs_database: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--database",
            required=needs_database,
            help="the database that holds the tables",
        )
        subparser.add_argument(
            "--location",
            help="the database's folder, if the catalog does not know it yet",
        )
        subparser.add_argument(
            "--output",
            help="a new folder to write the result to as Parquet, instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        subparser.add_argument(
            "--cores", type=int, help="run on this machine with so many threads"
        )
        return subparser

    landing_help = "a folder with a subfolder or a CSV file for each of orders, customers, products and returns"
    check = add_command(
        "check", "check the header of every landing file", needs_database=False
    )
    check.add_argument("landing", help=landing_help)
    check.set_defaults(run=_run_check)

    refresh = add_command("refresh", "rebuild Bronze, Silver and Gold from CSV files")
    refresh.add_argument("landing", help=landing_help)
    mode_group = refresh.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--resume", action="store_true", help="only finish the last refresh"
    )
    mode_group.add_argument(
        "--clean-only",
        action="store_true",
        help="keep corrupt records out; stop at a failed audit",
    )
    refresh.set_defaults(run=_run_refresh)

    merge = add_command(
        "merge",
        "merge new and corrected orders into Bronze, Silver and the daily sales",
    )
    merge.add_argument("delivery", help="a file or folder of order records")
    merge.add_argument("--format", choices=["csv", "json"], default="csv")
    merge.set_defaults(run=_run_merge)

    add_command(
        "publish", "rebuild the Gold tables and reports from the stored Silver table"
    ).set_defaults(run=_run_publish)

    sql = add_command("sql", "answer a SQL query over the stored tables")
    sql.add_argument("statement")
    sql.set_defaults(run=_run_sql)

    query = add_command("query", "run a ready-made query", needs_database=False)
    query.add_argument(
        "name",
        choices=catalogue(),
        metavar="name",
        help="one of the names that 'list' shows",
    )
    query.add_argument("data", help="a folder of input tables in Parquet")
    query.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and display its result or write it as Parquet."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in catalogue().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    spark = (
        local_session(options.cores)
        if options.cores
        else SparkSession.builder.getOrCreate()
    )
    result = options.run(spark, options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
