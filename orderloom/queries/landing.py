"""Queries that inspect the landing directory before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.plans import inspection
from orderloom.queries.inputs import read_csv_lines, read_json_lines
from orderloom.sources.feeds import FEED_SCHEMAS, ORDERS
from orderloom.sources.landing import RawCsv, list_files
from orderloom.sources.line_archive import unpack
from orderloom.sources.warehouse import Warehouse

PREVIEW_ROWS = 5


def _load_raw_csv(spark: SparkSession, data_dir: str, *feeds: str) -> RawCsv:
    return RawCsv(spark, unpack(read_csv_lines(spark, data_dir, *feeds)), feeds)


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the landing directory with their sizes."""
    return list_files(
        spark,
        unpack(
            read_csv_lines(spark, data_dir).unionByName(
                read_json_lines(spark, data_dir)
            )
        ),
    )


def landing_raw_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read all order records as strings using each file's header. Write a preview to ``landing_orders_preview``."""
    warehouse = warehouse or Warehouse.fresh(spark)
    records_df = inspection.records_by_header(
        _load_raw_csv(spark, data_dir, "orders"), ORDERS.names
    )
    warehouse.replace("landing_orders_preview", records_df.limit(PREVIEW_ROWS))
    return records_df


def landing_header_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate each file's header against its feed's columns. Record the valid files in ``loadable_files``."""
    warehouse = warehouse or Warehouse.fresh(spark)
    header_checks_df = inspection.check_headers(
        _load_raw_csv(spark, data_dir, *FEED_SCHEMAS)
    )
    warehouse.replace(
        "loadable_files",
        header_checks_df.filter(F.col("verdict") == "ok").select(*inspection.FILE),
    )
    return header_checks_df


def landing_schema_inference(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Infer each file's schema from all its values and check whether it has its key column.

    Files missing the key column are recorded in ``files_without_key``.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    raw_csv = _load_raw_csv(spark, data_dir, *FEED_SCHEMAS)
    warehouse.replace("files_without_key", inspection.files_without_key(raw_csv))
    return inspection.infer_schemas(raw_csv)
