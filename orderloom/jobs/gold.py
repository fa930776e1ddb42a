"""Gold layer: materialized tables and reports for dashboards."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderloom.functions.dates import MONTH_PARTITION_COLUMNS, order_month_columns
from orderloom.jobs.silver import SILVER
from orderloom.plans import cohorts, conversion, customers, loyalty, products, sales
from orderloom.runtime.concurrency import run_concurrently
from orderloom.runtime.scratch import scope, create_local_df
from orderloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class GoldTable:
    """A table derived from Silver. Daily tables get additional year and month partition columns."""

    name: str
    plan: Callable[[DataFrame], DataFrame]
    partition_by: Sequence[str] = ()
    daily: bool = False

    def rows(self, silver: DataFrame) -> DataFrame:
        """Compute the rows to write, including any partition columns."""
        report = self.plan(silver)
        return report.withColumns(order_month_columns()) if self.daily else report

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the table, restoring the plan's columns and their order since partition columns are stored last."""
        df = warehouse.read(self.name)
        leading_columns = () if self.daily else self.partition_by
        return df.select(*leading_columns, *df.drop(*self.partition_by).columns)

    def build(self, silver: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Overwrite the table's data and schema, and return the written rows."""
        with scope(warehouse.spark):
            warehouse.replace(self.name, self.rows(silver), self.partition_by)
        return self.read(warehouse)


DAILY_SALES = GoldTable(
    "gold_daily_sales", sales.daily_sales, MONTH_PARTITION_COLUMNS, daily=True
)
CUSTOMER_ANALYTICS = GoldTable("gold_customer_analytics", customers.customer_analytics)
PRODUCT_PERFORMANCE = GoldTable(
    "gold_product_performance", products.product_performance, MONTH_PARTITION_COLUMNS
)
COHORT_MATRIX = GoldTable("cohort_calendar_matrix", cohorts.calendar_matrix)
LOYALTY_TIERS = GoldTable("loyalty_tiers", loyalty.loyalty_tiers)

CORE_TABLES = (DAILY_SALES, CUSTOMER_ANALYTICS, PRODUCT_PERFORMANCE)
REPORTS = (
    COHORT_MATRIX,
    GoldTable(
        "rolling_revenue", sales.trailing_revenue, MONTH_PARTITION_COLUMNS, daily=True
    ),
    GoldTable("abc_products", products.abc_classes),
    LOYALTY_TIERS,
    GoldTable("order_funnel", conversion.funnel),
    GoldTable("payment_mix", conversion.payment_mix),
)


def publish(
    warehouse: Warehouse, tables: Sequence[GoldTable] = CORE_TABLES + REPORTS
) -> DataFrame:
    """Rebuild Gold tables and reports from the Silver table, and return the row count of each."""
    silver = warehouse.read(SILVER)
    counts = run_concurrently(
        warehouse.spark,
        lambda table: (table.name, table.build(silver, warehouse).count()),
        tables,
    )
    return create_local_df(warehouse.spark, counts, "report string, row_count bigint")
