"""Publish orders as a star schema for BI tools. Unlike Silver, it never drops or duplicates an order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.dates import MONTH_PARTITION_COLUMNS, order_month_columns
from orderloom.functions.money import to_decimal_price, paid_units
from orderloom.operators.joins import flag_exists
from orderloom.operators.late_lookup import join_dimension_across_shuffle
from orderloom.plans.cleansing import cleanse_orders
from orderloom.plans.dimensions import calendar, date_key, numbered
from orderloom.runtime.concurrency import run_concurrently
from orderloom.runtime.scratch import materialize, scope, create_local_df
from orderloom.runtime.sizing import is_small
from orderloom.sources.feeds import Feeds
from orderloom.sources.warehouse import Warehouse

FACT_TABLE = "fact_orders"
DIMENSION_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_date": "date_key",
}
# Key of each dimension's unknown member, an otherwise null row used for missing dates and unmatched ids.
UNKNOWN_KEY = 0
_FACT_COLUMNS = (
    "quantity",
    "status",
    "payment_method",
    "discount_pct",
    "shipped_date",
    "is_returned",
    "order_revenue",
)


def publish(feeds: Feeds, warehouse: Warehouse) -> None:
    """Overwrite the three dimensions and the fact table, then validate the foreign keys.

    Surrogate keys are assigned in ascending id order.
    """

    def write_dimension(dimension: tuple[str, DataFrame]) -> DataFrame:
        table, df = dimension
        unknown = create_local_df(
            warehouse.spark,
            [(UNKNOWN_KEY,)],
            StructType([df.schema[DIMENSION_KEYS[table]]]),
        )
        return warehouse.replace(
            table, unknown.unionByName(df, allowMissingColumns=True)
        )

    with scope(warehouse.spark):
        orders = materialize(
            flag_exists(
                cleanse_orders(feeds.orders), feeds.returns, "order_id", "is_returned"
            )
        )
        dimensions = (
            numbered(feeds.customers, "customer_key"),
            numbered(feeds.products, "product_key"),
            calendar(orders),
        )
        customers, products, _ = run_concurrently(
            warehouse.spark, write_dimension, zip(DIMENSION_KEYS, dimensions)
        )
        lookups = (
            customers["customer_id", "customer_key"],
            products["product_id", "product_key", "unit_price"],
        )
        facts = _join_dimensions(orders, lookups, "left")
        derived = {
            "date_key": date_key("order_date"),
            "order_revenue": paid_units() * to_decimal_price("unit_price"),
        }
        facts = facts.withColumns(derived | order_month_columns()).fillna(
            UNKNOWN_KEY, list(DIMENSION_KEYS.values())
        )
        columns = (
            "order_id",
            *DIMENSION_KEYS.values(),
            *_FACT_COLUMNS,
            *MONTH_PARTITION_COLUMNS,
        )
        warehouse.replace(
            FACT_TABLE,
            facts.select(*columns),
            MONTH_PARTITION_COLUMNS,
            gather=is_small(orders),
        )
    validate_foreign_keys(warehouse)


def validate_foreign_keys(warehouse: Warehouse) -> None:
    """Raise ``ValueError`` unless every foreign key in the fact table matches exactly one dimension row."""
    facts = warehouse.read(FACT_TABLE)
    for table, key in DIMENSION_KEYS.items():
        unique_keys = (
            warehouse.read(table).groupBy(key).count().filter(F.col("count") == 1)
        )
        if (
            violation := facts.select(key)
            .distinct()
            .join(unique_keys, key, "anti")
            .first()
        ):
            raise ValueError(
                f"{key} {violation[0]} does not find exactly one row of {table}"
            )


def read_facts_with_attributes(
    warehouse: Warehouse, attributes: Sequence[str]
) -> DataFrame:
    """Read the fact table and append the requested dimension attributes."""
    facts = warehouse.read(FACT_TABLE).drop(*MONTH_PARTITION_COLUMNS)
    dimensions = []
    for table, key in DIMENSION_KEYS.items():
        dimension = warehouse.read(table)
        if selected_columns := [
            name for name in attributes if name in dimension.columns
        ]:
            dimensions.append(dimension[key, *selected_columns])
    return _join_dimensions(facts, dimensions, "inner").select(
        *facts.columns, *attributes
    )


def _join_dimensions(
    facts: DataFrame, dimensions: Sequence[DataFrame], how: str
) -> DataFrame:
    """Join each dimension on its first column. Materialized facts are shuffled only for infrequent join keys."""

    def join_first_n(df: DataFrame, n: int) -> DataFrame:
        if not n:
            return df
        dim = dimensions[n - 1]
        join_previous = partial(join_first_n, n=n - 1)
        return join_dimension_across_shuffle(
            join_previous,
            df,
            dim,
            dim.columns[0],
            how,
            spread_by=["order_id"],
            keys_like=facts,
        )

    return join_first_n(facts, len(dimensions))
