"""Schemas and readers for the shop's input tables. All columns are nullable."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schemas of the four feeds, in file column order. The first column is the key; dates arrive as strings.
ORDERS = _schema(
    order_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    quantity=INT,
    order_date=TEXT,
    status=TEXT,
    payment_method=TEXT,
    discount_pct=DOUBLE,
    shipped_date=TEXT,
)
CUSTOMERS = _schema(
    customer_id=TEXT,
    name=TEXT,
    email=TEXT,
    city=TEXT,
    state=TEXT,
    country=TEXT,
    signup_date=TEXT,
    segment=TEXT,
)
PRODUCTS = _schema(
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    subcategory=TEXT,
    unit_price=DOUBLE,
    cost_price=DOUBLE,
    supplier_id=TEXT,
)
RETURNS = _schema(
    return_id=TEXT,
    order_id=TEXT,
    return_date=TEXT,
    reason_code=TEXT,
    refund_amount=DOUBLE,
)

FEED_SCHEMAS = {
    "orders": ORDERS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "returns": RETURNS,
}

INPUT_SCHEMAS = {
    **{f"feed_{feed}": schema for feed, schema in FEED_SCHEMAS.items()},
    "order_updates": StructType(
        [*_schema(update_id=LONG, delivery_no=INT, received_at=TIME), *ORDERS]
    ),
    "return_updates": StructType(
        [*_schema(update_id=LONG, delivery_no=INT, received_at=TIME), *RETURNS]
    ),
    "customer_updates": StructType(
        [*_schema(change_id=LONG, changed_at=TIME), *CUSTOMERS]
    ),
    "erasure_requests": _schema(request_id=LONG, requested_at=TIME, customer_id=TEXT),
    "landing_csv": _schema(file_name=TEXT, feed=TEXT, line_no=LONG, line_text=TEXT),
    "landing_json": _schema(file_name=TEXT, line_no=LONG, line_text=TEXT),
}


class Feeds(NamedTuple):
    """The four raw feeds of one shop."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    returns: DataFrame


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, using its declared schema if it has one."""
    reader = (
        spark.read.schema(INPUT_SCHEMAS[table])
        if table in INPUT_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{table}.parquet")


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the four ``feed_`` tables from ``data_dir``."""
    return Feeds(
        *(read_input(spark, data_dir, f"feed_{feed}") for feed in Feeds._fields)
    )
