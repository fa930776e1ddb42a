"""Erase customer PII from the warehouse layers on request, preserving all rows and revenue."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import MONTH_PARTITION_COLUMNS
from orderloom.functions.money import TOTAL_TYPE, decimal_sum
from orderloom.jobs import bronze, gold
from orderloom.jobs.deliveries import BRONZE_EDITS
from orderloom.jobs.silver import SILVER
from orderloom.operators.joins import join_dimension
from orderloom.runtime.concurrency import run_concurrently
from orderloom.sources.landing import CORRUPT_RECORD
from orderloom.sources.warehouse import Warehouse

PII_COLUMNS = ("name", "email", "city", "state", "signup_date")
# Tables containing PII, mapped to their revenue column, if any.
PII_TABLES = {
    bronze.BRONZE_TABLES["customers"]: None,
    BRONZE_EDITS: None,
    SILVER: "order_revenue",
    gold.CUSTOMER_ANALYTICS.name: "customer_lifetime_value",
    gold.LOYALTY_TIERS.name: "clv",
}
REQUESTS_TABLE = "erasure_requests"
UNMATCHED_REQUESTS_TABLE = "unmatched_erasure_requests"
ERASED_LINE = "[erased]"


def erase_pii(
    requests: DataFrame, warehouse: Warehouse, tables: Sequence[str] = tuple(PII_TABLES)
) -> DataFrame:
    """Null out PII in ``tables`` for every customer who has ever requested erasure, skipping missing tables.

    Tables and month partitions with nothing to erase are not rewritten. Requests are persisted so that
    later runs also cover newly arrived rows. Returns the persisted requests that match no row.
    """
    warehouse.ensure(REQUESTS_TABLE, requests.schema)
    bronze.append_new_rows(requests, REQUESTS_TABLE, "request_id", warehouse)
    unmatched_df = warehouse.read(REQUESTS_TABLE)
    requested_ids = unmatched_df.select("customer_id").distinct()
    existing_tables = list(filter(warehouse.has, tables))
    run_concurrently(
        warehouse.spark,
        lambda table: _erase_from_table(table, requested_ids, warehouse),
        existing_tables,
    )
    for table in existing_tables:
        unmatched_df = unmatched_df.join(
            warehouse.read(table).select("customer_id").distinct(),
            "customer_id",
            "anti",
        )
    return warehouse.replace(UNMATCHED_REQUESTS_TABLE, unmatched_df)


def audit_remaining_pii(warehouse: Warehouse) -> DataFrame:
    """Report the earliest erasure request, row count, PII value count and revenue per table and customer."""

    def summarize_table(table: str) -> DataFrame:
        df = warehouse.read(table)
        revenue_column = PII_TABLES[table]
        return df.groupBy(F.lit(table).alias("table_name"), "customer_id").agg(
            F.count("*").alias("row_count"),
            F.sum(_count_pii_values(df)).alias("personal_values"),
            (
                decimal_sum(revenue_column)
                if revenue_column
                else F.lit(None).cast(TOTAL_TYPE)
            ).alias("revenue"),
        )

    first_requests = (
        warehouse.read(REQUESTS_TABLE)
        .groupBy("customer_id")
        .agg(F.min("requested_at").alias("requested_at"))
    )
    metrics = reduce(
        DataFrame.union, map(summarize_table, filter(warehouse.has, PII_TABLES))
    )
    return metrics.join(first_requests, "customer_id", "left").select(
        *metrics.columns[:2], "requested_at", *metrics.columns[2:]
    )


def _count_pii_values(df: DataFrame) -> Column:
    return sum(
        (F.isnotnull(name).cast("int") for name in PII_COLUMNS if name in df.columns),
        F.lit(0),
    )


def _erase_from_table(
    table: str, requested_ids: DataFrame, warehouse: Warehouse
) -> None:
    table_df = warehouse.read(table)
    is_requested = F.isnotnull("_requested")
    request_flags = requested_ids.withColumn("_requested", F.lit(True))
    flagged_df = join_dimension(
        table_df, request_flags, ["customer_id"], "left", spread_by=table_df.columns
    )
    redactions = {
        name: F.when(~is_requested, F.col(name))
        for name in PII_COLUMNS
        if name in table_df.columns
    }
    has_pii = _count_pii_values(table_df) > 0
    if CORRUPT_RECORD in table_df.columns:
        flagged_df = _flag_raw_line_matches(flagged_df, requested_ids)
        raw_line = F.col(CORRUPT_RECORD)
        redactions[CORRUPT_RECORD] = F.when(
            is_requested & raw_line.isNotNull(), ERASED_LINE
        ).otherwise(raw_line)
        has_pii |= raw_line != ERASED_LINE
    erased_df = flagged_df.withColumns(redactions).select(*table_df.columns)
    affected_df = flagged_df.filter(is_requested & has_pii)
    if set(MONTH_PARTITION_COLUMNS) <= set(table_df.columns):
        warehouse.replace_partitions(
            table, erased_df, affected_df, gather=warehouse.is_small(table)
        )
    elif not affected_df.isEmpty():
        warehouse.replace(table, erased_df)


def _flag_raw_line_matches(df: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Flag corrupt records with a requested id in any field, since their columns may have shifted."""
    corrupt_df = df.filter(F.isnotnull(CORRUPT_RECORD))
    valid_df = df.filter(F.isnull(CORRUPT_RECORD))
    fields = corrupt_df.select(
        CORRUPT_RECORD, F.explode(F.split(CORRUPT_RECORD, '[",]')).alias("customer_id")
    )
    matched_lines = (
        fields.join(requested_ids, "customer_id", "semi")
        .select(CORRUPT_RECORD, F.lit(True).alias("_named"))
        .distinct()
    )
    flagged_df = corrupt_df.join(matched_lines, CORRUPT_RECORD, "left").withColumn(
        "_requested", F.coalesce("_requested", "_named")
    )
    return valid_df.unionByName(flagged_df.drop("_named"))
