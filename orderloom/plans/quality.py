"""Data quality checks on the raw feeds, and the impact of bad data on Silver."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from orderloom.functions.dates import parse_date
from orderloom.functions.labels import matching_labels, is_shipped
from orderloom.functions.text import normalize_text
from orderloom.operators.joins import flag_exists, join_dimension
from orderloom.plans.cleansing import cleanse_orders, has_keys
from orderloom.runtime.scratch import materialize, create_local_df
from orderloom.sources.feeds import Feeds


def _profile_struct(column_no: int, field: StructField) -> Column:
    text = F.lit(None).cast("string")
    number = F.lit(None).cast("double")
    if isinstance(field.dataType, NumericType):
        number = F.nanvl(F.col(field.name).cast("double"), number)
    else:
        text = F.col(field.name).cast("string")
    return F.struct(
        F.lit(column_no).alias("column_no"), text.alias("text"), number.alias("number")
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's missing and distinct counts, max length and numeric range in one scan per table."""
    columns, unpivoted_tables = [], []
    for name, table in tables.items():
        indexed_fields = list(enumerate(table.schema, start=len(columns)))
        columns += [
            (column_no, name, field.name) for column_no, field in indexed_fields
        ]
        unpivoted_tables.append(
            table.select(
                F.inline(
                    F.array(
                        *[
                            _profile_struct(column_no, field)
                            for column_no, field in indexed_fields
                        ]
                    )
                )
            )
        )
    value_counts = (
        reduce(DataFrame.union, unpivoted_tables)
        .groupBy("column_no", "text", "number")
        .count()
    )
    is_missing = F.isnull("text") & F.isnull("number")
    profiles = value_counts.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_missing, F.col("count"))).alias("missing_count"),
        F.count_if(~is_missing).alias("distinct_count"),
        F.max(F.length("text")).alias("max_length"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    return (
        create_local_df(
            value_counts.sparkSession,
            columns,
            "column_no int, table_name string, column_name string",
        )
        .join(profiles, "column_no", "left")
        .fillna(0, ["row_count", "missing_count", "distinct_count"])
        .drop("column_no")
    )


def order_rules() -> dict[str, Column]:
    """Map each validation rule for raw orders to the condition that identifies a violation."""
    order_date = parse_date("order_date")
    shipped_date = parse_date("shipped_date")
    return {
        "missing_key": ~has_keys() | F.isnull("product_id"),
        "bad_quantity": F.isnull("quantity") | (F.col("quantity") < 1),
        "bad_order_date": order_date.isNull(),
        "bad_shipped_date": F.isnotnull("shipped_date") & shipped_date.isNull(),
        "shipped_before_ordered": shipped_date < order_date,
        "shipped_without_date": is_shipped() & F.isnull("shipped_date"),
        "bad_discount": F.isnan("discount_pct") | ~F.col("discount_pct").between(0, 1),
    }


def with_rule_violations(orders: DataFrame) -> DataFrame:
    """Add ``broken_rules``: the names of the rules that a raw order row violates, empty for valid rows."""
    return orders.withColumn("broken_rules", matching_labels(order_rules()))


def violations_per_order(checked_orders: DataFrame) -> DataFrame:
    """Count violating rows per order and rule, given the output of ``with_rule_violations``."""
    violations = checked_orders.select(
        "order_id", F.explode("broken_rules").alias("rule_name")
    )
    return violations.groupBy("order_id", "rule_name").agg(
        F.count("*").alias("row_count")
    )


def row_reconciliation(feeds: Feeds) -> DataFrame:
    """Reconcile raw and Silver order row counts in a single row.

    Raw rows, minus the four kinds of dropped rows, plus extra rows from join fan-out, equal Silver rows.
    """
    orders = cleanse_orders(feeds.orders)
    for name, key in (("products", "product_id"), ("customers", "customer_id")):
        key_counts = getattr(feeds, name).groupBy(key).agg(F.count("*").alias(name))
        orders = join_dimension(
            orders,
            key_counts,
            [key],
            "left",
            spread_by=["order_id"],
            keys_like=feeds.orders,
        )
    fan_out = F.col("products") * F.col("customers")
    cleansed_counts = orders.agg(
        F.count("*").alias("orders"),
        F.count_if(F.isnull("products")).alias("unknown_product_orders"),
        F.count_if(F.isnotnull("products") & F.isnull("customers")).alias(
            "unknown_customer_orders"
        ),
        F.zeroifnull(F.sum(fan_out - 1)).alias("extra_rows"),
        F.zeroifnull(F.sum(fan_out)).alias("silver_rows"),
    )
    raw_counts = feeds.orders.agg(
        F.struct(F.count("*").alias("rows"), F.count_if(has_keys()).alias("keyed"))
    )
    return cleansed_counts.withColumn("raw", raw_counts.scalar()).select(
        F.col("raw.rows").alias("raw_rows"),
        (F.col("raw.rows") - F.col("raw.keyed")).alias("missing_key_rows"),
        (F.col("raw.keyed") - F.col("orders")).alias("superseded_rows"),
        *cleansed_counts.columns[1:],
    )


def _find_orphan_keys(
    relationship: str, child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    key_counts = (
        child.filter(F.isnotnull(key)).groupBy(key).agg(F.count("*").alias("row_count"))
    )
    orphans = key_counts.join(parent.select(key).distinct(), key, "anti").withColumn(
        "loose", normalize_text(key)
    )
    flagged = flag_exists(
        orphans,
        parent.select(normalize_text(key).alias("loose")),
        "loose",
        "near_match",
    )
    return flagged.select(
        F.lit(relationship).alias("link"),
        F.col(key).alias("missing_id"),
        "row_count",
        "near_match",
    )


def orphan_ids(feeds: Feeds) -> DataFrame:
    """Find orphaned foreign keys, flagging those that would match after normalizing case and spaces."""
    return (
        _find_orphan_keys(
            "order_customer", feeds.orders, feeds.customers, "customer_id"
        )
        .union(
            _find_orphan_keys(
                "order_product", feeds.orders, feeds.products, "product_id"
            )
        )
        .union(
            _find_orphan_keys("return_order", feeds.returns, feeds.orders, "order_id")
        )
    )


def _id_repairs(orders: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Map each unmatched id in ``orders`` to a known id, if exactly one matches ignoring case and outer spaces."""
    known_ids = dimension.select(key).distinct()
    normalized_ids = known_ids.groupBy(normalize_text(key).alias("loose")).agg(
        F.min(key).alias("repaired"), F.count("*").alias("ids")
    )
    unmatched_ids = (
        orders.select(key)
        .distinct()
        .join(known_ids, key, "anti")
        .withColumn("loose", normalize_text(key))
    )
    return unmatched_ids.join(normalized_ids.filter(F.col("ids") == 1), "loose").select(
        key, "repaired"
    )


def with_repaired_ids(orders: DataFrame, feeds: Feeds) -> DataFrame:
    """Add ``repaired_customer_id`` and ``repaired_product_id``: the known ids that match after normalization.

    They are null where the id is already valid or has no unique match.
    """
    for key, dimension in (
        ("customer_id", feeds.customers),
        ("product_id", feeds.products),
    ):
        repairs = materialize(
            _id_repairs(feeds.orders, dimension, key).toDF(key, f"repaired_{key}")
        )
        orders = join_dimension(
            orders,
            repairs,
            [key],
            "left",
            spread_by=["order_id"],
            keys_like=feeds.orders,
        )
    return orders


def repairable_orders(feeds: Feeds) -> DataFrame:
    """Return orders that have a repairable customer or product id, along with the corrected ids.

    An order is ``recovered`` if both ids match their dimensions after the repair, so it would reach Silver.
    """
    id_columns = [
        "customer_id",
        "repaired_customer_id",
        "product_id",
        "repaired_product_id",
    ]
    repaired = with_repaired_ids(cleanse_orders(feeds.orders), feeds).dropna(
        "all", subset=id_columns[1::2]
    )
    is_recovered = F.lit(True)
    for key, dimension in (
        ("customer_id", feeds.customers),
        ("product_id", feeds.products),
    ):
        known_ids = dimension.select(key, F.col(key).alias(f"known_{key}")).distinct()
        repaired = join_dimension(
            repaired,
            known_ids,
            [key],
            "left",
            spread_by=["order_id"],
            keys_like=feeds.orders,
        )
        is_recovered &= F.coalesce(f"known_{key}", f"repaired_{key}").isNotNull()
    return repaired.select(
        "order_id", "order_date", *id_columns, is_recovered.alias("recovered")
    )


def _find_duplicate_keys(name: str, dimension: DataFrame) -> DataFrame:
    key = f"{name}_id"
    distinct_rows = (
        dimension.filter(F.isnotnull(key)).groupBy(*dimension.columns).count()
    )
    return (
        distinct_rows.groupBy(
            F.lit(name).alias("dimension"), F.col(key).alias("key_value")
        )
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )


def duplicate_keys(feeds: Feeds) -> DataFrame:
    """Find duplicate customer and product ids, and count the orders affected by the resulting join fan-out."""
    duplicates = _find_duplicate_keys("customer", feeds.customers).union(
        _find_duplicate_keys("product", feeds.products)
    )
    order_counts = (
        cleanse_orders(feeds.orders)
        .select(
            F.col("customer_id").alias("customer"), F.col("product_id").alias("product")
        )
        .unpivot([], ["customer", "product"], "dimension", "key_value")
        .groupBy("dimension", "key_value")
        .agg(F.count("*").alias("affected_orders"))
    )
    return duplicates.join(order_counts, ["dimension", "key_value"], "left").fillna(
        0, ["affected_orders"]
    )
