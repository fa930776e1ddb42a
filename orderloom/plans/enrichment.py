"""Build the Silver order table: cleansed orders with product and customer attributes and derived measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import order_month_columns
from orderloom.functions.money import to_decimal_price, paid_units
from orderloom.operators.joins import (
    flag_exists,
    in_key_sample,
    join_dimension,
    prefilter_dimension,
)
from orderloom.operators.key_filter import split_by_bloom_filter
from orderloom.operators.late_lookup import join_dimension_across_shuffle
from orderloom.operators.ranking import exact_quantile
from orderloom.plans.cleansing import (
    MEDIAN,
    cleanse_orders,
    has_keys,
    latest_stored_versions,
    latest_versions,
)
from orderloom.runtime.scratch import materialize, staged
from orderloom.runtime.sizing import is_small
from orderloom.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS, Feeds


def prune_feeds_for_orders(orders_df: DataFrame, feeds: Feeds) -> Feeds:
    """Replace the order feed with ``orders_df``, such as one delivery, and prefilter the other feeds by its join keys."""
    return Feeds(
        orders=orders_df,
        customers=prefilter_dimension(feeds.customers, orders_df, "customer_id"),
        products=prefilter_dimension(feeds.products, orders_df, "product_id"),
        returns=prefilter_dimension(feeds.returns, orders_df, "order_id"),
    )


def _with_return_flag(cleansed_df: DataFrame, feeds: Feeds) -> DataFrame:
    """Add ``is_returned``. Runs before the other joins, while cleansed orders are still partitioned by order id."""
    return flag_exists(cleansed_df, feeds.returns, "order_id", "is_returned")


def _with_return_flag_prefiltered(
    cleansed_df: DataFrame, feeds: Feeds, returns_df: DataFrame
) -> DataFrame:
    """Add ``is_returned`` to orders not partitioned by id, shuffling only those that may match ``returns_df``."""
    if is_small(returns_df):
        return _with_return_flag(cleansed_df, feeds)
    candidates_df, unmatched_df = split_by_bloom_filter(
        cleansed_df, returns_df.select("order_id")
    )
    return _with_return_flag(candidates_df, feeds).unionByName(
        unmatched_df.withColumn("is_returned", F.lit(False))
    )


def _fan_out_by_customer(df: DataFrame, feeds: Feeds) -> DataFrame:
    """Emulate a left join to customers without their columns, looking up only missing or duplicated ids."""
    order_keys_df = feeds.orders.select("customer_id", F.lit(0).alias("_listed"))
    all_keys_df = order_keys_df.union(feeds.customers.select("customer_id", F.lit(1)))
    match_counts_df = all_keys_df.groupBy("customer_id").agg(
        F.sum("_listed").cast("int").alias("_listed")
    )
    missing_or_duplicate_df = materialize(match_counts_df.filter(F.col("_listed") != 1))
    joined_df = join_dimension(
        df,
        missing_or_duplicate_df,
        ["customer_id"],
        "left",
        spread_by=["order_id"],
        keys_like=feeds.orders,
    )
    match_flags = F.array_repeat(F.lit(True), F.coalesce("_listed", F.lit(1)))
    return joined_df.withColumn("_known_customer", F.explode_outer(match_flags))


def _join_dimensions(
    flagged_df: DataFrame,
    feeds: Feeds,
    how: str,
    strategies: Mapping[str, str],
    passthrough_columns: Sequence[str] = (),
    demand: DataFrame | None = None,
    profile: Sequence[str] = tuple(CUSTOMERS.names[1:]),
) -> DataFrame:
    price = to_decimal_price("unit_price").alias("_price")
    products_df = feeds.products.select(
        *PRODUCTS.names, price, F.lit(True).alias("_known_product")
    )
    customers_df = feeds.customers.select(
        "customer_id", *profile, F.lit(True).alias("_known_customer")
    )

    def join_on_key(df: DataFrame, dimension_df: DataFrame, join_key: str) -> DataFrame:
        strategy = strategies.get(join_key)
        return join_dimension(
            df,
            dimension_df,
            [join_key],
            how,
            spread_by=["order_id"],
            keys_like=feeds.orders,
            strategy=strategy,
        )

    def join_customers(df: DataFrame) -> DataFrame:
        if profile or is_small(customers_df):
            return join_on_key(df, customers_df, "customer_id")
        return _fan_out_by_customer(df, feeds)

    # Join any products that can be broadcast last, so their columns are not shuffled.
    if is_small(products_df):
        joined_df = join_on_key(join_customers(flagged_df), products_df, "product_id")
    elif demand is None or strategies or is_small(demand) or is_small(customers_df):
        joined_df = join_customers(join_on_key(flagged_df, products_df, "product_id"))
    else:
        joined_df = join_dimension_across_shuffle(
            join_customers,
            flagged_df,
            products_df,
            "product_id",
            how,
            spread_by=["order_id"],
            keys_like=demand,
        )
    measures = {
        "order_revenue": paid_units() * F.col("_price"),
        "days_to_ship": F.datediff("shipped_date", "order_date"),
        **order_month_columns(),
        "is_orphan": F.isnull("_known_product") | F.isnull("_known_customer"),
    }
    base_columns = [
        *ORDERS.names,
        "is_returned",
        *PRODUCTS.names[1:],
        *profile,
        *passthrough_columns,
    ]
    return joined_df.select(
        *base_columns, *[measure.alias(name) for name, measure in measures.items()]
    )


def enrich(
    cleansed_df: DataFrame,
    feeds: Feeds,
    strategies: Mapping[str, str] | None = None,
    demand: DataFrame | None = None,
) -> DataFrame:
    """Build Silver rows from cleansed orders. ``feeds.orders`` is used only to detect hot join keys.

    Orders with an unknown product or customer are dropped; duplicate dimension keys fan out the order.
    Revenue is quantity times catalogue price less the discount, as an exact decimal. It is gross:
    status and returns do not affect it. ``strategies`` overrides the join strategy per join key, as in
    ``{"customer_id": "merge"}``; by default the strategy depends on the dimension's size.

    When all columns will be read, pass stored orders as ``demand``: their most frequently ordered
    products are then broadcast even if the full catalogue is too large to broadcast.
    """
    return _join_dimensions(
        _with_return_flag(cleansed_df, feeds),
        feeds,
        "inner",
        strategies or {},
        demand=demand,
    ).drop("is_orphan")


def enrich_stored(cleansed_df: DataFrame, feeds: Feeds) -> DataFrame:
    """Like ``enrich``, for file-backed cleansed orders. The returns join shuffles only orders that may match."""
    pruned_feeds = prune_feeds_for_orders(cleansed_df, feeds)
    if is_small(cleansed_df):
        return enrich(cleansed_df, pruned_feeds, demand=cleansed_df)
    flagged_df = _with_return_flag_prefiltered(cleansed_df, pruned_feeds, feeds.returns)
    return _join_dimensions(
        flagged_df, pruned_feeds, "inner", {}, demand=cleansed_df
    ).drop("is_orphan")


def enrich_keeping_orphans(
    cleansed_df: DataFrame, feeds: Feeds, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Like ``enrich``, but keep unmatched orders, flagged as ``is_orphan``, and any ``passthrough_columns``."""
    return _join_dimensions(
        _with_return_flag(cleansed_df, feeds), feeds, "left", {}, passthrough_columns
    )


def enrich_without_profiles(cleansed_df: DataFrame, feeds: Feeds) -> DataFrame:
    """Like ``enrich_keeping_orphans``, but omit customer attributes. The orders must come from ``feeds.orders``."""
    return _join_dimensions(
        _with_return_flag(cleansed_df, feeds), feeds, "left", {}, profile=()
    )


def enriched_orders(
    feeds: Feeds, strategies: Mapping[str, str] | None = None, all_columns: bool = False
) -> DataFrame:
    """Build Silver rows from the four raw feeds, optimized for reading either ``all_columns`` or only a few.

    An initial scan of a few order columns yields the median discount and, if a dimension needs a
    shuffle join, the sample used to detect hot keys.
    """
    if not strategies and is_small(feeds.products) and is_small(feeds.customers):
        return enrich(cleanse_orders(feeds.orders), feeds)
    sampled_keys = F.when(
        in_key_sample(feeds.orders, "order_id"),
        F.struct("order_id", "customer_id", "product_id"),
    )
    with staged(
        feeds.orders.filter(has_keys())
        .groupBy("discount_pct", sampled_keys.alias("keys"))
        .count()
    ) as summary_df:
        default_discount = exact_quantile(
            summary_df, "discount_pct", MEDIAN, weight="count"
        )
        sampled_feeds = feeds._replace(
            orders=summary_df.dropna(subset="keys").select("keys.*")
        )
        if not all_columns:
            return enrich(
                latest_versions(feeds.orders, default_discount),
                sampled_feeds,
                strategies,
            )
        flagged_df = _with_return_flag_prefiltered(
            latest_stored_versions(feeds.orders, default_discount), feeds, feeds.returns
        )
        return _join_dimensions(
            flagged_df, sampled_feeds, "inner", strategies or {}, demand=feeds.orders
        ).drop("is_orphan")


def filter_dated_orders(orders_df: DataFrame) -> DataFrame:
    """Return orders with a non-null order date."""
    return orders_df.filter(F.isnotnull("order_date"))
