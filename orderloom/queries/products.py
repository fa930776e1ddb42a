"""Product, supplier and product affinity queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import cast_decimals_to_double
from orderloom.operators.selection import sample_by_key
from orderloom.plans import affinity, products
from orderloom.plans.cleansing import cleanse_orders
from orderloom.queries.inputs import silver_rows
from orderloom.sources.feeds import read_feeds, read_input


def abc_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return cast_decimals_to_double(products.abc_classes(silver_rows(spark, data_dir)))


def abc_product_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a 1% random sample of the ABC-classified products, limited to 20 rows, for spot checks."""
    return sample_by_key(
        abc_products(spark, data_dir),
        products.PRODUCT,
        probability=0.01,
        limit=20,
        seed=seed,
    )


def abc_xyz_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by revenue share (ABC) and demand variability (XYZ)."""
    return cast_decimals_to_double(
        products.abc_xyz_classes(silver_rows(spark, data_dir))
    )


def pareto_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue share of the top-selling 20% of products."""
    return cast_decimals_to_double(products.pareto_share(silver_rows(spark, data_dir)))


def supplier_margin_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gross margin, loss-making orders, return rate and shipping time per supplier."""
    return cast_decimals_to_double(
        products.supplier_scorecard(silver_rows(spark, data_dir))
    )


def catalog_reload_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical revenue restatement for each product that changed between two catalogue exports."""
    feeds = read_feeds(spark, data_dir)
    reloaded_products_df = read_input(spark, data_dir, "product_reload")
    return cast_decimals_to_double(
        products.price_restatement(
            cleanse_orders(feeds.orders), feeds.products, reloaded_products_df
        )
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs co-purchased by at least five customers, with their lift."""
    return affinity.co_purchased_pairs(silver_rows(spark, data_dir))


def frequent_subcategory_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of subcategories in customers' purchase histories."""
    return affinity.frequent_subcategory_itemsets(silver_rows(spark, data_dir))


def product_next_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the graph of customers' next-purchase transitions."""
    return affinity.next_purchase_rank(silver_rows(spark, data_dir))
