"""Identity resolution: link customer accounts that belong to the same buyer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import normalize_text
from orderloom.operators.graph import connected_components
from orderloom.operators.joins import join_dimension
from orderloom.runtime.scratch import materialize

# Accounts are linked if they match on all columns of any one of these keys.
MATCH_KEYS = (("email",), ("name", "city"))


def _match_key(columns: tuple[str, ...]) -> Column:
    return F.array(*[F.nullif(normalize_text(column), F.lit("")) for column in columns])


def identity_groups(customers_df: DataFrame, max_ids_per_key: int = 50) -> DataFrame:
    """Group customer ids transitively by shared match keys and label each with its group's smallest id and size.

    Keys shared by more than ``max_ids_per_key`` ids are treated as placeholders, such as dummy emails, and ignored.
    """
    accounts_df = customers_df.filter(F.isnotnull("customer_id"))
    match_keys_df = materialize(
        accounts_df.select(
            "customer_id",
            F.explode(F.array(*map(_match_key, MATCH_KEYS))).alias("clue"),
        )
        .filter(F.forall("clue", F.isnotnull))
        .distinct()
    )
    # Linking each account to the smallest id with the same key connects them without generating all pairs.
    key_stats_df = match_keys_df.groupBy("clue").agg(
        F.min("customer_id").alias("target"), F.count("*").alias("holders")
    )
    shared_keys_df = materialize(
        key_stats_df.filter(F.col("holders").between(2, max_ids_per_key))
    )
    edges_df = join_dimension(
        match_keys_df, shared_keys_df, ["clue"], spread_by=["customer_id"]
    ).withColumnRenamed("customer_id", "source")

    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "customer_id"
    )
    groups_df = components_df.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    memberships_df = join_dimension(
        components_df, groups_df, ["component"], spread_by=["customer_id"]
    )
    return (
        accounts_df.select("customer_id")
        .distinct()
        .join(memberships_df, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
