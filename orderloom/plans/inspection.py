"""Header validation and schema inference for CSV deliveries before ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import common_type, infer_narrowest_type
from orderloom.operators.joins import join_dimension
from orderloom.runtime.scratch import materialize
from orderloom.sources.feeds import FEED_SCHEMAS
from orderloom.sources.landing import RawCsv

FILE = ("feed", "file_name")


def _expected_names() -> Column:
    return F.coalesce(
        *[
            F.when(F.col("feed") == feed, F.lit(schema.names))
            for feed, schema in FEED_SCHEMAS.items()
        ]
    )


def _header_names() -> Column:
    return F.transform("header", lambda name: F.lower(F.coalesce(name, F.lit(""))))


def _has_key() -> Column:
    return F.array_contains(_header_names(), _expected_names()[0]).alias("has_key")


def records_by_header(raw_csv: RawCsv, columns: Sequence[str]) -> DataFrame:
    """Return all records as strings, resolving ``columns`` by each file's header. Missing columns are null.

    The join lookup holds only the few files whose column positions differ from ``columns``.
    """
    default_positions = F.lit(list(range(len(columns))))
    header_positions = F.array(
        *[F.array_position("header", name).cast("int") - 1 for name in columns]
    )
    overrides_df = materialize(
        raw_csv.files()
        .select(*FILE, header_positions.alias("places"))
        .filter(F.col("places") != default_positions)
    )
    joined_df = join_dimension(
        raw_csv.records(), overrides_df, FILE, "left", spread_by=["fields"]
    )
    positions = F.coalesce("places", default_positions)
    fields = [
        F.get("fields", positions[index]).alias(name)
        for index, name in enumerate(columns)
    ]
    return joined_df.select("file_name", *fields)


def check_headers(raw_csv: RawCsv) -> DataFrame:
    """Validate each file's header against its feed schema, ignoring case, as ok, reordered or mismatch."""
    actual = F.col("found")
    expected = F.col("expected")
    status = (
        F.when(actual == expected, "ok")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .otherwise("mismatch")
    )
    return (
        raw_csv.files()
        .withColumns({"found": _header_names(), "expected": _expected_names()})
        .select(
            *FILE,
            status.alias("verdict"),
            F.size(F.array_except(expected, actual)).alias("missing_count"),
            F.size(
                F.filter(actual, lambda name: ~F.array_contains(expected, name))
            ).alias("unexpected_count"),
            "record_count",
        )
    )


def files_without_key(raw_csv: RawCsv) -> DataFrame:
    """Return the files missing their feed's key column (case-insensitive), along with their headers."""
    return raw_csv.files().filter(~_has_key()).select(*FILE, "header")


def infer_schemas(raw_csv: RawCsv) -> DataFrame:
    """Infer the narrowest type for each column of each file, and flag whether the file has its key column."""
    columns_df = raw_csv.files().select(
        *FILE, _has_key(), F.posexplode("header").alias("index", "column_name")
    )
    column_stats_df = (
        raw_csv.records()
        .select(*FILE, F.posexplode("fields").alias("index", "value"))
        .filter(F.isnotnull("value"))
        .groupBy(*FILE, "index", infer_narrowest_type("value").alias("type"))
        .count()
        .groupBy(*FILE, "index")
        .agg(
            F.sum("count").alias("filled_values"), F.collect_list("type").alias("types")
        )
    )
    return columns_df.join(column_stats_df, [*FILE, "index"], "left").select(
        *FILE,
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        F.zeroifnull("filled_values").alias("filled_values"),
        common_type(F.col("types")).alias("inferred_type"),
        "has_key",
    )
