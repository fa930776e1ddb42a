"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def null_to_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def extract_terms(text: Column) -> Column:
    """Extract the distinct lowercase terms, defined as runs of Unicode letters, marks and digits."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def hex64(value: Column) -> Column:
    """Format a long as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, overwriting any columns with the same names."""
    temp_name = temp_column_name()
    with_struct = df.withColumn(temp_name, struct)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
