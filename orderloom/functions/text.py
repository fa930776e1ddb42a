"""String expressions for text normalization, CSV field counting and type inference."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_date

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
QUOTED_FIELD_PATTERN = r'(?<=^|,)"(?:[^"]++|"")*+"(?=,|$)'


def normalize_text(column: str) -> Column:
    """Trim and lowercase a string column."""
    return F.lower(F.trim(column))


def csv_field_count(line: Column | str) -> Column:
    """Count the fields in a CSV line, ignoring commas inside quoted fields."""
    unquoted = F.regexp_replace(line, QUOTED_FIELD_PATTERN, "")
    return F.regexp_count(unquoted, F.lit(",")) + 1


def infer_narrowest_type(column: str) -> Column:
    """Infer a value's type as the first match among int, bigint, double, date and string. Null stays null."""
    text = F.col(column)
    integer_type = (
        F.when(text.try_cast("int").isNotNull(), "int")
        .when(text.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("double")
    )
    # Fast path: most strings start with a letter, which sorts after all digits and signs, so no regex is needed.
    return (
        F.when(text >= "A", "string")
        .when(text.rlike(INTEGER_PATTERN), integer_type)
        .when(text.rlike(NUMBER_PATTERN), "double")
        .when(parse_date(column).isNotNull(), "date")
        .when(text.isNotNull(), "string")
    )


def common_type(types: Column) -> Column:
    """Return the narrowest type compatible with all ``types``, or string if the array is empty."""
    compatible_types = {
        "int": ["int"],
        "bigint": ["int", "bigint"],
        "double": ["int", "bigint", "double"],
        "date": ["date"],
    }
    candidates = [
        F.when(
            (F.size(types) > 0)
            & (F.size(F.array_except(types, F.lit(source_types))) == 0),
            target_type,
        )
        for target_type, source_types in compatible_types.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))
