"""Exact arithmetic for monetary amounts.

Feeds provide prices as doubles, whose sums depend on addition order and therefore on partitioning.
To keep totals deterministic, amounts are cast to decimal once, stay decimal in every table, and
are cast back to double only in the final report.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE_TYPE = "decimal(14,4)"
RATE_TYPE = "decimal(7,4)"
# Two digits below Spark's maximum precision, so subtracting two totals preserves the scale.
TOTAL_TYPE = "decimal(36,8)"


def to_decimal_price(column: str) -> Column:
    """Cast an amount to decimal, rounded to four places. Returns null on NaN or overflow."""
    return F.col(column).try_cast(PRICE_TYPE)


def to_decimal_rate(column: str) -> Column:
    """Cast a rate to decimal, rounded to four places. Returns null on NaN or overflow."""
    return F.col(column).try_cast(RATE_TYPE)


def paid_units() -> Column:
    """Return the number of units paid for: the order quantity net of discount."""
    return F.col("quantity") * (1 - to_decimal_rate("discount_pct"))


def decimal_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are no values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places, half away from zero."""
    return F.round(amount, 2)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles without rounding. Returns null on division by zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide and round half away from zero to ``places`` (at most five). Returns null on division by zero.

    Spark implicitly rounds high-precision decimal quotients, so double rounding can push a value
    just below the midpoint upwards. Subtracting the remainder first leaves a quotient with only one
    extra digit, which the division returns exactly.
    """
    remainder = F.try_mod(
        numerator, denominator * F.lit(Decimal(1).scaleb(-places - 1))
    )
    return F.round(F.try_divide(numerator - remainder, denominator), places)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of doubles."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_count_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Compute ``rounded_ratio`` of two counts as a double, without decimals. Null unless ``denominator`` is positive."""
    scale = 10**places
    return F.when(
        denominator > 0,
        integer_divide(
            numerator.cast("bigint") * (2 * scale) + denominator, 2 * denominator
        )
        / scale,
    )


def cast_decimals_to_double(report: DataFrame) -> DataFrame:
    """Cast all decimal columns of a final report to double."""
    decimal_columns = [
        field.name for field in report.schema if isinstance(field.dataType, DecimalType)
    ]
    return report.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
