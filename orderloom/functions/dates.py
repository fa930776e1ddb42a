"""Date expressions that are independent of the session time zone and ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict yyyy-MM-dd. Year 0000 is rejected because the calendar has no year 0.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MONTH_PARTITION_COLUMNS = ("order_year", "order_month")


def parse_date(column: str) -> Column:
    """Parse a string column, returning null unless the value is a valid date in strict ``yyyy-MM-dd`` format."""
    text = F.col(column)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def format_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count the calendar months between two dates, e.g. 31 January to 1 February is one month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def order_month_columns() -> dict[str, Column]:
    """Derive the year and month partition columns from ``order_date``."""
    return dict(
        zip(
            MONTH_PARTITION_COLUMNS,
            (F.year("order_date"), F.month("order_date")),
            strict=True,
        )
    )
