from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.functions.dates import calendar_months_between, parse_date
from orderloom.functions.money import (
    to_decimal_price,
    rounded_count_ratio,
    rounded_ratio,
)
from orderloom.functions.text import csv_field_count, infer_narrowest_type
from orderloom.runtime.scratch import create_local_df
from tests.support import collect_rows


def evaluate_expression(spark, expression, values, data_type="string") -> dict:
    df = create_local_df(spark, zip(values), f"value {data_type}")
    return dict(collect_rows(df.withColumn("result", expression)))


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024-01-5 ",
        "05/01/2024",
        "2024-01-05 10:00",
        "2024-01-05\n",
        "0000-01-01",
    ]
    invalid += ["２０２４-01-05", "+202-01-05", "2024", "", None]
    assert evaluate_expression(spark, parse_date("value"), valid + invalid) == {
        **dict(zip(valid, valid)),
        **dict.fromkeys(invalid),
    }


def test_calendar_months_between_ignores_day_of_month(spark):
    dates_df = spark.sql(
        "VALUES (DATE'2024-02-01', DATE'2024-01-31'), (DATE'2025-01-31', DATE'2023-12-01')"
    )
    assert collect_rows(dates_df.select(calendar_months_between("col1", "col2"))) == [
        (1,),
        (13,),
    ]


def test_out_of_range_and_non_finite_prices_become_null(spark):
    prices = evaluate_expression(
        spark,
        to_decimal_price("value"),
        [1.00005, -1.00005, 1e10, float("inf"), float("nan")],
        "double",
    )
    assert list(prices.values()) == [1.0001, -1.0001, None, None, None]


@given(
    st.lists(
        st.tuples(st.integers(-(10**20), 10**20), st.integers(-(10**10), 10**10)),
        min_size=30,
        max_size=60,
    )
)
def test_ratios_are_rounded_once_with_ties_away_from_zero(spark, pairs):
    pairs = [
        (Decimal(numerator).scaleb(-8), denominator)
        for numerator, denominator in [*pairs, (1499999, 3), (-1500000, 3), (1, 0)]
    ]
    df = create_local_df(spark, pairs, "part decimal(36,8), whole bigint")
    for numerator, denominator, actual in df.select(
        "*", rounded_ratio(F.col("part"), F.col("whole"), 2)
    ).collect():
        if denominator == 0:
            assert actual is None
        else:
            exact = Fraction(numerator) / denominator
            assert Fraction(actual) == Fraction(
                int(abs(exact) * 100 + Fraction(1, 2)), 100 if exact > 0 else -100
            )


def test_count_ratios_round_half_up(spark):
    expected = [
        (1, 8, 0.13),
        (201, 200, 1.01),
        (1, 3, 0.33),
        (0, 5, 0.0),
        (10**13 + 1, 10**13, 1.0),
        (1, 0, None),
    ]
    df = create_local_df(
        spark, [row[:2] for row in expected], "part bigint, whole bigint"
    )
    assert (
        collect_rows(
            df.withColumn(
                "ratio", rounded_count_ratio(F.col("part"), F.col("whole"), 2)
            )
        )
        == expected
    )


def test_csv_field_count_ignores_quoted_commas(spark):
    expected = {"a": 1, "a,,": 3, '"a,b",c': 2, 'a,"b,""c"",d"': 2, '"a,b","c,d"': 2}
    assert evaluate_expression(spark, csv_field_count("value"), expected) == expected


def test_infers_narrowest_type_for_each_string(spark):
    expected = {
        "-2147483648": "int",
        "2147483648": "bigint",
        "9223372036854775808": "double",
        "4.0": "double",
        ".5e3": "double",
        "2024-02-29": "date",
        "2024-02-30": "string",
        " 1": "string",
        "NaN": "string",
        None: None,
    }
    assert (
        evaluate_expression(spark, infer_narrowest_type("value"), expected) == expected
    )
