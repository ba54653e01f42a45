"""Tests for column expressions, covering typical values and edge cases."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from planfold.functions.columns import literal_column, recode
from planfold.functions.labels import (
    actual_months_of,
    line_sort_key,
    magnitude_label,
    signed_percent,
    version_label,
)
from planfold.functions.months import (
    offset_month,
    month_range,
    named_label,
    parse_any_month,
    parse_month_label,
    quarter_name,
    shift_month,
)
from planfold.functions.numbers import (
    MONEY_TYPE,
    local_number,
    to_money,
    plain_number,
    safe_divide,
    round_half_up,
    rounded_share_pct,
    share,
    to_cents,
)
from planfold.operators.reshape import explode_values


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of a dictionary to its value."""

    def assert_expression(
        expression, expected: dict, input_type: str = "string"
    ) -> None:
        values = F.explode(literal_column(list(expected)).cast(f"array<{input_type}>"))
        input_df = spark.range(1, numPartitions=1).select(values.alias("v"))
        actual = [row[0] for row in input_df.select(expression(F.col("v"))).collect()]
        assert dict(zip(expected, actual, strict=True)) == expected

    return assert_expression


def test_local_number_parsing(check):
    valid = {"1.234,5": "1234.5", " -7 ": "-7", "12.50": "1250", "9" * 18: "9" * 18}
    invalid = [
        "",
        "-",
        "#N/A",
        "R$ 1",
        "1,",
        ",5",
        "1,1234567",
        "1e3",
        "+1",
        "9" * 19,
        "1\n",
        None,
    ]
    check(
        local_number, {k: Decimal(v) for k, v in valid.items()} | dict.fromkeys(invalid)
    )


def test_plain_number_preserves_decimal_point(check):
    invalid = ["1.234,5", "1e3", "NaN", "5d", "-", "", None]
    check(plain_number, {"-1472.29": -1472.29, " 5,0 ": 5.0} | dict.fromkeys(invalid))


def test_headcount_rounds_half_up_and_cents_round_half_even(check):
    check(
        round_half_up,
        {"2.5": 3, "-2.5": -2, "-2.6": -3, "0.49999999999999994": 0},
        "double",
    )
    cents = {"0.125": "0.12", "0.135": "0.14", "-0.005": "0"}
    check(
        to_cents,
        {amount: Decimal(rounded) for amount, rounded in cents.items()},
        MONEY_TYPE,
    )


def test_ratios_return_null_for_invalid_denominators(check):
    check(
        lambda total: safe_divide(F.lit(1), total),
        {4: 0.25, -4: -0.25, 0: None, None: None},
        "int",
    )
    check(lambda total: share(F.lit(1), total), {4: 0.25, -4: None, 0: None}, "int")


def test_rounded_share_pct_is_exact_at_midpoints(check):
    shares = {"1001": 50.1, "-1001": -50.0, "1000.999999": 50.0, "0": 0.0}
    check(
        lambda amount: rounded_share_pct(amount, to_money(F.lit(2000))),
        shares,
        MONEY_TYPE,
    )
    check(
        lambda total: rounded_share_pct(to_money(F.lit(1)), total),
        {"0": None, "-1": None},
        MONEY_TYPE,
    )


def test_month_label_parsing(check):
    labels = {
        "202501": 202501,
        "202.512": 202512,
        "2025-FEV": 202502,
        " Dic 26 ": 202612,
    }
    invalid = ["202513", "199912", "2025-Foo", "Jan 2025", "jan/25", "Total", "", None]
    check(parse_month_label, labels | {"set./00": 200009} | dict.fromkeys(invalid))


def test_parse_any_month_accepts_additional_formats(check):
    labels = {"2025-03": 202503, "Feb-25": 202502, "out/2024": 202410, "E N E": 202601}
    check(
        lambda text: parse_any_month(text, 2026),
        labels | {"O B S": None, "2025-13": None},
    )


def test_month_arithmetic_crosses_year_boundaries(check):
    check(lambda month: shift_month(month, 1), {202512: 202601, 202501: 202502}, "int")
    check(lambda month: shift_month(month, -13), {202601: 202412}, "int")
    check(quarter_name, {202503: "Q1", 202504: "Q2", 202513: None, 202500: None}, "int")
    check(named_label, {200902: "Fev/09"}, "int")
    assert offset_month(202601, -1) == 202512
    assert month_range(202511, 202602) == [202511, 202512, 202601, 202602]


def test_magnitude_labels(check):
    small = {"999.5": "1000", "-1500.5": "-1500", "1500": "2K", "999999": "1000K"}
    large = {"1250000": "1.3M", "2000000000": "2.0B", "1049000000000": "1.0T"}
    check(magnitude_label, small | large, MONEY_TYPE)


def test_signed_percent_preserves_sign(check):
    check(
        signed_percent,
        {"3.21": "+3.2%", "0": "+0.0%", "-0.01": "-0.0%", None: "-"},
        "double",
    )


def test_version_labels(check):
    labels = {
        "forecast ABR v2": "Forecast 3+9 v2",
        " FORECAST  dez  a  B": "Forecast 11+1 a B",
    }
    invalid = dict.fromkeys(["forecast abril", "forecast APR", "Forecast", "", None])
    check(version_label, labels | invalid | {"jan": "Forecast 0+12"})
    check(lambda title: version_label(title, strict=True), labels | {"jan": None})
    check(
        actual_months_of, {"FORECAST 10+2 VF": 10, "FORECAST 3+9X": None, "PLANO": None}
    )


def test_line_numbers_sort_in_natural_order(spark):
    expected = ["B.20", "C.", "C.*", "C.8", "C.9", "C.9.1", "C.10", "Z.99.01"]
    lines = spark.range(1).select(explode_values(sorted(expected)).alias("line_no"))
    assert [
        row[0] for row in lines.orderBy(line_sort_key("line_no")).collect()
    ] == expected


def test_recode_handles_quotes_and_escapes(check):
    codes = {
        "it's": "a\\b",
        'say "x"': "${spark.app.name}",
        "line\nbreak": "50\\%",
        "": "ç",
    }
    check(
        lambda text: recode(text, codes, "other"),
        codes | {"unknown": "other", None: "other"},
    )
