"""Tests for volume and revenue views, using small hand-calculated datasets."""

import pytest

from planfold.plans.revenue.projection import (
    rate_projection,
    rate_revenue_breakdown,
    rate_ytg_delta,
)
from planfold.plans.volume.compare import scenario_compare
from planfold.plans.volume.forecasts import forecast_accuracy, volume_trend_forecast
from planfold.plans.volume.headline import (
    product_scenario_table,
    scenario_period_totals,
    volume_kpi_card,
)
from planfold.plans.volume.methods import (
    method_evolution,
    method_mix_share,
    method_same_period,
)
from planfold.plans.volume.trends import (
    filter_options,
    volume_mom_yoy,
    volume_slice_trend,
    yoy_month_axis,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import alias, make_fact


@pytest.fixture
def store(tables):
    """Seed facts with January QR actuals, February POS actuals and a QR plan through March."""
    qr = {"product": "QR", "pay_method": "A"}
    pos = {"product": "POS", "pay_method": "B"}
    tables.add(
        "scenario_facts",
        make_fact("ACTUAL", 202601, 1, **qr),
        make_fact("ACTUAL", 202602, 2, **pos),
        make_fact("ACTUAL", 202602, 4),
        make_fact("ACTUAL", 202603, 0, **qr),
        *(make_fact("PLANO", month, 10, **qr) for month in (202601, 202602, 202603)),
        *(make_fact("OUTLOOK", 202603, 15, **dimensions) for dimensions in (qr, pos)),
    )
    return tables


@pytest.mark.parametrize(
    "options, card",
    [
        ({}, (30, 30, 0.0, 7, 2, 20, -65.0)),
        ({"filters": {"product": ["QR", "POS"]}}, (30, 30, 0.0, 7, 2, 20, -65.0)),
        ({"filters": {"product": "QR"}}, (15, 30, -50.0, 1, 2, 20, -95.0)),
        ({"first_month": 202603, "last_month": None}, (30, 10, 200.0, 0, 0, 0, None)),
    ],
    ids=["unfiltered", "a complete list", "the actual months stay", "without actuals"],
)
def test_kpi_card_applies_filters_and_month_range(spark, store, options, card):
    store.add("scenario_facts", make_fact("ACTUAL", 202604, 8, segment=None))
    assert_same_rows(
        volume_kpi_card(spark, store.path, forecast="OUTLOOK", **options), [(1, *card)]
    )


def test_single_value_filter_applies_when_dimension_has_one_value(spark, tables):
    rows = (
        make_fact("ACTUAL", 202601, 1, portfolio="ENGAGEMENT"),
        make_fact("ACTUAL", 202601, 4),
    )
    tables.add("scenario_facts", *rows)
    assert volume_slice_trend(spark, tables.path).first().amount == 1


def test_product_table_compares_scenarios_per_product(spark, store):
    products_df = product_scenario_table(
        spark, store.path, forecast="OUTLOOK", first_month=202602
    )
    assert_same_rows(
        products_df.drop("territory_id", "portfolio"),
        [("QR", 0, 15, 20, -5), ("POS", 2, 15, 0, 15), ("", 4, 0, 0, 0)],
    )


def test_filtered_period_totals_match_scenario_comparison(spark, store):
    filters = {"product": "QR"}
    totals_df = scenario_period_totals(spark, store.path, filters=filters).where(
        "scenario = 'PLANO'"
    )
    assert_same_rows(
        totals_df.drop("territory_id", "scenario"),
        [
            ("ytd", 202601, 202602, 20),
            ("ytg", 202603, 202612, 10),
            ("2026", 202601, 202612, 30),
        ],
    )
    comparison_df = scenario_compare(spark, store.path, period_b="ytd", filters=filters)
    assert comparison_df.where("section = 'total'").first().amount_b == 20


def test_pay_method_filter_preserves_selected_method_totals(spark, store):
    unfiltered_df = method_same_period(spark, store.path, forecast="OUTLOOK")
    assert_same_rows(unfiltered_df, [(1, "A", 1, 0, 20), (1, "B", 2, 0, 0)])
    filtered_df = method_same_period(spark, store.path, filters={"pay_method": "A"})
    assert_same_rows(filtered_df, [(1, "A", 1, 0, 20)])


def test_method_mix_lists_all_methods_with_zero_shares_for_negative_total(spark, store):
    store.add("dim_aliases", alias("display", "pay_method", "A", "Card"))
    store.add("scenario_facts", make_fact("PLANO", 202601, -21, pay_method="B"))
    assert_same_rows(
        method_mix_share(spark, store.path, last_month=202602).drop("scenario_label"),
        [
            ("ACTUAL", "Card", 1, 33.3),
            ("ACTUAL", "B", 2, 66.7),
            ("PLANO", "Card", 20, 0.0),
            ("PLANO", "B", -21, 0.0),
        ],
    )


def test_method_evolution_breaks_ties_by_name(spark, store):
    monthly_rows = (
        method_evolution(spark, store.path, top=1, forecast="OUTLOOK")
        .orderBy("yyyymm")
        .collect()
    )
    assert len(monthly_rows) == 12
    assert_same_rows(
        monthly_rows[1:4],
        [
            ("A", 202602, 1, None, 10, None),
            ("A", 202603, 1, 15, 10, 5),
            ("A", 202604, 1, None, None, None),
        ],
    )


def test_filter_options_support_month_dimension(spark, store):
    store.add("scenario_facts", make_fact("ACTUAL", 202601, 1, segment="smb"))
    options_df = filter_options(spark, store.path, dimensions=["segment", "yyyymm"])
    assert_same_rows(
        options_df.drop("territory_id", "dim_name"),
        [
            ("SMB", 1, 8, True),
            ("smb", 2, 1, False),
            *((f"20260{n}", n, 3, True) for n in (1, 2, 3)),
        ],
    )


def test_mom_yoy_treats_missing_months_as_zero(spark, tables):
    amounts = {202501: 4, 202512: -2, 202601: 5}
    tables.add(
        "scenario_facts", *(make_fact("ACTUAL", *entry) for entry in amounts.items())
    )
    changes_df = volume_mom_yoy(spark, tables.path, last_closed_month=202601)
    monthly_rows = (
        changes_df.drop("territory_id", "channel").orderBy("yyyymm").collect()
    )
    assert len(monthly_rows) == 13
    assert_same_rows(
        [*monthly_rows[:2], monthly_rows[-1]],
        [
            (202501, 4, None, None, None, None),
            (202502, 0, -4, -1.0, None, None),
            (202601, 5, 7, 0.0, 1, 0.25),
        ],
    )


def test_yoy_month_axis_includes_year_in_column_names(spark, store):
    axis_df = yoy_month_axis(spark, store.path, year=2027, filters={"product": "POS"})
    expected = [
        ("POS", month, 2 if month == 2 else None, None) for month in range(1, 13)
    ]
    assert_same_rows(
        axis_df.select("product", "month_no", "actual_2026", "actual_2027"), expected
    )


def test_forecast_errors_offset_in_bias_but_not_in_absolute_error(spark, tables):
    rows = [("QR", 202601, 10, 13), ("QR", 202602, -10, -11), ("QR", 202603, 1, 99)]
    rows += [(None, 202601, 0, 5), ("POS", 202601, None, 5)]
    for product, month, actual, plan in rows:
        amounts = {"ACTUAL": actual, "PLANO": plan}
        tables.add(
            "scenario_facts",
            *(
                make_fact(name, month, amounts[name], product=product)
                for name in amounts
            ),
        )
    assert_same_rows(
        forecast_accuracy(spark, tables.path, last_closed_month=202602).drop(
            "scenario"
        ),
        [("QR", 2, 0, 0.1, 0.2), ("", 1, 0, None, None)],
    )


def test_trend_forecast_extrapolates_exponential_growth_despite_gaps(spark, tables):
    actuals = {202606: 1, 202607: 2, 202608: -5, 202610: 16}
    tables.add(
        "scenario_facts",
        *(make_fact("ACTUAL", *entry) for entry in actuals.items()),
        make_fact("ACTUAL", 202610, 1, product="too short"),
        make_fact("OUTLOOK", 202612, 50),
    )
    options = {"last_closed_month": 202610, "min_months": 3, "forecast": "OUTLOOK"}
    assert_same_rows(
        volume_trend_forecast(spark, tables.path, **options).drop("territory_id"),
        [("", 202611, 3, 2.0, 32.0, None), ("", 202612, 3, 2.0, 64.0, 50)],
    )


@pytest.fixture
def priced(store):
    rates = [("QR", "A", 0.5), ("POS", "B", 0.0), ("", "B", 0.25)]
    rows = (
        dict(zip(("product", "pay_method", "rate"), rate), segment="SMB")
        for rate in rates
    )
    store.add("take_rates", *rows)
    store.add("scenario_facts", make_fact("OUTLOOK", 202603, 20, pay_method="C"))
    return store


def test_zero_product_rate_falls_back_to_general_rate(spark, priced):
    assert_same_rows(
        rate_projection(spark, priced.path, scenario="OUTLOOK").drop(
            "yyyymm", "segment"
        ),
        [
            ("QR", "A", 15, 0.5, "product", 7.5),
            ("POS", "B", 15, 0.25, "general", 3.75),
            ("", "C", 20, 0.0, "none", 0.0),
        ],
    )


def test_unpriced_volume_lowers_blended_rate(spark, priced):
    filters = {"pay_method": ["A", "C"]}
    breakdown_df = rate_revenue_breakdown(
        spark, priced.path, scenario="OUTLOOK", filters=filters
    )
    assert breakdown_df.count() == 5
    assert_same_rows(
        breakdown_df.where("grain = 'total'"),
        [("total", None, None, None, 35, 20, 7.5, 750 / 35)],
    )


def test_ytg_revenue_delta_pct_is_null_without_plan(spark, priced):
    options = {"by": ["pay_method"], "last_closed_month": 202602, "forecast": "OUTLOOK"}
    assert_same_rows(
        rate_ytg_delta(spark, priced.path, **options),
        [
            ("A", 7.5, 5.0, 2.5, 50.0),
            ("B", 3.75, 0.0, 3.75, None),
            ("C", 0.0, 0.0, 0.0, None),
        ],
    )
