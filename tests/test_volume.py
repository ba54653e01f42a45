import pytest

from planfold.plans.revenue.projection import rate_resolution
from planfold.plans.volume.compare import scenario_compare
from planfold.plans.volume.methods import top_method_trend
from planfold.plans.volume.trends import volume_slice_trend
from tests.support.compare import assert_same_rows
from tests.support.tables import make_fact


@pytest.mark.parametrize(
    "options, amount",
    [
        ({"product": ()}, 15),
        ({"product": "ALL"}, 15),
        ({"product": ("QR", "POS")}, 15),
        ({"product": "QR"}, 9),
        ({"pay_method": "CARD"}, 13),
    ],
    ids=["empty", "all", "complete", "narrow", "rows without a method pass"],
)
def test_slice_trend_applies_dimension_filters(spark, tables, options, amount):
    tables.add(
        "scenario_facts",
        make_fact("ACTUAL", 202601, 1, product="QR", pay_method="CARD"),
        make_fact("ACTUAL", 202601, 2, product="POS", pay_method="CASH"),
        make_fact("ACTUAL", 202601, 4, product=None, pay_method=None),
        make_fact("ACTUAL", 202601, 8, product="QR", pay_method=""),
    )
    trend_df = volume_slice_trend(
        spark, tables.path, **{"portfolio": (), "pay_method": ()} | options
    )
    assert trend_df.first().amount == amount


def test_ytd_and_ytg_split_at_last_actual_month(spark, tables):
    tables.add(
        "scenario_facts",
        make_fact("ACTUAL", 202602, 1, segment="filtered out"),
        *(
            make_fact("PLANO", 202601 + n, 10**n, territory)
            for n in range(5)
            for territory in (1, 2)
        ),
    )
    options = {
        "scenario_a": "PLANO",
        "period_a": "ytd",
        "scenario_b": "PLANO",
        "period_b": "ytg",
    }
    totals_df = scenario_compare(spark, tables.path, **options).where(
        "section = 'total'"
    )
    assert_same_rows(
        totals_df.select("territory_id", "amount_a", "amount_b", "label_a"),
        [(1, 11, 11100, "11"), (2, 1111, 10000, "1K")],
    )
    with pytest.raises(ValueError, match="period 'soon'"):
        scenario_compare(spark, tables.path, period_a="soon")


def test_actuals_summing_to_zero_take_precedence_over_forecast(spark, tables):
    tables.add(
        "scenario_facts",
        *(make_fact("ACTUAL", 202601, amount, pay_method="CARD") for amount in (5, -5)),
        *(
            make_fact("FORECAST 4+8 VF", month, 7, pay_method="CARD")
            for month in (202601, 202602)
        ),
        make_fact("FORECAST 4+8 VF", 202602, 21, pay_method="never actual"),
    )
    assert_same_rows(
        top_method_trend(spark, tables.path).select(
            "yyyymm", "origin", "amount", "share_pct"
        ),
        [(202601, "actual", 0, None), (202602, "forecast", 7, 25.0)],
    )


def test_rate_resolution_follows_fallback_order(spark):
    rates_df = spark.sql(
        """FROM VALUES ('SMB', 'QR', 'A', 1D), ('LONGTAIL', 'QR', 'A', 3D), ('SMB', 'POS', 'A', 0D),
        ('BIG SELLERS', '', 'A', 5D), ('LONGTAIL', '', 'A', 6D), ('SMB', '', 'B', NULL)
        t(segment, product, pay_method, rate)"""
    )
    expected = [
        ("SMB", "QR", "A", 1.0, "own"),
        ("LONGTAIL", "POS", "A", 6.0, "own"),
        ("", "QR", "A", 2.0, "mean_product"),
        ("", "POS", "A", 5.5, "mean_general"),
        ("", "", "A", 5.0, "borrowed"),
        ("SMB", "POS", "A", 5.0, "borrowed"),
        ("PUBLIC", "QR", "A", 1.0, "borrowed"),
        ("SMB", "QR", "B", 0.0, "none"),
    ]
    facts_df = spark.createDataFrame(
        [row[:3] for row in expected], rates_df.columns[:3]
    )
    resolved_df = rate_resolution(
        spark, {"scenario_facts": facts_df, "take_rates": rates_df}
    )
    assert_same_rows(resolved_df, expected)
