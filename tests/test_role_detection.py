"""Test loading sheet tabs without configuration. The unknown tabs are synthetic test data."""

from collections import defaultdict
from decimal import Decimal

import pytest

from planfold.plans.sheets.dashboard import sheet_dashboard_run
from planfold.plans.sheets.kpis import sheet_kpi_cards
from planfold.plans.sheets.roles import (
    sheet_column_roles,
    sheet_role_detection,
    sheet_unloaded_figures,
)
from planfold.sql_specs import build_spec_sql
from tests.support.compare import assert_same_rows, run_sql
from tests.support.outputs import list_data_files, read_json_records, get_physical_plan
from tests.support.tables import make_pull, sheet

GENERIC_COLUMN_NAMES = [f"col_{number}" for number in range(1, 5)]


@pytest.fixture
def unknown_tabs(tables):
    wide = sheet(
        ["Team", "Tipo", "Feb-25", "2025-03", "Total", "Notes"],
        ["Meta Norte", "Meta", 10, "1,5", 11.5],
        ["Total Express", "Forecast 4+8", 202501, "-"],
        ["TOTAL", "", 7],
    )
    two_metrics = sheet(
        GENERIC_COLUMN_NAMES,
        ["Budget 2026"],
        ["", "", 99],
        ["Leads", "When", "Team", "Revenue"],
        [1, "jan./26", "Blue", 2],
        ["n/a", 202602, "Red", 3],
        ["", "soon", 12, 4],
    )
    one_month = sheet(
        ["Team", "202601"], ["Meta Norte", 5], ["Team", 202601], ["Real Sul", 6]
    )
    no_month = sheet(["Visits", "Team"], [8, "Blue"])
    tables.add(
        "sheet_pulls", make_pull(1, "wide", wide), make_pull(2, "without cells", "[{}]")
    )
    adhoc_tabs = {"long": two_metrics, "calls_actual": one_month, "plain": no_month}
    tables.add(
        "adhoc_pulls",
        *(make_pull(index, *entry) for index, entry in enumerate(adhoc_tabs.items())),
    )
    return tables.path


def test_infers_roles_of_unknown_columns(spark, unknown_tabs):
    roles_df = (
        sheet_column_roles(spark, unknown_tabs).select("column_name", "role").distinct()
    )
    metric_columns = ("Feb-25", "2025-03", "Leads", "Revenue", "202601", "Visits")
    other_roles = {
        "Team": "dimension",
        "Tipo": "scenario",
        "When": "month",
        "Total": "total",
    }
    assert_same_rows(
        roles_df,
        (
            dict.fromkeys(metric_columns, "metric") | other_roles | {"Notes": "empty"}
        ).items(),
    )


def test_role_inference_is_evaluated_once_per_column(spark, tables):
    missing_keys_body = '[{"row_number": 2}, {"row_number": 3, "Visits": 8}]'
    tables.add(
        "sheet_pulls",
        make_pull(1, "plain", sheet(["Visits"], [8])),
        make_pull(2, "x", missing_keys_body),
    )
    roles_df = sheet_column_roles(spark, tables.path)
    post_aggregation_plan = get_physical_plan(roles_df).partition(
        "ObjectHashAggregate"
    )[0]
    assert "Filter" not in post_aggregation_plan.partition("Generate")[2]
    assert_same_rows(roles_df, [(1, "plain", 1, "Visits", "metric")])


def test_every_numeric_value_is_loaded_or_reported_with_a_reason(spark, unknown_tabs):
    loaded_df = sheet_role_detection(
        spark, unknown_tabs, tab_scenarios={"plain": "plan"}
    )
    columns = "metric_name scenario scenario_source dimension_values[0] is_total yyyymm amount"
    assert_same_rows(
        loaded_df.selectExpr(*columns.split()),
        [
            ("wide", "plan", "column", "Meta Norte", False, 202502, 10.0),
            ("wide", "plan", "column", "Meta Norte", False, 202503, 1.5),
            ("wide", "plan", "column", "Meta Norte", True, None, 11.5),
            ("wide", "forecast", "column", "Total Express", False, 202502, 202501.0),
            ("wide", "unknown", "column", "TOTAL", True, 202502, 7.0),
            ("Leads", "plan", "title", "Blue", False, 202601, 1.0),
            ("Revenue", "plan", "title", "Blue", False, 202601, 2.0),
            ("Revenue", "plan", "title", "Red", False, 202602, 3.0),
            ("Revenue", "plan", "title", "12", False, None, 4.0),
            ("calls_actual", "actual", "tab_name", "Meta Norte", False, 202601, 5.0),
            ("calls_actual", "actual", "tab_name", "Real Sul", False, 202601, 6.0),
            ("Visits", "plan", "option", "Blue", False, None, 8.0),
        ],
    )
    assert_same_rows(
        sheet_unloaded_figures(spark, unknown_tabs),
        [
            (1, "long", 3, 3, 99.0, "above the first header"),
            (1, "long", 7, 3, 12.0, "in a dimension column"),
        ],
    )


def test_kpi_cards_compare_only_months_with_both_plan_and_actual(spark, tables):
    body = sheet(
        ["Region", "Tipo", "Dec 25", "Jan 26", "Feb 26"],
        ["North", "Meta", "", 10, 30],
        ["north ", "Real", 4, 2],
        ["NORTH", "Real", None, 3],
        ["South", "Real", "", "", 1],
        ["West", "Meta", "", 0],
    )
    tables.add("sheet_pulls", make_pull(1, "leads", body))
    assert_same_rows(
        sheet_kpi_cards(spark, tables.path).drop(
            "territory_id", "tab_name", "metric_name"
        ),
        [
            ("NORTH", 2025, None, 4.0, None, None, 202512, 4.0, None, 1),
            ("NORTH", 2026, 20.0, 5.0, -5.0, 50.0, 202601, 5.0, 25.0, 2),
            ("SOUTH", 2026, None, 1.0, None, None, 202602, 1.0, None, 1),
            ("WEST", 2026, 0.0, None, None, None, None, None, None, None),
        ],
    )


def test_kpi_cards_separate_metrics_forecasts_and_unplanned_actuals(spark, tables):
    body = sheet(
        ["Product", "Team", "Tipo", "When", "Leads", "Revenue"],
        *(
            ["QR", "Blue", scenario, "Jan 26", 100, 8]
            for scenario in ("Plan", "Forecast")
        ),
        ["QR", "Blue", "Real", "Jan 26", 100, 2],
        ["POS", "Blue", "Real", "Jan 26", 50],
        ["Total", "", "Real", "Jan 26", 150, 2],
    )
    tables.add("sheet_pulls", make_pull(1, "funnel", body))
    cards_df = sheet_kpi_cards(spark, tables.path, dimension="Team")
    assert_same_rows(
        cards_df.select(
            "metric_name", "label", "mean_plan", "mean_actual", "attainment_pct"
        ),
        [("Leads", "BLUE", 100.0, 150.0, 100.0), ("Revenue", "BLUE", 8.0, 2.0, 25.0)],
    )


def test_dashboard_lists_filter_options_and_uses_prior_month_outside_range(
    spark, tables, target
):
    body = sheet(
        ["Team", "Product", "Tipo", "When", "Leads"],
        ["Blue", "QR", "Real", "Dec 25", 4],
        ["Blue", "QR", "Real", "Jan 26", 4],
        ["Blue", "", "Real", "Jan 26", 6.5],
        ["Blue", "QR", "Meta", "Jan 26", 10],
        ["Blue", "QR", "Meta", "", 1],
        ["Blue", "QR", "FCST", "Jan 26", 99],
        ["Red", "QR", "Real", "Jul 26", 2],
        *([team, "", "Real", "Jan 26", 99] for team in ("Total", "", "Red")),
    )
    tables.add("adhoc_pulls", make_pull(1, "funnel", body))
    filters = {"Team": "Blue", "Product": "ALL", "Region": "North"}
    series_df = sheet_dashboard_run(spark, tables.path, target, filters=filters)
    assert_same_rows(
        series_df.drop(
            "territory_id", "tab_name", "metric_name", "dim_name", "summary"
        ),
        [
            (
                0,
                "ALL",
                202601,
                10,
                Decimal("10.5"),
                Decimal("0.5"),
                Decimal("6.5"),
                "growth",
            ),
            (
                1,
                "Blue",
                202601,
                10,
                Decimal("10.5"),
                Decimal("0.5"),
                Decimal("6.5"),
                "growth",
            ),
            (2, "QR", 202601, 10, 4, -6, 0, "stable"),
            (2, "", 202601, None, Decimal("6.5"), None, None, None),
            *(
                (*choice, None, 1, None, None, None, None)
                for choice in enumerate(["ALL", "Blue", "QR"])
            ),
        ],
    )
    expected_summary = (
        "Leads (Team: Blue), Jan/26: actual 10.5, plan 10, growth on the month before."
    )
    assert expected_summary in [
        record["summary"] for record in read_json_records(f"{target}/series")
    ]
    (filter_options,) = read_json_records(f"{target}/choices")
    assert filter_options["months"] == [202512, 202601, 202607]
    assert [dimension["values"] for dimension in filter_options["dimensions"]] == [
        ["Blue", "Red"],
        ["", "QR"],
    ]


@pytest.fixture
def many_tabs(tables, as_if_large, monkeypatch):
    """Create 60 territories with one tab each and set the target task size to three tabs."""
    body = sheet(
        ["Team", "Tipo", "Jan 26", "Feb 26"],
        ["Blue", "Meta", 4],
        ["Blue", "Real", 2, 3],
    )
    pulls = [
        make_pull(territory_id, "leads", body, territory=territory_id)
        for territory_id in range(60)
    ]
    for offset in range(20):
        tables.add("sheet_pulls", *pulls[offset::20])
    monkeypatch.setattr("planfold.sources.sheets.PULL_BYTES_PER_TASK", 3 * len(body))
    return tables.path


def test_dashboard_parallelism_scales_with_cell_count(
    spark, many_tabs, target, monkeypatch
):
    assert sheet_role_detection(spark, many_tabs).rdd.getNumPartitions() == 20
    monkeypatch.setattr("planfold.plans.sheets.dashboard.CELLS_PER_TASK", 4)
    series_df = sheet_dashboard_run(spark, many_tabs, target)
    assert 20 < len(list_data_files(f"{target}/series")) <= 30
    monthly_values = [(202601, -2, None), (202602, None, 1)]
    assert_same_rows(
        series_df.select("territory_id", "dim_no", "yyyymm", "gap", "mom_change"),
        [
            (territory_id, dim_no, *values)
            for territory_id in range(60)
            for dim_no in (0, 1)
            for values in monthly_values
        ],
    )


def test_kpi_cards_parallelism_scales_with_input_size(spark, many_tabs):
    cards_df = sheet_kpi_cards(spark, many_tabs)
    assert cards_df.rdd.getNumPartitions() == 20
    assert_same_rows(
        cards_df.select("territory_id", "mean_actual", "attainment_pct", "label_rank"),
        [(territory_id, 2.5, 50.0, 1) for territory_id in range(60)],
    )


def test_kpi_cards_aggregate_and_rank_in_separate_stages_with_bounded_tasks(
    spark, many_tabs
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 20)
    assert sheet_role_detection(session, many_tabs).rdd.getNumPartitions() == 21
    cards_df = sheet_kpi_cards(session, many_tabs)
    last_stage = get_physical_plan(cards_df).partition("Exchange")[0]
    assert last_stage.count("Window") == 2 and "Generate" not in last_stage
    assert cards_df.rdd.getNumPartitions() == 21
    assert_same_rows(
        cards_df.select("territory_id", "mean_actual", "last_change_pct", "label_rank"),
        [(territory_id, 2.5, 50.0, 1) for territory_id in range(60)],
    )


@pytest.fixture(scope="module")
def detected(spark, sample):
    return sheet_role_detection(
        spark, sample, tab_scenarios={"unit_cost": "plan"}
    ).collect()


@pytest.mark.parametrize(
    "tab, scenario, load, figure",
    [
        ("headcount", "plan", "headcount_sheet_load", "plan_heads"),
        ("headcount", "actual unknown", "headcount_sheet_load", "actual_heads"),
        ("device_plan", "plan", "device_plan_load", "units"),
        ("device_actual", "actual", "device_actual_load", "units"),
        (
            "pnl_sheet",
            "plan",
            "pnl_sheet_publish",
            "if(scenario ILIKE 'plan%', amount, 0)",
        ),
        (
            "pnl_sheet",
            "forecast",
            "pnl_sheet_publish",
            "if(scenario ILIKE 'f%', amount, 0)",
        ),
        ("stock", "unknown", "stock_cover_load", "amount"),
        ("unit_cost", "plan", "unit_cost_plan_load", "amount"),
    ],
)
def test_detected_totals_match_configured_load(
    detected, sample, tab, scenario, load, figure
):
    totals = defaultdict(float)
    for row in detected:
        is_labelled = not row.is_total and any([*row.dimension_values, row.row_note])
        if (
            row.tab_name.startswith(tab)
            and row.scenario in scenario.split()
            and is_labelled
        ):
            totals[row.territory_id, row.yyyymm] += row.amount
    _, expected_rows = run_sql(
        sample,
        f"""SELECT territory_id, yyyymm, sum({figure}) AS total FROM ({build_spec_sql(load)})
        GROUP BY ALL HAVING total <> 0""",
    )
    assert expected_rows
    assert_same_rows(
        [(*key, total) for key, total in totals.items() if total], expected_rows
    )
