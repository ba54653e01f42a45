"""Tests for sheet, seller and headcount loads and reports, using hand-calculated synthetic data."""

import pytest

from planfold.plans.headcount.reports import headcount_drilldown, headcount_mean_kpis
from planfold.plans.headcount.sheet import headcount_sheet_load
from planfold.plans.sales.channels import channel_month_attainment, channel_overview
from planfold.plans.sales.devices import (
    device_actual_load,
    device_forecast_shift,
    device_plan_load,
    device_total_gap,
)
from planfold.plans.sales.field_force import field_force_load
from planfold.plans.sales.sellers import new_seller_cohorts
from planfold.plans.sales.supply import unit_cost_plan_load
from planfold.plans.sheets.audits import month_label_calendar
from planfold.plans.sheets.records import sheet_records_publish
from tests.support.compare import assert_same_rows
from tests.support.outputs import read_json_records
from tests.support.tables import make_operation, make_pull, sheet


def test_calendar_counts_each_month_label_once_per_territory(spark, tables):
    body = sheet(["dez./25", "x"], [202601, " dez./25"], [202601.5, "202613"])
    tables.add(
        "sheet_pulls",
        make_pull(1, "t", body),
        make_pull(2, "t", sheet("a", ["202601"]), territory=2),
    )
    assert_same_rows(
        month_label_calendar(spark, tables.path).drop("tab_name"),
        [
            ("dez./25", 202512, "Q4", "12/25", 202511, 202601, 1),
            ("202601", 202601, "Q1", "01/26", 202512, 202602, 2),
        ],
    )


def test_records_have_valid_field_names_for_any_header_layout(spark, tables, target):
    titled_sheet = sheet(
        "abcd",
        ["title"],
        [" Team", "col_3", "Team", 2026],
        ["skipped"],
        ["x", 1, "2", None],
    )
    tabs = {
        "titled": titled_sheet,
        "headless": sheet("a", ["y"], first_row=9),
        "plain": sheet([" k"], [3]),
    }
    tables.add(
        "sheet_pulls", *(make_pull(i, *entry) for i, entry in enumerate(tabs.items()))
    )
    layouts = {"titled": (3, 5), "headless": (2, 3)}
    assert_same_rows(
        sheet_records_publish(spark, tables.path, target, layouts=layouts).drop(
            "territory_id"
        ),
        [
            ("titled", 5, 1, "Team", "x", None),
            ("titled", 5, 2, "col_3", None, 1.0),
            ("titled", 5, 3, "col_3", "2", None),
            ("headless", 9, 1, "col_1", "y", None),
            ("plain", 2, 1, " k", None, 3.0),
        ],
    )
    cells = [record["records"][0]["cells"] for record in read_json_records(target)]
    assert {"Team": "x", "col_3": 1, " col_3": "2", "2026": None} in cells


@pytest.fixture
def channels(tables):
    body = sheet(
        "abcd",
        ["SUM de TPV", "", "ANOMES"],
        ["CANAL", "CICLO_VIDA", 202601, 202602],
        ["Web", "M0", 10, 0],
        ["Web", "M1", 99, 99],
        ["SUM de TPV", "", "TIM_MONTH"],
        ["CANAL", "CICLO_VIDA", 202601, 202602],
        ["WEB", "M0", 8, 1],
        ["Kiosk", "M0", 2, ""],
    )
    tables.add(
        "sheet_pulls",
        *(make_pull(i, "channel_volume", body, territory=i) for i in (1, 2)),
    )
    return tables.path


def test_channel_overview_returns_null_for_missing_actual_or_plan(spark, channels):
    assert_same_rows(
        channel_overview(spark, channels, lifecycle="M0"),
        [
            (202601, "WEB", 16.0, 20.0, 0.8),
            (202601, "KIOSK", 4.0, None, None),
            (202601, None, 20.0, 20.0, 1.0),
            (202602, "WEB", 2.0, 0.0, None),
            (202602, "KIOSK", None, None, None),
            (202602, None, 2.0, 0.0, None),
        ],
    )


def test_attainment_status_requires_both_actual_and_plan(spark, channels):
    attainment_df = channel_month_attainment(spark, channels, lifecycle="M0").where(
        "territory_id = 1"
    )
    assert_same_rows(
        attainment_df.select("channel", "gap", "variance_pct", "status"),
        [
            ("WEB", -2.0, -20.0, "negative"),
            (None, 0.0, 0.0, "neutral"),
            *((channel, 1.0, None, "positive") for channel in ("WEB", None)),
            *[("KIOSK", None, None, None)] * 2,
        ],
    )


@pytest.fixture
def devices(tables):
    plan = sheet(
        ["Jan 26", "CANAL_DEVICE", "202602", "DEVICE"],
        [4, "indicação", "-", "Clip "],
        ["6,0", "INDICAÇÃO", None, "CLIP"],
        [10, "Total", 0, ""],
    )
    actual = sheet(
        "abcde",
        ["CANAL", "DEVICE", "2025-Dec", "2026-Jan", "Total geral"],
        ["Web", "Clip", 15, 0, 15],
        ["Web", "Tower", "", 5, 5],
        ["Total geral", "", 15, 5, 20],
    )
    pulls = [make_pull(1, "device_plan", plan), make_pull(2, "device_actual", actual)]
    tables.add(
        "sheet_pulls", *pulls, make_pull(3, "device_actual", actual, territory=2)
    )
    return tables.path


def test_device_plan_sums_duplicate_keys_and_fills_missing_values_with_zero(
    spark, devices
):
    assert_same_rows(
        device_plan_load(spark, devices),
        [(1, "INDICAÇÃO", "CLIP", 202601, 10.0), (1, "INDICAÇÃO", "CLIP", 202602, 0.0)],
    )


def test_device_actuals_distinguish_zero_from_empty_cell(spark, devices):
    actuals_df = device_actual_load(spark, devices).where("territory_id = 1")
    assert_same_rows(
        actuals_df.select("model", "yyyymm", "units"),
        [("CLIP", 202512, 15.0), ("CLIP", 202601, 0.0), ("TOWER", 202601, 5.0)],
    )


def test_device_gap_reports_total_and_overlapping_months_separately(spark, devices):
    assert_same_rows(
        device_total_gap(spark, devices),
        [
            (1, 20.0, 10.0, 100.0, 1, -50.0),
            (2, 20.0, 0.0, 0.0, 0, 0.0),
        ],
    )


def test_forecast_shift_includes_both_version_labels_on_every_row(spark, tables):
    old = sheet(
        ["no version", "b", "c"],
        ["", "", 202606],
        ["Web", "Clip", 5],
        ["Web", "Old", 1],
    )
    new = sheet(
        ["forecast ABR", "b", "c"],
        ["", "", 202606],
        ["Web", "Clip", 3],
        ["Web", "New", 2],
    )
    tables.add(
        "sheet_pulls", make_pull(1, "forecast_old", old), make_pull(2, "forecast", new)
    )
    assert_same_rows(
        device_forecast_shift(spark, tables.path).drop(
            "territory_id", "channel", "yyyymm"
        ),
        [
            ("CLIP", "Forecast Old", 5.0, "Forecast 3+9", 3.0, -2.0),
            ("OLD", "Forecast Old", 1.0, "Forecast 3+9", None, None),
            ("NEW", "Forecast Old", None, "Forecast 3+9", 2.0, None),
        ],
    )


def test_field_force_uses_preceding_header_and_keeps_first_row_per_key(spark, tables):
    body = sheet(
        "abcd",
        ["HCs", "Plan", "FDVP", 99],
        ["", "Cenario", "CANAL", "202.601"],
        ["HCs", "Realizado (prévia)", "Equipe propria", "#REF!"],
        ["HCs", "Realizado", "FDVP", 99],
        ["HCs", "Plan", "Terceira", 99],
        ["Investimento", "Plan", "MNG_4", 202602],
        ["Investimento", "", "Fuerza de Ventas", -1],
        ["Investimento", "Plan", "Venta de Terceros", -2],
        ["Investimento", "Plan", "Brindes", 99],
    )
    tables.add("sheet_pulls", make_pull(1, "field_force", body))
    assert_same_rows(
        field_force_load(spark, tables.path).drop("territory_id"),
        [
            ("HC", "R", "FDVP", 202601, 0.0),
            ("INV_V", "P", "FDVP", 202602, -1.0),
            ("INV_TP", "P", "FDVT", 202602, -2.0),
        ],
    )


def test_seller_cohort_is_first_month_with_positive_volume(spark, tables):
    sales = [
        (1, "2025-11-30", -5),
        (1, "2025-12-01", 4),
        (1, "2026-01-31", 3),
        (1, "2026-02-01", 9),
    ]
    sales += [(2, "2025-12-09", 1), (2, "2025-12-09", 1), (None, "2025-12-09", 9)]
    tables.add(
        "unit_economics",
        *(
            make_operation(day, seller_id=seller_id, tpv=tpv)
            for seller_id, day, tpv in sales
        ),
    )
    assert_same_rows(
        new_seller_cohorts(spark, tables.path), [(None, 202512, 2, 6, 3, 1, 3.0)]
    )


def test_unit_cost_plan_parses_spaced_month_names_with_given_year(spark, tables):
    keys = ["Canal", "P & L", "F E V", "D I C", "O B S"]
    body = sheet(keys, [" Web", "Fee", "-1,5", "-", 9], ["", "Total", -1.5])
    tables.add("sheet_pulls", make_pull(1, "unit_cost", body))
    assert_same_rows(
        unit_cost_plan_load(spark, tables.path, year=2027),
        [(1, 2, 202702, "Web", "Fee", -1.5), (1, 2, 202712, "Web", "Fee", None)],
    )


@pytest.fixture
def posts(tables):
    columns = (
        "fiscal_year",
        "channel",
        "sub_bu",
        "job_role",
        "plan_heads",
        "actual_heads",
    )
    rows = [
        (2025, "Web", "Gone", " Sales", None, [0] * 11 + [6, 99]),
        (2026, "Web", None, "Sales", [4, None, 8], [3]),
        (2026, "Kiosk", None, None, [1], [1]),
    ]
    tables.add(
        "headcount_vectors", *(dict(zip(columns, row), territory_id=1) for row in rows)
    )
    return tables.path


def test_headcount_drilldown_compares_january_with_full_december_channel_total(
    spark, posts
):
    january_df = headcount_drilldown(spark, posts, channel="Web").where(
        "yyyymm = 202601"
    )
    assert_same_rows(
        january_df.drop("territory_id", "yyyymm", "channel", "sub_bu"),
        [(1, 3, 4, 6, -0.25, -0.5), (2, 3, 4, 0, -0.25, 0.0)],
    )


def test_mean_headcount_always_divides_by_twelve_months(spark, posts):
    assert_same_rows(
        headcount_mean_kpis(spark, posts).drop("territory_id"),
        [
            (2025, "Sales", 0.0, 0.5, 0.5, 0.0, "positive"),
            (2026, "Sales", 1.0, 0.25, -0.75, 25.0, "negative"),
            (2026, "", 1 / 12, 1 / 12, 0.0, 100.0, "neutral"),
        ],
    )


def test_headcount_load_skips_repeated_headers_and_totals(spark, tables):
    body = sheet(
        "abcd",
        ["Cenário", "Cargo", "CANAL 1", 202601],
        ["meta ", "Agent", "Web", 1.5],
        ["CENÁRIO", "Cargo", "CANAL 1", 202601],
        *[["", "Agent", "Web", 2]] * 2,
        ["PLANO", "", "", 99],
    )
    tables.add(
        "sheet_pulls",
        make_pull(1, "headcount_2026", body),
        make_pull(2, "headcount_2025", body),
    )
    headcount_df = headcount_sheet_load(spark, tables.path, years=[2026])
    assert_same_rows(headcount_df, [(1, "Web", "", "Agent", 202601, 1.5, 4.0)])
