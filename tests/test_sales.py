import pytest

from planfold.plans.sales.channels import (
    channel_paired_kpis,
    channel_series_export,
    channel_volume_load,
)
from planfold.plans.sales.devices import device_month_attainment, device_timeline
from planfold.plans.sales.field_force import field_force_report
from planfold.plans.sales.supply import stock_cover_load
from tests.support.compare import assert_same_rows
from tests.support.outputs import read_text_lines
from tests.support.tables import make_pull, sheet

FIELD_FORCE_ROWS = (
    ["HCs", "Plano", "FDVP", 99],
    ["HCs", "Cenario", "CANAL", 202604, 202605],
    ["HCs", "Plano", "FDVP", 1, 10],
    ["HCs", "Plano", "FDVP", 77, 77],
    ["HCs", "realizado", "Equipo Propia", 1, "8,5"],
    ["HCs", "Realizado", "Equipe Terceira", 55, 55],
    ["", "", "MNG_4", "", "Mai 26"],
    ["Investimento", "Realizado", "fuerza de ventas", 5, -1e6],
    ["Investimento", "Realizado", "Venta Propia", 5, -2e6],
)


@pytest.fixture
def channel_report(tables):
    body = sheet(
        "abcd",
        ["CANAL", "", 202601],
        ["before any section", "M0", 1],
        ["SUM de TPV", "", "ANOMES"],
        ["before its header", "M0", 1],
        ["CANAL", "", 202601, 202603],
        [" indicação", "M0", 10, 20],
        ["WEB", "M1", 1, 1],
        ["WEB", "M2+", 1, 1],
        ["SUM de TPV", "", "OTHER"],
        ["CANAL", "", 202601],
        ["in an unknown section", "M0", 1],
        ["SUM de TPV", "", "TIM_MONTH"],
        ["CANAL", "", 202603, 202601],
        ["INDICAÇÃO", "M0", 1, 1],
        ["INDICAÇÃO", "M0", 2, ""],
        ["CANAL", "", 202603, "Mar 26"],
        ["INDICAÇÃO", "M0", 99, 25],
    )
    tables.add("sheet_pulls", make_pull(1, "channel_volume", body))
    return tables.path


def test_parses_months_per_section_and_keeps_last_duplicate(spark, channel_report):
    volume_df = channel_volume_load(spark, channel_report)
    assert_same_rows(
        volume_df.select("scenario", "channel", "yyyymm", "amount"),
        [
            ("plan", "INDICAÇÃO", 202601, 10.0),
            ("plan", "INDICAÇÃO", 202603, 20.0),
            ("plan", "WEB", 202601, 1.0),
            ("plan", "WEB", 202603, 1.0),
            ("actual", "INDICAÇÃO", 202601, None),
            ("actual", "INDICAÇÃO", 202603, 25.0),
        ],
    )


def test_paired_kpis_include_plan_only_where_actual_exists(spark, channel_report):
    kpis_df = channel_paired_kpis(
        spark, channel_report, lifecycle="M0", hidden_months=[3]
    )
    assert_same_rows(
        kpis_df, [(1, 2026, "all", 1, 25.0, 20.0, 25.0, "positive", "+25.0%")]
    )


def test_series_are_exported_with_semicolons_and_empty_cells(
    spark, channel_report, target
):
    channel_series_export(
        spark, channel_report, target, channel="INDICAÇÃO", years=[2026]
    )
    assert read_text_lines(target) == [
        ";".join(
            ["territory_id", "series_name", *(f"m{month:02}" for month in range(1, 13))]
        ),
        "1;Plano 2026;10.0;;20.0" + ";" * 9,
        "1;Actual 2026;;;25.0" + ";" * 9,
    ]


@pytest.mark.parametrize(
    "use_overrides, planned, percent", [(True, 18, 50.0), (False, 10, 90.0)]
)
def test_field_force_report_applies_defaults_and_overrides(
    spark, tables, use_overrides, planned, percent
):
    def make_manual_figure(
        territory_id: int, kind: str, metric: str, scenario: str, amount: float
    ) -> dict:
        series_key = {
            "metric_code": metric,
            "scenario": scenario,
            "team": "FDVP",
            "yyyymm": 202605,
        }
        return {
            "territory_id": territory_id,
            "kind": kind,
            **series_key,
            "amount": amount,
        }

    tables.add(
        "sheet_pulls",
        make_pull(1, "field_force", sheet("abcde", *FIELD_FORCE_ROWS)),
        make_pull(
            2, "field_force", sheet("abcde", *FIELD_FORCE_ROWS[:-1]), territory=2
        ),
    )
    tables.add(
        "manual_figures",
        make_manual_figure(1, "default", "HC", "R", 500),
        make_manual_figure(1, "default", "TPV", "R", 4e6),
        make_manual_figure(1, "override", "HC", "P", 18),
        make_manual_figure(2, "default", "HC", "R", 3),
    )
    report_df = field_force_report(
        spark, tables.path, months=1, use_overrides=use_overrides
    )
    assert_same_rows(
        report_df.where("team = 'FDVP'").drop("team", "mean_volume_k", "new_sellers_k"),
        [(1, 202605, 3.0, 4.0, 9, planned, percent), (2, 202605, 0.0, 0.0, 3, 0, 0.0)],
    )


@pytest.fixture
def device_tabs(tables):
    plan = sheet(
        ["202602", "DEVICE", "CANAL_DEVICE"], [4, "slate ", "web"], [4, "", "Total"]
    )
    actual = sheet(
        "abc", ["CANAL", "MODEL", "2026-Feb"], ["WEB", "Slate", 3], ["WEB", "New", 1]
    )
    tables.add(
        "sheet_pulls",
        make_pull(1, "device_plan", plan),
        make_pull(2, "device_actual", actual),
    )
    return tables.path


def test_timeline_drills_down_from_channel_to_model(spark, device_tabs):
    timeline_df = device_timeline(spark, device_tabs, drill_into="WEB")
    assert_same_rows(
        timeline_df.select("phase", "model", "units"),
        [
            ("actual", "SLATE", 3.0),
            ("actual", "NEW", 1.0),
            ("actual", None, 4.0),
            ("plano_overlap", "SLATE", 4.0),
            ("plano_overlap", "NEW", None),
            ("plano_overlap", None, 4.0),
        ],
    )


def test_attainment_supports_custom_closing_month(spark, device_tabs):
    report_df = device_month_attainment(spark, device_tabs, closing_month=202602)
    assert_same_rows(
        report_df.select("depth", "model", "attainment_pct", "on_plan"),
        [
            (0, None, 100.0, True),
            (1, None, 100.0, True),
            (2, "SLATE", 75.0, False),
            (2, "NEW", 0.0, False),
        ],
    )


def test_parses_stock_cover_table_starting_mid_row(spark, tables):
    headers = ["col_1", "Jan 25", "Feb 25", "Mar 25", "Apr 25"]
    body = sheet(headers, ["Stock", 0, "-"], ["", 1, "Days Cover", 2, 30], ["", 4, 5])
    tables.add("sheet_pulls", make_pull(1, "stock", body))
    assert_same_rows(
        stock_cover_load(spark, tables.path),
        [(1, 2, 202501, "Stock", "ALL", 0.0), (1, 3, 202504, "Days Cover", "2", 30.0)],
    )
