"""Tests for scenario store and export reports, using small hand-calculated datasets."""

from decimal import Decimal

from planfold.plans.cubes.cells import actual_pivot_load, version_export_load
from planfold.plans.scenarios.extracts import dashboard_method_extract
from planfold.plans.scenarios.profile import scenario_month_matrix, scenario_profile
from planfold.plans.scenarios.spellings import alias_coverage, vocabulary_unify
from planfold.plans.scenarios.store import scenario_store_build
from tests.support.compare import assert_same_rows
from tests.support.outputs import read_text_lines
from tests.support.tables import alias, make_export, make_fact


def test_method_extract_reads_plan_from_plan_method_export(spark, tables):
    tables.add("dim_aliases", alias("store", "product", "TAP", "TTP"))
    tables.add(
        "scenario_facts",
        *(
            make_fact("ACTUAL", 202601, amount, pay_method="CARD")
            for amount in ("0.1", "0.025", None)
        ),
        *(make_fact("OTHER", 202601, amount, pay_method="CARD") for amount in (3, -3)),
        *(
            make_fact(name, 202601, 9, pay_method="CARD")
            for name in ("PLANO", "FORECAST 4+8")
        ),
        make_fact("ACTUAL", 202601, 9),
    )
    lines = (
        "202601|TAP|PIX|1.000,5",
        "Total|TAP|PIX|9",
        "202601|QR||9",
        "202601|QR|PIX|0",
    )
    tables.add(
        "export_files",
        make_export(1, "plan_method", "MES|PRODUTO|MOP|SUM de TPV", *lines),
    )
    extract_df = dashboard_method_extract(
        spark, tables.path, scenarios=["ACTUAL", "OTHER"]
    )
    assert_same_rows(
        extract_df.select("scenario", "product", "pay_method", "amount"),
        [
            ("ACTUAL", "", "CARD", Decimal("0.12")),
            ("OTHER", "", "CARD", 0),
            ("PLANO", "TTP", "PIX", Decimal("1000.5")),
        ],
    )


def test_profile_reports_missing_months_and_scenarios(spark, tables):
    tables.add(
        "scenario_facts",
        make_fact("OLD", 202511, 0, product="qr"),
        make_fact("OLD", 202602, None, product="TTP"),
        make_fact("OLD", 202602, 1, product=""),
    )
    profile_df = scenario_profile(
        spark, tables.path, expected=["NEW"], outdated=["OLD"]
    )
    assert_same_rows(
        profile_df.drop("territory_id"),
        [
            ("OLD", 3, 2, 202511, 202602, 2, ["TTP", "qr"], "outdated"),
            ("NEW", 0, 0, None, None, 0, [], "absent"),
        ],
    )


def test_month_matrix_groups_placeholder_channels(spark, tables):
    tables.add(
        "scenario_facts",
        *(make_fact("PLANO", 202612, 1, channel=name) for name in (None, "", " - ")),
        make_fact("PLANO", 202601, 4, channel="OUTROS"),
        make_fact("PLANO", 202502, None, channel=" Web"),
    )
    assert_same_rows(
        scenario_month_matrix(spark, tables.path).drop("territory_id", "scenario"),
        [(2026, "OUTROS", 4, *[0] * 10, 3, 7), (2025, "Web", *[0] * 13)],
    )


def test_alias_coverage_suggests_aliases_for_spelling_variants(spark, tables):
    tables.add("dim_aliases", alias("store", "product", "TAP", "TTP"))
    lines = (
        "202512|TAP|1",
        "202601|TAP|x",
        "202601| tap|2",
        "202601|New|4",
        "202511|Old|8",
    )
    tables.add("export_files", make_export(1, "plan", "MES|PRODUTO|TPV_PLANO", *lines))
    assert_same_rows(
        alias_coverage(spark, tables.path, first_month=202512).drop("scenario"),
        [
            ("product", "TAP", True, None, 2, 1),
            ("product", " tap", False, "TTP", 1, 2),
            ("product", "New", False, None, 1, 4),
            ("portfolio", "", False, None, 4, 7),
        ],
    )


def test_aliases_are_grouped_transitively_excluding_placeholders(spark, tables):
    mappings = [
        ("store", "TAP", "TTP"),
        ("pivot", "TAP", "QR"),
        ("display", "QR", "Code"),
    ]
    mappings += [("store", "QR", "OUTROS"), ("store", "X", "OUTROS")]
    tables.add(
        "dim_aliases",
        *(alias(name, "product", raw, canonical) for name, raw, canonical in mappings),
    )
    tables.add(
        "scenario_facts",
        *[make_fact("ACTUAL", 202601, 2, product="TTP", channel="QR")] * 2,
    )
    assert_same_rows(
        vocabulary_unify(spark, tables.path).drop("dim_name"),
        [("QR", "QR", 3, 2, 0), ("TAP", "QR", 3, 2, 0), ("TTP", "QR", 3, 2, 4)],
    )


def test_pivoted_actuals_end_at_last_closed_month(spark, tables):
    tables.add(
        "dim_aliases",
        alias("pivot", "bu", "TAP", "QR"),
        alias("pivot", "product", "TAP", "TTP"),
    )
    header = "PRODUTO_MACRO|PRODUTO|SUB_CANAL_AJUSTADO|202.412|202.501|202.502|202.503"
    lines = ("| TAP|Web|9|1,5|0|9", "|TAP|Web|9|-1,5|#N/A|9", "POS|new||9||2|9")
    tables.add("export_files", make_export(1, "actual_pivot", header, *lines))
    cells_df = actual_pivot_load(spark, tables.path, last_closed_month=202502)
    assert_same_rows(
        cells_df.select("yyyymm", "bu", "product", "channel", "amount"),
        [(202501, "QR", "TTP", "Web", 0), (202502, "POS", "OUTROS", "OUTROS", 2)],
    )


def test_version_export_applies_start_month_per_version(spark, tables):
    tables.add("dim_aliases")
    header = "VERSION_DESC|BALANCE_SHEET_PORTFOLIO_DESC|PORTFOLIO_DESC|202604|202605"
    lines = (
        "FORECAST 3+9|BS hunting||1|0",
        "FORECAST 4+8||-|9|2",
        "PLANO V5|x|y|3",
        "OTHER|||9|9",
    )
    tables.add("export_files", make_export(1, "versions", "title", header, *lines))
    assert_same_rows(
        version_export_load(spark, tables.path).select(
            "scenario", "yyyymm", "portfolio", "amount"
        ),
        [
            ("f39", 202604, "AQUISICAO", 1),
            ("f48", 202605, "", 2),
            ("plano2026", 202604, "ENGAJAMENTO", 3),
        ],
    )


def test_store_tsv_is_written_without_quoting(spark, tables, target):
    tables.add("dim_aliases")
    tables.add(
        "export_files", make_export(1, "plan", "MES|PRODUTO|TPV_PLANO", '202601|"QR|2')
    )
    scenario_store_build(spark, tables.path, target)
    _, line = read_text_lines(f"{target}/store_text")
    assert line.split("\t") == ["1", "PLANO", "202601", '"QR', *[""] * 11, "2.000000"]
