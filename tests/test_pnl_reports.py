"""Test the P&L and ledger reports on small datasets with hand-calculated expected results."""

from datetime import date

import pytest

from planfold.plans.ledger.variance import compute_quarterly_variance
from planfold.plans.pnl.audits import pnl_equal_totals, pnl_split_audit
from planfold.plans.pnl.cube import (
    pnl_class_totals,
    pnl_cube_completed,
    pnl_cube_take_rates,
)
from planfold.plans.pnl.reconcile import pnl_cube_reconcile, pnl_source_crosscheck
from planfold.plans.pnl.residuals import pnl_residual_margins
from planfold.plans.pnl.statement import pnl_hierarchy_subtotals
from tests.support.compare import assert_same_rows
from tests.support.outputs import get_scanned_metrics
from tests.support.tables import mapped, make_operation


def posted(
    slug: str | None, amount: int | None, month: int = 202503, **columns
) -> dict:
    return {"yyyymm": month, "pnl_slug": slug, "amount": amount, **columns}


@pytest.fixture
def books(tables):
    tables.add(
        "pnl_mapping",
        mapped("merchant_fee_amt", "A.1", n3="Fees"),
        mapped("term_cost_amt", "A.2"),
        mapped("sales_tax_amt", "B.6"),
        mapped("ctl_income_amt", "A.", "CONTROL_UE"),
        mapped("sales_force_amt", "D.1", map_name="OFF_CUBE"),
        mapped("own_crew_amt", "B.6", map_name="OFF_CUBE"),
        mapped("FEE", "A.1", map_name="CUBE"),
        mapped("TAX_BOOKED", "B.6", map_name="CUBE", basis="ACCOUNTING"),
        mapped("TAX_DUE", "B.6", map_name="CUBE", basis="ECONOMIC"),
        mapped("INCOME", "A.", "CONTROL_UE", "CUBE"),
        mapped("NET", "B.", "CONTROL_UE", "CUBE"),
        mapped("TPV", None, "NAO_PYL", "CUBE"),
    )
    amounts = {
        "TAX_BOOKED": -3,
        "TAX_DUE": -2,
        "INCOME": 10,
        "NET": 10,
        "TPV": 400,
        None: 10,
    }
    tables.add(
        "pnl_cube",
        *(posted(*entry) for entry in amounts.items()),
        *[posted("FEE", 5)] * 2,
        posted("NEW", None),
        posted("FEE", 7, 202312),
    )
    return tables


def test_subtotals_keep_null_levels_and_zero_sums(spark, books):
    books.add(
        "unit_economics",
        make_operation(merchant_fee_amt=5, term_cost_amt=-5, novel_amt=9),
    )
    subtotals_df = pnl_hierarchy_subtotals(spark, books.path)
    upper_level_rows = [(depth, None, 0) for depth in range(3)]
    lower_level_rows = [
        (depth, n3, amount)
        for depth in (3, 4)
        for n3, amount in (("Fees", 5), (None, -5))
    ]
    assert_same_rows(
        subtotals_df.select("depth", "n3", "amount"),
        [*upper_level_rows, *lower_level_rows],
    )
    assert get_scanned_metrics(subtotals_df) == {
        "merchant_fee_amt",
        "term_cost_amt",
        "sales_tax_amt",
    }


def test_total_matching_two_controls_is_flagged_twice(spark, books):
    flagged_df = pnl_equal_totals(spark, books.path)
    assert_same_rows(
        flagged_df, [(None, "FEE", "INCOME", 10), (None, "FEE", "NET", 10)]
    )
    assert pnl_equal_totals(spark, books.path, first_month=202301).isEmpty()


def test_split_audit_distinguishes_null_from_non_matching_segments(spark, books):
    tax_by_segment = {"Device Sale": -1, "device sale": -2, "": -4, None: -8}
    rows = [
        make_operation(volume_segment=segment, sales_tax_amt=tax)
        for segment, tax in tax_by_segment.items()
    ]
    books.add("unit_economics", *rows, make_operation("2025-04-01", sales_tax_amt=-16))
    audit_df = pnl_split_audit(spark, books.path, last_date=date(2025, 3, 31))
    unused_metric_rows = [
        (name, 0, 0, 0, 0) for name in ("sales_tax_adj_amt", "sales_force_amt")
    ]
    assert_same_rows(
        audit_df.drop("period_code", "site_id"),
        [("sales_tax_amt", -1, -6, -8, -15), *unused_metric_rows],
    )


@pytest.mark.parametrize("basis, summable", [("ECONOMIC", 8), ("ACCOUNTING", 7)])
def test_class_totals_sum_only_additive_and_under_review_classes(
    spark, books, basis, summable
):
    assert_same_rows(
        pnl_class_totals(spark, books.path, basis=basis).drop("yyyymm", "sub_bu"),
        [
            ("PYL", 3, 2, summable),
            ("REVISAR", 2, 1, 10),
            ("CONTROL_UE", 2, 2, None),
            ("NAO_PYL", 1, 1, None),
        ],
    )


def test_take_rates_are_ratios_of_sums_and_null_for_zero_denominator(spark, books):
    books.add("pnl_cube", posted("TPN", 4, segment=""), posted("FEE", 1, segment=""))
    assert_same_rows(
        pnl_cube_take_rates(spark, books.path, basis="ACCOUNTING").drop(
            "yyyymm", "pay_method"
        ),
        [(None, 400, 0, 7, 1.75, None), ("", 0, 4, 1, None, 0.0)],
    )


def test_completed_cube_does_not_double_count_lines(spark, books):
    books.add("unit_economics", make_operation(sales_force_amt=-4, own_crew_amt=-9))
    assert_same_rows(
        pnl_cube_completed(spark, books.path, basis="ACCOUNTING").drop(
            "period_code", "sub_bu"
        ),
        [("A.1", "cube", 10), ("B.6", "cube", -3), ("D.1", "unit_economics", -4)],
    )


def test_cube_is_reconciled_separately_per_basis(spark, books):
    reconciliation_rows = (
        pnl_cube_reconcile(spark, books.path).drop("yyyymm", "sub_bu").collect()
    )
    assert len(reconciliation_rows) == 12
    assert_same_rows(
        [row for row in reconciliation_rows if row.margin in "BC"],
        [
            ("ACCOUNTING", "B", -3, 7, 10, 3),
            ("ACCOUNTING", "C", 0, 7, 0, -7),
            ("ECONOMIC", "B", -2, 8, 10, 2),
            ("ECONOMIC", "C", 0, 8, 0, -8),
        ],
    )


def test_crosscheck_reads_and_compares_only_shared_lines(spark, books):
    books.add(
        "unit_economics",
        make_operation(merchant_fee_amt=12, term_cost_amt=-1, ctl_income_amt=11),
    )
    crosscheck_df = pnl_source_crosscheck(spark, books.path)
    assert_same_rows(
        crosscheck_df.drop("period_code", "sub_bu"),
        [("A.1", 12, 10, 2), ("B.6", None, -2, 2)],
    )
    assert get_scanned_metrics(crosscheck_df) == {"merchant_fee_amt", "sales_tax_amt"}


def test_infers_margin_from_operations_with_a_single_residual_field(spark, tables):
    control_columns = [f"ctl_{margin}_amt" for margin in "ABCDEFH"]
    tables.add(
        "pnl_mapping",
        mapped("fee_amt", "A.1"),
        *(mapped(name, f"{name[4]}.", "CONTROL_UE") for name in control_columns),
    )
    gap_from_b = (9, *[10] * 6)
    gap_from_h = (*[9] * 6, 10)
    no_gap = [9] * 7
    rows = [
        *(
            (9, 1, 0, None, *controls)
            for controls in (gap_from_h, gap_from_b, no_gap, (9, 10, 10, 9, 9, 9, 9))
        ),
        *[(9, None, 2, None, *no_gap)] * 2,
        (9, None, 1, None, *gap_from_b),
        (9, 1, None, 5, *gap_from_b),
    ]
    columns = ["fee_amt", "tied_amt", "outside_amt", "crowded_amt", *control_columns]
    operations_df = spark.createDataFrame(
        rows, ", ".join(f"{name} int" for name in columns)
    )
    source = {
        "*": tables.path,
        "unit_economics": operations_df.selectExpr("*", "DATE '2025-01-01' ue_date"),
    }
    assert_same_rows(
        pnl_residual_margins(spark, source),
        [
            ("tied_amt", 5, 5, 4, "B", 1),
            ("outside_amt", 3, 5, 3, "none", 2),
            ("crowded_amt", 1, 5, 0, None, 0),
        ],
    )


def test_quarterly_variance_includes_duplicates_and_ignores_nan(spark, tables):
    postings = [
        *[(202501, "Realizado", 1.5)] * 2,
        (202503, "Plan", 4.0),
        (202502, "Forecast", float("nan")),
        (202504, "Realizado", 2.0),
        (202504, "Plan", 0.0),
        (202513, "Forecast", 5.0),
        (202412, "Plan", 9.0),
    ]
    common_fields = {"currency": "Local", "country": "Chile"}
    rows = (
        dict(zip(("yyyymm", "scenario", "amount"), row)) | common_fields
        for row in postings
    )
    tables.add("version_ledger", *rows)
    variance_df = compute_quarterly_variance(
        spark, tables.path, country="Chile", first_month=202501
    )
    assert_same_rows(
        variance_df.drop("fiscal_year", "sub_bu", "mng1", "mng2"),
        [
            ("Q1", 3, 4, None, -1, 0.75),
            ("Q2", 2, 0, None, 2, None),
            (None, None, None, 5, 0, None),
        ],
    )
