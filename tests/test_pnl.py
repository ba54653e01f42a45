import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from planfold.errors import DataQualityError
from planfold.operators import sparse
from planfold.plans.pnl.audits import pnl_mapping_coverage
from planfold.plans.pnl.backfill import pnl_quarterly_backfill, quarters_between
from planfold.plans.pnl.cube import pnl_cube_detail
from planfold.plans.pnl.fields import DIMENSIONS, MetricSplit
from planfold.plans.pnl.late_rows import pnl_late_rows_merge
from planfold.plans.pnl.reconcile import pnl_margin_reconcile
from planfold.plans.pnl.statement import (
    build_managerial_pnl,
    build_off_cube_pnl,
    pnl_off_cube_fields,
    pnl_selected_lines,
    pnl_statement_lines,
    pnl_unit_economics,
)
from planfold.sinks.published import PublishedTable
from planfold.sources.tables import read_table
from planfold.streaming.pnl_totals import pnl_totals_stream
from tests.support.compare import assert_same_rows
from tests.support.outputs import manifest, get_physical_plan, stopped_at_commit
from tests.support.tables import mapped, make_operation


@pytest.fixture
def books(tables):
    """Return test tables with a small P&L mapping that leaves `novel_amt` unmapped."""
    tables.add(
        "pnl_mapping",
        mapped("merchant_fee_amt", "A.1"),
        mapped("sales_tax_amt", "B.6"),
        mapped("sales_tax_amt_device", "B.60"),
        mapped("term_cost_amt", None),
        mapped("ctl_income_amt", "A.", "CONTROL_UE"),
    )
    return tables


def test_splits_and_unmapped_fields_preserve_all_values(spark, books, target):
    books.add(
        "unit_economics",
        make_operation(sales_tax_amt=-1, volume_segment="Device Sale"),
        make_operation(
            sales_tax_amt=-2,
            volume_segment=None,
            term_cost_amt=-3,
            novel_amt="0.000001",
        ),
        make_operation(
            term_cost_amt=-4, site_id="S01", product="DEBIT CARD", period_code=None
        ),
        make_operation(merchant_fee_amt=5),
        make_operation(merchant_fee_amt=-5),
        make_operation("2023-12-31", merchant_fee_amt=9),
    )
    pnl_df = pnl_unit_economics(spark, books.path, target)
    assert_same_rows(
        pnl_df.select(
            "field_name", "line_class", "line_no", "n4", F.col("amount").cast("double")
        ),
        [
            ("sales_tax_amt_device", "PYL", "B.60", None, -1.0),
            ("sales_tax_amt", "PYL", "B.6", None, -2.0),
            ("term_cost_amt", "PYL", "Z.99.99", None, -3.0),
            (
                "term_cost_amt_blocked",
                "RESIDUAL",
                "Z.99.99",
                "term_cost_amt_blocked",
                -4.0,
            ),
            ("novel_amt", "RESIDUAL", "Z.99.99", "novel_amt", 1e-6),
        ],
    )
    assert set(manifest(target)["parts"]) == {"202503", ""}


@pytest.mark.parametrize(
    "job, map_name",
    [
        (pnl_unit_economics, "UE"),
        (pnl_off_cube_fields, "OFF_CUBE"),
        (pnl_cube_detail, "CUBE"),
        (pnl_mapping_coverage, "CUBE"),
    ],
)
def test_rejects_duplicate_mapping_fields(spark, tables, job, map_name):
    tables.add(
        "pnl_mapping",
        *(mapped("twice", line_no, map_name=map_name) for line_no in ("A.1", "B.2")),
    )
    tables.add("unit_economics")
    tables.add("pnl_cube")
    with pytest.raises(DataQualityError, match=f"{map_name}/twice"):
        job(spark, tables.path)


def test_coverage_fails_if_unpivot_drops_a_column(spark, books, monkeypatch):
    books.add(
        "unit_economics", make_operation(merchant_fee_amt=2, ctl_income_amt="1.5")
    )
    books.add("pnl_cube")
    original_scan_groups = sparse._scan_groups
    monkeypatch.setattr(
        sparse, "_scan_groups", lambda *args: original_scan_groups(*args)[:-1]
    )
    with pytest.raises(
        DataQualityError, match="UE report .* 1 values and an amount of 1.5"
    ):
        pnl_mapping_coverage(spark, books.path)


def test_coverage_fails_if_split_drops_offsetting_values(spark, books, monkeypatch):
    books.add(
        "unit_economics",
        make_operation(sales_tax_amt=-2),
        make_operation(sales_tax_amt=2),
    )
    books.add("pnl_cube")
    monkeypatch.setattr(
        MetricSplit, "applies", lambda _: F.col("volume_segment") == "Device Sale"
    )
    with pytest.raises(DataQualityError, match="by 2 values"):
        pnl_mapping_coverage(spark, books.path)


def test_selected_lines_prune_unused_metric_columns(spark, sample):
    plan = get_physical_plan(pnl_selected_lines(spark, sample, lines=["B.6"]))
    scanned_columns = re.findall(
        r"\w+_amt", " ".join(re.findall("ReadSchema: .*", plan))
    )
    assert sorted(scanned_columns) == [
        "sales_tax_adj_amt",
        "sales_tax_amt",
        "sales_tax_manual_amt",
    ]
    assert "GreaterThanOrEqual(ue_date,2024-01-01)" in plan


def test_date_partitioned_table_supports_pruning_and_schema_evolution(spark, books):
    for day, metric in (
        ("2023-06-01", "z_amt"),
        ("2025-03-01", "a_amt"),
        ("2025-03-02", "b_amt"),
    ):
        empty_dimensions = dict.fromkeys([*DIMENSIONS, "volume_segment"], F.lit(""))
        partition_df = spark.range(1).withColumns(
            empty_dimensions | {metric: F.lit(1).cast("decimal(18,2)")}
        )
        partition_df.write.parquet(f"{books.path}/unit_economics.parquet/ue_date={day}")
    assert_same_rows(pnl_totals_stream(spark, books.path).select("amount"), [(2,)])
    for file in Path(books.path).glob("*/ue_date=2023-06-01/*.parquet"):
        file.write_text("ruined for the test")
    lines_df = pnl_statement_lines(spark, books.path)
    assert re.search(
        r"PartitionFilters: \[.*ue_date#\d+ >= 2024-01-01", get_physical_plan(lines_df)
    )
    assert_same_rows(lines_df.select("n4", "amount"), [("a_amt", 1), ("b_amt", 1)])


def test_line_selection_includes_sub_lines_but_not_partial_number_matches(spark, books):
    books.add(
        "unit_economics",
        make_operation(sales_tax_amt=-1),
        make_operation(sales_tax_amt=-2, volume_segment="Device Sale"),
    )
    lines_df = pnl_selected_lines(spark, books.path, lines=["B.6", "B", "B.6"])
    assert_same_rows(
        lines_df.select("requested_line", "amount"), [("B.6", -1), ("B", -3)]
    )
    assert pnl_selected_lines(spark, books.path, lines=["X.1"]).collect() == []


def test_residual_explains_variance_from_control_margin(spark, books):
    books.add(
        "unit_economics",
        make_operation(site_id="matched", merchant_fee_amt=10, ctl_income_amt=10),
        make_operation(
            site_id="explained", merchant_fee_amt=10, novel_amt=2, ctl_income_amt=12
        ),
        make_operation(
            site_id="open", merchant_fee_amt=10, novel_amt=2, ctl_income_amt=13
        ),
    )
    reconciliation_rows = pnl_margin_reconcile(spark, books.path).collect()
    assert len(reconciliation_rows) == 3 * 7
    assert all(
        row.status == row.site_id for row in reconciliation_rows if row.margin == "A"
    )


def test_quarters_are_clipped_to_date_range():
    quarters = quarters_between(date(2024, 11, 5), date(2025, 4, 1))
    assert [(quarter.name, quarter.days) for quarter in quarters] == [
        ("2024Q4", "2024-11-05/2024-12-31"),
        ("2025Q1", "2025-01-01/2025-03-31"),
        ("2025Q2", "2025-04-01/2025-04-01"),
    ]


def test_backfill_resumes_after_interruption_and_reprocesses_selected_quarters(
    spark, books, target
):
    def run_backfill(**options):
        date_range = {"first_date": date(2025, 1, 1), "last_date": date(2025, 6, 30)}
        summary_df = pnl_quarterly_backfill(
            spark, books.path, target, quarters_per_pass=1, **date_range, **options
        )
        return summary_df.select("run_quarter", "amount")

    boundary_dates = ("2025-03-31", "2025-04-01")
    books.add(
        "unit_economics",
        *(make_operation(day, merchant_fee_amt=1) for day in boundary_dates),
    )
    with stopped_at_commit(2):
        run_backfill()
    assert list(manifest(target)["notes"]["finished_quarters"]) == ["2025Q1"]

    books.add(
        "unit_economics",
        *(make_operation(day, merchant_fee_amt=10) for day in boundary_dates),
    )
    assert_same_rows(run_backfill(), [("2025Q1", 1), ("2025Q2", 11)])
    q2_partition = manifest(target)["parts"]["2025Q2"]
    assert_same_rows(run_backfill(redo=["2025Q1"]), [("2025Q1", 11), ("2025Q2", 11)])
    assert manifest(target)["parts"]["2025Q2"] == q2_partition


def test_late_rows_merge_rewrites_only_affected_periods_and_is_idempotent(
    spark, books, target
):
    cutoff = "2026-07-01"
    books.add(
        "unit_economics",
        *(
            make_operation(f"2025-0{month}-01", merchant_fee_amt=1)
            for month in (1, 2, 3)
        ),
        make_operation("2025-01-09", cutoff, merchant_fee_amt=2),
        make_operation("2025-02-09", cutoff, merchant_fee_amt=-1),
        make_operation(
            "2025-02-09", "2026-08-01", merchant_fee_amt=7, period_code=None
        ),
    )
    changes_df = pnl_late_rows_merge(
        spark, books.path, target, cut_off=datetime(2026, 7, 1)
    )
    assert_same_rows(
        changes_df.select(
            "period_code", "amount_before", "amount_after", "change_kind"
        ),
        [
            ("202501", 1, 3, "updated"),
            ("202502", 1, None, "deleted"),
            (None, None, 7, "inserted"),
        ],
    )
    merged_manifest = manifest(target)
    assert (
        merged_manifest["rows_written"] == 2
    ), "March must not have been written again"
    assert_same_rows(
        PublishedTable(spark, target).read(), pnl_unit_economics(spark, books.path)
    )

    assert pnl_late_rows_merge(spark, books.path, target).collect() == []
    assert manifest(target) == merged_manifest


def test_merges_new_files_with_equal_or_earlier_load_time(spark, books, target):
    def append_fees(*rows: tuple[int, str, int]) -> None:
        operations = (
            make_operation(f"2025-0{month}-01", loaded_at, merchant_fee_amt=fee)
            for month, loaded_at, fee in rows
        )
        books.add("unit_economics", *operations)

    append_fees(
        (1, "2026-01-01", 1),
        (1, "2026-08-01", 2),
        (2, "2026-01-01", 4),
        (3, "2026-01-01", 8),
    )
    pnl_late_rows_merge(spark, books.path, target)
    march_partition = manifest(target)["parts"]["202503"]
    append_fees(
        (1, "2026-08-01", 40),
        (1, "2026-09-01", 100),
        (2, "2025-02-01", -4),
        (4, "2025-05-01", 5),
    )
    changes_df = pnl_late_rows_merge(spark, books.path, target)
    assert_same_rows(
        changes_df.select("period_code", "amount_before", "amount_after"),
        [("202501", 3, 143), ("202502", 4, None), ("202504", None, 5)],
    )
    merged_manifest = manifest(target)
    assert merged_manifest["parts"]["202503"] == march_partition
    assert_same_rows(
        PublishedTable(spark, target).read(), pnl_unit_economics(spark, books.path)
    )
    assert (
        pnl_late_rows_merge(spark, books.path, target).isEmpty()
        and manifest(target) == merged_manifest
    )


def test_late_rows_are_counted_once_after_rebuild_or_date_range_change(
    spark, books, target
):
    def merge_and_read(**options):
        pnl_late_rows_merge(spark, books.path, target, **options)
        return PublishedTable(spark, target).read().select("period_code", "amount")

    days = ("2025-03-01", "2023-12-01")
    books.add(
        "unit_economics", *(make_operation(day, merchant_fee_amt=1) for day in days)
    )
    merge_and_read()
    books.add(
        "unit_economics",
        make_operation("2025-03-02", "2026-08-01", merchant_fee_amt=10),
    )
    pnl_unit_economics(spark, books.path, target)
    assert_same_rows(merge_and_read(), [("202503", 11)])
    extended_range_df = merge_and_read(first_date=date(2023, 1, 1))
    assert_same_rows(extended_range_df, [("202503", 11), ("202312", 1)])


def test_off_cube_schema_matches_managerial_pnl(spark, sample):
    operations_df = read_table(spark, sample, "unit_economics")
    mapping_df = read_table(spark, sample, "pnl_mapping")
    assert (
        build_off_cube_pnl(operations_df, mapping_df).dtypes
        == build_managerial_pnl(operations_df, mapping_df).dtypes
    )
