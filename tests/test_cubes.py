"""Tests for the scenario cubes. All documents, including the truncated one, are synthetic."""

import json

import pytest

from planfold.functions.months import month_range
from planfold.plans.cubes.build import (
    SINGLE_KEY_GRAINS,
    cube_scenario_refresh,
    scenario_cube_build,
)
from planfold.plans.cubes.cycle import cube_cycle_run
from planfold.plans.cubes.readback import cube_document_check, cube_document_explode
from planfold.sinks.published import PublishedTable
from planfold.sources.documents import GRAINS
from tests.support.compare import assert_meets_spec, assert_same_rows
from tests.support.outputs import list_data_files, read_json_records, get_physical_plan
from tests.support.tables import alias, make_export

DOCUMENT = {
    "months": ["202604", "202605"],
    "labels": ["04/26", "05/26"],
    "meta": {"owner": "planning"},
    "scenarios": {
        "actual": {
            "total": [10.25, 3],
            "by_bu": {"POS": [None], "QR": [9, 9, 9]},
            "note": "x",
        },
        "f48": {"total": [1, 1], "by_segment": {"SMB": [1, 1]}},
    },
}


@pytest.fixture
def documents(tables):
    body = json.dumps(DOCUMENT)
    bodies = {1: body, 2: body, 3: body, 4: body[:-30], 5: None, 6: "[1]"}
    tables.add(
        "cube_documents", *({"territory_id": t, "body": b} for t, b in bodies.items())
    )
    return tables


def test_cube_build_merges_actuals_into_forecast_and_nests_grains(
    spark, tables, target
):
    tables.add("dim_aliases", alias("pivot", "bu", "TAP", "QR"))
    tables.add(
        "export_files",
        make_export(
            1,
            "actual_pivot",
            "PRODUTO|CUST_SEGMENT_CROSS|202.603|202.604",
            " TAP|SMB|2,5|3,5",
        ),
        make_export(
            2,
            "versions",
            "title",
            "VERSION_DESC|BU|202603|202604",
            "FORECAST 3+9||99|7",
        ),
    )
    series = scenario_cube_build(spark, tables.path, target)
    assert_meets_spec(series, "scenario_cube_build", tables.path)

    (record,) = read_json_records(f"{target}/documents")
    document = record["body"]
    assert (document["months"][14], document["labels"][14]) == ("202603", "03/26")
    forecast = document["scenarios"]["f39"]
    assert forecast["total"][14:16] == [2, 7]
    assert forecast["by_bu_by_seg"] == {"QR SELLERS": {"SMB": [0] * 14 + [2] + [0] * 9}}
    assert document["scenarios"]["actual"]["by_bu"]["QR"][14:16] == [2, 4]
    keys = [tuple(key.values()) for key in read_json_records(f"{target}/keys")]
    assert ("f48", "by_bu", "QR SELLERS", "", 1) in keys


def test_refresh_updates_one_scenario_and_preserves_rejected_documents(
    spark, documents, target
):
    full_document = DOCUMENT | {"months": list(map(str, month_range(202501, 202612)))}
    bodies = (
        {"territory_id": territory, "body": json.dumps(full_document)}
        for territory in (7, 8, 9)
    )
    documents.add("cube_documents", *bodies)
    documents.add("dim_aliases", alias("refresh", "bu", "P", "POS"))
    lines = ("BU|P&L|202412|202501", "P| TPV|5|1,5", "unknown|TPV|5|1")
    documents.add(
        "export_files",
        *(
            make_export(territory, "revision", *lines, territory=territory)
            for territory in (1, 4, 7)
        ),
        make_export(8, "revision", "BU|P&L|202501", territory=8),
    )

    def with_forecast(**grains) -> dict:
        forecast = dict.fromkeys(SINGLE_KEY_GRAINS, {}) | grains
        return full_document | {"scenarios": DOCUMENT["scenarios"] | {"f48": forecast}}

    amounts = [2] + [0] * 23
    mismatched_months = dict.fromkeys((1, 2, 3), DOCUMENT)
    malformed = {4: json.dumps(DOCUMENT)[:-30], 5: None, 6: "[1]"}
    refreshed = {
        7: with_forecast(total=amounts, by_bu={"POS": amounts}),
        8: with_forecast(total=[0] * 24),
    }
    for _ in range(2):
        series = cube_scenario_refresh(spark, documents.path, target)
        written, rejected = (
            dict(map(dict.values, read_json_records(f"{target}/{name}")))
            for name in ("documents", "refused")
        )
        assert written == mismatched_months | malformed | refreshed | {9: full_document}
        assert rejected == {
            territory: "unreadable" if territory > 3 else "other months"
            for territory in range(1, 7)
        }
    assert_meets_spec(series, "cube_scenario_refresh", documents.path)


def test_round_trip_preserves_all_ten_grains(spark, tables, target):
    tables.add("dim_aliases", alias("refresh", "bu", "P", "POS"))
    actuals = (
        "PRODUTO_MACRO|CUST_SEGMENT_CROSS|202.501",
        "QR|SMB|10",
        "QR|BIG|20",
        "QR||40",
        "|SMB|5",
    )
    tables.add(
        "export_files",
        make_export(1, "actual_pivot", *actuals),
        make_export(2, "revision", "BU|P&L|202501", "P|TPV|3", "?|TPV|4"),
    )
    january = cube_cycle_run(spark, tables.path, target).where("yyyymm = 202501")
    assert january.select("grain").distinct().count() == 10
    assert_same_rows(
        january.where("grain = 'by_bu_by_seg' OR scenario = 'f48'").drop(
            "territory_id", "yyyymm"
        ),
        [
            ("actual", "by_bu_by_seg", "QR", "SMB", 10, 70, 40),
            ("actual", "by_bu_by_seg", "QR", "BIG", 20, 70, 40),
            ("f48", "by_bu", "POS", "", 3, 7, 4),
            ("f48", "total", "", "", 7, None, None),
        ],
    )

    published = {"cube_documents": f"{target}/documents"}
    breakdowns = list(GRAINS)[1:]
    exploded = cube_document_explode(spark, published, breakdowns=breakdowns)
    assert_same_rows(
        exploded.where("yyyymm = 202501"), january.select(exploded.columns)
    )
    discrepancies = cube_document_check(spark, published, breakdowns=breakdowns)
    assert_same_rows(
        discrepancies.where("scenario = 'actual'").select("grain", "difference"),
        [
            ("by_bu", 5),
            ("by_segment", 40),
            ("by_bu_by_seg", 45),
            ("by_bu_by_mop", 5),
            ("by_seg_by_mop", 40),
        ],
    )


def test_series_are_reconciled_with_parents_before_explode(spark, tables):
    tables.add("dim_aliases", alias("refresh", "bu", "P", "POS"))
    actuals = ("PRODUTO_MACRO|CUST_SEGMENT_CROSS|202.502", "QR|SMB|10", "QR||-10")
    tables.add("export_files", make_export(1, "actual_pivot", *actuals))
    monthly_df = cube_cycle_run(spark, tables.path)
    plan_after_explode = get_physical_plan(monthly_df).partition("Generate")[0]
    assert "Sort" not in plan_after_explode and "Exchange" not in plan_after_explode
    child_df = monthly_df.where(
        "scenario = 'actual' AND grain = 'by_bu_by_seg' AND yyyymm = 202502"
    )
    assert_same_rows(
        child_df.select("amount", "parent_amount", "unassigned"), [(10, 0, -10)]
    )


def test_cycle_partition_count_scales_with_input_size(
    spark, sample, target, as_if_large, monkeypatch
):
    monkeypatch.setattr("planfold.plans.cubes.cells.EXPORT_BYTES_PER_TASK", 4096)
    monkeypatch.setattr("planfold.plans.cubes.cycle.DOCUMENT_BYTES_PER_TASK", 16 * 1024)
    monthly_df = cube_cycle_run(spark, sample, target)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(list_data_files(f"{target}/documents")) > shuffle_partitions
    assert monthly_df.rdd.getNumPartitions() > shuffle_partitions
    assert_meets_spec(monthly_df, "cube_cycle_run", sample)


def test_missing_array_elements_and_open_month_read_as_zero(spark, documents):
    exploded = cube_document_explode(spark, documents.path)
    nonzero_actuals = exploded.where(
        "territory_id = 1 AND scenario = 'actual' AND amount <> 0"
    )
    assert_same_rows(
        nonzero_actuals.select("key1", "yyyymm"), [("", 202604), ("QR", 202604)]
    )
    assert_meets_spec(exploded, "cube_document_explode", documents.path)


def test_document_check_tolerates_rounding_and_reports_malformed_documents(
    spark, documents, target
):
    discrepancies = cube_document_check(
        spark, documents.path, target, breakdowns=["by_bu"]
    )
    assert_same_rows(
        discrepancies.where("territory_id = 1").select(
            "scenario", "yyyymm", "difference"
        ),
        [("actual", 202605, -6), ("f48", 202604, 1), ("f48", 202605, 1)],
    )
    assert_same_rows(PublishedTable(spark, target).read(), [(4,), (5,), (6,)])
