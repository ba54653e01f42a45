"""Tests for the scenario store. All exports, including the malformed cells, are synthetic."""

import csv
from decimal import Decimal

import pytest

from planfold.errors import DataQualityError
from planfold.plans.scenarios.cycle import scenario_cycle_run
from planfold.plans.scenarios.export_audits import (
    export_load_audit,
    export_number_rejects,
)
from planfold.plans.scenarios.extracts import dashboard_volume_extract
from planfold.plans.scenarios.replace import (
    scenario_final_replace,
    scenario_revision_replace,
)
from planfold.plans.scenarios.splice import scenario_splice
from planfold.plans.scenarios.store import STORE_ORDER, scenario_store_build
from tests.support.compare import assert_meets_spec, assert_same_rows
from tests.support.outputs import (
    list_data_files,
    read_json_records,
    manifest,
    stopped_at_commit,
    read_text_lines,
)
from tests.support.tables import alias, make_export, make_fact

WIDE_HEADER = "PRODUTO|CANAL|MEIO_PAGO|P&L|202512|202601|Total geral"


@pytest.fixture
def planning(tables):
    plan_lines = ("1.000,5|TAP| 202601", "", "9|x|Total", "7")
    tables.add(
        "dim_aliases",
        alias("store", "product", "TAP", "TTP"),
        alias("revision", "product", "TAP", "TTP"),
    )
    tables.add(
        "export_files",
        make_export(1, "plan", "MES|PRODUTO|TPV_PLANO", "202601|superseded|1"),
        make_export(2, "plan", "TPV_PLANO|PRODUTO|MES", *plan_lines, day=2),
        make_export(3, "plan", day=3),
        make_export(
            4, "forecast", "202601|Produto|202602", '#N/A| 7" |2', line_end="\r\n"
        ),
        make_export(
            5, "actual", "TIM_MONTH|PRODUTO", "202601|QR", "202601|QR", "202512|QR"
        ),
        make_export(
            6, "revision", WIDE_HEADER, "TAP|-|pix|TPV|1|0,125|9", "TAP|-|pix|TPN|1|1|2"
        ),
        make_export(7, "final", WIDE_HEADER, "-|-|pix|TPV|0,125|0|9"),
    )
    tables.add(
        "scenario_facts",
        make_fact("FORECAST 3+9", 202601, None, product=None),
        make_fact("FORECAST 4+8 VF", 202601, 5, territory=2, pay_method="PIX"),
        make_fact(
            "FORECAST 3+9 FINAL",
            202601,
            "0.135",
            territory=2,
            product="POS",
            pay_method="",
        ),
    )
    return tables.path


def test_store_loads_current_exports_in_any_layout(spark, planning, target):
    store_df = scenario_store_build(spark, planning, target)
    assert_same_rows(
        store_df.select("scenario", "yyyymm", "product", "channel", "amount"),
        [
            ("PLANO", 202601, "TTP", "", Decimal("1000.5")),
            ("FORECAST 4+8", 202601, ' 7" ', "", 0),
            ("FORECAST 4+8", 202602, ' 7" ', "", 2),
            *[("ACTUAL", 202601, "QR", "", 0)] * 2,
        ],
    )
    metadata = manifest(f"{target}/store")
    assert (metadata["rows of ACTUAL"], metadata["months of FORECAST 4+8"]) == (
        2,
        [202601, 202602],
    )

    tsv_rows = list(csv.reader(read_text_lines(f"{target}/store_text"), delimiter="\t"))
    assert tsv_rows[0] == store_df.columns
    data_rows = [fields for fields in tsv_rows if fields != store_df.columns]
    assert_same_rows(data_rows, [map(str, row) for row in store_df.collect()])


def test_store_tsv_is_sorted_across_part_files(spark, sample, target):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    scenario_store_build(session, sample, target)
    reader = csv.DictReader(read_text_lines(f"{target}/store_text"), delimiter="\t")
    sort_keys = [
        [row[name] for name in STORE_ORDER] for row in reader if row["yyyymm"].isdigit()
    ]
    assert len(list_data_files(f"{target}/store_text")) > 1
    assert sort_keys == sorted(sort_keys)


def test_revision_replaces_and_renames_scenarios_idempotently(spark, planning, target):
    expected = [
        (1, "FORECAST 4+8", "", "", 0),
        (1, "FORECAST 4+8 VF", "TTP", "PIX", Decimal("0.12")),
        (2, "FORECAST 3+9 FINAL", "POS", "", Decimal("0.14")),
    ]
    with stopped_at_commit(1):
        scenario_revision_replace(spark, planning, target)
    for _ in range(2):
        store_df = scenario_revision_replace(spark, planning, target)
        columns = ("territory_id", "scenario", "product", "pay_method", "amount")
        assert_same_rows(store_df.select(*columns), expected)
    counts = {
        "lines": 2,
        "volume_lines": 1,
        "new_rows": 1,
        "kept_rows": 2,
        "row_count": 3,
    }
    assert counts.items() <= manifest(target).items()


def test_revision_raises_if_old_scenario_name_remains(spark, planning, target):
    with pytest.raises(DataQualityError, match="still in the store"):
        scenario_revision_replace(spark, planning, target, new_name="FORECAST 3+9")


def test_final_replace_preserves_other_scenarios(spark, planning, target):
    with stopped_at_commit(2):
        scenario_final_replace(spark, planning, target)
    initial_parts = manifest(target)["parts"]
    for _ in range(2):
        store_df = scenario_final_replace(spark, planning, target)
        assert_same_rows(
            store_df.select("scenario", "yyyymm", "product", "channel", "amount"),
            [
                ("FORECAST 3+9", 202601, None, None, None),
                ("FORECAST 4+8 VF", 202601, None, None, 5),
                ("FORECAST 3+9 FINAL", 202512, "", "", Decimal("0.125")),
            ],
        )
    changed_parts = {
        part
        for part, folder in manifest(target)["parts"].items()
        if folder != initial_parts[part]
    }
    assert changed_parts == {"FORECAST 3+9 FINAL"}


def test_interrupted_cycle_resumes_from_incomplete_stage(
    spark, planning, target, caplog
):
    with stopped_at_commit(4):
        scenario_cycle_run(spark, planning, target)
    caplog.set_level("INFO", "planfold")

    def run_cycle_and_get_stages() -> list[str]:
        caplog.clear()
        summary_df = scenario_cycle_run(spark, planning, target)
        assert_meets_spec(summary_df, "scenario_cycle_run", planning)
        published_count = len(read_json_records(f"{target}/volume_extract"))
        assert sum(row.extract_rows for row in summary_df.collect()) == published_count
        return [
            record.args[0]
            for record in caplog.records
            if "finished stage" in record.msg
        ]

    resumed_stages = run_cycle_and_get_stages()
    assert resumed_stages == ["revision", "final", "volume_extract", "method_extract"]
    assert run_cycle_and_get_stages() == ["build", *resumed_stages]


def test_volume_extract_omits_pay_method_field_when_empty(spark, planning, target):
    dashboard_volume_extract(spark, planning, target)
    records = {record["amount"]: record for record in read_json_records(target)}
    assert records.keys() == {5, 0.14}
    assert records[5]["pay_method"] == "PIX" and "pay_method" not in records[0.14]


def test_malformed_export_numbers_are_counted_and_quarantined(spark, tables, target):
    lines = (
        "title",
        "BU|202601|202602",
        "",
        "x|1362.75|1.234",
        *["y| n/a "] * 2,
        "z|-|1.2345",
    )
    tables.add(
        "export_files",
        *[make_export(1, "versions", *lines)] * 2,
        make_export(2, "versions", day=9),
    )
    assert_same_rows(
        export_load_audit(spark, tables.path).drop("territory_id", "feed"),
        [(1, True, 2, 202601, 202602, 4, 2, 1), (2, False, 0, None, None, 0, 0, 0)],
    )
    rejects_df = export_number_rejects(spark, tables.path, target)
    assert_same_rows(
        rejects_df.select("line_no", "column_name", "raw_text", "reason"),
        [
            (4, "202601", "1362.75", "suspect_dot"),
            (5, "202601", " n/a ", "not_a_number"),
            (6, "202601", " n/a ", "not_a_number"),
            (7, "202602", "1.2345", "suspect_dot"),
        ],
    )


def test_splice_excludes_open_month_actuals_and_does_not_fill_gaps(spark, tables):
    tables.add(
        "scenario_facts",
        *(make_fact("ACTUAL", month, 1) for month in (202604, 202605, 202606)),
        *(make_fact("FORECAST 5+7 v2", month, 2) for month in (202603, 202605, 202606)),
        make_fact("ACTUAL", 202601, 1, territory=2),
    )
    assert_same_rows(
        scenario_splice(spark, tables.path).select("yyyymm", "origin", "amount"),
        [(202604, "actual", 1), (202606, "forecast", 2)],
    )
