"""Tests for spreadsheet tab jobs. All pulls, including the malformed ones, are synthetic."""

from datetime import datetime

from planfold.plans.sheets.audits import sheet_cell_changes
from planfold.plans.sheets.publish import (
    forecast_tab_publish,
    pnl_sheet_publish,
    sheet_tab_publish,
)
from planfold.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.outputs import read_json_records
from tests.support.tables import make_pull, sheet

INVALID_RESPONSE_BODIES = (
    None,
    "",
    "[]",
    '{"error": "quota"}',
    '[{"row_number": 2, "a": 1}, {"row_',
    '[{"row_number": 2}, null]',
    '[{"row_number": 2}, 3]',
    '[{"row_number": 2, "a": NaN}]',
    "[{'row_number': 2}]",
    '[{"row_number": 2}] and more',
)


def test_publish_preserves_json_types_and_ignores_invalid_pulls(spark, tables, target):
    keys = ["a.b", "P & L", "2", "blank", "none"]
    valid_pull = make_pull(1, "tab", sheet(keys, ["5.0", 5.0, 1e-7, "", None]))
    invalid_pulls = [
        make_pull(pull_id, "tab", body, day=2)
        for pull_id, body in enumerate(INVALID_RESPONSE_BODIES, 2)
    ]
    tables.add(
        "sheet_pulls",
        valid_pull,
        valid_pull,
        make_pull(0, "tab", sheet(["older"], [1])),
        *invalid_pulls
    )
    cells_df = sheet_tab_publish(spark, tables.path, target)
    assert_same_rows(
        cells_df.select("cell_key", "text_value", "number_value"),
        [("a.b", "5.0", None), ("P & L", None, 5.0), ("2", None, 1e-7)],
    )
    (record,) = read_json_records(target)
    assert (record["row_count"], list(record["rows"][0])) == (1, ["row_number", *keys])


def test_refresh_updates_only_selected_tabs_with_newer_valid_pulls(
    spark, tables, target
):
    def make_pull_at(microsecond: int, pull_id: int, tab: str, territory: int) -> dict:
        pull = make_pull(pull_id, tab, sheet(["a"], [1]), territory)
        return pull | {"pulled_at": datetime(2026, 5, 1, microsecond=microsecond)}

    tables.add(
        "sheet_pulls",
        *(make_pull_at(5, n, "x", n) for n in (1, 2, 3)),
        make_pull_at(5, 4, "y", 1)
    )
    sheet_tab_publish(spark, tables.path, target)
    tables.add(
        "sheet_pulls",
        make_pull_at(6, 11, "x", 1),
        make_pull_at(4, 12, "x", 2),
        make_pull_at(6, 14, "y", 1),
    )
    tables.add("sheet_pulls", make_pull(13, "x", "[]", territory=3, day=9))
    new_pulls_df = read_table(spark, tables.path, "sheet_pulls").where("pull_id > 10")
    cells_df = sheet_tab_publish(
        spark, {"sheet_pulls": new_pulls_df}, target, tabs=["x"]
    )
    assert_same_rows(cells_df.select("pull_id"), [(11,), (2,), (3,), (4,)])


def test_forecast_rows_are_tagged_only_when_version_is_available(spark, tables, target):
    tables.add(
        "sheet_pulls",
        make_pull(1, "forecast", sheet(["forecast ABR v2", "col_2"], ["WEB", 3])),
        make_pull(2, "forecast", sheet(["draft"], ["WEB"]), territory=2),
        make_pull(3, "forecast_old", sheet(["draft"], ["WEB"])),
    )
    forecast_tab_publish(spark, tables.path, target)
    assert {
        record["pull_id"]: record["rows"][0] for record in read_json_records(target)
    } == {
        1: {
            "row_number": 2,
            "forecast ABR v2": "WEB",
            "col_2": 3,
            "_version": "Forecast 3+9 v2",
        },
        2: {"row_number": 2, "draft": "WEB"},
        3: {"row_number": 2, "draft": "WEB", "_version": "Forecast Old"},
    }


def test_header_row_and_first_data_row_are_configurable(spark, tables):
    rows = (
        ["Value", " MES ", "Value"],
        ["skipped"],
        ["1,5", 202501.0, 9],
        ["-", 202.501, 9],
    )
    tables.add(
        "sheet_pulls",
        make_pull(1, "pnl_sheet", sheet("abc", *rows, first_row=4)),
        make_pull(2, "pnl_sheet", sheet("abc", *rows, first_row=5), territory=2),
    )
    records_df = pnl_sheet_publish(spark, tables.path, header_row=4, first_data_row=6)
    assert_same_rows(
        records_df, [(1, 6, "", 202501, "", "", 1.5), (1, 7, "", None, "", "", None)]
    )


def test_cell_changes_include_only_numeric_differences(spark, tables):
    latest_pull = make_pull(3, "tab", sheet("abcde", ["5,0", 2, "", 4, "y"]), day=3)
    tables.add(
        "sheet_pulls",
        make_pull(1, "tab", sheet("abcde", [5, 1, 3, "#REF!", "x"])),
        make_pull(2, "tab", "[]", day=2),
        latest_pull,
        latest_pull,
        make_pull(4, "single", sheet("a", [1])),
    )
    assert_same_rows(
        sheet_cell_changes(spark, tables.path).drop(
            "territory_id", "tab_name", "sheet_row"
        ),
        [
            ("b", 1.0, 2.0, "changed"),
            ("c", 3.0, None, "removed"),
            ("d", None, 4.0, "added"),
        ],
    )
