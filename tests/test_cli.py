from datetime import date

import pytest

from planfold.catalog import all_jobs
from planfold.cli import main, parse_options
from planfold.plans.pnl.backfill import pnl_quarterly_backfill
from planfold.plans.volume.compare import scenario_compare
from planfold.plans.volume.dashboard import volume_dashboard_run
from tests.support.compare import assert_same_rows
from tests.support.outputs import read_json_records
from tests.support.tables import make_export


def test_lists_and_describes_jobs(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_jobs())
    main(["show", "pnl_selected_lines"])
    assert '--set lines=["B.6", "C.9", "D.16.3"]' in capsys.readouterr().out


def test_infers_option_types_from_defaults():
    settings = ["first_date=2025-01-01", "redo=2025Q2", "quarters_per_pass=1"]
    assert parse_options(pnl_quarterly_backfill, settings) == {
        "first_date": date(2025, 1, 1),
        "redo": ["2025Q2"],
        "quarters_per_pass": 1,
    }
    settings = ["period_a=ytd", "period_b=[202601, null]", 'filters={"product": "QR"}']
    assert parse_options(scenario_compare, settings) == {
        "period_a": "ytd",
        "period_b": [202601, None],
        "filters": {"product": "QR"},
    }


def test_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "rate_resolution", "--source", "unused", "--set", "top=1"])
    assert "has no option 'top'" in capsys.readouterr().err


def test_publishes_report_in_requested_format(spark, sample, target):
    path_args = ["--source", sample, "--target", target]
    main(["run", "method_evolution", *path_args, "--format", "json", "--set", "top=2"])
    assert len(read_json_records(target)) == 2 * 12


def test_reports_read_store_published_by_previous_run(spark, tables, target):
    tables.add("dim_aliases")
    header = "TIM_MONTH|CUST_SEGMENT_CROSS|METODO_PAGAMENTO|SUM de TPV"
    lines = (
        "202601|SMB|PIX|9",
        "202602|SMB|PIX|1",
        "202603|SMB|CARD|3",
        "202604|SMB|CARD|0",
    )
    tables.add("export_files", make_export(1, "actual", header, *lines))
    main(["run", "scenario_cycle_run", "--source", tables.path, "--target", target])
    main(
        ["run", "method_mix_share", "--source", tables.path, "--format", "json"]
        + ["--table", f"scenario_facts={target}/store", "--target", f"{target}/mix"]
        + ["--set", "first_month=202602", "--set", "last_month="]
    )
    shares = {
        row["method_label"]: row["share_pct"]
        for row in read_json_records(f"{target}/mix")
    }
    assert shares == {"PIX": 25.0, "CARD": 75.0}

    options = {"first_month": None, "last_month": 202602, "run_cycle": False}
    dashboard_df = volume_dashboard_run(spark, tables.path, target, **options)
    assert dashboard_df.count() == 7 + 4 + 2 * 2 + 3
    assert_same_rows(
        dashboard_df.where("figure_value <> 0"),
        [
            ("volume_kpi_card", 1, "", "", "actual_ytd", 10.0),
            ("volume_kpi_card", 1, "", "", "actual_months", 2.0),
            ("product_scenario_table", 1, "", "", "actual_amount", 10.0),
            ("method_mix_share", None, "ACTUAL", "PIX", "amount", 10.0),
            ("method_mix_share", None, "ACTUAL", "PIX", "share_pct", 100.0),
            *(
                ("months", 1, f"20260{month}", "", "row_count", 1.0)
                for month in (1, 2, 3)
            ),
        ],
    )
