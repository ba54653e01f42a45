"""Job options must give the same results as running on equivalently filtered or renamed input."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from planfold.catalog import all_jobs
from planfold.sources.tables import read_table, with_tables
from tests.support.compare import assert_same_rows

MARCH_FILTERS = {"unit_economics": "ue_date BETWEEN '2026-03-01' AND '2026-03-31'"}
FROM_MARCH_FILTERS = {"pnl_cube": "yyyymm >= 202603"}
# Each entry holds the options, the equivalent filter per table, and the jobs that accept them.
FILTER_OPTION_SPECS = [
    (
        {"first_date": date(2026, 3, 1), "last_date": date(2026, 3, 31)},
        MARCH_FILTERS,
        """pnl_split_audit pnl_margin_reconcile pnl_residual_margins pnl_off_cube_fields
        pnl_hierarchy_subtotals pnl_selected_lines""",
    ),
    (
        {"first_month": 202603},
        FROM_MARCH_FILTERS,
        "pnl_cube_detail pnl_class_totals pnl_cube_take_rates pnl_cube_reconcile",
    ),
    (
        {"first_month": 202603, "last_date": date(2026, 3, 31)},
        MARCH_FILTERS | FROM_MARCH_FILTERS,
        "pnl_cube_completed pnl_source_crosscheck",
    ),
    (
        {"versions": ["Plan"], "first_month": 202601},
        {"version_ledger": "scenario = 'Plan' AND yyyymm >= 202601"},
        "ledger_version_extract ledger_monthly_publish ledger_collapse_audit",
    ),
    (
        {
            "filters": {
                "product": "QR",
                "segment": ["SMB", "LONGTAIL"],
                "channel": "ALL",
            }
        },
        {"scenario_facts": "product = 'QR' AND segment IN ('SMB', 'LONGTAIL')"},
        """rate_projection rate_ytg_delta product_scenario_table method_mix_share top_method_trend
        method_evolution volume_mom_yoy""",
    ),
    (
        {"first_month": 202602, "last_month": 202603},
        {"scenario_facts": "yyyymm IN (202602, 202603)"},
        "method_same_period top_method_trend volume_slice_trend",
    ),
    (
        {"first_month": 202603},
        {"scenario_facts": "yyyymm >= 202603"},
        "forecast_accuracy",
    ),
    (
        {"segments": "SMB"},
        {"scenario_facts": "segment = 'SMB'"},
        "volume_kpi_card scenario_compare",
    ),
    (
        {"channel": ["KIOSK", "WEB"], "sub_bu": "Online"},
        {"headcount_vectors": "channel IN ('KIOSK', 'WEB') AND sub_bu = 'Online'"},
        """headcount_kpi_report headcount_drilldown headcount_top_channels headcount_mean_kpis
        headcount_flat_export""",
    ),
]
FILTER_CASES = {
    f"{job}-{'-'.join(options)}": (job, options, conditions)
    for options, conditions, jobs in FILTER_OPTION_SPECS
    for job in jobs.split()
}


@pytest.fixture(scope="module")
def both_ways(spark, sample):
    jobs = all_jobs()

    def run_case(
        job: str, options: dict, conditions: dict[str, str]
    ) -> tuple[list, list]:
        tables = {
            name: read_table(spark, sample, name).where(conditions[name])
            for name in conditions
        }
        prefiltered_result = jobs[job](spark, with_tables(sample, **tables))
        return (
            jobs[job](spark, sample, **options).collect(),
            prefiltered_result.collect(),
        )

    with ThreadPoolExecutor(5) as pool:
        yield {
            case: pool.submit(run_case, *FILTER_CASES[case]) for case in FILTER_CASES
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", FILTER_CASES)
def test_filter_option_matches_prefiltered_input(both_ways, case):
    actual, expected = both_ways[case].result()
    assert actual
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name, option, table, column",
    [
        ("rate_ytg_delta", "forecast", "scenario_facts", "scenario"),
        ("volume_trend_forecast", "forecast", "scenario_facts", "scenario"),
        ("top_method_trend", "forecast", "scenario_facts", "scenario"),
        ("scenario_compare", "scenario_a", "scenario_facts", "scenario"),
        ("scenario_compare", "scenario_b", "scenario_facts", "scenario"),
        ("ledger_version_extract", "country", "version_ledger", "country"),
        ("ledger_monthly_publish", "country", "version_ledger", "country"),
        ("ledger_collapse_audit", "country", "version_ledger", "country"),
    ],
)
def test_option_selects_renamed_value(spark, sample, name, option, table, column):
    job = all_jobs()[name]
    default_value = inspect.signature(job).parameters[option].default
    renamed = read_table(spark, sample, table).replace(default_value, "renamed", column)
    result = job(spark, with_tables(sample, **{table: renamed}), **{option: "renamed"})
    expected = job(spark, sample).collect()
    assert expected
    assert_same_rows(result.replace("renamed", default_value), expected)
