"""Check that jobs produce the same results when the input is shifted forward one planning year."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planfold.catalog import all_jobs
from planfold.defaults import PLAN_YEAR
from planfold.functions.columns import recode
from planfold.sources.exports import FEEDS
from planfold.sources.tables import read_table, with_tables
from planfold.storage import write_through
from tests.support.compare import assert_same_rows

JOBS = """
    actual_pivot_load version_export_load scenario_cube_build scenario_store_build scenario_splice
    plan_method_allocation headcount_drilldown rate_ytg_delta scenario_compare volume_trend_forecast
    scenario_period_totals method_evolution method_mix_share product_scenario_table volume_kpi_card
""".split()
_DATE_COLUMN_PATTERN = re.compile(r"yyyymm|year$|_month$|month_label")
_PREVIOUS_YEAR_NAME_MAP = {
    f"{stem}{year + 1}": f"{stem}{year}"
    for stem in ("", "plano")
    for year in (PLAN_YEAR - 1, PLAN_YEAR)
}


def line_a_year_later(line: Column, index: Column) -> Column:
    """Shift the months in an export line (formatted as 202601 or 202.601) forward one year."""
    shifted_line = line
    for year in range(PLAN_YEAR + 1, PLAN_YEAR - 4, -1):
        month_pattern = (
            rf"(?<![^\t])( *202\.?){year % 10}(0[1-9]|1[0-2])(?= *(?:[\t\r]|\z))"
        )
        shifted_line = F.regexp_replace(
            shifted_line, month_pattern, rf"$1\{year % 10 + 1}$2"
        )
    # Skip rows below a wide feed's header: values that match the month pattern there are amounts.
    wide_header_lines = {
        name: feed.header_line
        for name, feed in FEEDS.items()
        if "month" not in feed.headers
    }
    return F.when(index >= recode("feed", wide_header_lines), line).otherwise(
        shifted_line
    )


def get_next_year_options(job) -> dict[str, int]:
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    return {
        name: value + (1 if name == "year" else 100)
        for name, value in defaults.items()
        if value and (name == "year" or name.endswith("_month"))
    }


def collect_without_date_columns(df: DataFrame) -> list:
    date_columns = [
        name
        for name, dtype in df.dtypes
        if dtype in ("int", "string") and _DATE_COLUMN_PATTERN.search(name)
    ]
    return df.drop(*date_columns).collect()


@pytest.fixture(scope="module")
def both_years(spark, sample):
    shifted_lines = F.transform(F.split("body", "\n"), line_a_year_later)
    column_shifts = {
        "scenario_facts": ("yyyymm", F.col("yyyymm") + 100),
        "headcount_vectors": ("fiscal_year", F.col("fiscal_year") + 1),
        "export_files": ("body", F.array_join(shifted_lines, "\n")),
    }
    shifted_tables = {
        name: write_through(read_table(spark, sample, name).withColumn(*shift))
        for name, shift in column_shifts.items()
    }

    def run_both_years(job) -> tuple[list, list]:
        next_year_df = job(
            spark, with_tables(sample, **shifted_tables), **get_next_year_options(job)
        )
        return collect_without_date_columns(
            job(spark, sample)
        ), collect_without_date_columns(next_year_df.replace(_PREVIOUS_YEAR_NAME_MAP))

    jobs = all_jobs()
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_both_years, jobs[name]) for name in JOBS}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
def test_results_are_independent_of_planning_year(both_years, job):
    current_year_rows, next_year_rows = both_years[job].result()
    assert current_year_rows
    assert_same_rows(next_year_rows, current_year_rows)
