"""Run every job on a fuzzed sample, checking results against SQL specs and inspecting plans."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pytest

from planfold.catalog import all_jobs
from planfold.sql_specs import has_spec, build_spec_sql
from tests.support.compare import assert_same_rows, run_sql
from tests.support.outputs import get_physical_plan
from tests.support.roughen import write_fuzzed_copy

JOBS = all_jobs()
JOBS_WITH_SPEC = [name for name in JOBS if has_spec(name)]
JOB_SETTING = "planfold.tests.job"


@dataclass
class JobResult:
    """`plan` is the result's physical plan; `all_plans` also covers writes and checkpoints."""

    columns: list[str]
    rows: list
    plan: str
    all_plans: str


@pytest.fixture(scope="module")
def rough_sample(sample, tmp_path_factory) -> str:
    fuzzed_dir = tmp_path_factory.mktemp("rough")
    write_fuzzed_copy(sample, fuzzed_dir, seed=1)
    return str(fuzzed_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark, rough_sample):
    """Run the selected jobs concurrently, since query planning dominates small jobs' runtime."""
    write_plans = defaultdict(list)

    def run_job(name: str) -> JobResult:
        # Streaming micro-batches inherit this setting, so they can be attributed to their job.
        session = spark.newSession()
        session.conf.set(JOB_SETTING, name)
        result = JOBS[name](session, rough_sample)
        rows = result.collect()
        plan = get_physical_plan(result)
        return JobResult(
            result.columns, rows, plan, "".join([plan, *write_plans[name]])
        )

    def capture_plan(action):
        def wrapper(df, *args):
            write_plans[df.sparkSession.conf.get(JOB_SETTING)].append(
                get_physical_plan(df)
            )
            return action(df, *args)

        return wrapper

    tests = [item for item in request.session.items if item.module is request.module]
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
        patch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
        yield {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SPEC)
def test_result_matches_sql_spec(job, outcomes, rough_sample):
    result = outcomes[job].result()
    columns, rows = run_sql(rough_sample, build_spec_sql(job))
    assert rows, "the sample should exercise every job"
    assert result.columns == columns
    assert_same_rows(result.rows, rows)


@pytest.mark.parametrize("job", JOBS)
def test_plan_has_no_cross_joins_or_python_udfs(job, outcomes):
    plan = outcomes[job].result().all_plans
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


@pytest.mark.parametrize("job", JOBS)
def test_every_window_is_partitioned(job, outcomes):
    windows = re.findall(
        r"windowspecdefinition\(([^,]*),", outcomes[job].result().all_plans
    )
    assert not [
        first_arg
        for first_arg in windows
        if re.search(" ASC | DESC |specifiedwindowframe", first_arg)
    ]


@pytest.mark.parametrize("job", JOBS)
def test_body_column_is_never_a_shuffle_key(job, outcomes):
    assert not re.search(
        r"hashpartitioning\([^)]*body#", outcomes[job].result().all_plans
    )


@pytest.mark.parametrize("job", ["pnl_unit_economics", "scenario_refresh_stream"])
def test_write_plans_are_captured(job, outcomes):
    result = outcomes[job].result()
    assert "Generate" in result.all_plans and "Generate" not in result.plan


@pytest.mark.parametrize("job", ["sheet_role_detection"])
def test_current_pulls_are_parsed_into_cells_once(job, outcomes):
    final_plan, *_ = outcomes[job].result().plan.partition("== Initial Plan")
    assert (
        final_plan.count("Generate") == 3
    ), "into rows, into the analysed rows and into figures"


@pytest.mark.parametrize("job", ["export_load_audit"])
def test_reused_input_is_scanned_once(job, outcomes):
    final_plans = re.findall(
        r"(?s)== Final Plan ==(.*?)== Initial Plan", outcomes[job].result().plan
    )
    assert re.findall(r"Scan \w+", "".join(final_plans)) == ["Scan parquet"]


@pytest.mark.parametrize("job", ["method_mix_share"])
def test_reused_aggregates_share_one_scan(job, outcomes):
    assert outcomes[job].result().all_plans.count("scenario_facts.parquet") == 1
