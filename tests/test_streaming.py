"""The incremental refreshes, under late, repeated and broken deliveries made up for the tests."""

import os
from pathlib import Path

import pytest

from planfold.sinks.published import PublishedTable
from planfold.sources.tables import read_table
from planfold.streaming.pnl_totals import pnl_totals_stream
from planfold.streaming.scenario_refresh import scenario_refresh_stream
from planfold.streaming.sheet_refresh import sheet_refresh_stream
from tests.support.compare import assert_meets_spec, assert_same_rows
from tests.support.outputs import read_json_records, manifest, stopped_at_commit
from tests.support.tables import make_export, mapped, make_operation, make_pull, sheet

PLAN_HEADER = "MES|PRODUTO|TPV_PLANO"


def simulate_crash_before_commit(folder: str) -> None:
    """Put the stream where a crash between a batch's work and its own bookkeeping leaves it."""
    commits = Path(folder, "stream_progress", "commits")
    last = max((path.name for path in commits.glob("[0-9]*")), key=int)
    for path in (commits / last, commits / f".{last}.crc"):
        path.unlink(missing_ok=True)


def test_every_operation_counts_once_across_replays_and_restarts(spark, tables, target):
    def totals():
        result = pnl_totals_stream(spark, tables.path, target, files_per_batch=1)
        return result.select("period_code", "line_class", "amount")

    tables.add("pnl_mapping", mapped("merchant_fee_amt", "A.1"))
    for _ in range(2):
        tables.add(
            "unit_economics",
            make_operation("2026-09-01", merchant_fee_amt=1, novel_amt=3),
        )
    assert_same_rows(totals(), [("202609", "PYL", 2), ("202609", "RESIDUAL", 6)])

    simulate_crash_before_commit(target)
    late = (
        make_operation("2024-01-01", merchant_fee_amt=5),
        make_operation("2026-09-02", novel_amt=-6),
    )
    tables.add("unit_economics", *late)
    # A file restored from an archive keeps its old date.
    os.utime(max(Path(tables.path, "unit_economics.parquet").iterdir()), (1e9, 1e9))
    assert_same_rows(totals(), [("202609", "PYL", 2), ("202401", "PYL", 5)])


def test_only_newer_files_replace_a_scenario(spark, tables, target):
    def store():
        summary = scenario_refresh_stream(spark, tables.path, target, files_per_batch=1)
        return summary.select("territory_id", "scenario", "export_id", "amount")

    def plan(export_id: int, territory: int, day: int) -> dict:
        return make_export(
            export_id, "plan", PLAN_HEADER, "202601|QR|1", territory=territory, day=day
        )

    tables.add("dim_aliases")
    actual = make_export(9, "actual", "TIM_MONTH|SUM de TPV", "202601|7")
    tables.add(
        "export_files", plan(1, 1, day=5), plan(2, 2, day=5), plan(3, 3, day=5), actual
    )
    store()
    before = manifest(f"{target}/store")["parts"]

    clears = make_export(4, "plan", PLAN_HEADER, territory=2, day=7)
    is_ignored = make_export(5, "plan", territory=3, day=7)
    tables.add("export_files", plan(6, 1, day=5), plan(6, 1, day=5), clears, is_ignored)
    with stopped_at_commit(1):
        store()
    tables.add("export_files", plan(7, 1, day=4), plan(8, 2, day=6), plan(3, 3, day=5))
    assert_same_rows(
        store(), [(1, "PLANO", 6, 1), (3, "PLANO", 3, 1), (1, "ACTUAL", 9, 7)]
    )
    assert before.items() < manifest(f"{target}/store")["parts"].items()


def test_one_new_delivery_writes_only_its_own_territory(spark, tables, target):
    def land_and_refresh(first_id: int, territories: range) -> None:
        ids = list(enumerate(territories, first_id))
        plans = (
            make_export(at, "plan", PLAN_HEADER, "202601|QR|1", territory=own)
            for at, own in ids
        )
        tables.add("export_files", *plans)
        tables.add(
            "sheet_pulls",
            *(make_pull(at, "x", sheet("a", [1]), own) for at, own in ids),
        )
        for job in (scenario_refresh_stream, sheet_refresh_stream):
            assert job(spark, tables.path, f"{target}/{job.__name__}").count() == 200

    tables.add("dim_aliases")
    land_and_refresh(0, range(200))
    land_and_refresh(1000, range(7, 8))
    written = list(Path(target).glob("*/*/manifests"))
    assert {path.parent.name for path in written} == {"store", "tabs", "states"}
    for path in written:
        added = PublishedTable(spark, str(path.parent)).read(["1"]).collect()
        assert {row.territory_id for row in added} == {7}
        assert manifest(path.parent)["rows_written"] == len(added)


def test_a_stop_before_the_states_are_committed_counts_no_pull_twice(
    spark, tables, target
):
    tables.add(
        "sheet_pulls", make_pull(1, "x", sheet("a", [1])), make_pull(2, "x", "[{")
    )
    with stopped_at_commit(2):
        sheet_refresh_stream(spark, tables.path, target)
    assert_same_rows(
        sheet_refresh_stream(spark, tables.path, target), [(1, "x", 1, 1, 2, 1)]
    )


def test_tabs_survive_late_repeated_and_broken_pulls(spark, tables, target):
    newest = make_pull(2, "x", sheet("a", [1], [2]), day=5)
    broken = make_pull(3, "x", "[{", day=9)
    tables.add("sheet_pulls", newest, broken, make_pull(4, "y", None))
    sheet_refresh_stream(spark, tables.path, target)
    simulate_crash_before_commit(target)
    tables.add("sheet_pulls", make_pull(1, "x", sheet("a", [0]), day=4), broken)
    states = sheet_refresh_stream(spark, tables.path, target)
    assert_same_rows(states, [(1, "x", 2, 2, 3, 1), (1, "y", None, 0, 1, 1)])
    assert [record["pull_id"] for record in read_json_records(f"{target}/tabs")] == [2]
    quarantine = spark.read.parquet(f"{target}/pulls/status=quarantined")
    assert_same_rows(
        quarantine.select("pull_id", "body").distinct(), [(3, "[{"), (4, None)]
    )

    published = manifest(f"{target}/tabs")
    sheet_refresh_stream(spark, tables.path, target)
    assert manifest(f"{target}/tabs") == published


@pytest.mark.parametrize(
    "job, table",
    [(scenario_refresh_stream, "export_files"), (sheet_refresh_stream, "sheet_pulls")],
)
def test_batching_and_arrival_order_do_not_matter(spark, sample, tmp_path, job, table):
    read_table(spark, sample, "dim_aliases").write.parquet(
        f"{tmp_path}/dim_aliases.parquet"
    )
    read_table(spark, sample, table).repartition(3).write.parquet(
        f"{tmp_path}/{table}.parquet"
    )
    result = job(spark, str(tmp_path), files_per_batch=1, max_parts=2)
    assert_meets_spec(result, job.__name__, sample)
