from datetime import date

import pytest

from planfold.errors import DataQualityError
from planfold.plans.pnl.operations import operations_table_load
from planfold.plans.pnl.statement import pnl_statement_lines
from planfold.sources.tables import read_table, with_tables
from tests.support.compare import assert_same_rows
from tests.support.outputs import list_data_files, manifest, stopped_at_commit
from tests.support.tables import InputTables, mapped, make_operation

DUPLICATE_OPERATION = make_operation(
    "2025-03-10", "2025-03-31", merchant_fee_amt=1, novel_amt=0, tpv=5
)


@pytest.fixture
def first_load(tables):
    late_arriving = make_operation("2025-03-10", "2026-07-01", sales_tax_amt=-4)
    undated = make_operation(merchant_fee_amt=2) | {"ue_date": None}
    tables.add(
        "unit_economics",
        DUPLICATE_OPERATION,
        late_arriving,
        undated,
        make_operation("2025-04-01", "2025-04-02"),
    )
    return tables


def test_load_is_idempotent_after_interrupted_commit(
    spark, first_load, target, tmp_path
):
    with stopped_at_commit(2):
        operations_table_load(spark, first_load.path, target)
    operations_table_load(spark, first_load.path, target, cut_off=None)
    initial_manifest = manifest(target)
    operations_table_load(spark, first_load.path, target)
    assert manifest(target) == initial_manifest

    second_load = InputTables(tmp_path / "second")
    second_load.add("unit_economics", DUPLICATE_OPERATION)
    assert_same_rows(
        operations_table_load(spark, second_load.path, target),
        [
            (date(2025, 3, 10), 3, 1, 5, -2, 10),
            (date(2025, 4, 1), 1, 0, 0, 0, 0),
            (None, 1, 0, 1, 2, 0),
        ],
    )
    assert initial_manifest["parts"].items() < manifest(target)["parts"].items()
    first_df, second_df = (
        read_table(spark, load.path, "unit_economics")
        for load in (first_load, second_load)
    )
    assert_same_rows(
        read_table(spark, {"unit_economics": target}, "unit_economics"),
        first_df.union(second_df),
    )

    second_load.add("unit_economics", DUPLICATE_OPERATION)
    with pytest.raises(DataQualityError, match="other rows"):
        operations_table_load(spark, second_load.path, target)


def test_single_month_pnl_prunes_other_partitions(spark, first_load, target):
    first_load.add(
        "pnl_mapping", mapped("merchant_fee_amt", "A.1"), mapped("sales_tax_amt", "B.6")
    )
    operations_table_load(spark, first_load.path, target, load="first")
    for file in list_data_files(target):
        if "part=202503" not in str(file):
            file.write_text("ruined for the test")
    source = with_tables(first_load.path, unit_economics=target)
    march = {"first_date": date(2025, 3, 1), "last_date": date(2025, 3, 31)}
    lines = pnl_statement_lines(spark, source, **march)
    assert_same_rows(lines.select("line_no", "amount"), [("A.1", 1), ("B.6", -4)])
