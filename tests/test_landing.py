"""Tests for reading exports and sheet pulls from raw landing files, using synthetic data."""

import os
from pathlib import Path

from planfold.plans.scenarios.store import scenario_store_build
from planfold.streaming.sheet_refresh import sheet_refresh_stream
from tests.support.compare import assert_same_rows
from tests.support.tables import sheet


def write_landing_file(source: str, path: str, text: str, second: int) -> None:
    file = Path(source, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(text.encode("utf-8"))
    os.utime(file, (1.7e9 + second,) * 2)


def test_loads_latest_export_file(spark, tables):
    tables.add("dim_aliases")
    template = "\ufeffMES\tPRODUTO\tTPV_PLANO\r\n202601\tCartão\t{}\r\n"
    write_landing_file(
        tables.path, "export_files/7/plan/new plan.tsv", template.format(2), second=2
    )
    write_landing_file(
        tables.path, "export_files/7/plan/old.tsv", template.format(1), second=1
    )
    store = scenario_store_build(spark, tables.path)
    assert_same_rows(
        store.select("territory_id", "product", "amount"), [(7, "Cartão", 2)]
    )


def test_streams_sheet_pull_files(spark, tables, target):
    write_landing_file(
        tables.path, "sheet_pulls/7/stock/first.json", sheet("a", [1]), second=1
    )
    sheet_refresh_stream(spark, tables.path, target)
    write_landing_file(
        tables.path, "sheet_pulls/7/stock/second.json", sheet("a", [1], [2]), second=2
    )
    states = sheet_refresh_stream(spark, tables.path, target)
    assert_same_rows(states.drop("pull_id"), [(7, "stock", 2, 2, 0)])
