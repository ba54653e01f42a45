import pytest

from planfold.plans.ledger.extracts import (
    ledger_collapse_audit,
    ledger_monthly_publish,
    ledger_version_extract,
)
from tests.support.compare import assert_same_rows
from tests.support.outputs import read_json_records, manifest, read_text_lines

POSTING = {
    "yyyymm": 202513,
    "scenario": "Plan",
    "currency": "Local",
    "country": "Brasil",
}


@pytest.fixture
def ledger(tables):
    tables.add(
        "version_ledger",
        POSTING | {"cost_centre": "one", "pyl0": "Serviços", "amount": 0.1},
        POSTING | {"cost_centre": "two", "pyl0": "Serviços", "amount": 0.1},
        POSTING | {"pyl0": "Taxas", "amount": 0.1},
        *(
            POSTING | {"amount": amount}
            for amount in (float("nan"), None, 0.0, float("inf"))
        ),
        POSTING | {"country": "BRASIL", "amount": 5.0},
    )
    return tables.path


def test_extract_writes_valid_json_with_manifest(spark, ledger, target):
    extract = ledger_version_extract(spark, ledger, target)
    assert_same_rows(
        extract.select("amount"), [(0.1,), (0.1,), (None,), (0.0,), (float("inf"),)]
    )
    assert manifest(target)["row_count"] == len(read_json_records(target)) == 5
    assert manifest(target)["last_updated"]
    assert any("Serviços" in line for line in read_text_lines(target))


def test_publish_keeps_null_fields_and_zero_fills_amounts_after_deduplication(
    spark, ledger, target
):
    ledger_monthly_publish(spark, ledger, target)
    records = read_json_records(target)
    assert [record["amount"] for record in records].count(0) == 2
    assert all(
        record["quarter_name"] is None and "pyl0" not in record for record in records
    )


def test_audit_reports_deduplication_losses(spark, ledger):
    audit = ledger_collapse_audit(spark, ledger).first()
    assert [float(metric) for metric in audit[2:]] == [7, 0.3, 5, 0.2, 4, 0.1]
