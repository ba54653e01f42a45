import csv

import pytest

from planfold.plans.headcount.reports import (
    headcount_flat_export,
    headcount_kpi_report,
    headcount_top_channels,
)
from planfold.plans.headcount.sheet import headcount_vector_build
from tests.support.compare import assert_meets_spec, assert_same_rows
from tests.support.outputs import read_text_lines
from tests.support.tables import make_pull, sheet


@pytest.fixture
def posts(tables):
    position = {"territory_id": 1, "channel": "WEB", "job_title": 'Técnico, "sênior" '}
    tables.add(
        "headcount_vectors",
        position | {"fiscal_year": 2025, "actual_heads": [2] + [None] * 10 + [4, 99]},
        position | {"fiscal_year": 2026, "actual_heads": [3], "plan_heads": [2]},
        position | {"fiscal_year": 2026, "channel": None, "actual_heads": [50]},
    )
    return tables.path


def test_kpi_report_matches_spec_and_narrative_includes_metrics(spark, sample):
    report = headcount_kpi_report(spark, sample)
    assert_meets_spec(report.drop("narrative"), "headcount_kpi_figures", sample)
    for row in report.collect():
        expected_values = (row.yyyymm // 100, row.actual_heads, "attainment", row.trend)
        assert all(str(value) in row.narrative for value in expected_values)


def test_january_is_compared_with_prior_december_for_selected_channel(spark, posts):
    january = (
        headcount_kpi_report(spark, posts, channel="WEB")
        .where("yyyymm = 202601")
        .first()
    )
    assert january[2:11] == (3, 2, 1.5, -1, -0.25, 1, 0.5, True, "retraction")
    assert "150.0%" in january.narrative


def test_export_preserves_commas_quotes_and_accents(spark, posts, target):
    headcount_flat_export(spark, posts, target, year=2025, month=12)
    assert list(csv.reader(read_text_lines(target))) == [
        [
            "territory_id",
            "channel",
            "sub_bu",
            "job_title",
            "actual_heads",
            "plan_heads",
        ],
        ["1", "WEB", "", 'Técnico, "sênior" ', "4", "0"],
    ]
    with pytest.raises(ValueError, match="1 to 12"):
        headcount_flat_export(spark, posts, month=13)


def test_reports_accept_vectors_built_from_sheets(spark, tables):
    header = ["Cenário", "Cargo", "CANAL 1", "fev./26"]
    rows = (
        ["Meta", "Rep", "WEB", 4],
        ["CENÁRIO", *header[1:]],
        ["", "Rep", "WEB", "2,5"],
    )
    tables.add(
        "sheet_pulls", make_pull(1, "headcount_2026", sheet("abcd", header, *rows))
    )
    vectors = headcount_vector_build(spark, tables.path)
    report = headcount_top_channels(spark, {"headcount_vectors": vectors})
    assert_same_rows(report.where("plan_heads > 0"), [(1, 202602, 1, "WEB", 3, 4)])
