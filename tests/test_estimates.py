"""Validate sketches and models against exact results, brute force or held-out data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from planfold.plans.pnl.suggestion import pnl_line_suggestion
from planfold.plans.revenue.realised import fee_revenue_model, take_rate_percentiles
from planfold.plans.sales.sellers import active_sellers_approx
from planfold.plans.scenarios.allocation import plan_method_allocation
from planfold.sources.tables import read_table
from planfold.sql_specs import build_spec_sql
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import make_export, make_fact, mapped, make_operation


def test_approx_seller_counts_are_within_tolerance_at_every_grain(spark, sample):
    _, exact = run_sql(
        sample,
        """
        SELECT if(grouping(m) = 0, 'month', 'year') || if(grouping(site_id) = 0, '_site', ''),
               y, m, site_id, count(*), count(DISTINCT seller_id)
        FROM (SELECT *, year(ue_date) y, y * 100 + month(ue_date) m FROM unit_economics)
        WHERE seller_id IS NOT NULL AND y IS NOT NULL AND tpv > 0
        GROUP BY y, CUBE (m, site_id)""",
    )
    estimates = {
        row[:5]: row.sellers for row in active_sellers_approx(spark, sample).collect()
    }
    assert estimates == {
        row[:5]: pytest.approx(row[5], rel=0.05, abs=2) for row in exact
    }


def test_approx_seller_counts_handle_high_cardinality_and_skew(spark):
    operations = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS seller_id",
        "DATE '2025-01-01' AS ue_date",
        "string(NULL) AS site_id",
        "1 AS tpv",
    )
    estimates = active_sellers_approx(spark, {"unit_economics": operations}).collect()
    assert [row.sellers for row in estimates] == [pytest.approx(200_001, rel=0.05)] * 4


def test_percentile_rank_error_is_within_one_percent(spark, sample):
    _, exact = run_sql(
        sample,
        """
        SELECT site_id, product, list_sort(list(merchant_fee_amt::DOUBLE / tpv))
        FROM unit_economics WHERE tpv > 0 AND merchant_fee_amt IS NOT NULL GROUP BY ALL""",
    )
    estimates = {row[:2]: row for row in take_rate_percentiles(spark, sample).collect()}
    assert len(estimates) == len(exact)
    for site, product, rates in exact:
        row, count = estimates[site, product], len(rates)
        assert row.row_count == count
        for name, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
            lower_bound = rates[max(math.floor((quantile - 0.01) * count), 1) - 1]
            upper_bound = rates[min(math.ceil((quantile + 0.01) * count), count - 1)]
            assert lower_bound - 1e-12 <= row[name] <= upper_bound + 1e-12


def test_fee_model_outperforms_flat_rate_baseline_on_held_out_year(spark, sample):
    rows = fee_revenue_model(spark, sample).collect()

    def sum_absolute_errors(column: str) -> float:
        return sum(abs(row[column] - float(row.actual_fee)) for row in rows)

    assert sum_absolute_errors("predicted_fee") < 0.3 * sum_absolute_errors(
        "baseline_fee"
    )


def test_fee_model_ignores_held_out_fees_and_handles_unseen_categories(spark, tables):
    held_out = [("S1", "QR", 1), ("S1", "new", 500), (None, "QR", -3), ("new", None, 0)]
    tables.add(
        "unit_economics",
        *(
            make_operation(
                "2026-01-01",
                site_id=site,
                product=product,
                tpv=50,
                merchant_fee_amt=fee,
            )
            for site, product, fee in held_out
        ),
    )
    untrained = fee_revenue_model(spark, tables.path)
    assert_same_rows(
        untrained.select("baseline_fee", "predicted_fee"), [(None, 0.0)] * 4
    )

    tables.add(
        "unit_economics",
        make_operation(site_id="S1", product="QR", tpv=100, merchant_fee_amt=4),
    )
    trained = fee_revenue_model(spark, tables.path)
    assert_same_rows(trained.select("baseline_fee", "predicted_fee"), [(2.0, 2.0)] * 4)


def brute_force_fit(source_dir: str) -> list[tuple]:
    def query_positive_sums(
        keys: str, relation: str, condition: str
    ) -> dict[object, dict[str, float]]:
        query = f"""SELECT {keys}, sum(amount)::DOUBLE FROM {relation}
            WHERE yyyymm BETWEEN 202601 AND 202612 AND {condition}
            GROUP BY ALL HAVING sum(amount) > 0"""
        sums = {}
        for outer_key, inner_key, total in run_sql(source_dir, query)[1]:
            sums.setdefault(outer_key, {})[inner_key] = total
        return sums

    channel_expr = "coalesce(channel, '')"
    cells_subquery = f"({build_spec_sql('export_cells')})"
    channels = query_positive_sums(
        f"territory_id, {channel_expr}", "scenario_facts", "scenario = 'PLANO'"
    )
    method_filter = "feed = 'plan_method' AND cell['MOP'] <> ''"
    methods = query_positive_sums(
        "territory_id, cell['MOP']", cells_subquery, method_filter
    )
    actuals_filter = "scenario = 'ACTUAL' AND amount > 0 AND pay_method <> ''"
    actuals = query_positive_sums(
        f"{channel_expr}, pay_method", "scenario_facts", actuals_filter
    )

    fitted = []
    for territory in channels.keys() & methods.keys():
        channel_totals, method_totals = channels[territory], methods[territory]
        mixes = [actuals.get(channel, {}) for channel in channel_totals]
        matrix = 0.01 + np.array(
            [
                [
                    mix.get(method, 0) / (sum(mix.values()) or 1)
                    for method in method_totals
                ]
                for mix in mixes
            ]
        )
        row_targets = np.array([*channel_totals.values()])
        column_targets = np.array([*method_totals.values()])
        column_targets *= row_targets.sum() / column_targets.sum()
        for _ in range(20):
            matrix *= column_targets / matrix.sum(axis=0)
            matrix *= (row_targets / matrix.sum(axis=1))[:, None]
        for channel, amounts in zip(channel_totals, matrix.tolist()):
            fitted += [
                (territory, channel, *cell) for cell in zip(method_totals, amounts)
            ]
    return fitted


def test_allocation_matches_brute_force_fit(spark, sample):
    assert_same_rows(plan_method_allocation(spark, sample), brute_force_fit(sample))


def test_allocation_skips_keys_without_positive_target(spark, tables):
    tables.add(
        "scenario_facts",
        make_fact("PLANO", 202601, 30, channel=None),
        make_fact("PLANO", 202602, 70, channel="WEB"),
        make_fact("PLANO", 202602, -1, channel="negative"),
        make_fact("PLANO", 202602, 5, territory=2, channel="without a plan by method"),
        make_fact("ACTUAL", 202601, 9, territory=3, channel="WEB", pay_method="A"),
    )
    lines = (
        "202601|A|1.000.000",
        "202601|B|1.000.000",
        "202601||5",
        "202601|C|0",
        "202512|D|5",
    )
    tables.add(
        "export_files", make_export(1, "plan_method", "MES|MOP|SUM de TPV", *lines)
    )
    allocation = plan_method_allocation(spark, tables.path).collect()
    assert_same_rows(allocation, brute_force_fit(tables.path))
    assert len(allocation) == 4
    assert sum(row.amount for row in allocation if row.channel == "") == pytest.approx(
        30
    )


def test_suggests_correct_line_for_held_out_fields(spark, sample):
    mapping = read_table(spark, sample, "pnl_mapping")
    is_held_out = F.expr(
        "crc32(field_name) % 5 = 0 AND line_class = 'PYL' AND map_name <> 'OFF_CUBE'"
    )
    source = {
        name: read_table(spark, sample, name) for name in ("unit_economics", "pnl_cube")
    }
    suggestions = pnl_line_suggestion(
        spark, source | {"pnl_mapping": mapping.where(~is_held_out)}
    )
    by_field = {row.field_name: row for row in suggestions.collect()}
    hits = [
        by_field[row.field_name].suggested_line_no == row.line_no
        for row in mapping.where(is_held_out).collect()
        if row.field_name in by_field
    ]
    assert len(hits) > 30 and sum(hits) / len(hits) > 0.8
    assert all(row.score is None or 0 < row.score <= 1 for row in by_field.values())
    assert by_field["dispute_handling_amt"].suggested_line_no.startswith("C.9.")
    assert by_field["MERCHANT_FEE"].suggested_line_name == "Merchant fee"
    assert by_field["instant_payout_cost_amt"].suggested_line_name != "Payout fee"


def test_value_features_disambiguate_similar_names_but_do_not_match_alone(
    spark, tables
):
    tables.add(
        "pnl_mapping", mapped("sales_force_amt", "A.1"), mapped("sales_tax_amt", "B.6")
    )
    tables.add(
        "unit_economics",
        make_operation(sales_force_amt=90, sales_tax_amt=-2, novel_amt=-3),
    )
    amounts = {"SALES_LEVY": -3, None: 1, "42": None}
    tables.add(
        "pnl_cube", *({"pnl_slug": slug, "amount": amounts[slug]} for slug in amounts)
    )
    by_field = {
        row.field_name: row for row in pnl_line_suggestion(spark, tables.path).collect()
    }
    assert by_field["SALES_LEVY"].suggested_line_no == "B.6"
    assert by_field["SALES_LEVY"].evidence == "sign cost, word sales"
    assert (
        by_field["novel_amt"].suggested_line_no
        is by_field["42"].suggested_line_no
        is None
    )
