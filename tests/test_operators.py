import random

import pytest
from pyspark.sql import functions as F

from planfold.errors import DataQualityError
from planfold.operators import lookups
from planfold.operators.components import connected_components
from planfold.operators.grouping import rollup_hierarchy
from planfold.operators.lookups import AliasLookup, broadcast_if_small
from planfold.operators.periods import lag_months
from planfold.operators.ranking import (
    get_latest_records,
    top_n_overall,
    prune_superseded,
)
from planfold.operators.reshape import densify
from planfold.operators.sparse import aggregate_sparse, unpivot_sparse
from planfold.operators.spreading import estimate_latest_text_bytes, repartition_by_size
from planfold.sources.exports import current_files
from planfold.sources.sheets import current_sheets
from planfold.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.outputs import get_physical_plan
from tests.support.tables import alias


def test_sparse_unpivot_keeps_every_cell_across_scans(spark):
    metrics = [f"m {number}" for number in range(100)]
    types = [
        "decimal(28,6)" if number % 7 == 0 else "decimal(18,2)" for number in range(100)
    ]
    df = spark.range(3).selectExpr(
        "id",
        *(
            f"CAST(IF({n} % 3 = id, {n}, NULL) AS {types[n]}) AS `m {n}`"
            for n in range(100)
        ),
    )
    assert_same_rows(
        unpivot_sparse(df, ["id"], metrics), [(f"m {n}", n % 3, n) for n in range(100)]
    )
    assert_same_rows(
        aggregate_sparse(df.union(df), [], metrics, F.sum("amount")),
        [(f"m {n}", 2 * n) for n in range(100)],
    )


def test_densify_fills_gaps_and_keeps_keys_with_only_out_of_range_rows(spark):
    df = spark.sql(
        "FROM VALUES ('a', 1, 5), (NULL, 2, 6), ('c', 9, 7) t(key, month, value)"
    )
    gaps = [("a", 2, None), (None, 1, None), ("c", 1, None), ("c", 2, None)]
    assert_same_rows(
        densify(df, ["key"], {"month": [1, 2]}), [("a", 1, 5), (None, 2, 6), *gaps]
    )


def test_lag_months_offsets_by_calendar_month_not_by_row(spark):
    df = spark.sql(
        "FROM VALUES (1, 202512, 1), (1, 202601, 2), (1, 202603, 3) t(k, yyyymm, v)"
    )
    lagged_df = df.select("yyyymm", lag_months("v", 1, ["k"]))
    assert_same_rows(lagged_df, [(202512, None), (202601, 1), (202603, None)])


def test_rollup_depth_distinguishes_null_level_from_subtotal(spark):
    df = spark.sql("FROM VALUES (1, 'a', 1), (1, NULL, 2) t(k, level, v)")
    totals = rollup_hierarchy(df, ["k"], ["level"], F.sum("v"))
    assert_same_rows(totals, [(1, None, 0, 3), (1, None, 1, 2), (1, "a", 1, 1)])


def test_get_latest_records_breaks_ties_and_prunes_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr(
        "id > 0 k", "id % 3 day", "id % 10 id"
    )
    latest_df = get_latest_records(df, ["k"], ["day", "id"])
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)
    assert_same_rows(latest_df, [(True, 2, 9), (False, 0, 0)])


@pytest.mark.parametrize("count, of_a", [(1, [3]), (2, [2, 3])])
def test_falls_back_to_older_deliveries_only_when_newer_one_is_invalid(
    spark, count, of_a
):
    bodies = {
        "a": ["never tried", "good", "good"],
        "b": ["good", "good", "bad"],
        "c": ["bad"],
    }
    rows = [
        (key, version, body)
        for key in bodies
        for version, body in enumerate(bodies[key], 1)
    ]
    is_valid = F.expr(
        "IF(body = 'never tried', raise_error('a superseded body'), body = 'good')"
    )
    deliveries = spark.createDataFrame(rows, "key string, at int, body string")
    retained_df = prune_superseded(deliveries, ["key"], ["at"], is_valid, count)
    assert_same_rows(
        retained_df.drop("body"),
        [("b", 1), ("b", 2), *(("a", version) for version in of_a)],
    )


@pytest.mark.parametrize("limit", [0, 64 * 1024])
@pytest.mark.parametrize(
    "table, current, id_column",
    [
        ("export_files", current_files, "export_id"),
        ("sheet_pulls", current_sheets, "pull_id"),
    ],
)
def test_current_deliveries_are_independent_of_history_size(
    spark, sample, monkeypatch, limit, table, current, id_column
):
    deliveries = read_table(spark, sample, table)
    assert lookups.is_small(deliveries)
    expected = current(deliveries).select(id_column).collect()
    assert 0 < len(expected) < deliveries.count()
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", limit)
    assert not lookups.is_small(deliveries)
    assert_same_rows(current(deliveries).select(id_column), expected)


def test_latest_text_size_estimate_does_not_grow_with_history(spark):
    rows = "('a', 'xx'), ('a', 'xxx'), ('b', 'é'), ('c', NULL)"
    deliveries = spark.sql(f"FROM VALUES {rows} t(key, body)")
    assert estimate_latest_text_bytes(deliveries, ["key"]) == 5
    assert estimate_latest_text_bytes(deliveries.limit(0), ["key"]) == 0


@pytest.mark.parametrize(
    "setting", ["shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"]
)
def test_repartition_by_size_is_not_coalesced_when_count_matches_prior_shuffle(
    spark, as_if_large, setting
):
    session = spark.newSession()
    session.conf.set(f"spark.sql.{setting}", 20)
    latest_df = get_latest_records(
        session.range(400).selectExpr("id", "id % 200 AS key"), ["key"], ["id"]
    )
    sums = (
        repartition_by_size(latest_df, ["key"], size=200, per_task=10)
        .groupBy("key")
        .sum("id")
    )
    assert sums.rdd.getNumPartitions() == 21
    assert_same_rows(sums, [(key, key + 200) for key in range(200)])


def test_repartition_by_size_scales_to_default_parallelism_unless_input_is_small(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 30)
    assert (
        repartition_by_size(
            spark.range(200), ["id"], size=200, per_task=10
        ).rdd.getNumPartitions()
        == 30
    )
    assert (
        repartition_by_size(
            spark.range(200), ["id"], size=200, per_task=200
        ).rdd.getNumPartitions()
        == 1
    )


def test_top_n_overall_breaks_ties_by_name(spark):
    df = spark.sql(
        "FROM VALUES ('d', 5), ('b', 5), ('c', 5), ('z', 9), ('a', 1) t(name, size)"
    )
    top_df = top_n_overall(df, "size", "name", 3, rank="place")
    assert_same_rows(top_df, [("z", 9, 1), ("b", 5, 2), ("c", 5, 3)])


@pytest.mark.parametrize("size", [0, 300])
def test_alias_lookup_rejects_duplicate_aliases_at_any_size(spark, tables, size):
    raw_values = ["twice", "twice", *map(str, range(size))]
    tables.add(
        "dim_aliases",
        *(alias("v", "product", raw_value, "X") for raw_value in raw_values),
    )
    with pytest.raises(DataQualityError, match="product/twice"):
        AliasLookup(read_table(spark, tables.path, "dim_aliases"), "v")


def test_alias_lookup_is_not_transitive(spark, tables):
    tables.add(
        "dim_aliases",
        alias("v", "product", "A", "B"),
        alias("v", "product", "B", "C"),
        alias("v", "channel", "A", ""),
        alias("w", "product", "X", "wrong"),
    )
    lookup = AliasLookup(read_table(spark, tables.path, "dim_aliases"), "v")
    df = spark.sql(
        "SELECT v product, v channel, v bu FROM VALUES ('A'), ('X'), (NULL) t(v)"
    )
    assert_same_rows(
        lookup.translate(df, "product", channel="other", bu=None),
        [("B", "", None), ("X", "other", None), (None, "other", None)],
    )


def test_broadcasts_only_lookups_of_known_small_size(spark, sample, monkeypatch):
    mapping = read_table(spark, sample, "pnl_mapping")
    unknown_size_df = spark.range(5)
    assert broadcast_if_small(mapping) is not mapping
    assert broadcast_if_small(unknown_size_df) is unknown_size_df
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 100)
    assert broadcast_if_small(mapping) is mapping


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(7)
    chain = rng.sample(range(1000, 4000), 3000)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 430)),
        (900, 900),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    groups = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    components = connected_components(spark.createDataFrame(edges * 2, "a int, b int"))
    assert_same_rows(components, [(node, min(group)) for node, group in groups.items()])
