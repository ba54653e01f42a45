"""Build the managerial P&L from unit economics, and the statements derived from it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planfold.defaults import PNL_FIRST_DATE, PNL_LAST_DATE
from planfold.functions.labels import line_sort_key
from planfold.functions.numbers import money_sum
from planfold.operators.grouping import rollup_hierarchy
from planfold.operators.lookups import broadcast_if_small
from planfold.plans.pnl.fields import (
    DIMENSIONS,
    apply_splits,
    get_field_names,
    get_mapped_fields,
    aggregate_nonzero_totals,
)
from planfold.plans.pnl.mapping import (
    FIELD_MAP,
    LEVELS,
    LINE_COLUMNS,
    OFF_CUBE_MAP,
    SUMMABLE,
    UNCLASSIFIED_LINE_NO,
    classify_fields,
    classify_off_cube_fields,
    is_class,
    read_mapping,
)
from planfold.sinks.published import PublishedTable
from planfold.sources.tables import Source, read_operations

PNL_COLUMNS = (*DIMENSIONS, "field_name", *LINE_COLUMNS, "note", "amount")
PNL_ORDER = (*DIMENSIONS, "line_no", "field_name")

# Selling and fixed costs that the cube doesn't break down.
OFF_CUBE_FIELDS = (
    "dealer_commission_amt",
    "trade_fair_amt",
    "call_centre_amt",
    "affiliate_site_amt",
    "kiosk_rent_amt",
    "referral_reward_amt",
    "licence_levy_amt",
    "depot_overhead_amt",
    "own_crew_amt",
    "sales_force_amt",
)


def build_managerial_pnl(
    operations: DataFrame,
    mapping: DataFrame,
    also_by: Sequence[str] = (),
    only: DataFrame | None = None,
) -> DataFrame:
    """Return one classified row per combination of dimensions and field with a non-zero sum.

    Pass a subset of the mapping as `only` to read and return just the fields in that subset.
    """
    fields = (
        get_field_names(operations)
        if only is None
        else get_mapped_fields(only, operations)
    )
    totals = aggregate_nonzero_totals(
        apply_splits(operations), (*also_by, *DIMENSIONS), fields
    )
    return classify_fields(totals, mapping).select(*also_by, *PNL_COLUMNS)


def build_off_cube_pnl(operations: DataFrame, mapping: DataFrame) -> DataFrame:
    """Aggregate the off-cube fields into the managerial P&L schema, without applying splits."""
    fields = [name for name in OFF_CUBE_FIELDS if name in operations.columns]
    totals = aggregate_nonzero_totals(operations, DIMENSIONS, fields)
    return classify_off_cube_fields(totals, mapping).select(*PNL_COLUMNS)


def pnl_table(spark: SparkSession, path: str | None) -> PublishedTable:
    return PublishedTable(
        spark, path, divided_by="period_code", gather_parts=True, ordered_by=PNL_ORDER
    )


def pnl_unit_economics(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_date: date = PNL_FIRST_DATE,
    last_date: date = PNL_LAST_DATE,
) -> DataFrame:
    """Publish the wide unit-economics facts as a long managerial P&L, partitioned by period.

    Every metric column is a field, and unmapped fields are assigned to the residual line, so
    the output amounts reconcile to the input total.
    """
    operations = read_operations(spark, source, first_date, last_date)
    pnl = build_managerial_pnl(operations, read_mapping(spark, source, FIELD_MAP))
    return pnl_table(spark, target).replace(pnl).read()


def pnl_off_cube_fields(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_date: date = PNL_FIRST_DATE,
    last_date: date = PNL_LAST_DATE,
) -> DataFrame:
    """Publish the ten cost fields missing from the cube as P&L lines.

    The written table has the same columns as the managerial P&L, so the two can be unioned.
    """
    operations = read_operations(spark, source, first_date, last_date)
    costs = build_off_cube_pnl(operations, read_mapping(spark, source, OFF_CUBE_MAP))
    table = PublishedTable(spark, target, ordered_by=PNL_ORDER).replace(costs)
    return table.read().drop("line_class", "note")


def pnl_statement_lines(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date = PNL_FIRST_DATE,
    last_date: date = PNL_LAST_DATE,
) -> DataFrame:
    """Aggregate the P&L by statement line, with `line_order` giving the presentation order."""
    operations = read_operations(spark, source, first_date, last_date)
    pnl = build_managerial_pnl(operations, read_mapping(spark, source, FIELD_MAP))
    statement_window = Window.partitionBy(*DIMENSIONS).orderBy(line_sort_key("line_no"))
    # Repartition so the aggregation and the window share one shuffle. Groups are small, since a
    # statement has at most one row per field.
    return (
        pnl.repartition(*DIMENSIONS)
        .groupBy(*DIMENSIONS, *LINE_COLUMNS)
        .agg(money_sum().alias("amount"), F.count("*").alias("field_count"))
        .withColumn("line_order", F.dense_rank().over(statement_window))
    )


def pnl_hierarchy_subtotals(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date = PNL_FIRST_DATE,
    last_date: date = PNL_LAST_DATE,
) -> DataFrame:
    """Roll up the summable lines per period and site, from level four to the grand total."""
    operations = read_operations(spark, source, first_date, last_date)
    mapping = read_mapping(spark, source, FIELD_MAP)
    pnl = build_managerial_pnl(
        operations, mapping, only=mapping.where(is_class(SUMMABLE))
    )
    keys = ("period_code", "site_id")
    amount = money_sum().alias("amount")
    leaf_totals = pnl.groupBy(*keys, *LEVELS).agg(amount)
    return rollup_hierarchy(leaf_totals, keys, LEVELS, amount).select(
        *keys, "depth", *LEVELS, "amount"
    )


def pnl_selected_lines(
    spark: SparkSession,
    source: Source,
    *,
    lines: Sequence[str] = ("B.6", "C.9", "D.16.3"),
    first_date: date = PNL_FIRST_DATE,
    last_date: date = PNL_LAST_DATE,
) -> DataFrame:
    """Sum each requested P&L line with its sub-lines, reading only the metric columns needed."""
    operations = read_operations(spark, source, first_date, last_date)
    line_fields = _resolve_line_fields(read_mapping(spark, source, FIELD_MAP), lines)
    fields = get_mapped_fields(line_fields, operations)
    keys = ("period_code", "site_id", "sub_bu")
    return (
        aggregate_nonzero_totals(apply_splits(operations), keys, fields)
        .join(broadcast_if_small(line_fields), "field_name")
        .groupBy("requested_line", *keys)
        .agg(money_sum().alias("amount"))
        .where("amount <> 0")
    )


def _resolve_line_fields(mapping: DataFrame, lines: Sequence[str]) -> DataFrame:
    """Pair each `requested_line` with the summable fields mapped to it or to its sub-lines."""
    line_no = F.concat(F.coalesce("line_no", F.lit(UNCLASSIFIED_LINE_NO)), F.lit("."))
    requested = F.lit(sorted(set(lines))).cast("array<string>")
    matching_lines = F.filter(
        requested, lambda line: line_no.startswith(F.concat(line, F.lit(".")))
    )
    return mapping.where(is_class(SUMMABLE)).select(
        "field_name", F.explode(matching_lines).alias("requested_line")
    )
