"""Infer the margin at which each residual field is included in the source's control totals."""

from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import PNL_FIRST_DATE, PNL_LAST_DATE
from planfold.functions.columns import literal_column
from planfold.functions.numbers import (
    MONEY_TYPE,
    to_money,
    money_sum,
    zero_if_null,
    sum_where,
)
from planfold.plans.pnl.fields import apply_splits, build_field_names_df
from planfold.plans.pnl.mapping import (
    CONTROL,
    FIELD_MAP,
    RESIDUAL,
    SUMMABLE,
    classify_fields,
    read_mapping,
)
from planfold.plans.pnl.reconcile import MARGINS
from planfold.sources.tables import Source, read_operations

MARGIN_CANDIDATES = (*MARGINS, "none")


def pnl_residual_margins(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date = PNL_FIRST_DATE,
    last_date: date = PNL_LAST_DATE,
) -> DataFrame:
    """Infer the first margin whose control total includes each residual field, by plurality vote.

    Only operations with exactly one non-zero residual field count as evidence. Such an operation
    votes for a margin if its control totals match its line totals before that margin and exceed
    them by exactly the field's value from that margin on. It votes for 'none' if they match at
    every margin. Ties go to the earlier margin.
    """
    operations = read_operations(spark, source, first_date, last_date)
    mapping = read_mapping(spark, source, FIELD_MAP)
    # Safe to collect: one row per metric column.
    fields = classify_fields(build_field_names_df(operations), mapping).collect()
    residual_structs = [
        F.when(F.col(name) != 0, F.struct(F.lit(name), to_money(name)))
        for name in (
            field.field_name for field in fields if field.line_class == RESIDUAL
        )
    ]
    residuals = F.array(*residual_structs).cast(
        f"array<struct<field_name: string, amount: {MONEY_TYPE}>>"
    )
    is_evidence = F.col("is_evidence")
    vote_key = F.when(
        F.isnotnull("choice"), F.struct("rows", (-F.col("choice")).alias("earliness"))
    )
    return (
        apply_splits(operations)
        .withColumn("residuals", F.array_compact(residuals))
        .withColumn("is_evidence", F.size("residuals") == 1)
        .withColumn("steps", F.when(is_evidence, _unexplained_margin_deltas(fields)))
        .select("is_evidence", "steps", F.inline("residuals"))
        .groupBy("field_name", "is_evidence", _candidate_index().alias("choice"))
        .agg(F.count("*").alias("rows"), money_sum().alias("amount"))
        .groupBy("field_name")
        .agg(
            F.sum("rows").alias("value_rows"),
            money_sum().alias("amount"),
            zero_if_null(sum_where("rows", is_evidence)).alias("evidence_rows"),
            F.get(
                literal_column(MARGIN_CANDIDATES), -F.max(vote_key)["earliness"]
            ).alias("margin"),
            zero_if_null(F.max(vote_key)["rows"]).alias("margin_votes"),
        )
    )


def _unexplained_margin_deltas(fields: list[Row]) -> Column:
    """Return, for each margin, the change in the control total minus the margin's own lines.

    The cumulative sum of these deltas is the difference between each control total and the sum
    of all lines up to it.
    """

    def build_sum_sql(selected_fields: list[Row]) -> str:
        return (
            " + ".join(
                f"coalesce(`{field.field_name}`, 0)" for field in selected_fields
            )
            or "0"
        )

    deltas, previous_control = [], "0"
    for margin in MARGINS:
        control = build_sum_sql(
            [f for f in fields if (f.line_class, f.line_no) == (CONTROL, f"{margin}.")]
        )
        lines = build_sum_sql(
            [f for f in fields if f.line_class == SUMMABLE and f.n1.startswith(margin)]
        )
        deltas.append(
            to_money(F.expr(f"({control}) - ({previous_control}) - ({lines})"))
        )
        previous_control = control
    return F.array(*deltas)


def _candidate_index() -> Column:
    """Return the index in `MARGIN_CANDIDATES` that a row votes for, or null if inconclusive.

    A row votes for a margin if that margin has the only non-zero delta and the delta equals the
    field's value. It votes for 'none' if all deltas are zero.
    """
    nonzero_deltas = F.array_remove("steps", to_money(F.lit(0)))
    margin_index = F.array_position("steps", F.col("amount")).cast("int") - 1
    return F.when(nonzero_deltas == F.array("amount"), margin_index).when(
        F.size(nonzero_deltas) == 0, len(MARGINS)
    )
