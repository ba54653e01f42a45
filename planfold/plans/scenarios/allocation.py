"""Reconciliation of the channel plan with the separate payment method plan."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planfold.defaults import ACTUAL, PLAN, PLAN_YEAR
from planfold.functions.fitting import fit_row, fit_column_factors, scale_to_total
from planfold.functions.months import in_year
from planfold.functions.numbers import zero_if_null, safe_divide
from planfold.functions.text import is_non_empty
from planfold.operators.reshape import collect_map
from planfold.sources.exports import unpivot_amounts, current_files, data_lines
from planfold.sources.tables import Source, read_table

# Keeps every seed weight positive, so combinations with no actuals can still be allocated volume.
SEED_FLOOR = 0.01


def plan_method_allocation(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR, sweeps: int = 20
) -> DataFrame:
    """Allocate each territory's plan across channels and payment methods to satisfy both plans.

    Iterative proportional fitting is seeded with the company-wide actual method mix per channel.
    Channels are scaled last, so each channel's amounts sum exactly to its plan, while methods
    converge to their planned proportions. A territory's matrix has one cell per channel and method
    regardless of input row count, so it is fitted within a single row, without further shuffles.
    """
    facts = read_table(spark, source, "scenario_facts").where(in_year("yyyymm", year))
    facts = facts.fillna({"channel": ""})
    files = current_files(read_table(spark, source, "export_files"), "plan_method")
    method_plan = unpivot_amounts(data_lines(files, ["pay_method"])).where(
        in_year("yyyymm", year) & is_non_empty("pay_method")
    )
    methods = _collect_targets(_aggregate_targets(method_plan, "pay_method"), "methods")
    channels = _aggregate_targets(facts.where(F.col("scenario") == PLAN), "channel")
    # Each channel has one row per territory. Adaptive query execution broadcasts the mix if it is
    # small enough, and otherwise splits skewed channel partitions across tasks.
    channels = _collect_targets(
        channels.join(_compute_method_mix(facts), "channel", "left"), "channels"
    )
    return _fit_allocation(channels.join(methods, "territory_id"), sweeps)


def _aggregate_targets(df: DataFrame, dimension: str) -> DataFrame:
    target = F.sum("amount").cast("double").alias("target")
    return df.groupBy("territory_id", dimension).agg(target).where("target > 0")


def _compute_method_mix(facts: DataFrame) -> DataFrame:
    """Compute each payment method's share of actual volume per channel, across all territories."""
    share = safe_divide("amount", F.sum("amount").over(Window.partitionBy("channel")))
    return (
        facts.where(
            (F.col("scenario") == ACTUAL)
            & (F.col("amount") > 0)
            & is_non_empty("pay_method")
        )
        .groupBy("channel", "pay_method")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("share", share)
        .groupBy("channel")
        .agg(collect_map("pay_method", "share").alias("mix"))
    )


def _collect_targets(targets: DataFrame, output_column: str) -> DataFrame:
    """Collect each territory's targets into an array of structs named `output_column`."""
    entry = F.struct(
        *(column for column in targets.columns if column != "territory_id")
    )
    return targets.groupBy("territory_id").agg(
        F.collect_list(entry).alias(output_column)
    )


def _fit_allocation(territories: DataFrame, sweeps: int) -> DataFrame:
    def seed(channel: Column, method: Column) -> Column:
        return SEED_FLOOR + zero_if_null(
            F.try_element_at(channel["mix"], method["pay_method"])
        )

    fit_inputs = {
        "rows": F.transform(
            "channels", lambda c: F.transform("methods", lambda m: seed(c, m))
        ),
        "columns": F.transform(
            "methods", lambda m: F.transform("channels", lambda c: seed(c, m))
        ),
        "row_targets": F.col("channels.target"),
        "column_targets": scale_to_total(
            F.col("methods.target"), F.col("channels.target")
        ),
    }
    factors = fit_column_factors(
        **{name: F.col(name) for name in fit_inputs}, sweeps=sweeps
    )
    amounts = fit_row(F.col("row"), F.col("factors"), F.col("planned.target"))
    amounts_by_method = F.map_from_arrays("methods.pay_method", amounts)
    exploded_amounts = F.explode(amounts_by_method).alias("pay_method", "amount")
    return (
        territories.withColumns(fit_inputs)
        .withColumn("factors", factors)
        .select("*", F.inline(F.arrays_zip("channels", "rows")).alias("planned", "row"))
        .select("territory_id", "planned.channel", exploded_amounts)
    )
