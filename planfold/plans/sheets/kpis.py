"""Standard KPIs for any tab, regardless of its metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planfold.defaults import PLAN_YEAR
from planfold.functions.columns import alias_columns
from planfold.functions.months import year_of
from planfold.functions.numbers import change_pct, safe_divide, sum_where
from planfold.functions.text import empty_if_null, index_of
from planfold.operators.periods import lag_months
from planfold.plans.sheets.roles import is_detail, sheet_role_detection
from planfold.sources.sheets import TAB_KEY, repartition_by_pull_size
from planfold.sources.tables import Source, read_pulls


def sheet_kpi_cards(
    spark: SparkSession,
    source: Source,
    *,
    dimension: str = "",
    year: int = PLAN_YEAR,
    tab_scenarios: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute yearly KPI cards for every metric of every current tab, grouped by one dimension.

    Uses `dimension` if the tab has it, otherwise the tab's first dimension. Forecasts and totals
    are excluded, and values without a month are grouped under a null year. Plan and actual are
    each averaged over their own months, while gap and attainment only use pairs that match on
    month and all dimension values. `last_change_pct` compares the latest actual month with the
    previous month. `label_rank` ranks a metric's labels by latest actual month, then by that
    month's actual, both descending.
    """
    metric_key = (*TAB_KEY, "metric_name")
    series_key = (*metric_key, "label")
    dimension_index = F.greatest(index_of("dimension_names", dimension), F.lit(0))
    label = F.upper(empty_if_null(F.get("dimension_values", dimension_index))).alias(
        "label"
    )
    all_labels = F.transform("dimension_values", F.upper).alias("labels")
    sums = {
        name: sum_where("amount", F.col("scenario") == name)
        for name in ("plan", "actual")
    }
    is_paired = F.isnotnull("plan") & F.isnotnull("actual")
    monthly_df = (
        sheet_role_detection(spark, source, year=year, tab_scenarios=tab_scenarios)
        .where(is_detail() & F.col("scenario").isin(*sums))
        .groupBy(*metric_key, label, all_labels, "yyyymm")
        .agg(*alias_columns(sums))
        .groupBy(*series_key, "yyyymm")
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(sum_where(name, is_paired).alias(f"paired_{name}") for name in sums),
        )
    )
    # Parsing and aggregation are already memory-heavy, so sort and rank in separate tasks.
    monthly_df = repartition_by_pull_size(
        monthly_df, metric_key, read_pulls(spark, source)
    ).withColumn(
        "change_pct", change_pct("actual", lag_months("actual", 1, series_key))
    )
    actual_month = F.when(F.col("actual").isNotNull(), F.col("yyyymm"))
    kpi_exprs = {
        "mean_plan": F.avg("plan"),
        "mean_actual": F.avg("actual"),
        "mean_gap": F.avg(F.col("paired_actual") - F.col("paired_plan")),
        "attainment_pct": 100
        * safe_divide(F.sum("paired_actual"), F.sum("paired_plan")),
        "last_month": F.max(actual_month),
        "last_actual": F.max_by("actual", actual_month),
        "last_change_pct": F.max_by("change_pct", actual_month),
    }
    rank_window = Window.partitionBy(*metric_key, "fiscal_year").orderBy(
        F.desc("last_month"), F.desc("last_actual"), "label"
    )
    rank = F.when(F.col("last_actual").isNotNull(), F.row_number().over(rank_window))
    return (
        monthly_df.groupBy(*series_key, year_of("yyyymm").alias("fiscal_year"))
        .agg(*alias_columns(kpi_exprs))
        .withColumn("label_rank", rank)
    )
