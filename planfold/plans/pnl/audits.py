"""Data quality checks on the P&L inputs: mapping coverage, placeholder totals and split metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planfold.defaults import PNL_FIRST_DATE, PNL_FIRST_MONTH, PNL_LAST_DATE
from planfold.errors import DataQualityError
from planfold.functions.columns import first_match
from planfold.functions.numbers import money_sum, money_total, zero_if_null
from planfold.operators.reshape import union_all
from planfold.operators.sparse import aggregate_sparse
from planfold.plans.pnl.cube import read_cube, aggregate_by_slug
from planfold.plans.pnl.fields import (
    DEVICE_SALES,
    apply_splits,
    build_field_names_df,
    get_field_names,
)
from planfold.plans.pnl.mapping import CONTROL, CUBE_MAP, FIELD_MAP, read_mapping
from planfold.sources.tables import METRIC_SUFFIX, Source, read_operations, read_table
from planfold.storage import checkpoint


def pnl_mapping_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report mapped and unmapped fields and categories, along with unused mapping rows.

    Fails if a mapping has duplicate fields, or if the report doesn't reconcile with the source
    column totals, which are computed independently, without splits or unpivoting.
    """
    mapping = read_mapping(spark, source, FIELD_MAP, CUBE_MAP)
    operations, cube = (
        read_table(spark, source, name) for name in ("unit_economics", "pnl_cube")
    )
    field_totals = checkpoint(_aggregate_source_fields(operations, cube))
    in_source = F.col("value_count").isNotNull()
    in_mapping = F.col("line_class").isNotNull()
    status = first_match(
        [(in_source & in_mapping, "mapped"), (in_source, "unmapped")], "unused"
    )
    coverage = field_totals.join(mapping, ["map_name", "field_name"], "full").select(
        "map_name",
        "field_name",
        status.alias("status"),
        "line_class",
        zero_if_null("value_count").alias("value_count"),
        zero_if_null("amount").alias("amount"),
    )
    _validate_totals_match(_aggregate_source_totals(operations, cube), coverage)
    return coverage


def _validate_totals_match(expected: DataFrame, actual: DataFrame) -> None:
    """Raise DataQualityError unless value counts and amounts match for every `map_name`."""
    negated = actual.select("map_name", -F.col("value_count"), -F.col("amount"))
    differences = (
        expected.select("map_name", "value_count", "amount")
        .union(negated)
        .groupBy("map_name")
        .agg(F.sum("value_count").alias("value_count"), money_total().alias("amount"))
    )
    if mismatch := differences.where("value_count <> 0 OR amount <> 0").first():
        raise DataQualityError(
            f"the {mismatch.map_name} report misses its source by {mismatch.value_count} values"
            f" and an amount of {mismatch.amount}"
        )


def _aggregate_source_totals(operations: DataFrame, cube: DataFrame) -> DataFrame:
    """Return the non-null count and the sum of each monetary column in the sources."""

    def summarise(df: DataFrame, map_name: str, columns: list[str]) -> DataFrame:
        agg_exprs = (
            F.struct(
                F.count(name).alias("value_count"), money_total(name).alias("amount")
            )
            for name in columns
        )
        totals = df.agg(F.array(*agg_exprs).alias("totals"))
        return totals.select(F.lit(map_name).alias("map_name"), F.inline("totals"))

    metrics = [name for name in operations.columns if name.endswith(METRIC_SUFFIX)]
    return summarise(operations, FIELD_MAP, metrics).union(
        summarise(cube, CUBE_MAP, ["amount"])
    )


def _aggregate_source_fields(operations: DataFrame, cube: DataFrame) -> DataFrame:
    """Count and sum every field and category, including all-null columns."""
    agg_exprs = (money_sum().alias("amount"), F.count("amount").alias("value_count"))
    totals = aggregate_sparse(
        apply_splits(operations), [], get_field_names(operations), *agg_exprs
    )
    field_totals = union_all([totals, build_field_names_df(operations)])
    slug_totals = cube.groupBy(F.col("pnl_slug").alias("field_name")).agg(*agg_exprs)
    return (
        field_totals.withColumn("map_name", F.lit(FIELD_MAP))
        .unionByName(slug_totals.withColumn("map_name", F.lit(CUBE_MAP)))
        .groupBy("map_name", "field_name")
        .agg(
            zero_if_null(F.sum("value_count")).alias("value_count"),
            money_total().alias("amount"),
        )
    )


def pnl_equal_totals(
    spark: SparkSession, source: Source, *, first_month: int = PNL_FIRST_MONTH
) -> DataFrame:
    """Flag likely placeholders: categories whose total equals a control margin to the cent."""
    cube = read_cube(spark, source, first_month).dropna(subset="pnl_slug")
    totals = aggregate_by_slug(cube, read_mapping(spark, source, CUBE_MAP), ["sub_bu"])
    is_control = F.col("line_class").eqNullSafe(CONTROL)
    # The list size is bounded by the small number of control margins in the mapping.
    control_slugs = F.collect_list(F.when(is_control, F.col("pnl_slug")))
    return (
        totals.where("amount <> 0")
        .withColumn(
            "controls", control_slugs.over(Window.partitionBy("sub_bu", "amount"))
        )
        .where(~is_control)
        .select(
            "sub_bu", "pnl_slug", F.explode("controls").alias("control_slug"), "amount"
        )
    )


def pnl_split_audit(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date = PNL_FIRST_DATE,
    last_date: date = PNL_LAST_DATE,
) -> DataFrame:
    """Break down the split metrics by segment: device sales, other and unassigned."""
    operations = read_operations(spark, source, first_date, last_date)
    keys = ["period_code", "site_id"]
    metrics = list(DEVICE_SALES.metrics)
    is_device = DEVICE_SALES.applies()
    is_unassigned = F.col("volume_segment").isNull()
    return (
        operations.groupBy(*keys, "volume_segment")
        .agg(*(money_sum(name).alias(name) for name in metrics))
        .unpivot([*keys, "volume_segment"], metrics, "field_name", "amount")
        .groupBy(*keys, "field_name")
        .agg(
            money_total(where=is_device).alias("device_amount"),
            money_total(where=~is_device & ~is_unassigned).alias("other_amount"),
            money_total(where=is_unassigned).alias("unassigned_amount"),
            money_total().alias("total_amount"),
        )
    )
