"""End-to-end cube pipeline: build the documents, refresh a forecast and reconcile every grain."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planfold.defaults import LAST_CLOSED_MONTH, PLAN_YEAR
from planfold.functions.columns import first_match
from planfold.functions.numbers import MONEY_TYPE, zero_if_null
from planfold.operators.spreading import repartition_by_size
from planfold.plans.cubes.build import cube_scenario_refresh, scenario_cube_build
from planfold.plans.cubes.cells import cube_months
from planfold.sources.documents import GRAINS, SERIES_KEY, parse_document_series
from planfold.sources.tables import Source, read_table
from planfold.storage import output_folder, get_input_size_bytes

# Maps each two-dimension grain to the grain of its first dimension.
PARENT_GRAINS = {
    grain: parent
    for grain, dimensions in GRAINS.items()
    for parent in GRAINS
    if len(dimensions) == 2 and GRAINS[parent] == dimensions[:1]
}
DOCUMENT_BYTES_PER_TASK = 8 * 1024 * 1024


def cube_cycle_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    scenario: str = "f48",
    year: int = PLAN_YEAR,
    last_closed_month: int = LAST_CLOSED_MONTH,
) -> DataFrame:
    """Build and refresh the cube documents, then reconcile each breakdown with its parent.

    Returns one row per series and month from the final output in `<target>/documents`. The parent
    of a one-key series is the total; that of a two-key series is the series for its first key.
    `unassigned` is the parent amount minus the sum of its child series at that grain.
    """
    output_dir = output_folder(spark, target)
    scenario_cube_build(
        spark, source, output_dir, year=year, last_closed_month=last_closed_month
    )
    cube_scenario_refresh(spark, source, output_dir, scenario=scenario, year=year)
    documents = read_table(
        spark, {"cube_documents": f"{output_dir}/documents"}, "cube_documents"
    )
    return reconcile_with_parents(
        parse_document_series(documents, MONEY_TYPE), len(cube_months(year))
    )


def reconcile_with_parents(series: DataFrame, month_count: int) -> DataFrame:
    """Explode series into months and add `parent_amount` and `unassigned` (null for the total).

    Window functions run on arrays of `month_count` amounts, so the exploded rows are never sorted.
    """
    scenario_keys = ("territory_id", "scenario")
    grain = F.col("grain")

    def get_parent_amounts(parent: str, *keys: str) -> Column:
        amounts_if_parent = F.when(grain == parent, F.col("amounts"))
        parent_amounts = F.first(amounts_if_parent, ignorenulls=True).over(
            Window.partitionBy(*scenario_keys, *keys)
        )
        return F.coalesce(parent_amounts, F.array())

    parent_cases = [
        (grain == child, get_parent_amounts(parent, "key1"))
        for child, parent in PARENT_GRAINS.items()
    ]
    parent_key = F.when(grain.isin(*PARENT_GRAINS), F.col("key1"))
    sibling_window = Window.partitionBy(*scenario_keys, "grain", "parent_key")
    sibling_sums = (
        F.sum(F.get("amounts", position)).over(sibling_window)
        for position in range(month_count)
    )
    exploded_months = F.inline(
        F.arrays_zip("months", "amounts", "parent_amounts", "sibling_sums")
    )
    # All windows share one shuffle. The data per scenario is bounded by its document's size.
    return (
        repartition_by_size(
            series, scenario_keys, get_input_size_bytes(series), DOCUMENT_BYTES_PER_TASK
        )
        .withColumn(
            "parent_amounts", first_match(parent_cases, get_parent_amounts("total"))
        )
        .withColumn("parent_key", parent_key)
        .withColumn("sibling_sums", F.array(*sibling_sums))
        .select(
            *SERIES_KEY,
            exploded_months.alias("yyyymm", "amount", "parent_amount", "assigned"),
        )
        .withColumn(
            "parent_amount", F.when(grain != "total", zero_if_null("parent_amount"))
        )
        .withColumn("unassigned", F.col("parent_amount") - F.col("assigned"))
        .drop("assigned")
    )
