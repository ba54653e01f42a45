"""From the raw exports to the volume dashboard's views, each stage reading the one before."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from planfold.defaults import PLAN_YEAR
from planfold.operators.reshape import union_all
from planfold.plans.scenarios.cycle import scenario_cycle_run
from planfold.plans.volume.headline import product_scenario_table, volume_kpi_card
from planfold.plans.volume.methods import method_mix_share
from planfold.plans.volume.selection import Filters, read_volume
from planfold.sinks.published import JSON, PublishedTable
from planfold.sources.tables import Source, with_tables
from planfold.storage import output_folder

# The views, and what keys their rows beside the territory.
VIEW_KEYS = {
    volume_kpi_card: (),
    product_scenario_table: ("product", "portfolio"),
    method_mix_share: ("scenario", "method_label"),
}


def volume_dashboard_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_month: int | None = PLAN_YEAR * 100 + 3,
    last_month: int | None = PLAN_YEAR * 100 + 8,
    filters: Filters = None,
    run_cycle: bool = True,
) -> DataFrame:
    """Run the planning cycle, then publish the dashboard's views of its store for some months.

    Each view goes to `<target>/<its name>` and the months to choose from to `<target>/months`.
    Either month may be open. Without `run_cycle`, the views come from the store that an earlier
    run left in `<target>/store`. Returns every published figure as one row.
    """
    folder = output_folder(spark, target)
    if run_cycle:
        scenario_cycle_run(spark, source, folder)
    stored = with_tables(source, scenario_facts=f"{folder}/store")

    def publish(name: str, rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        published = PublishedTable(spark, f"{folder}/{name}", JSON).replace(rows).read()
        return _unpivot_view(name, published, keys)

    options = {"first_month": first_month, "last_month": last_month, "filters": filters}
    figures = [
        publish(view.__name__, view(spark, stored, **options), keys)
        for view, keys in VIEW_KEYS.items()
    ]
    by_month = read_volume(spark, stored).groupBy("territory_id", "yyyymm")
    months = publish(
        "months", by_month.agg(F.count("*").alias("row_count")), ("yyyymm",)
    )
    return union_all([*figures, months])


def _unpivot_view(name: str, view: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    numbers = [
        F.col(field.name).cast("double")
        for field in view.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in ("territory_id", *keys)
    ]
    territory = F.col("territory_id") if "territory_id" in view.columns else F.lit(None)
    key1, key2, *_ = *(F.col(key).cast("string") for key in keys), F.lit(""), F.lit("")
    identity = [
        F.lit(name).alias("view_name"),
        territory.cast("bigint").alias("territory_id"),
        key1.alias("key1"),
        key2.alias("key2"),
    ]
    rows = view.select(*identity, *numbers)
    return rows.unpivot(rows.columns[: len(identity)], None, "figure", "figure_value")
