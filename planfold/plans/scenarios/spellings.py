"""Coverage and conflict reports for the alias mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import OTHER
from planfold.functions.numbers import money_sum, zero_if_null
from planfold.operators.components import connected_components
from planfold.operators.lookups import broadcast_if_small
from planfold.plans.scenarios.store import (
    FIRST_MONTH,
    SCENARIO_OF_FEED,
    STORE_VOCABULARY,
    TRANSLATED_COLUMNS,
    parse_base_scenarios,
)
from planfold.sources.exports import current_files
from planfold.sources.tables import Source, read_table

LINKED_DIMENSIONS = ("product", "portfolio", "channel", "pay_method")
# Excluded from clustering because they would connect unrelated spellings.
CATCH_ALL_VALUES = ("", "-", OTHER)
DISPLAY_VOCABULARY = "display"


def alias_coverage(
    spark: SparkSession, source: Source, *, first_month: int = FIRST_MONTH
) -> DataFrame:
    """List the raw product and portfolio values in the exports, with the total volume of each.

    A value missing from the store vocabulary gets a `suggestion` if it matches an alias after
    trimming and uppercasing.
    """
    files = current_files(read_table(spark, source, "export_files"), *SCENARIO_OF_FEED)
    spellings = (
        parse_base_scenarios(files, None, first_month)
        .unpivot(
            ["scenario", "amount"], list(TRANSLATED_COLUMNS), "dim_name", "raw_value"
        )
        .groupBy("dim_name", "scenario", "raw_value")
        .agg(F.count("*").alias("row_count"), money_sum().alias("amount"))
        .withColumn("tidied", F.upper(F.trim("raw_value")))
    )
    aliases = broadcast_if_small(
        read_table(spark, source, "dim_aliases")
        .where(F.col("vocabulary") == STORE_VOCABULARY)
        .select("dim_name", "raw_value", "canonical")
    )
    is_known = F.col("canonical").isNotNull()
    return (
        spellings.join(aliases, ["dim_name", "raw_value"], "left")
        .join(
            aliases.toDF("dim_name", "tidied", "nearest"),
            ["dim_name", "tidied"],
            "left",
        )
        .select(
            "dim_name",
            "scenario",
            "raw_value",
            is_known.alias("known"),
            F.when(~is_known, F.col("nearest")).alias("suggestion"),
            "row_count",
            "amount",
        )
    )


def vocabulary_unify(spark: SparkSession, source: Source) -> DataFrame:
    """Group spellings that the alias mappings link directly or transitively.

    A `target_count` above 1 means the group has conflicting canonical values. `amount` is the
    stored volume for that exact spelling.
    """
    groups = cluster_spellings(read_table(spark, source, "dim_aliases"))
    group_sizes = groups.groupBy("dim_name", "group_name").agg(
        F.count("*").cast("int").alias("group_size"),
        F.count_if("is_target").cast("int").alias("target_count"),
    )
    volume = (
        read_table(spark, source, "scenario_facts")
        .unpivot("amount", list(LINKED_DIMENSIONS), "dim_name", "spelling")
        .groupBy("dim_name", "spelling")
        .agg(money_sum().alias("amount"))
    )
    return (
        groups.join(group_sizes, ["dim_name", "group_name"])
        .join(volume, ["dim_name", "spelling"], "left")
        .select(
            "dim_name",
            "spelling",
            "group_name",
            "group_size",
            "target_count",
            zero_if_null("amount").alias("amount"),
        )
    )


def cluster_spellings(aliases: DataFrame) -> DataFrame:
    """Label each `spelling` with its connected component's minimum, and flag canonical values."""
    eligible_aliases = aliases.where(
        F.col("dim_name").isin(*LINKED_DIMENSIONS)
        & (F.col("vocabulary") != DISPLAY_VOCABULARY)
        & ~F.col("raw_value").isin(*CATCH_ALL_VALUES)
        & ~F.col("canonical").isin(*CATCH_ALL_VALUES)
    )
    edges = eligible_aliases.select(
        F.struct("dim_name", F.col("raw_value").alias("spelling")).alias("a"),
        F.struct("dim_name", F.col("canonical").alias("spelling")).alias("b"),
    )
    canonical_nodes = edges.select(
        F.col("b").alias("node"), F.lit(True).alias("is_target")
    ).distinct()
    return (
        connected_components(edges)
        .join(canonical_nodes, "node", "left")
        .select("node.*", F.col("component.spelling").alias("group_name"), "is_target")
    )
