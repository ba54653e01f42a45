"""The two published ledger extracts, and an audit of what their deduplication drops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.functions.numbers import money_total
from planfold.plans.ledger.postings import (
    COUNTRY,
    EXTRACT_COLUMNS,
    FEED_COLUMNS,
    FIRST_MONTH,
    REPORTED_VERSIONS,
    amount_as_decimal,
    get_reported_postings,
)
from planfold.sinks.published import JSON, PublishedTable
from planfold.sources.tables import Source, read_table


def ledger_version_extract(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    versions: Sequence[str] = REPORTED_VERSIONS,
    country: str = COUNTRY,
    first_month: int = FIRST_MONTH,
) -> DataFrame:
    """Publish the distinct ledger rows of the reported versions as JSON with a manifest.

    Amounts are not summed: identical postings to different cost centres are deduplicated.
    """
    ledger = read_table(spark, source, "version_ledger")
    postings = get_reported_postings(ledger, versions, country, first_month)
    table = PublishedTable(spark, target, JSON, ordered_by=EXTRACT_COLUMNS)
    return table.replace(postings.select(*EXTRACT_COLUMNS).distinct()).read()


def ledger_monthly_publish(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    versions: Sequence[str] = REPORTED_VERSIONS,
    country: str = COUNTRY,
    first_month: int = FIRST_MONTH,
) -> DataFrame:
    """Publish the management feed: distinct rows without account levels, null amounts as 0."""
    ledger = read_table(spark, source, "version_ledger")
    postings = get_reported_postings(ledger, versions, country, first_month)
    feed = postings.select(*FEED_COLUMNS).distinct().fillna({"amount": 0.0})
    return PublishedTable(spark, target, JSON).replace(feed).read()


def ledger_collapse_audit(
    spark: SparkSession,
    source: Source,
    *,
    versions: Sequence[str] = REPORTED_VERSIONS,
    country: str = COUNTRY,
    first_month: int = FIRST_MONTH,
) -> DataFrame:
    """Compare row counts and amounts before and after each extract's deduplication.

    The feed has a coarser grain than the extract, so one chain of aggregations covers the
    postings, the extract and the feed.
    """
    ledger = read_table(spark, source, "version_ledger")
    feed_counts = (
        get_reported_postings(ledger, versions, country, first_month)
        .groupBy(*EXTRACT_COLUMNS)
        .count()
        .groupBy(*FEED_COLUMNS)
        .agg(F.sum("count").alias("posted"), F.count("*").alias("extract"))
        .withColumns({"feed": F.lit(1), "amount": amount_as_decimal()})
    )
    agg_exprs = []
    for stage in ("posted", "extract", "feed"):
        agg_exprs += [
            F.sum(stage).alias(f"{stage}_rows"),
            money_total(F.col("amount") * F.col(stage)).alias(f"{stage}_amount"),
        ]
    return feed_counts.groupBy("scenario", "yyyymm").agg(*agg_exprs)
