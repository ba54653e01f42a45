"""Data quality audits for export issues that the load jobs would otherwise mask."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.functions.columns import first_match, alias_columns
from planfold.functions.text import is_non_empty
from planfold.operators.ranking import get_latest_records
from planfold.sinks.published import PublishedTable
from planfold.sources.exports import (
    FILE_ORDER,
    unpivot_amounts,
    current_files,
    data_lines,
    parse_file_layouts,
)
from planfold.sources.tables import Source, read_table

# A thousands separator precedes exactly three digits. Any other dot was meant as a decimal point.
_SUSPECT_DOT = r"\.(?!\d{3}(?!\d))"


def export_load_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each export: months, line counts, quality issues and whether it is current."""
    exports = read_table(spark, source, "export_files")
    id_columns = ("export_id", "territory_id", "feed")
    months = F.col("month_columns.yyyymm")
    line_count = F.size("lines").cast("bigint")
    short_lines = F.filter(
        "lines", lambda line: F.size(F.split(line, "\t")) < F.size("header")
    )
    metrics = {
        "month_columns": F.size(months),
        "first_month": F.array_min(months),
        "last_month": F.array_max(months),
        "data_lines": line_count,
        "short_lines": F.size(short_lines).cast("bigint"),
        "repeated_lines": line_count - F.size(F.array_distinct("lines")),
    }
    # Profile files in the scan stage, so that each body is read once and never shuffled.
    profiles = (
        parse_file_layouts(exports)
        .withColumn("lines", F.array_remove("lines", ""))
        .select(
            *id_columns,
            "exported_at",
            is_non_empty("body").alias("usable"),
            *alias_columns(metrics)
        )
        .distinct()
    )
    latest = get_latest_records(
        profiles, ["territory_id", "feed"], ["usable", *FILE_ORDER]
    )
    return (
        profiles.join(
            latest.selectExpr("export_id", "usable AS is_current"), "export_id", "left"
        )
        .fillna({"is_current": False})
        .select(*id_columns, "is_current", *metrics)
    )


def export_number_rejects(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine amount cells that would load as zero or at the wrong scale.

    '#N/A' is flagged 'not_a_number'. '1362.75' is flagged 'suspect_dot', as it loads as 136275.
    """
    files = current_files(read_table(spark, source, "export_files"))
    reason = first_match(
        [
            (F.trim("raw_text").isin("", "-"), None),
            (F.col("amount").isNull(), "not_a_number"),
            (F.col("raw_text").rlike(_SUSPECT_DOT), "suspect_dot"),
        ]
    )
    rejects = (
        unpivot_amounts(data_lines(files, []))
        .select(
            "export_id",
            "line_no",
            "column_name",
            "territory_id",
            "feed",
            "raw_text",
            reason.alias("reason"),
        )
        .dropna(subset="reason")
    )
    return PublishedTable(spark, target).replace(rejects).read()
