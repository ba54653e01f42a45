"""Parse exports into monthly input cells for the scenario cubes, with normalized dimensions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import LAST_CLOSED_MONTH, OTHER, PLAN_YEAR
from planfold.functions.columns import first_match, recode
from planfold.functions.months import months_of_years
from planfold.functions.numbers import money_sum
from planfold.operators.lookups import AliasLookup
from planfold.operators.spreading import estimate_latest_text_bytes, repartition_by_size
from planfold.sources.exports import unpivot_amounts, current_files, data_lines
from planfold.sources.tables import Source, read_table

DIMENSIONS = ("bu", "segment", "product", "pay_method", "channel", "portfolio")
CELL_KEY = ("territory_id", "scenario", "yyyymm", *DIMENSIONS)
ACTUAL_SCENARIO = "actual"
CUBE_FEEDS = ("actual_pivot", "versions", "revision")
# Kept small because each export line fans out to as many as three scenarios at ten grains.
EXPORT_BYTES_PER_TASK = 2 * 1024 * 1024


@dataclass(frozen=True)
class Version:
    """A planning version: its export title, cube scenario name and number of months of actuals."""

    title: str
    scenario: str
    actual_months: int

    def first_own_month(self, year: int) -> int:
        return year * 100 + self.actual_months + 1


def get_plan_versions(year: int) -> tuple[Version, ...]:
    return (
        Version("FORECAST 3+9", "f39", 3),
        Version("FORECAST 4+8", "f48", 4),
        Version("PLANO V5", f"plano{year}", 0),
    )


def cube_months(year: int) -> list[int]:
    """Return the months a cube covers: the prior year and the plan year."""
    return months_of_years(year - 1, year)


def get_current_cube_files(exports: DataFrame, feed: str) -> DataFrame:
    """Return the current files for one of `CUBE_FEEDS`, with a size-based partition count.

    All cube feeds are co-partitioned, so their cells are aggregated without another shuffle.
    """
    cube_exports = exports.where(F.col("feed").isin(*CUBE_FEEDS))
    size_bytes = estimate_latest_text_bytes(cube_exports, ["territory_id", "feed"])
    return repartition_by_size(
        current_files(exports, feed),
        ["territory_id"],
        size_bytes,
        EXPORT_BYTES_PER_TASK,
    )


def actual_cells(
    exports: DataFrame, aliases: DataFrame, year: int, last_closed_month: int
) -> DataFrame:
    """Return unaggregated non-zero amounts for the closed months in the pivoted actuals."""
    alias_lookup = AliasLookup(aliases, "pivot")
    lines = data_lines(
        get_current_cube_files(exports, "actual_pivot"), DIMENSIONS, trimmed=True
    )
    lines = alias_lookup.look_up(lines, "bu", "product", into="bu_of_product")
    lines = alias_lookup.translate(
        lines.withColumn(
            "bu", F.coalesce(_null_if_empty("bu"), "bu_of_product", F.lit(""))
        ),
        product=OTHER,
        pay_method=OTHER,
        channel=F.coalesce(_null_if_empty("channel"), F.lit(OTHER)),
        portfolio=F.coalesce(_null_if_empty("portfolio"), F.lit(OTHER)),
    )
    is_closed = F.col("yyyymm").between(cube_months(year)[0], last_closed_month)
    return _nonzero_cells(
        lines.withColumn("scenario", F.lit(ACTUAL_SCENARIO)), is_closed
    )


def version_cells(exports: DataFrame, aliases: DataFrame, year: int) -> DataFrame:
    """Return unaggregated non-zero amounts for each version's planned months in the export."""
    scenarios = {version.title: version.scenario for version in get_plan_versions(year)}
    first_months = {
        version.title: version.first_own_month(year)
        for version in get_plan_versions(year)
    }
    columns = [*DIMENSIONS, "version", "book"]
    lines = (
        data_lines(get_current_cube_files(exports, "versions"), columns, trimmed=True)
        .withColumns(
            {
                "scenario": recode("version", scenarios),
                "first_month": recode("version", first_months),
                "portfolio": resolve_portfolio(F.col("book"), F.col("portfolio")),
            }
        )
        .dropna(subset="scenario")
    )
    lines = AliasLookup(aliases, "versions").translate(
        lines, "bu", product="OTHERS", pay_method="", channel=""
    )
    return _nonzero_cells(
        lines, F.col("yyyymm").between(F.col("first_month"), year * 100 + 12)
    )


def resolve_portfolio(book: Column, portfolio: Column) -> Column:
    """Derive the portfolio from the balance-sheet book, falling back to the portfolio column."""
    return first_match(
        [
            (book == "TTP", "TTP"),
            (F.upper(book).contains("HUNT"), "AQUISICAO"),
            (book.startswith("BS"), "ENGAJAMENTO"),
            (portfolio.isin("", "-"), ""),
            (portfolio == "AQUISICAO", "AQUISICAO"),
        ],
        default="ENGAJAMENTO",
    )


def actual_pivot_load(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    last_closed_month: int = LAST_CLOSED_MONTH,
) -> DataFrame:
    """Load the pivoted actuals into monthly cells. Month headers are formatted like 202.501."""
    exports, aliases = (
        read_table(spark, source, name) for name in ("export_files", "dim_aliases")
    )
    cells = actual_cells(exports, aliases, year, last_closed_month)
    return cells.groupBy(*CELL_KEY).agg(money_sum().alias("amount"))


def version_export_load(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Load the multi-version export into monthly cells, keeping each version's planned months."""
    exports, aliases = (
        read_table(spark, source, name) for name in ("export_files", "dim_aliases")
    )
    return (
        version_cells(exports, aliases, year)
        .groupBy(*CELL_KEY)
        .agg(money_sum().alias("amount"))
    )


def _nonzero_cells(lines: DataFrame, month_filter: Column) -> DataFrame:
    return (
        unpivot_amounts(lines)
        .where(month_filter & (F.col("amount") != 0))
        .select(*CELL_KEY, "amount")
    )


def _null_if_empty(name: str) -> Column:
    return F.when(F.col(name) != "", F.col(name))
