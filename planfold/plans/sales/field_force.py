"""Scorecard for the in-house (FDVP) and outsourced (FDVT) field sales teams."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planfold.functions.columns import first_match, recode
from planfold.functions.months import offset_month, month_range
from planfold.functions.numbers import zero_if_null, round_half_up, share
from planfold.operators.ranking import top_n_per_group
from planfold.operators.reshape import densify, union_all
from planfold.sinks.published import PublishedTable
from planfold.sources.sheets import (
    cell_labels,
    forward_fill,
    current_sheets,
    unpivot_month_cells,
    month_columns,
    explode_sheet_rows,
    text_at,
)
from planfold.sources.tables import Source, read_table

OWN_TEAM, OUTSOURCED_TEAM = "FDVP", "FDVT"
AS_OF_MONTH = 202606
# A sheet with fewer classified rows than this is treated as invalid.
MIN_SHEET_ROWS = 4

# Labels used to parse the sheet: header markers, team keywords and metric labels.
HEADER_NAMES = ("CANAL_AJUSTADO", "CANAL", "MNG_4")
TEAM_KEYWORDS = {
    OWN_TEAM: ("PROPRIA", "PROPIA", "FDVP"),
    OUTSOURCED_TEAM: ("TERCEIRA", "TERCEROS", "FDVT"),
}
SALES_FORCE_NAME = "FUERZA DE VENTAS"
METRIC_OF_LABEL = {
    "New Sellers": "NS",
    "TPV M0": "TPV",
    "TPV MÉDIO": "TMED",
    "TPV MEDIO": "TMED",
}
HEADCOUNT_LABEL = "HCs"
SPEND_LABEL = "Investimento"

SERIES_KEY = ("territory_id", "metric_code", "scenario", "team")
FACT_COLUMNS = (*SERIES_KEY, "yyyymm", "amount")
# Maps each scorecard input to its metric code and scenario ('R' actual, 'P' plan).
SCORECARD_INPUTS = {
    "own_spend": ("INV_PP", "R"),
    "sales_force_spend": ("INV_V", "R"),
    "outsourced_spend": ("INV_TP", "R"),
    "volume": ("TPV", "R"),
    "mean_volume": ("TMED", "R"),
    "new_sellers": ("NS", "R"),
    "heads": ("HC", "R"),
    "planned_heads": ("HC", "P"),
    "stated_attainment": ("HC_PCT", "R"),
}


def classify_rows(pulls: DataFrame) -> DataFrame:
    """Return the first sheet row per metric, scenario and team, with its header's `months`."""
    label = text_at(0)
    scenario_text = text_at(1)
    name = text_at(2)
    is_header = name.isin(*HEADER_NAMES)
    is_actual = F.upper(scenario_text).contains("REALIZADO")
    rows = (
        explode_sheet_rows(current_sheets(pulls, "field_force"))
        .withColumn(
            "months",
            forward_fill(F.when(is_header, month_columns(cell_labels("cells")))),
        )
        .where(~is_header)
        .withColumns(
            {"name": F.upper(name), "scenario": F.when(is_actual, "R").otherwise("P")}
        )
        .withColumn("team", _classify_team(F.col("name")))
        .withColumn("metric_code", _metric_code(label, F.col("name"), F.col("team")))
        .dropna(subset=["months", "team", "metric_code"])
    )
    return top_n_per_group(rows, SERIES_KEY, ["row_index"], 1, rank="occurrence")


def field_force_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the stacked field-force sheet as monthly facts by metric, scenario and team."""
    facts = _unpivot_months(classify_rows(read_table(spark, source, "sheet_pulls")))
    return PublishedTable(spark, target).replace(facts).read()


def field_force_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of_month: int = AS_OF_MONTH,
    months: int = 12,
    use_overrides: bool = True,
) -> DataFrame:
    """Build the field-force scorecard for the closed months before `as_of_month`.

    Manual defaults apply when a team's metric is missing from the sheet entirely, and overrides
    replace individual values. Spend and volume are in millions; _k columns are in thousands.
    """
    rows = classify_rows(read_table(spark, source, "sheet_pulls"))
    rows = rows.withColumn(
        "counted", F.count("*").over(Window.partitionBy("territory_id"))
    )
    sheet_facts = _unpivot_months(rows.where(F.col("counted") >= MIN_SHEET_ROWS))
    kinds = ["default", "override"] if use_overrides else ["default"]
    manual_facts = read_table(spark, source, "manual_figures").where(
        F.col("kind").isin(kinds)
    )
    report_months = month_range(
        offset_month(as_of_month, -months), offset_month(as_of_month, -1)
    )
    grid = {"team": (OWN_TEAM, OUTSOURCED_TEAM), "yyyymm": report_months}
    return _build_scorecard(
        densify(
            _build_scorecard_inputs(sheet_facts, manual_facts), ["territory_id"], grid
        )
    )


def _classify_team(name: Column) -> Column:
    keyword_cases = [
        (name.rlike("|".join(words)), team) for team, words in TEAM_KEYWORDS.items()
    ]
    return first_match([(name == SALES_FORCE_NAME, OWN_TEAM), *keyword_cases])


def _metric_code(label: Column, name: Column, team: Column) -> Column:
    """Map a label to its metric code. Spend is coded by payee; headcount is in-house only."""
    is_own = team == OWN_TEAM
    spend_code = first_match(
        [(name == SALES_FORCE_NAME, "INV_V"), (is_own, "INV_PP")], "INV_TP"
    )
    special_cases = [
        (label == SPEND_LABEL, spend_code),
        ((label == HEADCOUNT_LABEL) & is_own, "HC"),
    ]
    return first_match(special_cases, recode(label, METRIC_OF_LABEL))


def _unpivot_months(df: DataFrame) -> DataFrame:
    return (
        unpivot_month_cells(df)
        .withColumn("amount", zero_if_null("amount"))
        .select(*FACT_COLUMNS)
    )


def _build_scorecard_inputs(
    sheet_facts: DataFrame, manual_facts: DataFrame
) -> DataFrame:
    """Pivot the inputs by team and month, preferring overrides to sheet or default values."""
    kind = F.col("kind")
    team_metric_window = Window.partitionBy("territory_id", "metric_code", "team")

    def resolve_amount(metric_code: str, scenario: str) -> Column:
        is_match = (F.col("metric_code") == metric_code) & (
            F.col("scenario") == scenario
        )
        return F.max_by("amount", F.when(is_match, kind == "override"))

    # A territory has at most three values per metric, scenario, team and month.
    return (
        union_all([sheet_facts.withColumn("kind", F.lit("sheet")), manual_facts])
        .repartition("territory_id")
        .withColumn("in_sheet", F.bool_or(kind == "sheet").over(team_metric_window))
        .where((kind != "default") | ~F.col("in_sheet"))
        .groupBy("territory_id", "team", "yyyymm")
        .agg(
            *(
                resolve_amount(*spec).alias(name)
                for name, spec in SCORECARD_INPUTS.items()
            )
        )
    )


def _build_scorecard(inputs: DataFrame) -> DataFrame:
    own_spend = F.abs(zero_if_null("own_spend") + zero_if_null("sales_force_spend"))
    spend = F.when(F.col("team") == OWN_TEAM, own_spend).otherwise(
        0 - zero_if_null("outsourced_spend")
    )
    headcount = round_half_up(zero_if_null("heads"))
    headcount_plan = round_half_up(zero_if_null("planned_heads"))
    attainment = F.coalesce(
        "stated_attainment", zero_if_null(share(100 * headcount, headcount_plan))
    )
    return inputs.select(
        "territory_id",
        "team",
        "yyyymm",
        (spend / 1e6).alias("spend_m"),
        (zero_if_null("volume") / 1e6).alias("volume_m"),
        (zero_if_null("mean_volume") / 1e3).alias("mean_volume_k"),
        (zero_if_null("new_sellers") / 1e3).alias("new_sellers_k"),
        headcount.alias("headcount"),
        headcount_plan.alias("headcount_plan"),
        attainment.alias("attainment_pct"),
    )
