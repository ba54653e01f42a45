"""Number formatting for reports, forecast version labels and statement line ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from planfold.functions.columns import ColumnOrName, as_column, first_match, recode
from planfold.functions.months import PORTUGUESE_MONTHS
from planfold.functions.numbers import round_half_up
from planfold.functions.text import is_full_match

# (power of ten, suffix, decimal places), largest first.
MAGNITUDES = ((12, "T", 1), (9, "B", 1), (6, "M", 1), (3, "K", 0))

_FORECAST_PREFIX = r"(?i)\Aforecast "


def magnitude_label(amount: ColumnOrName) -> Column:
    """Abbreviate an amount: '1.3M', '250K' or '999'."""
    amount = as_column(amount)

    def abbreviate(power: int, suffix: str, decimals: int) -> Column:
        scaled = (F.round(amount, decimals - power) / 10**power).cast(
            f"decimal(38,{decimals})"
        )
        return F.concat(scaled.cast("string"), F.lit(suffix))

    return first_match(
        (
            (amount >= 10**power, abbreviate(power, *style))
            for power, *style in MAGNITUDES
        ),
        default=round_half_up(amount).cast("string"),
    )


def signed_percent(percent: ColumnOrName) -> Column:
    """Format a percentage as '+3.2%' or '-0.4%', or '-' if it is null."""
    percent = as_column(percent)
    return F.when(percent.isNull(), "-").otherwise(F.format_string("%+.1f%%", percent))


def sign_label(
    value: ColumnOrName,
    *,
    above: str = "positive",
    below: str = "negative",
    at_zero: str = "neutral",
    missing: str | None = None,
) -> Column:
    """Label a variance by its sign. Reports differ in how they classify zero."""
    value = as_column(value)
    return first_match(
        [(value > 0, above), (value < 0, below), (value == 0, at_zero)], missing
    )


def version_label(title: ColumnOrName, *, strict: bool = False) -> Column:
    """Turn a tab title into its version: 'forecast ABR v2' is 'Forecast 3+9 v2'.

    The month named is the first forecast one. The result is null if the title doesn't start
    with a month or, when `strict`, lacks the word 'forecast' before it.
    """
    title = F.trim(title)
    words = F.array_remove(
        F.split(F.regexp_replace(title, _FORECAST_PREFIX, ""), r"\s+"), ""
    )
    versions = {
        name.lower(): f"Forecast {n}+{12 - n}"
        for n, name in enumerate(PORTUGUESE_MONTHS)
    }
    version = recode(F.lower(F.get(words, 0)), versions)
    valid = (
        version.isNotNull() & title.rlike(_FORECAST_PREFIX)
        if strict
        else version.isNotNull()
    )
    return F.when(valid, F.concat_ws(" ", version, F.slice(words, 2, F.size(words))))


def actual_months_of(scenario: ColumnOrName) -> Column:
    """Extract N from a scenario named 'FORECAST N+M', with an optional suffix; else null."""
    return F.regexp_extract(
        scenario, r"(?s)\AFORECAST (\d+)\+\d+(?: .*)?\z", 1
    ).try_cast("int")


def line_sort_key(line_no: ColumnOrName) -> Column:
    """Build a natural sort key for line numbers: 'C.', 'C.*', 'C.8', 'C.9.1', 'C.10'."""
    parts = F.split(line_no, r"\.")
    numbers = F.filter(
        parts, lambda part, index: (index > 0) & is_full_match(part, r"\d+")
    )
    return F.struct(
        F.get(parts, 0).alias("margin"),
        F.transform(numbers, lambda part: part.try_cast("bigint")).alias("numbers"),
        as_column(line_no).alias("text"),
    )
