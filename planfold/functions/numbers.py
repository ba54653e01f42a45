"""Exact monetary sums, localized number parsing, rounding and safe division."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from planfold.functions.columns import ColumnOrName, as_column
from planfold.functions.text import is_full_match

MONEY_TYPE = "decimal(38,6)"


def to_money(amount: ColumnOrName) -> Column:
    return as_column(amount).cast(MONEY_TYPE)


def zero_if_null(number: ColumnOrName) -> Column:
    return F.coalesce(number, F.lit(0))


def sum_where(number: ColumnOrName, where: Column | None) -> Column:
    """Sum the rows matching `where`; null if there is nothing to sum."""
    return F.sum(number if where is None else F.when(where, as_column(number)))


def money_sum(amount: ColumnOrName = "amount", where: Column | None = None) -> Column:
    """Like `sum_where`, but cast to the decimal type used for all monetary output."""
    return to_money(sum_where(amount, where))


def money_total(amount: ColumnOrName = "amount", where: Column | None = None) -> Column:
    """Like `money_sum`, but 0 if there is nothing to sum."""
    return zero_if_null(money_sum(amount, where))


def is_finite(number: ColumnOrName) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def local_number(text: ColumnOrName) -> Column:
    """Parse '1.234,5' as 1234.5, with dots as thousands separators and a decimal comma.

    Anything else is null. Dots are removed regardless of position, so '12.50' parses as 1250.
    """
    cleaned = F.replace(F.trim(text), F.lit("."), F.lit(""))
    number = F.replace(cleaned, F.lit(","), F.lit(".")).try_cast("decimal(24,6)")
    return F.when(is_full_match(cleaned, r"-?\d{1,18}(,\d{1,6})?"), number)


def plain_number(text: ColumnOrName) -> Column:
    """Parse a number with no thousands separators and a decimal point or comma; else null."""
    trimmed = F.trim(text)
    number = F.replace(trimmed, F.lit(","), F.lit(".")).try_cast("double")
    return F.when(is_full_match(trimmed, r"-?\d+([.,]\d+)?"), number)


def to_cents(amount: ColumnOrName) -> Column:
    """Round to the cent using banker's rounding, so that ties don't bias totals."""
    return to_money(F.bround(amount, 2))


def round_half_up(number: ColumnOrName) -> Column:
    """Round to the nearest integer, ties toward positive infinity: 2.5 to 3 and -2.5 to -2."""
    number = as_column(number)
    floored = F.floor(number)
    return floored + ((number - floored) * 2 >= 1).cast("int")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double; null if either is null or the divisor is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def share(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Like `safe_divide`, but also null if `total` is negative, where a share is undefined."""
    return F.when(as_column(total) > 0, safe_divide(part, total))


def change_pct(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percentage change from `base` to `value`; null if `base` is 0."""
    return 100 * safe_divide(as_column(value) - as_column(base), base)


def rounded_share_pct(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return a monetary share in percent, rounded half up to one decimal; null unless `total` > 0.

    Uses integer division, since floating-point error can put a value just below a tie.
    """
    part, total = as_column(part), as_column(total)
    dividend = part * 2000 + total
    divisor = F.when(total > 0, total * 2)
    tenths = (dividend - F.pmod(dividend, divisor)) / divisor
    return tenths.cast("double") / 10
