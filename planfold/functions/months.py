"""Months as yyyymm integers: arithmetic, and parsing and formatting of spreadsheet labels."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from planfold.functions.columns import ColumnOrName, as_column, recode
from planfold.functions.text import is_full_match

# Each month's abbreviations in English, Portuguese and Spanish.
MONTH_NAMES = (
    ("jan", "ene"),
    ("feb", "fev"),
    ("mar",),
    ("apr", "abr"),
    ("may", "mai"),
    ("jun",),
    ("jul",),
    ("aug", "ago"),
    ("sep", "set"),
    ("oct", "out"),
    ("nov",),
    ("dec", "dez", "dic"),
)

# Abbreviations used in reports and forecast titles.
PORTUGUESE_MONTHS = tuple("Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez".split())

MONTH_NUMBERS = tuple(range(1, 13))

_NAME = "(?i:{})".format("|".join(name for names in MONTH_NAMES for name in names))
_DIGITS_ONLY = r"20\d\.?\d(?:0[1-9]|1[0-2])"
_YEAR_FIRST = rf"20\d\d-{_NAME}"
_NAME_FIRST = rf"{_NAME}(?: |\./)\d\d"


def offset_month(month: int, offset: int = 1) -> int:
    """Add `offset` months (which may be negative) to a yyyymm integer, for job arguments."""
    year, number = divmod(month // 100 * 12 + month % 100 - 1 + offset, 12)
    return year * 100 + number + 1


def month_start_date(month: int) -> date:
    return date(month // 100, month % 100, 1)


def month_range(first: int, last: int) -> list[int]:
    """Return the calendar months from `first` to `last`, inclusive."""
    years = range(first // 100, last // 100 + 1)
    return [month for month in months_of_years(*years) if first <= month <= last]


def months_of_years(*years: int) -> list[int]:
    return [year * 100 + number for year in years for number in MONTH_NUMBERS]


def to_yyyymm(date_col: ColumnOrName) -> Column:
    return F.year(date_col) * 100 + F.month(date_col)


def year_of(month: ColumnOrName) -> Column:
    return (as_column(month) / 100).cast("int")


def month_number(month: ColumnOrName) -> Column:
    return as_column(month) % 100


def in_year(month: ColumnOrName, year: int) -> Column:
    """Check whether a month is in `year`, using a range to allow Parquet predicate pushdown."""
    return as_column(month).between(year * 100 + 1, year * 100 + 12)


def in_months(month: ColumnOrName, first: int | None, last: int | None) -> Column:
    """Check whether a month is in an inclusive range. A bound of None means unbounded."""
    return as_column(month).between(first or 0, last or 999_999)


def month_index(month: ColumnOrName) -> Column:
    """Return a sequential month index that is continuous across year boundaries."""
    return year_of(month) * 12 + month_number(month) - 1


def shift_month(month: ColumnOrName, offset: int) -> Column:
    index = month_index(month) + offset
    return (index / 12).cast("int") * 100 + index % 12 + 1


def quarter_name(month: ColumnOrName) -> Column:
    """Return 'Q1' to 'Q4', or null for closing periods such as month 13."""
    return recode(month_number(month), {n: f"Q{(n + 2) // 3}" for n in MONTH_NUMBERS})


def parse_yyyymm(text: ColumnOrName) -> Column:
    """Parse the trimmed text as an integer if it is exactly six digits, else null."""
    trimmed = F.trim(text)
    return F.when(is_full_match(trimmed, r"\d{6}"), trimmed.try_cast("int"))


def month_name_to_number(name: ColumnOrName) -> Column:
    """Map a case-insensitive abbreviation from `MONTH_NAMES` to 1-12, else null."""
    numbers = {
        name: number for number, names in enumerate(MONTH_NAMES, 1) for name in names
    }
    return recode(F.lower(name), numbers)


def parse_month_name(text: ColumnOrName, year: int) -> Column:
    """Parse a month name such as 'Fev' or 'F E V' as a month of `year`, else null."""
    return year * 100 + month_name_to_number(F.replace(text, F.lit(" "), F.lit("")))


def is_month_label(text: ColumnOrName) -> Column:
    return is_full_match(F.trim(text), f"{_DIGITS_ONLY}|{_YEAR_FIRST}|{_NAME_FIRST}")


def parse_month_label(text: ColumnOrName) -> Column:
    """Parse '202501', '202.501', '2025-Jan', 'Jan 25' or 'jan./25' to yyyymm, else null."""
    label = F.trim(text)
    digits = F.regexp_replace(label, r"\D", "").try_cast("int")
    number = month_name_to_number(F.regexp_extract(label, "[A-Za-z]{3}", 0))
    return F.when(
        is_month_label(label), F.coalesce((2000 + digits % 100) * 100 + number, digits)
    )


def parse_any_month(text: ColumnOrName, year: int) -> Column:
    """Parse a month of unknown format: a month label, '2025-01', 'Feb-25', 'fev/25' or a name."""
    text = F.trim(text)
    label = F.regexp_replace(text, r"\A(\d{4})-(\d\d)\z", "$1$2")
    label = F.regexp_replace(label, r"\A(\p{L}{3})[-/](?:20)?(\d\d)\z", "$1 $2")
    month = F.coalesce(parse_month_label(label), parse_month_name(text, year))
    # Most cells are numbers or longer words, which this single check rejects early.
    return F.when(text.rlike(r"\A(?:20|\p{L} *\p{L} *\p{L}(?!\p{L}))"), month)


def short_label(month: ColumnOrName) -> Column:
    """Format a month as MM/yy, e.g. '01/25'."""
    return F.format_string("%02d/%02d", month_number(month), year_of(month) % 100)


def named_label(month: ColumnOrName) -> Column:
    """Format a month with its Portuguese abbreviation, e.g. 'Fev/25'."""
    name = recode(month_number(month), dict(enumerate(PORTUGUESE_MONTHS, 1)))
    return F.format_string("%s/%02d", name, year_of(month) % 100)
