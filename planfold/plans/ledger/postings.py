"""Filters for the reported ledger postings, and the columns included in each extract."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planfold.functions.months import quarter_name
from planfold.functions.numbers import is_finite

COUNTRY = "Brasil"
CURRENCY = "Local"
FIRST_MONTH = 202201
REPORTED_VERSIONS = (
    "Actual Sin Distribuir",
    "Realizado",
    "Plan",
    "Forecast",
    "Real Distribuido",
)

ACCOUNT_LEVELS = ("pyl0", "pyl1", "pyl2", "pyl3", "pyl4")
MANAGEMENT_LEVELS = ("mng1", "mng2", "mng3", "mng4")
EXTRACT_COLUMNS = (
    "sub_bu",
    "product",
    "macro_bu",
    "yyyymm",
    "fiscal_year",
    "quarter_name",
    *ACCOUNT_LEVELS,
    *MANAGEMENT_LEVELS,
    "scenario",
    "local_ebit",
    "amount",
)
FEED_COLUMNS = tuple(name for name in EXTRACT_COLUMNS if name not in ACCOUNT_LEVELS)


def get_reported_postings(
    ledger: DataFrame, versions: Sequence[str], country: str, first_month: int
) -> DataFrame:
    """Return a country's local-currency postings, adding the quarter and nulling NaN amounts."""
    return ledger.where(
        F.col("scenario").isin(*versions)
        & (F.col("currency") == CURRENCY)
        & (F.col("country") == country)
        & (F.col("yyyymm") >= first_month)
    ).withColumns(
        {
            "quarter_name": quarter_name("yyyymm"),
            "amount": F.when(~F.isnan("amount"), F.col("amount")),
        }
    )


def amount_as_decimal() -> Column:
    """Cast finite amounts to decimal, so that sums don't depend on row order."""
    return F.when(is_finite("amount"), F.col("amount").cast("decimal(34,2)"))
