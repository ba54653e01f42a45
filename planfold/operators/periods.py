"""Period-over-period comparisons for monthly data."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from planfold.functions.months import month_index


def lag_months(column: str, months: int, keys: Sequence[str]) -> Column:
    """Return the key's value exactly `months` calendar months earlier, or null if there is no row.

    Expects one row per key and `yyyymm`. Unlike `lag`, this handles missing months correctly.
    """
    window = Window.partitionBy(*keys).orderBy(month_index("yyyymm"))
    lagged_value = F.first(column).over(window.rangeBetween(-months, -months))
    return F.when(F.col("yyyymm").isNotNull(), lagged_value)
