"""Joins against mapping and lookup tables."""

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planfold.errors import DataQualityError
from planfold.storage import Location, write_through

BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024


def is_small(df: DataFrame) -> bool:
    """Return whether `df` is backed by files totalling at most `BROADCAST_LIMIT_BYTES`."""
    files = df.inputFiles()
    sizes = (Location(df.sparkSession, unquote(uri)).size() for uri in files)
    return bool(files) and all(
        total <= BROADCAST_LIMIT_BYTES for total in accumulate(sizes)
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup's input files are known to be small enough.

    Otherwise Spark plans a shuffle join and splits skewed keys at runtime.
    """
    return F.broadcast(lookup) if is_small(lookup) else lookup


def broadcast_if_measured_small(summary: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, but materialize a summary of large inputs to measure its size."""
    return broadcast_if_small(summary if is_small(summary) else write_through(summary))


def require_unique(lookup: DataFrame, keys: Sequence[str], lookup_name: str) -> None:
    """Raise `DataQualityError` on duplicate keys, as join fan-out would inflate amounts."""
    # Coalesce small lookups to one partition to count keys without a shuffle.
    entries = lookup.coalesce(1) if is_small(lookup) else lookup
    duplicate_keys = (
        entries.groupBy(*keys).count().where("count > 1").select(*keys).take(5)
    )
    if duplicate_keys:
        examples = ", ".join("/".join(map(str, row)) for row in duplicate_keys)
        raise DataQualityError(f"{lookup_name} lists a key more than once: {examples}")


class AliasLookup:
    """Maps raw to canonical values for one `dim_aliases` vocabulary. Rejects duplicate aliases."""

    def __init__(self, aliases: DataFrame, name: str):
        entries = aliases.where(F.col("vocabulary") == name)
        require_unique(entries, ["dim_name", "raw_value"], f"vocabulary {name}")
        # All dimensions share one lookup table so that Spark can reuse a single broadcast.
        join_key = _lookup_key(F.col("dim_name"), "raw_value")
        self._entries = broadcast_if_small(entries.select(join_key, "canonical"))

    def look_up(
        self, df: DataFrame, dimension: str, spelling: str, into: str
    ) -> DataFrame:
        """Add column `into` with the canonical value of column `spelling`, or null if unmatched."""
        join_condition = _lookup_key(F.lit(dimension), spelling) == F.col("_entry")
        return df.join(self._entries.toDF("_entry", into), join_condition, "left").drop(
            "_entry"
        )

    def translate(
        self, df: DataFrame, *kept: str, **fallbacks: Column | str | None
    ) -> DataFrame:
        """Replace columns, each named after its dimension, with their canonical values.

        Unmatched values are left unchanged in the columns listed in `kept`, and replaced with
        the given fallback in columns passed by keyword.
        """
        translated = {}
        for name, fallback in (
            {name: F.col(name) for name in kept} | fallbacks
        ).items():
            df = self.look_up(df, name, name, into=_canonical_column_name(name))
            translated[name] = F.coalesce(_canonical_column_name(name), F.lit(fallback))
        return df.withColumns(translated).drop(*map(_canonical_column_name, translated))


def _lookup_key(dimension: Column, spelling: str) -> Column:
    return F.concat(dimension, F.lit("\0"), spelling)


def _canonical_column_name(spelling: str) -> str:
    return f"_canonical_{spelling}"
