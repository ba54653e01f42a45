"""Published tables with merge-on-read upserts, whose write cost scales with the batch size.

Each batch appends one partition without reading existing data. Readers select the latest rows
per key by the table's ordering columns, so late-arriving older data never replaces newer data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planfold.sinks.published import PARQUET, FileFormat, PublishedTable

# Tables with more partitions than this are compacted into one, dropping superseded rows.
MAX_PARTS = 64

_BATCH = "_batch"


class KeyedTable:
    """A table that exposes the latest rows per key, ranked by the `order` columns, then batch ID.

    A row with a null `required` column is a tombstone: it marks its key as deleted and is
    excluded from reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        *,
        required: str | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self._table = PublishedTable(spark, path, file_format, divided_by=_BATCH)
        self._rule = {"keys": list(keys), "order": list(order), "required": required}

    @property
    def last_batch(self) -> int:
        return self._table.notes.get("last_batch", -1)

    def read(self, empty_schema: str) -> DataFrame:
        """Return the active rows, or an empty DataFrame with `empty_schema` before any batch."""
        if not self._table.exists:
            return self._table.read(schema=empty_schema)
        return _get_active_rows(self._table)

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch containing one version of each of its keys.

        The batch ID is committed with the data, so replays are idempotent.
        """
        if batch_id > self.last_batch:
            batch_df = df.withColumn(_BATCH, F.lit(batch_id).cast("bigint"))
            self._table.add(
                batch_df, notes={"last_batch": batch_id, "newest": self._rule}
            )

    def compact(self, max_parts: int = MAX_PARTS) -> None:
        """Compact the table into one partition if it has more than `max_parts`."""
        if len(self._table.parts) > max_parts:
            latest_df = _get_latest_rows(self._table).withColumn(
                _BATCH, F.lit(-1).cast("bigint")
            )
            self._table.replace(latest_df, notes=self._table.notes)


def read_published(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read the current rows of any published table, keyed or not."""
    table = PublishedTable(spark, path)
    return (
        _get_active_rows(table)
        if "newest" in table.notes
        else table.read(schema=schema)
    )


def _get_active_rows(table: PublishedTable) -> DataFrame:
    latest_df = _get_latest_rows(table).drop(_BATCH)
    required_column = table.notes["newest"]["required"]
    return (
        latest_df.where(F.isnotnull(required_column)) if required_column else latest_df
    )


def _get_latest_rows(table: PublishedTable) -> DataFrame:
    if len(table.parts) < 2:
        return table.read()
    merge_rule = table.notes["newest"]
    recency_window = Window.partitionBy(*merge_rule["keys"]).orderBy(
        *map(F.desc, [*merge_rule["order"], _BATCH])
    )
    ranked_df = table.read().withColumn("_age", F.rank().over(recency_window))
    return ranked_df.where("_age = 1").drop("_age")
