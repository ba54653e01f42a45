"""Read exports and sheet pulls from raw files in the landing zone.

    <source>/export_files/<territory id>/<feed>/<any name>       tab-separated text
    <source>/sheet_pulls/<territory id>/<tab name>/<any name>    a JSON array of rows

A file's modification time is its delivery time, and its id is a hash of its path and that time.
"""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

# Table name -> (id column, feed or tab name column, timestamp column).
LANDED_TABLES = {
    "export_files": ("export_id", "feed", "exported_at"),
    "sheet_pulls": ("pull_id", "tab_name", "pulled_at"),
    "adhoc_pulls": ("pull_id", "tab_name", "pulled_at"),
}

_BYTE_ORDER_MARK = "\ufeff"


def read_landed_files(
    reader: DataFrameReader | DataStreamReader, table_dir: str, table_name: str
) -> DataFrame:
    """Read each file under `table_dir` as one row of the table, in batch or streaming mode."""
    id_column, kind_column, time_column = LANDED_TABLES[table_name]
    path = F.col("_metadata.file_path")
    modified_at = F.col("_metadata.file_modification_time")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    modified_at_utc = F.timestamp_add("MICROSECOND", F.unix_micros(modified_at), epoch)
    return reader.text(f"{table_dir}/[0-9]*/*/*", wholetext=True).select(
        F.xxhash64(path, modified_at).alias(id_column),
        F.split_part(path, F.lit("/"), F.lit(-3)).cast("bigint").alias("territory_id"),
        F.split_part(path, F.lit("/"), F.lit(-2)).alias(kind_column),
        modified_at_utc.alias(time_column),
        F.ltrim("value", F.lit(_BYTE_ORDER_MARK)).alias("body"),
    )
