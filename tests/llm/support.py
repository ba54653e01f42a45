"""Test helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Column names the operators use themselves, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "count",
    "token",
    "node",
    "kind",
    "start",
    "leaks",
    "language",
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame, padding short rows with nulls and adding `CONFLICTING_COLUMNS`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))).coalesce(
        3
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, DOCUMENTS, enumerate(texts))


def read_sample_rows(sample_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("ghijklmnop", k=rng.randint(4, 11))) for _ in range(count)
    ]


def prose(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def naive_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node id in its connected component, by brute force."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of `column`, ordered by the DataFrame's first column."""
    rows = df.select(df.columns[0], column).collect()
    return [value for _, value in sorted(rows, key=lambda row: row[0])]
