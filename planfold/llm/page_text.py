"""Extract the main text of web pages by diffing each against the nearest page on the same host.

Pages that are close in URL order share a template, so lines in their longest common subsequence
are removed as boilerplate. Diffing alone would keep ads that vary between pages and remove
sentences that appear in both articles, so explicit markup takes precedence for the lines it
classifies (see `html_lines`).
"""

import re
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from planfold.llm.alignment import longest_common_subsequence
from planfold.llm.html_lines import LineCategory, page_lines
from planfold.llm.tasks import map_texts, materialize, text_slices
from planfold.llm.urls import extract_host, extract_path

# A neighbour is a duplicate, and unusable for template detection, if it contains all of a page's
# non-boilerplate text, or has the same title and contains at least this fraction of that text.
DUPLICATE_THRESHOLD = 0.9

_OUTLINE_SCHEMA = (
    "struct<title: long, hashes: array<long>, lengths: array<int>, standings: binary>"
)
_DIFF_TYPE = pa.struct(
    {"side": pa.int32(), "n_shared": pa.int64(), "deleted": pa.list_(pa.int32())}
)
_TITLE = re.compile("<title>[^<]*|$", re.IGNORECASE)
_URL_ORDER = ("host", "path", "key")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract single-line main `text` for every row of `pages` (`page_id`, `url`, `html`).

    Also returns `page_id`, `url`, `partner_id` and `n_shared_lines`. The partner is the previous
    or next page on the host in path order, whichever shares the longer path prefix (the previous
    on a tie) and is not a duplicate. Pages without a partner are extracted using markup alone.
    Identical pages with the same path are deduplicated before ordering.

    Null html yields empty text, and URLs without a host have no partner. Duplicate rows are
    preserved, and other columns are ignored. Only line hashes are sorted, with range partitioning
    to spread large hosts across tasks; the text is compressed and shuffled once.
    """
    spark = pages.sparkSession
    host = extract_host("url")
    path = extract_path("url")
    key = F.struct(F.xxhash64(host, path), F.xxhash64("html")).alias("key")
    outline = map_texts(spark, _extract_outlines, _OUTLINE_SCHEMA, "html").alias(
        "outline"
    )
    outlines = (
        pages.where(host != "")
        .select("page_id", host.alias("host"), path.alias("path"), key, outline)
        .groupBy(*_URL_ORDER, "outline")
        .agg(F.min("page_id").alias("id"))
    )

    @F.arrow_udf("struct<side: int, n_shared: long, deleted: array<int>>")
    def diff_pages(
        page: pa.Array, prev_page: pa.Array, next_page: pa.Array
    ) -> pa.Array:
        rows = (
            [scalar.as_py() for scalar in row]
            for row in zip(page, prev_page, next_page)
        )
        return pa.array([_diff_with_neighbours(*row) for row in rows], _DIFF_TYPE)

    @F.arrow_udf("string")
    def assemble_text(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for packed, deleted in batches:
            for rows in text_slices(packed):
                yield pa.array(
                    map(_assemble_main_text, packed[rows], deleted[rows]), pa.string()
                )

    diffs = (
        _with_neighbours(materialize(outlines))
        .withColumn("found", diff_pages("page", "earlier", "later"))
        .select(
            "key",
            F.get(F.array("earlier.id", "later.id"), "found.side").alias("partner_id"),
            "found.n_shared",
            "found.deleted",
        )
    )
    lines = map_texts(spark, _compress_lines, "binary", "html").alias("lines")
    return (
        pages.select(key, "page_id", "url", lines)
        .join(materialize(diffs), "key", "left")
        .select(
            "page_id",
            "url",
            assemble_text("lines", "deleted").alias("text"),
            "partner_id",
            F.coalesce("n_shared", F.lit(0)).alias("n_shared_lines"),
        )
    )


def _with_neighbours(outlines: DataFrame) -> DataFrame:
    """Return each `page` with the previous (`earlier`) and next (`later`) page on its host.

    Each range partition's first and last pages are replicated to the adjacent partitions, so the
    result doesn't depend on partition boundaries.
    """
    partitioned = outlines.repartitionByRange(*_URL_ORDER).withColumn(
        "range", F.spark_partition_id()
    )
    page = F.struct("id", "path", "outline.*").alias("page")
    partitioned = materialize(partitioned.select("range", *_URL_ORDER, page))
    row = F.struct(*_URL_ORDER, "page")
    # Range boundaries are actual page keys, so only the last partition can be empty.
    boundary_rows = F.array(
        F.struct((F.col("range") - 1).alias("to"), F.min(row).alias("row")),
        F.struct((F.col("range") + 1).alias("to"), F.max(row).alias("row")),
    )
    replicas = (
        partitioned.groupBy("range")
        .agg(boundary_rows.alias("loans"))
        .select(F.inline("loans"))
    )
    combined = partitioned.withColumn("is_own", F.lit(True)).union(
        replicas.select("to", "row.*", F.lit(False))
    )

    window = Window.partitionBy("range").orderBy(*_URL_ORDER)
    neighbours = {
        name: F.when(
            shift("host").over(window) == F.col("host"), shift("page").over(window)
        )
        for name, shift in (("earlier", F.lag), ("later", F.lead))
    }
    return combined.withColumns(neighbours).where("is_own")


def _extract_outlines(pages: pa.Array) -> list[tuple]:
    def hash_text(text: str) -> int:
        return xxh64_intdigest(text.encode()) >> 1

    def build_outline(html: str) -> tuple:
        texts, categories = list(zip(*page_lines(html))) or ((), ())
        title_hash = hash_text(_TITLE.search(html)[0])
        return (
            title_hash,
            list(map(hash_text, texts)),
            list(map(len, texts)),
            bytes(categories),
        )

    return list(map(build_outline, pages.to_pylist()))


def _compress_lines(pages: pa.Array) -> list[bytes]:
    """Compress each page's lines, replacing boilerplate lines with empty strings."""
    compress = zstandard.ZstdCompressor().compress
    return [
        compress(
            "\n".join(text if category else "" for text, category in lines).encode()
        )
        for lines in map(page_lines, pages.to_pylist())
    ]


def _diff_with_neighbours(
    page: dict, *neighbours: dict | None
) -> tuple[int | None, int, list[int]]:
    """Return the selected neighbour's index, shared line count and line indices to delete."""
    content_lengths = [
        length * bool(category)
        for length, category in zip(page["lengths"], page["standings"])
    ]
    sides = [side for side, neighbour in enumerate(neighbours) if neighbour]
    sides.sort(
        key=lambda side: -len(commonprefix([page["path"], neighbours[side]["path"]]))
    )
    for side in sides:
        shared = longest_common_subsequence(page["hashes"], neighbours[side]["hashes"])
        threshold = (
            DUPLICATE_THRESHOLD if page["title"] == neighbours[side]["title"] else 1
        )
        if sum(content_lengths[i] for i in shared) < threshold * sum(content_lengths):
            deleted = [
                i for i in shared if page["standings"][i] == LineCategory.UNDECIDED
            ]
            return side, len(shared), deleted
    return None, 0, []


def _assemble_main_text(packed: pa.BinaryScalar, deleted: pa.ListScalar) -> str:
    lines = zstandard.decompress(packed.as_py()).decode().split("\n")
    for i in deleted.as_py() or ():
        lines[i] = ""
    return " ".join(filter(None, lines))
