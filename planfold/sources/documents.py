"""Parsers for cube documents: per-territory JSON nested by scenario, grain and series."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each document grain to its key dimensions, outermost first.
GRAINS = {
    "total": (),
    "by_bu": ("bu",),
    "by_segment": ("segment",),
    "by_product": ("product",),
    "by_mop": ("pay_method",),
    "by_canal": ("channel",),
    "by_carteira": ("portfolio",),
    "by_bu_by_seg": ("bu", "segment"),
    "by_bu_by_mop": ("bu", "pay_method"),
    "by_seg_by_mop": ("segment", "pay_method"),
}
SERIES_KEY = ("territory_id", "scenario", "grain", "key1", "key2")


def is_valid_document() -> Column:
    """Check whether a document's body is a well-formed JSON object."""
    return F.json_object_keys("body").isNotNull()


def parse_document_scenarios(
    documents_df: DataFrame, grains: Iterable[str], number_type: str
) -> DataFrame:
    """Return one row per valid document and `scenario`, with `months` and a column per grain."""
    fields = ", ".join(
        f"{grain}: {_grain_type(grain, number_type)}" for grain in grains
    )
    schema = f"months array<string>, scenarios map<string, struct<{fields}>>"
    return (
        documents_df.where(is_valid_document())
        .select("territory_id", F.from_json("body", schema).alias("document"))
        .select(
            "territory_id",
            F.col("document.months").try_cast("array<int>").alias("months"),
            F.explode("document.scenarios").alias("scenario", "grains"),
        )
        .select("territory_id", "months", "scenario", "grains.*")
    )


def parse_document_series(
    documents_df: DataFrame, number_type: str, grains: Iterable[str] = tuple(GRAINS)
) -> DataFrame:
    """Return one row per series, with its `amounts` array unchanged. Unused keys are ''."""
    grains = list(grains)
    grain_map = F.create_map(
        *(expr for grain in grains for expr in (F.lit(grain), _pad_grain_keys(grain)))
    )
    base_columns = ("territory_id", "months", "scenario")
    return (
        parse_document_scenarios(documents_df, grains, number_type)
        .select(*base_columns, F.explode(grain_map).alias("grain", "by_key1"))
        .select(
            *base_columns, "grain", F.explode_outer("by_key1").alias("key1", "by_key2")
        )
        .select(
            *base_columns,
            "grain",
            "key1",
            F.explode_outer("by_key2").alias("key2", "amounts"),
        )
        .where(F.col("amounts").isNotNull())
    )


def _grain_type(grain: str, number_type: str) -> str:
    depth = len(GRAINS[grain])
    return "map<string, " * depth + f"array<{number_type}>" + ">" * depth


def _pad_grain_keys(grain: str) -> Column:
    """Pad a grain with '' keys so that all grains share the same two-level map type."""

    def wrap_in_map(value: Column) -> Column:
        return F.create_map(F.lit(""), value)

    match len(GRAINS[grain]):
        case 0:
            return wrap_in_map(wrap_in_map(F.col(grain)))
        case 1:
            return F.transform_values(grain, lambda _, series: wrap_in_map(series))
        case _:
            return F.col(grain)
