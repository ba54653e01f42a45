"""Map source fields and cube categories to P&L lines, retaining any that are unmapped."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.operators.lookups import broadcast_if_small, require_unique
from planfold.sources.tables import Source, read_table

FIELD_MAP = "UE"
OFF_CUBE_MAP = "OFF_CUBE"
CUBE_MAP = "CUBE"

SUMMABLE = "PYL"
CONTROL = "CONTROL_UE"
RESIDUAL = "RESIDUAL"
UNDER_REVIEW = "REVISAR"
ACCOUNTING, ECONOMIC = "ACCOUNTING", "ECONOMIC"

LEVELS = ("n1", "n2", "n3", "n4")
LINE_COLUMNS = ("line_class", "line_no", "line_name", "line_level", *LEVELS)

# Default statement line and review notes for unmapped fields and categories.
UNCLASSIFIED_LINE_NO = "Z.99.99"
UNCLASSIFIED_NAME_PREFIX = "A categorizar - "
UNCLASSIFIED_LEVEL = "NO_MAPEADO"
UNCLASSIFIED_N1 = "Z. A Categorizar"
UNCLASSIFIED_N2 = "Z.99 Campos sem mapeamento"
UNMAPPED_FIELD_NOTE = "Campo fora do mapping - classificar manualmente"
UNMAPPED_SLUG_NOTE = "Categoria nova - nao mapeada, revisar manualmente"


def read_mapping(spark: SparkSession, source: Source, *map_names: str) -> DataFrame:
    """Read the named mappings, failing if any of them contains a duplicate field."""
    mapping = read_table(spark, source, "pnl_mapping").where(
        F.col("map_name").isin(*map_names)
    )
    require_unique(mapping, ["map_name", "field_name"], "pnl_mapping")
    return mapping


def is_class(*line_classes: str) -> Column:
    return F.col("line_class").isin(*line_classes)


def matches_basis(basis: Column | str) -> Column:
    """Check if a category applies to `basis`. A line's two variants are mutually exclusive."""
    return F.col("basis").isNull() | (F.col("basis") == basis)


def join_mapping(
    df: DataFrame, mapping: DataFrame, map_name: str, join_key: str
) -> DataFrame:
    """Left join the mapping without filling defaults. `map_name` is null for unmapped rows."""
    lookup = mapping.where(F.col("map_name") == map_name).withColumnRenamed(
        "field_name", join_key
    )
    return df.join(broadcast_if_small(lookup), join_key, "left")


def classify_fields(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map unit-economics fields to P&L lines, defaulting to the residual line."""
    return _fill_defaults(
        join_mapping(df, mapping, FIELD_MAP, "field_name"),
        where_null={
            **_residual_line_defaults(),
            "n1": UNCLASSIFIED_N1,
            "n2": UNCLASSIFIED_N2,
        },
        where_unmapped={"n4": F.col("field_name"), "note": UNMAPPED_FIELD_NOTE},
    )


def classify_off_cube_fields(df: DataFrame, mapping: DataFrame) -> DataFrame:
    return _fill_defaults(
        join_mapping(df, mapping, OFF_CUBE_MAP, "field_name"),
        where_null=_residual_line_defaults(),
        where_unmapped={"note": UNMAPPED_FIELD_NOTE},
    )


def classify_slugs(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map cube categories to P&L lines, flagging unclassified ones for review."""
    return _fill_defaults(
        join_mapping(df, mapping, CUBE_MAP, "pnl_slug"),
        where_null={
            "line_class": UNDER_REVIEW,
            "line_no": UNCLASSIFIED_LINE_NO,
            "line_name": F.col("pnl_slug"),
        },
        where_unmapped={"note": UNMAPPED_SLUG_NOTE},
    )


def get_summable_lines(mapping: DataFrame, map_name: str) -> DataFrame:
    """Return the `line_no` of every summable mapping row, for use in a semi or anti join."""
    lines = mapping.where((F.col("map_name") == map_name) & is_class(SUMMABLE))
    return broadcast_if_small(lines.select("line_no"))


def _residual_line_defaults() -> dict[str, Column | str]:
    return {
        "line_class": RESIDUAL,
        "line_no": UNCLASSIFIED_LINE_NO,
        "line_name": F.concat(F.lit(UNCLASSIFIED_NAME_PREFIX), "field_name"),
        "line_level": UNCLASSIFIED_LEVEL,
    }


def _fill_defaults(
    df: DataFrame,
    where_null: Mapping[str, Column | str],
    where_unmapped: Mapping[str, Column | str],
) -> DataFrame:
    is_unmapped = F.col("map_name").isNull()
    defaults = {name: F.lit(value) for name, value in where_null.items()}
    defaults |= {
        name: F.when(is_unmapped, value) for name, value in where_unmapped.items()
    }
    return df.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )
