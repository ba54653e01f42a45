"""Parsers for tab-separated planning exports, each stored as one row of `export_files`.

Each file has its own header, so columns are resolved per file and then read by position.
The steps run in order: `current_files`, `parse_file_layouts`, `data_lines`, `unpivot_amounts`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planfold.functions.columns import recode
from planfold.functions.months import parse_yyyymm
from planfold.functions.numbers import local_number
from planfold.functions.text import is_non_empty, empty_if_null, index_of
from planfold.operators.ranking import get_latest_records, prune_superseded
from planfold.operators.slicing import filter_by_selections

FILE_ORDER = ("exported_at", "export_id")
MONTH_HEADER = r"\A\d{6}\z"


@dataclass(frozen=True)
class Feed:
    """The layout of one export type.

    `headers` maps canonical field names to source column headers. A long-format feed has 'month'
    and 'amount' fields; a wide-format feed has one column per month instead, with a header
    matching `month_header`.
    """

    headers: Mapping[str, str]
    header_line: int = 1
    month_header: str = MONTH_HEADER


# Source column headers as written by the planning tools.
_FORECAST_REVISION = Feed(
    {
        "bu": "BU",
        "segment": "SEG_OFICIAL",
        "book": "CARTEIRA",
        "portfolio": "PORTFOLIO",
        "channel": "CANAL",
        "product": "PRODUTO",
        "pay_method": "MEIO_PAGO",
        "financing_type": "TIPO_CREDITO",
        "instalments": "PARCELA_AGROUP",
        "measure": "P&L",
    }
)
FEEDS = {
    "forecast": Feed(
        {
            "kind": "TIPO",
            "portfolio": "CARTEIRA",
            "channel": "CANAL",
            "sub_channel": "SUB_CANAL",
            "segment": "SEGMENTO",
            "lifecycle": "CICLO_VIDA",
            "bu": "BU",
            "product": "Produto",
            "pay_method": "MOP",
            "release_schema": "MONEY_RELEASE_SCHEMA",
            "financing_type": "TYPE_FIN",
            "instalments": "PARCELAS",
        }
    ),
    "plan": Feed(
        {
            "month": "MES",
            "product": "PRODUTO",
            "portfolio": "CARTEIRA",
            "channel": "CANAL",
            "sub_channel": "SUB_CANAL",
            "segment": "SEGMENTO",
            "lifecycle": "CICLO_VIDA",
            "bu": "BU",
            "pay_method": "MOP",
            "amount": "TPV_PLANO",
        }
    ),
    "actual": Feed(
        {
            "month": "TIM_MONTH",
            "product": "PRODUTO",
            "portfolio": "CARTEIRA",
            "channel": "CANAL_AJUSTADO",
            "sub_channel": "SUB_CANAL_AJUSTADO",
            "segment": "CUST_SEGMENT_CROSS",
            "lifecycle": "CICLO_VIDA_M0_TRIANGULO",
            "pay_method": "METODO_PAGAMENTO",
            "amount": "SUM de TPV",
        }
    ),
    "plan_method": Feed(
        {
            "month": "MES",
            "product": "PRODUTO",
            "portfolio": "CARTEIRA",
            "pay_method": "MOP",
            "amount": "SUM de TPV",
        }
    ),
    "revision": _FORECAST_REVISION,
    "final": _FORECAST_REVISION,
    "actual_pivot": Feed(
        {
            "bu": "PRODUTO_MACRO",
            "segment": "CUST_SEGMENT_CROSS",
            "portfolio": "CARTEIRA",
            "channel": "SUB_CANAL_AJUSTADO",
            "product": "PRODUTO",
            "pay_method": "METODO2",
        },
        month_header=r"\A\d{3}\.\d{3}\z",
    ),
    "versions": Feed(
        {
            "version": "VERSION_DESC",
            "bu": "BU",
            "segment": "SEGMENT_DESC",
            "product": "PRODUCT_DESC",
            "pay_method": "PAYMENT_METHOD_DESC",
            "book": "BALANCE_SHEET_PORTFOLIO_DESC",
            "portfolio": "PORTFOLIO_DESC",
            "channel": "CHANNEL_DESC",
        },
        header_line=2,
    ),
}

# The `measure` value that identifies payment volume lines.
VOLUME_MEASURE = "TPV"


def current_files(exports: DataFrame, *feeds: str) -> DataFrame:
    """Return the latest non-empty file per territory and feed. Defaults to all feeds."""
    selected_df = filter_by_selections(exports, feed=feeds)
    # For a single feed, partition by territory alone so downstream aggregations avoid a shuffle.
    keys = ["territory_id"] if len(feeds) == 1 else ["territory_id", "feed"]
    candidates_df = prune_superseded(
        selected_df, keys, FILE_ORDER, is_non_empty("body")
    )
    return get_latest_records(candidates_df, keys, FILE_ORDER)


def parse_file_layouts(files_df: DataFrame) -> DataFrame:
    """Split each body into `header`, `header_line`, the `lines` below it and `month_columns`.

    Each month column is a struct of its zero-based `position` in the header and its `yyyymm`.
    """
    header_line = recode(
        "feed", {name: feed.header_line for name, feed in FEEDS.items()}, 1
    )
    patterns_by_feed = {name: feed.month_header for name, feed in FEEDS.items()}
    month_pattern = recode("feed", patterns_by_feed, MONTH_HEADER)

    def parse_month_column(name: Column, position: Column) -> Column:
        month = F.replace(name, F.lit("."), F.lit("")).try_cast("int")
        month_struct = F.struct(position.alias("position"), month.alias("yyyymm"))
        return F.when(F.regexp_like(name, month_pattern), month_struct)

    return (
        files_df.withColumns(
            {
                "lines": F.split(empty_if_null("body"), "\r?\n"),
                "header_line": header_line,
            }
        )
        .withColumns(
            {
                "header": F.split(
                    empty_if_null(F.try_element_at("lines", "header_line")), "\t"
                ),
                "lines": F.slice("lines", F.col("header_line") + 1, F.size("lines")),
            }
        )
        .withColumn(
            "month_columns", F.array_compact(F.transform("header", parse_month_column))
        )
    )


def data_lines(
    files_df: DataFrame, fields: Sequence[str], *, trimmed: bool = False
) -> DataFrame:
    """Return one row per non-empty line below the header, with `line_no` and a column per field.

    A field missing from the line, file or feed defaults to ''. The input may contain files
    from different feeds.
    """
    fields = ["amount", "month", *fields]
    # One position per field: null if the feed doesn't define it, -1 if this file lacks it.
    headers_by_feed = {
        name: list(map(feed.headers.get, fields)) for name, feed in FEEDS.items()
    }
    positions = F.transform(
        recode("feed", headers_by_feed), lambda name: index_of("header", name)
    )
    amount_columns_sql = """CASE WHEN positions[0] IS NULL THEN month_columns
        ELSE array(named_struct('position', positions[0], 'yyyymm', NULL)) END"""
    cell_template = "trim({})" if trimmed else "{}"
    return (
        parse_file_layouts(files_df)
        .withColumn("positions", positions)
        .select("*", F.posexplode_outer("lines").alias("offset", "line"))
        .where("line <> ''")
        .withColumn("cells", F.split("line", "\t"))
        .selectExpr(
            *FILE_ORDER,
            "territory_id",
            "feed",
            "header_line + offset + 1 AS line_no",
            *(
                cell_template.format(f"coalesce(get(cells, positions[{index}]), '')")
                + f" AS {field}"
                for index, field in enumerate(fields[1:], 1)
            ),
            "header",
            "cells",
            f"{amount_columns_sql} AS amount_columns",
        )
    )


def unpivot_amounts(lines_df: DataFrame) -> DataFrame:
    """Unpivot data lines into one row per amount cell.

    Adds the cell's `column_name` and `raw_text`, its `amount` (null unless a localized number)
    and its `yyyymm` (null if a long-format feed's month isn't six digits).
    """
    return (
        lines_df.select("*", F.inline_outer("amount_columns"))
        .where(F.col("position").isNotNull())
        .withColumns(
            {
                "yyyymm": F.coalesce("yyyymm", parse_yyyymm("month")),
                "column_name": F.get("header", "position"),
                "raw_text": empty_if_null(F.get("cells", "position")),
            }
        )
        .withColumn("amount", local_number("raw_text"))
        .drop("header", "cells", "amount_columns", "position", "month")
    )
