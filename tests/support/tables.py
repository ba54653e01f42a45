"""Builders for small test input tables. All figures, exports and sheets are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from planfold.sources.tables import OPERATION_COLUMNS, SCHEMAS

OPERATIONS_SCHEMA = f"""{OPERATION_COLUMNS},
    merchant_fee_amt decimal(18,2), sales_tax_amt decimal(18,2), term_cost_amt decimal(18,2),
    sales_tax_adj_amt decimal(18,2), sales_force_amt decimal(18,2), own_crew_amt decimal(18,2),
    novel_amt decimal(28,6), ctl_income_amt decimal(18,6)"""


class InputTables:
    """A directory of input tables. Each `add` appends a Parquet file; omitted columns are null."""

    def __init__(self, root_dir: Path):
        self.path = str(root_dir)

    def add(self, name: str, *rows: dict) -> None:
        ddl = OPERATIONS_SCHEMA if name == "unit_economics" else SCHEMAS[name]
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        typed_rows = [
            {key: _coerce_value(schema.field(key), row[key]) for key in row}
            for row in rows
        ]
        table_dir = Path(self.path, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            pa.Table.from_pylist(typed_rows, schema),
            table_dir / f"{file_index:03}.parquet",
        )


def make_operation(
    day: str = "2025-03-10", loaded: str = "2026-01-01", **columns
) -> dict:
    return {
        "ue_date": date.fromisoformat(day),
        "loaded_at": datetime.fromisoformat(loaded),
        "period_code": day[:4] + day[5:7],
        **columns,
    }


def mapped(
    field: str, line_no: str | None, line_class="PYL", map_name="UE", **columns
) -> dict:
    return {
        "field_name": field,
        "map_name": map_name,
        "line_class": line_class,
        "line_no": line_no,
        "line_name": field,
        "n1": line_no and f"{line_no[0]}. Margin",
        **columns,
    }


def make_fact(
    scenario: str, month: int, amount: object, territory: int = 1, **columns
) -> dict:
    key = {"territory_id": territory, "scenario": scenario, "yyyymm": month}
    return {**key, "segment": "SMB", "amount": amount, **columns}


def alias(vocabulary: str, dimension: str, raw_value: str, canonical: str) -> dict:
    key = {"vocabulary": vocabulary, "dim_name": dimension, "raw_value": raw_value}
    return {**key, "canonical": canonical}


def make_export(
    export_id: int, feed: str, *lines: str, territory=1, day=1, line_end="\n"
) -> dict:
    """Build an export file row, converting '|' delimiters in `lines` to tabs."""
    return {
        "export_id": export_id,
        "territory_id": territory,
        "feed": feed,
        "exported_at": datetime(2026, 5, day),
        "body": line_end.join(lines).replace("|", "\t"),
    }


def sheet(headers: Sequence[str], *rows: Iterable, first_row: int = 2) -> str:
    """Build the JSON payload for a sheet tab, padding short rows with empty cells."""
    return json.dumps(
        [
            {
                "row_number": row_number,
                **dict.fromkeys(headers, ""),
                **dict(zip(headers, row)),
            }
            for row_number, row in enumerate(rows, first_row)
        ]
    )


def make_pull(
    pull_id: int, tab: str, body: str | None, territory: int = 1, day: int = 1
) -> dict:
    return {
        "pull_id": pull_id,
        "territory_id": territory,
        "tab_name": tab,
        "pulled_at": datetime(2026, 5, day),
        "body": body,
    }


def _coerce_value(field: pa.Field, value: object) -> object:
    return (
        Decimal(str(value))
        if pa.types.is_decimal(field.type) and value is not None
        else value
    )
