"""Build a copy of the sample tables with synthetic, fuzzed rows appended.

The added rows cover null, padded and special-character strings, extreme and offsetting amounts,
exports with missing columns, sheet tabs with missing rows and documents with missing series.
Keys and required columns remain valid.
"""

import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import TABLES

ID_OFFSET = 1_000_000
EDGE_CASE_TEXTS = (
    "",
    " ",
    "-",
    " QR",
    "qr",
    "Ação",
    "😀",
    "a/b=c",
    'it\'s "so"',
    "back\\slash",
    "%41",
)
EDGE_CASE_NUMBERS = (
    "",
    "-",
    "0",
    "-0",
    "0,005",
    "2,5",
    "-3,5",
    "1.5",
    ".1.",
    " 7 ",
    "1e3",
    "9" * 15,
)
EDGE_CASE_CELLS = (None, 0, 5.0, -2.5, "1E3", " 2,5 ", "1.2.3", *EDGE_CASE_TEXTS)

# Non-nullable columns of each fact table.
REQUIRED_COLUMNS = {
    "unit_economics": ("operation_id", "loaded_at"),
    "pnl_cube": (),
    "version_ledger": (),
    "scenario_facts": ("territory_id", "scenario", "yyyymm"),
    "headcount_vectors": ("territory_id", "fiscal_year"),
}


def write_fuzzed_copy(sample_dir: str, output_dir: Path, seed: int) -> None:
    rng = random.Random(seed)
    fuzzers = {"export_files": _fuzz_export, "cube_documents": _fuzz_document}
    fuzzers |= dict.fromkeys(("sheet_pulls", "adhoc_pulls"), _fuzz_pull)
    for name in TABLES:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        fuzzed_rows = []
        if name in REQUIRED_COLUMNS:
            sampled = table.take(
                rng.sample(range(len(table)), len(table) // 5)
            ).to_pylist()
            fields = [
                field
                for field in table.schema
                if field.name not in REQUIRED_COLUMNS[name]
            ]
            fuzzed_rows = [
                fuzzed for row in sampled for fuzzed in _fuzz_fact_row(rng, row, fields)
            ]
        elif name in fuzzers:
            fuzzed_rows = [
                _fuzz_delivery(seed, row, fuzzers[name]) for row in table.to_pylist()
            ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(fuzzed_rows, table.schema)]
        )
        pq.write_table(combined, output_dir / f"{name}.parquet")


def _fuzz_fact_row(
    chance: random.Random, row: dict, fields: list[pa.Field]
) -> list[dict]:
    """Fuzz a row and move it to a sparse group, sometimes adding a duplicate or reversal row."""
    if "territory_id" in row:
        row["territory_id"] = ID_OFFSET + chance.randrange(200)
    if "pnl_slug" in row:
        row["sub_bu"] = f"unit {chance.randrange(50)}"
    for field in fields:
        if row[field.name] is not None and chance.random() < 0.1:
            row[field.name] = chance.choice([None, *_edge_case_values(field.type)])
    reversal = {
        key: -value if isinstance(value, Decimal) else value
        for key, value in row.items()
    }
    return [row, *chance.choice([[], [], [row], [reversal]])]


def _edge_case_values(data_type: pa.DataType) -> tuple:
    if pa.types.is_string(data_type):
        return EDGE_CASE_TEXTS
    if pa.types.is_decimal(data_type):
        max_value = Decimal("9" * (data_type.precision - data_type.scale))
        return (Decimal(0), Decimal("-0.01"), Decimal("0.5"), max_value, -max_value)
    if pa.types.is_floating(data_type):
        return (0.0, float("nan"), float("inf"), -1e12)
    if pa.types.is_list(data_type):
        return ([], [None], [-3] * 12, [2**31 - 1] * 13)
    return ()


def _fuzz_delivery(seed: int, row: dict, fuzzer) -> dict:
    """Copy a delivery to a new territory and fuzz its body.

    The RNG seed includes the row's IDs, so duplicates are fuzzed identically and remain duplicates.
    """
    ids = {key: value + ID_OFFSET for key, value in row.items() if key.endswith("_id")}
    try:
        body = row["body"] and fuzzer(random.Random(f"{seed} {ids}"), row["body"])
    except json.JSONDecodeError:
        body = row["body"]
    return row | ids | {"body": body}


def _fuzz_export(chance: random.Random, body: str) -> str:
    dropped_column, lines = chance.randrange(20), []
    for line_index, line in enumerate(
        body.splitlines()[: chance.choice([1, 2, *[None] * 8])]
    ):
        cells = [cell for i, cell in enumerate(line.split("\t")) if i != dropped_column]
        if line_index > 1:
            edge_cases = (*EDGE_CASE_TEXTS, *EDGE_CASE_NUMBERS, "202613")
            cells = [
                chance.choice(edge_cases) if chance.random() < 0.1 else cell
                for cell in cells
            ]
            cells = chance.choice([[" "], cells[:3], [*cells, "extra"], *[cells] * 12])
        lines.append("\t".join(cells) + chance.choice(["\n", "\r\n"]))
    return "".join(lines)


def _fuzz_pull(chance: random.Random, body: str) -> str:
    def fuzz_cell(key: str, cell: object) -> object:
        if key == "row_number" or chance.random() > 0.08:
            return cell
        if isinstance(cell, str):
            return chance.choice(
                [*EDGE_CASE_CELLS, *[f" {cell} ", cell.swapcase()] * 8]
            )
        return chance.choice(
            [*EDGE_CASE_CELLS, *[1e-7, float(cell or 0), f" {cell}"] * 5]
        )

    rows = json.loads(body)
    if not isinstance(rows, list):
        return body
    sampled = [row for row in rows if chance.random() > 0.1]
    return json.dumps(
        [{key: fuzz_cell(key, row[key]) for key in row} for row in sampled], indent=1
    )


def _fuzz_document(chance: random.Random, body: str) -> str:
    def prune_randomly(value: object) -> object:
        if isinstance(value, dict):
            return {
                key: prune_randomly(child)
                for key, child in value.items()
                if chance.random() > 0.1
            }
        return value[: chance.choice([0, 5, None, None, None])]

    document = json.loads(body)
    chance.shuffle(document["months"])
    return json.dumps(prune_randomly(document))
