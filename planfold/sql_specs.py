"""Reference SQL queries for validating job output on DuckDB.

Each query is stored next to its job as `<name>.sql`. Dependencies are declared in a line such as
`-- uses: volume_rows` and are included as common table expressions.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_spec(name: str) -> bool:
    return name in _load_statements()


def build_spec_sql(name: str) -> str:
    """Build a self-contained query over views named after the input tables."""
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return _load_statements()[name]
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_load_statements()[dep]})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_load_statements()[name]})"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    all_deps = (
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    )
    return [*dict.fromkeys(all_deps), name]
