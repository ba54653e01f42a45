"""Helpers for inspecting job output and query plans, and for injecting commit failures."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from planfold.storage import Location


def manifest(table_path: str) -> dict:
    return json.loads(max(Path(table_path, "manifests").glob("*.json")).read_text())


def list_data_files(table_path: str) -> list[Path]:
    subdirs = manifest(table_path)["parts"].values()
    return sorted(
        file for subdir in subdirs for file in Path(table_path, subdir).glob("part-*")
    )


def read_text_lines(table_path: str) -> list[str]:
    return [
        line
        for file in list_data_files(table_path)
        for line in file.read_text("utf-8").splitlines()
    ]


def read_json_records(table_path: str) -> list[dict]:
    def reject_non_finite(constant: str) -> None:
        raise AssertionError(f"{constant} is not JSON")

    return [
        json.loads(line, parse_constant=reject_non_finite)
        for line in read_text_lines(table_path)
    ]


def get_physical_plan(df: DataFrame) -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def get_scanned_metrics(df: DataFrame) -> set[str]:
    read_schemas = re.findall("ReadSchema: .*", get_physical_plan(df))
    return set(re.findall(r"\w+_amt", " ".join(read_schemas)))


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Inject a failure just before the `number`th commit record write and assert the job raises."""
    original_create, calls = Location.create, []

    def failing_create(location: Location, text: str) -> None:
        calls.append(location)
        if len(calls) == number:
            raise OSError("stopped by the test")
        original_create(location, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "create", failing_create)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
