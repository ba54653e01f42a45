"""Tables that are overwritten atomically, in full or by partition, by committing a manifest.

    <table>/releases/<id>/[part=<value>/]   immutable data files written by Spark
    <table>/manifests/<number>.json         the latest manifest lists the active folders

A run writes a new release and then commits a manifest. Until the commit, readers see the
previous snapshot, which also lets a job read the table it is overwriting. This module never
deletes data; `unused_folders` lists cleanup candidates for a retention job.
"""

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from planfold.functions.columns import ColumnOrName, as_column
from planfold.sinks.counts import RunMetrics
from planfold.sinks.journal import Journal
from planfold.storage import Location, output_folder

logger = logging.getLogger(__name__)

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: Mapping[str, str] = field(default_factory=dict)


def delimited_format(separator: str) -> FileFormat:
    """Build a UTF-8 CSV format with a header, spreadsheet-style quoting and empty cells for nulls."""
    return FileFormat(
        "csv",
        {
            "sep": separator,
            "header": "true",
            "escape": '"',
            "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
    )


def _json_lines_format(*, with_nulls: bool) -> FileFormat:
    """Build a JSON Lines format that preserves microseconds and fails on malformed records."""
    return FileFormat(
        "json",
        {
            "ignoreNullFields": str(not with_nulls).lower(),
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "mode": "FAILFAST",
        },
    )


PARQUET = FileFormat("parquet")
# Unquoted to match the planning tools' exports, so cells must not contain tabs or line breaks.
PLAIN_TSV = FileFormat(
    "csv", {**delimited_format("\t").options, "quote": "", "emptyValue": ""}
)
JSON = _json_lines_format(with_nulls=True)
JSON_WITHOUT_NULLS = _json_lines_format(with_nulls=False)


class PublishedTable:
    """A snapshot of the table at `path`, taken when opened. Without a path, a new folder is used.

    `divided_by` is the partition key. Each value gets its own folder, which can be read or
    overwritten independently. Use a low-cardinality key, such as month or scenario. Null and ''
    share the partition named ''. `ordered_by` sorts the rows within each file.

    Each task writes one file per partition it has rows for, so dozens of partitions produce many
    small files. `gather_parts` avoids this by rebalancing first, at the cost of a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        file_format: FileFormat = PARQUET,
        *,
        divided_by: ColumnOrName | None = None,
        gather_parts: bool = False,
        ordered_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._root = Location(spark, output_folder(spark, path))
        self._format = file_format
        self._divided_by = divided_by
        self._gather_parts = gather_parts
        self._ordered_by = ordered_by
        self._journal = Journal(self._root / "manifests")

    @property
    def exists(self) -> bool:
        return self._journal.last is not None

    @property
    def manifest(self) -> dict:
        """The current manifest: `last_updated`, active folders, job notes, metrics and `row_count`.

        After a partition-level write, `rows_written` replaces `row_count` and covers only the
        partitions written.
        """
        if self._journal.last is None:
            raise FileNotFoundError(f"nothing has been published at {self._root.path}")
        return self._journal.last

    @property
    def notes(self) -> dict:
        return self.manifest["notes"] if self.exists else {}

    @property
    def parts(self) -> dict[str, str]:
        """The folder of each non-empty partition, relative to the table root."""
        return self.manifest["parts"] if self.exists else {}

    def read(
        self, parts: Iterable[str] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read the table or selected partitions. With `schema`, an unpublished table is empty."""
        schema = schema or self.manifest["schema"]
        selected_partitions = (
            self.parts.keys() if parts is None else self.parts.keys() & set(parts)
        )
        if not selected_partitions:
            return self._spark.createDataFrame([], schema).limit(0)
        stored_format = FileFormat(self.manifest["format"], self.manifest["options"])
        return self._load(
            [self.parts[partition] for partition in selected_partitions],
            stored_format,
            schema,
        )

    def replace(
        self,
        df: DataFrame,
        *,
        parts: Iterable[str] | None = None,
        notes: Mapping | None = None,
        figures: RunMetrics | None = None,
    ) -> "PublishedTable":
        """Overwrite the whole table, or only the partitions in `parts`, with `df`.

        A listed partition is dropped if `df` has no rows for it.
        `notes` are metadata committed with the data, so a job can use them to track progress.
        Existing notes describe existing data, so they are kept only on a partition overwrite.
        `figures` are metrics observed while computing `df`, logged and stored in the manifest.
        """
        figures = figures or RunMetrics()
        count_metric = "row_count" if parts is None else "rows_written"
        written_partitions, metrics = self._write_release(df, figures, count_metric)
        if parts is None:
            return self._commit(df, written_partitions, notes or {}, metrics)
        target_partitions = set(parts)
        if unexpected_partitions := written_partitions.keys() - target_partitions:
            raise ValueError(
                f"rows fall outside the parts being replaced: {sorted(unexpected_partitions)}"
            )
        retained_partitions = {
            name: folder
            for name, folder in self.parts.items()
            if name not in target_partitions
        }
        return self._commit(
            df,
            retained_partitions | written_partitions,
            {**self.notes, **(notes or {})},
            metrics,
        )

    def add(self, df: DataFrame, *, notes: Mapping | None = None) -> "PublishedTable":
        """Append `df` as new partitions. Raises `ValueError` if any of them already exists."""
        written_partitions, metrics = self._write_release(
            df, RunMetrics(), "rows_written"
        )
        if conflicting_partitions := written_partitions.keys() & self.parts.keys():
            raise ValueError(
                f"rows fall into parts that exist already: {sorted(conflicting_partitions)}"
            )
        return self._commit(
            df,
            self.parts | written_partitions,
            {**self.notes, **(notes or {})},
            metrics,
        )

    def unused_folders(self) -> list[str]:
        """List releases the manifest doesn't reference: superseded, abandoned or in progress."""
        active_releases = {folder.split("/")[1] for folder in self.parts.values()}
        releases = self._root / "releases"
        return [
            f"{releases.path}/{name}"
            for name in releases.names()
            if name not in active_releases
        ]

    def _commit(
        self,
        df: DataFrame,
        parts: dict[str, str],
        notes: Mapping,
        metrics: dict[str, object],
    ) -> "PublishedTable":
        self._journal.append(
            {
                "last_updated": datetime.now(UTC).isoformat(timespec="seconds"),
                **metrics,
                "notes": dict(notes),
                "format": self._format.name,
                "options": dict(self._format.options),
                "schema": df.schema.toNullable().toDDL(),
                "parts": parts,
            }
        )
        logger.info("published %s: %s", self._root.path, metrics)
        return self

    def _load(
        self, folders: Iterable[str], file_format: FileFormat, schema: str
    ) -> DataFrame:
        paths = sorted(f"{self._root.path}/{folder}" for folder in folders)
        return self._spark.read.load(
            paths, file_format.name, schema, **file_format.options
        )

    def _write_release(
        self, df: DataFrame, figures: RunMetrics, count_metric: str
    ) -> tuple[dict[str, str], dict[str, object]]:
        """Write a release and return its partition folders and metrics, including the row count."""
        schema = df.schema.toNullable().toDDL()
        release = f"releases/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        folder = self._root / release
        partition_columns = []
        if self._divided_by is not None:
            partition_columns = [_PARTITION_COLUMN]
            df = df.withColumn(_PARTITION_COLUMN, as_column(self._divided_by))
        if self._gather_parts:
            # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        # Count rows in the write stage, where task retries are never double-counted.
        df = figures.count(df, count_metric)
        if self._ordered_by:
            df = df.sortWithinPartitions(*partition_columns, *self._ordered_by)
        writer = df.write.format(self._format.name).options(**self._format.options)
        writer.save(folder.path, partitionBy=partition_columns or None)
        written_partitions = {"": release}
        if partition_columns:
            written_partitions = {
                _parse_partition_value(name): f"{release}/{name}"
                for name in folder.names(f"{_PARTITION_COLUMN}=*")
            }
        metrics = figures.values()
        if count_metric not in metrics:
            metrics[count_metric] = self._load(
                written_partitions.values(), self._format, schema
            ).count()
        return written_partitions, metrics


def _parse_partition_value(folder_name: str) -> str:
    value = unquote(folder_name.removeprefix(f"{_PARTITION_COLUMN}="))
    return "" if value == _DEFAULT_PARTITION else value
