from pathlib import Path
from threading import Event
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import Observation

from planfold.errors import ConcurrentRunError
from planfold.sinks import counts
from planfold.sinks.keyed import KeyedTable, read_published
from planfold.sinks.published import JSON, PublishedTable
from planfold.storage import shared_folder
from tests.support.compare import assert_same_rows
from tests.support.outputs import list_data_files, stopped_at_commit


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(f"FROM VALUES {values} t(name, value)")


def test_special_partition_values_round_trip(spark, rows, target):
    special_values_df = rows(
        "('3+9 VF', 1), ('a/b=%41*{x}', 2), ('', 3), (NULL, 4), ('007', 5)"
    )
    table = PublishedTable(spark, target, divided_by="name").replace(special_values_df)
    assert set(table.parts) == {"3+9 VF", "a/b=%41*{x}", "", "007"}
    assert table.manifest["row_count"] == 5
    assert_same_rows(PublishedTable(spark, target).read(), special_values_df)


def test_overwrite_replaces_or_clears_only_selected_partitions(spark, rows, target):
    table = PublishedTable(spark, target, divided_by="name")
    original_partitions = table.replace(
        rows("('a', 1), ('b', 2), ('c', 3)"), notes={"kept": 1}
    ).parts
    table.replace(rows("('a', 10)"), parts=["a", "b"])
    assert_same_rows(table.read(), [("a", 10), ("c", 3)])
    assert table.parts["c"] == original_partitions["c"]
    assert table.notes == {"kept": 1}
    with pytest.raises(ValueError, match="outside the parts"):
        table.replace(rows("('c', 30)"), parts=["a"])


def test_interrupted_run_preserves_previous_table_and_data_files(spark, rows, target):
    PublishedTable(spark, target, JSON).replace(rows("('old', 1)"))
    old_files = list_data_files(target)
    with stopped_at_commit(1):
        PublishedTable(spark, target, JSON).replace(rows("('lost', 2)"))
    table = PublishedTable(spark, target, JSON)
    assert_same_rows(table.read(), [("old", 1)])
    assert len(table.replace(rows("('new', 3)")).unused_folders()) == 2
    assert all(map(Path.exists, old_files))


def test_retried_task_output_is_written_and_counted_once(spark, target):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a lost executor, made up for the test")

    input_df = spark.range(100, numPartitions=2)
    table = PublishedTable(spark, target).replace(
        input_df.mapInArrow(fail_first_attempt, input_df.schema)
    )
    assert table.manifest["row_count"] == 100
    assert_same_rows(table.read(), input_df)


def test_row_count_falls_back_to_files_on_observation_timeout(
    spark, rows, target, monkeypatch
):
    monkeypatch.setattr(counts, "WAIT_SECONDS", 0.1)
    monkeypatch.setattr(Observation, "get", property(lambda _: Event().wait()))
    table = PublishedTable(spark, target, divided_by="name").replace(
        rows("('a', 1), ('b', 2)")
    )
    assert table.manifest["row_count"] == 2


def test_keyed_table_returns_latest_rows_per_key_across_compaction(spark, target):
    table = KeyedTable(spark, target, ["key"], ["day"], required="value")
    batches = [
        "('a', 1, 1), ('a', 1, 1), ('b', 1, 2), ('c', 1, 3)",
        "('a', 1, 1), ('a', 1, 1), ('b', 3, NULL), ('c', 2, 4)",
        "('b', 2, 5)",
    ]
    for batch_id, values in enumerate(batches):
        for _ in range(2):
            table.put(spark.sql(f"FROM VALUES {values} t(key, day, value)"), batch_id)
        table.compact(max_parts=1 if batch_id < 2 else 2)
    assert_same_rows(
        read_published(spark, target), [("a", 1, 1), ("a", 1, 1), ("c", 2, 4)]
    )
    assert PublishedTable(spark, target).read().count() == 5


def test_rejects_conflicting_concurrent_write(spark, rows, target):
    first_writer = PublishedTable(spark, target)
    stale_writer = PublishedTable(spark, target)
    first_writer.replace(rows("('faster', 1)"))
    with pytest.raises(ConcurrentRunError):
        stale_writer.replace(rows("('slower', 2)"))
    assert_same_rows(PublishedTable(spark, target).read(), [("faster", 1)])


@pytest.mark.parametrize("gather_parts", [False, True])
def test_partitioned_table_is_sorted_within_files(spark, target, gather_parts):
    unsorted_df = spark.range(0, 2000, 1, 4).selectExpr(
        "string(id % 3) AS name", "hash(id) AS value"
    )
    layout = {
        "divided_by": "name",
        "gather_parts": gather_parts,
        "ordered_by": ["value"],
    }
    PublishedTable(spark, target, **layout).replace(unsorted_df)
    assert len(list_data_files(target)) == (3 if gather_parts else 3 * 4)
    for file in list_data_files(target):
        values = pq.ParquetFile(file).read()["value"].to_pylist()
        assert len(values) > 1 and values == sorted(values)


def test_skewed_partition_is_written_by_multiple_tasks(spark, target):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    skewed_df = session.range(0, 200_000, 1, 8).selectExpr(
        "IF(id < 5, 'light', 'heavy') name", "id"
    )
    PublishedTable(session, target, divided_by="name", gather_parts=True).replace(
        skewed_df
    )
    partition_dirs = [file.parent.name for file in list_data_files(target)]
    assert (
        partition_dirs.count("part=light") == 1
        and partition_dirs.count("part=heavy") >= 4
    )


def test_empty_result_is_published_with_schema(spark, rows, target):
    empty_df = rows("('a', 1)").where("value < 0")
    table = PublishedTable(spark, target, divided_by="name").replace(empty_df)
    assert table.manifest["row_count"] == 0
    assert (table.read().dtypes, table.read().count()) == (empty_df.dtypes, 0)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
