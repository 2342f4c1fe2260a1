"""Tests for warehouse tables and scratch storage, including recovery from interrupted writes."""

from pathlib import Path
from unittest.mock import MagicMock, patch
from uuid import uuid4

import pytest
from pyspark.sql.types import StructType

from lossbook.sources.filesystem import OwnedFolder, SharedPath
from lossbook.sources.scratch import (
    materialize,
    materialize_result,
    release_scratch,
    get_checkpoint_dir,
)
from lossbook.sources.summaries import refresh_summary
from lossbook.sources.warehouse import Table, Warehouse
from tests.support import SimulatedCrash, create_df, reopen_warehouse, collect_values

SCHEMA = "id string, month string, amount int"
TABLE = Table(
    "ledger",
    StructType().add("id", "string").add("month", "string").add("amount", "integer"),
    partition_by=("month",),
)
ROWS = [("a", "2025-01", 1), ("b", "2025-02", 2), ("c", None, 3), (None, "2025-03", 4)]


def stored(warehouse: Warehouse) -> list[tuple]:
    return collect_values(
        warehouse.read(TABLE).orderBy("amount"), "id", "month", "amount"
    )


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
@pytest.mark.parametrize("rows", [ROWS[:2], []])
def test_replaced_table_is_readable_without_catalog_entry(
    spark, tmp_path, table_format, rows
):
    namespace = f"replaced_{uuid4().hex}"
    warehouse = Warehouse(spark, str(tmp_path / "with space"), namespace, table_format)
    warehouse.replace(TABLE, create_df(spark, SCHEMA, ROWS))
    warehouse.replace(TABLE, create_df(spark, SCHEMA, rows))
    assert spark.sql(f"SELECT * FROM {namespace}.ledger").count() == len(rows)
    assert stored(reopen_warehouse(warehouse)) == rows


def test_insert_missing_skips_existing_keys(spark, warehouse):
    warehouse.insert_missing(TABLE, create_df(spark, SCHEMA, ROWS[:2]), ["id"])
    inserted_df = warehouse.insert_missing(
        TABLE, create_df(spark, SCHEMA, ROWS[:3]), ["id"]
    )
    assert collect_values(inserted_df, "id") == ["c"]
    assert stored(warehouse) == ROWS[:3]


def test_append_ignores_uncommitted_files_from_interrupted_append(spark, warehouse):
    warehouse.replace(TABLE, create_df(spark, SCHEMA, ROWS[:1]))
    stale_task_dir = warehouse.path(f"{TABLE.name}/_temporary/0/task_1_0001_m_000000")
    create_df(spark, SCHEMA, ROWS[1:2]).write.partitionBy("month").parquet(
        stale_task_dir
    )
    warehouse.insert_missing(TABLE, create_df(spark, SCHEMA, ROWS[1:2]), ["id"])
    assert stored(warehouse) == ROWS[:2]


def test_merge_upserts_and_deletes_without_rewriting_other_partitions(spark, warehouse):
    warehouse.replace(TABLE, create_df(spark, SCHEMA, ROWS))
    upserts = [("a", "2025-04", 5), (None, "2025-03", 6), ("d", "2025-03", 7)]
    deletes_df = create_df(spark, "id string", [("c",), ("unknown",)])
    original_files = collect_values(
        _get_row_file_paths(warehouse).filter("id = 'b'"), "file"
    )

    warehouse.merge(TABLE, "id", create_df(spark, SCHEMA, upserts), deletes_df)

    assert (
        stored(warehouse) == stored(reopen_warehouse(warehouse)) == [ROWS[1], *upserts]
    )
    assert (
        collect_values(_get_row_file_paths(warehouse).filter("id = 'b'"), "file")
        == original_files
    )


def test_merge_writes_few_files_without_shuffling_table(spark, warehouse):
    rows = [(f"id{i}", f"2025-0{i % 3 + 1}", i) for i in range(300)]
    warehouse.replace(TABLE, create_df(spark, SCHEMA, rows))
    upserts = [(key, "2025-02", 1_000 + amount) for key, _, amount in rows[:20]]
    plans, original_writer = [], Warehouse._writer

    def writer_spy(self, table, df):
        writer = original_writer(self, table, df)
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return writer

    with patch.object(Warehouse, "_writer", writer_spy):
        warehouse.merge(TABLE, "id", create_df(spark, SCHEMA, upserts))
    assert stored(warehouse) == rows[20:] + upserts
    assert ["Exchange" in plan for plan in plans] == [False]
    assert len(warehouse.read(TABLE).inputFiles()) <= 2 * 3


def _get_row_file_paths(warehouse: Warehouse):
    return warehouse.read(TABLE).selectExpr("id", "input_file_name() AS file")


def _crash_during_partition_swap(
    spark, warehouse: Warehouse, upserts: list[tuple]
) -> None:
    """Run a merge that crashes after clearing the old partition but before writing the new one."""

    def truncate_and_crash(*_):
        partition = f"{warehouse.full_name(TABLE)} PARTITION (month = '2025-01')"
        spark.sql(f"INSERT OVERWRITE {partition} SELECT '', 0 WHERE false")
        raise SimulatedCrash

    with patch.object(
        Warehouse, "replace_partitions", truncate_and_crash
    ), pytest.raises(SimulatedCrash):
        warehouse.merge(TABLE, "id", create_df(spark, SCHEMA, upserts))


def test_next_merge_completes_interrupted_merge(spark, warehouse):
    warehouse.replace(TABLE, create_df(spark, SCHEMA, ROWS))
    _crash_during_partition_swap(spark, warehouse, [("d", "2025-01", 5)])
    assert ROWS[0] not in stored(warehouse)

    reopened = reopen_warehouse(warehouse)
    reopened.merge(TABLE, "id", create_df(spark, SCHEMA, [("e", "2025-02", 6)]))
    assert stored(reopened) == [*ROWS, ("d", "2025-01", 5), ("e", "2025-02", 6)]


def test_merge_commits_existing_and_new_rows_in_one_idempotent_overwrite(
    spark, warehouse
):
    warehouse.replace(TABLE, create_df(spark, SCHEMA, ROWS))
    upserts = [("d", "2025-01", 5), ("e", None, 6)]
    overwrite = Warehouse.replace_partitions

    def overwrite_and_crash(*args) -> None:
        overwrite(*args)
        raise SimulatedCrash

    with patch.object(
        Warehouse, "replace_partitions", overwrite_and_crash
    ), pytest.raises(SimulatedCrash):
        warehouse.merge(TABLE, "id", create_df(spark, SCHEMA, upserts))
    assert stored(warehouse) == ROWS + upserts
    reopened = reopen_warehouse(warehouse)
    reopened.read_for_update(TABLE)
    assert stored(reopened) == ROWS + upserts


def test_summary_refresh_reads_only_changed_partitions(spark, warehouse):
    months_read = []

    def compute_totals(df):
        months_read.append(set(collect_values(df, "month")))
        return df.groupBy("month").sum("amount").toDF("month", "total")

    warehouse.replace(TABLE, create_df(spark, SCHEMA, [*ROWS, ("d", None, 5)]))
    refresh_summary(warehouse, Table("totals"), TABLE, compute_totals)
    deletes_df = create_df(spark, "id string", [("c",)])
    warehouse.merge(
        TABLE, "id", create_df(spark, SCHEMA, [("a", "2025-02", 9)]), deletes_df
    )
    summary_df = refresh_summary(
        reopen_warehouse(warehouse), Table("totals"), TABLE, compute_totals
    )

    assert dict(collect_values(summary_df, "month", "total")) == {
        "2025-02": 11,
        "2025-03": 4,
        None: 5,
    }
    assert months_read[1] == {"2025-02", None}


def test_replace_discards_interrupted_merge(spark, warehouse):
    warehouse.replace(TABLE, create_df(spark, SCHEMA, ROWS))
    _crash_during_partition_swap(spark, warehouse, [("d", "2025-01", 5)])
    warehouse.replace(TABLE, create_df(spark, SCHEMA, ROWS[1:]))
    warehouse.read_for_update(TABLE)
    assert stored(warehouse) == ROWS[1:]


def test_rejects_namespace_owned_by_another_warehouse(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path), warehouse.namespace)


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="ledger"):
        warehouse.read(TABLE)


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_release_scratch_removes_only_own_files_from_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unrelated_file = checkpoint_dir / "of another application"
    unrelated_file.touch()
    materialize(spark.range(3))
    assert list(checkpoint_dir.rglob("*.parquet"))

    release_scratch()
    assert not list(checkpoint_dir.rglob("*.parquet"))
    assert unrelated_file.exists()


def test_materialize_result_removes_intermediate_files(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert materialize_result(spark, compute).count() == 2
    assert not any(
        SharedPath(spark, file).exists() for file in intermediate_dfs[0].inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
