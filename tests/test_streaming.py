"""Tests that streams match batch results regardless of arrival order, restarts and replays."""

from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from lossbook.schemas import IMPACT
from lossbook.sources.tables import table_path
from lossbook.sources.warehouse import Warehouse
from lossbook.sql_definitions import sql_for
from lossbook.streaming.incidents import MONTHLY_GOLD, keep_monthly_gold
from lossbook.streaming.jobs import STREAM_JOBS, StreamJob
from lossbook.streaming.keyed_table import KeyedTable
from lossbook.streaming.reports import QUARANTINED_REPORTS
from lossbook.streaming.runner import StreamRunner, read_stream
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
    collect_values,
    write_input,
)

NUM_DELIVERIES = 3
TIME_COLUMNS = {"incident_reports": "received_at", "analyst_labels": "labeled_at"}


def shuffled(name: str, rows: list) -> list:
    return Random(name).sample(rows, len(rows))


def in_time_order(name: str, rows: list) -> list:
    return sorted(rows, key=lambda row: row[TIME_COLUMNS[name]])


def run_incrementally_with_restarts(
    job: StreamJob, data_dir: str, landing_dir: Path, warehouse: Warehouse, order_rows
):
    """Restart the job for each delivery, simulating one crash before a batch is committed."""
    for part in range(NUM_DELIVERIES):
        for name in job.inputs:
            rows = order_rows(
                name, pq.read_table(table_path(data_dir, name)).to_pylist()
            )
            chunk = rows[
                len(rows)
                * part
                // NUM_DELIVERIES : len(rows)
                * (part + 1)
                // NUM_DELIVERIES
            ]
            write_input(
                Path(table_path(str(landing_dir), name), f"{part}.parquet"), name, chunk
            )
        checkpoint_dir = Path(warehouse.path("_checkpoints").removeprefix("file:"))
        for commit_file in checkpoint_dir.glob("*/commits/*1*"):
            commit_file.unlink()
        result_df = job.run(str(landing_dir), StreamRunner(warehouse))
    return result_df


@pytest.mark.parametrize(
    ("job", "definition", "arrange"),
    [
        ("bronze", "medallion_bronze", shuffled),
        ("incidents", "stream_new_incidents", shuffled),
        ("monthly-gold", "stream_monthly_gold", shuffled),
        ("incident-states", "stream_incident_state", shuffled),
        ("classify", "stream_classify_reports", shuffled),
        ("severity-windows", "stream_high_severity_windows", shuffled),
        ("reply-matches", "stream_reply_matching", shuffled),
        ("overdue-alerts", "stream_overdue_escalations", shuffled),
        ("overdue-alerts", "stream_overdue_escalations", in_time_order),
    ],
)
def test_restarted_stream_matches_batch_result(
    awkward_dir, warehouse, tmp_path, job, definition, arrange
):
    result_df = run_incrementally_with_restarts(
        STREAM_JOBS[job], awkward_dir, tmp_path, warehouse, arrange
    )
    expected = run_sql(awkward_dir, sql_for(definition))
    assert_same_rows(collect_rows(result_df.select(*expected[0])), expected)


def test_running_stream_updates_monthly_totals_on_out_of_order_delivery(
    spark, warehouse, tmp_path
):
    landing_dir = Path(table_path(str(tmp_path), "landed_incidents"))
    landing_dir.mkdir()
    landed_df = read_stream(spark, str(tmp_path), "landed_incidents")
    (query,) = keep_monthly_gold(
        landed_df, StreamRunner(warehouse, interval="100 milliseconds")
    )
    try:
        for landing_seq, month in ((2, "2025-02"), (1, "2025-01")):
            row = {
                "landing_seq": landing_seq,
                "incident_id": "A",
                "date_occurred": f"{month}-15",
            }
            write_input(landing_dir / "_arriving", "landed_incidents", [row])
            (landing_dir / "_arriving").rename(landing_dir / f"{landing_seq}.parquet")
            # The first call may return after a directory listing that predates the new file.
            query.processAllAvailable()
            query.processAllAvailable()
            counts = collect_values(
                MONTHLY_GOLD.read(warehouse), "month", "incident_count"
            )
            assert counts == [(month, 1)]
    finally:
        query.stop()


def test_only_superseded_loss_triggers_scan_and_leaves_no_rounding_error(
    warehouse, tmp_path
):
    def ingest_batch(part: int, *deliveries: tuple) -> list[float]:
        columns = ("landing_seq", "incident_id", IMPACT)
        rows = [dict(zip(columns, delivery, strict=True)) for delivery in deliveries]
        landing_dir = Path(table_path(str(tmp_path), "landed_incidents"))
        write_input(landing_dir / f"{part}.parquet", "landed_incidents", rows)
        result_df = STREAM_JOBS["monthly-gold"].run(
            str(tmp_path), StreamRunner(warehouse)
        )
        return collect_values(result_df, "stated_impact_eur")

    with patch.object(KeyedTable, "find", side_effect=AssertionError("scanned")):
        assert ingest_batch(0, (5, "A", 1e18)) == [1e18]
        assert ingest_batch(1, (6, "B", 12.34), (5, "A", 1e18), (7, "A", 3.0)) == [1e18]
    assert ingest_batch(2, (1, "A", 10.0)) == [22.34]


def test_late_reports_are_quarantined_once(awkward_dir, warehouse):
    STREAM_JOBS["severity-windows"].run(awkward_dir, StreamRunner(warehouse))
    expected_sql = """SELECT DISTINCT * FROM incident_reports
        WHERE submitted_at IS NULL OR submitted_at + INTERVAL 72 HOUR < received_at"""
    assert_same_rows(
        collect_rows(warehouse.read(QUARANTINED_REPORTS)),
        run_sql(awkward_dir, expected_sql),
    )


def test_keyed_table_returns_latest_state_after_each_batch_and_snapshot(
    spark, warehouse
):
    table = KeyedTable(
        "stock",
        "item string, amount int",
        keys=["item"],
        live_if="amount > 0",
        snapshot_every=3,
    )
    batches = [
        {"a": 1, None: 2},
        {"a": 3, "b": 4},
        {None: 0},
        {"c": 5, "b": 0},
        {},
        {None: 6},
    ]
    assert table.read(warehouse).isEmpty()
    expected = {}
    for batch_id, changes in enumerate(batches):
        table.write(
            warehouse, create_df(spark, table.schema, changes.items()), batch_id
        )
        expected = {
            item: amount for item, amount in (expected | changes).items() if amount
        }
        assert sorted(collect_values(table.read(warehouse), "amount")) == sorted(
            expected.values()
        )

    uncommitted_dir = Path(
        warehouse.path(f"stock/{len(batches)}").removeprefix("file:")
    )
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part.parquet").write_text("cut off")
    assert dict(collect_values(table.read(warehouse), "item", "amount")) == expected


def test_keyed_table_expires_only_superseded_batches_from_current_run(spark, warehouse):
    previous_run_table, current_run_table = (
        KeyedTable("stock", "item int", keys=["item"], snapshot_every=2)
        for _ in range(2)
    )
    for batch_id in range(9):
        table = current_run_table if batch_id else previous_run_table
        table.write(warehouse, create_df(spark, table.schema, [(batch_id,)]), batch_id)
    assert [folder.name for folder in (warehouse.location / "stock").children()] == [
        *"045678"
    ]
    assert sorted(collect_values(current_run_table.read(warehouse), "item")) == list(
        range(9)
    )
