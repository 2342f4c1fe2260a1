"""End-to-end tests for the CLI subcommands. Report texts are synthetic."""

from collections.abc import Callable
from uuid import uuid4

import pytest

from lossbook.cli import main
from lossbook.sources.csv_files import write_csv
from lossbook.sources.tables import read_table, table_path
from tests.support import collect_values


@pytest.fixture
def namespace() -> str:
    return f"cli_{uuid4().hex}"


@pytest.fixture
def lossbook(spark, namespace, tmp_path, capsys) -> Callable[..., str]:
    """Return a function that runs a subcommand against the test warehouse and returns stdout."""

    def run_cli(*args: object) -> str:
        main(
            [
                *map(str, args),
                "--output",
                str(tmp_path / "out"),
                "--namespace",
                namespace,
            ]
        )
        return capsys.readouterr().out

    return run_cli


def test_csv_export_to_dashboard_end_to_end(
    spark, lossbook, namespace, awkward_dir, tmp_path
):
    raw_df = read_table(spark, awkward_dir, "raw_incidents")
    export_dir = tmp_path / "export"
    write_csv(raw_df.drop("ingest_seq"), str(export_dir))
    audit = lossbook(
        "register", "--input", export_dir, "--as-of", "2026-09-01", "--quarantine"
    )
    assert f"|{raw_df.count()} " in audit
    valid_count = spark.table(f"{namespace}.fact_incidents").count()
    assert (
        valid_count + spark.table(f"{namespace}.quarantine_register_rows").count()
        == raw_df.count()
    )
    assert f"|{valid_count} " in lossbook("dashboard")

    (tmp_path / "desk").mkdir()
    (tmp_path / "desk/new.csv").write_text(
        "incident_id,date_occurred,control_failure\nOLDEST,1950-01-01,True\nUNDATED,,True\n"
    )
    stdout = lossbook("merge-files", "--input", tmp_path / "desk")
    assert "inserted" in stdout and "undated" in stdout
    assert "OLDEST" in lossbook("reports")
    assert "1950-01" in lossbook(
        "sql", "SELECT month FROM gold_monthly_summary ORDER BY month"
    )


def test_medallion_load_and_update_commands(
    spark, lossbook, namespace, awkward_dir, empty_dir
):
    landed_path = table_path(awkward_dir, "landed_incidents")
    lossbook("medallion", "--input", table_path(empty_dir, "landed_incidents"))
    assert "2026-08" in lossbook(
        "medallion-load", "--input", landed_path, "--load-id", "2026-08"
    )
    assert not spark.table(f"{namespace}.gold_monthly_risk_summary").isEmpty()

    updates_path = table_path(awkward_dir, "incident_updates")
    assert "unknown_type" in lossbook(
        "apply-updates", "--input", updates_path, "--landed", landed_path
    )


def test_classify_files_records_rejected_files(spark, lossbook, namespace, tmp_path):
    (tmp_path / "in").mkdir()
    files = {
        "good.json": '["A fire."]',
        "cut.json": '["A',
        "empty.json": "",
        "_desk.json": "[]",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).write_text(content)
    assert "Damage to Physical Assets" in lossbook(
        "classify-files", "--input", tmp_path / "in"
    )
    rejected_df = spark.table(f"{namespace}.rejected_report_files")
    assert sorted(collect_values(rejected_df, "file_name")) == [
        "_desk.json",
        "cut.json",
        "empty.json",
    ]
    with pytest.raises(SystemExit, match="--mode live"):
        lossbook("classify-files", "--input", tmp_path / "in", "--mode", "live")


def test_classify_reports_adds_incidents_to_register(
    spark, lossbook, namespace, awkward_dir
):
    raw_path, reports_path, replies_path = (
        table_path(awkward_dir, name)
        for name in ("raw_incidents", "incident_reports", "model_replies")
    )
    lossbook("register", "--input", raw_path, "--input-format", "parquet")
    initial_count = spark.table(f"{namespace}.fact_incidents").count()
    stdout = lossbook(
        "classify-reports",
        "--input",
        reports_path,
        "--replies",
        replies_path,
        "--register",
    )
    assert "bad_json" in stdout
    assert spark.table(f"{namespace}.fact_incidents").count() > initial_count


def test_query_stream_and_learn_commands(lossbook, awkward_dir):
    data_args = ("--data", awkward_dir)
    assert "|8 " in lossbook("query", "rule_coverage", *data_args)
    assert "is_removed" in lossbook("stream", "incident-states", *data_args)
    assert "HOT" in lossbook(
        "sql", "SELECT min(incident_id) FROM streamed_incident_states"
    )
    assert "accuracy" in lossbook(
        "learn", "category", "--held-out-from", "2026-01-01", *data_args
    )
    with pytest.raises(SystemExit):
        lossbook("query", "unknown", *data_args)
