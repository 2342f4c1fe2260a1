"""Tests for the outputs and idempotency of the register and dashboard jobs."""

import csv
import re
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from lossbook.functions.parsing import ISO_DATE, ISO_TIMESTAMP
from lossbook.plans.classifier.records import classify_with_fallback
from lossbook.plans.dashboard import job as dashboard
from lossbook.plans.dashboard.breakdowns import category_severity_matrix
from lossbook.plans.dashboard.measures import NO_SLICERS, Slicers, evaluate
from lossbook.plans.dashboard.timeline import incident_calendar, monthly_trend
from lossbook.plans.inputs import EXPORT_DATE, load_fact
from lossbook.plans.register import cycle, merge, reports
from lossbook.plans.register.cleaning import clean_register
from lossbook.plans.register.job import (
    CLEAN_CSV,
    FACT_INCIDENTS,
    MONTHLY_SUMMARY,
    fact_table,
    run_register,
)
from lossbook.schemas import FACT, IMPACT
from lossbook.sources.csv_files import read_csv, write_csv
from lossbook.sources.scratch import materialize
from lossbook.sources.tables import read_table, read_tables
from lossbook.sources.warehouse import Warehouse
from lossbook.sql_definitions import sql_for
from tests.support import (
    assert_same_rows,
    create_input_df,
    noting_reads,
    reopen_warehouse,
    collect_rows,
    run_sql,
    stopping_before,
    collect_values,
)


def clean_export_rows(spark, *rows: dict, **options):
    """Clean export rows given in file order. Each defaults to a valid date and a unique ID."""
    export_rows = [
        {
            "ingest_seq": seq,
            "incident_id": f"I-{seq}",
            "date_occurred": "2025-01-15",
            **row,
        }
        for seq, row in enumerate(rows)
    ]
    return clean_register(
        create_input_df(spark, "raw_incidents", export_rows), EXPORT_DATE, **options
    )


def assert_summary_is_current(warehouse) -> None:
    expected_df = reports.monthly_summary(warehouse.read(FACT_INCIDENTS))
    assert_same_rows(
        collect_rows(warehouse.read(MONTHLY_SUMMARY)), collect_rows(expected_df)
    )


def test_imputed_median_includes_duplicates_and_excludes_invalid_dates(spark):
    fact_df = clean_export_rows(
        spark,
        {IMPACT: "1"},
        {IMPACT: "9", "incident_id": "twice"},
        {IMPACT: "9", "incident_id": "twice"},
        {IMPACT: "1", "date_occurred": "31/02/2025"},
        {"incident_id": "filled"},
    )
    assert collect_values(fact_df.filter("incident_id = 'filled'"), IMPACT) == [9.0]


def test_deduplication_keeps_first_row_with_valid_date(spark):
    dates = ["01.02.2025", "2025-03-01", "2025-01-01"]
    rows = [{"incident_id": "A", "date_occurred": day} for day in dates]
    assert collect_values(clean_export_rows(spark, *rows), "date_occurred") == [
        date(2025, 3, 1)
    ]
    lenient_df = clean_export_rows(
        spark, *rows, date_formats=["yyyy-MM-dd", "dd.MM.yyyy"]
    )
    assert collect_values(lenient_df, "date_occurred") == [date(2025, 2, 1)]


def test_id_prefiltering_does_not_change_cleaned_rows(spark):
    ids = ["once", "twice", None, "twice", "", None, "late", "late"]
    rows = [{"incident_id": key, IMPACT: str(i)} for i, key in enumerate(ids)]
    rows[6]["date_occurred"] = "never"
    prefiltered_df = clean_export_rows(spark, *rows, screen_ids=True)
    assert sorted(collect_values(prefiltered_df, IMPACT)) == [0, 1, 2, 7]
    assert_same_rows(
        collect_rows(prefiltered_df), collect_rows(clean_export_rows(spark, *rows))
    )


@pytest.mark.usefixtures("either_join")
def test_sorting_before_column_transforms_does_not_change_cleaned_rows(
    spark, awkward_dir
):
    raw_df = read_table(spark, awkward_dir, "raw_incidents")
    rows = collect_rows(clean_register(raw_df, EXPORT_DATE, sort=reports.chronological))
    assert_same_rows(rows, run_sql(awkward_dir, sql_for("register_etl")))
    sort_keys = [
        (row["date_occurred"], not row["incident_id"], row["incident_id"])
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (reports.impact_by_category, "total_impact_eur"),
        (reports.resolution_by_category, "avg_resolution_days"),
        (reports.aging_backlog, "age_days"),
    ],
)
def test_reports_sort_by_metric_descending(spark, awkward_dir, report, column):
    values = collect_values(report(load_fact(spark, awkward_dir)), column)
    assert values == sorted(values, reverse=True)


def test_register_rerun_after_crash_writes_complete_outputs(
    spark, awkward_dir, warehouse
):
    raw_df = read_table(spark, awkward_dir, "raw_incidents")
    with stopping_before(MONTHLY_SUMMARY):
        run_register(raw_df, warehouse, EXPORT_DATE)
    result = run_register(raw_df, reopen_warehouse(warehouse), EXPORT_DATE)

    outputs = {
        "register_etl": result.fact,
        "register_monthly_summary": result.monthly_summary,
        "register_run_audit": result.audit,
    }
    for definition, df in outputs.items():
        assert_same_rows(collect_rows(df), run_sql(awkward_dir, sql_for(definition)))
    csv_dates = []
    for part_file in sorted(Path(result.clean_csv.removeprefix("file:")).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            csv_dates += [record["date_occurred"] for record in csv.DictReader(file)]
    assert csv_dates == sorted(
        day.isoformat() for day in collect_values(result.fact, "date_occurred")
    )


def test_fact_table_write_uses_two_shuffles(spark, awkward_dir, warehouse):
    plans, original_writer = {}, Warehouse._writer

    def writer_spy(self, table, df):
        writer = original_writer(self, table, df)
        plans[table.name] = writer._df._jdf.queryExecution().executedPlan().toString()
        return writer

    with patch.object(Warehouse, "_writer", writer_spy):
        run_register(
            read_table(spark, awkward_dir, "raw_incidents"), warehouse, EXPORT_DATE
        )
    plan_nodes = re.findall(
        r"InMemoryRelation|(?<=Exchange )[a-z]+", plans[FACT_INCIDENTS.name]
    )
    assert plan_nodes == ["InMemoryRelation", "rangepartitioning", "hashpartitioning"]


def test_medians_and_audit_share_one_export_scan(spark, awkward_dir, warehouse):
    with noting_reads(spark) as reads:
        run_register(
            read_table(spark, awkward_dir, "raw_incidents"), warehouse, EXPORT_DATE
        )
    assert sum("raw_incidents" in files for files in reads) == 1


def test_register_run_does_not_reread_fact_table(spark, awkward_dir, warehouse):
    with noting_reads(spark) as reads:
        run_register(
            read_table(spark, awkward_dir, "raw_incidents"), warehouse, EXPORT_DATE
        )
    assert reads and not any(FACT_INCIDENTS.name in files for files in reads)


@pytest.mark.parametrize(
    ("rows", "audit"),
    [
        ([], (0, 0, 0, 0, 0.0)),
        ([("A", "never", "5"), (None, None, None)], (2, 2, 0, 0, 0.0)),
        ([(None, "2025-01-01", None), ("NA", "2025-01-02", "many")], (2, 0, 1, 1, 0.0)),
        (
            [
                ("A", "2025-02-30 10:00:00", "100"),
                ("A", "2025-01-01 10:00:00", None),
                ("A", "2025-01-01", "5"),
                (None, "2025-01-02", "-1"),
            ],
            (4, 1, 1, 2, 1.0),
        ),
    ],
)
def test_audit_counts_rows_with_missing_date_loss_or_id(spark, warehouse, rows, audit):
    export_rows = [
        {"ingest_seq": seq, "incident_id": key, "date_occurred": day, IMPACT: loss}
        for seq, (key, day, loss) in enumerate(rows)
    ]
    raw_df = create_input_df(spark, "raw_incidents", export_rows)
    result = run_register(raw_df, warehouse, EXPORT_DATE, [ISO_TIMESTAMP, ISO_DATE])
    assert collect_values(result.audit, *result.audit.columns) == [audit]


def test_timestamps_are_preserved_in_outputs_and_later_merges(spark, warehouse):
    # This hour falls in a DST gap in the session time zone, which must not affect the result.
    timestamps = {
        "date_occurred": "09.03.2025 02:30",
        "date_reported": "2025-03-09T02:29:59",
    }
    raw_df = create_input_df(
        spark, "raw_incidents", [{"incident_id": "A", **timestamps}]
    )
    formats = ["dd.MM.yyyy HH:mm", "yyyy-MM-dd'T'HH:mm:ss"]
    result = run_register(raw_df, warehouse, date(2025, 3, 11), formats)
    with pytest.raises(ValueError, match="hh"):
        run_register(raw_df, warehouse, EXPORT_DATE, ["yyyy-MM-dd hh:mm a"])

    assert collect_values(result.fact, "reporting_lag_days", "age_days") == [(-1, 1.0)]
    assert (
        "2025-03-09 02:30:00,2025-03-09 02:29:59"
        in spark.read.text(result.clean_csv).tail(1)[0][0]
    )
    assert (
        dashboard.refresh_dashboard(result.clean_csv, warehouse).first().total_incidents
        == 1
    )

    reopened = reopen_warehouse(warehouse)
    export_files = [{"content": "incident_id,date_occurred\nB,2025-03-10"}]
    merge.merge_export_files(
        create_input_df(spark, "export_files", export_files), reopened, EXPORT_DATE
    )
    stored_timestamps = collect_values(
        reopened.read(fact_table(reopened)), "date_occurred"
    )
    assert sorted(stored_timestamps) == [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 10),
    ]


def test_monthly_cycle_counts_incidents_by_source(spark, warehouse):
    raw_rows = [
        {
            "ingest_seq": 1,
            "incident_id": "A",
            "date_occurred": "2025-01-05",
            IMPACT: "10",
        },
        {
            "ingest_seq": 2,
            "incident_id": "B",
            "date_occurred": "2025-04-05",
            IMPACT: "20",
        },
    ]
    export_csv = (
        f"incident_id,date_occurred,{IMPACT}\nB,2025-03-01,25\nRPT-1,2025-03-02,1"
    )
    report_rows = [
        {"report_id": i, "received_at": datetime(2025, 1, 9)} for i in (1, 2)
    ]
    reply = {"report_id": 2, "reply_text": '{"estimated_financial_impact_eur": 0.125}'}
    tables = zip(
        cycle.INPUTS,
        [raw_rows, [{"content": export_csv}], report_rows, [reply]],
        strict=True,
    )
    inputs = [create_input_df(spark, name, rows) for name, rows in tables]
    with stopping_before(dashboard.MONTHLY_TREND):
        cycle.run_cycle(*inputs, warehouse, EXPORT_DATE)
    monthly_df = cycle.run_cycle(*inputs, warehouse, EXPORT_DATE).orderBy("month")

    assert collect_values(monthly_df, *monthly_df.columns[:7], "mom_change_pct") == [
        ("2025-01", 1, 10.0, 0, 1, 2, 10.125, None),
        ("2025-02", 0, 0.0, 0, 0, 0, 0.0, -100.0),
        ("2025-03", 0, 0.0, 2, 0, 2, 26.0, None),
        ("2025-04", 1, 20.0, 0, 0, 0, 0.0, -100.0),
    ]
    assert_summary_is_current(warehouse)
    assert read_csv(spark, warehouse.path(CLEAN_CSV), FACT).count() == 4
    assert (
        sum(collect_values(warehouse.read(dashboard.CALENDAR), "incident_count")) == 4
    )


def test_monthly_cycle_shares_fact_table_scans(spark, awkward_dir, warehouse):
    inputs = read_tables(spark, awkward_dir, *cycle.INPUTS)
    with noting_reads(spark) as reads:
        monthly_df = cycle.run_cycle(*inputs, warehouse, EXPORT_DATE)
    # Two scans for the merge, plus one each for the baseline totals, existing reports, summary,
    # CSV export, daily aggregates and per-label aggregates.
    assert sum(f"/{FACT_INCIDENTS.name}/month=" in files for files in reads) == 8
    assert_same_rows(
        collect_rows(monthly_df),
        run_sql(awkward_dir, sql_for("monthly_reporting_cycle")),
    )
    assert_summary_is_current(warehouse)


@pytest.mark.parametrize(
    ("data", "slicers"),
    [
        ("awkward_dir", NO_SLICERS),
        ("awkward_dir", Slicers(regions=["QP"], statuses=["Closed"])),
        ("empty_dir", NO_SLICERS),
    ],
)
def test_preaggregated_visuals_match_row_level_results(
    request, spark, warehouse, data, slicers
):
    fact_df = materialize(load_fact(spark, request.getfixturevalue(data)))
    dashboard.publish_visuals(fact_df, warehouse, slicers)
    filtered_df = fact_df.filter(slicers.condition())
    visuals = {
        dashboard.CALENDAR: incident_calendar(fact_df, slicers),
        dashboard.MONTHLY_TREND: monthly_trend(fact_df, slicers),
        dashboard.UNIT_SEVERITY: reports.unit_severity_counts(filtered_df),
        dashboard.CATEGORY_SEVERITY: category_severity_matrix(filtered_df),
        dashboard.HEADLINE: evaluate(filtered_df),
    }
    for table, expected_df in visuals.items():
        assert_same_rows(collect_rows(warehouse.read(table)), collect_rows(expected_df))


def test_existing_report_lookup_filters_by_id_prefix(spark, awkward_dir, warehouse):
    warehouse.replace(FACT_INCIDENTS, clean_export_rows(spark, {}))
    tables = read_tables(spark, awkward_dir, "incident_reports", "model_replies")
    with patch(
        "lossbook.sources.warehouse.materialize", wraps=materialize
    ) as materialize_spy:
        merge.register_reports(classify_with_fallback(*tables), warehouse, EXPORT_DATE)
    plan = (
        materialize_spy.call_args.args[0]
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert re.search(r"StartsWith\(incident_id#\d+, RPT-\)", plan)


def test_export_file_merge_is_idempotent_after_crash(spark, awkward_dir, warehouse):
    warehouse.replace(FACT_INCIDENTS, load_fact(spark, awkward_dir))
    files_df = read_table(spark, awkward_dir, "export_files")
    with stopping_before(MONTHLY_SUMMARY):
        merge.merge_export_files(files_df, warehouse, EXPORT_DATE)
    quarantined = collect_rows(warehouse.read(merge.EXPORT_QUARANTINE))
    merge.merge_export_files(files_df, warehouse, EXPORT_DATE)

    expected_sql = (
        f"SELECT * EXCLUDE (merge_action) FROM ({sql_for('merge_export_files')})"
    )
    assert_same_rows(
        collect_rows(warehouse.read(FACT_INCIDENTS)), run_sql(awkward_dir, expected_sql)
    )
    assert_summary_is_current(warehouse)
    assert_same_rows(collect_rows(warehouse.read(merge.EXPORT_QUARANTINE)), quarantined)
    problems = {record["problem"] for record in quarantined}
    assert problems == {"unclosed_quote", "extra_fields", "no_id", "undated"}


def test_report_registration_is_idempotent(spark, awkward_dir, warehouse):
    warehouse.replace(FACT_INCIDENTS, load_fact(spark, awkward_dir))
    tables = read_tables(spark, awkward_dir, "incident_reports", "model_replies")
    classified_df = classify_with_fallback(*tables)
    with stopping_before(MONTHLY_SUMMARY):
        merge.register_reports(classified_df, warehouse, EXPORT_DATE)

    assert merge.register_reports(classified_df, warehouse, EXPORT_DATE).isEmpty()
    expected = run_sql(awkward_dir, sql_for("merge_classified_reports"))
    assert warehouse.read(FACT_INCIDENTS).count() == len(expected)
    assert_summary_is_current(warehouse)


def test_trend_includes_empty_months_and_computes_change_before_month_filter(spark):
    dates = ["2025-01-05"] * 4 + ["2025-02-05"] * 6 + ["2025-04-05"] * 3
    fact_df = clean_export_rows(spark, *[{"date_occurred": day} for day in dates])
    trend_df = monthly_trend(fact_df).orderBy("month")
    assert collect_values(trend_df, "mom_change_pct") == [None, 50.0, -100.0, None]
    february_df = monthly_trend(fact_df, Slicers(months=["2025-02"]))
    assert collect_values(february_df, "month", "mom_change_pct") == [("2025-02", 50.0)]
    unknown_region_df = monthly_trend(fact_df, Slicers(regions=["elsewhere"]))
    assert collect_values(unknown_region_df, "incident_count") == [0] * 4


def test_refresh_with_slicers_replaces_all_visuals(
    spark, awkward_dir, warehouse, tmp_path
):
    write_csv(load_fact(spark, awkward_dir), str(tmp_path))
    dashboard.refresh_dashboard(str(tmp_path), warehouse)
    num_days = warehouse.read(dashboard.CALENDAR).count()
    slicers = Slicers(regions=["QP"], statuses=["Closed"], months=["2026-08"])
    headline_df = dashboard.refresh_dashboard(str(tmp_path), warehouse, slicers)

    expected_count = sum(
        (row["region"], row["status"], row["month"]) == ("QP", "Closed", "2026-08")
        for row in run_sql(awkward_dir, sql_for("register_etl"))
    )
    assert collect_values(headline_df, "total_incidents") == [expected_count] != [0]
    for visual in (
        dashboard.CALENDAR,
        dashboard.MONTHLY_TREND,
        dashboard.UNIT_SEVERITY,
    ):
        assert (
            sum(collect_values(warehouse.read(visual), "incident_count"))
            == expected_count
        )
    assert (
        sum(collect_values(warehouse.read(dashboard.CATEGORY_SEVERITY), "total_count"))
        == expected_count
    )
    assert warehouse.read(dashboard.CALENDAR).count() == num_days
