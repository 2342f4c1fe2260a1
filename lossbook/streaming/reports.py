"""Streaming jobs that classify free-text reports as they arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from lossbook.functions.incidents import is_urgent
from lossbook.functions.triage import estimate_impact
from lossbook.plans.classifier.keywords import classify_by_rules
from lossbook.plans.classifier.records import build_rule_records
from lossbook.schemas import INPUT_SCHEMAS
from lossbook.sources.json_files import read_json
from lossbook.sources.warehouse import Table, Warehouse
from lossbook.streaming.copies import deduplicate_stream
from lossbook.streaming.keyed_table import KeyedTable
from lossbook.streaming.runner import StreamRunner

RECORDS_FOLDER = "streamed_records_json"
_RECORD_SCHEMA = (
    "report_id bigint, received_at timestamp_ntz, risk_category string, severity string,"
    " estimated_financial_impact_eur double, recommended_action string,"
    " key_entities array<string>, rationale string, mode string"
)

SEVERITY_WINDOWS = KeyedTable(
    "streamed_severity_windows",
    "window_start date, risk_category string, report_count bigint, high_critical_count bigint,"
    " exposure_eur double",
    keys=["window_start", "risk_category"],
)
QUARANTINED_REPORTS = Table(
    "streamed_reports_set_aside", INPUT_SCHEMAS["incident_reports"]
)

WATERMARK_DELAY = timedelta(hours=72)


def classify_arrivals(reports: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
    """Deduplicate reports and write one JSON record with the rule-based classification of each."""
    deduplicated = deduplicate_stream(
        reports.select("report_id", "received_at", "incident_text"), "report_id"
    )
    return [
        runner.append_to_json(
            build_rule_records(deduplicated).drop("incident_text"), RECORDS_FOLDER
        )
    ]


def read_records(warehouse: Warehouse) -> DataFrame:
    """Read the records that :func:`classify_arrivals` has committed so far."""
    return read_json(warehouse.spark, warehouse.path(RECORDS_FOLDER), _RECORD_SCHEMA)


def keep_severity_windows(
    reports: DataFrame, runner: StreamRunner
) -> list[StreamingQuery]:
    """Aggregate counts and exposure per category over seven-day windows starting each midnight.

    Reports with no submission time, or received more than 72 hours after submission, go to
    ``QUARANTINED_REPORTS``. Unlike a watermark, this check does not depend on other records.
    """
    earliest_submission = col("received_at") - WATERMARK_DELAY
    is_on_time = coalesce(col("submitted_at") >= earliest_submission, lit(False))
    classified = classify_by_rules(reports.filter(is_on_time)).select(
        "report_id", "submitted_at", "risk_category", "severity"
    )
    windows = (
        deduplicate_stream(classified, "report_id")
        .groupBy(window("submitted_at", "7 days", "1 day"), "risk_category")
        .agg(
            count("*").alias("report_count"),
            count_if(is_urgent()).alias("high_critical_count"),
            F.sum(estimate_impact(col("severity"))).alias("exposure_eur"),
        )
        .withColumn("window_start", col("window.start").cast("date"))
    )
    quarantined = deduplicate_stream(reports.filter(~is_on_time), "report_id")
    return [
        runner.update_table(windows, SEVERITY_WINDOWS),
        runner.append_to_table(quarantined, QUARANTINED_REPORTS),
    ]
