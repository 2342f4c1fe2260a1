"""Queries that run a streaming job over all available input data and return its output."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.plans.medallion.monitoring import daily_landings
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.jobs import STREAM_JOBS
from lossbook.streaming.runner import StreamRunner


def _run_stream_job(spark: SparkSession, data_dir: str, job_name: str) -> DataFrame:
    return STREAM_JOBS[job_name].run(data_dir, StreamRunner(Warehouse.temporary(spark)))


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed records into bronze and summarize the table by source and day."""
    return daily_landings(_run_stream_job(spark, data_dir, "bronze"))


def stream_new_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one cleaned row per incident from a stream with duplicate and late records."""
    return _run_stream_job(spark, data_dir, "incidents")


def stream_monthly_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly category summary incrementally as incidents land."""
    return _run_stream_job(spark, data_dir, "monthly-gold").drop("severity_points")


def stream_incident_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each incident's status, severity and loss from an out-of-order change stream."""
    return _run_stream_job(spark, data_dir, "incident-states")


def stream_classify_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify reports as they arrive and write each record exactly once."""
    return _run_stream_job(spark, data_dir, "classify")


def stream_high_severity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate urgent report counts and exposure per category over sliding seven-day windows."""
    return _run_stream_job(spark, data_dir, "severity-windows")


def stream_reply_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming reports to model replies and flag the reports that timed out."""
    return _run_stream_job(spark, data_dir, "reply-matches").drop("replied_at")


def stream_overdue_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for every urgent report that no analyst labelled within 24 hours."""
    return _run_stream_job(spark, data_dir, "overdue-alerts").drop("stage")
