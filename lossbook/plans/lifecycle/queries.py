"""Entry points that run the lifecycle jobs and reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.plans.inputs import (
    load_booked_incidents,
    load_fact,
    load_fact_without_losses,
)
from lossbook.plans.lifecycle import changes, durations, events, job
from lossbook.sources.tables import read_table
from lossbook.sources.warehouse import Warehouse


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_updates")


def apply_incident_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply amendments, withdrawals and merges to the stored incident table."""
    warehouse = Warehouse.temporary(spark)
    job.load_incidents(read_table(spark, data_dir, "landed_incidents"), warehouse)
    return job.apply_updates(_read_updates(spark, data_dir), warehouse).select(
        "incident_id",
        "risk_category",
        *changes.AMENDABLE_COLUMNS,
        "amendments",
        "last_changed_at"
    )


def incident_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SCD Type 2 status history of each incident."""
    return job.publish_status_history(
        _read_updates(spark, data_dir), Warehouse.temporary(spark)
    )


def status_at_report_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the incident's status and loss as of the time each report was received."""
    reports = read_table(spark, data_dir, "incident_reports")
    return changes.state_at_report_time(reports, _read_updates(spark, data_dir))


def resolve_merged_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow merge chains to resolve each merged incident to its surviving incident."""
    return events.resolve_merges(_read_updates(spark, data_dir))


def suspected_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate incidents that have different IDs and occurred a few days apart at most."""
    return events.find_double_bookings(load_booked_incidents(spark, data_dir))


def grouped_loss_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents linked by merges or double bookings into loss events."""
    return events.group_loss_events(
        load_booked_incidents(spark, data_dir), _read_updates(spark, data_dir)
    )


def reporting_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting lag statistics per region and role."""
    return durations.reporting_lag_profile(load_fact_without_losses(spark, data_dir))


def time_to_close_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of incidents still open after n days."""
    return durations.time_to_close_curve(load_fact_without_losses(spark, data_dir))


def recurring_control_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of recurring control failures per region, business unit and sub-category."""
    return durations.control_failure_spells(load_fact(spark, data_dir))
