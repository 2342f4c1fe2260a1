"""Dashboard queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.functions.dates import month_range
from lossbook.plans.dashboard import breakdowns, timeline
from lossbook.plans.dashboard.job import refresh_dashboard
from lossbook.plans.dashboard.measures import Slicers
from lossbook.plans.inputs import load_fact, load_fact_without_losses
from lossbook.plans.register.job import CLEAN_CSV
from lossbook.sources.csv_files import write_csv
from lossbook.sources.warehouse import Warehouse

# Slicers for the saved dashboard view, and the month range of the backlog chart.
SAVED_VIEW = Slicers(
    regions=("QP", "QR", "QZ"),
    statuses=("In Progress", "Closed"),
    months=month_range("2025-01", "2026-08"),
)
BACKLOG_PERIOD = ("2024-01", "2026-08")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean register, rebuild every visual from it and return the headline measures."""
    warehouse = Warehouse.temporary(spark)
    write_csv(load_fact(spark, data_dir), warehouse.path(CLEAN_CSV))
    return refresh_dashboard(warehouse.path(CLEAN_CSV), warehouse)


def incident_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled date table with daily incident counts and losses."""
    return timeline.incident_calendar(load_fact(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly incident counts and losses with the month-over-month change."""
    return timeline.monthly_trend(load_fact(spark, data_dir))


def dashboard_sliced_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all dashboard measures by month using the saved view's slicers."""
    return timeline.measures_by_month(load_fact(spark, data_dir), SAVED_VIEW)


def dashboard_slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-compute the headline measures for every combination of slicers."""
    return breakdowns.build_slicer_cube(load_fact(spark, data_dir))


def category_severity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate incident counts and losses by risk category and severity."""
    return breakdowns.category_severity_matrix(load_fact(spark, data_dir))


def aging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unclosed incidents by business unit and aging bucket."""
    return breakdowns.aging_profile(load_fact(spark, data_dir))


def month_end_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents opened, closed and still open at month end, by business unit and month."""
    return timeline.month_end_backlog(
        load_fact_without_losses(spark, data_dir), *BACKLOG_PERIOD
    )
