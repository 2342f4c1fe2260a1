"""Entry points that run the machine learning jobs on a directory of input tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossbook.plans.inputs import (
    EXPORT_DATE,
    load_booked_incidents,
    load_fact,
    load_fact_without_losses,
)
from lossbook.plans.learning import forecast, incident_models, report_models, themes
from lossbook.plans.learning.training import TrainingRun
from lossbook.sources.tables import read_table, read_tables
from lossbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Train/test cutoff: models are trained on data before this date and evaluated on the rest.
HELD_OUT_FROM = date(2026, 1, 1)

# First and last month (inclusive) of the forecast's training window.
FORECAST_HISTORY = ("2024-01", "2026-02")


def _report_run(run: TrainingRun) -> DataFrame:
    if logger.isEnabledFor(logging.INFO):
        logger.info("Held-out score: %s", run.score_card.first().asDict())
    return run.predictions


def learn_report_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a category classifier on report text and analyst labels."""
    reports, labels = read_tables(spark, data_dir, "incident_reports", "analyst_labels")
    warehouse = Warehouse.temporary(spark)
    return _report_run(
        report_models.learn_category(reports, labels, HELD_OUT_FROM, warehouse)
    )


def learn_report_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a severity classifier on report text, including the Critical class."""
    reports, labels = read_tables(spark, data_dir, "incident_reports", "analyst_labels")
    warehouse = Warehouse.temporary(spark)
    return _report_run(
        report_models.learn_severity(reports, labels, HELD_OUT_FROM, warehouse)
    )


def learn_missing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model that estimates an incident's loss from its other fields."""
    incidents = load_booked_incidents(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return _report_run(
        incident_models.train_impact_model(incidents, HELD_OUT_FROM, warehouse)
    )


def learn_slow_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which incidents will stay open for more than 30 days."""
    run = incident_models.train_slow_resolution_model(
        load_fact(spark, data_dir),
        HELD_OUT_FROM,
        EXPORT_DATE,
        Warehouse.temporary(spark),
    )
    return _report_run(run)


def forecast_monthly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of incident counts per category and return them with the actuals."""
    return forecast.forecast_counts(
        load_fact_without_losses(spark, data_dir), *FORECAST_HISTORY
    )


def unmatched_report_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports that match no keyword rule into themes and list each theme's top words."""
    return themes.cluster_unmatched_reports(
        read_table(spark, data_dir, "incident_reports")
    )
