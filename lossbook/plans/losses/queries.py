"""Entry points that run the loss analyses on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossbook.plans.inputs import load_booked_incidents, load_fact
from lossbook.plans.losses import anomalies, distribution, reporting

# The data starts on 2024-01-01, so this is the first date with a full four-week baseline.
FIRST_DAY_WITH_BASELINE = date(2024, 1, 29)


def quarterly_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report losses per quarter, business unit and category, with a trailing-year total."""
    return reporting.quarterly_losses(load_fact(spark, data_dir))


def largest_losses_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten largest losses per business unit and year."""
    return reporting.largest_losses_per_unit(load_booked_incidents(spark, data_dir))


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of losses per business unit and category."""
    return distribution.loss_quantiles(load_booked_incidents(spark, data_dir))


def loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each category's total loss is in its largest incidents."""
    return distribution.loss_concentration(load_booked_incidents(spark, data_dir))


def fit_loss_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-normal loss distribution per category and severity and check the tail fit."""
    return distribution.log_normal_fits(load_booked_incidents(spark, data_dir))


def daily_incident_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in daily incident counts per category against a trailing four-week baseline."""
    return anomalies.detect_daily_spikes(
        load_booked_incidents(spark, data_dir), FIRST_DAY_WITH_BASELINE
    )


def iterative_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the two-sigma test iteratively, so that extreme losses do not mask other outliers."""
    return anomalies.detect_outliers_iteratively(load_booked_incidents(spark, data_dir))
