"""Anomaly detection for daily incident counts and loss amounts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, unix_date

from lossbook.operators.outliers import find_outliers_iteratively
from lossbook.schemas import IMPACT


def detect_daily_spikes(
    incidents: DataFrame,
    start_date: date,
    baseline_days: int = 28,
    z_threshold: int = 2,
) -> DataFrame:
    """Find daily count spikes per category against a trailing baseline, from ``start_date`` on.

    Days without incidents add nothing to the sum or the sum of squares, so they need no rows.
    The z-score test is squared and uses integer arithmetic to avoid rounding at the threshold.
    """
    daily_counts = (
        incidents.groupBy("risk_category", "date_occurred")
        .agg(F.count("*").alias("incident_count"))
        .dropna()
    )
    days = baseline_days
    baseline_window = (
        Window.partitionBy("risk_category")
        .orderBy(unix_date("date_occurred"))
        .rangeBetween(-days, -1)
    )
    count = col("incident_count").cast("decimal(14, 0)")
    rolling_sums = {
        "total": coalesce(F.sum(count).over(baseline_window), lit(0)),
        "squares": coalesce(F.sum(count * count).over(baseline_window), lit(0)),
    }
    total = col("total")
    # These are (count - mean) * days and variance * days * (days - 1).
    scaled_diff = days * count - total
    scaled_var = days * col("squares") - total * total
    is_spike = (scaled_diff > 0) & (
        scaled_diff * scaled_diff * (days - 1) > z_threshold**2 * days * scaled_var
    )
    return (
        daily_counts.withColumns(rolling_sums)
        .filter((col("date_occurred") >= start_date) & is_spike)
        .select(
            *daily_counts.columns,
            (total.cast("double") / days).alias("baseline_mean"),
            sqrt(scaled_var.cast("double") / (days * (days - 1))).alias("baseline_std"),
        )
    )


def detect_outliers_iteratively(incidents: DataFrame, max_passes: int = 5) -> DataFrame:
    """Find outlier losses per category by repeating a two-sigma test without earlier outliers."""
    losses = incidents.select("incident_id", "risk_category", IMPACT)
    outliers = find_outliers_iteratively(
        losses, IMPACT, ["risk_category"], max_passes=max_passes
    )
    return outliers.withColumnsRenamed(
        {"pass_no": "flagged_round", "mean": "cat_mean", "std": "cat_std"}
    )
