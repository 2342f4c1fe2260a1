"""Duration metrics: reporting lag, time to close and periods of recurring control failures.

Incidents are pre-aggregated by date or by duration in days, so the size of each window partition
is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, datediff, desc, product, when

from lossbook.functions.incidents import AGING_EDGES, is_closed
from lossbook.functions.money import exact_sum
from lossbook.schemas import IMPACT


def reporting_lag_profile(fact: DataFrame) -> DataFrame:
    """Compute the mean, exact median, p95 and maximum reporting lag per region and role.

    Negative lags (reports dated before the incident) are counted but excluded from the statistics.
    """
    keys = ["region", "reported_by_role"]
    lag = col("reporting_lag_days")
    count = col("count")
    weight = when(lag >= 0, count)
    window = Window.partitionBy(*keys)
    histogram = (
        fact.groupBy(*keys, lag)
        .count()
        .withColumns(
            {
                "reached": F.sum(weight).over(window.orderBy(lag)),
                "size": F.sum(weight).over(window),
            }
        )
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(when(100 * col("reached") >= percent * col("size"), lag))

    return histogram.groupBy(*keys).agg(
        F.sum(count).alias("incident_count"),
        F.sum(when(lag < 0, count).otherwise(0)).alias("negative_lags"),
        (F.sum(lag * weight) / F.sum(weight)).alias("avg_lag_days"),
        compute_percentile(50).alias("median_lag_days"),
        compute_percentile(95).alias("p95_lag_days"),
        compute_percentile(100).alias("max_lag_days"),
    )


def time_to_close_curve(fact: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier curve per category: the share of incidents still open after n days."""
    durations = (
        fact.filter(col("age_days").between(0, AGING_EDGES[-1]))
        .groupBy("risk_category", ceil("age_days").cast("int").alias("duration_days"))
        .agg(F.count("*").alias("incidents"), count_if(is_closed()).alias("closed"))
    )
    window = Window.partitionBy("risk_category")
    at_risk = F.sum("incidents").over(window.orderBy(desc("duration_days")))
    conditional_survival = 1 - col("closed") / col("at_risk")
    survival = product(conditional_survival).over(window.orderBy("duration_days"))
    return (
        durations.select(
            "risk_category", "duration_days", at_risk.alias("at_risk"), "closed"
        )
        .filter(col("closed") > 0)
        .withColumn("share_still_open", survival)
    )


def control_failure_spells(fact: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize control failures by region, business unit and sub-category.

    A gap over ``max_gap_days`` starts a new session. Sessions with only one failure are dropped.
    """
    keys = ["region", "business_unit", "sub_category"]
    daily_failures = (
        fact.filter("control_failure")
        .groupBy(*keys, "date_occurred")
        .agg(
            F.count("*").alias("incidents"),
            count_if(~is_closed()).alias("unclosed"),
            exact_sum(col(IMPACT)).alias(IMPACT),
        )
        .dropna(subset=keys)
    )
    window = Window.partitionBy(*keys).orderBy("date_occurred")
    gap_days = datediff("date_occurred", F.lag("date_occurred").over(window))
    return (
        daily_failures.withColumn("after_gap", gap_days > max_gap_days)
        .withColumn("spell", count_if("after_gap").over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("date_occurred").alias("first_date"),
            F.max("date_occurred").alias("last_date"),
            F.sum("incidents").alias("incident_count"),
            F.sum("unclosed").alias("still_open"),
            exact_sum(col(IMPACT)).alias("total_impact_eur"),
        )
        .filter(col("incident_count") >= 2)
        .drop("spell")
    )
