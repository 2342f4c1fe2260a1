"""Forecast monthly incident counts per risk category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    regr_slope,
    try_divide,
    when,
)

from lossbook.functions.dates import format_month_index, month_index, parse_month_index
from lossbook.functions.literals import string_array
from lossbook.taxonomy import CATEGORIES


def forecast_counts(
    fact: DataFrame, first_month: str, last_known_month: str, horizon: int = 6
) -> DataFrame:
    """Return forecast and actual counts for the ``horizon`` months after ``last_known_month``.

    A least-squares trend is fitted to each category's counts from ``first_month`` onward and scaled
    by a month-of-year seasonal factor. The factor is pooled across categories because a few years
    of data for a single category are too sparse to estimate it reliably.
    """
    train_start = parse_month_index(first_month)
    train_end = parse_month_index(last_known_month)
    month_no = col("month_no")
    counts = fact.groupBy(
        "risk_category", month_index(col("date_occurred")).alias("month_no")
    ).agg(count("*").alias("actual_count"))
    series = (
        fact.sparkSession.range(train_start, train_end + horizon + 1, numPartitions=1)
        .toDF("month_no")
        .withColumn("risk_category", explode(string_array(CATEGORIES)))
        .join(counts, ["risk_category", "month_no"], "left")
        .fillna({"actual_count": 0})
        .withColumn("known", when(month_no <= train_end, col("actual_count")))
    )

    category_window = Window.partitionBy("risk_category")
    slope = coalesce(regr_slope("known", month_no).over(category_window), lit(0))
    trend = avg("known").over(category_window) + slope * (
        month_no - (train_start + train_end) / 2
    )

    season_window = Window.partitionBy(month_no % 12)
    expected = F.sum(when(col("known").isNotNull(), col("trend"))).over(season_window)
    raw_factor = coalesce(
        try_divide(F.sum("known").over(season_window), expected), lit(1)
    )
    # Shrink the factor toward 1 with a one-year pseudo-count to stabilize rarely observed months.
    years_observed = count("known").over(season_window) / len(CATEGORIES)
    seasonal_factor = (years_observed * raw_factor + 1) / (years_observed + 1)
    return (
        series.withColumn("trend", greatest(trend, lit(0)))
        .withColumn("forecast_count", col("trend") * seasonal_factor)
        .filter(month_no > train_end)
        .select(
            "risk_category",
            format_month_index(month_no).alias("month"),
            "actual_count",
            "forecast_count",
        )
    )
