"""Pipeline monitoring: lineage, duplicate records and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from lossbook.functions.dates import month_index, month_of
from lossbook.functions.money import sum_or_zero
from lossbook.functions.parsing import parse_date
from lossbook.plans.medallion.layers import booked_incidents
from lossbook.schemas import IMPACT

# 2**14 registers per sketch give a standard error of about 0.8%.
_HLL_PRECISION = 14


def gold_lineage(landed: DataFrame) -> DataFrame:
    """Trace the gold metrics for each month and category to source systems and bronze rows."""
    record = struct(
        "landing_seq", "date_occurred", "risk_category", "source_system", IMPACT
    )
    incidents = (
        landed.groupBy("incident_id")
        .agg(
            min_by(record, "landing_seq").alias("first"), count("*").alias("deliveries")
        )
        .select("first.*", "deliveries")
    )
    month = month_of(parse_date(col("date_occurred"))).alias("month")
    return incidents.groupBy(month, "risk_category", "source_system").agg(
        count("*").alias("incident_count"),
        F.sum("deliveries").alias("bronze_rows"),
        sum_or_zero(IMPACT).alias("landed_impact_eur"),
        count_if(col(IMPACT).isNull()).alias("missing_impacts"),
        F.min("landing_seq").alias("first_landing_seq"),
        F.max("landing_seq").alias("last_landing_seq"),
    )


def late_arrival_triangle(landed: DataFrame) -> DataFrame:
    """Compute cumulative incident count and loss by occurrence month and arrival lag in months."""
    lag_months = month_index(col("landed_at")) - month_index(col("date_occurred"))
    totals_by_lag = (
        booked_incidents(landed)
        .filter(col("date_occurred").isNotNull())
        .groupBy("month", greatest(lag_months, lit(0)).alias("months_late"))
        .agg(count("*").alias("incident_count"), sum_or_zero(IMPACT).alias(IMPACT))
    )
    month_window = Window.partitionBy("month")
    cumulative_window = month_window.orderBy("months_late")
    cumulative_count = F.sum("incident_count").over(cumulative_window)
    return totals_by_lag.select(
        "month",
        "months_late",
        "incident_count",
        cumulative_count.alias("cumulative_count"),
        F.sum(IMPACT).over(cumulative_window).alias("cumulative_impact_eur"),
        (cumulative_count / F.sum("incident_count").over(month_window)).alias(
            "completeness"
        ),
    )


def distinct_incidents_by_source(landed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct incidents per source and landing month, with all subtotals.

    Each row is added to one HyperLogLog sketch, and the subtotals merge sketches rather than rows.
    """
    keys = ["source_system", "landed_month"]
    # Hash the id first, because the sketch would otherwise skip empty strings.
    id_hash = when(col("incident_id").isNotNull(), xxhash64("incident_id"))
    return (
        landed.withColumn("landed_month", month_of(col("landed_at")))
        .groupBy(*keys)
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(id_hash, _HLL_PRECISION).alias("sketch"),
        )
        .cube(*keys)
        .agg(
            F.sum("rows").alias("landed_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_incidents"),
        )
    )


def daily_landings(bronze: DataFrame) -> DataFrame:
    """Count rows, distinct deliveries and missing losses per source and landing date."""
    landed_date = col("landed_at").cast("date").alias("landed_date")
    return bronze.groupBy("source_system", landed_date).agg(
        count("*").alias("bronze_rows"),
        count_distinct("landing_seq").alias("deliveries"),
        count_if(col(IMPACT).isNull()).alias("missing_impacts"),
        F.max("landing_seq").alias("last_landing_seq"),
    )


def restatement(gold_before: DataFrame, gold_after: DataFrame) -> DataFrame:
    """Return the monthly gold metrics after a load, with each group's pre-load incident count."""
    counts_before = gold_before.selectExpr(
        "month", "risk_category", "incident_count AS count_before"
    )
    return (
        gold_after.unionByName(counts_before, allowMissingColumns=True)
        .groupBy("month", "risk_category")
        .agg(
            sum_or_zero("count_before").alias("count_before"),
            sum_or_zero("incident_count").alias("incident_count"),
            F.max("total_impact_eur").alias("total_impact_eur"),
            F.max("avg_severity_score").alias("avg_severity_score"),
        )
    )
