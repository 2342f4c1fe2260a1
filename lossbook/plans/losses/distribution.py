"""Loss distribution statistics: quantiles, concentration and log-normal fits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    floor,
    get,
    greatest,
    lit,
    log,
    log10,
    percentile_approx,
    split,
    stddev_pop,
    when,
)

from lossbook.operators.lookup import join_lookup
from lossbook.operators.ordered import running_total, scan_in_order
from lossbook.schemas import IMPACT
from lossbook.sources.scratch import materialize

QUANTILES = {"p50_eur": 0.5, "p90_eur": 0.9, "p99_eur": 0.99, "p999_eur": 0.999}

# The 99th percentile of the standard normal distribution.
_NORMAL_P99 = 2.326348


def loss_quantiles(incidents: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Estimate loss quantiles per business unit and category, with rank error up to n/accuracy."""
    keys = ["business_unit", "risk_category"]
    quantiles = percentile_approx(IMPACT, list(QUANTILES.values()), accuracy)
    return (
        incidents.filter(col(IMPACT).isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("incident_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def loss_concentration(incidents: DataFrame) -> DataFrame:
    """Count how many of the largest losses make up 50% and 80% of each category's total.

    Equal amounts are grouped into one row, and arithmetic uses integer cents to stay exact.
    Categories with a loss of 10**21 euros or more are rescaled by a power of ten to avoid overflow.
    """
    histogram = materialize(_quantize_losses(incidents))
    cumulative = scan_in_order(
        histogram,
        ["risk_category"],
        [-col(IMPACT)],
        incidents_reached=running_total(col("incidents")),
        loss_reached=running_total(col("loss")),
    )
    totals = histogram.groupBy("risk_category").agg(
        F.sum("incidents").alias("incident_count"),
        F.sum("loss").cast("decimal(36, 0)").alias("total"),
    )

    def count_incidents_for_share(numerator: int, denominator: int) -> Column:
        excess_loss = col("loss_reached") * denominator - col("total") * numerator
        excess_incidents = call_function("div", excess_loss, col("units") * denominator)
        crosses_threshold = (excess_loss >= 0) & (
            excess_loss < col("loss") * denominator
        )
        return F.min(
            when(crosses_threshold, col("incidents_reached") - excess_incidents)
        )

    top_count = ceil(col("incident_count") / 100)
    count_in_top = col("incidents") - greatest(
        col("incidents_reached") - top_count, lit(0)
    )
    top_loss = F.sum(when(count_in_top > 0, col("units") * count_in_top)).cast("double")
    total = F.max("total").cast("double")
    return (
        join_lookup(cumulative, totals, ["risk_category"], match_nulls=True)
        .groupBy("risk_category", "incident_count")
        .agg(
            (total / 100 * F.pow(10, F.max("shift"))).alias("total_impact_eur"),
            count_incidents_for_share(1, denominator=2).alias("incidents_for_half"),
            count_incidents_for_share(4, denominator=5).alias("incidents_for_80_pct"),
            (top_loss / total).alias("top_1_pct_share"),
        )
    )


def _quantize_losses(incidents: DataFrame) -> DataFrame:
    """Quantize each category's distinct losses to ``units`` of ``10 ** shift`` cents (minimum 1)."""
    amounts = materialize(
        incidents.filter(col(IMPACT) >= 0.005)
        .groupBy("risk_category", IMPACT)
        .agg(count("*").alias("incidents"))
    )
    shift = greatest(floor(log10(F.max(IMPACT))) - 20, lit(0)).alias("shift")
    # Adjust the exponent in the string representation; dividing the double could lose precision.
    number_parts = split(col(IMPACT).cast("string"), "E")
    exponent = coalesce(get(number_parts, 1).cast("int"), lit(0)) - col("shift")
    scaled = concat_ws("E", number_parts[0], exponent).cast("decimal(24, 2)")
    shifts = amounts.groupBy("risk_category").agg(shift)
    return (
        join_lookup(amounts, shifts, ["risk_category"], match_nulls=True)
        .withColumn("units", greatest(scaled * 100, lit(1)).cast("decimal(24, 0)"))
        .withColumn("loss", col("units") * col("incidents"))
    )


def log_normal_fits(incidents: DataFrame) -> DataFrame:
    """Fit a log-normal per category and severity by maximum likelihood and check the tail fit.

    If the fit is good, ``beyond_p99`` is about 1% of a group's incident count.
    """
    keys = ["risk_category", "severity"]
    losses = materialize(
        incidents.select(*keys, IMPACT).dropna().filter(col(IMPACT) > 0)
    )
    mu = avg(log(IMPACT))
    sigma = stddev_pop(log(IMPACT))
    fits = (
        losses.groupBy(*keys)
        .agg(
            count("*").alias("incident_count"),
            mu.alias("mu"),
            sigma.alias("sigma"),
            exp(mu + sigma * sigma / 2).alias("expected_impact_eur"),
            exp(mu + _NORMAL_P99 * sigma).alias("fitted_p99_eur"),
            (F.min(IMPACT) < F.max(IMPACT)).alias("has_spread"),
        )
        .filter("has_spread")
        .drop("has_spread")
    )
    return (
        join_lookup(losses, fits, keys, "inner")
        .groupBy(*fits.columns)
        .agg(count_if(col(IMPACT) > col("fitted_p99_eur")).alias("beyond_p99"))
    )
