"""Transformations that derive each medallion layer from its upstream layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc

from lossbook.functions.dates import month_of
from lossbook.functions.incidents import is_urgent, severity_score
from lossbook.functions.parsing import parse_date
from lossbook.functions.text import normalize_code
from lossbook.operators.dedupe import first_per_key
from lossbook.operators.medians import (
    fill_with_medians,
    median_sketches,
    medians_from_sketches,
)
from lossbook.operators.outliers import flag_outliers
from lossbook.schemas import IMPACT, SILVER

# Unlike the register, silver conservatively scores an unknown severity as Critical.
UNKNOWN_SEVERITY_SCORE = 4

_IMPUTATION_KEYS = ("risk_category", "severity")


def deduplicate_landed(landed: DataFrame) -> DataFrame:
    """Keep the record with the lowest ``landing_seq`` per id, treating null ids as one key."""
    return first_per_key(landed, ["incident_id"], ["landing_seq"])


def booked_incidents(landed: DataFrame) -> DataFrame:
    """Return the standardized first record per non-null id, without imputing missing losses."""
    return standardize(
        deduplicate_landed(landed.filter(col("incident_id").isNotNull()))
    )


def standardize(landed: DataFrame) -> DataFrame:
    """Parse the date, normalize the region, and add ``severity_score`` and ``month``."""
    return landed.withColumns(
        {
            "date_occurred": parse_date(col("date_occurred")),
            "region": normalize_code(col("region")),
            "severity_score": severity_score(col("severity"), UNKNOWN_SEVERITY_SCORE),
        }
    ).withColumn("month", month_of(col("date_occurred")))


def silver_before_imputation(landed: DataFrame) -> DataFrame:
    """Deduplicate and standardize landed records into silver rows, leaving missing losses null."""
    incidents = standardize(deduplicate_landed(landed))
    flagged = incidents.withColumn("impact_stated", col(IMPACT).isNotNull())
    return flagged.selectExpr(*SILVER.names)


def build_loss_sketches(landed: DataFrame) -> DataFrame:
    """Build a quantile sketch of losses per category and severity for median imputation."""
    return median_sketches(landed, IMPACT, _IMPUTATION_KEYS)


def impute_losses(incidents: DataFrame, sketches: DataFrame) -> DataFrame:
    """Impute missing losses with the approximate median for their category and severity."""
    medians = medians_from_sketches(sketches, _IMPUTATION_KEYS)
    return fill_with_medians(incidents, IMPACT, medians, match_nulls=False)


def silver(bronze: DataFrame) -> DataFrame:
    """Return one standardized row per incident, with missing losses imputed."""
    return impute_losses(silver_before_imputation(bronze), build_loss_sketches(bronze))


def gold_parts(incidents: DataFrame) -> DataFrame:
    """Compute the partial aggregates per silver partition that roll up into both gold tables."""
    return incidents.groupBy(
        "impact_stated", "month", "risk_category", "business_unit"
    ).agg(
        count("*").alias("incidents"),
        F.sum(IMPACT).alias("impact"),
        F.sum("severity_score").alias("severity_points"),
        count_if(is_urgent()).alias("urgent"),
    )


def monthly_risk_summary(partial_aggs: DataFrame) -> DataFrame:
    """Roll up :func:`gold_parts` into count, loss and mean severity score by month and category."""
    return partial_aggs.groupBy("month", "risk_category").agg(
        F.sum("incidents").alias("incident_count"),
        F.round(F.sum("impact"), 2).alias("total_impact_eur"),
        F.round(F.sum("severity_points") / F.sum("incidents"), 2).alias(
            "avg_severity_score"
        ),
    )


def business_unit_summary(partial_aggs: DataFrame) -> DataFrame:
    """Roll up :func:`gold_parts` into count, loss and percentage rated High or Critical by unit."""
    return partial_aggs.groupBy("business_unit").agg(
        F.sum("incidents").alias("incident_count"),
        F.round(F.sum("impact"), 2).alias("total_impact_eur"),
        F.round(100 * F.sum("urgent") / F.sum("incidents"), 1).alias(
            "pct_high_or_critical"
        ),
    )


def outlier_flags(incidents: DataFrame, num_stddevs: float = 2.0) -> DataFrame:
    """Flag losses more than ``num_stddevs`` standard deviations from their category mean."""
    losses = incidents.select("incident_id", "risk_category", "severity", IMPACT)
    return flag_outliers(
        losses, IMPACT, ["risk_category"], num_stddevs
    ).withColumnsRenamed(
        {"mean": "cat_mean", "std": "cat_std", "is_outlier": "is_outlier_impact"}
    )


def top_outliers(flags: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` largest outlier losses with their category mean."""
    return (
        flags.filter("is_outlier_impact")
        .drop("cat_std", "is_outlier_impact")
        .orderBy(desc(IMPACT), asc_nulls_last("incident_id"))
        .limit(top_n)
    )
