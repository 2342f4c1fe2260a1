"""Build executive summaries of classified reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_number,
    format_string,
    min_by,
    struct,
)

from lossbook.functions.incidents import is_urgent
from lossbook.plans.classifier.replies import ESTIMATE

# Format string for the four-line summary.
_SUMMARY_TEMPLATE = (
    "Processed %1$d incident report(s).\n"
    "Most common risk category: %2$s (%3$d incident(s)).\n"
    "%4$d of %1$d flagged High/Critical severity — recommend prioritized review.\n"
    "Estimated total financial exposure across the batch: EUR %5$s."
)


def summarize(records: DataFrame, order_by: str) -> DataFrame:
    """Summarize all records in one row, breaking top-category ties by the lowest ``order_by``."""
    return _with_summary_text(_aggregate_metrics(records, [], order_by))


def summarize_batches(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Return one summary per batch, including batches with no records."""
    metrics = _aggregate_metrics(records, ["batch_id"], "report_no")
    return _with_summary_text(
        batches.select("batch_id").join(metrics, "batch_id", "left")
    )


def _aggregate_metrics(
    records: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    category_metrics = records.groupBy(*keys, "risk_category").agg(
        count("*").alias("reports"),
        F.min(order_by).alias("first_seen"),
        count_if(is_urgent()).alias("urgent"),
        F.sum(ESTIMATE).alias("exposure"),
    )
    return category_metrics.groupBy(*keys).agg(
        F.sum("reports").alias("report_count"),
        min_by("risk_category", struct(-col("reports"), "first_seen")).alias(
            "top_category"
        ),
        F.max("reports").alias("top_category_count"),
        F.sum("urgent").alias("high_critical_count"),
        F.sum("exposure").alias("total_exposure_eur"),
    )


def _with_summary_text(metrics: DataFrame) -> DataFrame:
    text = format_string(
        _SUMMARY_TEMPLATE,
        "report_count",
        "top_category",
        "top_category_count",
        "high_critical_count",
        format_number("total_exposure_eur", 0),
    )
    return metrics.fillna(0).fillna({"top_category": "n/a"}).withColumn("summary", text)
