"""Deduplicate analyst labels, keeping the latest non-null value per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from lossbook.operators.dedupe import first_per_key


def get_latest_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return each report's latest non-null ``column`` value from any analyst, as ``label``."""
    return _latest_per_key(labels, ["report_id"], column).withColumnRenamed(
        column, "label"
    )


def get_latest_category_votes(labels: DataFrame) -> DataFrame:
    """Return the latest non-null ``risk_category`` for each report and analyst."""
    return _latest_per_key(labels, ["report_id", "analyst_id"], "risk_category")


def _latest_per_key(labels: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    non_null_labels = labels.filter(col(column).isNotNull())
    latest_first = [desc("labeled_at"), desc("label_id")]
    return first_per_key(non_null_labels, keys, latest_first).select(*keys, column)
