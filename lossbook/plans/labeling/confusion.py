"""Confusion matrix totals for comparing two sets of labels on the same reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def confusion_margins(
    cells: DataFrame, keys: Sequence[str], first_col: str, second_col: str
) -> DataFrame:
    """Return the marginals (``by_first``, ``by_second``) and diagonal (``by_both``) per category.

    ``cells`` holds one confusion matrix per key, as a ``count`` for each pair of labels in
    ``first_col`` and ``second_col``.
    """

    def count_reports(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_first = col("side") == first_col
    return (
        cells.withColumn("is_equal", col(first_col) == col(second_col))
        .unpivot(
            [*keys, "count", "is_equal"],
            [first_col, second_col],
            "side",
            "risk_category",
        )
        .groupBy(*keys, "risk_category")
        .agg(
            count_reports(is_first).alias("by_first"),
            count_reports(~is_first).alias("by_second"),
            count_reports(is_first & col("is_equal")).alias("by_both"),
        )
    )
