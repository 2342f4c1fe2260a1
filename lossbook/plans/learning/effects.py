"""Smoothed target encoding for categorical fields.

The statistics table has one row per field and value, regardless of cardinality. It is applied
with a lookup join, so no values are dropped or collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide

from lossbook.operators.lookup import join_materialized

# Pseudo-count that shrinks each value's label mean toward the global mean.
_SMOOTHING_WEIGHT = 1.0


def compute_target_statistics(train_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count examples and sum mean-centered labels per ``field`` and ``value``, including nulls."""
    global_mean = train_df.agg(avg("label")).scalar()
    return (
        train_df.select(*[col(name).cast("string") for name in fields], "label")
        .unpivot("label", list(fields), "field", "value")
        .groupBy("field", "value")
        .agg(
            count("*").alias("examples"),
            F.sum(col("label") - global_mean).alias("excess"),
        )
        .withColumn("mean", global_mean)
    )


def target_encoding_columns(fields: Sequence[str]) -> list[str]:
    """Return the names of the columns added by :func:`with_target_encoding`."""
    return [f"{field}_effect" for field in fields]


def with_target_encoding(
    df: DataFrame,
    statistics: DataFrame,
    fields: Sequence[str],
    *,
    are_training: bool = False,
) -> DataFrame:
    """Encode each field as a smoothed offset from the global label mean; unseen values get 0.

    Training rows use leave-one-out encoding to avoid target leakage through rare values.
    """
    residual_sum = col("excess")
    example_count = col("examples")
    if are_training:
        leave_one_out_sum = residual_sum - (col("label") - col("mean"))
        residual_sum = try_divide(leave_one_out_sum, example_count - 1) * example_count
    encoding = coalesce(residual_sum / (example_count + _SMOOTHING_WEIGHT), lit(0.0))
    for field, output_col in zip(fields, target_encoding_columns(fields), strict=True):
        keyed_df = df.withColumn("value", col(field).cast("string"))
        field_stats = statistics.filter(col("field") == field)
        joined_df = join_materialized(
            keyed_df, field_stats, ["value"], match_nulls=True
        )
        df = joined_df.select(*df.columns, encoding.alias(output_col))
    return df
