"""Per-group medians and median imputation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    log1p,
    percentile_approx,
    signum,
    struct,
    when,
    zeroifnull,
)

from lossbook.operators.lookup import join_lookup

# Histogram bands per factor of e, which makes each band about 0.4% wide.
_BANDS_PER_LOG_UNIT = 256

# A KLL sketch is exact up to this many values, and never retains more than three times as many.
_SKETCH_SIZE = 16_000


def exact_medians(
    rows: DataFrame, column: str, keys: Sequence[str], *, count_rows: bool = False
) -> DataFrame:
    """Compute each group's exact ``median``, averaging the two middle values for even counts.

    Spark's built-in ``median`` holds all values of a group in one task's memory. This version
    counts rows per distinct value, locates the median's band in a fine-grained log-scale
    histogram, and sorts only the distinct values in that band. Null keys form their own groups.
    Groups with only null values are omitted unless ``count_rows`` is set, which also adds each
    group's ``row_count``.
    """
    # Deriving the value from an aggregate stops Spark from pushing join-inferred filters below
    # this shuffle, so both consumers reuse the exchange and the input is scanned once.
    value_counts = (
        rows.groupBy(*keys, col(column).alias("_equal"))
        .agg(F.max(column).alias("value"), count("*").alias("rows"))
        .select(
            struct(*keys).alias("group"), _band(zeroifnull("value")), "value", "rows"
        )
        .withColumn("weight", when(col("value").isNull(), 0).otherwise(col("rows")))
    )

    window = Window.partitionBy("group")
    median_bands = (
        value_counts.groupBy("group", "band")
        .agg(F.sum("weight").alias("band_weight"), F.sum("rows").alias("band_rows"))
        .withColumns(
            {
                "row_count": F.sum("band_rows").over(window),
                "size": F.sum("band_weight").over(window),
                "below": F.sum("band_weight").over(window.orderBy("band"))
                - col("band_weight"),
            }
        )
        .filter(_contains_median(col("below"), col("band_weight")))
    )

    cumulative_weight = F.min("below").over(window) + F.sum("weight").over(
        window.orderBy("value")
    )
    medians = (
        value_counts.join(median_bands, ["group", "band"])
        .withColumn("below", cumulative_weight - col("weight"))
        .filter(_contains_median(col("below"), col("weight")))
        .groupBy("group")
        .agg(
            (F.min("value") / 2 + F.max("value") / 2).alias("median"),
            F.max("row_count").alias("row_count"),
        )
        .select("group.*", "median", "row_count")
    )
    return (
        medians
        if count_rows
        else medians.filter("median IS NOT NULL").drop("row_count")
    )


def _band(value: Column) -> Column:
    """Return the log-scale band index, which is monotonically non-decreasing in ``value``."""
    return floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT).alias(
        "band"
    )


def _contains_median(offset: Column, weight: Column) -> Column:
    """Check whether the ``weight`` sorted values starting at ``offset`` include a middle value."""
    return col("size").between(2 * offset, 2 * (offset + weight))


def approximate_medians(
    rows: DataFrame, column: str, keys: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Estimate each group's ``median`` in one pass, with a rank error of at most n/accuracy."""
    return rows.groupBy(*keys).agg(
        percentile_approx(column, 0.5, accuracy).alias("median")
    )


def median_sketches(rows: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Build a serialized, mergeable KLL ``sketch`` for each group that has a non-null value."""
    sketch = kll_sketch_agg_double(column, _SKETCH_SIZE).alias("sketch")
    return rows.filter(col(column).isNotNull()).groupBy(*keys).agg(sketch)


def medians_from_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's sketches and estimate its ``median``, with rank error up to ~n/5000."""
    merged = kll_merge_agg_double("sketch", _SKETCH_SIZE)
    median = kll_sketch_get_quantile_double(merged, lit(0.5))
    return sketches.groupBy(*keys).agg(median.alias("median"))


def fill_with_medians(
    rows: DataFrame, column: str, medians: DataFrame, *, match_nulls: bool
) -> DataFrame:
    """Impute nulls in ``column`` with the group's median from ``medians``, where available.

    ``match_nulls`` makes the join null-safe; without it, rows with a null key match no group.
    """
    keys = [name for name in medians.columns if name != "median"]
    joined = join_lookup(rows, medians, keys, match_nulls=match_nulls)
    return joined.withColumn(column, coalesce(column, "median")).drop("median")
