"""Per-group outlier detection based on z-scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_samp, struct, when

from lossbook.operators.lookup import join_lookup, join_materialized
from lossbook.sources.scratch import materialize


def flag_outliers(
    df: DataFrame, column: str, keys: Sequence[str], z_threshold: float = 2.0
) -> DataFrame:
    """Add the group's ``mean`` and sample ``std``, and an ``is_outlier`` flag.

    An outlier is strictly more than ``z_threshold`` standard deviations above or below the mean.
    The flag is null if the value or a key is null, or the group has fewer than two values.
    ``df`` is scanned twice, so it should be materialized.
    """
    group_stats = df.groupBy(*keys).agg(*_mean_and_std(column))
    is_outlier = _is_outlier(col(column), col("mean"), col("std"), z_threshold)
    return join_lookup(df, group_stats, keys).withColumn("is_outlier", is_outlier)


def find_outliers_iteratively(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    z_threshold: float = 2.0,
    max_passes: int = 5,
) -> DataFrame:
    """Return the outliers found by sigma clipping, where each pass retests the unflagged rows.

    Each outlier includes the ``pass_no`` that flagged it and that pass's ``mean`` and ``std``.
    The input is materialized once and never rewritten; each pass stores only per-group statistics.
    """
    df = materialize(df.dropna(subset=[column, *keys]))
    joined, stat_cols, pass_results = df, [], []
    for pass_no in range(1, max_passes + 1):
        aliases = {"mean": f"_mean_{pass_no}", "std": f"_std_{pass_no}"}
        inliers = (
            joined.filter(coalesce(*pass_results).isNull()) if pass_results else joined
        )
        group_stats = materialize(
            inliers.groupBy(*keys, *stat_cols)
            .agg(
                *_mean_and_std(column),
                F.min(column).alias("_min"),
                F.max(column).alias("_max"),
            )
            .withColumnsRenamed(aliases)
        )
        stat_cols += aliases.values()
        joined = join_materialized(
            df, group_stats.select(*keys, *stat_cols), keys, "inner"
        )

        mean, std = map(col, aliases.values())
        is_outlier, min_is_outlier, max_is_outlier = (
            _is_outlier(col(name), mean, std, z_threshold)
            for name in (column, "_min", "_max")
        )
        pass_stats = struct(
            lit(pass_no).alias("pass_no"), mean.alias("mean"), std.alias("std")
        )
        pass_results.append(when(is_outlier, pass_stats))
        if group_stats.filter(min_is_outlier | max_is_outlier).isEmpty():
            break
    outliers = joined.withColumn("_failed", coalesce(*pass_results)).filter(
        "_failed IS NOT NULL"
    )
    return outliers.select(*df.columns, "_failed.*")


def _mean_and_std(column: str) -> tuple[Column, Column]:
    # Floating-point error can shift the mean of identical values, which would flag them all.
    mean = when(F.min(column) == F.max(column), F.min(column)).otherwise(avg(column))
    return mean.alias("mean"), stddev_samp(column).alias("std")


def _is_outlier(value: Column, mean: Column, std: Column, z_threshold: float) -> Column:
    return F.abs(value - mean) > z_threshold * std
