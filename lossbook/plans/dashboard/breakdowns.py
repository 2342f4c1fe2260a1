"""Cross-tabulations of the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    grouping,
    lit,
    when,
)

from lossbook.functions.incidents import is_closed
from lossbook.functions.money import exact_sum
from lossbook.plans.dashboard.measures import (
    compute_partial_aggregates,
    count_incidents,
    headline_measures,
    total_loss,
)
from lossbook.schemas import IMPACT
from lossbook.taxonomy import SEVERITIES

SLICER_COLUMNS = ("region", "status", "month")


def build_slicer_cube(fact: DataFrame) -> DataFrame:
    """Compute the headline measures for every slicer combination, identified by ``sliced_by``.

    The cube expands each input row eightfold, so incidents are pre-aggregated to its finest grain.
    """
    active = [when(grouping(column) == 0, column) for column in SLICER_COLUMNS]
    sliced_by = when(coalesce(*active).isNull(), "none").otherwise(
        concat_ws("+", *active)
    )
    cube = compute_partial_aggregates(fact, SLICER_COLUMNS).cube(*SLICER_COLUMNS)
    cells = cube.agg(*headline_measures(), sliced_by.alias("sliced_by"))
    return cells.select("sliced_by", *cells.columns[:-1])


def category_severity_matrix(fact: DataFrame) -> DataFrame:
    """Pivot each risk category's count and loss by severity, with totals. Empty cells are 0."""
    conditions = {
        severity.lower(): col("severity") == severity for severity in SEVERITIES
    }
    conditions["total"] = lit(True)
    agg_exprs = []
    for name, condition in conditions.items():
        agg_exprs.append(count_incidents(fact, condition).alias(f"{name}_count"))
        agg_exprs.append(total_loss(fact, condition).alias(f"{name}_impact_eur"))
    return fact.groupBy("risk_category").agg(*agg_exprs)


def aging_profile(fact: DataFrame) -> DataFrame:
    """Aggregate unclosed incidents by business unit and aging bucket."""
    unit_total = F.sum("open_incidents").over(Window.partitionBy("business_unit"))
    return (
        fact.filter(~is_closed())
        .groupBy("business_unit", "aging_bucket")
        .agg(
            count("*").alias("open_incidents"),
            count_if("control_failure").alias("control_failures"),
            exact_sum(col(IMPACT)).alias("open_impact_eur"),
            F.max("age_days").alias("oldest_age_days"),
        )
        .withColumn("share_of_unit", col("open_incidents") / unit_total)
    )
