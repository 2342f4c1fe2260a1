"""Standard reports on the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count_if, desc, lit, when

from lossbook.functions.incidents import is_closed, is_urgent, needs_attention
from lossbook.functions.money import exact_sum, sum_or_zero, to_cents
from lossbook.functions.parsing import ISO_DATE, parse_date
from lossbook.operators.figures import combine_aggregates
from lossbook.operators.lookup import join_lookup
from lossbook.plans.dashboard.measures import count_incidents
from lossbook.schemas import IMPACT
from lossbook.sources.scratch import materialize

CATEGORICAL_COLUMNS = (
    "business_unit",
    "region",
    "risk_category",
    "sub_category",
    "severity",
    "status",
    "reported_by_role",
)


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Compute non-null ID count, loss, mean severity and control failures by month and category."""
    return fact.groupBy("month", "risk_category").agg(
        F.count("incident_id").alias("incident_count"),
        exact_sum(col(IMPACT)).alias("total_financial_impact_eur"),
        avg("severity_score").alias("avg_severity_score"),
        count_if("control_failure").alias("control_failure_count"),
    )


def build_run_audit(
    raw: DataFrame,
    fact: DataFrame,
    date_formats: Sequence[str] = (ISO_DATE,),
    *,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return a single-row reconciliation of the rows loaded, dropped by reason, and kept.

    Pass ``groups``, a precomputed ``row_count`` per ``is_dated``, to avoid scanning ``raw``.
    """
    if groups is None:
        is_dated = parse_date(col("date_occurred"), date_formats).isNotNull()
        groups = raw.select(is_dated.alias("is_dated"), lit(1).alias("row_count"))
    source_totals = groups.agg(
        sum_or_zero("row_count").alias("rows_loaded"),
        sum_or_zero(when(col("is_dated"), col("row_count"))).alias("rows_dated"),
    )
    fact_totals = fact.agg(
        F.count("*").alias("rows_kept"),
        exact_sum(col(IMPACT)).alias("total_financial_impact_eur"),
    )
    return combine_aggregates(source_totals, fact_totals).selectExpr(
        "rows_loaded",
        "rows_loaded - rows_dated AS dropped_undated",
        "rows_dated - rows_kept AS dropped_duplicate",
        "rows_kept",
        "total_financial_impact_eur",
    )


def impact_by_category(fact: DataFrame) -> DataFrame:
    """Return incident count, total loss and mean loss per risk category, largest total first."""
    cents = to_cents(col(IMPACT))
    return (
        fact.groupBy("risk_category")
        .agg(
            F.count("*").alias("incident_count"),
            (F.sum(cents) / 100).alias("total_impact_eur"),
            (F.round(avg(cents)) / 100).alias("avg_impact_eur"),
        )
        .orderBy(desc("total_impact_eur"), "risk_category")
    )


def high_severity_trend(fact: DataFrame) -> DataFrame:
    """Count High and Critical incidents per month, omitting months with none."""
    urgent = fact.filter(is_urgent())
    counts = urgent.groupBy("month").agg(F.count("*").alias("high_severity_incidents"))
    return counts.orderBy("month")


def unit_severity_counts(fact: DataFrame) -> DataFrame:
    """Count incidents by business unit and severity, from fact rows or partial aggregates."""
    keys = ["business_unit", "severity"]
    incident_count = count_incidents(fact, lit(True))
    return (
        fact.groupBy(*keys).agg(incident_count.alias("incident_count")).orderBy(*keys)
    )


def aging_backlog(fact: DataFrame, count: int = 25) -> DataFrame:
    """Return the ``count`` oldest unclosed incidents with a control failure."""
    return (
        fact.filter(needs_attention())
        .select(
            "incident_id",
            "region",
            "business_unit",
            "risk_category",
            "severity",
            "status",
            "age_days",
            "control_failure",
        )
        .orderBy(desc("age_days"), asc_nulls_last("incident_id"))
        .limit(count)
    )


def resolution_by_category(fact: DataFrame) -> DataFrame:
    """Return the mean resolution time of closed incidents per risk category, slowest first."""
    return (
        fact.filter(is_closed())
        .groupBy("risk_category")
        .agg(
            F.round(avg("resolution_days"), 1).alias("avg_resolution_days"),
            F.count("*").alias("closed_incidents"),
        )
        .orderBy(desc("avg_resolution_days"), "risk_category")
    )


def value_counts(
    fact: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Count incidents per value of each column in a single scan and rank values by frequency.

    Ranks are computed over the distinct counts (fewer than sqrt(2n) for n rows), so a
    high-cardinality column is never sorted in a single task.
    """
    counts = materialize(
        fact.unpivot([], list(columns), "column_name", "column_value")
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("incident_count"))
    )
    keys = ["column_name", "incident_count"]
    frequency_window = Window.partitionBy("column_name").orderBy(desc("incident_count"))
    rank = F.sum("count").over(frequency_window) - col("count") + 1
    ranks = (
        counts.groupBy(*keys)
        .count()
        .select(*keys, rank.cast("int").alias("frequency_rank"))
    )
    return join_lookup(counts, ranks, keys)


def chronological(incidents: DataFrame) -> DataFrame:
    """Sort incidents by occurrence date. Chain ``limit`` for a preview without a full sort."""
    return incidents.orderBy("date_occurred", asc_nulls_last("incident_id"))
