"""The dashboard job: rebuild each visual's source table from the clean CSV export."""

from pyspark.sql import DataFrame

from lossbook.plans.dashboard import breakdowns, measures, timeline
from lossbook.plans.dashboard.measures import NO_SLICERS, Slicers
from lossbook.plans.register.reports import unit_severity_counts
from lossbook.schemas import IMPACT, TIMED_FACT
from lossbook.sources.csv_files import read_csv
from lossbook.sources.scratch import materialize
from lossbook.sources.warehouse import Table, Warehouse

CALENDAR = Table("dashboard_calendar")
MONTHLY_TREND = Table("dashboard_monthly_trend")
UNIT_SEVERITY = Table("dashboard_unit_severity")
CATEGORY_SEVERITY = Table("dashboard_category_severity")
HEADLINE = Table("dashboard_headline")

_DASHBOARD_COLUMNS = (
    "date_occurred",
    "month",
    "business_unit",
    "region",
    "risk_category",
    "severity",
    IMPACT,
    "status",
    "resolution_days",
    "control_failure",
)


def refresh_dashboard(
    clean_csv: str, warehouse: Warehouse, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Parse the clean CSV once, accepting dates or timestamps, and run :func:`publish_visuals`."""
    exported = read_csv(warehouse.spark, clean_csv, TIMED_FACT)
    return publish_visuals(
        materialize(exported.select(*_DASHBOARD_COLUMNS)), warehouse, slicers
    )


def publish_visuals(
    fact: DataFrame,
    warehouse: Warehouse,
    slicers: Slicers = NO_SLICERS,
    *,
    daily: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the dashboard tables from materialized fact rows and return the headline measures.

    All visuals share two aggregations: one by day and one by dimension. To reuse an existing
    :func:`timeline.compute_daily_aggregates` result for the same slicers, pass it as ``daily``.
    """
    if daily is None:
        daily = timeline.compute_daily_aggregates(fact, slicers)
    dimensions = ["business_unit", "risk_category", "severity"]
    partials = materialize(
        measures.compute_partial_aggregates(
            fact.filter(slicers.condition()), dimensions
        )
    )
    warehouse.replace(CALENDAR, timeline.incident_calendar(daily, slicers))
    warehouse.replace(MONTHLY_TREND, timeline.monthly_trend(daily, slicers))
    warehouse.replace(UNIT_SEVERITY, unit_severity_counts(partials))
    warehouse.replace(CATEGORY_SEVERITY, breakdowns.category_severity_matrix(partials))
    return warehouse.replace(HEADLINE, measures.evaluate(partials))
