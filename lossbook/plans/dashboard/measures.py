"""Headline measures and the slicers that filter them.

Each measure is derived from additive partial aggregates, so it gives the same result over
incident-level rows or any pre-aggregated grain.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from lossbook.functions.dates import label_of_month, parse_month_index
from lossbook.functions.incidents import is_closed, is_urgent
from lossbook.functions.money import exact_sum, sum_or_zero, to_cents
from lossbook.schemas import IMPACT


@dataclass(frozen=True)
class Slicers:
    """The selected regions, statuses and months. An empty selection applies no filter."""

    regions: Sequence[str] = ()
    statuses: Sequence[str] = ()
    months: Sequence[str] = ()

    def condition(self) -> Column:
        """Return a predicate for fact rows that match all three slicers."""
        return (
            _slicer_filter("region", self.regions)
            & _slicer_filter("status", self.statuses)
            & _slicer_filter("month", self.months)
        )

    def columns(self) -> list[str]:
        """Return the columns referenced by :meth:`condition`."""
        selections = {
            "region": self.regions,
            "status": self.statuses,
            "month": self.months,
        }
        return [column for column, values in selections.items() if values]

    def with_previous_months(self) -> "Slicers":
        """Return a copy that also includes the month before each selected month."""
        previous_months = {
            label_of_month(parse_month_index(month) - 1) for month in self.months
        }
        return replace(self, months=sorted(previous_months.union(self.months)))


NO_SLICERS = Slicers()


def _slicer_filter(column: str, values: Sequence[str]) -> Column:
    return col(column).isin(*values) if values else lit(True)


def compute_partial_aggregates(
    fact: DataFrame, by: Sequence[Column | str]
) -> DataFrame:
    """Compute the per-group sums and counts needed by :func:`headline_measures`.

    ``fact`` may contain incident-level rows or partial aggregates at a finer grain.
    """
    days_to_close = when(is_closed(), col("resolution_days"))
    agg_exprs = {
        "incidents": count("*"),
        "impact_cents": F.sum(to_cents(col(IMPACT))),
        "urgent": count_if(is_urgent()),
        "control_failures": count_if("control_failure"),
        "days_to_close": F.sum(days_to_close),
        "timed_closures": count(days_to_close),
    }
    if _is_pre_aggregated(fact):
        agg_exprs = {name: F.sum(name) for name in agg_exprs}
    return fact.groupBy(*by).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


def count_incidents(fact: DataFrame, condition: Column) -> Column:
    """Return an aggregate that counts matching incidents in fact rows or partial aggregates."""
    if _is_pre_aggregated(fact):
        return sum_or_zero(when(condition, col("incidents")))
    return count_if(condition)


def total_loss(fact: DataFrame, condition: Column) -> Column:
    """Return an aggregate that sums the loss of incidents counted by :func:`count_incidents`."""
    if _is_pre_aggregated(fact):
        return sum_or_zero(when(condition, col("impact_cents"))) / 100
    return exact_sum(when(condition, col(IMPACT)))


def _is_pre_aggregated(df: DataFrame) -> bool:
    return {"incidents", "impact_cents"} <= set(df.columns)


def headline_measures() -> list[Column]:
    """Return the five headline measures as aggregates over :func:`compute_partial_aggregates`."""
    return [
        sum_or_zero("incidents").alias("total_incidents"),
        (sum_or_zero("impact_cents") / 100).alias("total_financial_impact_eur"),
        sum_or_zero("urgent").alias("high_critical_incidents"),
        try_divide(F.sum("control_failures"), F.sum("incidents")).alias(
            "control_failure_rate"
        ),
        try_divide(F.sum("days_to_close"), F.sum("timed_closures")).alias(
            "avg_resolution_days"
        ),
    ]


def evaluate(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the headline measures per group, or as a single row if ``by`` is empty."""
    return compute_partial_aggregates(fact, by).groupBy(*by).agg(*headline_measures())
