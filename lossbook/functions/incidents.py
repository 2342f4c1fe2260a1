"""Row-level predicates and derived columns for incidents."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from lossbook.functions.literals import translate
from lossbook.taxonomy import CLOSED, SEVERITIES, URGENT_SEVERITIES

# Aging bucket edges in days. Lower bounds are exclusive and upper bounds are inclusive.
AGING_EDGES = (-1, 7, 30, 90, 10_000)
AGING_LABELS = ("0-7 days", "8-30 days", "31-90 days", "90+ days")


def is_urgent(severity: str = "severity") -> Column:
    """Return whether the severity is exactly High or Critical. Never null."""
    return coalesce(col(severity).isin(*URGENT_SEVERITIES), lit(False))


def is_closed(status: str = "status") -> Column:
    """Return whether the status is exactly Closed. A null status counts as not closed."""
    return col(status).eqNullSafe(CLOSED)


def needs_attention() -> Column:
    """Return whether a control failed and the incident is not closed yet."""
    return col("control_failure") & ~is_closed()


def severity_score(severity: Column, default: int | None = None) -> Column:
    """Map severity to a score from 1 (Low) to 4 (Critical), or ``default`` for other values."""
    scores = {name: score for score, name in enumerate(SEVERITIES, start=1)}
    return coalesce(translate(severity, scores), lit(default))


def incident_age(days_open: Column) -> Column:
    """Return ``resolution_days`` for closed incidents and ``days_open`` otherwise."""
    return when(is_closed(), col("resolution_days")).otherwise(days_open.cast("double"))


def aging_bucket(
    age_days: Column,
    edges: Sequence[float] = AGING_EDGES,
    labels: Sequence[str] = AGING_LABELS,
) -> Column:
    """Return the aging bucket label, or null if out of range. A null age is treated as 0."""
    age = coalesce(age_days, lit(0))
    bucket = when(age <= edges[0], None)
    for (_, upper_edge), label in zip(pairwise(edges), labels, strict=True):
        bucket = bucket.when(age <= upper_edge, label)
    return bucket
