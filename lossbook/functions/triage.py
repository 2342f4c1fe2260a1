"""Triage fields derived from a report's category and severity: loss estimate, owner, deadline."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import format_string, substring_index, when

from lossbook.functions.dates import five_business_days_after
from lossbook.functions.literals import translate

# Fixed loss estimate in euros for each severity.
IMPACT_BY_SEVERITY = {
    "Low": 1_000.0,
    "Medium": 15_000.0,
    "High": 100_000.0,
    "Critical": 750_000.0,
}

URGENT_REVIEW_TIME = timedelta(hours=24)

# Message templates for records classified by rules.
_ACTION = "Escalate to the %s control owner for review within %s."
_RATIONALE = "Keyword match against a '%s' pattern (mock mode — no LLM call made)."


def estimate_impact(severity: Column) -> Column:
    """Return the fixed loss estimate for a severity, ignoring any amounts in the report."""
    return translate(severity, IMPACT_BY_SEVERITY)


def control_owner(category: Column) -> Column:
    """Return the control owner, which is the category name up to the first comma."""
    return substring_index(category, ",", 1)


def recommended_action(category: Column, is_urgent: Column) -> Column:
    """Build the escalation message stating who must review a report and how soon."""
    review_sla = when(is_urgent, "24 hours").otherwise("5 business days")
    return format_string(_ACTION, control_owner(category), review_sla)


def review_deadline(received_at: Column, is_urgent: Column) -> Column:
    """Return the deadline for the review SLA stated by :func:`recommended_action`."""
    routine_deadline = five_business_days_after(received_at)
    return when(is_urgent, received_at + URGENT_REVIEW_TIME).otherwise(routine_deadline)


def rationale(category: Column) -> Column:
    """Build the message explaining that keyword rules, not a model, assigned the category."""
    return format_string(_RATIONALE, category)
