"""Change feed transformations. Changes apply in event-time order, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, equal_null, struct, when

from lossbook.operators import ordered
from lossbook.operators.dedupe import deduplicate_by_key
from lossbook.schemas import IMPACT

# Change types in the feed, and the columns that an amendment can set.
AMEND = "amend"
WITHDRAW = "withdraw"
MERGE = "merge"
AMENDABLE_COLUMNS = ("status", "severity", IMPACT)

CHANGE_ORDER = ("changed_at", "update_id")


def is_amendment() -> Column:
    """Return a predicate that matches amendment updates."""
    return col("change_type") == AMEND


def net_change_aggregates() -> list[Column]:
    """Return aggregate expressions for an incident's latest amended values and ``is_removed``.

    The aggregates are order-independent and idempotent, so Spark can partially aggregate before
    the shuffle and keep them as fixed-size streaming state.
    """

    def get_latest_value(column: str) -> Column:
        sets_value = is_amendment() & col(column).isNotNull()
        return F.max(when(sets_value, struct(*CHANGE_ORDER, column)))[column].alias(
            column
        )

    is_removed = bool_or(col("change_type").isin(WITHDRAW, MERGE))
    return [*map(get_latest_value, AMENDABLE_COLUMNS), is_removed.alias("is_removed")]


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per status period, versioned from 1 per incident."""
    status = col("status")
    status_updates = deduplicate_by_key(
        updates.filter(is_amendment() & status.isNotNull()).select(
            "incident_id", *CHANGE_ORDER, "status"
        ),
        "update_id",
    )
    transitions = ordered.scan_in_order(
        status_updates,
        ["incident_id"],
        CHANGE_ORDER,
        status_before=ordered.previous_value(status),
    ).filter(~equal_null("status", "status_before"))
    versions = ordered.scan_in_order(
        transitions.drop("status_before"),
        ["incident_id"],
        CHANGE_ORDER,
        version_no=ordered.row_number(),
        valid_to=ordered.next_value(col("changed_at")),
    )
    return versions.selectExpr(
        "incident_id",
        "CAST(version_no AS INT) AS version_no",
        "status",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def state_at_report_time(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the incident's status and loss as of the time each report was received.

    This as-of join unions reports and amendments into one timeline per incident and forward-fills
    values. Cost scales with the sum of the row counts, not their product, even for skewed keys.
    """
    amendments = deduplicate_by_key(
        updates.filter(is_amendment()), "update_id"
    ).selectExpr(
        "incident_id",
        "changed_at AS moment",
        "false AS is_report",
        "update_id AS id",
        "IF(status IS NULL, NULL, struct(status, changed_at AS status_changed_at)) AS new_status",
        f"{IMPACT} AS new_impact",
    )
    report_events = deduplicate_by_key(
        reports.filter("incident_id IS NOT NULL"), "report_id"
    ).selectExpr(
        "incident_id", "received_at AS moment", "true AS is_report", "report_id AS id"
    )
    timeline = ordered.scan_in_order(
        amendments.unionByName(report_events, allowMissingColumns=True),
        ["incident_id"],
        ["moment", "is_report", "id"],
        held_status=ordered.latest_value(col("new_status")),
        held_impact=ordered.latest_value(col("new_impact")),
    )
    return timeline.filter("is_report").selectExpr(
        "id AS report_id", "incident_id", "held_status.*", f"held_impact AS {IMPACT}"
    )
