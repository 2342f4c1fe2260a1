"""Entity resolution: identify incident IDs that refer to the same loss event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from lossbook.operators.dedupe import first_per_key
from lossbook.operators.graph import connected_components, follow_links
from lossbook.operators.lookup import join_lookup
from lossbook.operators.ordered import previous_value, scan_in_order
from lossbook.plans.lifecycle.changes import CHANGE_ORDER, MERGE
from lossbook.schemas import IMPACT
from lossbook.sources.scratch import materialize

# Incidents that match on these columns are candidate duplicates.
_DUPLICATE_MATCH_KEYS = ("sub_category", "region", IMPACT)
_BOOKING_COLUMNS = ("incident_id", "date_occurred", "source_system")


def resolve_merges(updates: DataFrame) -> DataFrame:
    """Resolve each merged incident to its surviving incident, using the latest merge per ID."""
    latest_first = [desc(column) for column in CHANGE_ORDER]
    latest_merges = first_per_key(
        _filter_merges(updates), ["incident_id"], latest_first
    )
    resolved = follow_links(
        latest_merges.selectExpr("incident_id AS node", "merged_into AS target")
    )
    return resolved.select(
        col("node").alias("incident_id"),
        col("end").alias("surviving_incident_id"),
        col("hops").cast("int"),
        col("end").isNull().alias("is_circular"),
    )


def find_double_bookings(incidents: DataFrame, max_days_apart: int = 3) -> DataFrame:
    """Find likely duplicates: same sub-category, region and loss, within ``max_days_apart`` days.

    Each incident is compared only with its predecessor, so a group of n yields at most n - 1 rows.
    """
    candidates = (
        incidents.select(*_BOOKING_COLUMNS, *_DUPLICATE_MATCH_KEYS)
        .dropna()
        .filter(col(IMPACT) > 0)
    )
    with_previous = scan_in_order(
        candidates,
        _DUPLICATE_MATCH_KEYS,
        ["date_occurred", "incident_id"],
        earlier=previous_value(struct(*_BOOKING_COLUMNS)),
    )
    return with_previous.selectExpr(
        "incident_id",
        "earlier.incident_id AS earlier_incident_id",
        "datediff(date_occurred, earlier.date_occurred) AS days_apart",
        IMPACT,
        "source_system = earlier.source_system AS same_source",
    ).filter(col("days_apart") <= max_days_apart)


def group_loss_events(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Group incidents linked by merges or double bookings, using the minimum ID as ``event_id``."""
    incidents = materialize(incidents.select(*_BOOKING_COLUMNS, *_DUPLICATE_MATCH_KEYS))
    merge_edges = _filter_merges(updates).select("incident_id", "merged_into")
    duplicate_edges = find_double_bookings(incidents).select(
        "incident_id", "earlier_incident_id"
    )
    components = connected_components(
        merge_edges.union(duplicate_edges).toDF("node", "target")
    )
    members = materialize(
        components.withColumnRenamed("node", "incident_id").join(
            incidents.select("incident_id", IMPACT), "incident_id", "left"
        )
    )
    events = members.groupBy("component").agg(
        F.min("incident_id").alias("event_id"),
        count("*").alias("event_size"),
        F.sum(IMPACT).alias("booked_impact_eur"),
        F.max(IMPACT).alias("largest_impact_eur"),
    )
    return join_lookup(members, events, ["component"]).drop("component", IMPACT)


def _filter_merges(updates: DataFrame) -> DataFrame:
    return updates.filter(
        (col("change_type") == MERGE) & col("merged_into").isNotNull()
    )
