"""Keep the stored incident table in sync with the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from lossbook import schemas
from lossbook.functions.dates import month_of
from lossbook.functions.parsing import parse_date
from lossbook.operators.dedupe import distinct_anti_join
from lossbook.operators.lookup import join_lookup
from lossbook.plans.lifecycle import changes
from lossbook.plans.medallion.layers import deduplicate_landed
from lossbook.sources.scratch import materialize
from lossbook.sources.warehouse import Table, Warehouse

CURRENT_INCIDENTS = Table(
    "current_incidents", schemas.CURRENT_INCIDENT, partition_by=("month",)
)
REMOVED_INCIDENTS = Table("removed_incidents", schemas.REMOVED_INCIDENT)
UPDATE_LOG = Table("applied_updates", schemas.INPUT_SCHEMAS["incident_updates"])
UPDATE_QUARANTINE = Table("quarantine_updates", schemas.QUARANTINED_UPDATE)
STATUS_HISTORY = Table("incident_status_history")


def load_incidents(landed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the incident table with the first landed record per ID and reset update state."""
    incidents = deduplicate_landed(
        landed.filter("incident_id IS NOT NULL")
    ).withColumns(
        {
            "amendments": lit(0),
            "last_changed_at": lit(None),
            "month": month_of(parse_date(col("date_occurred"))),
        }
    )
    for table in (UPDATE_LOG, UPDATE_QUARANTINE, REMOVED_INCIDENTS):
        warehouse.clear(table)
    return warehouse.replace(CURRENT_INCIDENTS, incidents)


def apply_updates(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge amendments and deletes into the incident table and return the updated table.

    Updates may arrive in batches, out of order or more than once. They are kept in a log, and each
    incident with a new update is recomputed from its full history. Updates with an unknown
    incident ID or change type are quarantined.
    """
    update_log = warehouse.read(UPDATE_LOG)
    new_updates = materialize(distinct_anti_join(updates, update_log, "update_id"))
    affected_ids = new_updates.select("incident_id").distinct()
    history = join_lookup(
        update_log, affected_ids, ["incident_id"], "semi"
    ).unionByName(new_updates)
    amended_at = when(changes.is_amendment(), col("changed_at"))
    net_changes = history.groupBy("incident_id").agg(
        struct(
            *changes.net_change_aggregates(),
            count(amended_at).alias("amendments"),
            F.max(amended_at).alias("last_changed_at"),
        ).alias("effect")
    )
    stored = warehouse.read_for_update(CURRENT_INCIDENTS)
    joined = materialize(net_changes.join(stored, "incident_id", "left"))
    is_stored = col("landing_seq").isNotNull()

    # Write tombstones before deleting, so later runs don't treat these IDs as unknown incidents.
    deletes = joined.filter(is_stored & col("effect.is_removed")).select("incident_id")
    warehouse.insert_missing(REMOVED_INCIDENTS, deletes, ["incident_id"])
    tombstones = warehouse.read(REMOVED_INCIDENTS)
    unknown_ids = joined.filter(~is_stored).join(tombstones, "incident_id", "anti")
    warehouse.insert_missing(
        UPDATE_QUARANTINE,
        _find_invalid_updates(new_updates, unknown_ids),
        ["update_id"],
    )

    tracked_cols = (*changes.AMENDABLE_COLUMNS, "amendments", "last_changed_at")
    new_values = {
        name: coalesce(f"effect.{name}", name).alias(name) for name in tracked_cols
    }
    is_changed = struct(*new_values.values()) != struct(*tracked_cols)
    amended = joined.filter(is_stored & ~col("effect.is_removed") & is_changed)
    warehouse.merge(
        CURRENT_INCIDENTS, "incident_id", amended.withColumns(new_values), deletes
    )
    # Log updates last, so they are reprocessed if the run is interrupted.
    warehouse.append(UPDATE_LOG, new_updates)
    return warehouse.read(CURRENT_INCIDENTS)


def publish_status_history(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fully rebuild the status history table, since late-arriving changes renumber versions."""
    return warehouse.replace(STATUS_HISTORY, changes.build_status_history(updates))


def _find_invalid_updates(updates: DataFrame, unknown_ids: DataFrame) -> DataFrame:
    unknown_incidents = unknown_ids.selectExpr(
        "incident_id", "'unknown_incident' AS reason"
    )
    is_known_type = col("change_type").isin(
        changes.AMEND, changes.WITHDRAW, changes.MERGE
    )
    return (
        join_lookup(updates, unknown_incidents, ["incident_id"])
        .withColumn(
            "reason", when(is_known_type, col("reason")).otherwise("unknown_type")
        )
        .filter(col("reason").isNotNull())
    )
