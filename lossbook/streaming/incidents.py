"""Streaming jobs for landed incidents and their change feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lossbook.functions.money import sum_or_zero
from lossbook.operators.lookup import join_materialized
from lossbook.plans.lifecycle.changes import net_change_aggregates
from lossbook.plans.medallion.layers import standardize
from lossbook.schemas import IMPACT, LANDED
from lossbook.sources.scratch import cached, materialize, scratch_scope
from lossbook.sources.warehouse import Table, Warehouse
from lossbook.streaming.keyed_table import KeyedTable
from lossbook.streaming.runner import StreamRunner

STREAMED_BRONZE = Table("streamed_bronze_incidents", LANDED)

INCIDENTS = KeyedTable(
    "streamed_incidents",
    "incident_id string, landing_seq bigint, date_occurred date, business_unit string,"
    " region string, risk_category string, severity string, financial_impact_eur double,"
    " severity_score int, month string",
    keys=["incident_id"],
)

INCIDENT_STATES = KeyedTable(
    "streamed_incident_states",
    "incident_id string, status string, severity string, financial_impact_eur double,"
    " is_removed boolean, last_changed_at timestamp_ntz",
    keys=["incident_id"],
)

# Each incident's current contribution to the monthly summary.
_GOLD_INPUT_COLUMNS = ("month", "risk_category", IMPACT, "severity_score")
_MONTHLY_GOLD_INCIDENTS = KeyedTable(
    "streamed_monthly_gold_incidents",
    "incident_id string, landing_seq bigint, month string, risk_category string,"
    " financial_impact_eur double, severity_score int",
    keys=["incident_id"],
)

MONTHLY_GOLD = KeyedTable(
    "streamed_monthly_gold",
    "month string, risk_category string, incident_count bigint, stated_impact_eur double,"
    " missing_impacts bigint, severity_points bigint, avg_severity_score double",
    keys=["month", "risk_category"],
    live_if="incident_count > 0",
    snapshot_every=1,
)


def ingest_bronze(landed: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
    """Append every landed row to ``STREAMED_BRONZE``, preserving source duplicates."""
    return [runner.append_to_table(landed, STREAMED_BRONZE)]


def read_bronze(warehouse: Warehouse) -> DataFrame:
    """Read the rows that :func:`ingest_bronze` has committed so far."""
    return warehouse.refresh(STREAMED_BRONZE)


def keep_incidents(landed: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
    """Upsert each id's earliest record, cleaned, into ``INCIDENTS``, even if it arrives last."""
    label_columns = ("business_unit", "region", "risk_category", "severity")
    record = struct("landing_seq", "date_occurred", *label_columns, IMPACT)
    earliest = landed.groupBy("incident_id").agg(
        min_by(record, "landing_seq").alias("first")
    )
    incidents = standardize(earliest.select("incident_id", "first.*"))
    return [runner.update_table(incidents, INCIDENTS)]


def track_incident_states(
    updates: DataFrame, runner: StreamRunner
) -> list[StreamingQuery]:
    """Apply the change feed to ``INCIDENT_STATES``. Older changes never overwrite newer ones."""
    states = updates.groupBy("incident_id").agg(
        *net_change_aggregates(), F.max("changed_at").alias("last_changed_at")
    )
    return [runner.update_table(states, INCIDENT_STATES)]


def keep_monthly_gold(landed: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
    """Update ``MONTHLY_GOLD`` incrementally, counting only the earliest record of each id.

    Keyed state holds each id's earliest record, so new ids are aggregated and duplicates dropped
    without a table lookup. Values are never subtracted, because floating-point addition is not
    exactly reversible. Instead, when an earlier record supersedes one already counted, the group
    that loses the row is recomputed from a narrow table of the counted incidents.
    """
    # The batch timestamp is constant within a batch and across replays. One extra group per batch,
    # keyed by that timestamp, passes the current batch time to the sink.
    record = struct("landing_seq", *_GOLD_INPUT_COLUMNS, "seen_at")
    earliest = (
        standardize(landed)
        .withColumn("seen_at", current_timestamp())
        .withColumn("batch_time", explode(array(lit(None), "seen_at")))
        .withColumn("incident_id", when(isnull("batch_time"), col("incident_id")))
        .groupBy("incident_id", "batch_time")
        .agg(
            F.min(record).alias("first"),
            (F.min("seen_at") < F.max("seen_at")).alias("was_counted"),
        )
    )
    write_batch = partial(_update_monthly_gold, runner.warehouse)
    return [runner.for_each_batch(earliest, MONTHLY_GOLD.name, "update", write_batch)]


def _update_monthly_gold(
    warehouse: Warehouse, firsts: DataFrame, batch_id: int
) -> None:
    with cached(firsts), scratch_scope(warehouse.spark):
        is_from_batch = col("first.seen_at") == firsts.agg(F.max("batch_time")).scalar()
        upserts = firsts.filter(isnull("batch_time") & is_from_batch).select(
            "*", "first.*"
        )
        _MONTHLY_GOLD_INCIDENTS.write(warehouse, upserts, batch_id)
        previous_totals = MONTHLY_GOLD.read(warehouse, before=batch_id).drop(
            "avg_severity_score"
        )
        metrics = previous_totals.unionByName(_to_monthly_metrics(upserts))

        superseded_ids = upserts.filter("was_counted").select("incident_id")
        if not superseded_ids.isEmpty():
            superseded = _MONTHLY_GOLD_INCIDENTS.find(
                warehouse, materialize(superseded_ids), batch_id
            )
            stale_groups = materialize(superseded.select(*MONTHLY_GOLD.keys).distinct())
            recomputed = _to_monthly_metrics(
                _MONTHLY_GOLD_INCIDENTS.find(warehouse, stale_groups, batch_id + 1)
            )
            unaffected = join_materialized(
                metrics, stale_groups, MONTHLY_GOLD.keys, "anti", match_nulls=True
            )
            # A group with no incidents left still needs a zero-count row as a tombstone.
            zero_counts = stale_groups.withColumn("incident_count", lit(0))
            metrics = unaffected.unionByName(recomputed).unionByName(
                zero_counts, allowMissingColumns=True
            )
        MONTHLY_GOLD.write(warehouse, _aggregate_monthly_metrics(metrics), batch_id)


def _to_monthly_metrics(incidents: DataFrame) -> DataFrame:
    return incidents.select(
        *MONTHLY_GOLD.keys,
        lit(1).alias("incident_count"),
        col(IMPACT).alias("stated_impact_eur"),
        col(IMPACT).isNull().cast("int").alias("missing_impacts"),
        col("severity_score").alias("severity_points"),
    )


def _aggregate_monthly_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy(*MONTHLY_GOLD.keys).agg(
        F.sum("incident_count").alias("incident_count"),
        sum_or_zero("stated_impact_eur").alias("stated_impact_eur"),
        F.sum("missing_impacts").alias("missing_impacts"),
        F.sum("severity_points").alias("severity_points"),
        try_divide(F.sum("severity_points"), F.sum("incident_count")).alias(
            "avg_severity_score"
        ),
    )
