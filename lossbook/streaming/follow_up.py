"""Streaming jobs that track whether each report gets a model reply and an analyst label."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lossbook.functions.dates import seconds_between, start_of_epoch
from lossbook.functions.incidents import is_urgent
from lossbook.functions.triage import URGENT_REVIEW_TIME
from lossbook.operators.dedupe import first_per_key
from lossbook.plans.classifier.keywords import classify_by_rules
from lossbook.sources.scratch import cached
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.keyed_table import KeyedTable
from lossbook.streaming.runner import StreamRunner

REPLY_TIMEOUT = timedelta(minutes=10)

REPLY_MATCHES = KeyedTable(
    "streamed_reply_matches",
    "report_id bigint, reply_id bigint, wait_seconds bigint, timed_out boolean,"
    " replied_at timestamp_ntz",
    keys=["report_id"],
    prefer=["timed_out", "replied_at", "reply_id"],
)

_ESCALATION_SCHEMA = (
    "report_id bigint, risk_category string, received_at timestamp_ntz, due_at timestamp_ntz,"
    " stage string"
)
OVERDUE_ALERTS = KeyedTable(
    "streamed_overdue_alerts",
    _ESCALATION_SCHEMA,
    keys=["report_id"],
    live_if="stage = 'overdue'",
)
_PENDING_ALERTS = KeyedTable(
    "streamed_overdue_watch_list",
    _ESCALATION_SCHEMA,
    keys=["report_id"],
    live_if="stage = 'waiting'",
    snapshot_every=1,
)
_CLOCK = KeyedTable(
    "streamed_overdue_clock",
    "clock string, now timestamp_ntz",
    keys=["clock"],
    snapshot_every=1,
)


def match_replies(
    reports: DataFrame, replies: DataFrame, runner: StreamRunner
) -> list[StreamingQuery]:
    """Upsert each report's first successful reply within ten minutes into ``REPLY_MATCHES``.

    A report is marked ``timed_out`` until such a reply is seen. The state holds one small entry
    per report and hour: the received time and the timestamps and ids of that hour's replies.
    Including the hour in the key spreads reports with many replies across tasks to reduce skew.
    """
    received_at = col("received_at")
    hours = sequence(_epoch_hour(received_at), _epoch_hour(received_at + REPLY_TIMEOUT))
    report_hours = reports.select(
        "report_id", explode(hours).alias("hour"), "received_at"
    )
    valid_replies = replies.filter(
        "call_error IS NULL AND reply_text IS NOT NULL"
    ).select(
        "report_id",
        _epoch_hour(col("replied_at")).alias("hour"),
        struct("replied_at", "reply_id").alias("reply"),
    )

    def is_within_timeout(reply: Column) -> Column:
        return reply["replied_at"].between(received_at, received_at + REPLY_TIMEOUT)

    outcomes = (
        report_hours.unionByName(valid_replies, allowMissingColumns=True)
        .groupBy("report_id", "hour")
        .agg(
            F.min("received_at").alias("received_at"),
            collect_set("reply").alias("replies"),
        )
        .filter(received_at.isNotNull())
        .withColumn("answer", array_min(F.filter("replies", is_within_timeout)))
        .select(
            "report_id",
            "answer.*",
            seconds_between(received_at, col("answer.replied_at")).alias(
                "wait_seconds"
            ),
            col("answer").isNull().alias("timed_out"),
        )
    )
    write_batch = partial(_upsert_reply_matches, runner.warehouse)
    return [runner.for_each_batch(outcomes, REPLY_MATCHES.name, "update", write_batch)]


def _epoch_hour(timestamp: Column) -> Column:
    return floor(seconds_between(start_of_epoch(), timestamp) / 3600)


def _upsert_reply_matches(
    warehouse: Warehouse, outcomes: DataFrame, batch_id: int
) -> None:
    best_matches = first_per_key(outcomes, REPLY_MATCHES.keys, REPLY_MATCHES.prefer)
    REPLY_MATCHES.write(warehouse, best_matches, batch_id)


def raise_overdue_alerts(
    reports: DataFrame, labels: DataFrame, runner: StreamRunner
) -> list[StreamingQuery]:
    """Maintain ``OVERDUE_ALERTS`` with the urgent reports not labelled within 24 hours.

    The current time is the maximum event time seen in either stream. A late-arriving label
    retracts its alert if it was created by the deadline.
    """
    # Non-urgent reports only advance event time, so they share one state entry under the null key.
    classified = classify_by_rules(reports).select(
        when(is_urgent(), col("report_id")).alias("report_id"),
        "risk_category",
        "received_at",
    )
    report_states = (
        classified.unionByName(
            labels.select("report_id", "labeled_at"), allowMissingColumns=True
        )
        .groupBy("report_id")
        .agg(
            F.max("risk_category").alias("risk_category"),
            F.max("received_at").alias("received_at"),
            F.min("labeled_at").alias("first_labeled_at"),
            F.max(coalesce("received_at", "labeled_at")).alias("now"),
        )
    )
    write_batch = partial(_update_alerts, runner.warehouse)
    return [
        runner.for_each_batch(report_states, OVERDUE_ALERTS.name, "update", write_batch)
    ]


def _update_alerts(warehouse: Warehouse, changed: DataFrame, batch_id: int) -> None:
    """Update the alert stage of reports that changed in this batch or were still pending."""
    with cached(changed):
        event_times = (
            _CLOCK.read(warehouse, before=batch_id)
            .select("now")
            .union(changed.select("now"))
        )
        max_event_time = event_times.agg(
            lit("events").alias("clock"), F.max("now").alias("now")
        )
        _CLOCK.write(warehouse, max_event_time, batch_id)
        now = _CLOCK.read(warehouse, before=batch_id + 1).select("now").scalar()

        pending = _PENDING_ALERTS.read(warehouse, before=batch_id).join(
            changed, "report_id", "anti"
        )
        urgent = changed.dropna(subset=["report_id", "received_at"])
        due_at = col("received_at") + URGENT_REVIEW_TIME
        stage = (
            when(col("first_labeled_at") <= due_at, "labelled")
            .when(due_at < now, "overdue")
            .otherwise("waiting")
        )
        alert_updates = pending.unionByName(
            urgent, allowMissingColumns=True
        ).withColumns({"due_at": due_at, "stage": stage})
        OVERDUE_ALERTS.write(warehouse, alert_updates, batch_id)
        _PENDING_ALERTS.write(warehouse, alert_updates, batch_id)
