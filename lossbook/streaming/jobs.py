"""Registry of streaming jobs by name, with their input and output tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lossbook.sources.warehouse import Warehouse
from lossbook.streaming import follow_up, incidents, reports
from lossbook.streaming.runner import StreamRunner, await_all, read_stream


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition.

    ``start`` takes one stream per table in ``inputs`` and a runner; ``read`` returns the output.
    """

    inputs: tuple[str, ...]
    start: Callable[..., list[StreamingQuery]]
    read: Callable[[Warehouse], DataFrame]

    def run(self, data_dir: str, runner: StreamRunner) -> DataFrame:
        """Stream the inputs from ``data_dir`` until the queries terminate and return the output."""
        streams = [
            read_stream(runner.warehouse.spark, data_dir, name) for name in self.inputs
        ]
        await_all(self.start(*streams, runner))
        return self.read(runner.warehouse)


STREAM_JOBS = {
    "bronze": StreamJob(
        ("landed_incidents",), incidents.ingest_bronze, incidents.read_bronze
    ),
    "incidents": StreamJob(
        ("landed_incidents",), incidents.keep_incidents, incidents.INCIDENTS.read
    ),
    "monthly-gold": StreamJob(
        ("landed_incidents",), incidents.keep_monthly_gold, incidents.MONTHLY_GOLD.read
    ),
    "incident-states": StreamJob(
        ("incident_updates",),
        incidents.track_incident_states,
        incidents.INCIDENT_STATES.read,
    ),
    "classify": StreamJob(
        ("incident_reports",), reports.classify_arrivals, reports.read_records
    ),
    "severity-windows": StreamJob(
        ("incident_reports",),
        reports.keep_severity_windows,
        reports.SEVERITY_WINDOWS.read,
    ),
    "reply-matches": StreamJob(
        ("incident_reports", "model_replies"),
        follow_up.match_replies,
        follow_up.REPLY_MATCHES.read,
    ),
    "overdue-alerts": StreamJob(
        ("incident_reports", "analyst_labels"),
        follow_up.raise_overdue_alerts,
        follow_up.OVERDUE_ALERTS.read,
    ),
}

KEYED_TABLES = (
    incidents.INCIDENTS,
    incidents.MONTHLY_GOLD,
    incidents.INCIDENT_STATES,
    reports.SEVERITY_WINDOWS,
    follow_up.REPLY_MATCHES,
    follow_up.OVERDUE_ALERTS,
)
