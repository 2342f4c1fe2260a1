"""The register job: clean an export and publish it for SQL users and for the dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from lossbook import schemas
from lossbook.functions.parsing import ISO_DATE, has_time_of_day
from lossbook.plans.register import reports
from lossbook.plans.register.cleaning import clean_register, compute_imputation_stats
from lossbook.sources.csv_files import write_csv
from lossbook.sources.scratch import cached, materialize
from lossbook.sources.summaries import refresh_summary
from lossbook.sources.warehouse import Table, Warehouse

FACT_INCIDENTS = Table("fact_incidents", schemas.FACT, partition_by=("month",))
TIMED_FACT_INCIDENTS = replace(FACT_INCIDENTS, schema=schemas.TIMED_FACT)
MONTHLY_SUMMARY = Table("gold_monthly_summary")
RUN_AUDIT = Table("register_run_audit")
MALFORMED_RECORDS = Table("quarantine_broken_records")
CLEAN_CSV = "clean_incidents_csv"


@dataclass(frozen=True)
class RegisterRun:
    """Outputs written by a register run."""

    fact: DataFrame
    monthly_summary: DataFrame
    audit: DataFrame
    clean_csv: str


def run_register(
    raw: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
    date_formats: Sequence[str] = (ISO_DATE,),
) -> RegisterRun:
    """Overwrite the fact table, its monthly summary, the clean CSV and the run audit.

    All outputs are rebuilt from ``raw``, so an interrupted run is safe to rerun. Unsupported date
    formats are rejected before anything is overwritten. Full rows are shuffled twice: by id, then
    by date for both the table and the CSV. ``raw`` is scanned once in full, and once on four
    columns for the medians and audit counts. All outputs reuse the cached cleaned rows.
    """
    table = TIMED_FACT_INCIDENTS if has_time_of_day(date_formats) else FACT_INCIDENTS
    imputation_stats = materialize(compute_imputation_stats(raw, date_formats))
    sorted_incidents = clean_register(
        raw,
        as_of,
        date_formats=date_formats,
        groups=imputation_stats,
        sort=reports.chronological,
    )
    with cached(sorted_incidents):
        fact = warehouse.replace(replace(table, rebalance=False), sorted_incidents)
        write_csv(sorted_incidents, warehouse.path(CLEAN_CSV))
        return RegisterRun(
            fact=fact,
            monthly_summary=warehouse.replace(
                MONTHLY_SUMMARY, reports.monthly_summary(sorted_incidents)
            ),
            audit=warehouse.replace(
                RUN_AUDIT,
                reports.build_run_audit(raw, sorted_incidents, groups=imputation_stats),
            ),
            clean_csv=warehouse.path(CLEAN_CSV),
        )


def fact_table(warehouse: Warehouse) -> Table:
    """Return the fact table definition (date or timestamp) that matches the stored schema."""
    has_timestamps = (
        warehouse.stored_schema(FACT_INCIDENTS)["date_occurred"].dataType
        == schemas.TIMESTAMP_NTZ
    )
    return TIMED_FACT_INCIDENTS if has_timestamps else FACT_INCIDENTS


def publish_monthly_summary(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the monthly summary from the changed fact table partitions."""
    fact = fact_table(warehouse)
    return refresh_summary(warehouse, MONTHLY_SUMMARY, fact, reports.monthly_summary)
