"""Incremental loads into the published fact table between full refreshes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, desc, lit, when

from lossbook.functions.parsing import ISO_DATE, parse_date
from lossbook.functions.text import title_case
from lossbook.plans.register.cleaning import clean_register, enrich, normalize_label
from lossbook.plans.register.job import fact_table, publish_monthly_summary
from lossbook.schemas import EXPORT_RECORD, IMPACT
from lossbook.sources.deliveries import parse_export_files
from lossbook.sources.scratch import materialize
from lossbook.sources.warehouse import Table, Warehouse
from lossbook.taxonomy import OPEN

EXPORT_QUARANTINE = Table("quarantine_export_records", EXPORT_RECORD)

REPORT_ID_PREFIX = "RPT-"


def load_export_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse delivered CSV files, quarantine malformed records and return all records."""
    records = materialize(parse_export_files(files))
    _quarantine(records, warehouse)
    return records


def merge_export_files(
    files: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
    date_formats: Sequence[str] = (ISO_DATE,),
    *,
    summarize: bool = True,
) -> DataFrame:
    """Clean delivered CSV files and upsert the latest record per incident into the fact table.

    Records that are malformed or lack an ID or a valid date are quarantined. Returns the merged
    IDs with their ``month`` and ``merge_action`` (``inserted`` or ``replaced``). The merge is
    idempotent. Set ``summarize=False`` to defer the monthly summary refresh.
    """
    rejection_reason = coalesce(
        "problem",
        when(col("incident_id").isNull(), "no_id"),
        when(parse_date(col("date_occurred"), date_formats).isNull(), "undated"),
    )
    records = materialize(
        parse_export_files(files).withColumn("problem", rejection_reason)
    )
    _quarantine(records, warehouse)

    latest_first = [desc("delivered_at"), desc("file_id"), desc("record_no")]
    valid_records = records.filter(col("problem").isNull())
    changes = materialize(
        clean_register(
            valid_records, as_of, date_formats=date_formats, keep_order=latest_first
        )
    )
    replaced = warehouse.merge(fact_table(warehouse), "incident_id", changes)
    if summarize:
        publish_monthly_summary(warehouse)
    return (
        changes.select("incident_id", "month")
        .join(
            replaced.withColumn("merge_action", lit("replaced")), "incident_id", "left"
        )
        .fillna({"merge_action": "inserted"})
    )


def register_reports(
    classified_reports: DataFrame, warehouse: Warehouse, as_of: date | None = None
) -> DataFrame:
    """Insert an incident for each report without an incident ID and return the new fact rows.

    ``classified_reports`` has one row per report, with its source columns and classification. The
    incident ID is derived from the report ID, so the same report is never inserted twice.
    """
    new_incidents = classified_reports.filter(col("incident_id").isNull()).select(
        concat(lit(REPORT_ID_PREFIX), col("report_id").cast("string")).alias(
            "incident_id"
        ),
        coalesce("submitted_at", "received_at").cast("date").alias("date_occurred"),
        col("received_at").cast("date").alias("date_reported"),
        title_case(normalize_label("business_unit")).alias("business_unit"),
        normalize_label("region").alias("region"),
        "risk_category",
        lit(None).cast("string").alias("sub_category"),
        col("incident_text").alias("description"),
        "severity",
        col("estimated_financial_impact_eur").alias(IMPACT),
        lit(OPEN).alias("status"),
        lit(None).cast("double").alias("resolution_days"),
        normalize_label("reported_by_role").alias("reported_by_role"),
        lit(False).alias("control_failure"),
    )
    inserted = warehouse.insert_missing(
        fact_table(warehouse),
        enrich(new_incidents, as_of),
        ["incident_id"],
        among=col("incident_id").startswith(REPORT_ID_PREFIX),
    )
    publish_monthly_summary(warehouse)
    return inserted


def _quarantine(records: DataFrame, warehouse: Warehouse) -> None:
    invalid = records.filter(col("problem").isNotNull())
    warehouse.insert_missing(
        EXPORT_QUARANTINE, invalid, ["file_name", "delivered_at", "record_no"]
    )
