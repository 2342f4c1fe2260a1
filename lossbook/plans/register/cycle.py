"""Monthly cycle: consolidate all sources into the register and report the changes per month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lossbook.functions.money import exact_sum
from lossbook.plans.classifier.records import classify_with_fallback
from lossbook.plans.dashboard.job import publish_visuals
from lossbook.plans.dashboard.timeline import (
    compute_daily_aggregates,
    measures_by_month,
)
from lossbook.plans.register import merge
from lossbook.plans.register.cleaning import clean_register
from lossbook.plans.register.job import CLEAN_CSV, FACT_INCIDENTS
from lossbook.plans.register.reports import chronological
from lossbook.schemas import IMPACT
from lossbook.sources.csv_files import write_csv
from lossbook.sources.scratch import materialize
from lossbook.sources.warehouse import Table, Warehouse

INPUTS = ("raw_incidents", "export_files", "incident_reports", "model_replies")

MONTHLY_MOVEMENTS = Table("monthly_movements")


def run_cycle(
    raw: DataFrame,
    files: DataFrame,
    reports: DataFrame,
    replies: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the register from the export, the desks' files and the classified reports.

    The fact table, its summary, the clean CSV and the dashboard tables are all overwritten, so an
    interrupted cycle is safe to rerun. Returns one row per month with its baseline totals from the
    export, the row counts from files and reports, and its final measures.
    """
    cleaned_export = warehouse.replace(
        FACT_INCIDENTS, clean_register(raw, as_of, screen_ids=True)
    )
    baseline = materialize(
        cleaned_export.groupBy("month").agg(
            F.min("date_occurred").alias("date_occurred"),
            count("*").alias("count_before"),
            exact_sum(col(IMPACT)).alias("impact_before_eur"),
        )
    )
    # register_reports refreshes the monthly summary for both steps, so skip the refresh here.
    from_files = merge.merge_export_files(files, warehouse, as_of, summarize=False)
    classified = classify_with_fallback(reports.filter("incident_id IS NULL"), replies)
    from_reports = merge.register_reports(classified, warehouse, as_of)

    fact = warehouse.read(FACT_INCIDENTS)
    write_csv(chronological(fact), warehouse.path(CLEAN_CSV))
    daily_aggs = compute_daily_aggregates(fact)
    publish_visuals(fact, warehouse, daily=daily_aggs)

    final_measures = measures_by_month(daily_aggs, also_spanning=baseline)
    source_columns = ["count_before", "impact_before_eur", "from_files", "from_reports"]
    movements = (
        final_measures.join(baseline, "month", "left")
        .join(
            from_files.groupBy("month").count().toDF("month", "from_files"),
            "month",
            "left",
        )
        .join(
            from_reports.groupBy("month").count().toDF("month", "from_reports"),
            "month",
            "left",
        )
        .fillna(0, source_columns)
        .select("month", *source_columns, *final_measures.drop("month").columns)
    )
    return warehouse.replace(MONTHLY_MOVEMENTS, movements)
