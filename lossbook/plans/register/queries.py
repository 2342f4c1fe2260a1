"""Entry points that run the register jobs and reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.plans.classifier.records import classify_with_fallback
from lossbook.plans.inputs import EXPORT_DATE, load_fact, load_fact_without_losses
from lossbook.plans.register import cycle, merge, reports
from lossbook.plans.register.job import FACT_INCIDENTS, MONTHLY_SUMMARY, run_register
from lossbook.schemas import IMPACT
from lossbook.sources.tables import read_table, read_tables
from lossbook.sources.warehouse import Warehouse


def _warehouse_with_fact(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(FACT_INCIDENTS, load_fact(spark, data_dir))
    return warehouse


def _published_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse_with_fact(spark, data_dir).read(FACT_INCIDENTS)


def register_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full register job and return the published fact table."""
    raw = read_table(spark, data_dir, "raw_incidents")
    return run_register(raw, Warehouse.temporary(spark), EXPORT_DATE).fact


def register_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish incident count, loss, severity and control failures by month and category."""
    summary = reports.monthly_summary(load_fact(spark, data_dir))
    published = Warehouse.temporary(spark).replace(MONTHLY_SUMMARY, summary)
    return published.orderBy("month", "risk_category")


def register_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the export's row counts: loaded, dropped by reason, and kept."""
    raw = read_table(spark, data_dir, "raw_incidents")
    return reports.build_run_audit(raw, load_fact(spark, data_dir))


def register_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned incidents per value of each categorical column."""
    return reports.value_counts(load_fact_without_losses(spark, data_dir))


def chronological_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all cleaned incidents, sorted by occurrence date."""
    return reports.chronological(load_fact(spark, data_dir))


def impact_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incident count, total loss and mean loss per risk category."""
    return reports.impact_by_category(_published_fact(spark, data_dir))


def high_severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of High and Critical incidents per month."""
    return reports.high_severity_trend(_published_fact(spark, data_dir))


def unit_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by business unit and severity."""
    return reports.unit_severity_counts(_published_fact(spark, data_dir))


def aging_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 25 oldest unclosed incidents with a control failure."""
    return reports.aging_backlog(_published_fact(spark, data_dir))


def resolution_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean resolution time of closed incidents per risk category."""
    return reports.resolution_by_category(_published_fact(spark, data_dir))


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered CSV files into records and quarantine the malformed ones."""
    files = read_table(spark, data_dir, "export_files")
    records = merge.load_export_files(files, Warehouse.temporary(spark))
    return records.drop("file_name", "delivered_at")


def merge_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered CSV files and return the fact table with each row's ``merge_action``."""
    warehouse = _warehouse_with_fact(spark, data_dir)
    files = read_table(spark, data_dir, "export_files")
    actions = merge.merge_export_files(files, warehouse, EXPORT_DATE)
    merged = warehouse.read(FACT_INCIDENTS).join(
        actions.drop("month"), "incident_id", "left"
    )
    return merged.fillna({"merge_action": "untouched"})


def merge_classified_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert unregistered reports as incidents and return all fact rows with their ``origin``."""
    warehouse = _warehouse_with_fact(spark, data_dir)
    unregistered = read_table(spark, data_dir, "incident_reports").filter(
        "incident_id IS NULL"
    )
    classified = classify_with_fallback(
        unregistered, read_table(spark, data_dir, "model_replies")
    )
    inserted = merge.register_reports(classified, warehouse, EXPORT_DATE)
    return (
        warehouse.read(FACT_INCIDENTS)
        .join(
            inserted.selectExpr("incident_id", "'classifier' AS origin"),
            "incident_id",
            "left",
        )
        .fillna({"origin": "register"})
        .select(
            "incident_id",
            "origin",
            "date_occurred",
            "date_reported",
            "month",
            "risk_category",
            "severity",
            IMPACT,
            "status",
        )
    )


def monthly_reporting_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export, corrections and reports into one register and report changes by month."""
    inputs = read_tables(spark, data_dir, *cycle.INPUTS)
    return cycle.run_cycle(*inputs, Warehouse.temporary(spark), EXPORT_DATE)
