"""Entry points that run the data quality checks on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lossbook.functions.text import null_if_missing
from lossbook.plans.inputs import load_booked_incidents, load_fact_without_losses
from lossbook.plans.quality import export_checks, register_checks
from lossbook.sources.tables import read_table
from lossbook.sources.warehouse import Warehouse


def register_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw row that cleaning drops, with the rejection reason."""
    rejects = export_checks.find_rejected_rows(
        read_table(spark, data_dir, "raw_incidents")
    )
    stored = Warehouse.temporary(spark).replace(
        export_checks.REGISTER_QUARANTINE, rejects
    )
    incident_id = null_if_missing(col("incident_id")).alias("incident_id")
    return stored.select("ingest_seq", incident_id, "reason", "kept_seq")


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each column in the raw export."""
    return export_checks.profile_columns(read_table(spark, data_dir, "raw_incidents"))


def recover_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover exported dates that use a known non-ISO format."""
    return export_checks.recover_dates(read_table(spark, data_dir, "raw_incidents"))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact duplicates from duplicate ids with conflicting values."""
    return export_checks.find_conflicting_duplicates(
        read_table(spark, data_dir, "raw_incidents")
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median loss and the number of imputed losses per category and severity."""
    return register_checks.audit_imputation(
        read_table(spark, data_dir, "raw_incidents")
    )


def taxonomy_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cleaned incidents whose labels do not match the risk taxonomy."""
    taxonomy = read_table(spark, data_dir, "risk_taxonomy")
    return register_checks.find_taxonomy_violations(
        load_fact_without_losses(spark, data_dir), taxonomy
    )


def reconcile_register_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that differ between the register and the silver layer."""
    silver = load_booked_incidents(spark, data_dir)
    return register_checks.reconcile(load_fact_without_losses(spark, data_dir), silver)
