"""Load cleaned query inputs from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossbook.plans.medallion.layers import booked_incidents
from lossbook.plans.register.cleaning import clean_register, clean_without_losses
from lossbook.sources.tables import read_table

# Export date of raw_incidents, used as the as-of date for aging open incidents.
EXPORT_DATE = date(2026, 9, 1)


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean register without persisting it."""
    return clean_register(read_table(spark, data_dir, "raw_incidents"), EXPORT_DATE)


def load_fact_without_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean register for reports that do not need loss amounts."""
    return clean_without_losses(
        read_table(spark, data_dir, "raw_incidents"), EXPORT_DATE
    )


def load_booked_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivered record of each landed incident, with its booked loss."""
    return booked_incidents(read_table(spark, data_dir, "landed_incidents"))
