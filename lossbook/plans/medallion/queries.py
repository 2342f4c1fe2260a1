"""Entry points that run the medallion jobs and monitoring on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from lossbook.plans.medallion import job, layers, monitoring
from lossbook.schemas import LANDED, SILVER_INCIDENT
from lossbook.sources.scratch import materialize
from lossbook.sources.tables import read_table
from lossbook.sources.warehouse import Warehouse

# The incremental refresh treats records that landed on or after this date as the latest load.
LATEST_LOAD_START = "2026-08-01"


def _read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_incidents")


def _store_and_aggregate_silver(data_dir: str, warehouse: Warehouse) -> DataFrame:
    silver = layers.silver(_read_landed(warehouse.spark, data_dir))
    return layers.gold_parts(warehouse.replace(job.SILVER, silver))


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, silver and gold, flag outliers and return the row count of each layer."""
    return job.run_medallion(
        _read_landed(spark, data_dir), Warehouse.temporary(spark)
    ).layer_counts


def medallion_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write landed incidents to bronze unmodified and read them back."""
    bronze = job.build_bronze(_read_landed(spark, data_dir), Warehouse.temporary(spark))
    return bronze.select(*LANDED.names)


def medallion_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from stored bronze: one typed row per incident, with missing losses imputed."""
    warehouse = Warehouse.temporary(spark)
    job.build_bronze(_read_landed(spark, data_dir), warehouse)
    return job.build_silver(warehouse).select(*SILVER_INCIDENT.names)


def gold_monthly_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of incident count, loss and mean severity by month and category."""
    warehouse = Warehouse.temporary(spark)
    summary = layers.monthly_risk_summary(
        _store_and_aggregate_silver(data_dir, warehouse)
    )
    return warehouse.replace(job.GOLD_MONTHLY, summary).orderBy(
        "month", "risk_category"
    )


def gold_business_unit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of incident count, loss and High or Critical share by business unit."""
    warehouse = Warehouse.temporary(spark)
    summary = layers.business_unit_summary(
        _store_and_aggregate_silver(data_dir, warehouse)
    )
    stored = warehouse.replace(job.GOLD_BUSINESS_UNITS, summary)
    return stored.orderBy(desc("total_impact_eur"), "business_unit")


def impact_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag losses more than two standard deviations from the mean of their category."""
    return layers.outlier_flags(
        materialize(layers.silver(_read_landed(spark, data_dir)))
    )


def top_impact_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 largest outlier losses with their category mean."""
    return layers.top_outliers(impact_outlier_flags(spark, data_dir))


def incremental_medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers from earlier loads, apply the latest one and return the restated metrics."""
    warehouse = Warehouse.temporary(spark)
    landed = _read_landed(spark, data_dir)
    is_latest_load = col("landed_at") >= lit(LATEST_LOAD_START).cast("timestamp_ntz")
    job.build_layers(landed.filter(~is_latest_load), warehouse)
    gold_before = materialize(warehouse.read(job.GOLD_MONTHLY))
    job.add_load(landed.filter(is_latest_load), f"from-{LATEST_LOAD_START}", warehouse)
    return monitoring.restatement(gold_before, warehouse.read(job.GOLD_MONTHLY))


def gold_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the monthly gold metrics to their source systems and bronze rows."""
    return monitoring.gold_lineage(_read_landed(spark, data_dir))


def late_arrival_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative incident count and loss by occurrence month and arrival lag in months."""
    return monitoring.late_arrival_triangle(_read_landed(spark, data_dir))


def approx_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incidents per source and landing month, with subtotals."""
    return monitoring.distinct_incidents_by_source(_read_landed(spark, data_dir))
