"""Full rebuilds and incremental loads of the medallion layers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, equal_null, expr, lit, struct

from lossbook import schemas
from lossbook.operators.figures import row_counts
from lossbook.plans.medallion import layers
from lossbook.schemas import IMPACT
from lossbook.sources.scratch import materialize
from lossbook.sources.summaries import refresh_summary
from lossbook.sources.warehouse import Table, Warehouse

BRONZE = Table(
    "bronze_incidents", schemas.BRONZE, partition_by=("load_id",), rebalance=False
)
# Imputed losses can change with every load and reported ones do not, so partition them separately.
SILVER = Table(
    "silver_incidents", schemas.SILVER, partition_by=("impact_stated", "month")
)
LOSS_SKETCHES = Table(
    "bronze_loss_sketches", schemas.LOSS_SKETCH, ("load_id",), rebalance=False
)
GOLD_PARTIAL_AGGREGATES = Table("gold_parts")
GOLD_MONTHLY = Table("gold_monthly_risk_summary")
GOLD_BUSINESS_UNITS = Table("gold_business_unit_summary")
TOP_OUTLIERS = Table("top_impact_outliers")
LOADS = Table("completed_loads")

FIRST_LOAD = "initial"


@dataclass(frozen=True)
class MedallionRun:
    """Result of a medallion run: row counts per layer and the top outliers in silver."""

    layer_counts: DataFrame
    top_outliers: DataFrame


def run_medallion(landed: DataFrame, warehouse: Warehouse) -> MedallionRun:
    """Rebuild all layers, flag outliers in silver and count the rows in each layer."""
    build_layers(landed, warehouse)
    flags = layers.outlier_flags(warehouse.read(SILVER))
    counts = row_counts(
        bronze_rows=warehouse.read(BRONZE),
        silver_rows=warehouse.read(SILVER),
        gold_monthly_rows=warehouse.read(GOLD_MONTHLY),
        gold_business_unit_rows=warehouse.read(GOLD_BUSINESS_UNITS),
        outlier_rows=flags.filter("is_outlier_impact"),
    )
    return MedallionRun(
        counts, warehouse.replace(TOP_OUTLIERS, layers.top_outliers(flags))
    )


def build_layers(landed: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild each layer from the persisted upstream layer. Safe to rerun after a failure."""
    build_bronze(landed, warehouse)
    build_silver(warehouse)
    build_gold(warehouse)
    warehouse.replace(LOADS, _build_load_entry(warehouse, FIRST_LOAD))


def build_bronze(landed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite bronze with the unmodified landed rows."""
    return warehouse.replace(BRONZE, _with_load_id(landed, FIRST_LOAD))


def build_silver(warehouse: Warehouse) -> DataFrame:
    """Rebuild silver from freshly built bronze and persist the sketches for incremental loads."""
    bronze = warehouse.read(BRONZE)
    sketches = warehouse.replace(
        LOSS_SKETCHES, _with_load_id(layers.build_loss_sketches(bronze), FIRST_LOAD)
    )
    return warehouse.replace(
        SILVER, layers.impute_losses(layers.silver_before_imputation(bronze), sketches)
    )


def build_gold(warehouse: Warehouse) -> None:
    """Overwrite both gold tables, reading only the silver partitions that have changed."""
    partial_aggs = refresh_summary(
        warehouse, GOLD_PARTIAL_AGGREGATES, SILVER, layers.gold_parts
    )
    warehouse.replace(GOLD_MONTHLY, layers.monthly_risk_summary(partial_aggs))
    warehouse.replace(GOLD_BUSINESS_UNITS, layers.business_unit_summary(partial_aggs))


def add_load(landed: DataFrame, load_id: str, warehouse: Warehouse) -> bool:
    """Apply an incremental load to all layers. Return False if it has already been applied.

    The result matches a full rebuild over all loads, without rereading earlier ones. Every step
    is idempotent and the load is marked complete only after the last one, so an interrupted load
    is safe to rerun.
    """
    if not load_id:
        raise ValueError("A load needs an id")
    is_current_load = col("load_id") == load_id
    if not warehouse.read(LOADS).filter(is_current_load).isEmpty():
        return False
    batch = warehouse.replace_partitions(BRONZE, _with_load_id(landed, load_id)).filter(
        is_current_load
    )
    sketches = warehouse.replace_partitions(
        LOSS_SKETCHES, _with_load_id(layers.build_loss_sketches(batch), load_id)
    )
    changes = _silver_changes(warehouse.read_for_update(SILVER), batch, sketches)
    warehouse.merge(SILVER, "incident_id", materialize(changes))
    build_gold(warehouse)
    warehouse.append(LOADS, _build_load_entry(warehouse, load_id))
    return True


def _silver_changes(
    silver: DataFrame, batch: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Return rows to upsert: new ids, earlier records for existing ids and changed imputations."""
    existing = silver.selectExpr("incident_id AS held_id", "landing_seq AS held_seq")
    is_duplicate = equal_null("incident_id", "held_id") & expr(
        "held_seq <= landing_seq"
    )
    incoming = layers.silver_before_imputation(batch).join(
        existing, is_duplicate, "anti"
    )
    to_reimpute = (
        silver.filter(~col("impact_stated"))
        .withColumn("stored", struct(IMPACT))
        .withColumn(IMPACT, lit(None))
    )
    candidates = layers.deduplicate_landed(
        incoming.unionByName(to_reimpute, allowMissingColumns=True)
    )
    imputed = layers.impute_losses(candidates, sketches)
    return imputed.filter(~equal_null("stored", struct(IMPACT))).drop("stored")


def _with_load_id(df: DataFrame, load_id: str) -> DataFrame:
    return df.withColumn("load_id", lit(load_id))


def _build_load_entry(warehouse: Warehouse, load_id: str) -> DataFrame:
    batch = warehouse.read(BRONZE).filter(col("load_id") == load_id)
    return batch.agg(lit(load_id).alias("load_id"), count("*").alias("bronze_rows"))
