"""Checks on the cleaned register: imputation, taxonomy and reconciliation with silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, equal_null, struct, when

from lossbook.functions.literals import matching_condition_names
from lossbook.functions.money import sum_or_zero
from lossbook.operators.dedupe import first_per_key
from lossbook.operators.lookup import join_lookup, join_materialized
from lossbook.operators.medians import exact_medians
from lossbook.plans.register.cleaning import (
    IMPUTATION_KEYS,
    filter_valid_dates,
    normalize_fields,
)
from lossbook.schemas import IMPACT
from lossbook.sources.scratch import materialize

# Loss, status and unit are excluded: the two pipelines differ in imputation, timing and spelling.
RECONCILED_COLUMNS = (
    "date_occurred",
    "region",
    "risk_category",
    "sub_category",
    "severity",
    "severity_score",
)


def audit_imputation(raw: DataFrame) -> DataFrame:
    """Report the median loss, source row counts and imputed count per category and severity."""
    normalized = materialize(
        normalize_fields(filter_valid_dates(raw)).select(
            "ingest_seq", "incident_id", *IMPUTATION_KEYS, IMPACT
        )
    )
    is_missing = col(IMPACT).isNull()
    source_counts = normalized.groupBy(*IMPUTATION_KEYS).agg(
        count(IMPACT).alias("stated"), count_if(is_missing).alias("missing")
    )
    deduped_counts = (
        first_per_key(normalized, ["incident_id"], ["ingest_seq"])
        .groupBy(*IMPUTATION_KEYS)
        .agg(count_if(is_missing).alias("kept_missing"))
    )
    imputed_count = when(count("median") > 0, sum_or_zero("kept_missing")).otherwise(0)
    return (
        source_counts.unionByName(deduped_counts, allowMissingColumns=True)
        .unionByName(
            exact_medians(normalized, IMPACT, IMPUTATION_KEYS), allowMissingColumns=True
        )
        .groupBy(*IMPUTATION_KEYS)
        .agg(
            F.sum("stated").alias("stated_rows"),
            F.sum("missing").alias("missing_rows"),
            F.max("median").alias("median_impact_eur"),
            imputed_count.alias("filled_incidents"),
        )
    )


def find_taxonomy_violations(fact: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return incidents whose category or sub-category does not match the stored ``taxonomy``."""
    categories = taxonomy.selectExpr("risk_category", "true AS is_known").distinct()
    parent_categories = taxonomy.selectExpr(
        "sub_category", "risk_category AS expected_category"
    )
    labels = fact.select("incident_id", "risk_category", "sub_category")
    joined = join_materialized(
        join_lookup(labels, categories, ["risk_category"]),
        parent_categories,
        ["sub_category"],
    )
    violation = (
        when(col("is_known").isNull(), "unknown_category")
        .when(col("expected_category").isNull(), "unknown_sub_category")
        .when(col("expected_category") != col("risk_category"), "mismatch")
    )
    findings = joined.select(
        *labels.columns, violation.alias("violation"), "expected_category"
    )
    return findings.filter(col("violation").isNotNull())


def reconcile(fact: DataFrame, silver: DataFrame) -> DataFrame:
    """Return ids that exist in only one table or whose reconciled columns differ."""
    register_side, silver_side = (
        df.filter(col("incident_id").isNotNull()).select(
            "incident_id", struct(*RECONCILED_COLUMNS).alias(side)
        )
        for side, df in (("register", fact), ("silver", silver))
    )
    unmatched_finding = when(col("silver").isNull(), "register_only").when(
        col("register").isNull(), "silver_only"
    )
    diff_conditions = {
        name: unmatched_finding.isNull()
        & ~equal_null(f"register.{name}", f"silver.{name}")
        for name in RECONCILED_COLUMNS
    }
    return (
        register_side.join(silver_side, "incident_id", "full")
        .filter(~equal_null("register", "silver"))
        .select(
            "incident_id",
            unmatched_finding.otherwise("differs").alias("finding"),
            matching_condition_names(diff_conditions).alias("differing_columns"),
        )
    )
