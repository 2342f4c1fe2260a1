"""Extraction of named entities and euro amounts from report text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, explode, posexplode

from lossbook.functions import entities
from lossbook.operators.dedupe import deduplicate_by_key


def extract_entities(reports: DataFrame) -> DataFrame:
    """Extract each report's capitalized terms, euro amounts and the key entities among them."""
    text = col("incident_text")
    extracted = reports.select(
        "report_id",
        entities.capitalized_terms(text).alias("capitalized_terms"),
        entities.euro_mentions(text).alias("euro_mentions"),
        entities.key_entities(text).alias("key_entities"),
    )
    return deduplicate_by_key(extracted, "report_id")


def extract_euro_amounts(reports: DataFrame) -> DataFrame:
    """Return one row per euro amount in a report, numbered in text order and parsed as a number."""
    mentions = extract_entities(reports).select(
        "report_id", posexplode("euro_mentions").alias("mention_no", "mention")
    )
    return mentions.withColumns(
        {
            "mention_no": col("mention_no") + 1,
            "amount_eur": entities.euro_amount(col("mention")),
        }
    )


def frequent_entities(reports: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Return exact counts of the key entities found in at least ``1 / one_in_n`` of the reports."""
    total_reports = reports.agg(count_distinct("report_id")).scalar()
    return (
        extract_entities(reports)
        .select(explode("key_entities").alias("entity"))
        .groupBy("entity")
        .agg(count("*").alias("report_count"))
        .filter(col("report_count") * one_in_n >= total_reports)
    )
