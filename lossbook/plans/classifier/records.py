"""Structured classification records: labels, impact estimate, action, entities and rationale."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from lossbook.functions import triage
from lossbook.functions.entities import key_entities
from lossbook.functions.incidents import is_urgent
from lossbook.functions.rules import BUILT_IN_RULES, RuleSet
from lossbook.operators.dedupe import deduplicate_by_key
from lossbook.plans.classifier.keywords import classify_by_rules
from lossbook.plans.classifier.replies import (
    ESTIMATE,
    OK,
    RECORD_FIELDS,
    get_model_answers,
)

# A record's mode indicates whether the rules or an LLM produced it.
RULES_MODE = "mock"
MODEL_MODE = "live"

NO_REPLY = "no_reply"


def build_rule_records(
    reports: DataFrame, rules: RuleSet = BUILT_IN_RULES, text_col: str = "incident_text"
) -> DataFrame:
    """Add the six record fields and ``mode`` using the rules. Supports streaming DataFrames."""
    category = col("risk_category")
    return classify_by_rules(reports, rules, text_col).select(
        *reports.columns,
        "risk_category",
        "severity",
        triage.estimate_impact(col("severity")).alias(ESTIMATE),
        triage.recommended_action(category, is_urgent()).alias("recommended_action"),
        key_entities(col(text_col)).alias("key_entities"),
        triage.rationale(category).alias("rationale"),
        lit(RULES_MODE).alias("mode"),
    )


def classify_with_fallback(
    reports: DataFrame, replies: DataFrame, rules: RuleSet = BUILT_IN_RULES
) -> DataFrame:
    """Build one record per report from the model's first reply if usable, else from the rules.

    ``fallback_reason`` records why the rules were used. The rules only evaluate the text of
    reports that need the fallback.
    """
    outcome = coalesce("outcome", lit(NO_REPLY))
    has_valid_reply = outcome == OK
    joined = (
        deduplicate_by_key(reports, "report_id")
        .join(get_model_answers(replies), "report_id", "left")
        .withColumn("unanswered_text", when(~has_valid_reply, col("incident_text")))
    )
    return build_rule_records(joined, rules, "unanswered_text").select(
        *reports.columns,
        *[
            when(has_valid_reply, col(f"answer.{name}"))
            .otherwise(col(name))
            .alias(name)
            for name in RECORD_FIELDS
        ],
        when(has_valid_reply, MODEL_MODE).otherwise(RULES_MODE).alias("mode"),
        when(~has_valid_reply, outcome).alias("fallback_reason"),
    )


def fallback_counts(records: DataFrame) -> DataFrame:
    """Count reports by classification mode and fallback reason."""
    return records.groupBy("mode", "fallback_reason").agg(
        count("*").alias("report_count")
    )
