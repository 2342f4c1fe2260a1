"""Review queues and labeling samples for analysts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, equal_null, least, lit, sha2, when

from lossbook.functions.incidents import is_urgent
from lossbook.functions.triage import control_owner, review_deadline
from lossbook.operators.dedupe import top_per_group, distinct_anti_join
from lossbook.operators.lookup import join_lookup
from lossbook.operators.ordered import row_number, scan_in_order
from lossbook.plans.classifier.keywords import classify_by_rules, label_reports
from lossbook.plans.classifier.replies import ESTIMATE, OK, get_model_answers
from lossbook.sources.scratch import materialize


def escalation_queue(reports: DataFrame, labels: DataFrame) -> DataFrame:
    """Queue unlabeled reports for each control owner, ordered by deadline."""
    pending_reports = _classify_unlabelled_reports(reports, labels).select(
        "report_id",
        control_owner(col("risk_category")).alias("control_owner"),
        "severity",
        review_deadline(col("received_at"), is_urgent()).alias("due_at"),
    )
    return scan_in_order(
        pending_reports,
        ["control_owner"],
        ["due_at", "report_id"],
        queue_position=row_number(),
    )


def disagreement_queue(reports: DataFrame, replies: DataFrame) -> DataFrame:
    """Queue rule/model disagreements on category or urgency, largest loss estimate first."""
    rule_predictions = label_reports(reports).selectExpr(
        "report_id", "risk_category AS rule_category", "severity AS rule_severity"
    )
    model_predictions = (
        get_model_answers(replies)
        .filter(col("outcome") == OK)
        .selectExpr(
            "report_id",
            "answer.risk_category AS model_category",
            "answer.severity AS model_severity",
            f"answer.{ESTIMATE} AS model_impact_eur",
        )
    )
    category_differs = ~equal_null("rule_category", "model_category")
    urgency_differs = is_urgent("rule_severity") != is_urgent("model_severity")
    disagreement_type = (
        when(category_differs & urgency_differs, "both")
        .when(category_differs, "category")
        .otherwise("urgency")
    )
    disagreements = (
        rule_predictions.join(model_predictions, "report_id")
        .filter(category_differs | urgency_differs)
        .withColumn("disagreement", disagreement_type)
    )
    largest_first = [-col("model_impact_eur"), "report_id"]
    return scan_in_order(disagreements, [], largest_first, queue_position=row_number())


def sample_for_labeling(
    reports: DataFrame, labels: DataFrame, per_stratum: int = 50
) -> DataFrame:
    """Sample unlabeled reports, stratified by matched rule, and add sampling weights.

    Selecting the smallest SHA-256 digests of the report IDs makes the sample reproducible.
    """
    candidates = materialize(
        _classify_unlabelled_reports(reports, labels).select("report_id", "rule_no")
    )
    digest = sha2(col("report_id").cast("string"), 256)
    sample = top_per_group(candidates, ["rule_no"], [digest], per_stratum, "place")
    strata = candidates.groupBy("rule_no").agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return join_lookup(sample.drop("place"), strata, ["rule_no"]).withColumn(
        "sample_weight", weight
    )


def _classify_unlabelled_reports(reports: DataFrame, labels: DataFrame) -> DataFrame:
    return classify_by_rules(distinct_anti_join(reports, labels, "report_id"))
