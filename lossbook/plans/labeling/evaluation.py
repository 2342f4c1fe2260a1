"""Evaluate the classifiers against analyst labels and booked losses, and suggest rule keywords."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
    when,
)

from lossbook.functions.rules import NO_RULE
from lossbook.functions.text import words
from lossbook.operators.dedupe import first_per_key, top_per_group
from lossbook.plans.classifier.keywords import label_reports
from lossbook.plans.classifier.replies import ESTIMATE, OK, get_model_answers
from lossbook.plans.labeling.confusion import confusion_margins
from lossbook.plans.labeling.labels import get_latest_labels
from lossbook.schemas import IMPACT
from lossbook.taxonomy import UNKNOWN_LABEL


def classifier_accuracy(
    reports: DataFrame, replies: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute per-category precision and recall for the rules and for valid model replies."""
    model_category = coalesce("answer.risk_category", lit(UNKNOWN_LABEL))
    confusion = (
        label_reports(reports)
        .join(get_latest_labels(labels, "risk_category"), "report_id")
        .join(get_model_answers(replies), "report_id", "left")
        .select(
            "label",
            col("risk_category").alias("rules"),
            when(col("outcome") == OK, model_category).alias("model"),
        )
        .unpivot("label", ["rules", "model"], "classifier", "prediction")
        .filter(col("prediction").isNotNull())
        .groupBy("classifier", "label", "prediction")
        .count()
    )
    return (
        confusion_margins(confusion, ["classifier"], "label", "prediction")
        .withColumnsRenamed(
            {"by_first": "labeled", "by_second": "predicted", "by_both": "correct"}
        )
        .withColumn("precision_rate", try_divide("correct", "predicted"))
        .withColumn("recall_rate", try_divide("correct", "labeled"))
    )


def compare_estimates_to_bookings(
    records: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Compare each incident's first-report estimate with its booked loss, by mode and severity."""
    linked_records = records.filter(col("incident_id").isNotNull())
    first_reports = first_per_key(linked_records, ["incident_id"], ["report_id"])
    booked_losses = incidents.select("incident_id", IMPACT).dropna()
    return (
        first_reports.join(booked_losses, "incident_id")
        .groupBy("mode", "severity")
        .agg(
            count("*").alias("incident_count"),
            F.sum(ESTIMATE).alias("estimated_total_eur"),
            F.sum(IMPACT).alias("booked_total_eur"),
            avg(F.abs(col(ESTIMATE) - col(IMPACT))).alias("mean_abs_error_eur"),
            count_if(col(ESTIMATE) < col(IMPACT)).alias("underestimated"),
        )
    )


def suggest_keywords(
    reports: DataFrame,
    labels: DataFrame,
    *,
    min_reports: int = 5,
    min_precision: float = 0.75,
    per_category: int = 20,
) -> DataFrame:
    """Suggest high-precision keywords per category from labeled reports that match no rule."""
    distinct_words = array_distinct(words(col("incident_text"), min_letters=4))
    counts = (
        label_reports(reports)
        .filter(col("rule_no") == NO_RULE)
        .join(get_latest_labels(labels, "risk_category"), "report_id")
        .select(
            col("label").alias("risk_category"), explode(distinct_words).alias("word")
        )
        .groupBy("risk_category", "word")
        .agg(count("*").alias("report_count"))
    )
    doc_frequency = F.sum("report_count").over(Window.partitionBy("word"))
    candidates = counts.withColumn(
        "precision_rate", col("report_count") / doc_frequency
    ).filter(
        (col("report_count") >= min_reports) & (col("precision_rate") >= min_precision)
    )
    order_by = [desc("report_count"), "word"]
    return top_per_group(
        candidates, ["risk_category"], order_by, per_category, "keyword_rank"
    )
