"""Analyst queue and label analysis queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.plans.classifier.records import classify_with_fallback
from lossbook.plans.labeling import agreement, evaluation, queues
from lossbook.plans.medallion.layers import booked_incidents
from lossbook.sources.tables import read_table, read_tables


def escalation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue unlabeled reports for each control owner, ordered by deadline."""
    reports, labels = read_tables(spark, data_dir, "incident_reports", "analyst_labels")
    return queues.escalation_queue(reports, labels)


def disagreement_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the reports on which rules and model disagree, largest exposure first."""
    reports, replies = read_tables(spark, data_dir, "incident_reports", "model_replies")
    return queues.disagreement_queue(reports, replies)


def labeling_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of unlabeled reports."""
    reports, labels = read_tables(spark, data_dir, "incident_reports", "analyst_labels")
    return queues.sample_for_labeling(reports, labels)


def analyst_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise analyst agreement on report categories."""
    return agreement.pairwise_agreement(read_table(spark, data_dir, "analyst_labels"))


def consensus_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve conflicting labels into one category per report."""
    return agreement.compute_consensus(read_table(spark, data_dir, "analyst_labels"))


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision and recall of rules and model against the analysts' labels."""
    tables = read_tables(
        spark, data_dir, "incident_reports", "model_replies", "analyst_labels"
    )
    return evaluation.classifier_accuracy(*tables)


def estimate_vs_booked_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier's loss estimates with the losses booked for the same incidents."""
    reports, replies, landed = read_tables(
        spark, data_dir, "incident_reports", "model_replies", "landed_incidents"
    )
    records = classify_with_fallback(reports, replies)
    return evaluation.compare_estimates_to_bookings(records, booked_incidents(landed))


def suggest_rule_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest keywords from labeled reports that match no built-in rule."""
    reports, labels = read_tables(spark, data_dir, "incident_reports", "analyst_labels")
    return evaluation.suggest_keywords(reports, labels)
