"""Entry points that run the classifier's jobs and reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.operators.dedupe import deduplicate_by_key
from lossbook.plans.classifier import job, keywords, mentions, records, replies, summary
from lossbook.sources.json_files import explode_report_batches
from lossbook.sources.tables import read_table
from lossbook.sources.warehouse import Warehouse


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_reports")


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_replies")


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_batches")


def classify_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the texts in JSON files by rules, write the records and summarize each file."""
    return job.classify_files(
        _batches(spark, data_dir), Warehouse.temporary(spark)
    ).records


def rejected_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the input files that failed validation, so that they can be resubmitted."""
    return job.rejected_files(_batches(spark, data_dir))


def batch_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an executive summary of each classified file, with metrics and four lines of text."""
    batches = _batches(spark, data_dir)
    return job.summarize_files(
        records.build_rule_records(explode_report_batches(batches)), batches
    )


def overall_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all incident form reports, classified by the model with a rule-based fallback."""
    reports = _read_reports(spark, data_dir)
    recorded_replies = _read_replies(spark, data_dir)
    return summary.summarize(
        records.classify_with_fallback(reports, recorded_replies), "report_id"
    )


def classify_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every report a category and a severity using the built-in keyword rules."""
    labelled = keywords.label_reports(_read_reports(spark, data_dir))
    return labelled.select("report_id", "rule_no", "risk_category", "severity")


def classify_by_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify reports using the risk team's table of prioritized phrase rules."""
    phrase_rules = read_table(spark, data_dir, "triage_rules")
    return keywords.classify_by_phrases(_read_reports(spark, data_dir), phrase_rules)


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each built-in rule matches, determines the label and is overridden."""
    return keywords.rule_coverage(_read_reports(spark, data_dir))


def extract_key_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the capitalized terms and euro amounts from every report."""
    return mentions.extract_entities(_read_reports(spark, data_dir))


def stated_euro_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the euro amounts mentioned in reports into numeric values."""
    return mentions.extract_euro_amounts(_read_reports(spark, data_dir))


def frequent_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the key entities that appear in at least one in 200 reports."""
    return mentions.frequent_entities(_read_reports(spark, data_dir))


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged model reply into six typed fields, or report the failure reason."""
    parsed = deduplicate_by_key(
        replies.parse_replies(_read_replies(spark, data_dir)), "reply_id"
    )
    return parsed.select("reply_id", "report_id", "outcome", *replies.RECORD_FIELDS)


def classify_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every report from its recorded model reply, falling back to the rules on failure."""
    warehouse = Warehouse.temporary(spark)
    run = job.classify_reports(
        _read_reports(spark, data_dir), warehouse, _read_replies(spark, data_dir)
    )
    return run.records


def model_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track failed, unusable and off-taxonomy model calls per provider and day."""
    return replies.compute_call_health(_read_replies(spark, data_dir))
