"""Classifier jobs for JSON batch files and for reports submitted through the incident form."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2

from lossbook.operators.dedupe import distinct_anti_join
from lossbook.operators.lookup import join_lookup
from lossbook.plans.classifier import records, summary
from lossbook.plans.classifier.client import CallPolicy, ClientFactory
from lossbook.plans.classifier.inference import (
    DEFAULT_POLICY,
    TEXT_REPLY_LOG,
    fetch_and_log_replies,
)
from lossbook.sources.json_files import (
    explode_report_batches,
    is_report_batch,
    write_json,
)
from lossbook.sources.scratch import materialize
from lossbook.sources.warehouse import Table, Warehouse

FILE_RECORDS = "classified_files_json"
REJECTED_FILES = Table("rejected_report_files")
BATCH_SUMMARIES = Table("batch_summaries")

REPORT_RECORDS = "classified_reports_json"
FALLBACK_COUNTS = Table("fallback_counts")


@dataclass(frozen=True)
class FileRun:
    """File job outputs: the stored records, one summary per accepted file, and rejected files."""

    records: DataFrame
    summaries: DataFrame
    rejected_files: DataFrame


@dataclass(frozen=True)
class ReportRun:
    """Report job outputs: the stored records and the counts of rule-based fallbacks by reason."""

    records: DataFrame
    fallback_counts: DataFrame


def classify_files(
    batches: DataFrame,
    warehouse: Warehouse,
    client_factory: ClientFactory | None = None,
    policy: CallPolicy = DEFAULT_POLICY,
) -> FileRun:
    """Classify every text in the valid files and overwrite the outputs.

    Uses the rules by default. With ``client_factory``, uses the model and falls back to the rules
    for failed calls.
    """
    reports = explode_report_batches(batches)
    if client_factory:
        classified = _classify_by_model(reports, warehouse, client_factory, policy)
    else:
        classified = records.build_rule_records(reports)
    stored = write_json(classified, warehouse.path(FILE_RECORDS))
    return FileRun(
        records=stored,
        summaries=warehouse.replace(BATCH_SUMMARIES, summarize_files(stored, batches)),
        rejected_files=warehouse.replace(REJECTED_FILES, rejected_files(batches)),
    )


def _classify_by_model(
    reports: DataFrame,
    warehouse: Warehouse,
    client_factory: ClientFactory,
    policy: CallPolicy,
) -> DataFrame:
    """Classify by model, caching by text hash to avoid repeat charges across files and runs."""
    reports = materialize(reports.withColumn("report_id", sha2("incident_text", 256)))
    texts = reports.select("report_id", "incident_text")
    replies = fetch_and_log_replies(
        texts, client_factory, warehouse, policy, TEXT_REPLY_LOG
    )
    classified = records.classify_with_fallback(texts, replies).drop("incident_text")
    return join_lookup(reports, classified, ["report_id"]).drop("report_id")


def summarize_files(classified: DataFrame, batches: DataFrame) -> DataFrame:
    """Build an executive summary for each accepted file."""
    return summary.summarize_batches(
        classified, batches.filter(is_report_batch(col("content")))
    )


def rejected_files(batches: DataFrame) -> DataFrame:
    """Return the files whose content is not a JSON array of strings."""
    rejected = batches.filter(~is_report_batch(col("content")))
    return rejected.select("batch_id", "file_name", "delivered_at")


def classify_reports(
    reports: DataFrame,
    warehouse: Warehouse,
    recorded_replies: DataFrame | None = None,
    client_factory: ClientFactory | None = None,
    policy: CallPolicy = DEFAULT_POLICY,
) -> ReportRun:
    """Classify every report from its model reply, falling back to the rules on failure.

    Replies come from ``recorded_replies``, the client, or both. The client is called only for
    reports that have neither a recorded reply nor one logged by an earlier run.
    """
    reports = reports.select("report_id", "incident_text")
    replies = recorded_replies
    if client_factory and replies is None:
        replies = fetch_and_log_replies(reports, client_factory, warehouse, policy)
    elif client_factory:
        pending = distinct_anti_join(reports, replies, "report_id")
        replies = replies.unionByName(
            fetch_and_log_replies(pending, client_factory, warehouse, policy)
        )
    elif replies is None:
        raise ValueError(
            "Classifying by model needs recorded replies, a client or both"
        )
    classified = records.classify_with_fallback(reports, replies)
    stored = write_json(classified, warehouse.path(REPORT_RECORDS))
    return ReportRun(
        stored, warehouse.replace(FALLBACK_COUNTS, records.fallback_counts(stored))
    )
