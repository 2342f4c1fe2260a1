"""Test the classifier jobs. All report texts, model replies and API keys are synthetic."""

import io
import json
import os
import sys
from collections import Counter
from dataclasses import dataclass
from pathlib import Path
from unittest.mock import Mock, patch
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema

from lossbook import taxonomy
from lossbook.plans.classifier import chat_client, client, job
from lossbook.plans.classifier.client import CallPolicy
from lossbook.plans.classifier.inference import SYSTEM_PROMPT, REPLY_LOG
from lossbook.plans.classifier.replies import RECORD_FIELDS, compute_call_health
from tests.support import create_input_df, reopen_warehouse, collect_values

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POLICY = CallPolicy(tasks=2, attempts=2, pause_seconds=0, flush_every=10)


@dataclass
class ScriptedModel:
    """Fake model client that responds based on the report text and logs each call to a file."""

    call_folder: Path
    dies_after_calls: int | None = None
    provider: str = "scripted"

    def complete(self, instructions: str, text: str) -> str:
        if (
            self.dies_after_calls
            and len(os.listdir(self.call_folder)) >= self.dies_after_calls
        ):
            os._exit(1)
        (self.call_folder / uuid4().hex).write_text(text)
        if text == "always down: fire" or (
            text == "down once" and self.calls()[text] == 1
        ):
            raise TimeoutError("no answer")
        return (
            "Sorry!" if text == "garbled" else 'Here you are: {"severity": "Critical"}'
        )

    def calls(self) -> Counter:
        return Counter(
            call_file.read_text() for call_file in self.call_folder.iterdir()
        )


def make_reports_df(spark, texts):
    rows = [
        {"report_id": report_id, "incident_text": text}
        for report_id, text in enumerate(texts)
    ]
    return create_input_df(spark, "incident_reports", rows * 2)


def make_batches_df(spark, *contents):
    rows = [
        {"batch_id": batch_id, "file_name": f"{batch_id}.json", "content": content}
        for batch_id, content in enumerate(contents)
    ]
    return create_input_df(spark, "report_batches", rows)


def test_classifies_and_summarizes_typical_batch(spark, warehouse):
    expected = {
        "A batch job bug took EUR 1,240 twice.": (
            taxonomy.PROCESS_MANAGEMENT,
            "Medium",
        ),
        "A clerk accessed a file without a business reason.": (
            taxonomy.INTERNAL_FRAUD,
            "Medium",
        ),
        "The core banking system stood still.": (taxonomy.BUSINESS_DISRUPTION, "High"),
        "After a phishing mail, staff access was revoked.": (
            taxonomy.EXTERNAL_FRAUD,
            "High",
        ),
        "A fund was sold with no suitability check.": (
            taxonomy.CLIENT_PRACTICES,
            "Medium",
        ),
        "Flooding closed the branch.": (taxonomy.PHYSICAL_DAMAGE, "High"),
        "A transfer was re-keyed as EUR 45,000.": (
            taxonomy.PROCESS_MANAGEMENT,
            "Medium",
        ),
    }
    job.classify_files(make_batches_df(spark, '["from an earlier run"]'), warehouse)
    run = job.classify_files(
        make_batches_df(spark, json.dumps(list(expected)), "[1]"), warehouse
    )

    records_df = run.records.orderBy("report_no")
    assert collect_values(records_df, "risk_category", "severity") == list(
        expected.values()
    )
    assert collect_values(records_df, "key_entities")[0] == ["EUR", "EUR 1,240"]
    assert collect_values(run.rejected_files, "file_name") == ["1.json"]
    assert collect_values(run.summaries, "summary") == [
        "Processed 7 incident report(s).\n"
        "Most common risk category: Execution, Delivery & Process Management (2 incident(s)).\n"
        "3 of 7 flagged High/Critical severity — recommend prioritized review.\n"
        "Estimated total financial exposure across the batch: EUR 360,000."
    ]


def test_only_failed_reports_fall_back_to_rules(spark, warehouse, tmp_path):
    model = ScriptedModel(tmp_path)
    reports_df = make_reports_df(
        spark, ["recorded", "fine", "down once", "always down: fire", "garbled"]
    )
    recorded_replies_df = create_input_df(
        spark, "model_replies", [{"reply_id": 9, "report_id": 0, "reply_text": "{}"}]
    )
    run = job.classify_reports(
        reports_df, warehouse, recorded_replies_df, lambda: model, POLICY
    )

    assert collect_values(
        run.records.orderBy("report_id"), "mode", "severity", "fallback_reason"
    ) == [
        ("live", "Unknown", None),
        ("live", "Critical", None),
        ("live", "Critical", None),
        ("mock", "High", "call_failed"),
        ("mock", "Low", "bad_json"),
    ]
    counts = dict(
        collect_values(run.fallback_counts, "fallback_reason", "report_count")
    )
    assert counts == {None: 3, "call_failed": 1, "bad_json": 1}
    assert model.calls() == {
        "fine": 1,
        "down once": 2,
        "always down: fire": 2,
        "garbled": 1,
    }


def test_rerun_after_worker_crash_repeats_only_unflushed_calls(
    spark, warehouse, tmp_path
):
    texts = [f"report {i}" for i in range(1_000)]
    reports_df = make_reports_df(spark, texts)
    policy = CallPolicy()
    with pytest.raises(Exception, match="worker exited"):
        job.classify_reports(
            reports_df, warehouse, None, lambda: ScriptedModel(tmp_path, 900)
        )

    model = ScriptedModel(tmp_path)
    for _ in range(2):
        run = job.classify_reports(
            reports_df, reopen_warehouse(warehouse), None, lambda: model
        )
        assert collect_values(run.records, "mode") == ["live"] * len(texts)
    assert model.calls().keys() == set(texts)
    assert model.calls().total() <= len(texts) + policy.tasks * policy.flush_every


def test_retried_task_skips_already_flushed_batches(tmp_path_factory):
    model = ScriptedModel(tmp_path_factory.mktemp("calls"))
    log_dir = tmp_path_factory.mktemp("a log")
    reports = [
        {"reply_id": n, "report_id": n, "incident_text": str(n)} for n in range(25)
    ]
    with patch.object(client.TaskContext, "get", lambda: Mock(partitionId=lambda: 0)):
        for num_reports, expected_calls in ((20, 20), (25, 5)):
            (call_counts,) = client.call_model(
                [pa.RecordBatch.from_pylist(reports[:num_reports])],
                client_factory=lambda: model,
                instructions="",
                policy=POLICY,
                log_prefix=f"file:{log_dir}/run",
                log_schema=to_arrow_schema(REPLY_LOG.schema),
            )
            assert call_counts.to_pylist() == [{"asked": expected_calls}]
    assert model.calls().total() == pq.read_table(log_dir).num_rows == 25


def test_failed_calls_are_retried_only_with_retry_failed(spark, warehouse, tmp_path):
    model = ScriptedModel(tmp_path)
    reports_df = make_reports_df(spark, ["down once"])
    for retry_failed, expected_mode in (
        (False, "mock"),
        (False, "mock"),
        (True, "live"),
    ):
        policy = CallPolicy(tasks=1, attempts=1, retry_failed=retry_failed)
        run = job.classify_reports(reports_df, warehouse, None, lambda: model, policy)
        assert collect_values(run.records, "mode") == [expected_mode]
    health_df = (
        compute_call_health(warehouse.read(REPLY_LOG))
        .groupBy()
        .sum("calls", "failed_calls")
    )
    assert tuple(health_df.first()) == (2, 1)


def test_classifies_files_with_model(spark, warehouse, tmp_path):
    batches_df = make_batches_df(spark, '["fine", "garbled", "fine"]')
    run = job.classify_files(
        batches_df, warehouse, lambda: ScriptedModel(tmp_path), POLICY
    )
    assert collect_values(run.records.orderBy("report_no"), "mode") == [
        "live",
        "mock",
        "live",
    ]
    assert collect_values(run.summaries, "top_category", "high_critical_count") == [
        ("Unknown", 2)
    ]
    assert ScriptedModel(tmp_path).calls() == {"fine": 1, "garbled": 1}
    assert not warehouse.has(REPLY_LOG)


def test_system_prompt_lists_all_categories_and_reply_fields():
    assert all(term in SYSTEM_PROMPT for term in (*taxonomy.CATEGORIES, *RECORD_FIELDS))


def test_chat_client_posts_system_and_user_messages_with_api_key(monkeypatch):
    chat = chat_client.ChatClient(
        "https://models.invalid/chat",
        "small",
        "TEST_MODEL_KEY",
        request_options={"max_tokens": 9},
    )
    with pytest.raises(RuntimeError, match="TEST_MODEL_KEY"):
        chat.connect()

    monkeypatch.setenv("TEST_MODEL_KEY", "made-up-key")
    response = io.BytesIO(b'{"choices": [{"message": {"content": "the reply"}}]}')
    with patch.object(chat_client, "urlopen", return_value=response) as mock_urlopen:
        assert chat.connect().complete("the rules", "the report") == "the reply"
    request = mock_urlopen.call_args.args[0]
    assert request.get_header("Authorization") == "Bearer made-up-key"
    assert json.loads(request.data)["max_tokens"] == 9
    assert json.loads(request.data)["messages"] == [
        {"role": "system", "content": "the rules"},
        {"role": "user", "content": "the report"},
    ]
