"""The LLM client interface and the executor-side inference code."""

import re
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import count, islice
from typing import Any, Protocol
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext


class ModelClient(Protocol):
    """A client for a hosted model. One instance is shared by all threads of a task."""

    provider: str

    def complete(self, instructions: str, text: str) -> str:
        """Return the model's raw reply to ``text``, or raise if the call fails."""


ClientFactory = Callable[[], ModelClient]


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, retry and checkpoint settings for model calls.

    At most ``tasks * threads`` calls run concurrently. Each call is tried up to ``attempts`` times
    in total, with exponential backoff starting at ``pause_seconds``. Each task flushes its replies
    every ``flush_every`` reports, so an interruption repeats at most that many per task.
    ``retry_failed`` resubmits reports whose call failed in an earlier run, e.g. after an outage.
    """

    tasks: int = 8
    threads: int = 4
    attempts: int = 3
    pause_seconds: float = 1.0
    flush_every: int = 32
    retry_failed: bool = False


def call_model(
    batches: Iterator[pa.RecordBatch],
    *,
    client_factory: ClientFactory,
    instructions: str,
    policy: CallPolicy,
    log_prefix: str,
    log_schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Send a partition's reports to the model, log replies in chunks, and yield the number sent.

    Spark commits a task's output only on completion, so each chunk is written directly to its own
    file, whose path starts with ``log_prefix``. The input order must be deterministic, so that a
    retried task forms the same chunks and skips those already written.
    """
    file_system, prefix = FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", log_prefix), ":/@")
    )
    fetch_reply = partial(_call_model, client_factory(), instructions, policy)
    reports = (report for batch in batches for report in batch.to_pylist())
    sent_count = 0
    with ThreadPoolExecutor(policy.threads) as pool:
        for chunk_idx in count():
            if not (chunk := list(islice(reports, policy.flush_every))):
                break
            path = f"{prefix}-{TaskContext.get().partitionId()}-{chunk_idx}.parquet"
            if not file_system.get_file_info(path).is_file:
                entries = pa.Table.from_pylist(
                    list(pool.map(fetch_reply, chunk)), log_schema
                )
                _write_atomically(entries, file_system, path)
                sent_count += len(chunk)
    yield pa.record_batch({"asked": [sent_count]})


def _write_atomically(entries: pa.Table, file_system: FileSystem, path: str) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial file."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    pq.write_table(entries, temp_path, filesystem=file_system)
    file_system.move(temp_path, path)


def _call_model(
    client: ModelClient, instructions: str, policy: CallPolicy, report: dict[str, Any]
) -> dict[str, Any]:
    """Call the model for one report with retries. Client errors are recorded, not raised."""
    for attempt in range(policy.attempts):
        if attempt:
            time.sleep(policy.pause_seconds * 2 ** (attempt - 1))
        start_time = time.monotonic()
        try:
            reply = client.complete(instructions, report["incident_text"] or "")
            result = {"reply_text": reply.encode(errors="replace")}
            break
        except Exception as error:
            result = {"call_error": f"{type(error).__name__}: {error}"}
    return {
        "reply_id": report["reply_id"],
        "report_id": report["report_id"],
        "replied_at": datetime.now(UTC).replace(tzinfo=None),
        "provider": client.provider,
        "latency_ms": round(1000 * (time.monotonic() - start_time)),
        **result,
    }
