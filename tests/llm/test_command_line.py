"""Tests for running corpus jobs through the CLI."""

import pytest

from lossbook.llm.__main__ import main
from lossbook.sources.tables import table_path
from tests.llm.support import documents


@pytest.mark.parametrize(
    ("job", "rows"), [("document_fingerprints", 3), ("training_sequences", 1)]
)
def test_job_writes_output(spark, tmp_path, job, rows):
    documents(spark, ["one", "two", None]).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    main([job, "--data", str(tmp_path), "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == rows
