"""Tests for the CSV and JSON readers and writers. The malformed files are synthetic."""

import csv
import os
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from lossbook.plans.inputs import load_fact
from lossbook.schemas import EXPORT_COLUMNS, FACT
from lossbook.sources.csv_files import read_csv, read_export, read_raw_csv, write_csv
from lossbook.sources.deliveries import parse_export_files, read_delivered_files
from lossbook.sources.json_files import explode_report_batches, write_json
from tests.support import (
    assert_same_rows,
    create_df,
    create_input_df,
    collect_rows,
    settings,
    collect_values,
)


def write_export(
    path: Path, records: list[dict], columns=EXPORT_COLUMNS, line_sep="\n"
) -> None:
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, lineterminator=line_sep)
        writer.writeheader()
        writer.writerows(records)


def test_fact_csv_round_trip(spark, awkward_dir, tmp_path):
    fact_df = load_fact(spark, awkward_dir)
    write_csv(fact_df, str(tmp_path))
    assert_same_rows(
        collect_rows(read_csv(spark, str(tmp_path), FACT)), collect_rows(fact_df)
    )


def test_read_raw_csv_preserves_quotes_whitespace_and_newlines(spark, tmp_path):
    texts = [
        'say "hi", twice',
        "  padded ",
        "two\nlines",
        "two\r\nlines",
        "c:\\",
        "N/A",
        "",
    ]
    records = [{"description": text} for text in texts]
    write_export(tmp_path / "export.csv", records, columns=EXPORT_COLUMNS[::-1])
    raw_df = read_raw_csv(spark, str(tmp_path)).orderBy("ingest_seq")
    assert collect_values(raw_df, "description") == [*texts[:-2], None, None]


def test_lf_and_crlf_terminate_records_but_are_preserved_in_quotes(spark, tmp_path):
    records = [
        ',,,,,,,"two\r\nlines",,,,,,True\r\n',
        ',,,,,,,a 5" disk,,,,,,True\n\r\n',
        ',,,,,,,"\n\n",,,,,,"True"\r\n',
    ]
    content = f"\N{BYTE ORDER MARK}\n{','.join(EXPORT_COLUMNS)}\r\n{''.join(records)}"
    (tmp_path / "export.csv").write_bytes(content.encode())
    raw_df = read_raw_csv(spark, str(tmp_path)).orderBy("ingest_seq")
    assert collect_values(raw_df, "ingest_seq", "description", "control_failure") == [
        (3, "two\r\nlines", "True"),
        (5, 'a 5" disk', "True"),
        (7, "\n\n", "True"),
    ]


@pytest.mark.usefixtures("either_join")
def test_parses_quoted_fields_across_partition_boundaries(spark, tmp_path):
    rng = random.Random(0)
    tokens = ["\n", "\r\n", '"', '""', ",", '","', "word", "\nA,B,C\n"]
    texts = [
        "x" + "".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(2_000)
    ]
    texts[700] = "longer than a split\n" * 500
    write_export(tmp_path / "a.csv", [{"description": text} for text in texts[:100]])
    reordered_cols = sorted(EXPORT_COLUMNS, key=lambda name: name != "description")
    write_export(
        tmp_path / "b.csv",
        [{"description": t} for t in texts[100:]],
        reordered_cols,
        "\r\n",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 30
        raw_df = read_raw_csv(spark, str(tmp_path))
    assert collect_values(raw_df.orderBy("ingest_seq"), "description") == texts


def test_malformed_records_are_quarantined_or_raise(spark, tmp_path):
    lines = [
        ",".join(EXPORT_COLUMNS),
        "A",
        "B,,,,,,,x,y,High,,,,,True",
        'C,"cut',
        "off",
        "D",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    write_export(tmp_path / "b.csv", [{"incident_id": "E"}])
    valid_df, malformed_df = read_export(spark, str(tmp_path))
    assert sorted(collect_values(valid_df, "ingest_seq", "incident_id")) == [
        (2, "A"),
        (8, "E"),
    ]
    assert sorted(collect_values(malformed_df, "ingest_seq", "problem", "record")) == [
        (3, "extra_fields", lines[2]),
        (4, "unclosed_quote", lines[3]),
        (5, "unclosed_quote", lines[4]),
        (6, "unclosed_quote", lines[5]),
    ]
    with pytest.raises(ValueError, match="extra_fields in .*a.csv"):
        read_raw_csv(spark, str(tmp_path))


def test_lines_after_unclosed_quote_are_quarantined_across_partitions(spark, tmp_path):
    trailing_lines = ['B,"stray', "", *(f"C{i},,,,,,,text" for i in range(500))]
    (tmp_path / "a.csv").write_text(
        "\n".join([",".join(EXPORT_COLUMNS), "A", *trailing_lines])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        valid_df, malformed_df = read_export(spark, str(tmp_path))
    assert collect_values(valid_df, "incident_id") == ["A"]
    assert sorted(collect_values(malformed_df, "ingest_seq", "record")) == list(
        enumerate(trailing_lines, 3)
    )


def test_read_raw_csv_raises_on_missing_column(spark, tmp_path):
    write_export(tmp_path / "export.csv", [], columns=EXPORT_COLUMNS[:-1])
    with pytest.raises(ValueError, match="control_failure"):
        read_raw_csv(spark, str(tmp_path))


def test_reads_one_row_per_file_including_empty_and_hidden_files(spark, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    (tmp_path / "_desk.csv").write_text("unseen")
    (tmp_path / "a empty.csv").touch()
    file_path = tmp_path / "b 100% é.csv"
    file_path.write_bytes("é\r\n".encode())
    modified_at = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    os.utime(file_path, (modified_at.timestamp(),) * 2)
    files_df = read_delivered_files(spark, str(tmp_path), "file_id").orderBy("file_id")
    assert collect_values(
        files_df, "file_id", "file_name", "content", "delivered_at"
    ) == [
        (1, "_desk.csv", None, None),
        (2, "a empty.csv", "", None),
        (3, file_path.name, "é\r\n", modified_at.replace(tzinfo=None)),
    ]


def test_parse_export_files_maps_fields_by_file_header(spark):
    long_text = 'x""\n' * 50_000
    content = (
        "\N{BYTE ORDER MARK}status,note,incident_id,status\r\n"
        'Open,,"A,""1""",Closed\r\n'
        "\n"
        '" NA "\n'
        "Open,,B,,surplus\n"
        f'"NA",,"{long_text}"\n'
        'Open,,"cut ""off\n'
    )
    records_df = parse_export_files(
        create_input_df(spark, "export_files", [{"content": content}])
    )
    assert collect_values(
        records_df, "record_no", "problem", "incident_id", "status", "region"
    ) == [
        (1, None, 'A,"1"', "Open", None),
        (2, None, None, " NA ", None),
        (3, "extra_fields", None, None, None),
        (4, None, long_text.replace('""', '"'), None, None),
        (5, "unclosed_quote", None, None, None),
    ]


def test_parses_large_export_file_without_truncation(spark):
    content = "incident_id,description\n" + 'A,"x,\ny"\n' * 100_000
    records_df = parse_export_files(
        create_input_df(spark, "export_files", [{"content": content}])
    )
    assert (
        records_df.filter("incident_id = 'A' AND length(description) = 4").count()
        == 100_000
    )


def test_explodes_large_report_batch_without_truncation(spark):
    content = "[" + '"a",' * 20_000 + '"' + "\\u00e9\\n" * 50_000 + '"]'
    reports_df = explode_report_batches(
        create_input_df(spark, "report_batches", [{"content": content}])
    )
    assert collect_values(reports_df, "report_no", "incident_text")[-1] == (
        20_001,
        "é\n" * 50_000,
    )


def test_json_round_trip(spark, tmp_path):
    records_df = create_df(
        spark,
        "text string, entities array<string>, moment timestamp_ntz",
        [
            ('a "b"\n😀', ["x", None], datetime(2025, 3, 9, 2, 30, 0, 123456)),
            (None, [], None),
        ],
    )
    assert_same_rows(
        collect_rows(write_json(records_df, str(tmp_path))), collect_rows(records_df)
    )
