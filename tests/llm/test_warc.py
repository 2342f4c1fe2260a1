"""Test WARC round trips and corruption reporting. All records are synthetic."""

import gzip
import random
from pathlib import Path

import pytest

from lossbook.llm import queries, sql, warc
from lossbook.llm.warc_format import (
    FormatError,
    extract_http_payload,
    serialize_record,
    sha1_base32,
)
from tests.llm.support import EDGE_CASE_TEXTS, run_corpus_sql, with_extra_columns
from tests.support import assert_same_rows, create_df, collect_rows, collect_values

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"


def make_segment_record(
    origin_id: str, number: int, block: bytes, total_length: int | None = None
) -> bytes:
    first_headers = {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": number,
        "WARC-Segment-Total-Length": total_length,
    }
    headers = (
        (first_headers if number == 1 else continuation_headers)
        | segment_headers
        | {"WARC-Target-URI": origin_id}
    )
    return serialize_record(headers, block)


def build_capture_index(
    spark, pages_df, base_dir: Path, layout: warc.ArchiveLayout = warc.ArchiveLayout()
):
    warc.write_archives(pages_df, str(base_dir / "out"), layout=layout)
    return warc.capture_index(warc.read_captures(spark, str(base_dir / "out")))


def test_segmented_payloads_round_trip_across_chunks_and_files(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS[1:], "WARC/1.1\r\nContent-Length: 1\r\n\r\n0\r\n\r\n"]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(i, f"http://a/\r\nX: {i}", text) for i, text in enumerate(texts)],
    )
    layout = warc.ArchiveLayout(
        segment_bytes=97, chunk_bytes=31, records_per_file=1_000
    )
    output_dir = tmp_path / "out"
    warc.write_archives(
        with_extra_columns(pages_df, "payload", "digest"),
        str(output_dir),
        layout=layout,
    )

    captures_df = warc.read_captures(spark, str(output_dir))
    assert sorted(
        collect_values(captures_df, "page_id", "url", "payload", "problem")
    ) == [
        (i, f"http://a/%0D%0AX:%20{i}", text.encode(), None)
        for i, text in enumerate(texts)
    ]
    contents = [
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    ]
    assert len(contents) > 5
    assert all(
        c.startswith(b"WARC/1.1\r\n") and c.endswith(b"\r\n\r\n") for c in contents
    )


@pytest.mark.usefixtures("either_join")
def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    pages = [(9, "u", "\u00e9"), (None, "v", "\u00e9"), (-3, None, "\u00e9")]
    pages += [(5, "u", None), (4, "u", ""), (6, "u", "x"), (6, "u", "x")]
    index_df = build_capture_index(
        spark, create_df(spark, PAGES_SCHEMA, pages), tmp_path
    ).orderBy("page_id")
    accent_digest, empty_digest, x_digest = (
        sha1_base32(text.encode()) for text in ("\u00e9", "", "x")
    )
    assert empty_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert collect_values(index_df, *index_df.columns) == [
        (None, 2, accent_digest, "revisit", -3, None),
        (-3, 2, accent_digest, "response", None, None),
        (4, 0, empty_digest, "response", None, None),
        (5, 0, empty_digest, "revisit", 4, None),
        (6, 1, x_digest, "response", None, None),
        (9, 2, accent_digest, "revisit", -3, None),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    index_df = build_capture_index(
        spark, pages_df, tmp_path, warc.ArchiveLayout(min_revisit_bytes=3)
    )
    assert collect_values(index_df.orderBy("page_id"), "refers_to") == [
        None,
        None,
        None,
        3,
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        collect_rows(
            build_capture_index(spark, create_df(spark, PAGES_SCHEMA, []), tmp_path)
        )
        == []
    )


def test_reports_corruption_without_affecting_valid_records(spark, tmp_path):
    # These records are deliberately out of order, incomplete and corrupted.
    valid_segments = [
        make_segment_record("good", n, b"%d," % n, 24 if n == 11 else None)
        for n in range(1, 12)
    ]
    bad_digest_headers = {
        "WARC-Target-URI": "forged",
        "WARC-Payload-Digest": "sha1:" + "A" * 32,
    }
    records = valid_segments * 2 + [
        *(make_segment_record("gap", 1, b"a"), make_segment_record("gap", 3, b"c", 2)),
        *(
            make_segment_record("unfinished", 1, b"a"),
            make_segment_record("headless", 2, b"b", 1),
        ),
        *(
            make_segment_record("short", 1, b"a"),
            make_segment_record("short", 2, b"b", 3),
        ),
        *(
            make_segment_record("torn", 1, b"a"),
            make_segment_record("torn", 2, b"b", 2),
            make_segment_record("torn", 2, b"c", 2),
        ),
        serialize_record(bad_digest_headers, b"x"),
    ]
    random.Random(5).shuffle(records)
    (tmp_path / "plain.warc").write_bytes(b"".join(records[:15]))
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"".join(records[15:]) + valid_segments[0][:-5])
    )

    captures_df = warc.read_captures(spark, str(tmp_path))
    assert {
        row["url"]: (row["payload"], row["problem"])
        for row in collect_rows(captures_df)
    } == {
        "good": (b"1,2,3,4,5,6,7,8,9,10,11,", None),
        "gap": (None, "missing segment"),
        "unfinished": (None, "missing segment"),
        "headless": (None, "missing segment"),
        "short": (None, "wrong total length"),
        "torn": (None, "conflicting segments"),
        "forged": (None, "wrong payload digest"),
        None: (None, "damaged archive: the archive ends inside a record"),
    }


def test_reports_revisit_with_missing_original(spark, tmp_path):
    revisit_headers = {"WARC-Type": "revisit", "WARC-Refers-To": "<urn:gone>"}
    (tmp_path / "a.warc").write_bytes(serialize_record(revisit_headers, b""))
    index_df = warc.capture_index(warc.read_captures(spark, str(tmp_path)))
    assert collect_values(index_df, "payload_bytes", "problem") == [
        (None, "missing original")
    ]


def test_payload_excludes_chunk_extensions_and_trailers():
    body = b"2;x=y\r\nab\r\nA\r\n0\r\n\r\n12345\r\n0\r\nExpires: never\r\n\r\n"
    assert extract_http_payload(CHUNKED_RESPONSE_HEADERS + body) == b"ab0\r\n\r\n12345"
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body


@pytest.mark.parametrize(
    "body", [b"", b"2\r\nab\r\n", b"1\r\nab\r\n0\r\n\r\n", b"z", b"f" * 30]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(FormatError):
        extract_http_payload(CHUNKED_RESPONSE_HEADERS + body)


def test_sample_results_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, sql.ARCHIVED_PAGES)
    assert_same_rows(collect_rows(queries.archived_pages(spark, sample_dir)), expected)
