"""Write web pages to WARC archives and read archives with segmented records.

A record's segments may be spread across files in any order. :func:`read_captures` groups them by
origin id, validates that they are complete, and decodes the chunked transfer encoding.
"""

import base64
import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    sha1,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lossbook.llm import warc_format
from lossbook.llm.columns import sanitized_text
from lossbook.operators.lookup import join_lookup
from lossbook.sources.filesystem import SharedPath
from lossbook.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 2_000

_HEADERS_FIELD = ("headers", pa.map_(pa.string(), pa.string()))
_PROBLEM_FIELD = ("problem", pa.string())
_MEMBER_SCHEMA = pa.schema([("member", pa.binary())])
_RECORD_SCHEMA = pa.schema(
    [("archive", pa.string()), _HEADERS_FIELD, _PROBLEM_FIELD, ("block", pa.binary())]
)
_PAYLOAD_SCHEMA = pa.schema(
    [_PROBLEM_FIELD, ("payload_digest", pa.string()), ("payload", pa.binary())]
)
_CAPTURE_SCHEMA = pa.schema(
    [("archive", pa.string()), _HEADERS_FIELD, *_PAYLOAD_SCHEMA]
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for writing archives. Each segment counts toward ``records_per_file``."""

    segment_bytes: int = 16 * 2**10
    chunk_bytes: int = 4 * 2**10
    records_per_file: int = 8_000
    min_revisit_bytes: int = 0

    def __post_init__(self) -> None:
        if min(self.segment_bytes, self.chunk_bytes, self.records_per_file) < 1:
            raise ValueError("Segments, chunks and files need a positive size")


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as ``.warc.gz`` files to a new directory.

    Payloads of at least ``layout.min_revisit_bytes`` are deduplicated: the page with the smallest
    id (nulls last) becomes a response record and the others become revisits of it. Null html is
    written as an empty payload and a null URL as ``about:blank``. Record ids are derived from the
    page id, URL and payload, so an exact duplicate row writes the same record again.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for start in range(0, batch.num_rows, _BATCH_ROWS)
            for page in batch.slice(start, _BATCH_ROWS).to_pylist()
            for record in _page_records(page, date, layout)
        )
        return _iter_batches(
            ((member,) for r in records for member in _gzip_lines(r)), _MEMBER_SCHEMA
        )

    (
        _with_original_record_ids(pages, layout)
        .mapInArrow(encode, from_arrow_schema(_MEMBER_SCHEMA))
        .select(col("member").cast("string"))
        .write.options(maxRecordsPerFile=layout.records_per_file)
        .text(path, compression="none", lineSep="\0")
    )
    for part in SharedPath(pages.sparkSession, path).children():
        if part.name.endswith(".txt"):
            part.move_to(
                SharedPath(
                    pages.sparkSession, str(part).removesuffix("txt") + "warc.gz"
                )
            )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``archive``, ``headers``, ``problem`` and ``block`` of every record or segment.

    Files may be uncompressed or gzipped. Each is read by a single task and must be under 2 GB. A
    corrupt file yields the records parsed so far, followed by one row describing the error.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            )
            for record in _archive_records(file_path, content.as_buffer())
        )
        return _iter_batches(records, _RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, from_arrow_schema(_RECORD_SCHEMA))


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Return one row per logical record, replacing ``block`` with ``parts`` in segment order.

    Only segments are shuffled, and identical segments are deduplicated. If segments are missing,
    conflict or do not sum to the total length, ``problem`` is set and ``parts`` is null.
    ``records`` is scanned twice, which is cheaper than shuffling the unsegmented records.
    """
    segment_number = _header("warc-segment-number")
    unsegmented = (
        records.where(segment_number.isNull())
        .withColumn("parts", array("block"))
        .drop("block")
    )
    origin_id = coalesce(_header("warc-segment-origin-id"), _header("warc-record-id"))
    segments = (
        records.where(segment_number.isNotNull())
        .withColumn("origin", coalesce(origin_id, sha1("block")))
        .withColumn("number", segment_number.try_cast("long"))
        .withColumn("checksum", xxhash64("block"))
        .dropDuplicates(["origin", "number", "checksum"])
    )
    count = F.count("*")
    total_length = F.max(_header("warc-segment-total-length").try_cast("long"))
    problem = (
        when(F.size(collect_set("number")) != count, "conflicting segments")
        .when((F.min("number") != 1) | (F.max("number") != count), "missing segment")
        .when(total_length.isNull(), "missing segment")
        .when(F.sum(octet_length("block")) != total_length, "wrong total length")
    )
    sorted_blocks = sort_array(collect_list(struct("number", "block")))["block"]
    reassembled = segments.groupBy("origin").agg(
        min_by("archive", "number").alias("archive"),
        min_by("headers", "number").alias("headers"),
        problem.alias("problem"),
        when(problem.isNull(), sorted_blocks).alias("parts"),
    )
    return unsegmented.unionByName(reassembled.drop("origin"))


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read every logical record in the archives with its ``payload`` and payload digest.

    Also returns ``archive``, ``headers``, ``record_id``, ``record_type``, ``page_id``, ``url`` and
    ``problem``. A record that is corrupt or does not match its declared SHA-1 has ``problem`` set
    and a null payload. Revisits have no payload of their own; see :func:`capture_index`.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_ROWS):
                rows = batch.slice(start, _BATCH_ROWS)
                inputs = (column.to_pylist() for column in rows.columns[2:])
                payloads = _to_record_batch(
                    list(map(_decode_payload, *inputs)), _PAYLOAD_SCHEMA
                )
                yield pa.record_batch(
                    rows.columns[:2] + payloads.columns, _CAPTURE_SCHEMA.names
                )

    header_cols = [
        _header(name) for name in ("warc-type", "content-type", "warc-payload-digest")
    ]
    return (
        reassemble_segments(read_records(spark, path))
        .select("archive", "headers", "parts", "problem", *header_cols)
        .mapInArrow(decode, from_arrow_schema(_CAPTURE_SCHEMA))
        .withColumn("record_id", _header("warc-record-id"))
        .withColumn("record_type", _header("warc-type"))
        .withColumn("page_id", _header("warc-page-id").try_cast("long"))
        .withColumn("url", _header("warc-target-uri"))
    )


def capture_index(captures: DataFrame) -> DataFrame:
    """Build an index of each record's ``page_id``, full payload size and digest, and type.

    A revisit inherits size and digest from the response it references, whose page id is
    ``refers_to``. If that response is missing or corrupt, they are null and ``problem`` is set.
    Duplicate records are listed once.
    """
    size = octet_length("payload").cast("long").alias("size")
    index = materialize(
        captures.select(
            "record_id",
            "record_type",
            "problem",
            struct("page_id", size, "payload_digest").alias("own"),
            _header("warc-refers-to").alias("original_id"),
        ).distinct()
    )
    referenced_ids = (
        index.select(col("original_id").alias("record_id")).dropna().distinct()
    )
    originals = (
        join_lookup(
            index.where("own.size IS NOT NULL"), referenced_ids, ["record_id"], "semi"
        )
        .groupBy(col("record_id").alias("original_id"))
        .agg(F.min("own").alias("original"))
    )
    is_orphan = (col("record_type") == "revisit") & col("original").isNull()
    return join_lookup(index, originals, ["original_id"]).select(
        "own.page_id",
        coalesce("own.size", "original.size").alias("payload_bytes"),
        coalesce("own.payload_digest", "original.payload_digest").alias(
            "payload_digest"
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
        coalesce("problem", when(is_orphan, "missing original")).alias("problem"),
    )


def _header(name: str) -> Column:
    return try_element_at("headers", lit(name))


def _with_original_record_ids(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Add each page's record id and, for duplicate payloads, the id of the original record."""
    payload = sanitized_text("html").cast("binary")
    record_hash = sha1(to_json(struct("page_id", "url", "digest")))
    uuid_substitution = (
        "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )
    pages_with_ids = pages.select(
        "page_id",
        sanitized_text("url"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    ).withColumn("record_id", regexp_replace(record_hash, *uuid_substitution))
    original_id = F.min(struct(col("page_id").isNull(), "page_id", "record_id"))[
        "record_id"
    ]
    duplicate_digests = (
        pages_with_ids.where(octet_length("payload") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(original_id.alias("original_id"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    return join_lookup(pages_with_ids, duplicate_digests, ["digest"])


def _page_records(page: dict, date: str, layout: ArchiveLayout) -> Iterable[bytes]:
    is_revisit = page["original_id"] not in (None, page["record_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_PUNCTUATION) or "about:blank",
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page["original_id"],
        }
        return [warc_format.serialize_record(headers, b"")]
    headers["Content-Type"] = "application/http; msgtype=response"
    message = warc_format.build_http_response(page["payload"], layout.chunk_bytes)
    return warc_format.segment_record(headers, message, layout.segment_bytes)


def _gzip_lines(record: bytes) -> Iterator[bytes]:
    """Compress a record into gzip members, omitting each one's last byte (zero below 16 MiB).

    Spark's text writer restores that byte as the line separator. This lets archives be written
    through Spark's commit protocol, which works on any file system and is safe under task retries.
    """
    for start in range(0, len(record), _BATCH_BYTES):
        yield gzip.compress(
            record[start : start + _BATCH_BYTES], compresslevel=1, mtime=0
        )[:-1]


def _archive_records(file_path: str, content: pa.Buffer) -> Iterator[tuple]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek().startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for headers, block in warc_format.parse_records(stream):
            yield file_path, list(headers.items()), None, block
    except (warc_format.FormatError, OSError, EOFError, zlib.error) as error:
        yield file_path, [], f"damaged archive: {error}", b""


def _decode_payload(
    parts: list[bytes] | None,
    problem: str | None,
    record_type: str | None,
    content_type: str | None,
    declared_digest: str | None,
) -> tuple[str | None, str | None, bytes | None]:
    if problem or record_type == "revisit":
        return problem, None, None
    payload = b"".join(parts)
    if (content_type or "").lower().startswith("application/http"):
        try:
            payload = warc_format.extract_http_payload(payload)
        except warc_format.FormatError as error:
            return str(error), None, None
    digest = warc_format.sha1_base32(payload)
    algorithm, _, expected = (declared_digest or "").upper().partition(":")
    if algorithm == "SHA1" and len(expected) == len(digest) and expected != digest:
        return "wrong payload digest", None, None
    return None, digest, payload


def _iter_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded batches, assuming each row's last value accounts for nearly all its bytes."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[-1])
        if buffered_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
            yield _to_record_batch(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer, schema)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
