"""Pack documents into fixed-length training sequences, splitting only those that are too long.

:func:`chunk_documents` tokenizes, :func:`pack_chunks` assigns each chunk to a sequence, and
:func:`assemble_sequences` builds the token sequences that a trainer reads.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lossbook.llm.bin_search import best_fit_decreasing, improve_packing
from lossbook.llm.columns import (
    ROW_STRUCT_COLUMN,
    pack_row_struct,
    unpack_row_struct,
    sanitized_text,
)
from lossbook.llm.tokenizer import Encoder, distribute_tokenizer
from lossbook.llm.words import lengths_to_offsets, run_positions, text_slices
from lossbook.operators.lookup import join_lookup
from lossbook.sources.scratch import materialize

SEQUENCE_LENGTH = 4096
END_ID = 1

_ID_TYPE = np.dtype("<u4")


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = END_ID,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_token_id`` and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``token_ids`` (little-endian uint32). Null or empty text yields only the EOS
    token. Rows are chunked independently, so duplicate rows produce duplicate chunks.
    """
    get_encoder = distribute_tokenizer(documents.sparkSession, tokenizer_path, Encoder)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            token_ids, offsets = get_encoder().encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype(
                _ID_TYPE, copy=False
            )
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_indices = run_positions(np.zeros_like(chunk_counts), chunk_counts)
            chunk_lengths = np.minimum(
                doc_lengths[doc_indices] - chunk_indices * capacity, capacity
            )
            byte_offsets = lengths_to_offsets(chunk_lengths * _ID_TYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()).take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": chunk_lengths,
                    "token_ids": pa.Array.from_buffers(
                        pa.binary(), len(chunk_indices), buffers
                    ),
                }
            )

    return documents.select("doc_id", sanitized_text()).mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, pieces_per_share: int = 20_000
) -> DataFrame:
    """Bin-pack chunks into sequences, adding each row's ``sequence_id`` and ``offset``.

    Rows need a ``length`` from 1 to ``capacity``; any other row gets nulls. Rows are hashed evenly
    into buckets of about ``pieces_per_share`` regardless of their ids, and duplicates are packed
    separately. Each bucket is packed by best-fit decreasing, then by a local search that swaps
    chunks between underfilled sequences. This step shuffles only lengths. Sequences have no gaps.
    """
    indexed_chunks = materialize(
        pack_row_struct(chunks, number=monotonically_increasing_id())
    )
    num_buckets = max(1, math.ceil(indexed_chunks.count() / pieces_per_share))

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("number")
        lengths = bucket["length"].to_pylist()
        sequences = improve_packing(best_fit_decreasing(lengths, capacity), capacity)
        slots_by_length = defaultdict(list)
        for sequence_id, chunk_lengths in enumerate(
            sequences, bucket["share"][0].as_py() << 32
        ):
            offset = 0
            for length in reversed(chunk_lengths):
                slots_by_length[length].append((sequence_id, offset))
                offset += length
        sequence_ids, offsets = zip(
            *(slots_by_length[length].pop() for length in lengths), strict=True
        )
        return pa.table(
            {"number": bucket["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        indexed_chunks.select(
            "number", col(ROW_STRUCT_COLUMN)["length"].alias("length")
        )
        .filter(col("length").between(1, capacity))
        .withColumn("share", pmod(xxhash64("number"), lit(num_buckets)))
        .repartition(num_buckets, "share")
        .groupBy("share")
        .applyInArrow(pack_bucket, "number long, sequence_id long, offset long")
    )
    packed_chunks = join_lookup(indexed_chunks, assignments, ["number"])
    return unpack_row_struct(
        packed_chunks, sequence_id=col("sequence_id"), offset=col("offset")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_chunks.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "token_ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def packing_manifest(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each chunk's sequence assignment, with ``ids_crc32`` in place of its token ids."""
    chunks = chunk_documents(documents, tokenizer_path)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )
