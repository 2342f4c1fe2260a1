"""Score documents with a maximum-entropy language model trained on the whole corpus.

:func:`encode` tokenizes the texts once and stores them as dictionary-encoded blocks. :func:`train`
counts every word and then learns the weights in rounds: tasks run gradient descent on their own
blocks, and their weight deltas are averaged. :func:`score` applies the model to any blocks.

Only the fixed-size weights and the word count histogram are sent to every task. The vocabulary
grows with the corpus, so it stays a DataFrame, and each distinct word is looked up once per block.
Word keys are hashes, so their leading bits partition any set of words into evenly sized buckets,
called *bands*. Spark shuffles one row per block and band, and tasks run counts and lookups one band
at a time.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lossbook.llm.columns import sanitized_text
from lossbook.llm.maxent import ENDINGS, SMOOTHING, MaxEnt, ModelShape
from lossbook.llm.saved_arrays import SharedArrays, read_arrays, write_arrays
from lossbook.llm.words import (
    hash_words,
    lengths_to_offsets,
    run_positions,
    split_words,
    text_slices,
)
from lossbook.operators.ordered import running_total, scan_in_order
from lossbook.session import shuffle_partitions
from lossbook.sources.scratch import (
    materialize,
    materialize_result,
    scratch_path,
    scratch_scope,
    estimate_scan_bytes,
)

_BLOCK_BYTES = 8 * 2**20
_ROWS_PER_SHARD = 1024
_SHARDS_PER_BATCH = 32
_BANDS_PER_TASK = 4

# Approximate maximum words per band. A band must fit in task memory, so larger corpora get more bands.
_BAND_WORDS = 2**20

# Target input size per training task, since each emits a full delta table however little it reads.
_TRAINING_TASK_BYTES = 128 * 2**20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# End-of-text token. It cannot collide with a real word.
_END_TOKEN = "\n"

_BLOCK_SCHEMA = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("held_out", pa.list_(pa.bool_())),
        ("word_counts", pa.list_(pa.int64())),
        ("codes", pa.binary()),
        ("distinct_words", pa.int64()),
        ("words", pa.binary()),
        ("occurrences", pa.binary()),
    ]
)
_RANKED_BLOCK_SCHEMA = pa.schema(
    [
        *(field for field in _BLOCK_SCHEMA if field.name != "occurrences"),
        ("ranks", pa.binary()),
        ("round", pa.int64()),
    ]
)
_BAND_SCHEMA = "block long, band long, codes binary, words binary, occurrences binary"
_WEIGHT_DELTA_SCHEMA = "shard long, rows long, visits binary, change binary"
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Model weights, plus the ``count`` and ``rank`` of each training ``word`` (a 64-bit key).

    For a newly trained model, ``training`` holds the input blocks and their ranked version, so that
    scoring the same blocks avoids a second vocabulary join.
    """

    maxent: MaxEnt
    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    training: tuple[DataFrame, DataFrame] | None = None


def is_default_holdout(doc_id: Column) -> Column:
    """Flag the default holdout set: ids whose CRC-32 is divisible by ten, and null ids."""
    return coalesce(crc32(doc_id.cast("string")) % 10 == 0, lit(True))


def encode(documents: DataFrame, held_out: Column, rounds: int = 4) -> DataFrame:
    """Tokenize each full ``text`` into ASCII-lowercased words plus an end token, stored in blocks.

    A null text yields only the end token. Training skips rows where ``held_out`` is true and does
    not deduplicate rows. Each block is assigned to one of ``rounds`` training rounds.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_encode_block, text_slices(batches, _BLOCK_BYTES))

    rows = documents.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), sanitized_text()
    )
    blocks = (
        rows.mapInArrow(encode_batches, from_arrow_schema(_BLOCK_SCHEMA))
        .withColumn("block", monotonically_increasing_id())
        .withColumn("round", pmod(xxhash64("doc_ids"), lit(rounds)))
    )
    return materialize(blocks, partition_by=["round"])


def train(
    blocks: DataFrame, shape: ModelShape = ModelShape(), epochs: int = 1
) -> LanguageModel:
    """Train on all tokens outside the holdout set. If there are none, all endings are equally likely."""
    spark = blocks.sparkSession
    with _eager_shuffle_cleanup(spark):
        vocabulary = materialize_result(spark, lambda: _build_vocabulary(blocks))
        histogram = vocabulary.groupBy("count").agg(F.count("*")).toArrow()
        counts, words_per_count = (column.to_numpy() for column in histogram.columns)
        maxent = MaxEnt.untrained(shape, counts, words_per_count)
        rounds = sorted(
            row["round"] for row in blocks.select("round").distinct().collect()
        )
        ranked_blocks = materialize(
            _with_ranks(blocks, vocabulary), partition_by=["round"]
        )
        for round_no in rounds * epochs:
            with scratch_scope(spark):
                _train_round(ranked_blocks.where(col("round") == round_no), maxent)
    totals = int(counts @ words_per_count), int(words_per_count.sum())
    return LanguageModel(maxent, vocabulary, *totals, training=(blocks, ranked_blocks))


def score(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per encoded row, with the log10 probability of its text as ``score``.

    ``base_score`` is the log10 probability under a smoothed unigram baseline. ``n_known`` is how many
    of the row's ``n_tokens`` are in the vocabulary, and ``train_tokens`` is the training token count.
    ``doc_id`` and ``held_out`` are passed through.
    """
    shared_model = _share_model(blocks.sparkSession, model.maxent)
    train_tokens = model.tokens
    smoothed_total = model.tokens + SMOOTHING * (model.distinct_tokens + 1)

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maxent = shared_model.model().working_copy()
        for block in _iter_blocks(batches):
            codes, positions, token_counts = _build_token_stream(
                block, maxent.shape.history
            )
            words, ranks = _words_and_ranks(block, maxent)
            counts = maxent.counts_of(ranks)
            tokens = codes[positions]
            starts = lengths_to_offsets(token_counts)[:-1]
            base_log_probs = np.log10((counts + SMOOTHING) / smoothed_total)
            log_probs = maxent.log_probabilities(
                words, ranks, codes, positions
            ) / np.log(10)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].values,
                    "held_out": block["held_out"].values,
                    "n_tokens": token_counts,
                    "n_known": np.add.reduceat(
                        (counts > 0)[tokens], starts, dtype=np.int64
                    ),
                    "train_tokens": np.full(len(token_counts), train_tokens),
                    "base_score": np.add.reduceat(base_log_probs[tokens], starts),
                    "score": np.add.reduceat(log_probs, starts),
                }
            )

    is_ranked = model.training is not None and model.training[0] is blocks
    ranked_blocks = (
        model.training[1] if is_ranked else _with_ranks(blocks, model.vocabulary)
    )
    return ranked_blocks.mapInArrow(score_blocks, _SCORE_SCHEMA)


def save_model(model: LanguageModel, folder: str) -> None:
    """Save the vocabulary and weights to a new folder that persists after the application ends."""
    model.vocabulary.write.parquet(f"{folder}/vocabulary")
    arrays = vars(model.maxent) | {
        "shape": json.dumps(asdict(model.maxent.shape)),
        "totals": [model.tokens, model.distinct_tokens],
    }
    write_arrays(model.vocabulary.sparkSession, f"{folder}/weights", arrays)


def load_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model saved by :func:`save_model`. The vocabulary is read lazily from ``folder``."""
    arrays = read_arrays(spark, f"{folder}/weights")
    settings = json.loads(arrays.pop("shape").item())
    totals = arrays.pop("totals").tolist()
    settings["templates"] = tuple(map(tuple, settings["templates"]))
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    return LanguageModel(MaxEnt(ModelShape(**settings), **arrays), vocabulary, *totals)


class _SharedModel:
    """A model handle sent to tasks, which must not require code from outside this package."""

    def __init__(self, shape: ModelShape, arrays: SharedArrays) -> None:
        self._shape = shape
        self.arrays = arrays

    def model(self) -> MaxEnt:
        """Return the shared model snapshot. Tasks must treat it as read-only."""
        return MaxEnt(self._shape, **self.arrays.read())


def _share_model(spark: SparkSession, maxent: MaxEnt) -> _SharedModel:
    arrays = dict(vars(maxent))
    shape = arrays.pop("shape")
    return _SharedModel(
        shape, SharedArrays(spark, scratch_path(spark, "weights"), arrays)
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, so that the files do not accumulate."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return each training ``word`` with its ``count`` and ``rank`` (0 for the most frequent).

    Ties are broken by word key, and therefore by band, so only the running total of band sizes
    needs a global ordering.
    """

    def count_words(band: pa.Table) -> pa.Table:
        words = pa.array(_unpack_runs(band["words"], "<i8")).dictionary_encode()
        counts = np.bincount(
            words.indices.to_numpy(), _unpack_runs(band["occurrences"], "<i4")
        )
        word_counts = pa.table(
            {"word": words.dictionary, "count": counts.astype(np.int64)}
        )
        return word_counts.filter(counts > 0)

    prefix_bits = _band_bits(blocks)
    bands = _split_into_bands(blocks, prefix_bits).select(
        "band", "words", "occurrences"
    )
    word_counts = materialize(
        bands.groupBy("band").applyInArrow(count_words, "word long, count long")
    ).withColumns(
        {"rarity": -col("count"), "band": shiftright("word", 64 - prefix_bits)}
    )
    group_keys = ["rarity", "band"]
    group_sizes = word_counts.groupBy(group_keys).agg(F.count("*").alias("size"))
    end_offsets = scan_in_order(
        group_sizes, [], group_keys, end=running_total(col("size"))
    )
    row_number = F.row_number().over(Window.partitionBy(group_keys).orderBy("word"))
    rank = col("end") - col("size") + col("place") - 1
    numbered_words = word_counts.withColumn("place", row_number).join(
        end_offsets, group_keys
    )
    return numbered_words.select("word", "count", rank.alias("rank"))


def _with_ranks(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add word ranks to each block, using -1 for out-of-vocabulary words."""

    def lookup_ranks(band: pa.Table, band_vocab: pa.Table) -> pa.Table:
        indices = pc.index_in(_unpack_runs(band["words"], "<i8"), band_vocab["word"])
        ranks = band_vocab["rank"].take(indices).fill_null(-1).to_numpy().astype("<i8")
        offsets = lengths_to_offsets(
            pc.binary_length(band["words"]).to_numpy() // ranks.itemsize
        )
        return band.select(["block", "codes"]).append_column(
            "ranks", _pack_runs(ranks, offsets)
        )

    def merge_band_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            ranks = np.full(block["distinct_words"].as_py(), -1, "<i8")
            codes = _unpack_runs(block["band_codes"].values, "<i4")
            ranks[codes] = _unpack_runs(block["band_ranks"].values, "<i8")
            yield pa.RecordBatch.from_pylist(
                [dict(block) | {"ranks": _compress(ranks)}], _RANKED_BLOCK_SCHEMA
            )

    prefix_bits = _band_bits(blocks, vocabulary.count())
    vocab_by_band = vocabulary.select(
        shiftright("word", 64 - prefix_bits).alias("band"), "word", "rank"
    )
    # Both lists are collected in the same aggregation, so their elements stay aligned.
    ranks_by_block = (
        _split_into_bands(blocks, prefix_bits)
        .drop("occurrences")
        .groupBy("band")
        .cogroup(vocab_by_band.groupBy("band"))
        .applyInArrow(lookup_ranks, "block long, codes binary, ranks binary")
        .groupBy("block")
        .agg(collect_list("codes"), collect_list("ranks"))
        .toDF("block", "band_codes", "band_ranks")
    )
    # Materialize the ranks so the word shuffle files can be freed before the blocks are shuffled.
    joined = blocks.drop("occurrences").join(
        materialize(ranks_by_block), "block", "left"
    )
    return joined.mapInArrow(merge_band_ranks, from_arrow_schema(_RANKED_BLOCK_SCHEMA))


def _band_bits(blocks: DataFrame, num_extra_words: int = 0) -> int:
    """Return a hash prefix length that gives each task several bands, each small enough for memory."""
    total_words = (
        blocks.agg(F.sum("distinct_words")).first()[0] or 0
    ) + num_extra_words
    min_bands = _BANDS_PER_TASK * shuffle_partitions(blocks.sparkSession)
    return max(min_bands, total_words // _BAND_WORDS).bit_length()


def _split_into_bands(blocks: DataFrame, prefix_bits: int) -> DataFrame:
    """Return one row per ``block`` and ``band`` with its ``words``, ``codes`` and ``occurrences``."""

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            words = np.frombuffer(block["words"].as_py(), "<i8")
            occurrences = _decompress(
                block["occurrences"].as_buffer(), "<i4", len(words)
            )
            # Downcast because NumPy sorts narrow integer types in linear time.
            bands = (words >> (64 - prefix_bits)).astype(
                np.min_scalar_type(-(2**prefix_bits))
            )
            codes = np.argsort(bands, kind="stable")
            bands, band_starts = np.unique(bands[codes], return_index=True)
            offsets = np.append(band_starts, len(codes))
            yield pa.record_batch(
                {
                    "block": pa.repeat(block["block"], len(bands)),
                    "band": bands.astype(np.int64),
                    "codes": _pack_runs(codes.astype("<i4"), offsets),
                    "words": _pack_runs(words[codes], offsets),
                    "occurrences": _pack_runs(occurrences[codes], offsets),
                }
            )

    return blocks.select("block", "words", "occurrences").mapInArrow(
        split_blocks, _BAND_SCHEMA
    )


def _pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice as binary, which Spark shuffles and stores far faster than arrays or rows."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_runs(runs: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(runs.to_numpy(zero_copy_only=False)), dtype)


def _words_and_ranks(
    block: pa.StructScalar, maxent: MaxEnt
) -> tuple[np.ndarray, np.ndarray]:
    words = np.frombuffer(block["words"].as_py(), "<i8")
    ranks = _decompress(block["ranks"].as_buffer(), "<i8", len(words))
    return words, np.where(ranks < 0, maxent.unseen_ranks(words), ranks)


def _train_round(blocks: DataFrame, maxent: MaxEnt) -> None:
    """Update each weight row in place with the visit-weighted average of the per-task deltas."""
    shared_model = _share_model(blocks.sparkSession, maxent)
    width = maxent.shape.width

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_model = shared_model.model()
        local_model = initial_model.working_copy()
        for block in _iter_blocks(batches):
            codes, positions, token_counts = _build_token_stream(
                block, local_model.shape.history
            )
            is_training = np.repeat(~_field_to_numpy(block, "held_out"), token_counts)
            local_model.learn(
                *_words_and_ranks(block, local_model), codes, positions[is_training]
            )
        visits = local_model.visits - initial_model.visits
        updated_shards = np.unique(np.flatnonzero(visits) // _ROWS_PER_SHARD)
        delta = np.subtract(
            local_model.weights, initial_model.weights, out=local_model.weights
        )
        for start in range(0, len(updated_shards), _SHARDS_PER_BATCH):
            shards = updated_shards[start : start + _SHARDS_PER_BATCH]
            yield _pack_deltas(
                {s: (visits[_shard_slice(s)], delta[_shard_slice(s)]) for s in shards}
            )

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for shard, visits, delta in _unpack_deltas(batches, width):
            weighted = np.column_stack([visits > 0, visits, visits[:, None] * delta])
            sums[shard] = sums.get(shard, 0) + weighted
        yield _pack_deltas(
            {
                shard: (
                    s[:, 1] / np.maximum(s[:, 0], 1),
                    s[:, 2:] / np.maximum(s[:, 1:2], 1),
                )
                for shard, s in sums.items()
            }
        )

    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    mean_deltas = (
        blocks.drop("doc_ids", "round")
        .coalesce(max(parallelism, estimate_scan_bytes(blocks) // _TRAINING_TASK_BYTES))
        .mapInArrow(train_partition, _WEIGHT_DELTA_SCHEMA)
        .repartition("shard")
        .mapInArrow(average_deltas, _WEIGHT_DELTA_SCHEMA)
    )
    for shard, visits, delta in _unpack_deltas(
        mean_deltas.toArrow().to_batches(), width
    ):
        maxent.visits[_shard_slice(shard)] += visits
        maxent.weights[_shard_slice(shard)] += delta
    shared_model.arrays.release()


def _shard_slice(shard: int) -> slice:
    return slice(shard * _ROWS_PER_SHARD, (shard + 1) * _ROWS_PER_SHARD)


def _pack_deltas(shards: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    visits = [_compress(visits.astype("<f4")) for visits, _ in shards.values()]
    deltas = [_compress(delta.astype("<f2")) for _, delta in shards.values()]
    return pa.record_batch(
        {
            "shard": pa.array(list(shards), pa.int64()),
            "rows": pa.array([len(delta) for _, delta in shards.values()], pa.int64()),
            "visits": pa.array(visits, pa.binary()),
            "change": pa.array(deltas, pa.binary()),
        }
    )


def _unpack_deltas(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            delta = _decompress(row["change"], "<f2", row["rows"] * width).reshape(
                -1, width
            )
            yield row["shard"], _decompress(row["visits"], "<f4", row["rows"]).astype(
                float
            ), delta


def _compress(values: np.ndarray) -> bytes:
    """Compress losslessly with zstd, splitting into byte planes for a much better compression ratio."""
    planes = values.reshape(-1, 1).view(np.uint8).T
    return b"".join(pa.compress(plane.copy(), "zstd", asbytes=True) for plane in planes)


def _decompress(compressed: bytes | pa.Buffer, dtype: str, count: int) -> np.ndarray:
    itemsize = np.dtype(dtype).itemsize
    planes = np.frombuffer(
        pa.decompress(compressed, itemsize * count, "zstd"), np.uint8
    )
    return np.stack(planes.reshape(itemsize, count), axis=1).view(dtype).ravel()


def _encode_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode the texts into one block, with the end token as the last dictionary entry."""
    words = split_words(pc.ascii_lower(rows["text"]))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
    )
    suffixes = pc.binary_slice(
        vocabulary.cast(pa.large_binary()), -2, 2**31
    ).dictionary_encode()
    suffix_buckets = (hash_words(suffixes.dictionary) % ENDINGS)[
        suffixes.indices.to_numpy()
    ]
    keys = hash_words(vocabulary) // ENDINGS * ENDINGS + suffix_buckets

    word_counts = np.diff(words.offsets)
    is_training = ~rows["held_out"].to_numpy(zero_copy_only=False)
    occurrences = np.bincount(
        words.codes[np.repeat(is_training, word_counts)], minlength=len(keys)
    )
    occurrences[-1] = is_training.sum()
    block = {
        "doc_ids": rows["doc_id"].to_pylist(),
        "held_out": ~is_training,
        "word_counts": word_counts,
        "codes": _compress(words.codes.astype("<i4")),
        "distinct_words": len(keys),
        "words": keys.astype("<u8").tobytes(),
        "occurrences": _compress(occurrences.astype("<i4")),
    }
    return pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _field_to_numpy(block: pa.StructScalar, name: str) -> np.ndarray:
    return block[name].values.to_numpy(zero_copy_only=False)


def _build_token_stream(
    block: pa.StructScalar, context_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's padded codes, token positions and per-document token counts.

    Each document is surrounded by ``context_size`` end tokens.
    """
    word_counts = _field_to_numpy(block, "word_counts")
    offsets = lengths_to_offsets(word_counts)
    codes = _decompress(block["codes"].as_buffer(), "<i4", offsets[-1])
    padded = np.insert(
        codes, np.repeat(offsets, context_size), block["distinct_words"].as_py() - 1
    )
    starts = offsets[:-1] + context_size * np.arange(1, len(offsets))
    return padded, run_positions(starts, word_counts + 1), word_counts + 1
