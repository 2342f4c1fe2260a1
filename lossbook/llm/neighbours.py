"""Approximate maximum inner product search using an inverted multi-index.

The two halves of every vector are quantized separately, and each pair of centroids is a cell. A
query uses a heap to probe cells in order of summed distance until it has enough candidates, which
are then reranked by exact inner product. The distance from a query subvector to a centroid is
their negated inner product. (Babenko and Lempitsky, "The Inverted Multi-Index", 2012.)

Entries are ordered by cell and split into equal-sized shards, so a skewed cell simply spans
several shards. A task keeps one shard in memory at a time and streams the queries that probe it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exists,
    expr,
    forall,
    lit,
    mode,
    size,
)

from lossbook.llm.saved_arrays import read_arrays, write_arrays
from lossbook.llm.words import lengths_to_offsets, run_positions
from lossbook.operators.dedupe import first_per_key, top_per_group
from lossbook.operators.sampling import sample_by_hash
from lossbook.sources.scratch import materialize

_ENTRIES_PER_CELL = 16
_KMEANS_STEPS = 10
_BLOCK_ROWS = 512

_MATCH_SCHEMA = "query_id long, vec_id long, cell long, score double"


@dataclass(frozen=True)
class Quantizer:
    """Two-subspace product quantizer. Cell ``i * len(second) + j`` pairs centroids ``i``, ``j``."""

    first: np.ndarray
    second: np.ndarray

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_half, second_half = np.hsplit(vectors, [self.first.shape[1]])
        return _nearest_centroids(first_half, self.first) * len(
            self.second
        ) + _nearest_centroids(second_half, self.second)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances from each half of a query to that half's centroids."""
        first_half, second_half = np.split(query, [self.first.shape[1]])
        return -self.first @ first_half, -self.second @ second_half

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield cell ids in ascending order of summed distance to the query."""
        first_dists, second_dists = self.distances(query)
        rows = np.argsort(first_dists).tolist()
        columns = np.argsort(second_dists).tolist()
        row_dists = first_dists[rows].tolist()
        column_dists = second_dists[columns].tolist()
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, i, j = heappop(heap)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heappush(heap, (row_dists[i] + column_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heappush(heap, (row_dists[i + 1] + column_dists[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """Inverted multi-index. ``entries`` has ``vec_id``, ``vector``, ``cell`` and ``shard``."""

    quantizer: Quantizer
    cell_sizes: np.ndarray
    shard_rows: int
    entries: DataFrame


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Materialize valid rows as ``vec_id`` and ``vector`` (``embedding`` in double precision).

    Drops rows with a null id, and vectors that are null, all zero, contain a null or non-finite
    component, or differ from the most common dimension. Deduplicates by id, keeping the vector
    that sorts first.
    """
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    ).filter(
        col("vec_id").isNotNull()
        & forall("vector", lambda x: F.abs(x) < math.inf)
        & exists("vector", lambda x: x != 0)
    )
    dimension = vectors.agg(mode(size("vector"), deterministic=True)).first()[0]
    valid_vectors = vectors.filter(size("vector") == lit(dimension))
    return materialize(first_per_key(valid_vectors, ["vec_id"], ["vector"]))


def build_index(
    vectors: DataFrame,
    sample_rows: int = 20_000,
    max_centroids: int = 512,
    shard_rows: int = 8_192,
) -> MultiIndex:
    """Index the output of :func:`get_valid_vectors`, fitting centroids on ``sample_rows`` rows.

    There are at most ``max_centroids`` squared cells, which bounds the size of every broadcast.
    """
    num_vectors = vectors.count()
    sample = sample_by_hash(vectors, "vec_id", sample_rows).toArrow()
    sample_matrix = _to_matrix(sample["vector"]) if num_vectors else np.zeros((1, 2))
    num_centroids = min(
        math.ceil(math.sqrt(num_vectors / _ENTRIES_PER_CELL)) or 1, max_centroids
    )
    halves = np.hsplit(sample_matrix, [sample_matrix.shape[1] // 2])
    quantizer = Quantizer(*(_kmeans(half, num_centroids) for half in halves))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            yield block.append_column(
                "cell", pa.array(quantizer.cells_of(_to_matrix(block["vector"])))
            )

    entries = materialize(
        vectors.mapInArrow(assign_cells, f"{vectors.schema.toDDL()}, cell long")
    )
    cells, sizes = (
        c.to_numpy() for c in entries.groupBy("cell").count().toArrow().columns
    )
    cell_sizes = np.zeros(len(quantizer.first) * len(quantizer.second), np.int64)
    cell_sizes[cells] = sizes
    cell_ranges = pa.table(
        {"cell": cells, "start": lengths_to_offsets(cell_sizes)[cells], "size": sizes}
    )
    balanced_shard_rows = (
        math.ceil(num_vectors / math.ceil(num_vectors / shard_rows))
        if num_vectors
        else shard_rows
    )
    sharded = entries.join(
        broadcast(vectors.sparkSession.createDataFrame(cell_ranges)), "cell"
    ).select(
        *entries.columns,
        expr(f"(start + pmod(xxhash64(vec_id), size)) DIV {balanced_shard_rows}").alias(
            "shard"
        ),
    )
    return MultiIndex(quantizer, cell_sizes, balanced_shard_rows, sharded)


def save_index(index: MultiIndex, path: str) -> None:
    """Save the entries and cell metadata to a new directory for reuse across applications."""
    index.entries.write.parquet(f"{path}/entries")
    layout = {"cell_sizes": index.cell_sizes, "shard_rows": index.shard_rows}
    write_arrays(
        index.entries.sparkSession, f"{path}/cells", vars(index.quantizer) | layout
    )


def load_index(spark: SparkSession, path: str) -> MultiIndex:
    """Load an index written by :func:`save_index`. Entries are read lazily from ``path``."""
    arrays = read_arrays(spark, f"{path}/cells")
    quantizer = Quantizer(arrays["first"], arrays["second"])
    entries = spark.read.parquet(f"{path}/entries")
    return MultiIndex(
        quantizer, arrays["cell_sizes"], arrays["shard_rows"].item(), entries
    )


def calibrate(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    sample_queries: int = 200,
) -> int:
    """Estimate the number of candidates per query needed to reach the target ``recall`` at ``k``.

    Ground truth is computed by brute force on a sample of ``sample_queries`` queries.
    """
    sample = sample_by_hash(queries, "vec_id", sample_queries).toArrow()
    if not sample.num_rows:
        return 1
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = _to_matrix(sample["vector"])

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _Shard([batch]).nearest(query_ids, query_vectors, None, k)

    ground_truth = _top_k_matches(
        index.entries.mapInArrow(find_exact_neighbours, _MATCH_SCHEMA), k
    ).toArrow()
    required_candidates = []
    for query_id, query in zip(query_ids, query_vectors, strict=True):
        distances = np.add.outer(*index.quantizer.distances(query)).ravel()
        order = np.argsort(distances)
        cells = ground_truth["cell"].to_numpy()[
            ground_truth["query_id"].to_numpy() == query_id
        ]
        cell_ranks = np.searchsorted(distances[order], distances[cells], side="right")
        required_candidates.extend(
            lengths_to_offsets(index.cell_sizes[order])[cell_ranks - 1] + 1
        )
    return int(np.quantile(required_candidates or [1], recall, method="higher"))


def search(
    index: MultiIndex, queries: DataFrame, k: int, num_candidates: int
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the format returned by :func:`get_valid_vectors`. Each query scans at least
    ``num_candidates`` entries, and never fewer than needed to return ``k``. The entry with the
    query's own id is excluded, and ties are broken by ascending id.
    """
    quantizer = index.quantizer
    cell_sizes = index.cell_sizes
    shard_rows = index.shard_rows
    min_candidates = max(num_candidates, k + 1)

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = cell_sizes.tolist()
        cell_offsets = lengths_to_offsets(cell_sizes)
        for block in _iter_blocks(batches):
            query_indices, shard_ids, cell_lists = [], [], []
            for query_index, query in enumerate(_to_matrix(block["vector"])):
                cells = _select_probe_cells(
                    quantizer.walk(query), sizes, min_candidates
                )
                for shard_id, shard_cells in _group_by_shard(
                    cells, cell_offsets, shard_rows
                ):
                    query_indices.append(query_index)
                    shard_ids.append(shard_id)
                    cell_lists.append(shard_cells)
            probes = block.take(pa.array(query_indices, pa.int64()))
            probes = probes.append_column("shard", pa.array(shard_ids, pa.int64()))
            yield probes.append_column(
                "cells", pa.array(cell_lists, pa.list_(pa.int64()))
            )

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard_id = None
        entry_batches = []
        shard = None
        for shard_id, is_probe, batch in _iter_shard_runs(batches):
            if shard_id != current_shard_id:
                current_shard_id = shard_id
                entry_batches = []
                shard = None
            if not is_probe:
                entry_batches.append(batch)
            elif entry_batches:
                shard = shard or _Shard(entry_batches)
                for block in _iter_blocks([batch]):
                    ids = block["vec_id"].to_numpy()
                    vectors = _to_matrix(block["vector"])
                    yield shard.nearest(ids, vectors, block["cells"], k)

    probes = queries.select("vec_id", "vector").mapInArrow(
        build_probes, "vec_id long, vector array<double>, shard long, cells array<long>"
    )
    matches = (
        index.entries.unionByName(probes, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", col("cells").isNotNull())
        .mapInArrow(rerank, _MATCH_SCHEMA)
    )
    return _top_k_matches(matches, k).select("query_id", "rank", "vec_id", "score")


class _Shard:
    """A bounded in-memory set of index entries, sorted by id."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        entries = pa.Table.from_batches(batches).sort_by("vec_id")
        self._ids = entries["vec_id"].to_numpy()
        self._cells = entries["cell"].to_numpy()
        self._vectors = _to_matrix(entries["vector"])
        self._in_cell = dict(_group(self._cells, np.arange(len(self._ids))))

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        cells: pa.ListArray | None,
        k: int,
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` entries in its ``cells``, or in all cells if ``None``."""
        if cells is None:
            scores = _inner_products(queries, self._vectors)
        else:
            scores = np.full((len(queries), len(self._ids)), -np.inf)
            probe_query_rows = np.repeat(
                np.arange(len(queries)), cells.value_lengths().to_numpy()
            )
            for cell, query_rows in _group(
                cells.flatten().to_numpy(), probe_query_rows
            ):
                if (entry_rows := self._in_cell.get(cell)) is not None:
                    products = _inner_products(
                        queries[query_rows], self._vectors[entry_rows]
                    )
                    scores[np.ix_(query_rows, entry_rows)] = products
        scores[query_ids[:, None] == self._ids] = -np.inf

        kth_index = max(len(self._ids) - k, 0)
        threshold = np.partition(scores, kth_index, axis=1)[:, [kth_index]]
        is_above = scores > threshold
        is_tied = (scores == threshold) & (threshold > -np.inf)
        remaining_slots = k - is_above.sum(axis=1, keepdims=True)
        query_indices, entry_indices = np.nonzero(
            is_above | is_tied & (is_tied.cumsum(1, np.int32) <= remaining_slots)
        )
        return pa.record_batch(
            {
                "query_id": query_ids[query_indices],
                "vec_id": self._ids[entry_indices],
                "cell": self._cells[entry_indices],
                "score": scores[query_indices, entry_indices],
            }
        )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products. Unlike matmul, rounding is position-independent so duplicates tie."""
    return np.einsum("qd,ed->qe", queries, vectors)


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            yield batch.slice(start, _BLOCK_ROWS)


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Yield ``(shard_id, is_probe, batch)`` for each run of one shard's entries or probes."""
    for batch in batches:
        run_keys = 2 * batch["shard"].to_numpy() + batch["cells"].is_valid().to_numpy(
            False
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(run_keys, prepend=-1)), len(run_keys)]
        ):
            yield *divmod(run_keys[start], 2), batch.slice(start, end - start)


def _group(keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    return zip(
        unique_keys.tolist(), np.split(values[order], group_starts)[1:], strict=True
    )


def _select_probe_cells(
    ordered_cells: Iterator[int], cell_sizes: list[int], candidates_needed: int
) -> np.ndarray:
    cells = []
    for cell in ordered_cells:
        if cell_sizes[cell]:
            cells.append(cell)
            candidates_needed -= cell_sizes[cell]
            if candidates_needed <= 0:
                break
    return np.array(cells, np.int64)


def _group_by_shard(
    cells: np.ndarray, cell_offsets: np.ndarray, shard_rows: int
) -> Iterator[tuple[int, np.ndarray]]:
    first_shards = cell_offsets[cells] // shard_rows
    shard_counts = (cell_offsets[cells + 1] - 1) // shard_rows - first_shards + 1
    return _group(
        run_positions(first_shards, shard_counts), np.repeat(cells, shard_counts)
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on deduplicated points, so a repeated point gets only one centroid."""
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:num_centroids]
    for _ in range(_KMEANS_STEPS):
        for cluster_id, members in _group(
            _nearest_centroids(points, centroids), points
        ):
            centroids[cluster_id] = members.mean(axis=0)
    return centroids
