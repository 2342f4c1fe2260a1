"""Cluster near-duplicate documents with MinHash LSH, without generating all pairs in a bucket.

1. Exact duplicates collapse into one node, whose signature is split into bands used as bucket keys.
2. Every node that shares a bucket is compared with one *hub*, the best-connected node in its
   buckets. This resolves a cluster of near-identical texts of any size in linear time.
3. Buckets whose nodes are not yet all connected are resolved exactly. Their nodes are split into
   bounded-size blocks, and each pair of blocks in such a bucket forms a *tile* for one task.
4. Connected components are computed from the verified edges.

Only the texts of nodes that share a bucket are materialized and sent to tiles; if there are too
many such nodes to broadcast, selecting them takes one shuffle of the corpus. A tile returns fewer
edges than it has nodes. Cost is quadratic only among texts that are all similar to each other but
below the similarity threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from lossbook.llm.columns import (
    ROW_STRUCT_COLUMN,
    pack_row_struct,
    unpack_row_struct,
    sanitized_text,
)
from lossbook.llm.components import star_components
from lossbook.llm.memory import release_memory
from lossbook.llm.minhash import MinHash
from lossbook.llm.words import SLICE_BYTES, text_slices
from lossbook.operators.dedupe import deduplicate_by_key, first_per_key
from lossbook.operators.lookup import join_lookup, join_materialized
from lossbook.sources.scratch import materialize, materialize_result

BLOCK_TEXTS = 1_000

# When sizing blocks, a long text counts as one text per this many shingles.
_SHINGLES_PER_TEXT = 500
_HASH_BYTES = 4


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's id. Texts are ASCII-lowercased and split on ASCII whitespace; a text shorter
    than a shingle produces a single shingle. Null or blank texts never match. Rows are matched on
    text only, so duplicate ids do not connect them, and null ids sort last.
    """
    signatures = _compute_signatures(documents, minhash)
    clusters = materialize_result(
        documents.sparkSession,
        lambda: _cluster_texts(documents, signatures, minhash, block_texts),
    )
    component_id = coalesce("component_id", "doc_id")
    return join_materialized(signatures.drop("signature"), clusters, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Keep one row per cluster found by :func:`find_near_duplicates`, with columns unchanged."""
    clusters = materialize_result(
        documents.sparkSession,
        lambda: _cluster_texts(
            documents, _compute_signatures(documents, minhash), minhash, block_texts
        ),
    )
    # Both branches reuse one shuffle as long as Spark derives no branch-specific filter or join
    # key, which it would do for a plain equality on digests or ids.
    rows = join_materialized(
        pack_row_struct(documents, digest=_digest()),
        clusters,
        ["digest"],
        match_nulls=True,
    )
    min_id = col("component_id")
    is_unique = col("component").isNull()
    has_min_id = coalesce(col(ROW_STRUCT_COLUMN)["doc_id"] == min_id, min_id.isNull())
    unique = rows.filter(is_unique)
    canonical = rows.filter(~is_unique & has_min_id)
    return unpack_row_struct(unique).union(
        unpack_row_struct(first_per_key(canonical, ["component"], ["digest"]))
    )


def _digest() -> Column:
    return unhex(substring(sha2(sanitized_text(), 256), 1, 32))


def _compute_signatures(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Materialize each row's ``doc_id``, ``digest``, ``n_shingles`` and MinHash ``signature``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            signatures = [
                row.tobytes() for row in minhash.signatures(shingles, offsets)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "n_shingles": np.diff(offsets),
                    "signature": signatures,
                }
            )

    df = documents.select(
        col("doc_id").cast("long"), _digest().alias("digest"), sanitized_text()
    )
    return materialize(
        df.mapInArrow(
            hash_batches,
            "doc_id long, digest binary, n_shingles long, signature binary",
        )
    )


def _cluster_texts(
    documents: DataFrame, signatures: DataFrame, minhash: MinHash, block_texts: int
) -> DataFrame:
    """Return ``digest``, ``component`` and ``component_id`` for texts with (near) duplicates."""
    nodes = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = _shared_buckets(nodes, minhash)
    candidates = materialize(
        join_lookup(
            nodes.select("node", "digest", "n_shingles"),
            _select_hubs(members),
            ["node"],
            "inner",
        )
    )
    all_texts = documents.select(_digest().alias("digest"), sanitized_text())
    matched = join_materialized(
        all_texts, candidates.select("digest", "node"), ["digest"], "inner"
    )
    texts = materialize(deduplicate_by_key(matched.select("node", "text"), "node"))

    hub_edges = _confirm(_build_hub_tiles(candidates, block_texts), texts, minhash)
    labelled = materialize(
        join_materialized(candidates, hub_edges, ["node"]).selectExpr(
            "node", "n_shingles", "hub", "coalesce(target, node) AS label"
        )
    )
    bucket_tiles = _build_unresolved_bucket_tiles(
        members, labelled, nodes, minhash, block_texts
    )
    components = star_components(
        hub_edges.union(_confirm(bucket_tiles, texts, minhash))
    )

    clustered = materialize(
        join_lookup(
            nodes.select("node", "digest", "first_id", "copies"), components, ["node"]
        )
        .filter("component IS NOT NULL OR copies > 1")
        .selectExpr("digest", "first_id", "coalesce(component, node) AS component")
    )
    component_ids = clustered.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(clustered.drop("first_id"), component_ids, ["component"])


def _explode_signature_bands(n_bands: int, hashes_per_band: int) -> Column:
    """Explode ``signature`` into one row per band, holding a hash of its index and contents."""
    band_bytes = hashes_per_band * _HASH_BYTES

    def hash_band(band: Column) -> Column:
        return xxhash64(band, substring("signature", band * band_bytes + 1, band_bytes))

    return explode(transform(sequence(lit(0), lit(n_bands - 1)), hash_band))


def _shared_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Materialize ``node``, ``bucket`` and its node ``count`` for buckets with multiple nodes."""
    bucket = _explode_signature_bands(minhash.bands, minhash.rows_per_band).alias(
        "bucket"
    )
    members = nodes.select("node", bucket)
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    return materialize(join_lookup(members, shared_buckets, ["bucket"], "inner"))


def _select_hubs(members: DataFrame) -> DataFrame:
    """Select each ``node``'s ``hub``: the node in its buckets with the largest bucket size sum."""
    degrees = members.groupBy("node").agg(F.sum("count").alias("company"))
    bucket_hubs = (
        join_lookup(members, degrees, ["node"])
        .groupBy("bucket")
        .agg(F.max(struct("company", "node")).alias("best"))
    )
    hub = F.max("best")["node"].alias("hub")
    return join_lookup(members, bucket_hubs, ["bucket"]).groupBy("node").agg(hub)


def _assign_blocks(
    nodes: DataFrame, blocking_key: Column, block_texts: int
) -> DataFrame:
    """Add ``block`` by salting each ``blocking_key`` into as few bounded blocks as possible."""
    nodes = nodes.withColumn("kin", blocking_key)
    weighted_count = F.sum(greatest(col("n_shingles") / _SHINGLES_PER_TEXT, lit(1.0)))
    block_counts = nodes.groupBy("kin").agg(
        ceil(weighted_count / block_texts).alias("blocks")
    )
    salt = pmod(xxhash64("node"), coalesce("blocks", lit(1)))
    with_block_counts = join_lookup(nodes, block_counts.filter("blocks > 1"), ["kin"])
    return with_block_counts.withColumn("block", xxhash64("kin", salt))


def _build_hub_tiles(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Build tiles that each compare a hub with one block of the nodes assigned to it."""
    spokes = _assign_blocks(candidates.filter("node != hub"), col("hub"), block_texts)
    return (
        spokes.selectExpr(
            "block AS tile", "stack(2, node, false, hub, true) AS (node, side)"
        )
        .distinct()
        .withColumn("label", col("node"))
    )


def _build_unresolved_bucket_tiles(
    members: DataFrame,
    labelled: DataFrame,
    nodes: DataFrame,
    minhash: MinHash,
    block_texts: int,
) -> DataFrame:
    """Build tiles covering the candidate pairs that share a bucket but not yet a ``label``."""
    members = join_materialized(
        members.drop("count"), labelled.select("node", "label"), ["node"]
    )
    buckets = members.groupBy("bucket").agg(expr("min(label) < max(label) AS is_mixed"))
    unresolved = materialize(
        join_lookup(members, buckets.filter("is_mixed"), ["bucket"], "semi")
    )
    pending = join_lookup(nodes, unresolved.select("node").distinct(), ["node"], "semi")
    candidates = join_lookup(
        labelled, _filter_by_signature_overlap(pending, minhash), ["node"], "semi"
    )
    blocks = _assign_blocks(
        candidates, xxhash64("hub", col("label") == col("hub")), block_texts
    )

    assignments = join_lookup(
        unresolved, blocks.select("node", "kin", "block"), ["node"], "inner"
    )
    return (
        join_lookup(
            assignments, _find_candidate_blocks(assignments), ["bucket", "kin"], "inner"
        )
        .filter(~equal_null("label", "sole_label"))
        .selectExpr(
            "struct(least(block, other) AS low, greatest(block, other) AS high) AS tile",
            "node",
            "block < other AS side",
            "label",
        )
        .distinct()
    )


def _find_candidate_blocks(assignments: DataFrame) -> DataFrame:
    """For each ``bucket`` and blocking key (``kin``), find blocks that may hold a different label.

    This avoids comparing already connected nodes with the many blocks of their own cluster.
    """
    sole_label = when(F.min("label") == F.max("label"), F.min("label"))
    key_labels = assignments.groupBy("bucket", "kin").agg(sole_label.alias("kin_label"))
    blocks = (
        assignments.groupBy("bucket", "block")
        .agg(sole_label)
        .toDF("bucket", "other", "sole_label")
    )
    return join_lookup(blocks, key_labels, ["bucket"]).filter(
        "(kin_label = sole_label) IS NOT TRUE"
    )


def _filter_by_signature_overlap(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep nodes that share enough signature values with all others combined to possibly match one.

    This prunes, in linear time, the buckets of texts that have only a passage in common.
    """
    value_counts = (
        nodes.select(
            "node", _explode_signature_bands(minhash.hashes, 1).alias("minimum")
        )
        .groupBy("minimum")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
    )
    unshared_values = value_counts.filter("holders = 1").select(
        "node", lit(1).alias("private")
    )
    return (
        unshared_values.union(nodes.select("node", lit(0)))
        .groupBy("node")
        .agg((minhash.hashes - F.sum("private")).alias("shared"))
        .filter(col("shared") >= minhash.least_agreement)
    )


def _confirm(seats: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Materialize the verified edges, from ``node`` to ``target``, between the labels in each tile.

    ``seats`` holds the node-to-tile assignments.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        edges = minhash.link_tile(tile)
        if tile.nbytes > SLICE_BYTES:
            release_memory()
        return edges

    tiles = join_lookup(texts, seats, ["node"], "inner")
    return materialize(
        tiles.groupBy("tile").applyInArrow(find_edges, "node long, target long")
    )
