"""A merge-on-read table with one row per key, updated by writing each batch's changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from lossbook.operators.dedupe import first_per_key
from lossbook.operators.lookup import join_lookup, join_materialized
from lossbook.sources.filesystem import OwnedFolder
from lossbook.sources.warehouse import Warehouse

_BATCH_COLUMN = "_batch"
_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as one directory of changes per batch and deduplicated by key on read.

    A key's current version is the row that sorts first by the ``prefer`` columns, with ties going
    to the latest batch. If that row fails the SQL predicate ``live_if``, it acts as a tombstone.
    A full snapshot is written every ``snapshot_every`` batches, so readers can skip older ones.
    A replayed batch overwrites its own directory. A running stream deletes the directories it
    created once they are two snapshots old.
    """

    name: str
    schema: str
    keys: Sequence[str]
    prefer: Sequence[str] = ()
    live_if: str = "true"
    snapshot_every: int = 100
    _own_folders: dict[str, OwnedFolder] = field(
        default_factory=dict, init=False, compare=False
    )

    def write(self, warehouse: Warehouse, changes: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, at most one per key. Call for every batch, even if empty."""
        previous = self._entries(warehouse, self._batches(warehouse, before=batch_id))
        df = changes.withColumn(_BATCH_COLUMN, lit(batch_id)).to(previous.schema)
        if batch_id % self.snapshot_every == 0:
            df = (
                self._winners(previous.union(df))
                if batch_id
                else df.filter(self.live_if)
            )
        batch_dir = warehouse.location / f"{self.name}/{batch_id}"
        if not batch_dir.exists():
            self._own_folders[str(batch_dir)] = OwnedFolder(
                warehouse.spark, str(batch_dir)
            )
        df.write.parquet(str(batch_dir), mode="overwrite")
        (batch_dir / _COMPLETE).touch()
        # Retain the previous snapshot for readers that started before the latest one.
        expired_path = warehouse.path(
            f"{self.name}/{batch_id - 2 * self.snapshot_every - 1}"
        )
        if expired_path in self._own_folders:
            self._own_folders.pop(expired_path).remove()

    def read(self, warehouse: Warehouse, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to the batch id ``before``."""
        batch_ids = self._batches(warehouse, before)
        versions = self._entries(warehouse, batch_ids)
        return (self._winners(versions) if len(batch_ids) > 1 else versions).drop(
            _BATCH_COLUMN
        )

    def find(self, warehouse: Warehouse, lookup: DataFrame, before: int) -> DataFrame:
        """Return the rows that match the materialized ``lookup`` table on all of its columns.

        Scans the whole table, but only deduplicates keys with at least one matching version.
        """
        versions = self._entries(warehouse, self._batches(warehouse, before))

        def filter_by_lookup(df: DataFrame) -> DataFrame:
            return join_materialized(
                df, lookup, lookup.columns, "semi", match_nulls=True
            )

        candidate_keys = filter_by_lookup(versions).select(*self.keys).distinct()
        candidates = join_lookup(
            versions, candidate_keys, self.keys, "semi", match_nulls=True
        )
        return filter_by_lookup(self._winners(candidates)).drop(_BATCH_COLUMN)

    def _winners(self, versions: DataFrame) -> DataFrame:
        return first_per_key(
            versions, self.keys, [*self.prefer, desc(_BATCH_COLUMN)]
        ).filter(self.live_if)

    def _entries(self, warehouse: Warehouse, batch_ids: range) -> DataFrame:
        paths = [warehouse.path(f"{self.name}/{batch_id}") for batch_id in batch_ids]
        return warehouse.spark.read.schema(
            f"{self.schema}, {_BATCH_COLUMN} bigint"
        ).parquet(*paths)

    def _batches(self, warehouse: Warehouse, before: int | None) -> range:
        """Return the ids of the latest snapshot batch and the batches after it."""
        end = self._next_batch(warehouse) if before is None else before
        return range(max(end - 1, 0) // self.snapshot_every * self.snapshot_every, end)

    def _next_batch(self, warehouse: Warehouse) -> int:
        batch_dirs = (warehouse.location / self.name).children()
        newest_first = sorted(
            batch_dirs, key=lambda batch_dir: int(batch_dir.name), reverse=True
        )
        committed = (
            batch_dir for batch_dir in newest_first if (batch_dir / _COMPLETE).exists()
        )
        return next((int(batch_dir.name) + 1 for batch_dir in committed), 0)
