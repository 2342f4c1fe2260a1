"""Helpers to read streams and start queries, with checkpoints stored next to the output tables."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lossbook.schemas import INPUT_SCHEMAS
from lossbook.sources.json_files import JSON_OPTIONS
from lossbook.sources.warehouse import Table, Warehouse
from lossbook.streaming.keyed_table import KeyedTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# State grows with the number of keys, so store it on disk in RocksDB with changelog checkpointing.
_STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the input table ``name`` from a data directory as a Parquet file stream."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    # Use a glob pattern so that the streaming source accepts a single file as well as a directory.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that write to one warehouse and resume from their checkpoints.

    With a trigger ``interval`` such as ``"1 minute"``, queries run until stopped. Without one,
    they process all available data and then terminate.
    """

    warehouse: Warehouse
    interval: str | None = None

    def append_to_table(self, df: DataFrame, table: Table) -> StreamingQuery:
        """Append each row to a warehouse table exactly once."""
        writer = df.select(*table.schema.names).writeStream.format(
            self.warehouse.table_format
        )
        return self._start(
            table.name, writer.option("path", self.warehouse.path(table.name))
        )

    def append_to_json(self, df: DataFrame, dir_name: str) -> StreamingQuery:
        """Append each row to a directory of JSON Lines files exactly once."""
        writer = df.writeStream.format("json").options(**JSON_OPTIONS)
        return self._start(
            dir_name, writer.option("path", self.warehouse.path(dir_name))
        )

    def update_table(self, aggregate: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert a streaming aggregate into a keyed table with the same keys."""
        write_batch = partial(table.write, self.warehouse)
        return self.for_each_batch(aggregate, table.name, "update", write_batch)

    def for_each_batch(
        self,
        df: DataFrame,
        name: str,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``write_batch`` with each batch and its id. A restart may replay the last batch."""
        return self._start(
            name, df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = self.warehouse.path(f"_checkpoints/{name}")
        with _temporary_conf_defaults(self.warehouse.spark, _STATE_DEFAULTS):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query inherits them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
