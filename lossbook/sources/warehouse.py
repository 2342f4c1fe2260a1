"""Named catalog tables that jobs write, merge into and read."""

import atexit
import json
import secrets
from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.functions import bool_or, equal_null, lit, struct
from pyspark.sql.types import StructType

from lossbook.operators.screening import split_by_bloom_filter
from lossbook.sources.filesystem import OwnedFolder, SharedPath
from lossbook.sources.scratch import materialize, scratch_path

# A staged merge contains all rows of the affected partitions and a list of those left empty.
_ROWS = "rows"
_EMPTIED_PARTITIONS_FILE = "emptied_partitions.json"

# With small files, Spark assigns fewer rows per task, so tasks can sort without spilling.
_STAGED_FILE_ROWS = 50_000

# Merge markers: _READY means staging is complete; _SETTLED means applied or superseded.
_READY = "_READY"
_SETTLED = "_SETTLED"

_ATTEMPT_ID = "mapreduce.job.application.attempt.id"

# Plain file formats, whose partitions must be registered in the catalog explicitly.
_FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")


@dataclass(frozen=True)
class Table:
    """A table's name and storage layout.

    A partitioned table needs a declared schema, since it has no files while it is empty.
    ``rebalance`` shuffles each partition's rows into evenly sized files on write, which is
    unnecessary for tables written one partition at a time. ``fixed_format`` overrides the
    warehouse format for tables that also receive files from non-Spark writers.
    """

    name: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    rebalance: bool = True
    fixed_format: str | None = None


class Warehouse:
    """The tables of one catalog namespace, each in its own directory under ``location``.

    Tables persist across sessions even without a metastore: a table missing from the catalog is
    re-registered from its directory. Concurrent writes to the same table are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace: str,
        table_format: str = "parquet",
    ) -> None:
        if not namespace.isidentifier():
            raise ValueError(f"Not a valid namespace: {namespace!r}")
        self.spark = spark
        self.location = SharedPath(spark, location)
        self.namespace = namespace
        self.table_format = table_format
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION :location",
            {"location": str(self.location)},
        )
        catalog_path = SharedPath(
            spark, unquote(spark.catalog.getDatabase(namespace).locationUri)
        )
        if str(catalog_path) != str(self.location):
            raise ValueError(
                f"The namespace {namespace} belongs to {catalog_path}; choose another one"
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that is dropped when the application exits."""
        warehouse = cls(
            spark, scratch_path(spark, "warehouse"), f"lossbook_{uuid4().hex}"
        )
        atexit.register(warehouse._leave_the_catalog)
        return warehouse

    def full_name(self, table: Table) -> str:
        """Return the table's quoted, namespace-qualified SQL name."""
        return f"`{self.namespace}`.`{table.name}`"

    def path(self, name: str) -> str:
        """Return the directory of a table or other named output."""
        return f"{self.location}/{name}"

    def has(self, table: Table) -> bool:
        """Return whether the table exists in storage, from this session or an earlier one."""
        return (self.location / table.name).exists()

    def written_at(self, table: Table) -> int | None:
        """Return the storage timestamp of the last successful write in milliseconds, if any."""
        marker = self.location / f"{table.name}/_SUCCESS"
        return marker.changed_at() if marker.exists() else None

    def stored_schema(self, table: Table) -> StructType:
        """Return the stored schema, falling back to the declared one if there are no files."""
        if self.spark.catalog.tableExists(self.full_name(table)):
            return self.spark.table(self.full_name(table)).schema
        try:
            return self.spark.read.load(
                self.path(table.name), self._format(table)
            ).schema
        except AnalysisException:
            return table.schema

    def read(self, table: Table) -> DataFrame:
        """Read the table through the catalog, with its columns in declared order."""
        if not self.spark.catalog.tableExists(self.full_name(table)):
            self._register(table)
        df = self.spark.table(self.full_name(table))
        return df.selectExpr(*table.schema.names) if table.schema else df

    def refresh(self, table: Table) -> DataFrame:
        """Refresh and read the table, picking up files written directly to its directory."""
        name = self.full_name(table)
        if self.spark.catalog.tableExists(name):
            if table.partition_by and self._format(table) in _FILE_FORMATS:
                self.spark.catalog.recoverPartitions(name)
            self.spark.catalog.refreshTable(name)
        return self.read(table)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df``, which must not read from that table."""
        for staging_dir in self._unsettled_merges(table):
            (staging_dir / _SETTLED).touch()
        writer = self._writer(table, df).mode("overwrite")
        writer.saveAsTable(
            self.full_name(table),
            path=self.path(table.name),
            partitionOverwriteMode="static",
        )
        return self.read(table)

    def clear(self, table: Table) -> DataFrame:
        """Create an empty table, replacing any existing one. Requires a declared schema."""
        null_columns = [lit(None).alias(name) for name in table.schema.names]
        return self.replace(table, self.spark.range(0).select(*null_columns))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table, creating the table if it does not exist."""
        if not self.has(table):
            return self.replace(table, df)
        # With the default attempt id, this write would also commit files left by a killed write.
        writer = self._writer(table, df).option(_ATTEMPT_ID, secrets.randbits(31))
        writer.save(self.path(table.name), mode="append")
        return self.refresh(table)

    def insert_missing(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        *,
        among: Column | None = None,
    ) -> DataFrame:
        """Append and return the rows with new keys. Idempotent as long as the keys are non-null.

        ``among`` is a predicate used to prune the stored rows; all incoming keys must satisfy it.
        """
        if self.has(table):
            target = self.read_for_update(table)
            if among is not None:
                target = target.filter(among)
            df = df.join(target, list(keys), "anti").select(df.columns)
        new_rows = materialize(df)
        self.append(table, new_rows)
        return new_rows

    def replace_partitions(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = self._writer(table, df).mode("overwrite")
        writer.save(self.path(table.name), partitionOverwriteMode="dynamic")
        return self.refresh(table)

    def read_for_update(self, table: Table) -> DataFrame:
        """Recover any merge interrupted in an earlier run, then read the table."""
        for staging_dir in self._unsettled_merges(table):
            self._apply_staged(table, staging_dir)
        return self.read(table)

    def merge(
        self,
        table: Table,
        key: str,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert the rows in ``upserts`` by ``key`` and delete the keys in ``deletes``.

        Returns the changed keys that already existed in the table. Only affected partitions are
        rewritten. Their new content is staged before the overwrite, so an interruption at any
        point loses no data. The key must be unique in both the table and the changes, and is
        matched with null-safe equality. The changes are read more than once, so they should be
        materialized. Unaffected rows are copied without a shuffle.
        """
        if not table.partition_by or self._format(table) not in _FILE_FORMATS:
            raise ValueError(
                f"Only partitioned plain files can be merged into, not {table.name}"
            )
        target = self.read_for_update(table)
        keys = (
            upserts.select(key)
            if deletes is None
            else upserts.select(key).union(deletes)
        )
        changed_keys = keys.toDF("_key")
        key_matches = equal_null(key, "_key")
        matched = materialize(
            target.select(key, *table.partition_by).join(
                changed_keys, key_matches, "semi"
            )
        )
        partition = struct(*table.partition_by).alias("partition")
        affected_partitions = (
            matched.select(partition, lit(False).alias("gains"))
            .union(upserts.select(partition, lit(True)))
            .groupBy("partition")
            .agg(bool_or("gains").alias("gains"))
            .collect()
        )
        if affected_partitions:
            staging_dir = OwnedFolder(
                self.spark, f"{self._staging_area(table)}/{uuid4().hex}"
            )
            to_rewrite = target.filter(
                partition_filter(table, [row.partition for row in affected_partitions])
            )
            candidates, unchanged = split_by_bloom_filter(to_rewrite, matched, key)
            false_positives = candidates.join(changed_keys, key_matches, "anti")
            to_rebalance = (
                upserts.select(*target.columns)
                .to(table.schema)
                .unionByName(false_positives)
            )
            merged = (
                _rebalance(table, to_rebalance).unionByName(unchanged).to(table.schema)
            )
            writer = merged.write.option("maxRecordsPerFile", _STAGED_FILE_ROWS)
            writer.parquet(f"{staging_dir}/{_ROWS}")
            emptied_partitions = {
                row.partition for row in affected_partitions if not row.gains
            }
            if emptied_partitions:
                non_empty = (
                    self._staged_rows(table, staging_dir)
                    .select(partition)
                    .distinct()
                    .collect()
                )
                emptied_partitions -= {row.partition for row in non_empty}
            manifest = json.dumps(
                [values.asDict() for values in emptied_partitions], default=str
            )
            (staging_dir / _EMPTIED_PARTITIONS_FILE).write_text(manifest)
            ready_marker = OwnedFolder(self.spark, f"{staging_dir}/{_READY}")

            self._apply_staged(table, staging_dir)
            ready_marker.remove()
            staging_dir.remove()
        return matched.select(key)

    def _apply_staged(self, table: Table, staging_dir: SharedPath) -> None:
        """Overwrite the affected partitions with their staged content. Idempotent."""
        df = self._staged_rows(table, staging_dir)
        # Skip the rebalance: staged rows are already clustered by partition.
        self.replace_partitions(replace(table, rebalance=False), df)
        spec = ", ".join(f"{column} = :{column}" for column in table.partition_by)
        for partition in json.loads(
            (staging_dir / _EMPTIED_PARTITIONS_FILE).read_text()
        ):
            self.spark.sql(
                f"INSERT OVERWRITE {self.full_name(table)} PARTITION ({spec}) TABLE {{none}}",
                partition,
                none=df.drop(*table.partition_by).limit(0),
            )
        (staging_dir / _SETTLED).touch()
        self.refresh(table)

    def _staged_rows(self, table: Table, staging_dir: SharedPath) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(f"{staging_dir}/{_ROWS}")

    def _staging_area(self, table: Table) -> SharedPath:
        return self.location / f"_merges/{table.name}"

    def _unsettled_merges(self, table: Table) -> list[SharedPath]:
        return [
            staging_dir
            for staging_dir in self._staging_area(table).children()
            if not (staging_dir / _SETTLED).exists() and (staging_dir / _READY).exists()
        ]

    def _format(self, table: Table) -> str:
        return table.fixed_format or self.table_format

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        if table.schema:
            df = df.selectExpr(*table.schema.names).to(table.schema)
        writer = _rebalance(table, df).write.format(self._format(table))
        return writer.partitionBy(*table.partition_by) if table.partition_by else writer

    def _leave_the_catalog(self) -> None:
        """Drop the temporary namespace from the metastore, unless the session has been stopped."""
        if SparkSession.getActiveSession() is self.spark:
            self.spark.sql(f"DROP NAMESPACE IF EXISTS `{self.namespace}` CASCADE")

    def _register(self, table: Table) -> None:
        if not self.has(table):
            raise FileNotFoundError(
                f"There is no table {table.name} in {self.location}"
            )
        columns = f"({table.schema.toDDL()})" if table.schema else ""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.full_name(table)} {columns} USING {self._format(table)} {partition_clause}"
            " LOCATION :location",
            {"location": self.path(table.name)},
        )
        self.refresh(table)


def _rebalance(table: Table, df: DataFrame) -> DataFrame:
    if table.partition_by and table.rebalance:
        return df.hint("rebalance", *table.partition_by)
    return df


def partition_filter(table: Table, partitions: list[Row]) -> Column:
    """Build a predicate on partition columns only, so that Spark can prune partitions."""
    partition_type = StructType([table.schema[column] for column in table.partition_by])
    literals = [
        struct(*map(lit, partition)).cast(partition_type) for partition in partitions
    ]
    return struct(*table.partition_by).isin(literals)
