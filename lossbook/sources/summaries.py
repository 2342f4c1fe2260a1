"""Incremental refresh of summary tables from the changed partitions of a source table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, struct, unix_millis

from lossbook.sources.scratch import materialize
from lossbook.sources.warehouse import Table, Warehouse, partition_filter


def refresh_summary(
    warehouse: Warehouse,
    summary: Table,
    source: Table,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Refresh ``summary`` using ``summarize``, which must group by the source's partition columns.

    Only partitions with a file at least as recent as the summary are recomputed. Staleness is
    detected from file modification times, so no change is missed if a job stops between a write
    and its refresh.
    """
    df = warehouse.read_for_update(source)
    refreshed_at = warehouse.written_at(summary)
    if refreshed_at is None:
        return warehouse.replace(summary, summarize(df))
    is_modified = unix_millis("_metadata.file_modification_time") >= refreshed_at
    partitions = (
        df.groupBy(struct(*source.partition_by).alias("partition"))
        .agg(bool_or(is_modified).alias("has_changed"))
        .collect()
    )
    changed_filter, unchanged_filter = (
        partition_filter(
            source, [row.partition for row in partitions if row.has_changed == flag]
        )
        for flag in (True, False)
    )
    unchanged_summary = warehouse.read(summary).filter(unchanged_filter)
    refreshed = materialize(
        summarize(df.filter(changed_filter)).unionByName(unchanged_summary)
    )
    return warehouse.replace(summary, refreshed)
