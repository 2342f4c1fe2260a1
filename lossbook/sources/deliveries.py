"""Ingest small files delivered by desks as one row per file, and parse their CSV records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    posexplode,
    size,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)

from lossbook.functions.dates import start_of_epoch
from lossbook.operators.lookup import join_materialized
from lossbook.operators.ordered import row_number, scan_in_order
from lossbook.sources import csv_syntax
from lossbook.sources.filesystem import SharedPath
from lossbook.sources.scratch import materialize

# Spark's readers skip files with these name prefixes.
_HIDDEN_FILE_PATTERN = r"\A[_.]"

# Success markers and checksum files that Hadoop writes alongside its output.
_METADATA_FILE_PATTERN = r"\A(_SUCCESS|\..*\.crc)\z"


def read_delivered_files(
    spark: SparkSession, directory: str, id_column: str
) -> DataFrame:
    """Read a directory as one row per file, including empty files, numbered in name order.

    The other columns are ``file_name``, ``delivered_at`` (UTC modification time) and ``content``.
    Spark cannot open a file whose name starts with ``_`` or ``.``; its content is null so that
    jobs can report it as unread.
    """
    file_names = SharedPath(spark, directory).listing().select(_file_name(col("path")))
    data_files = file_names.filter(~col("file_name").rlike(_METADATA_FILE_PATTERN))
    numbered = materialize(
        scan_in_order(data_files, [], ["file_name"], **{id_column: row_number()})
    )

    mtime_micros = unix_micros("modificationTime")
    contents = (
        spark.read.format("binaryFile")
        .load(directory)
        .select(
            _file_name(col("path")),
            timestamp_add("MICROSECOND", mtime_micros, start_of_epoch()).alias(
                "delivered_at"
            ),
            col("content").cast("string"),
        )
    )
    skipped_files = numbered.join(
        contents.select("file_name"), "file_name", "anti"
    ).withColumn("content", when(~col("file_name").rlike(_HIDDEN_FILE_PATTERN), ""))
    return (
        join_materialized(contents, numbered, ["file_name"], "inner")
        .unionByName(skipped_files, allowMissingColumns=True)
        .select(id_column, "file_name", "delivered_at", "content")
    )


def parse_export_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` into records with the export columns as strings.

    The file's other columns are preserved. ``record_no`` numbers the records after the header. A
    record with a ``problem`` (an unclosed quote or extra fields) has null export columns.
    """
    metadata_columns = [name for name in files.columns if name != "content"]
    records = (
        files.select(
            *metadata_columns, csv_syntax.split_records(col("content")).alias("records")
        )
        .withColumn("names", csv_syntax.parse_header(get("records", 0)))
        .withColumns(csv_syntax.header_layout(col("names")))
        .select(
            *metadata_columns,
            "places",
            "width",
            posexplode(F.slice("records", 2, size("records"))).alias("index", "record"),
        )
    )
    return csv_syntax.parse_export_records(
        records, [*metadata_columns, (col("index") + 1).alias("record_no")]
    )


def _file_name(path: Column) -> Column:
    return substring_index(path, "/", -1).alias("file_name")
