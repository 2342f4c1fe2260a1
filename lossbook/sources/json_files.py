"""Parse JSON batches of free-text reports, and read and write JSON Lines records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, posexplode, when
from pyspark.sql.types import StructType

# Write nulls so that every record has every key, and keep microsecond precision in timestamps.
JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Validate by regex, as from_json coerces numbers and objects to strings and ignores trailing text.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = rf'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}})*+"{_WHITESPACE_PATTERN}'
_STRING_ARRAY_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}(?:,{_WHITESPACE_PATTERN}{_STRING_PATTERN})*+)?+\]{_WHITESPACE_PATTERN}\z"


def is_report_batch(content: Column) -> Column:
    """Return whether ``content`` is exactly one JSON array of strings. The result is never null."""
    return content.isNotNull() & content.rlike(_STRING_ARRAY_PATTERN)


def explode_report_batches(batches: DataFrame) -> DataFrame:
    """Explode valid batches into rows of ``batch_id``, ``report_no`` and ``incident_text``."""
    texts = when(is_report_batch(col("content")), from_json("content", "array<string>"))
    reports = batches.select(
        "batch_id", posexplode(texts).alias("report_no", "incident_text")
    )
    return reports.withColumn("report_no", col("report_no") + 1)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON Lines output at ``path`` and return a DataFrame that reads it back."""
    df.write.options(**JSON_OPTIONS).json(path, mode="overwrite")
    return read_json(df.sparkSession, path, df.schema)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines written with ``JSON_OPTIONS``."""
    return spark.read.options(**JSON_OPTIONS).json(path, schema, mode="FAILFAST")
