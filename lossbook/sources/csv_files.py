"""Read and write CSV files with headers. Quotes are escaped by doubling; backslashes are literal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, when
from pyspark.sql.types import StructType

from lossbook.functions.parsing import ISO_TIMESTAMP
from lossbook.functions.text import MISSING_MARKERS
from lossbook.operators.lookup import join_lookup, join_materialized
from lossbook.schemas import EXPORT_COLUMNS
from lossbook.sources import csv_syntax
from lossbook.sources.csv_records import read_records
from lossbook.sources.scratch import materialize

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Sentinel that no field contains: only unquoted empty fields become null; "" stays an empty string.
_NO_NULL_TOKEN = "\0"

_DATE_OR_TIMESTAMP_FORMAT = "yyyy-MM-dd[ HH:mm:ss]"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV output at ``path``. Part file names follow the sort order, if any."""
    writer = df.write.options(**_CSV_OPTIONS, timestampNTZFormat=ISO_TIMESTAMP)
    writer.csv(path, mode="overwrite", lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_csv` output losslessly. Fail if a header or value violates ``schema``."""
    reader = spark.read.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        nullValue=_NO_NULL_TOKEN,
        timestampNTZFormat=_DATE_OR_TIMESTAMP_FORMAT,
    )
    return reader.csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def read_raw_csv(
    spark: SparkSession,
    path: str,
    *,
    missing_markers: tuple[str, ...] = MISSING_MARKERS,
) -> DataFrame:
    """Return the rows from :func:`read_export`, raising ``ValueError`` on any malformed record."""
    valid, malformed = read_export(spark, path, missing_markers=missing_markers)
    if first := malformed.orderBy("ingest_seq").first():
        raise ValueError(
            f"{first.problem} in {first.file}, in the record {first.record[:200]!r}"
        )
    return valid


def read_export(
    spark: SparkSession,
    path: str,
    *,
    missing_markers: tuple[str, ...] = MISSING_MARKERS,
) -> tuple[DataFrame, DataFrame]:
    """Return an export's valid rows as strings and its malformed records with their ``problem``.

    Large files are read in parallel. Each file has its own header, with the columns in any order.
    ``ingest_seq`` is a record's starting line number, counted across all files in name order.
    The parsed data is materialized in columnar format because cleaning scans it several times.
    If a record has an unclosed quote, every line from there to the end of the file is malformed.
    """
    records = read_records(spark, path).withColumnRenamed("line_no", "ingest_seq")
    header_lines = records.groupBy("file").agg(F.min("ingest_seq").alias("ingest_seq"))
    layouts = materialize(
        join_lookup(records, header_lines, ["file", "ingest_seq"], "semi")
        .withColumn("names", csv_syntax.parse_header(col("record")))
        .withColumns(csv_syntax.header_layout(col("names")))
        .selectExpr("file", "ingest_seq AS header_seq", "places", "width")
    )
    if invalid := layouts.filter(array_contains("places", 0)).first():
        missing = [
            name
            for name, pos in zip(EXPORT_COLUMNS, invalid.places, strict=True)
            if not pos
        ]
        raise ValueError(f"{invalid.file} lacks the columns {', '.join(missing)}")

    body = join_materialized(records, layouts, ["file"], "inner").filter(
        "ingest_seq > header_seq"
    )
    passthrough_columns = ["file", "ingest_seq", "record", "never_closed"]
    problem = when(col("never_closed"), csv_syntax.UNCLOSED_QUOTE).otherwise(
        col("problem")
    )
    parsed = materialize(
        csv_syntax.parse_export_records(body, passthrough_columns, missing_markers)
        .withColumn("problem", problem)
        .withColumn("record", when(col("problem").isNotNull(), col("record")))
        .drop("never_closed")
    )
    return (
        parsed.filter("problem IS NULL").select("ingest_seq", *EXPORT_COLUMNS),
        parsed.filter("problem IS NOT NULL").drop(*EXPORT_COLUMNS),
    )
