"""Data quality checks that report issues in the raw export so they can be fixed at the source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, equal_null, explode, length, when

from lossbook.functions.literals import matching_condition_names, string_array
from lossbook.functions.money import sum_or_zero
from lossbook.functions.parsing import ISO_DATE, parse_date, parse_number
from lossbook.functions.text import null_if_missing, strip
from lossbook.operators.lookup import join_lookup
from lossbook.schemas import EXPORT_COLUMNS, IMPACT
from lossbook.sources.warehouse import Table

REGISTER_QUARANTINE = Table("quarantine_register_rows")

# Date formats the desks are known to use, in the order they are tried.
KNOWN_DATE_FORMATS = (ISO_DATE, "dd.MM.yyyy", "dd/MM/yyyy", "yyyy/MM/dd", "yyyyMMdd")

_DATE_COLUMNS = ["date_occurred", "date_reported"]
_NUMBER_COLUMNS = [IMPACT, "resolution_days"]


def find_rejected_rows(
    raw: DataFrame, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Return the raw rows that cleaning drops, unmodified, with ``reason`` and ``kept_seq`` added.

    ``kept_seq`` is the ``ingest_seq`` of the row retained for the same id, or null if none is.
    """
    has_valid_date = parse_date(F.col("date_occurred"), date_formats).isNotNull()
    flagged = raw.withColumns(
        {"_id": null_if_missing(F.col("incident_id")), "_dated": has_valid_date}
    )
    ids_with_rejects = (
        flagged.groupBy("_id")
        .agg(
            F.min(when(F.col("_dated"), F.col("ingest_seq"))).alias("kept_seq"),
            F.count("*").alias("row_count"),
        )
        .filter("row_count > 1 OR kept_seq IS NULL")
        .drop("row_count")
    )
    reason = when(F.col("_dated"), "duplicate").otherwise("undated")
    return (
        join_lookup(flagged, ids_with_rejects, ["_id"], "inner", match_nulls=True)
        .filter(~equal_null("ingest_seq", "kept_seq"))
        .select(*raw.columns, reason.alias("reason"), "kept_seq")
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each export column: missing, padded, distinct and invalid counts, and max length.

    Values are grouped and counted first, so each check runs once per distinct value.
    """
    value_counts = (
        raw.unpivot([], list(EXPORT_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .withColumn("value", null_if_missing(F.col("value")))
    )
    all_columns = raw.sparkSession.range(1).select(
        explode(string_array(EXPORT_COLUMNS)).alias("column_name")
    )
    name = F.col("column_name")
    value = F.col("value")
    count = F.col("count")
    is_invalid = value.isNotNull() & when(
        name.isin(_DATE_COLUMNS), parse_date(value).isNull()
    ).when(name.isin(_NUMBER_COLUMNS), parse_number(value).isNull())
    is_typed = name.isin(_DATE_COLUMNS + _NUMBER_COLUMNS)
    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero(when(value.isNull(), count)).alias("missing_count"),
            sum_or_zero(when(value != strip(value), count)).alias("padded_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            when(is_typed, sum_or_zero(when(is_invalid, count))).alias("invalid_count"),
        )
    )


def recover_dates(
    raw: DataFrame, formats: Sequence[str] = KNOWN_DATE_FORMATS
) -> DataFrame:
    """Parse each non-missing, non-ISO date with the first matching format and report the format."""
    value = F.col("raw_value")
    non_iso_dates = raw.unpivot(
        "ingest_seq", _DATE_COLUMNS, "column_name", "raw_value"
    ).filter(parse_date(value).isNull() & null_if_missing(value).isNotNull())
    parsed_dates = {fmt: parse_date(F.col("stripped"), [fmt]) for fmt in formats}
    matched_format = coalesce(
        *[when(col.isNotNull(), fmt) for fmt, col in parsed_dates.items()]
    )
    return non_iso_dates.withColumn("stripped", strip(value)).select(
        *non_iso_dates.columns,
        matched_format.alias("matched_format"),
        coalesce(*parsed_dates.values()).alias("recovered_date"),
    )


def find_conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Return each duplicate id with its number of distinct versions and the columns that differ.

    Duplicate ids are found on a narrow projection, so only their rows are shuffled at full width.
    """
    compared_columns = sorted(name for name in EXPORT_COLUMNS if name != "incident_id")
    normalized = raw.withColumns(
        {name: null_if_missing(F.col(name)) for name in EXPORT_COLUMNS}
    )
    duplicate_ids = (
        normalized.groupBy("incident_id")
        .agg(F.count("*").alias("row_count"), F.min("ingest_seq").alias("first_seq"))
        .filter("row_count > 1")
    )
    versions = join_lookup(normalized, duplicate_ids, ["incident_id"], "inner").select(
        *duplicate_ids.columns, *compared_columns
    )
    diff_conditions = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in compared_columns
    }
    return (
        versions.distinct()
        .groupBy(*duplicate_ids.columns)
        .agg(
            F.count("*").alias("version_count"),
            matching_condition_names(diff_conditions).alias("differing_columns"),
        )
    )
