"""Clean the register export into one typed, enriched row per incident."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_date, datediff, lit, when

from lossbook.functions.dates import elapsed_days, month_of, quarter_of
from lossbook.functions.incidents import aging_bucket, incident_age, severity_score
from lossbook.functions.money import round_to_cents
from lossbook.functions.parsing import ISO_DATE, parse_date, parse_flag, parse_number
from lossbook.functions.text import canonicalize, null_if_missing, strip, title_case
from lossbook.operators.dedupe import first_per_key, split_duplicate_candidates
from lossbook.operators.medians import exact_medians, fill_with_medians
from lossbook.schemas import EXPORT_COLUMNS, FACT, IMPACT, TIMESTAMP_NTZ
from lossbook.taxonomy import CATEGORIES

# Grouping columns for the medians used to impute missing losses.
IMPUTATION_KEYS = ("risk_category", "severity")


def clean_register(
    raw: DataFrame,
    as_of: date | None = None,
    *,
    date_formats: Sequence[str] = (ISO_DATE,),
    keep_order: Sequence[Column | str] = ("ingest_seq",),
    screen_ids: bool = False,
    groups: DataFrame | None = None,
    sort: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Transform the raw export into fact rows, with ages relative to ``as_of`` (default: today).

    Rows without a valid occurrence date are dropped. The rest are deduplicated by id, keeping the
    first in ``keep_order``. Missing losses are imputed with the exact median for their category
    and severity, computed after the date filter but before deduplication. If a date format has a
    time component, timestamps are preserved, and lag and age count elapsed 24-hour periods.

    Full rows are shuffled once, by id. ``screen_ids`` adds two scans so that rows with unique ids
    can skip that shuffle; the result is the same, and it is worthwhile if all columns are needed.
    ``groups``, the materialized :func:`compute_imputation_stats` of ``raw``, skips the median pass.
    ``sort`` orders the rows by date or id, which is cheaper than sorting the result.
    """
    valid_rows = filter_valid_dates(raw, date_formats)
    if groups is None:
        medians = exact_medians(normalize_fields(valid_rows), IMPACT, IMPUTATION_KEYS)
    else:
        medians = groups.filter("median IS NOT NULL").select(*IMPUTATION_KEYS, "median")
    if screen_ids:
        duplicate_candidates, unique_rows = split_duplicate_candidates(
            valid_rows, "incident_id"
        )
        incidents = unique_rows.unionByName(
            first_per_key(duplicate_candidates, ["incident_id"], keep_order)
        )
    else:
        incidents = first_per_key(valid_rows, ["incident_id"], keep_order)
    if sort:
        imputed = _impute_sort_and_normalize(incidents, medians, sort)
    else:
        imputed = fill_with_medians(
            normalize_fields(incidents), IMPACT, medians, match_nulls=True
        )
    return enrich(imputed.withColumn(IMPACT, round_to_cents(col(IMPACT))), as_of)


def _impute_sort_and_normalize(
    incidents: DataFrame, medians: DataFrame, sort: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Impute missing losses, sort the rows, then normalize the fields.

    Normalization runs last because a sort evaluates its input twice, the first time to sample it.
    Imputation has to run before the sort because a join does not preserve row order.
    """
    raw_columns = {f"_exported_{name}": col(name) for name in EXPORT_COLUMNS}
    normalized = normalize_fields(incidents.withColumns(raw_columns))
    imputed = fill_with_medians(normalized, IMPACT, medians, match_nulls=True)
    sorted_incidents = sort(
        imputed.select(*raw_columns, IMPACT).toDF(*EXPORT_COLUMNS, "_loss")
    )
    return normalize_fields(sorted_incidents).withColumn(IMPACT, col("_loss"))


def clean_without_losses(raw: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the :func:`clean_register` rows without the loss column, skipping the median pass."""
    incidents = first_per_key(filter_valid_dates(raw), ["incident_id"], ["ingest_seq"])
    return enrich(normalize_fields(incidents), as_of).drop(IMPACT)


def compute_imputation_stats(
    raw: DataFrame, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Compute the ``median`` loss and ``row_count`` per imputation group in a single pass.

    Rows without a valid occurrence date form separate groups with ``is_dated`` false and no median.
    """
    has_valid_date = col("date_occurred").isNotNull()
    normalized = normalize_fields(parse_id_and_dates(raw, date_formats)).withColumns(
        {"is_dated": has_valid_date, IMPACT: when(has_valid_date, col(IMPACT))}
    )
    return exact_medians(
        normalized, IMPACT, ["is_dated", *IMPUTATION_KEYS], count_rows=True
    )


def parse_id_and_dates(
    raw: DataFrame, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Parse the date columns and convert missing ids to null, leaving other ids unchanged."""
    return raw.withColumns(
        {
            "incident_id": null_if_missing(col("incident_id")),
            "date_occurred": parse_date(col("date_occurred"), date_formats),
            "date_reported": parse_date(col("date_reported"), date_formats),
        }
    )


def filter_valid_dates(
    raw: DataFrame, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Keep rows with a valid ``date_occurred`` and use it as the fallback for ``date_reported``."""
    return (
        parse_id_and_dates(raw, date_formats)
        .filter(col("date_occurred").isNotNull())
        .withColumn("date_reported", coalesce("date_reported", "date_occurred"))
    )


def normalize_label(column: str) -> Column:
    """Trim whitespace from a manually entered label and convert missing-value markers to null."""
    return strip(null_if_missing(col(column)))


def normalize_fields(df: DataFrame) -> DataFrame:
    """Normalize the labels and parse the numeric and boolean columns.

    Only categories and units are case-normalized; ``closed`` and ``high`` remain unknown labels.
    """
    label_columns = ("region", "sub_category", "severity", "status", "reported_by_role")
    return df.withColumns(
        {
            **{name: normalize_label(name) for name in label_columns},
            "business_unit": title_case(normalize_label("business_unit")),
            "risk_category": canonicalize(normalize_label("risk_category"), CATEGORIES),
            "description": null_if_missing(col("description")),
            IMPACT: parse_number(col(IMPACT)),
            "resolution_days": parse_number(col("resolution_days")),
            "control_failure": parse_flag(col("control_failure")),
        }
    )


def enrich(incidents: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build fact rows from typed incidents: add severity score, reporting lag, periods and age."""
    occurred = col("date_occurred")
    diff_days = (
        elapsed_days
        if incidents.schema["date_occurred"].dataType == TIMESTAMP_NTZ
        else datediff
    )
    derived_columns = {
        "severity_score": severity_score(col("severity")),
        "reporting_lag_days": diff_days(col("date_reported"), occurred),
        "month": month_of(occurred),
        "quarter": quarter_of(occurred),
        "age_days": incident_age(
            diff_days(lit(as_of) if as_of else current_date(), occurred)
        ),
    }
    return (
        incidents.withColumns(derived_columns)
        .withColumn("aging_bucket", aging_bucket(col("age_days")))
        .selectExpr(*FACT.names)
    )
