"""Gap-filled daily and monthly time series.

Incidents are aggregated first, so the size of every sort is bounded by the date range rather
than the number of incidents.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from lossbook.functions.dates import (
    format_month_index,
    month_index,
    month_of,
    parse_month_index,
    quarter_of,
)
from lossbook.functions.incidents import is_closed
from lossbook.plans.dashboard.measures import (
    NO_SLICERS,
    Slicers,
    compute_partial_aggregates,
    count_incidents,
    headline_measures,
    total_loss,
)
from lossbook.sources.scratch import materialize

# About 10,000 years. This is beyond any reporting period, so the cap does not affect results.
_MAX_RESOLUTION_DAYS = 3_660_000


def compute_daily_aggregates(
    fact: DataFrame, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Materialize partial aggregates grouped by day and the active slicer columns.

    Given the same slicers, the result can replace ``fact`` in the calendar and monthly measures.
    """
    day = col("date_occurred").cast("date").alias("date_occurred")
    return materialize(compute_partial_aggregates(fact, [day, *slicers.columns()]))


def incident_calendar(fact: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return the incident count and loss for every day from the first incident to the last.

    The date range covers the whole register; slicers only affect which incidents are counted.
    """
    is_selected = slicers.condition()
    daily = materialize(
        fact.groupBy(unix_date("date_occurred").alias("day")).agg(
            count_incidents(fact, is_selected).alias("incident_count"),
            total_loss(fact, is_selected).alias("total_financial_impact_eur"),
        )
    )
    day = date_from_unix_date("day")
    return (
        _dense_range(daily, "day")
        .join(daily, "day", "left")
        .fillna(0)
        .select(
            day.alias("calendar_date"),
            month_of(day).alias("month"),
            quarter_of(day).alias("quarter"),
            "incident_count",
            "total_financial_impact_eur",
        )
    )


def measures_by_month(
    fact: DataFrame,
    slicers: Slicers = NO_SLICERS,
    also_spanning: DataFrame | None = None,
) -> DataFrame:
    """Compute monthly headline measures and month-over-month change, including empty months.

    The result covers the selected months or, if none are selected, the combined ``date_occurred``
    range of the whole register and ``also_spanning``. Each month is compared with the previous
    calendar month, even if that month is not selected.
    """
    month_no = month_index(col("date_occurred")).alias("month_no")
    filtered_fact = fact.filter(slicers.with_previous_months().condition())
    partials = materialize(compute_partial_aggregates(filtered_fact, [month_no]))
    if slicers.months:
        selected_months = lit(
            sorted({parse_month_index(month) for month in slicers.months})
        )
        months = fact.sparkSession.range(1).select(
            explode(selected_months).alias("month_no")
        )
    else:
        is_sliced = slicers.regions or slicers.statuses
        observed_months = (
            fact.select(month_no) if is_sliced else partials.select("month_no")
        )
        if also_spanning is not None:
            observed_months = observed_months.union(also_spanning.select(month_no))
        months = _dense_range(observed_months, "month_no")
    previous_counts = partials.selectExpr(
        "month_no + 1 AS month_no", "incidents AS previous"
    )
    change_pct = try_divide(
        100 * (col("total_incidents") - col("previous")), "previous"
    )
    return (
        months.join(partials, "month_no", "left")
        .join(previous_counts, "month_no", "left")
        .groupBy(format_month_index(col("month_no")).alias("month"), "previous")
        .agg(*headline_measures())
        .withColumn("mom_change_pct", change_pct)
        .drop("previous")
    )


def monthly_trend(fact: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return the monthly count, loss and month-over-month change for the trend chart."""
    return measures_by_month(fact, slicers).selectExpr(
        "month",
        "total_incidents AS incident_count",
        "total_financial_impact_eur",
        "mom_change_pct",
    )


def month_end_backlog(fact: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Count incidents opened, closed and still open at month end, by business unit and month."""
    first_index = parse_month_index(first_month)
    last_index = parse_month_index(last_month)
    clamped_days = least(greatest("resolution_days", lit(0)), lit(_MAX_RESOLUTION_DAYS))
    closed_on = when(
        is_closed(), date_add("date_occurred", ceil(clamped_days).cast("int"))
    )
    events = (
        fact.withColumns({"opened": col("date_occurred"), "closed": closed_on})
        .unpivot("business_unit", ["opened", "closed"], "event", "day")
        .filter(col("day").isNotNull())
    )
    # Roll all earlier events into the month before first_month as an opening balance.
    month_no = greatest(month_index(col("day")), lit(first_index - 1)).alias("month_no")
    flows = events.groupBy("business_unit", month_no).agg(
        struct(
            count_if(col("event") == "opened").alias("opened"),
            count_if(col("event") == "closed").alias("closed"),
        ).alias("flow")
    )
    map_entry = when(col("month_no") <= last_index, struct("month_no", "flow"))
    cumulative_window = Window.partitionBy("business_unit").orderBy("month_no")
    return (
        flows.groupBy("business_unit")
        .agg(map_from_entries(collect_list(map_entry)).alias("flows"))
        .withColumn(
            "month_no", explode(sequence(lit(first_index - 1), lit(last_index)))
        )
        .withColumn("flow", try_element_at("flows", "month_no"))
        .select("business_unit", "month_no", "flow.*")
        .fillna(0)
        .withColumn(
            "open_at_end", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
        .filter(col("month_no") >= first_index)
        .withColumn("month_no", format_month_index(col("month_no")))
        .withColumnRenamed("month_no", "month")
    )


def _dense_range(df: DataFrame, column: str) -> DataFrame:
    """Return one row per integer from the minimum to the maximum of ``column``, inclusive."""
    sequence_df = df.agg(sequence(F.min(column), F.max(column)).alias(column))
    return sequence_df.select(explode(column).alias(column))
