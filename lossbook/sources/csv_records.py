"""Parallel record boundary detection for large CSV files with multiline quoted fields.

A task that starts mid-file cannot know whether it starts inside quotes. Each input split therefore
computes its record boundaries for both initial quote states, and a small table of split summaries
then resolves the actual state of each split.

A line either preserves the quote state, *toggles* it, or *resets* it to a fixed value. The same
holds for any sequence of lines, and therefore for a whole split.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from lossbook.operators.lookup import join_lookup
from lossbook.operators.ordered import running_total, scan_in_order
from lossbook.sources.csv_syntax import ends_inside_quotes
from lossbook.sources.scratch import materialize

_SPLIT_KEYS = ["file", "offset"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty ``record`` (LF or CRLF terminated) with its ``file`` and ``line_no``.

    Lines are numbered from 1 across all files in name order, and ``line_no`` is the record's first
    line. A record with an unclosed quote extends to the end of its file. Each of its lines,
    including empty ones, is returned as a separate row flagged ``never_closed``.
    """
    lines = materialize(_read_lines(spark, path))
    start_row = when(col("starts_inside"), col("start_if_inside")).otherwise(
        col("start_if_outside")
    )
    numbered = join_lookup(lines, _resolve_split_boundaries(lines), _SPLIT_KEYS).select(
        "file",
        coalesce(start_row + col("shift"), "carried_start").alias("line_no"),
        (col("row") + col("shift")).alias("own_no"),
        "line",
        "opens",
        "unclosed_start",
    )
    is_first_line = col("line_no") == col("own_no")
    is_unclosed = col("line_no").eqNullSafe(col("unclosed_start"))
    is_single_line = (is_first_line & ~col("opens")) | is_unclosed
    record_lines = sort_array(collect_list(struct("own_no", "line")))["line"]
    return (
        numbered.filter(~is_single_line)
        .groupBy("file", "line_no")
        .agg(array_join(record_lines, "\n").alias("record"))
        .withColumn("never_closed", lit(False))
        .union(
            numbered.filter(is_single_line).select(
                "file", "own_no", "line", is_unclosed
            )
        )
        .withColumn("record", _without_carriage_return(col("record")))
        .filter("record != '' OR never_closed")
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their ending quote state and record start row for both initial states."""
    line = col("line")
    opens_quote = col("opens")
    quote_stays_open = col("stays_open")
    has_quote = line.contains('"')
    lines = (
        spark.read.text(path, lineSep="\n")
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("offset"),
            monotonically_increasing_id().alias("row"),
            col("value").alias("line"),
        )
        .withColumn("opens", has_quote & ends_inside_quotes(line))
        .withColumn(
            "stays_open", ~has_quote | ends_inside_quotes(concat(lit('"'), line))
        )
    )
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("row")
    initial_states = {"outside": False, "inside": True}
    end_states = {
        f"end_if_{case}": _quote_state_after(
            opens_quote, quote_stays_open, split_window, initial
        )
        for case, initial in initial_states.items()
    }
    record_starts = {
        f"start_if_{case}": F.max(
            when(~lag(f"end_if_{case}", default=initial).over(split_window), col("row"))
        ).over(split_window)
        for case, initial in initial_states.items()
    }
    return lines.withColumns(end_states).withColumns(record_starts)


def _resolve_split_boundaries(lines: DataFrame) -> DataFrame:
    """Resolve each split's initial quote state, line number offset and carried-over record."""
    summaries = lines.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("size"),
        *[
            F.max(name).alias(name)
            for name in ("row", "start_if_outside", "start_if_inside")
        ],
        *[
            max_by(name, "row").alias(name)
            for name in ("end_if_outside", "end_if_inside")
        ],
    )
    window = Window.partitionBy("file").orderBy("offset")
    preceding_splits = window.rowsBetween(Window.unboundedPreceding, -1)
    all_splits = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ends_inside = _quote_state_after(
        col("end_if_outside"), col("end_if_inside"), window, False
    )
    last_start = expr("if(starts_inside, start_if_inside, start_if_outside) + shift")
    has_unclosed_quote = last("ends_inside").over(all_splits)
    return (
        scan_in_order(summaries, [], _SPLIT_KEYS, last_no=running_total(col("size")))
        .withColumns({"shift": col("last_no") - col("row"), "ends_inside": ends_inside})
        .withColumn("starts_inside", lag("ends_inside", default=False).over(window))
        .select(
            *_SPLIT_KEYS,
            "shift",
            "starts_inside",
            F.max(last_start).over(preceding_splits).alias("carried_start"),
            when(has_unclosed_quote, F.max(last_start).over(all_splits)).alias(
                "unclosed_start"
            ),
        )
    )


def _quote_state_after(
    if_outside: Column, if_inside: Column, window: WindowSpec, initial: bool
) -> Column:
    """Return whether a quote is open after each row, given its transition from either state."""
    toggled = count_if(if_outside & ~if_inside).over(window) % 2 == 1
    reset_state = when(if_outside == if_inside, if_outside != toggled)
    return (
        coalesce(last(reset_state, ignorenulls=True).over(window), lit(initial))
        != toggled
    )


def _without_carriage_return(record: Column) -> Column:
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
