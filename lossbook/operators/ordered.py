"""Window functions over groups too large for one task.

A standard window sorts each group in a single task. Here each group is range-partitioned into
slices of roughly equal size, the window runs within each slice, and a small table of per-slice
aggregates carries state across slice boundaries. The result matches a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from lossbook.functions.draws import hash_uniform
from lossbook.session import shuffle_partitions
from lossbook.sources.json_files import JSON_OPTIONS
from lossbook.sources.scratch import materialize

_GROUP = "_group"
_POSITION = "_position"
_IS_CUT = "_is_cut"
_SLICE = "_slice"

# Slices vary in size, so each task gets several to balance the load.
_SLICES_PER_TASK = 8
_MAX_SLICES = 50_000

# A group with fewer sampled boundaries fits easily in one task and is not split.
_MIN_BOUNDARIES = 3


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into per-slice and cross-slice steps.

    ``within`` evaluates it inside a slice, ``summary`` aggregates each slice, ``carry`` reduces
    the summaries of the group's other slices, and ``combine`` merges the local and carried results.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_total(value: Column) -> Scan:
    """Build a scan for the cumulative sum of a non-null value, including the current row."""
    return Scan(
        within=lambda rows: F.sum(value).over(_cumulative_frame(rows, 0)),
        summary=F.sum(value),
        carry=lambda total, window: F.sum(total).over(_cumulative_frame(window, -1)),
        combine=lambda local, carried: local + coalesce(carried, lit(0)),
    )


def row_number() -> Scan:
    """Build a scan for the 1-based row number within each group."""
    return running_total(lit(1))


def latest_value(value: Column) -> Scan:
    """Build a forward-fill scan: the last non-null value up to and including the current row."""
    return Scan(
        within=lambda rows: F.last(value, ignorenulls=True).over(
            _cumulative_frame(rows, 0)
        ),
        summary=max_by(value, when(value.isNotNull(), col(_POSITION))),
        carry=lambda last, window: F.last(last, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
        combine=coalesce,
    )


def previous_value(value: Column) -> Scan:
    """Build a lag scan: the previous row's value, or null for the first row of a group."""
    return _neighbour_scan(value, lag, max_by)


def next_value(value: Column) -> Scan:
    """Build a lead scan: the next row's value, or null for the last row of a group."""
    return _neighbour_scan(value, lead, min_by)


def _neighbour_scan(
    value: Column, shift_fn: Callable[..., Column], agg_fn: Callable[..., Column]
) -> Scan:
    # Wrap in a struct to distinguish an adjacent null value from no adjacent row in this slice.
    wrapped = struct(value.alias("value"))
    return Scan(
        within=lambda rows: shift_fn(wrapped).over(rows),
        summary=agg_fn(wrapped, _POSITION),
        carry=lambda boundary_value, window: shift_fn(boundary_value).over(window),
        combine=lambda local, carried: coalesce(local, carried)["value"],
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **scans: Scan,
) -> DataFrame:
    """Add one new column per named scan, evaluated over each group in ascending order.

    ``order_by`` must be unique within a group. If ``keys`` is empty, the table is one group.
    Collected and broadcast data is bounded by the number of slices, regardless of input size.
    """
    keyed_df = materialize(
        rows.withColumns(
            {_GROUP: xxhash64(lit(0), *keys), _POSITION: struct(*order_by)}
        )
    )
    sliced_df = _assign_slices(keyed_df, _sample_boundaries(keyed_df))

    slice_id = struct(_GROUP, *keys, _SLICE)
    group_window = Window.partitionBy(_GROUP, *keys).orderBy(_SLICE)
    carry_df = (
        sliced_df.filter(_IS_CUT)
        .groupBy(_GROUP, *keys, _SLICE)
        .agg(*[scan.summary.alias(name) for name, scan in scans.items()])
        .select(
            slice_id.alias("_carried_into"),
            *[
                scan.carry(col(name), group_window).alias(f"_{name}")
                for name, scan in scans.items()
            ],
        )
    )

    slice_window = Window.partitionBy(_GROUP, *keys, _SLICE).orderBy(_POSITION)
    return (
        sliced_df.withColumns(
            {name: scan.within(slice_window) for name, scan in scans.items()}
        )
        .join(broadcast(carry_df), slice_id == col("_carried_into"), "left")
        .select(
            *rows.columns,
            *[scan.combine(col(n), col(f"_{n}")).alias(n) for n, scan in scans.items()],
        )
    )


def _sample_boundaries(keyed_df: DataFrame) -> DataFrame:
    """Sample a bounded number of rows as slice boundaries, so larger groups get more slices.

    The choice of boundaries affects only load balancing, not the result.
    """
    num_slices = min(
        _SLICES_PER_TASK * shuffle_partitions(keyed_df.sparkSession), _MAX_SLICES
    )
    return (
        keyed_df.select(_GROUP, _POSITION)
        .filter(hash_uniform(_GROUP, _POSITION) < num_slices / max(keyed_df.count(), 1))
        .limit(2 * num_slices)
        .withColumn("cuts_in_group", F.count("*").over(Window.partitionBy(_GROUP)))
        .filter(col("cuts_in_group") >= _MIN_BOUNDARIES)
        .drop("cuts_in_group")
    )


def _assign_slices(keyed_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Flag the rows of split groups and assign each a slice by binary search.

    The boundaries are embedded as a literal, because a joined array would be copied into every row.
    """
    sort_key = struct(_GROUP, _POSITION)
    as_json = to_json(sort_array(collect_list(sort_key)), JSON_OPTIONS)
    count, bounds_json, groups = bounds_df.agg(
        F.count("*"), as_json, collect_set(_GROUP)
    ).first()
    bounds = from_json(lit(bounds_json), ArrayType(bounds_df.schema), JSON_OPTIONS)
    is_split = col(_GROUP).isin(groups)
    return keyed_df.withColumns(
        {
            _IS_CUT: is_split,
            _SLICE: when(is_split, bisect_right(sort_key, bounds, count)),
        }
    )


def bisect_right(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements <= ``value`` in a sorted array of size ``length``, by binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    step_sizes = lit([2**bit for bit in range(length.bit_length(), -1, -1)])
    return aggregate(step_sizes, lit(0), advance)
