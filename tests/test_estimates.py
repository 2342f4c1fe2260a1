"""Check that sketch-based approximate aggregates stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from lossbook.plans.losses.distribution import QUANTILES
from lossbook.plans.losses.queries import approx_loss_quantiles
from lossbook.plans.medallion import layers
from lossbook.plans.medallion.queries import approx_distinct_incidents
from lossbook.schemas import IMPACT
from lossbook.sources.tables import read_table
from lossbook.sql_definitions import sql_for
from tests.support import collect_rows, run_sql, collect_values


@pytest.fixture(params=["awkward_dir", "empty_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def quantile_rank_error(
    sorted_values: list[float], value: float, quantile: float
) -> int:
    """Return the rank distance between ``value`` and the exact quantile."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank, f"{value} is not among the values"
    exact_rank = math.ceil(quantile * len(sorted_values))
    return max(min_rank - exact_rank, exact_rank - max_rank, 0)


def test_silver_imputes_one_approximate_median_per_group(spark, data_dir):
    groups = run_sql(
        data_dir,
        f"""SELECT (risk_category, severity) AS key, list_sort(list({IMPACT})) AS losses
        FROM landed_incidents WHERE {IMPACT} IS NOT NULL GROUP BY ALL""",
    )
    losses_by_group = {group["key"]: group["losses"] for group in groups}
    imputed_df = layers.silver(read_table(spark, data_dir, "landed_incidents")).filter(
        f"NOT impact_stated AND {IMPACT} IS NOT NULL"
    )
    for category, severity, fill_value in set(
        collect_values(imputed_df, "risk_category", "severity", IMPACT)
    ):
        group_losses = losses_by_group.pop((category, severity))
        assert (
            quantile_rank_error(group_losses, fill_value, 0.5)
            <= len(group_losses) / 1000
        )


def test_loss_quantiles_are_monotonic_and_within_error_bound(spark, data_dir):
    groups = run_sql(
        data_dir,
        f"""SELECT (business_unit, risk_category) AS key, list_sort(list({IMPACT})) AS losses
        FROM ({sql_for("booked_incidents")}) WHERE {IMPACT} IS NOT NULL GROUP BY ALL""",
    )
    losses_by_group = {group["key"]: group["losses"] for group in groups}
    for row in collect_rows(approx_loss_quantiles(spark, data_dir)):
        group = losses_by_group.pop((row["business_unit"], row["risk_category"]))
        assert row["incident_count"] == len(group)
        assert [row[name] for name in QUANTILES] == sorted(
            row[name] for name in QUANTILES
        )
        for name, quantile in QUANTILES.items():
            assert (
                quantile_rank_error(group, row[name], quantile) <= 1 + len(group) / 5000
            )
    assert not losses_by_group


def test_approx_distinct_count_is_within_five_percent(spark, data_dir):
    cube_cells = run_sql(
        data_dir,
        """SELECT (source_system, month) AS key,
            count(*) AS rows, count(DISTINCT incident_id) AS ids
        FROM (SELECT *, strftime(landed_at, '%Y-%m') AS month FROM landed_incidents)
        GROUP BY CUBE (source_system, month) HAVING count(*) > 0""",
    )
    exact_counts = {cell["key"]: cell for cell in cube_cells}
    for row in collect_rows(approx_distinct_incidents(spark, data_dir)):
        cell = exact_counts.pop((row["source_system"], row["landed_month"]))
        assert row["landed_rows"] == cell["rows"]
        assert abs(row["distinct_incidents"] - cell["ids"]) <= 0.05 * cell["ids"] + 2
    assert not exact_counts
