"""Tests for physical plan properties that determine how the jobs scale on a large cluster."""

import re
from collections.abc import Callable
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, rtrim, spark_partition_id

from lossbook.functions.parsing import ISO_DATE, ISO_TIMESTAMP
from lossbook.operators import graph
from lossbook.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    MAX_BROADCAST_ROWS,
    join_lookup,
)
from lossbook.operators.medians import exact_medians
from lossbook.operators.ordered import row_number, scan_in_order
from lossbook.plans.classifier import queries as classifier
from lossbook.plans.classifier.records import classify_with_fallback
from lossbook.plans.dashboard.measures import Slicers
from lossbook.plans.inputs import EXPORT_DATE, load_fact
from lossbook.plans.medallion import layers
from lossbook.plans.register.cleaning import (
    clean_register,
    filter_valid_dates,
    compute_imputation_stats,
)
from lossbook.plans.register.job import FACT_INCIDENTS
from lossbook.plans.register.reports import chronological
from lossbook.schemas import IMPACT
from lossbook.sources.deliveries import parse_export_files
from lossbook.sources.tables import read_table, read_tables
from tests.support import settings, collect_values


@pytest.fixture
def plan_of(capsys) -> Callable[..., str]:
    """Return a function that executes a query and returns its final physical plan."""

    def get_final_plan(df: DataFrame, mode: str = "simple") -> str:
        df.toArrow()
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable broadcast joins and partition coalescing, which would hide skew in small inputs."""
    overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_LIMIT_SETTING: "-1",
    }
    with settings(spark, overrides):
        yield


def largest_task_share(df: DataFrame, computed_col: str) -> float:
    counts_df = df.groupBy(spark_partition_id()).agg(count(computed_col).alias("rows"))
    partition_sizes = collect_values(counts_df, "rows")
    return max(partition_sizes) / sum(partition_sizes)


def test_cleaning_shuffles_once_after_partial_deduplication(spark, sample_dir, plan_of):
    silver_df = layers.silver(read_table(spark, sample_dir, "landed_incidents"))
    for incidents_df in (load_fact(spark, sample_dir), silver_df):
        post_shuffle, pre_shuffle = plan_of(incidents_df).split(
            "Exchange hashpartitioning"
        )
        assert "BroadcastHashJoin" in post_shuffle
        assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle)


def test_exact_medians_scans_input_once(spark, sample_dir, plan_of):
    landed_df = read_table(spark, sample_dir, "landed_incidents")
    assert (
        plan_of(exact_medians(landed_df, IMPACT, ["severity"])).count("FileScan") == 1
    )


def test_imputation_stats_scan_export_once(spark, sample_dir, plan_of):
    plan = plan_of(
        compute_imputation_stats(read_table(spark, sample_dir, "raw_incidents"))
    )
    assert plan.count("FileScan") == 1 and "description" not in plan


def test_date_filter_evaluates_input_at_most_twice_per_iso_format(
    spark, sample_dir, plan_of
):
    raw_df = read_table(spark, sample_dir, "raw_incidents")
    trimmed_df = raw_df.withColumn("date_occurred", rtrim("date_occurred"))
    plan = plan_of(
        filter_valid_dates(trimmed_df, [ISO_TIMESTAMP, ISO_DATE]).select("ingest_seq")
    )
    assert 0 < re.search(r"Filter .*", plan)[0].count("rtrim(") <= 4


def test_column_transforms_run_after_range_partitioning(spark, sample_dir, plan_of):
    raw_df = read_table(spark, sample_dir, "raw_incidents")
    plan = plan_of(clean_register(raw_df, EXPORT_DATE, sort=chronological))
    post_shuffle, pre_shuffle = plan.split("Exchange rangepartitioning")
    for step in ("initcap", "aging_bucket"):
        assert step in post_shuffle and step not in pre_shuffle


def test_report_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(load_fact(spark, sample_dir).select("region"))
    assert "description" not in plan and "business_unit" not in plan


def test_month_slicer_prunes_partitions(spark, sample_dir, warehouse, plan_of):
    fact_df = warehouse.replace(FACT_INCIDENTS, load_fact(spark, sample_dir))
    plan = plan_of(
        fact_df.where(Slicers(regions=["QP"], months=["2025-03"]).condition())
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2025-03", plan)
    assert "EqualTo(region,QP)" in plan


def test_parsing_and_classification_use_no_python_udfs(spark, sample_dir, plan_of):
    reports_df, replies_df, files_df = read_tables(
        spark, sample_dir, "incident_reports", "model_replies", "export_files"
    )
    for df in (
        classify_with_fallback(reports_df, replies_df),
        parse_export_files(files_df),
    ):
        assert not re.search("Python|InArrow|InPandas", plan_of(df))


def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, plan_of):
    reports_df, replies_df, files_df = read_tables(
        spark, sample_dir, "incident_reports", "model_replies", "export_files"
    )
    wide_projections = (
        load_fact(spark, sample_dir),
        classify_with_fallback(reports_df, replies_df),
        parse_export_files(files_df),
    )
    for df in wide_projections:
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < 8000


def test_phrase_rule_matching_uses_equi_join(spark, sample_dir, plan_of):
    plan = plan_of(classifier.classify_by_custom_rules(spark, sample_dir))
    assert not re.search("NestedLoop|Cartesian", plan)


def test_compressible_lookup_over_row_limit_is_not_broadcast(spark, plan_of):
    joined_df = join_lookup(
        spark.range(10), spark.range(MAX_BROADCAST_ROWS + 1), ["id"]
    )
    assert "Broadcast" not in plan_of(joined_df)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("other", "partitions"), [("id", 8), ("'equal'", 8), ("'equal'", 1)]
)
def test_lookup_join_distributes_skewed_key_across_tasks(spark, other, partitions):
    ids_df = spark.range(400_000, numPartitions=partitions)
    skewed_df = ids_df.selectExpr(other, "IF(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(400_000).selectExpr("id AS key", "-id AS found")
    assert (
        largest_task_share(join_lookup(skewed_df, lookup_df, ["key"]), "found") < 0.15
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("hub", [-1, 10**9])
def test_relabel_distributes_star_graph_hub_across_tasks(spark, hub):
    task_shares, original_relabel = [], graph._relabel

    def relabel_spy(edges, endpoint_col, labels):
        relabelled_df = original_relabel(edges, endpoint_col, labels)
        if edges.count() > 5_000:
            task_shares.append(largest_task_share(relabelled_df, endpoint_col))
        return relabelled_df

    star_df = spark.range(100_000).select(
        col("id").alias("node"), lit(hub).alias("target")
    )
    with patch.object(graph, "_relabel", relabel_spy):
        assert (
            graph.connected_components(star_df).select("component").distinct().count()
            == 1
        )
    assert max(task_shares) < 0.15


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "position",
    [
        "id",
        "CAST(id AS STRING)",
        "-id / 7",
        "CAST(timestamp_micros(id) AS TIMESTAMP_NTZ)",
    ],
)
def test_ordered_scan_distributes_skewed_group_across_tasks(spark, position):
    skewed_df = spark.range(100_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    numbered_df = scan_in_order(
        skewed_df, ["key"], [expr(position)], place=row_number()
    )
    assert largest_task_share(numbered_df, "place") < 0.15
