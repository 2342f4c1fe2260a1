"""Tests for the medallion and change feed jobs across incremental loads, failures and reruns."""

from pyspark.sql.functions import col, input_file_name

from lossbook.plans.lifecycle import job as lifecycle
from lossbook.plans.medallion import job, layers
from lossbook.schemas import IMPACT
from lossbook.sources.tables import read_table, read_tables
from lossbook.sql_definitions import sql_for
from tests.support import (
    assert_same_rows,
    create_input_df,
    reopen_warehouse,
    collect_rows,
    run_sql,
    stopping_before,
    collect_values,
)


def test_rerun_after_failure_between_layers_creates_no_duplicates(
    spark, awkward_dir, warehouse
):
    landed_df = read_table(spark, awkward_dir, "landed_incidents")
    with stopping_before(job.GOLD_MONTHLY):
        job.run_medallion(landed_df, warehouse)
    run = job.run_medallion(landed_df, reopen_warehouse(warehouse))

    assert collect_rows(run.layer_counts) == run_sql(
        awkward_dir, sql_for("medallion_run")
    )
    expected_outliers = run_sql(awkward_dir, sql_for("top_impact_outliers"))
    assert_same_rows(collect_rows(run.top_outliers), expected_outliers)


def test_out_of_order_incremental_loads_match_full_build(spark, awkward_dir, warehouse):
    landed_df = read_table(spark, awkward_dir, "landed_incidents")
    first_df, second_df, third_df = (
        landed_df.filter(col("landing_seq") % 3 == remainder) for remainder in (2, 1, 0)
    )
    job.build_layers(first_df, warehouse)
    assert job.add_load(second_df, "second", warehouse)
    with stopping_before(job.GOLD_BUSINESS_UNITS):
        job.add_load(third_df, "third", warehouse)

    reopened = reopen_warehouse(warehouse)
    assert job.add_load(third_df, "third", reopened)
    assert not job.add_load(second_df, "second", reopened)

    assert sorted(collect_values(reopened.read(job.LOADS), "load_id")) == [
        "initial",
        "second",
        "third",
    ]
    assert_same_rows(
        collect_rows(reopened.read(job.BRONZE).drop("load_id")), collect_rows(landed_df)
    )
    assert_same_rows(
        collect_rows(reopened.read(job.SILVER)), collect_rows(layers.silver(landed_df))
    )
    for table in (job.GOLD_MONTHLY, job.GOLD_BUSINESS_UNITS):
        assert_same_rows(
            collect_rows(reopened.read(table)),
            run_sql(awkward_dir, sql_for(table.name)),
        )


def test_incremental_load_does_not_rewrite_unchanged_partitions(spark, warehouse):
    def create_landed_df(*records: tuple):
        columns = (
            "landing_seq",
            "incident_id",
            "date_occurred",
            "risk_category",
            IMPACT,
        )
        rows = [
            {"severity": "Low", **dict(zip(columns, row, strict=True))}
            for row in records
        ]
        return create_input_df(spark, "landed_incidents", rows)

    def get_files_by_incident() -> dict[str, str]:
        silver_df = warehouse.read(job.SILVER).withColumn("file", input_file_name())
        return dict(collect_values(silver_df, "incident_id", "file"))

    initial_df = create_landed_df(
        (1, "stated", "2025-01-01", "steady", 10.0),
        (2, "same fill", "2025-02-01", "steady", None),
        (3, "new fill", "2025-03-01", "moving", None),
    )
    job.build_layers(initial_df, warehouse)
    initial_files = get_files_by_incident()
    job.add_load(
        create_landed_df((4, "late", "2025-04-01", "moving", 7.0)), "second", warehouse
    )

    assert {
        name for name, _ in initial_files.items() & get_files_by_incident().items()
    } == {"stated", "same fill"}
    gold_df = warehouse.read(job.GOLD_MONTHLY).orderBy("month")
    assert collect_values(gold_df, "total_impact_eur") == [10.0, 10.0, 7.0, 7.0]


def test_out_of_order_update_batches_match_full_change_feed(
    spark, awkward_dir, warehouse
):
    landed_df, updates_df = read_tables(
        spark, awkward_dir, "landed_incidents", "incident_updates"
    )
    lifecycle.load_incidents(landed_df, warehouse)
    for remainder in (2, 0, 1):
        current_df = lifecycle.apply_updates(
            updates_df.filter(col("update_id") % 3 == remainder), warehouse
        )
    expected = run_sql(awkward_dir, sql_for("apply_incident_updates"))
    assert_same_rows(collect_rows(current_df.select(*expected[0])), expected)


def test_apply_updates_is_idempotent(spark, awkward_dir, warehouse):
    landed_df, updates_df = read_tables(
        spark, awkward_dir, "landed_incidents", "incident_updates"
    )
    lifecycle.load_incidents(landed_df, warehouse)
    with stopping_before(lifecycle.UPDATE_QUARANTINE):
        lifecycle.apply_updates(updates_df, warehouse)
    first_result = collect_rows(lifecycle.apply_updates(updates_df, warehouse))

    assert len(first_result) == len(
        run_sql(awkward_dir, sql_for("apply_incident_updates"))
    )
    assert_same_rows(
        collect_rows(lifecycle.apply_updates(updates_df, warehouse)), first_result
    )
    invalid_updates_sql = """
        SELECT DISTINCT
            update_id, if(change_type = 'Amend', 'unknown_type', 'unknown_incident') AS reason
        FROM incident_updates AS changed
        WHERE change_type = 'Amend'
            OR NOT EXISTS (FROM landed_incidents WHERE incident_id = changed.incident_id)
    """
    quarantined_df = warehouse.read(lifecycle.UPDATE_QUARANTINE).select(
        "update_id", "reason"
    )
    assert_same_rows(
        collect_rows(quarantined_df), run_sql(awkward_dir, invalid_updates_sql)
    )
