"""Model tests covering held-out performance against baselines, data leakage and edge cases."""

import math
from datetime import datetime
from statistics import mean

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from lossbook.plans.classifier.queries import classify_by_rules
from lossbook.plans.inputs import EXPORT_DATE, load_fact, load_fact_without_losses
from lossbook.plans.learning import (
    forecast,
    incident_models,
    queries,
    report_models,
    themes,
)
from lossbook.plans.learning.queries import FORECAST_HISTORY, HELD_OUT_FROM
from lossbook.plans.medallion.layers import booked_incidents
from lossbook.plans.register.cleaning import clean_register
from lossbook.schemas import IMPACT
from lossbook.sources.tables import read_table, read_tables
from lossbook.sql_definitions import sql_for
from lossbook.taxonomy import CATEGORIES
from tests.support import (
    assert_same_rows,
    create_input_df,
    collect_rows,
    run_sql,
    collect_values,
)


def test_category_model_beats_rule_baseline_without_leakage(
    spark, sample_dir, warehouse
):
    reports_df, labels_df = read_tables(
        spark, sample_dir, "incident_reports", "analyst_labels"
    )
    run = report_models.learn_category(reports_df, labels_df, HELD_OUT_FROM, warehouse)
    (metrics,) = collect_rows(run.score_card)
    assert metrics["held_out_rows"] >= 300
    assert metrics["model_score"] >= metrics["baseline_score"] + 0.10

    predictions = collect_rows(run.predictions)
    true_labels = dict(
        row.values() for row in run_sql(sample_dir, sql_for("category_labels"))
    )
    eval_rows = [
        row
        for row in predictions
        if row["is_held_out"] and row["report_id"] in true_labels
    ]
    accuracy = mean(
        row["predicted_category"] == true_labels[row["report_id"]] for row in eval_rows
    )
    assert metrics["model_score"] == pytest.approx(accuracy)

    held_out_df = run.predictions.filter("is_held_out")
    train_labels_df = labels_df.join(held_out_df, "report_id", "anti")
    train_only_run = report_models.learn_category(
        reports_df, train_labels_df, HELD_OUT_FROM, warehouse
    )
    assert_same_rows(collect_rows(train_only_run.predictions), predictions)


def test_severity_model_beats_majority_class_baseline(spark, sample_dir, warehouse):
    reports_df, labels_df = read_tables(
        spark, sample_dir, "incident_reports", "analyst_labels"
    )
    run = report_models.learn_severity(reports_df, labels_df, HELD_OUT_FROM, warehouse)
    (metrics,) = collect_rows(run.score_card)
    assert metrics["model_score"] >= metrics["baseline_score"] + 0.05
    assert "Critical" in collect_values(run.predictions, "predicted_severity")

    saved_model = PipelineModel.load(warehouse.path("report_severity_model"))
    rescored = collect_values(
        report_models.predict_labels(saved_model, reports_df), "report_id", "predicted"
    )
    assert set(rescored) == set(
        collect_values(run.predictions, "report_id", "predicted_severity")
    )


def test_single_training_label_gives_constant_prediction(spark, warehouse):
    rows = [
        {"report_id": 1, "received_at": datetime(2025, 1, 1), "incident_text": None},
        {
            "report_id": 2,
            "received_at": datetime(2026, 1, 1),
            "incident_text": "new words",
        },
    ]
    labels_df = create_input_df(
        spark, "analyst_labels", [{"report_id": 1, "severity": "High"}]
    )
    reports_df = create_input_df(spark, "incident_reports", rows)
    run = report_models.learn_severity(reports_df, labels_df, HELD_OUT_FROM, warehouse)
    predictions = collect_values(
        run.predictions, "predicted_severity", "urgent_probability"
    )
    assert predictions == [("High", 1.0)] * 2


@pytest.mark.parametrize("days_to_close", ["3", "300"])
def test_single_training_outcome_gives_constant_prediction(
    spark, warehouse, days_to_close
):
    raw_row = {
        "date_occurred": "2025-01-01",
        "status": "Closed",
        "resolution_days": days_to_close,
    }
    fact_df = clean_register(
        create_input_df(spark, "raw_incidents", [raw_row]), EXPORT_DATE
    )
    run = incident_models.train_slow_resolution_model(
        fact_df, HELD_OUT_FROM, EXPORT_DATE, warehouse
    )
    assert collect_values(run.predictions, "slow_probability") == [
        float(days_to_close == "300")
    ]


@pytest.mark.parametrize("loss", [1.0, 50.0])
def test_single_training_impact_gives_constant_prediction(spark, warehouse, loss):
    landed_rows = [
        {"incident_id": "A", "landed_at": datetime(2025, 1, 1), IMPACT: loss}
    ]
    incidents_df = booked_incidents(
        create_input_df(spark, "landed_incidents", landed_rows)
    )
    run = incident_models.train_impact_model(incidents_df, HELD_OUT_FROM, warehouse)
    assert collect_values(run.predictions, "predicted_impact_eur") == [
        pytest.approx(loss)
    ]


def test_impact_model_handles_high_cardinality_feature(spark, warehouse):
    landed_rows = [
        {
            "incident_id": f"{category_id}-{year}",
            "landed_at": datetime(year, 6, 1),
            "sub_category": f"kind {category_id}",
            IMPACT: 10.0 ** (1 + category_id % 6),
        }
        for category_id in range(4_000)
        for year in range(2023, 2027)
    ]
    incidents_df = booked_incidents(
        create_input_df(spark, "landed_incidents", landed_rows)
    )
    run = incident_models.train_impact_model(incidents_df, HELD_OUT_FROM, warehouse)
    held_out = collect_values(
        run.predictions.filter("is_held_out"), "predicted_impact_eur", IMPACT
    )
    assert len(held_out) == 4_000
    assert all(
        predicted == pytest.approx(actual, rel=0.05) for predicted, actual in held_out
    )


def test_impact_model_beats_group_median_baseline(spark, sample_dir, warehouse):
    incidents_df = booked_incidents(read_table(spark, sample_dir, "landed_incidents"))
    (metrics,) = collect_rows(
        incident_models.train_impact_model(
            incidents_df, HELD_OUT_FROM, warehouse
        ).score_card
    )
    assert metrics["held_out_rows"] >= 1000
    assert metrics["model_score"] <= 0.9 * metrics["baseline_score"]


def test_slow_resolution_model_ranking_and_calibration(spark, sample_dir, warehouse):
    fact_df = load_fact(spark, sample_dir)
    run = incident_models.train_slow_resolution_model(
        fact_df, HELD_OUT_FROM, EXPORT_DATE, warehouse
    )
    assert collect_values(run.score_card, "model_score")[0] >= 0.65
    held_out_df = run.predictions.filter("is_held_out AND is_slow IS NOT NULL")
    slow_rate = mean(collect_values(held_out_df, "is_slow"))
    assert mean(collect_values(held_out_df, "slow_probability")) == pytest.approx(
        slow_rate, abs=0.1
    )


@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (queries.learn_report_category, "confidence", 1),
        (queries.learn_report_severity, "urgent_probability", 1),
        (queries.learn_missing_impact, "predicted_impact_eur", math.inf),
        (queries.learn_slow_resolution, "slow_probability", 1),
    ],
)
def test_scores_every_row_unless_training_set_is_empty(
    spark, awkward_dir, monkeypatch, query, column, highest
):
    scores = collect_values(query(spark, awkward_dir), column)
    assert scores and all(0 <= score <= highest for score in scores)
    monkeypatch.setattr(queries, "HELD_OUT_FROM", datetime(1900, 1, 1).date())
    assert collect_values(query(spark, awkward_dir), column) == [None] * len(scores)


def test_forecast_beats_mean_baseline_without_leakage(spark, large_sample_dir):
    fact_df = load_fact_without_losses(spark, large_sample_dir)
    history_df = fact_df.filter(col("month").between(*FORECAST_HISTORY))
    totals = dict(
        collect_values(
            history_df.groupBy("risk_category").count(), "risk_category", "count"
        )
    )
    forecast_df = forecast.forecast_counts(fact_df, *FORECAST_HISTORY)
    rows = collect_rows(forecast_df)

    assert len(rows) == 6 * len(CATEGORIES)
    forecast_error = sum(
        abs(row["forecast_count"] - row["actual_count"]) for row in rows
    )
    means = {category: total / 26 for category, total in totals.items()}
    baseline_error = sum(
        abs(means[row["risk_category"]] - row["actual_count"]) for row in rows
    )
    assert forecast_error <= 0.8 * baseline_error
    train_only_forecast_df = forecast.forecast_counts(history_df, *FORECAST_HISTORY)
    assert_same_rows(
        collect_rows(train_only_forecast_df.drop("actual_count")),
        collect_rows(forecast_df.drop("actual_count")),
    )


def test_forecast_is_zero_for_empty_register(spark, empty_dir):
    forecast_df = queries.forecast_monthly_incidents(spark, empty_dir)
    assert (
        collect_values(forecast_df, "actual_count", "forecast_count") == [(0, 0.0)] * 42
    )


def test_clustering_separates_distinct_topics(spark):
    texts = (
        ["courier lost parcel"] * 20
        + ["drone above vault"] * 10
        + ["?", None, "a fire"]
    )
    rows = [
        {"report_id": report_id, "incident_text": text}
        for report_id, text in enumerate(texts)
    ]
    clusters_df = themes.cluster_unmatched_reports(
        create_input_df(spark, "incident_reports", rows)
    )
    assert dict(collect_values(clusters_df, "report_count", "typical_words")) == {
        20: ["courier", "lost", "parcel"],
        10: ["above", "drone", "vault"],
        2: [],
    }


@pytest.mark.parametrize("data", ["empty_dir", "sample_dir"])
def test_cluster_sizes_sum_to_unmatched_report_count(request, spark, data):
    data_dir = request.getfixturevalue(data)
    cluster_sizes = collect_values(
        queries.unmatched_report_themes(spark, data_dir), "report_count"
    )
    assert (
        sum(cluster_sizes)
        == classify_by_rules(spark, data_dir).filter("rule_no = 0").count()
    )
