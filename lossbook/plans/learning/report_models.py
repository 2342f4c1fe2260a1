"""Train category and severity classifiers on report text and analyst labels.

Both models are multinomial logistic regressions on hashed tokens. Feature hashing needs no
vocabulary, so ``hashed_terms`` fixes the model size for any corpus and no token is dropped.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    get,
    lit,
    map_filter,
    map_from_arrays,
    map_values,
    mode,
    struct,
    try_element_at,
)

from lossbook.functions.literals import string_array
from lossbook.functions.text import words
from lossbook.operators.dedupe import deduplicate_by_key
from lossbook.plans.classifier.keywords import classify_by_rules
from lossbook.plans.labeling.labels import get_latest_labels
from lossbook.plans.learning.training import (
    Experiment,
    TrainingRun,
    held_out_rows,
    training_rows,
)
from lossbook.sources.scratch import materialize
from lossbook.sources.warehouse import Warehouse
from lossbook.taxonomy import URGENT_SEVERITIES

NUM_HASH_FEATURES = 2**14
ITERATIONS = 15

# Probabilities are rounded because their last digits vary with task completion order.
_PROBABILITY_DIGITS = 4


def learn_category(
    reports: DataFrame,
    labels: DataFrame,
    held_out_from: date,
    warehouse: Warehouse,
    hashed_terms: int = NUM_HASH_FEATURES,
    iterations: int = ITERATIONS,
) -> TrainingRun:
    """Predict each report's category. The baseline is the built-in keyword rules."""
    experiment = Experiment(warehouse, "report_category")
    examples = _build_examples(
        reports, get_latest_labels(labels, "risk_category"), held_out_from
    )
    scored = _fit_and_score(examples, experiment, hashed_terms, iterations)
    predictions = scored.select(
        "report_id",
        "is_held_out",
        col("predicted").alias("predicted_category"),
        F.round(try_element_at("chances", "predicted"), _PROBABILITY_DIGITS).alias(
            "confidence"
        ),
    )
    held_out = classify_by_rules(held_out_rows(scored))
    return TrainingRun(
        experiment.store_predictions(predictions),
        experiment.store_score_card(
            held_out,
            "accuracy",
            _accuracy(col("predicted")),
            _accuracy(col("risk_category")),
        ),
    )


def learn_severity(
    reports: DataFrame,
    labels: DataFrame,
    held_out_from: date,
    warehouse: Warehouse,
    hashed_terms: int = NUM_HASH_FEATURES,
    iterations: int = ITERATIONS,
) -> TrainingRun:
    """Predict each report's severity. The baseline is the training set's majority class."""
    experiment = Experiment(warehouse, "report_severity")
    examples = _build_examples(
        reports, get_latest_labels(labels, "severity"), held_out_from
    )
    scored = _fit_and_score(examples, experiment, hashed_terms, iterations)
    urgent_scores = map_filter(
        "chances", lambda severity, _: severity.isin(*URGENT_SEVERITIES)
    )
    urgent_probability = aggregate(
        map_values(urgent_scores), lit(0.0), lambda acc, x: acc + x
    )
    predictions = scored.select(
        "report_id",
        "is_held_out",
        col("predicted").alias("predicted_severity"),
        F.round(urgent_probability, _PROBABILITY_DIGITS).alias("urgent_probability"),
    )
    majority_class = (
        training_rows(examples).agg(mode("label", deterministic=True)).scalar()
    )
    held_out = held_out_rows(scored).withColumn("commonest", majority_class)
    return TrainingRun(
        experiment.store_predictions(predictions),
        experiment.store_score_card(
            held_out,
            "accuracy",
            _accuracy(col("predicted")),
            _accuracy(col("commonest")),
        ),
    )


def predict_labels(model: PipelineModel, reports: DataFrame) -> DataFrame:
    """Score reports, adding the ``predicted`` label and a ``chances`` map of class probabilities."""
    class_names = string_array(tuple(model.stages[0].labels))
    # The StringIndexer stage is skipped when the input has no label column.
    tokenized = reports.select(struct(*reports.columns).alias("report"), _tokenize())
    return model.transform(tokenized).select(
        "report.*",
        get(class_names, col("prediction").cast("int")).alias("predicted"),
        map_from_arrays(class_names, vector_to_array(col("probability"))).alias(
            "chances"
        ),
    )


def _tokenize() -> Column:
    return words(col("incident_text")).alias("terms")


def _build_examples(
    reports: DataFrame, labels: DataFrame, held_out_from: date
) -> DataFrame:
    is_held_out = col("received_at").cast("date") >= held_out_from
    texts = reports.select(
        "report_id", is_held_out.alias("is_held_out"), "incident_text"
    )
    return materialize(
        deduplicate_by_key(texts, "report_id").join(labels, "report_id", "left")
    )


def _accuracy(prediction: Column) -> Column:
    return avg((prediction == col("label")).cast("int"))


def _fit_and_score(
    examples: DataFrame, experiment: Experiment, hashed_terms: int, iterations: int
) -> DataFrame:
    """Train on the examples and score them all; with nothing to learn from, scores are null."""
    if training_rows(examples).isEmpty():
        return examples.selectExpr(
            "*",
            "CAST(NULL AS STRING) AS predicted",
            "CAST(NULL AS MAP<STRING, DOUBLE>) AS chances",
        )
    stages = [
        StringIndexer(
            inputCol="label", outputCol="target", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=hashed_terms,
            binary=True,
        ),
        LogisticRegression(
            labelCol="target",
            family="multinomial",
            regParam=0.002,
            standardization=False,
            maxIter=iterations,
        ),
    ]
    model = experiment.fit(stages, training_rows(examples).select("label", _tokenize()))
    return predict_labels(model, examples)
