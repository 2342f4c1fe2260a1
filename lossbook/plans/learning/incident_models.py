"""Train models that predict an incident's loss and its probability of slow resolution.

Both models are linear in target-encoded features; see :mod:`.effects`. A saved model consists of
the target statistics table and one coefficient per feature.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    datediff,
    exp,
    least,
    lit,
    log,
    log2,
    signum,
    when,
)

from lossbook.operators.lookup import join_lookup
from lossbook.operators.medians import approximate_medians
from lossbook.plans.learning.effects import (
    target_encoding_columns,
    compute_target_statistics,
    with_target_encoding,
)
from lossbook.plans.learning.training import (
    Experiment,
    TrainingRun,
    held_out_rows,
    training_rows,
)
from lossbook.schemas import IMPACT
from lossbook.sources.scratch import materialize
from lossbook.sources.warehouse import Warehouse

SLOW_AFTER_DAYS = 30

_LABEL_COLUMNS = (
    "risk_category",
    "sub_category",
    "severity",
    "business_unit",
    "region",
)

# Log predictions are clipped to this magnitude so that exp() stays positive and finite.
_LOG_LIMIT = 700.0

_BASELINE_AUC = 0.5


def train_impact_model(
    incidents: DataFrame, held_out_from: date, warehouse: Warehouse
) -> TrainingRun:
    """Fit a ridge regression on log-transformed losses and score every booked incident.

    The baseline is the training median per category and severity, as in silver-layer imputation.
    """
    experiment = Experiment(warehouse, "incident_impact")
    examples = materialize(
        incidents.select(
            "incident_id",
            (col("landed_at").cast("date") >= held_out_from).alias("is_held_out"),
            IMPACT,
            when(col(IMPACT) > 0, log(IMPACT)).alias("label"),
            *_LABEL_COLUMNS,
        )
    )
    training = training_rows(examples)
    if training.isEmpty():
        scored = examples.withColumn("prediction", lit(None).cast("double"))
    else:
        regression = LinearRegression(
            regParam=1e-3, standardization=False, solver="normal"
        )
        scored = _fit_and_score(examples, _LABEL_COLUMNS, regression, experiment)
    prediction = col("prediction")
    clipped = signum(prediction) * least(F.abs(prediction), lit(_LOG_LIMIT))
    predictions = scored.select(
        "incident_id", "is_held_out", IMPACT, exp(clipped).alias("predicted_impact_eur")
    )

    group_keys = ["risk_category", "severity"]
    medians = approximate_medians(training, "label", group_keys)
    global_median = approximate_medians(training, "label", []).scalar()
    held_out = join_lookup(
        held_out_rows(scored), medians, group_keys, match_nulls=True
    ).withColumn("median", coalesce("median", global_median))
    errors = [
        avg(F.abs(col(column) - col("label"))) for column in ("prediction", "median")
    ]
    return TrainingRun(
        experiment.store_predictions(predictions),
        experiment.store_score_card(held_out, "mean_abs_log_error", *errors),
    )


def train_slow_resolution_model(
    fact: DataFrame,
    held_out_from: date,
    as_of: date,
    warehouse: Warehouse,
    iterations: int = 20,
) -> TrainingRun:
    """Fit a logistic regression to predict whether an incident stays open for more than 30 days.

    Incidents at most 30 days old at ``as_of`` are scored but excluded from training and evaluation.
    """
    experiment = Experiment(warehouse, "slow_resolution")
    is_old_enough = datediff(lit(as_of), "date_occurred") > SLOW_AFTER_DAYS
    features = {
        **{
            name: col(name)
            for name in (*_LABEL_COLUMNS, "reported_by_role", "control_failure")
        },
        **{name: _log2_bucket(col(name)) for name in (IMPACT, "reporting_lag_days")},
    }
    examples = materialize(
        fact.select(
            "incident_id",
            (col("date_occurred") >= held_out_from).alias("is_held_out"),
            when(is_old_enough, col("age_days") > SLOW_AFTER_DAYS).alias("is_slow"),
            *[value.alias(name) for name, value in features.items()],
        )
    ).withColumn("label", col("is_slow").cast("double"))

    if training_rows(examples).isEmpty():
        scored = examples
        probability = lit(None).cast("double")
    else:
        regression = LogisticRegression(
            family="binomial",
            regParam=1e-5,
            standardization=False,
            maxIter=iterations,
            tol=1e-4,
        )
        scored = _fit_and_score(examples, list(features), regression, experiment)
        probability = vector_to_array(col("probability"))[1]
    predictions = experiment.store_predictions(
        scored.select(
            "incident_id",
            "is_held_out",
            "is_slow",
            probability.alias("slow_probability"),
        )
    )
    held_out = held_out_rows(
        predictions.withColumn("label", col("is_slow").cast("double"))
    )
    scores = lit(_area_under_roc(held_out)), lit(_BASELINE_AUC)
    return TrainingRun(
        predictions, experiment.store_score_card(held_out, "roc_auc", *scores)
    )


def _fit_and_score(
    examples: DataFrame,
    feature_cols: Sequence[str],
    regression: Estimator,
    experiment: Experiment,
) -> DataFrame:
    training = training_rows(examples)
    statistics = experiment.store_statistics(
        compute_target_statistics(training, feature_cols)
    )
    assembler = VectorAssembler(
        inputCols=target_encoding_columns(feature_cols), outputCol="features"
    )
    encoded = with_target_encoding(
        training, statistics, feature_cols, are_training=True
    )
    model = experiment.fit([assembler, regression], encoded)
    return model.transform(with_target_encoding(examples, statistics, feature_cols))


def _log2_bucket(value: Column) -> Column:
    """Bucket a value on a signed log2 scale so the model can capture nonlinear effects."""
    return signum(value) * ceil(log2(1 + F.abs(value)))


def _area_under_roc(held_out: DataFrame) -> float | None:
    scored = held_out.filter(col("slow_probability").isNotNull())
    if scored.isEmpty():
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="slow_probability").evaluate(
        scored
    )
