"""Shared training utilities for persisting models, predictions and evaluation metrics."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from lossbook.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class TrainingRun:
    """Stored predictions and a one-row score card with held-out model and baseline scores."""

    predictions: DataFrame
    score_card: DataFrame


@dataclass(frozen=True)
class Experiment:
    """Manages the artifacts of a named model in a warehouse."""

    warehouse: Warehouse
    name: str

    @property
    def model_path(self) -> str:
        """Directory of the saved model, for use with ``PipelineModel.load``."""
        return self.warehouse.path(f"{self.name}_model")

    def fit(
        self, stages: list[Estimator | Transformer], training: DataFrame
    ) -> PipelineModel:
        """Fit, save and reload the pipeline, so that scoring uses the persisted model."""
        Pipeline(stages=stages).fit(training).write().overwrite().save(self.model_path)
        return PipelineModel.load(self.model_path)

    def store_statistics(self, statistics: DataFrame) -> DataFrame:
        """Overwrite the model's target statistics table and return the saved copy."""
        table = Table(
            f"{self.name}_statistics", statistics.schema, partition_by=("field",)
        )
        return self.warehouse.replace(table, statistics)

    def store_predictions(self, predictions: DataFrame) -> DataFrame:
        """Overwrite the predictions table."""
        return self.warehouse.replace(Table(f"{self.name}_predictions"), predictions)

    def store_score_card(
        self,
        held_out: DataFrame,
        metric: str,
        model_score: Column,
        baseline_score: Column,
    ) -> DataFrame:
        """Compute model and baseline scores on the held-out rows and overwrite the score card."""
        score_card = held_out.agg(
            lit(metric).alias("metric"),
            count("*").alias("held_out_rows"),
            model_score.cast("double").alias("model_score"),
            baseline_score.cast("double").alias("baseline_score"),
        )
        return self.warehouse.replace(Table(f"{self.name}_score_card"), score_card)


def training_rows(examples: DataFrame) -> DataFrame:
    """Return the labelled examples in the training set."""
    return examples.filter("label IS NOT NULL AND NOT is_held_out")


def held_out_rows(examples: DataFrame) -> DataFrame:
    """Return the labelled examples held out for evaluation."""
    return examples.filter("label IS NOT NULL AND is_held_out")
