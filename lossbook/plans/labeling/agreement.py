"""Inter-annotator agreement and consensus labels.

Each analyst has one vote per report, so votes per report are bounded by team size regardless of
relabeling. Reports with the same vote pattern (analysts and categories) are processed as a group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from lossbook.operators.lookup import join_materialized
from lossbook.plans.labeling.confusion import confusion_margins
from lossbook.plans.labeling.labels import get_latest_category_votes
from lossbook.sources.scratch import materialize

# Total weights within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9


def pairwise_agreement(labels: DataFrame) -> DataFrame:
    """Compute the agreement rate and Cohen's kappa for each pair of analysts who share a report."""
    pair_keys = ["analyst_a", "analyst_b"]
    confusion = (
        _group_vote_patterns(get_latest_category_votes(labels))
        .select("ballot", "reports", posexplode("ballot").alias("place", "a"))
        .withColumn("b", explode(F.slice("ballot", col("place") + 2, size("ballot"))))
        .groupBy(
            col("a.analyst_id").alias("analyst_a"),
            col("b.analyst_id").alias("analyst_b"),
            col("a.risk_category").alias("vote_a"),
            col("b.risk_category").alias("vote_b"),
        )
        .agg(F.sum("reports").alias("count"))
    )
    margins = confusion_margins(confusion, pair_keys, "vote_a", "vote_b")
    shared_count = F.sum("by_first")
    observed = F.sum("by_both") / shared_count
    expected = F.sum(col("by_first").cast("double") * col("by_second")) / F.pow(
        shared_count, 2
    )
    return margins.groupBy(*pair_keys).agg(
        shared_count.alias("shared_reports"),
        observed.alias("agreement"),
        try_divide(observed - expected, 1 - expected).alias("kappa"),
    )


def compute_consensus(labels: DataFrame, max_iterations: int = 10) -> DataFrame:
    """Choose each report's category by vote, weighting analysts by agreement with the consensus.

    Voting and reweighting alternate until the weights converge or ``max_iterations`` is reached.
    ``support`` is the winning category's share of the final weights.
    """
    votes = materialize(get_latest_category_votes(labels))
    vote_patterns = materialize(_group_vote_patterns(votes))
    multi_vote_count = (
        when(size("ballot") > 1, col("reports")).otherwise(0).alias("contested")
    )
    representative_votes = vote_patterns.select(
        "report_id", multi_vote_count, inline("ballot")
    )

    weighted_votes = representative_votes.withColumn("weight", lit(1.0))
    match_count = F.sum(
        when(col("risk_category") == col("winner"), col("contested")).otherwise(0)
    )
    for _ in range(max_iterations):
        weights = materialize(
            _with_winner(weighted_votes)
            .groupBy("analyst_id", "weight")
            .agg(((match_count + 1) / (F.sum("contested") + 2)).alias("next_weight"))
        )
        if weights.filter("weight != next_weight").isEmpty():
            break
        next_weights = weights.selectExpr("analyst_id", "next_weight AS weight")
        weighted_votes = join_materialized(
            representative_votes, next_weights, ["analyst_id"]
        )

    support_weight = when(col("risk_category") == col("winner"), col("next_weight"))
    return (
        _with_winner(join_materialized(votes, weights, ["analyst_id"]))
        .groupBy("report_id", "winner")
        .agg(
            count("*").cast("int").alias("votes"),
            (F.sum(support_weight) / F.sum("next_weight")).alias("support"),
        )
        .withColumnRenamed("winner", "risk_category")
    )


def _group_vote_patterns(votes: DataFrame) -> DataFrame:
    """Return each distinct vote pattern with its report count and a representative report ID."""
    vote_pattern = sort_array(collect_list(struct("analyst_id", "risk_category")))
    return (
        votes.groupBy("report_id")
        .agg(vote_pattern.alias("ballot"))
        .groupBy("ballot")
        .agg(count("*").alias("reports"), F.min("report_id").alias("report_id"))
    )


def _with_winner(votes: DataFrame) -> DataFrame:
    """Add each report's top category by total weight as ``winner``; break ties alphabetically."""
    report_window = Window.partitionBy("report_id")
    category_window = report_window.orderBy("risk_category").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    leading_category = when(
        col("tally") >= col("best") - _TIE_TOLERANCE, col("risk_category")
    )
    return (
        votes.withColumn("tally", F.sum("weight").over(category_window))
        .withColumn("best", F.max("tally").over(report_window))
        .withColumn("winner", F.min(leading_category).over(report_window))
    )
