"""Cluster reports that match no keyword rule into themes."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
)

from lossbook.functions.rules import NO_RULE
from lossbook.functions.text import words
from lossbook.operators.dedupe import top_per_group
from lossbook.plans.classifier.keywords import label_reports
from lossbook.sources.scratch import materialize

# Theme ID for reports with no words left after tokenization.
NO_THEME = 0


def cluster_unmatched_reports(
    reports: DataFrame,
    num_themes: int = 40,
    words_per_theme: int = 8,
    num_features: int = 2**13,
    iterations: int = 10,
) -> DataFrame:
    """Cluster unmatched reports by their text and return one summary row per cluster.

    Each unmatched report is counted exactly once. ``typical_words`` are frequent in the theme
    and rare outside it; ``latest_received_at`` shows whether the theme is still active.
    """
    unmatched = materialize(
        label_reports(reports)
        .filter(col("rule_no") == NO_RULE)
        .select(
            "report_id",
            "received_at",
            array_distinct(words(col("incident_text"), min_letters=4)).alias("words"),
        )
    )
    clustered = materialize(
        _assign_themes(unmatched, num_themes, num_features, iterations)
    )
    theme_stats = clustered.groupBy("theme_id").agg(
        count("*").alias("report_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("latest_received_at"),
        F.min("report_id").alias("example_report_id"),
    )
    summary = theme_stats.join(
        _typical_words(clustered, words_per_theme), "theme_id", "left"
    )
    return summary.withColumn("typical_words", coalesce("typical_words", array()))


def _assign_themes(
    unmatched: DataFrame, num_themes: int, num_features: int, iterations: int
) -> DataFrame:
    """Add ``theme_id`` using k-means with cosine distance on TF-IDF vectors."""
    has_words = size("words") > 0
    empty_reports = unmatched.filter(~has_words).withColumn("theme_id", lit(NO_THEME))
    if unmatched.filter(has_words).isEmpty():
        return empty_reports
    hashing_tf = HashingTF(
        inputCol="words", outputCol="present", numFeatures=num_features
    )
    tf_idf = Pipeline(
        stages=[hashing_tf, IDF(inputCol="present", outputCol="features")]
    )
    # Add an empty document so that words appearing in every report keep a nonzero IDF.
    empty_doc = unmatched.sparkSession.range(1).select(array())
    vectors = tf_idf.fit(unmatched.select("words").union(empty_doc)).transform(
        unmatched
    )
    # Unlike the block solver, the row solver handles fewer distinct reports than clusters.
    k_means = KMeans(
        k=num_themes, distanceMeasure="cosine", solver="row", maxIter=iterations, seed=0
    )
    clustered = k_means.fit(vectors.filter(has_words)).transform(
        vectors.filter(has_words)
    )
    theme_id = (col("prediction") + 1).alias("theme_id")
    return clustered.select(*unmatched.columns, theme_id).union(empty_reports)


def _typical_words(clustered: DataFrame, top_n: int) -> DataFrame:
    occurrences = clustered.select("theme_id", explode("words").alias("word"))
    counts = occurrences.groupBy("theme_id", "word").count()
    exclusivity = col("count") / F.sum("count").over(Window.partitionBy("word"))
    scored = counts.withColumn("score", col("count") * exclusivity)
    top_words = top_per_group(
        scored, ["theme_id"], [desc("score"), "word"], top_n, "place"
    )
    ranked_words = sort_array(collect_list(struct("place", "word")))
    return top_words.groupBy("theme_id").agg(
        ranked_words["word"].alias("typical_words")
    )
