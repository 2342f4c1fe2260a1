"""Keyword classification of reports, using a rule set defined in code or a table of phrases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count_if,
    element_at,
    explode,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    struct,
    transform,
)

from lossbook.functions.rules import BUILT_IN_RULES, NO_RULE, RuleSet
from lossbook.functions.text import WORD_CHARACTER, WORD_END, WORD_START, null_to_empty
from lossbook.operators.dedupe import deduplicate_by_key
from lossbook.operators.lookup import join_lookup, join_materialized


def classify_by_rules(
    reports: DataFrame, rules: RuleSet = BUILT_IN_RULES, text_col: str = "incident_text"
) -> DataFrame:
    """Add the ``rule_no``, ``risk_category`` and ``severity`` of the first matching rule.

    This is a plain projection, so it also works on streaming DataFrames.
    """
    rule_no = col("rule_no")
    return (
        reports.withColumn("_lowered", _lowered(text_col))
        .withColumn("rule_no", rules.first_match(col("_lowered")))
        .withColumn("risk_category", rules.category_of(rule_no))
        .withColumn("severity", rules.severity_of(rule_no))
        .drop("_lowered")
    )


def label_reports(reports: DataFrame, rules: RuleSet = BUILT_IN_RULES) -> DataFrame:
    """Apply :func:`classify_by_rules` and deduplicate by ``report_id``."""
    return deduplicate_by_key(classify_by_rules(reports, rules), "report_id")


def rule_coverage(reports: DataFrame, rules: RuleSet = BUILT_IN_RULES) -> DataFrame:
    """Count each rule's matches, first matches, and matches overridden by another category.

    Rule 0 represents the reports that match no rule.
    """
    matches = array(*[rule.is_found_in(col("lowered")) for rule in rules.rules])
    evaluated = reports.withColumn("lowered", _lowered("incident_text")).withColumn(
        "hits", matches
    )
    outcomes = deduplicate_by_key(evaluated, "report_id").select(
        "hits", array_position("hits", True).cast("int").alias("winner")
    )

    def aggregate_coverage(rule_no: int) -> Column:
        is_first_match = col("winner") == rule_no
        is_match = is_first_match if rule_no == NO_RULE else element_at("hits", rule_no)
        category_differs = rules.category_of(col("winner")) != rules.category_of(
            lit(rule_no)
        )
        return struct(
            lit(rule_no).alias("rule_no"),
            count_if(is_match).alias("matched"),
            count_if(is_first_match).alias("decided"),
            count_if(is_match & category_differs).alias("overridden"),
        )

    rule_stats = array(*map(aggregate_coverage, range(len(rules.rules) + 1)))
    return outcomes.agg(rule_stats.alias("per_rule")).select(inline("per_rule"))


def classify_by_phrases(reports: DataFrame, phrase_rules: DataFrame) -> DataFrame:
    """Classify each report by the matching literal phrase with the lowest ``rule_id``.

    A whole-word match must contain the phrase's longest token, so an equi-join on that token finds
    the candidate rules, and only those are matched against the text. That join excludes the report
    text. The cost is nearly independent of the number of rules. ``phrase_rules`` should be
    materialized.
    """
    phrase = lower("phrase")
    tokens_with_length = transform(
        _anchor_tokens(phrase), lambda token: struct(length(token), token.alias("word"))
    )
    rule_index = phrase_rules.filter(phrase != "").select(
        array_max(tokens_with_length)["word"].alias("anchor"),
        phrase.alias("phrase"),
        "rule_id",
    )
    lowercased = reports.select("report_id", _lowered("incident_text").alias("text"))
    texts = deduplicate_by_key(lowercased, "report_id")
    tokens = texts.select(
        "report_id", explode(_anchor_tokens(col("text"))).alias("anchor")
    )
    candidates = (
        join_lookup(tokens, rule_index, ["anchor"], "inner")
        .groupBy("report_id")
        .agg(collect_list(struct("rule_id", "phrase")).alias("candidates"))
    )

    def is_match(rule: Column) -> Column:
        # A lowercased phrase cannot contain \E, which would end the regex quoting early.
        pattern = concat(lit(rf"{WORD_START}\Q"), rule["phrase"], lit(rf"\E{WORD_END}"))
        return contains("text", rule["phrase"]) & regexp_like("text", pattern)

    best_matches = (
        texts.join(candidates, "report_id", "left")
        .withColumn(
            "found", F.filter(coalesce("candidates", array()), is_match)["rule_id"]
        )
        .selectExpr(
            "report_id", "array_min(found) AS rule_id", "size(found) AS matching_rules"
        )
    )
    return join_materialized(best_matches, phrase_rules, ["rule_id"]).select(
        "report_id",
        "rule_id",
        coalesce("risk_category", lit(BUILT_IN_RULES.default_category)).alias(
            "risk_category"
        ),
        coalesce("severity", lit(BUILT_IN_RULES.default_severity)).alias("severity"),
        "matching_rules",
    )


def _lowered(text_col: str) -> Column:
    return lower(null_to_empty(col(text_col)))


def _anchor_tokens(text: Column) -> Column:
    """Return the distinct word tokens, plus an empty token so phrases without words can match."""
    tokens = regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0)
    return array_union(tokens, array(lit("")))
