"""Parse LLM replies whose JSON may be embedded in other text, malformed or missing fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    equal_null,
    from_json,
    lit,
    regexp_extract,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from lossbook.functions.parsing import parse_number
from lossbook.operators.dedupe import deduplicate_by_key, first_per_key
from lossbook.taxonomy import CATEGORIES, UNKNOWN_LABEL

OK = "ok"
CALL_FAILED = "call_failed"
BAD_JSON = "bad_json"
BAD_IMPACT = "bad_impact"

ESTIMATE = "estimated_financial_impact_eur"

# JSON keys expected in a reply, also used as the field names of a classification record.
RECORD_FIELDS = (
    "risk_category",
    "severity",
    ESTIMATE,
    "recommended_action",
    "key_entities",
    "rationale",
)

_TEXT_FIELDS = (
    "risk_category string, severity string, recommended_action string,"
    " key_entities array<string>, rationale string"
)

# JSON values that are treated as an estimated loss of zero.
_EMPTY_JSON_VALUES = ("null", "false", '""', "[]", "{}")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add each reply's ``outcome`` and six typed fields, which are null unless it is ``ok``.

    The JSON object is extracted from the first opening brace to the last closing brace. Missing
    keys get defaults, explicit nulls are preserved, and labels are not validated.
    """
    # try_parse_json ignores trailing content. To detect it, wrap the object in an array with the
    # reply's hash as a sentinel, which is the second element only if nothing follows the object.
    json_text = regexp_extract("reply_text", r"(?s)\A[^{]*+(\{.*\})", 1)
    sentinel = xxhash64("reply_text")
    wrapped = try_parse_json(concat(lit("["), json_text, lit(","), sentinel, lit("]")))
    is_single_object = equal_null(
        try_variant_get("_sealed", "$[1]", "bigint"), sentinel
    )

    outcome = (
        when(col("call_error").isNotNull() | col("reply_text").isNull(), CALL_FAILED)
        .when(~is_single_object, BAD_JSON)
        .when(col(ESTIMATE).isNull(), BAD_IMPACT)
        .otherwise(OK)
    )
    # Variants store integers of over 38 digits as doubles; from_json preserves the original text.
    raw_fields = when(
        col("reply_text").rlike("[0-9]{39}"), from_json(json_text, _TEXT_FIELDS)
    )
    fields = {
        "risk_category": _get_field_or_default(
            "risk_category", "string", lit(UNKNOWN_LABEL)
        ),
        "severity": _get_field_or_default("severity", "string", lit(UNKNOWN_LABEL)),
        ESTIMATE: col(ESTIMATE),
        "recommended_action": _get_field_or_default(
            "recommended_action", "string", lit("")
        ),
        "key_entities": _get_field_or_default("key_entities", "array<string>", array()),
        "rationale": _get_field_or_default("rationale", "string", lit("")),
    }
    is_ok = col("outcome") == OK
    return (
        replies.withColumns({"_sealed": wrapped, "_as_written": raw_fields})
        .withColumn(ESTIMATE, to_json(_get_field(ESTIMATE, "variant")))
        .withColumn(ESTIMATE, _parse_estimate(col(ESTIMATE)))
        .withColumn("outcome", outcome)
        .select(
            *replies.columns,
            "outcome",
            *[when(is_ok, fields[name]).alias(name) for name in RECORD_FIELDS],
        )
    )


def _get_field(key: str, data_type: str) -> Column:
    return try_variant_get("_sealed", f"$[0].{key}", data_type)


def _get_field_or_default(key: str, data_type: str, default: Column) -> Column:
    default_if_missing = when(_get_field(key, "variant").isNull(), default)
    return coalesce(
        f"_as_written.{key}", _get_field(key, data_type), default_if_missing
    )


def _parse_estimate(json_text: Column) -> Column:
    """Parse the estimate's JSON text as a number, returning null if it is invalid."""
    return (
        when(json_text.isNull() | json_text.isin(*_EMPTY_JSON_VALUES), 0.0)
        .when(json_text == "true", 1.0)
        .when(json_text.startswith('"'), parse_number(_get_field(ESTIMATE, "string")))
        .otherwise(parse_number(json_text))
    )


def get_model_answers(replies: DataFrame) -> DataFrame:
    """Return the ``outcome`` and parsed ``answer`` struct of each report's first reply."""
    parsed = parse_replies(replies).select(
        "report_id", "reply_id", "outcome", struct(*RECORD_FIELDS).alias("answer")
    )
    return first_per_key(parsed, ["report_id"], ["reply_id"]).drop("reply_id")


def compute_call_health(replies: DataFrame) -> DataFrame:
    """Summarize failed calls, unusable or off-taxonomy replies and latency by provider and day."""
    outcome = col("outcome")
    in_taxonomy = coalesce(col("risk_category").isin(*CATEGORIES), lit(False))
    return (
        deduplicate_by_key(parse_replies(replies), "reply_id")
        .groupBy("provider", col("replied_at").cast("date").alias("reply_date"))
        .agg(
            count("*").alias("calls"),
            count_if(outcome == CALL_FAILED).alias("failed_calls"),
            count_if(outcome.isin(BAD_JSON, BAD_IMPACT)).alias("unusable_replies"),
            count_if((outcome == OK) & ~in_taxonomy).alias("off_taxonomy"),
            (count_if(outcome != OK) / count("*")).alias("fallback_rate"),
            avg("latency_ms").alias("avg_latency_ms"),
        )
    )
