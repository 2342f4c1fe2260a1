"""Schema definitions for input tables and the tables that jobs maintain."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Name of the incident loss column in every table.
IMPACT = "financial_impact_eur"


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*base_fields, *new_fields])


REGISTER_ENTRY = _build_schema(
    incident_id=STRING,
    date_occurred=DATE,
    date_reported=DATE,
    business_unit=STRING,
    region=STRING,
    risk_category=STRING,
    sub_category=STRING,
    description=STRING,
    severity=STRING,
    financial_impact_eur=DOUBLE,
    status=STRING,
    resolution_days=DOUBLE,
    reported_by_role=STRING,
    control_failure=BOOLEAN,
)

# Exports have the same columns as a register entry, all as strings.
EXPORT_COLUMNS = tuple(REGISTER_ENTRY.names)

EXPORT_RECORD = _build_schema(
    file_id=LONG,
    file_name=STRING,
    delivered_at=TIMESTAMP_NTZ,
    record_no=INT,
    problem=STRING,
    **dict.fromkeys(EXPORT_COLUMNS, STRING),
)

FACT = _build_schema(
    *REGISTER_ENTRY,
    severity_score=INT,
    reporting_lag_days=INT,
    month=STRING,
    quarter=STRING,
    age_days=DOUBLE,
    aging_bucket=STRING,
)

# Fact schema for exports with timestamps in their date columns.
TIMED_FACT = _build_schema(
    **{f.name: TIMESTAMP_NTZ if f.dataType == DATE else f.dataType for f in FACT}
)

LANDED = _build_schema(
    landing_seq=LONG,
    landed_at=TIMESTAMP_NTZ,
    source_system=STRING,
    incident_id=STRING,
    date_occurred=STRING,
    business_unit=STRING,
    region=STRING,
    risk_category=STRING,
    sub_category=STRING,
    severity=STRING,
    financial_impact_eur=DOUBLE,
    status=STRING,
)

BRONZE = _build_schema(*LANDED, load_id=STRING)

LOSS_SKETCH = _build_schema(
    risk_category=STRING, severity=STRING, sketch=BinaryType(), load_id=STRING
)

SILVER_INCIDENT = _build_schema(
    incident_id=STRING,
    date_occurred=DATE,
    business_unit=STRING,
    region=STRING,
    risk_category=STRING,
    sub_category=STRING,
    severity=STRING,
    financial_impact_eur=DOUBLE,
    status=STRING,
    severity_score=INT,
    month=STRING,
)

# The silver table also tracks each row's source record and whether it included a loss amount.
SILVER = _build_schema(*SILVER_INCIDENT, landing_seq=LONG, impact_stated=BOOLEAN)

CURRENT_INCIDENT = _build_schema(
    *LANDED, amendments=LONG, last_changed_at=TIMESTAMP_NTZ, month=STRING
)

REMOVED_INCIDENT = _build_schema(incident_id=STRING)

INPUT_SCHEMAS = {
    "raw_incidents": _build_schema(
        ingest_seq=LONG, **dict.fromkeys(EXPORT_COLUMNS, STRING)
    ),
    "export_files": _build_schema(
        file_id=LONG, file_name=STRING, delivered_at=TIMESTAMP_NTZ, content=STRING
    ),
    "landed_incidents": LANDED,
    "incident_updates": _build_schema(
        update_id=LONG,
        incident_id=STRING,
        changed_at=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
        change_type=STRING,
        status=STRING,
        severity=STRING,
        financial_impact_eur=DOUBLE,
        merged_into=STRING,
    ),
    "incident_reports": _build_schema(
        report_id=LONG,
        submitted_at=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
        incident_id=STRING,
        business_unit=STRING,
        region=STRING,
        reported_by_role=STRING,
        incident_text=STRING,
    ),
    "report_batches": _build_schema(
        batch_id=LONG, file_name=STRING, delivered_at=TIMESTAMP_NTZ, content=STRING
    ),
    "model_replies": _build_schema(
        reply_id=LONG,
        report_id=LONG,
        replied_at=TIMESTAMP_NTZ,
        provider=STRING,
        latency_ms=INT,
        call_error=STRING,
        reply_text=STRING,
    ),
    "analyst_labels": _build_schema(
        label_id=LONG,
        report_id=LONG,
        analyst_id=LONG,
        labeled_at=TIMESTAMP_NTZ,
        risk_category=STRING,
        severity=STRING,
    ),
    "risk_taxonomy": _build_schema(sub_category=STRING, risk_category=STRING),
    "triage_rules": _build_schema(
        rule_id=LONG, phrase=STRING, risk_category=STRING, severity=STRING
    ),
}

# Text not submitted through the incident form is keyed by its SHA-256 hash.
TEXT_REPLY = _build_schema(
    *[field for field in INPUT_SCHEMAS["model_replies"] if field.name != "report_id"],
    report_id=STRING,
)

QUARANTINED_UPDATE = _build_schema(*INPUT_SCHEMAS["incident_updates"], reason=STRING)
