"""Subcommand handlers. Each returns the DataFrames to display, keyed by title."""

from argparse import Namespace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, split

from lossbook.catalog import get_all_queries
from lossbook.operators.dedupe import deduplicate_by_key
from lossbook.plans.classifier import job as classifier_job
from lossbook.plans.classifier.chat_client import ChatClient
from lossbook.plans.classifier.client import CallPolicy, ClientFactory
from lossbook.plans.classifier.records import MODEL_MODE
from lossbook.plans.dashboard.job import refresh_dashboard
from lossbook.plans.dashboard.measures import Slicers
from lossbook.plans.learning import incident_models, report_models
from lossbook.plans.lifecycle import job as lifecycle_job
from lossbook.plans.medallion import job as medallion_job
from lossbook.plans.medallion.layers import booked_incidents
from lossbook.plans.quality.export_checks import REGISTER_QUARANTINE, find_rejected_rows
from lossbook.plans.register import cycle, merge
from lossbook.plans.register import job as register_job
from lossbook.plans.register import reports as register_reports
from lossbook.plans.register.cleaning import clean_register
from lossbook.sources.csv_files import read_export, read_raw_csv
from lossbook.sources.deliveries import read_delivered_files
from lossbook.sources.tables import read_parquet, read_table, read_tables
from lossbook.sources.warehouse import Table, Warehouse
from lossbook.streaming.jobs import KEYED_TABLES, STREAM_JOBS
from lossbook.streaming.runner import StreamRunner

Results = dict[str, DataFrame]

_SQL_TABLES = (
    register_job.MONTHLY_SUMMARY,
    medallion_job.BRONZE,
    medallion_job.SILVER,
    medallion_job.GOLD_MONTHLY,
    medallion_job.GOLD_BUSINESS_UNITS,
    lifecycle_job.CURRENT_INCIDENTS,
    lifecycle_job.STATUS_HISTORY,
)


def register(options: Namespace, warehouse: Warehouse) -> Results:
    """Clean a register export and publish the fact table, its summary and a clean CSV."""
    if options.input_format == "csv" and options.quarantine:
        raw, malformed = read_export(warehouse.spark, options.input)
        warehouse.replace(register_job.MALFORMED_RECORDS, malformed)
    elif options.input_format == "csv":
        raw = read_raw_csv(warehouse.spark, options.input)
    elif options.input_format == "parquet":
        raw = read_parquet(warehouse.spark, options.input, "raw_incidents")
    else:
        raw = warehouse.spark.table(options.input)
    run = register_job.run_register(raw, warehouse, options.as_of, options.date_formats)
    if options.quarantine:
        warehouse.replace(
            REGISTER_QUARANTINE, find_rejected_rows(raw, options.date_formats)
        )
    category_counts = register_reports.value_counts(run.fact, ["risk_category"])
    return {
        "Run audit": run.audit,
        "Incidents by category": category_counts.orderBy("frequency_rank"),
    }


def merge_files(options: Namespace, warehouse: Warehouse) -> Results:
    """Upsert a directory of delivered CSV files into the published fact table."""
    files = read_delivered_files(warehouse.spark, options.input, "file_id")
    actions = merge.merge_export_files(
        files, warehouse, options.as_of, options.date_formats
    )
    return {
        "Merged": actions.groupBy("merge_action").count(),
        "In quarantine": warehouse.read(merge.EXPORT_QUARANTINE)
        .groupBy("problem")
        .count(),
        "Not read, to be renamed": files.filter("content IS NULL").select("file_name"),
    }


def monthly_cycle(options: Namespace, warehouse: Warehouse) -> Results:
    """Rebuild the register from the export, desk files and reports, and refresh the dashboard."""
    inputs = read_tables(warehouse.spark, options.data, *cycle.INPUTS)
    movements = cycle.run_cycle(*inputs, warehouse, options.as_of)
    return {"Months": movements.orderBy(desc("month"))}


def reports(_options: Namespace, warehouse: Warehouse) -> Results:
    """Print the five standard reports over the published fact table."""
    fact = warehouse.read(register_job.fact_table(warehouse))
    return {
        "Loss by category": register_reports.impact_by_category(fact),
        "High and Critical incidents by month": register_reports.high_severity_trend(
            fact
        ),
        "Incidents by unit and severity": register_reports.unit_severity_counts(fact),
        "Oldest unclosed control failures": register_reports.aging_backlog(fact),
        "Days to resolve by category": register_reports.resolution_by_category(fact),
    }


def sql(options: Namespace, warehouse: Warehouse) -> Results:
    """Run SQL queries over the fact table, medallion layers and streaming output tables."""
    for table in filter(
        warehouse.has, (register_job.fact_table(warehouse), *_SQL_TABLES)
    ):
        warehouse.read(table)
    for keyed_table in KEYED_TABLES:
        keyed_table.read(warehouse).createOrReplaceTempView(keyed_table.name)
    warehouse.spark.catalog.setCurrentDatabase(warehouse.namespace)
    return {
        statement: warehouse.spark.sql(statement) for statement in options.statements
    }


def dashboard(options: Namespace, warehouse: Warehouse) -> Results:
    """Rebuild the dashboard tables from the clean CSV."""
    clean_csv_path = options.input or warehouse.path(register_job.CLEAN_CSV)
    slicers = Slicers(options.regions, options.statuses, options.months)
    return {"Headline figures": refresh_dashboard(clean_csv_path, warehouse, slicers)}


def medallion(options: Namespace, warehouse: Warehouse) -> Results:
    """Rebuild the bronze, silver and gold layers and flag outliers."""
    landed = read_parquet(warehouse.spark, options.input, "landed_incidents")
    run = medallion_job.run_medallion(landed, warehouse)
    return {"Rows per layer": run.layer_counts, "Largest outliers": run.top_outliers}


def medallion_load(options: Namespace, warehouse: Warehouse) -> Results:
    """Apply an incremental load to the medallion layers, skipping it if already applied."""
    landed = read_parquet(warehouse.spark, options.input, "landed_incidents")
    medallion_job.add_load(landed, options.load_id, warehouse)
    return {"Completed loads": warehouse.read(medallion_job.LOADS)}


def apply_updates(options: Namespace, warehouse: Warehouse) -> Results:
    """Apply the change feed to the incident table and rebuild the status history."""
    if options.landed:
        landed = read_parquet(warehouse.spark, options.landed, "landed_incidents")
        lifecycle_job.load_incidents(landed, warehouse)
    updates = read_parquet(warehouse.spark, options.input, "incident_updates")
    incidents = lifecycle_job.apply_updates(updates, warehouse)
    lifecycle_job.publish_status_history(
        warehouse.read(lifecycle_job.UPDATE_LOG), warehouse
    )
    return {
        "Incidents by status": incidents.groupBy("status").count(),
        "In quarantine": warehouse.read(lifecycle_job.UPDATE_QUARANTINE)
        .groupBy("reason")
        .count(),
    }


def classify_files(options: Namespace, warehouse: Warehouse) -> Results:
    """Classify the report texts in a directory of JSON files and summarize each file."""
    client_factory = _get_client_factory(options)
    if (options.mode == MODEL_MODE) != (client_factory is not None):
        raise SystemExit("--mode live and one of --client and --chat need each other")
    batches = read_delivered_files(warehouse.spark, options.input, "batch_id")
    run = classifier_job.classify_files(
        batches, warehouse, client_factory, _build_call_policy(options)
    )
    lines = run.summaries.select(
        "batch_id", explode(split("summary", "\n")).alias("summary")
    )
    return {"Executive summaries": lines, "Rejected files": run.rejected_files}


def classify_reports(options: Namespace, warehouse: Warehouse) -> Results:
    """Classify incident reports with an LLM, falling back to keyword rules."""
    spark = warehouse.spark
    incident_reports = read_parquet(spark, options.input, "incident_reports")
    replies = (
        read_parquet(spark, options.replies, "model_replies")
        if options.replies
        else None
    )
    run = classifier_job.classify_reports(
        incident_reports,
        warehouse,
        replies,
        _get_client_factory(options),
        _build_call_policy(options),
    )
    if options.register:
        metadata = deduplicate_by_key(
            incident_reports.drop("incident_text"), "report_id"
        )
        merge.register_reports(
            metadata.join(run.records, "report_id"), warehouse, options.as_of
        )
    return {"Reports by mode and fallback reason": run.fallback_counts}


def learn(options: Namespace, warehouse: Warehouse) -> Results:
    """Train and save a model, store its predictions and evaluate it on the holdout period."""
    spark = warehouse.spark
    data_dir = options.data
    holdout_start = options.held_out_from
    if options.model == "impact":
        incidents = booked_incidents(read_table(spark, data_dir, "landed_incidents"))
        run = incident_models.train_impact_model(incidents, holdout_start, warehouse)
    elif options.model == "slow-resolution":
        fact = clean_register(
            read_table(spark, data_dir, "raw_incidents"), options.as_of
        )
        run = incident_models.train_slow_resolution_model(
            fact, holdout_start, options.as_of, warehouse
        )
    else:
        texts, labels = read_tables(
            spark, data_dir, "incident_reports", "analyst_labels"
        )
        is_category = options.model == "category"
        train = (
            report_models.learn_category
            if is_category
            else report_models.learn_severity
        )
        run = train(texts, labels, holdout_start, warehouse)
    return {"Held-out score": run.score_card}


def stream(options: Namespace, warehouse: Warehouse) -> Results:
    """Run a streaming job, resuming from its last checkpoint."""
    runner = StreamRunner(warehouse, options.interval)
    return {"Stored rows": STREAM_JOBS[options.job].run(options.data, runner)}


def query(options: Namespace, warehouse: Warehouse) -> Results:
    """Run a named query on a directory of input tables and store its result."""
    result = get_all_queries()[options.name](warehouse.spark, options.data)
    return {options.name: warehouse.replace(Table(f"{options.name}_result"), result)}


def _get_client_factory(options: Namespace) -> ClientFactory | None:
    if options.chat:
        return ChatClient(
            *options.chat, options.key_variable, request_options=options.request_options
        ).connect
    return options.client


def _build_call_policy(options: Namespace) -> CallPolicy:
    return CallPolicy(
        tasks=options.tasks,
        threads=options.threads,
        flush_every=options.flush_every,
        retry_failed=options.retry_failed,
    )
