"""File-based jobs for validation, ingestion, profiling, dataset building, training and scoring.

Each job takes its input and output paths, returns the data it wrote, and is safe to rerun.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from order_insights.functions.delivery import APPROVED
from order_insights.modeling.alerts import rank_by_risk
from order_insights.modeling.evaluation import (
    HOLDOUT_START,
    LABEL_KNOWN_AT,
    is_approved_on_or_after,
    quality,
    is_label_known_before,
    with_label_time,
)
from order_insights.modeling.model import INPUTS, LateRiskModel, fit_model
from order_insights.operators.orders import (
    KNOWN_AT_APPROVAL,
    build_order_dataset,
    require_no_leakage,
    with_time_features,
)
from order_insights.operators.profiling import compute_control_totals
from order_insights.operators.shaping import create_literal_df, union_all
from order_insights.operators.table_profile import get_section_builders
from order_insights.operators.validation import (
    ABSENT_COLUMN,
    UNDECLARED_COLUMN,
    WRONG_TYPE,
    Prefixes,
    conform_to_schema,
    failure_summary,
    filter_failures_by_row_range,
    find_failures,
)
from order_insights.rules import TableSchema
from order_insights.schemas import CUSTOMERS, ITEMS, RAW_TABLES, ROW_NO
from order_insights.session import run_in_parallel
from order_insights.sources.any_table import read_any_table
from order_insights.sources.csv_exports import (
    POSITION,
    resolve_export_paths,
    load_order_tables,
    open_raw_table,
)
from order_insights.sources.csv_files import CsvText, require_columns, write_csv
from order_insights.sources.storage import (
    Path,
    child,
    materialize,
    union_materialized,
    releases_scratch,
    require_input,
    require_parent,
    require_replaceable,
)
from order_insights.sources.tables import (
    ORDER_UPDATES_SCHEMA,
    read_tables,
    table_path,
    write_table,
)
from order_insights.streaming.orders import order_risk
from order_insights.streaming.runner import read_parquet_stream

logger = logging.getLogger(__name__)

# Required columns of orders, items and customers, in addition to the order timestamps.
DATASET_INPUTS = (
    ("order_id", "customer_id", "order_status"),
    ("order_id", "order_item_id", "price", "freight_value"),
    ("customer_id", "customer_city", "customer_state"),
)


@releases_scratch
def validate_export(
    spark: SparkSession,
    input_dir: Path,
    failures_path: Path,
    summary_path: Path,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate the nine raw CSV files, write all failures and a summary, and return the summary.

    Rule violations are reported without failing the job. A missing or unreadable file fails it.
    """
    tables, failures_by_table = _load_and_validate_export(spark, input_dir, file_names)
    failures = union_materialized(list(failures_by_table.values()))
    write_csv(failures, failures_path, create_parent=True)
    failure_counts = failure_summary(failures)
    # Safe to collect: there is at most one row per declared rule.
    summary_rows = failure_counts.collect()
    summary = create_literal_df(spark, failure_counts.schema, summary_rows)
    write_csv(summary, summary_path, create_parent=True)

    for name, table in tables.items():
        n_failures = sum(row.ocorrencias for row in summary_rows if row.table == name)
        level = logging.WARNING if n_failures else logging.INFO
        logger.log(
            level, "%s: %d failure(s) in %d rows", name, n_failures, table.n_rows
        )
    for row in summary_rows[:10]:
        logger.info("Common error: %s, %s, %s: %d", *row)
    return summary


@releases_scratch
def ingest_export(
    spark: SparkSession,
    input_dir: Path,
    data_dir: Path,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the nine raw CSV files into a data directory that the plans can read.

    Every record is kept, with its position as ``row_no``. Extra columns are dropped, and missing
    columns and unparseable numbers become null; the ``ingest_failures`` CSV reports all three.
    Nothing is written unless all files are readable. Returns control totals of the written tables.
    """
    for schema in RAW_TABLES:
        require_replaceable(spark, table_path(data_dir, schema.name))
    schema_checks = (UNDECLARED_COLUMN, ABSENT_COLUMN, WRONG_TYPE)
    tables, failures_by_table = _load_and_validate_export(
        spark, input_dir, file_names, schema_checks, lazy=True
    )
    failures_path = child(data_dir, "ingest_failures")
    require_replaceable(spark, failures_path)

    def ingest_table(schema: TableSchema) -> tuple[DataFrame, DataFrame]:
        # The write already parses every number, so the report only rescans files with parse errors.
        parse_errors = Observation()
        conformed = conform_to_schema(
            tables[schema.name].rows, schema, POSITION, parse_errors
        )
        table = write_table(conformed, table_path(data_dir, schema.name))
        return table, filter_failures_by_row_range(
            failures_by_table[schema.name], **parse_errors.get
        )

    written_tables, failure_dfs = zip(*run_in_parallel(ingest_table, RAW_TABLES))
    failures = materialize(union_all(failure_dfs))
    write_csv(failures, failures_path, create_parent=True)
    for row in failure_summary(failures).collect():
        logger.warning("Not loaded as given: %s, %s, %s: %d", *row)
    return compute_control_totals(dict(zip(tables, written_tables)), ROW_NO)


@releases_scratch
def profile_table(spark: SparkSession, input_path: Path, report_dir: Path) -> DataFrame:
    """Profile any CSV or Parquet table, and write one Parquet table per section of the profile.

    The table name is derived from the file name. Returns the ``columns`` section.
    """
    table_name = os.fspath(input_path).rstrip("/").rpartition("/")[2].partition(".")[0]
    builders = get_section_builders(table_name, read_any_table(spark, input_path))
    sections = run_in_parallel(
        lambda key: write_table(builders[key](), child(report_dir, key)), builders
    )
    return dict(zip(builders, sections))["columns"]


def build_dataset(
    spark: SparkSession,
    orders_path: Path,
    items_path: Path,
    customers_path: Path,
    output_path: Path,
) -> DataFrame:
    """Build a CSV of features and labels, one row per order, from three CSV exports."""
    require_parent(spark, output_path)
    tables = load_order_tables(spark, orders_path, items_path, customers_path)
    for table, path, required_columns in zip(
        tables, (orders_path, items_path, customers_path), DATASET_INPUTS
    ):
        require_columns(table, required_columns, path)
    dataset = with_time_features(build_order_dataset(*tables))
    write_csv(dataset, output_path)
    return dataset


def publish_features(
    orders: DataFrame,
    features_path: Path,
    feature_columns: Sequence[str] = KNOWN_AT_APPROVAL,
    also_safe: Sequence[str] = (),
) -> DataFrame:
    """Check ``feature_columns`` for leakage and write them as Parquet, keyed by order id.

    Each feature must be known at approval or listed in ``also_safe``.
    """
    require_no_leakage(feature_columns, also_safe)
    return write_table(orders.select("order_id", *feature_columns), features_path)


def publish_labels(history: DataFrame, labels_path: Path) -> DataFrame:
    """Write each order's label as Parquet, with the time it became available for training."""
    labels = with_label_time(history).select("order_id", "is_late", LABEL_KNOWN_AT)
    return write_table(labels, labels_path)


@releases_scratch
def train(
    spark: SparkSession,
    features_path: Path,
    labels_path: Path,
    model_path: Path,
    holdout_start: date | None = HOLDOUT_START,
    also_safe: Sequence[str] = (),
) -> DataFrame:
    """Fit and save the late-risk model, log evaluation metrics, and return the holdout scores.

    The model is trained on orders delivered before ``holdout_start`` and evaluated on orders
    approved on or after it. If it is None, all orders are used for training and evaluation is
    skipped. Every feature column must be known at approval or listed in ``also_safe``.
    """
    features = spark.read.parquet(require_input(spark, features_path))
    require_no_leakage(features.columns, also_safe)
    labels = spark.read.parquet(require_input(spark, labels_path))
    history = features.select("order_id", APPROVED, *INPUTS).join(labels, "order_id")
    model = fit_model(
        history.filter(is_label_known_before(holdout_start))
        if holdout_start
        else history
    )
    model.save(spark, model_path)

    holdout = history.filter(
        is_approved_on_or_after(holdout_start) if holdout_start else F.lit(False)
    )
    scores = materialize(
        model.score(holdout).select("order_id", "is_late", "late_probability")
    )
    if holdout_start:
        logger.info("Held-out quality: %s", quality(scores).first().asDict())
    return scores


def score(
    spark: SparkSession, features_path: Path, model_path: Path, predictions_path: Path
) -> DataFrame:
    """Rank orders by late-delivery probability using a saved model, and write the result as CSV."""
    require_parent(spark, predictions_path)
    features = spark.read.parquet(require_input(spark, features_path))
    scored = LateRiskModel.load(spark, model_path).score(features)
    ranking = rank_by_risk(
        scored.select("order_id", "promised_days", "late_probability")
    )
    write_csv(ranking, predictions_path)
    return ranking


def score_feed(
    spark: SparkSession,
    feed_path: Path,
    data_dir: Path,
    model_path: Path,
    predictions_path: Path,
) -> DataFrame:
    """Score the orders approved in a change feed since the last run, keeping one row per order.

    ``data_dir`` contains the items and customers tables. ``predictions_path`` is a keyed table.
    """
    feed = read_parquet_stream(spark, feed_path, ORDER_UPDATES_SCHEMA)
    items, customers = read_tables(spark, data_dir, (ITEMS, CUSTOMERS)).values()
    return order_risk(feed, items, customers, model_path, predictions_path).catch_up()


def _load_and_validate_export(
    spark: SparkSession,
    input_dir: Path,
    file_names: Mapping[str, str] | None,
    only: Prefixes = "",
    lazy: bool = False,
) -> tuple[dict[str, CsvText], dict[str, DataFrame]]:
    """Load and validate the nine tables in parallel, returning tables and failures by table name.

    Failures are materialized unless ``lazy`` is set, in which case the caller evaluates them.
    """
    paths = resolve_export_paths(spark, input_dir, file_names)

    def validate_table(schema: TableSchema) -> tuple[CsvText, DataFrame]:
        table = open_raw_table(spark, paths[schema.name], schema)
        failures = find_failures(table.rows, schema, POSITION, only)
        return table, failures if lazy else materialize(failures)

    tables, failure_dfs = zip(*run_in_parallel(validate_table, RAW_TABLES))
    return dict(zip(paths, tables)), dict(zip(paths, failure_dfs))
