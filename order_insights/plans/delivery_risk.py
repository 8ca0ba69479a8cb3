"""Delivery risk reports: late rates of the labeled order history by various dimensions."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from order_insights.functions.delivery import (
    APPROVED,
    DELIVERED,
    SHIPPED,
    lateness_label,
    promise_band_label,
)
from order_insights.functions.display import group_count_label, two_decimals
from order_insights.functions.times import days_between, parse_time
from order_insights.operators import risk_study
from order_insights.operators.crossed_effects import adjusted_levels
from order_insights.operators.joins import join_lookup
from order_insights.operators.ordering import rank_top_n
from order_insights.operators.orders import (
    labeled_history,
    require_unique_order_keys,
    with_customer,
    with_features,
    with_item_summary,
    with_time_features,
)
from order_insights.operators.rates import compute_late_rates, with_confidence_interval
from order_insights.operators.rollups import ITEM_MEASURES, deduplicate_catalogue
from order_insights.operators.statistics import QUARTILES, approximate_quantile
from order_insights.rules import TableSchema
from order_insights.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    ROW_NO,
    SELLERS,
    TRANSLATIONS,
)
from order_insights.session import run_in_parallel
from order_insights.sources.csv_files import write_csv
from order_insights.sources.storage import (
    Path,
    child,
    materialize,
    resolve_output_dir,
    releases_scratch,
)
from order_insights.sources.tables import read_order_tables, read_table

logger = logging.getLogger(__name__)

# Regularization: state and seller effects are shrunk as if each had this many extra average-risk orders.
EFFECT_PENALTY = 20.0


@releases_scratch
def delivery_risk_report(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Materialize the analysis table once, run the full risk analysis and write one CSV per report.

    CSV values are rounded to two decimals. Returns the unrounded late rates in long format: overall,
    and by promise band, seller count, state and purchase month.
    """
    output_root = resolve_output_dir(spark, output_dir)
    tables = read_order_tables(spark, data_dir)
    history = labeled_history(tables.orders)
    enriched_orders = with_features(history, tables.items, tables.customers).select(
        "is_late", "promised_days", "purchase_month", "customer_state", *ITEM_MEASURES
    )
    checks = [df.count for df in tables]
    checks.append(lambda: require_unique_order_keys(history, tables.customers))
    for name, df, n_rows in zip(
        tables._fields, tables, run_in_parallel(lambda check: check(), checks)
    ):
        logger.info(
            "%s: %d rows, %d columns", name, n_rows, len(df.drop(ROW_NO).columns)
        )

    analysis_df = materialize(enriched_orders)
    analysis_tasks = [
        lambda: materialize(risk_study.compute_rates_by_dimension(analysis_df)),
        lambda: risk_study.compute_promise_and_size_stats(analysis_df),
    ]
    rates, (promise_stats, size_medians) = run_in_parallel(
        lambda task: task(), analysis_tasks
    )
    band_label = promise_band_label(F.col("promise_band"))

    def select_rates(dimension: str, *columns: Column | str) -> DataFrame:
        dimension_rates = rates.filter(F.col("dimension") == dimension)
        return dimension_rates.select(
            *(columns or [dimension]), "pedidos", "taxa_atraso"
        )

    band_cols = F.col("promise_band").alias("band_no"), band_label.alias(
        "promised_days_group"
    )
    seller_label = group_count_label(F.col("seller_group"), F.col("pedidos"))
    reports = {
        "promised_days": promise_stats,
        "size_medians": size_medians,
        "labels": risk_study.compute_label_distribution(analysis_df),
        "promise_band": select_rates("promise_band", *band_cols),
        "seller_group": select_rates("seller_group").withColumn(
            "grupo_label", seller_label
        ),
        "customer_state": select_rates("customer_state"),
        "purchase_month": select_rates("purchase_month"),
    }

    def write_report(name: str) -> None:
        report_df = reports[name]
        sort_keys = (
            _state_risk_sort_order()
            if name == "customer_state"
            else report_df.columns[:1]
        )
        # Reports are small, so sort in a single partition to avoid a global sort's sampling pass.
        display_df = _round_for_display(
            report_df.repartition(1).sortWithinPartitions(*sort_keys)
        )
        write_csv(display_df, child(output_root, name), create_parent=True)

    run_in_parallel(write_report, reports)
    month = F.col("purchase_month").cast("string")
    group_value = F.coalesce(
        "overall", "seller_group", "customer_state", month, band_label
    )
    return rates.select(
        "dimension", group_value.alias("group_value"), "pedidos", "taxa_atraso"
    )


def label_distribution(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return the count and share of late and on-time orders."""
    return risk_study.compute_label_distribution(_load_history(spark, data_dir))


@releases_scratch
def promised_days_describe(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute summary statistics for promised lead time, including exact quartiles."""
    promised_days = materialize(_load_history(spark, data_dir).select("promised_days"))
    return risk_study.compute_promise_stats(promised_days)


def nonpositive_promise_count(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Count labeled orders with a zero or negative promised lead time."""
    nonpositive_count = F.count_if(F.col("promised_days") <= 0)
    return _load_history(spark, data_dir).agg(nonpositive_count.alias("nonpositive"))


def approx_promised_days_quartiles(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute approximate quartiles of promised lead time per customer state in a single pass."""
    orders_with_state = _load_history_with_state(spark, data_dir).dropna(
        subset="customer_state"
    )
    state_stats = orders_with_state.groupBy("customer_state").agg(
        F.count("*").alias("pedidos"),
        F.min("promised_days").alias("min_days"),
        approximate_quantile("promised_days", list(QUARTILES.values())).alias(
            "quartiles"
        ),
        F.max("promised_days").alias("max_days"),
    )
    quartile_cols = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return state_stats.select(
        "customer_state", "pedidos", "min_days", *quartile_cols, "max_days"
    )


def late_rate_by_promise_band(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute the late rate per promised lead time band."""
    return risk_study.compute_rates_by_promise_band(_load_history(spark, data_dir))


def promise_band_chart(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return bar chart data: rounded late rates per promise band, labeled with order counts."""
    label = group_count_label(F.col("promised_days_group"), F.col("pedidos"))
    band_rates = late_rate_by_promise_band(spark, data_dir)
    return _round_for_display(
        band_rates.select("band_no", label.alias("grupo_label"), "taxa_atraso")
    )


@releases_scratch
def complexity_medians(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compare the exact median size and value of late and on-time orders."""
    order_measures = materialize(
        _load_history_with_items(spark, data_dir).select("is_late", *ITEM_MEASURES)
    )
    return risk_study.size_medians(order_measures)


def approx_complexity_medians(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Estimate the median size and value of late and on-time orders in a single pass."""
    return (
        _load_history_with_items(spark, data_dir)
        .groupBy(lateness_label(F.col("is_late")).alias("situacao"))
        .agg(
            F.count("item_count").alias("n_orders"),
            *(
                approximate_quantile(name, 0.5).cast("double").alias(name)
                for name in ITEM_MEASURES
            ),
        )
    )


def late_rate_by_seller_group(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compare the late rates of single-seller and multi-seller orders."""
    return risk_study.compute_rates_by_seller_group(
        _load_history_with_items(spark, data_dir)
    )


def late_rate_by_state(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return late rates for customer states that meet the minimum order count, highest first."""
    return risk_study.by_state(_load_history_with_state(spark, data_dir)).orderBy(
        *_state_risk_sort_order()
    )


def top_late_states(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Rank the top ten customer states by late rate, among those meeting the minimum order count."""
    state_rates = risk_study.by_state(_load_history_with_state(spark, data_dir))
    return rank_top_n(state_rates, _state_risk_sort_order(), 10, "state_rank")


def state_risk_intervals(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute state late rates with 95% confidence intervals, so low-volume states can be shown."""
    rates = compute_late_rates(
        _load_history_with_state(spark, data_dir), "customer_state"
    )
    return with_confidence_interval(rates)


@releases_scratch
def promise_needed_by_state(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compare each state's typical promised lead time with its 95th percentile actual lead time."""
    return risk_study.compare_promised_to_actual_days(
        _load_history_with_state(spark, data_dir), "customer_state"
    )


def late_rate_by_month(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute the late rate per purchase month, aggregated across all years."""
    return risk_study.compute_rates_by_month(_load_history(spark, data_dir))


def late_rate_by_year_month(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compare each month's late rate with its prior-year and all-year rates to check seasonality."""
    return risk_study.compute_rates_by_year_month(_load_history(spark, data_dir))


def late_rate_by_weekday(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute the late rate per purchase weekday, rounded to two decimals for reporting."""
    return _round_for_display(
        compute_late_rates(_load_history(spark, data_dir), "purchase_weekday")
    )


def late_rate_by_weekday_hour(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute the late rate per purchase weekday and hour."""
    return compute_late_rates(
        _load_history(spark, data_dir), "purchase_weekday", "purchase_hour"
    )


def late_rate_by_category(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute the late rate per product category; an order counts once in each of its categories."""
    category_col = "product_category_name"
    english_col = "product_category_name_english"
    order_categories = _load_distinct_order_attribute(
        spark, data_dir, PRODUCTS, "product_id", category_col
    )
    rates = compute_late_rates(
        join_lookup(
            order_categories, _load_history(spark, data_dir), "order_id", "inner"
        ),
        category_col,
    )
    translations = deduplicate_catalogue(
        read_table(spark, data_dir, TRANSLATIONS), category_col, english_col
    )
    return rates.join(translations, category_col, "left").select(
        category_col, english_col, "pedidos", "taxa_atraso"
    )


def late_rate_by_route(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute the late rate and mean handling and transit days per seller and customer state pair."""

    def mean_days(start_col: str, end_col: str) -> Column:
        days = days_between(F.col(start_col), F.col(end_col))
        return F.avg(F.when(days >= 0, days))

    seller_states = _load_distinct_order_attribute(
        spark, data_dir, SELLERS, "seller_id", "seller_state"
    )
    return compute_late_rates(
        join_lookup(
            seller_states,
            _load_history_with_state(spark, data_dir),
            "order_id",
            "inner",
        ),
        "seller_state",
        "customer_state",
        mean_handling_days=mean_days(APPROVED, SHIPPED),
        mean_transit_days=mean_days(SHIPPED, DELIVERED),
    )


def late_rate_by_seller(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute each seller's late rate and number of missed shipping deadlines."""
    shipping_deadlines = (
        read_table(spark, data_dir, ITEMS)
        .dropna(subset=["order_id", "seller_id"])
        .groupBy("order_id", "seller_id")
        .agg(F.min(parse_time(F.col("shipping_limit_date"))).alias("limit"))
    )
    missed_deadline = F.col(SHIPPED) > F.col("limit")
    return compute_late_rates(
        join_lookup(
            shipping_deadlines, _load_history(spark, data_dir), "order_id", "inner"
        ),
        "seller_id",
        missed_limit=F.count_if(missed_deadline),
        missed_and_late=F.count_if(missed_deadline & (F.col("is_late") == 1)),
    )


def sellers_by_missed_limits(spark: SparkSession, data_dir: Path) -> DataFrame:
    """List all sellers in descending order of missed shipping deadlines."""
    return late_rate_by_seller(spark, data_dir).orderBy(
        F.desc("missed_limit"), "seller_id"
    )


def seller_adjusted_state_risk(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return each state's observed late rate and its rate adjusted for seller effects.

    Each order is attributed to the first non-null seller among its item rows.
    """
    items = read_table(spark, data_dir, ITEMS).dropna(subset="seller_id")
    orders_with_seller = _load_history_with_state(spark, data_dir).join(
        deduplicate_catalogue(items, "order_id", "seller_id"), "order_id"
    )
    return adjusted_levels(
        orders_with_seller, "customer_state", "seller_id", "is_late", EFFECT_PENALTY
    ).select(
        "customer_state",
        F.col("n_rows").alias("pedidos"),
        (100 * F.col("observed")).alias("taxa_atraso"),
        (100 * F.col("adjusted")).alias("taxa_adjusted"),
    )


def review_score_by_lateness(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute the review score distribution of late and on-time orders; 0 means no valid review."""
    return risk_study.compute_review_score_distribution(
        _load_history(spark, data_dir), read_table(spark, data_dir, REVIEWS)
    )


def _load_history(spark: SparkSession, data_dir: Path) -> DataFrame:
    return with_time_features(labeled_history(read_table(spark, data_dir, ORDERS)))


def _load_history_with_items(spark: SparkSession, data_dir: Path) -> DataFrame:
    return with_item_summary(
        _load_history(spark, data_dir), read_table(spark, data_dir, ITEMS)
    )


def _load_history_with_state(spark: SparkSession, data_dir: Path) -> DataFrame:
    customers = read_table(spark, data_dir, CUSTOMERS)
    return with_customer(_load_history(spark, data_dir), customers, "customer_state")


def _load_distinct_order_attribute(
    spark: SparkSession,
    data_dir: Path,
    lookup_schema: TableSchema,
    join_key: str,
    attribute_col: str,
) -> DataFrame:
    """Join items to a lookup table and return the distinct non-null attribute values per order."""
    lookup_df = deduplicate_catalogue(
        read_table(spark, data_dir, lookup_schema), join_key, attribute_col
    )
    items = join_lookup(
        read_table(spark, data_dir, ITEMS), lookup_df, join_key, "inner"
    )
    return items.select("order_id", attribute_col).dropna().distinct()


def _state_risk_sort_order() -> list[Column | str]:
    return [F.desc("taxa_atraso"), "customer_state"]


def _round_for_display(df: DataFrame) -> DataFrame:
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: two_decimals(F.col(name)) for name in double_cols})
