"""Data profiles of the raw tables. The row number column is always excluded."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_insights.functions.delivery import ORDER_TIMES, PURCHASED
from order_insights.functions.times import epoch_seconds, parse_time
from order_insights.operators import profiling, text_profiling
from order_insights.operators.association import rank_correlations
from order_insights.operators.exploration import explore
from order_insights.operators.shaping import union_all, with_columns_no_pushdown
from order_insights.operators.statistics import compute_histogram
from order_insights.operators.table_profile import HISTOGRAM_BINS
from order_insights.rules import FLOAT, TableSchema
from order_insights.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RAW_TABLES,
    REVIEWS,
    ROW_NO,
    SELLERS,
)
from order_insights.session import run_in_parallel
from order_insights.sources.storage import Path, child, resolve_output_dir
from order_insights.sources.tables import (
    read_table,
    read_tables,
    read_updates,
    write_table,
)

# A key value with this share of the rows dominates the fan-out of any join on its column.
HOT_KEY_SHARE = 0.01

COMMENT_COLUMNS = {REVIEWS: ["review_comment_title", "review_comment_message"]}
CITY_COLUMNS = {
    CUSTOMERS: ["customer_city"],
    SELLERS: ["seller_city"],
    GEOLOCATION: ["geolocation_city"],
}
MEASURE_COLUMNS = {
    ITEMS: ["price", "freight_value"],
    PAYMENTS: ["payment_value"],
    PRODUCTS: ["product_weight_g"],
    GEOLOCATION: ["geolocation_lat", "geolocation_lng"],
}
FOREIGN_KEYS = {
    ITEMS: ["order_id", "product_id", "seller_id"],
    CUSTOMERS: ["customer_unique_id", "customer_zip_code_prefix"],
    GEOLOCATION: ["geolocation_zip_code_prefix"],
}


def profile_orders(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Write the orders profile as one table per section and return the column summary."""
    base_dir = resolve_output_dir(spark, output_dir)
    tables = _read_data_tables(spark, data_dir, [ORDERS])
    sections = {
        "columns": profiling.column_summary,
        "overview": profiling.overview,
        "top_values": profiling.top_values,
        "text_lengths": profiling.text_lengths,
        "missing_patterns": profiling.missing_patterns,
    }
    column_summary, *_ = run_in_parallel(
        lambda name: write_table(sections[name](tables), child(base_dir, name)),
        sections,
    )
    return column_summary.drop("table_name", "data_type", "is_high_missing")


def profile_explorative_findings(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Infer the semantic type of each orders column, measure associations and report alerts."""
    return explore(read_table(spark, data_dir, ORDERS).drop(ROW_NO))


def profile_overview(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return each table's shape, missing value count and duplicate row count."""
    return profiling.overview(_read_data_tables(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return each column's type, missing and distinct counts, and value range."""
    return profiling.column_summary(_read_data_tables(spark, data_dir))


def profile_numeric_columns(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Summarize each numeric column, including exact quartiles and zero and negative counts."""
    return profiling.summarize_numeric_columns(_read_data_tables(spark, data_dir))


def profile_top_values(spark: SparkSession, data_dir: Path) -> DataFrame:
    """List the ten most frequent values of each string column."""
    return profiling.top_values(_read_data_tables(spark, data_dir))


def profile_text_lengths(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute length statistics and empty, padded and non-ASCII counts per string column."""
    return profiling.text_lengths(_read_data_tables(spark, data_dir))


def profile_word_counts(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute word frequencies for review titles and messages."""
    return text_profiling.count_words(
        _read_selected_columns(spark, data_dir, COMMENT_COLUMNS)
    ).drop("table_name")


def profile_city_words(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute word frequencies for city names."""
    return text_profiling.count_words(
        _read_selected_columns(spark, data_dir, CITY_COLUMNS)
    ).drop("table_name")


def city_spelling_variants(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Map each city name variant to its most frequent spelling, so that cities can be grouped."""
    return text_profiling.find_spelling_variants(
        _read_selected_columns(spark, data_dir, CITY_COLUMNS)
    )


def profile_character_counts(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Count characters in comments and city names to detect unexpected or decomposed Unicode."""
    comments = text_profiling.count_characters(
        _read_selected_columns(spark, data_dir, COMMENT_COLUMNS)
    )
    cities = text_profiling.count_characters(
        _read_selected_columns(spark, data_dir, CITY_COLUMNS), repetitive=True
    )
    return comments.unionByName(cities).drop("table_name")


def profile_histograms(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute histograms of the main measures and the purchase timestamp (in epoch seconds)."""
    return _compute_histograms(
        {
            **_read_selected_columns(spark, data_dir, MEASURE_COLUMNS),
            **_read_order_epoch_seconds(spark, data_dir, [PURCHASED]),
        }
    )


def profile_order_times(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute histograms of the five order timestamps (in epoch seconds)."""
    return _compute_histograms(_read_order_epoch_seconds(spark, data_dir, ORDER_TIMES))


def profile_missing_patterns(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report which columns are null together in each table."""
    return profiling.missing_patterns(_read_data_tables(spark, data_dir))


def profile_feed_missing_patterns(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report which order columns are null together in the change feed."""
    updates = read_updates(spark, data_dir).select(*ORDER_UPDATES.columns)
    return profiling.missing_patterns({ORDER_UPDATES.name: updates})


def profile_missing_correlation(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute pairwise missing-value correlations for the tables with nullable columns."""
    return profiling.compute_missing_correlation(
        _read_data_tables(spark, data_dir, [ORDERS, REVIEWS, PRODUCTS])
    )


def profile_rank_correlations(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute pairwise Spearman correlations between the product measures."""
    measures = [field.name for field in PRODUCTS.fields if field.type == FLOAT]
    return rank_correlations(read_table(spark, data_dir, PRODUCTS).select(*measures))


def approx_distinct_counts(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Estimate the distinct count of each column, in one pass per table."""
    return profiling.estimate_distinct_counts(_read_data_tables(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Find foreign key values that account for at least 1% of their column."""
    return union_all(
        profiling.find_hot_keys(table, key, HOT_KEY_SHARE)
        for table in _read_selected_columns(spark, data_dir, FOREIGN_KEYS).values()
        for key in table.columns
    )


def _read_data_tables(
    spark: SparkSession, data_dir: Path, schemas: Iterable[TableSchema] = RAW_TABLES
) -> dict[str, DataFrame]:
    return {
        name: table.drop(ROW_NO)
        for name, table in read_tables(spark, data_dir, schemas).items()
    }


def _read_selected_columns(
    spark: SparkSession,
    data_dir: Path,
    columns_by_table: Mapping[TableSchema, Sequence[str]],
) -> dict[str, DataFrame]:
    return {
        schema.name: read_table(spark, data_dir, schema).select(*columns)
        for schema, columns in columns_by_table.items()
    }


def _read_order_epoch_seconds(
    spark: SparkSession, data_dir: Path, columns: Sequence[str]
) -> dict[str, DataFrame]:
    epoch_exprs = {name: epoch_seconds(parse_time(F.col(name))) for name in columns}
    return {
        ORDERS.name: with_columns_no_pushdown(
            read_table(spark, data_dir, ORDERS).select(*columns), epoch_exprs
        )
    }


def _compute_histograms(tables: Mapping[str, DataFrame]) -> DataFrame:
    return compute_histogram(
        profiling.unpivot_tables(tables, "double"), "column_name", HISTOGRAM_BINS
    )
