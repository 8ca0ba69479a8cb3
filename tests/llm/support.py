"""Helpers for small test corpora. All texts, pages and vectors in this directory are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row id size state cell lot version document place line kept score _key_doc_id _word a.b"


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds are very unlikely to share a phrase."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS.split()})


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of document IDs and texts, plus columns with conflicting names."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).coalesce(3)
    )


def read_arrow_table(data_dir: str, table_name: str) -> pa.Table:
    """Read a Parquet table from a data directory as an Arrow table."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet")


def write_corpus(data_dir: Path, **tables: pa.Table) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_text_table(id_col: str, texts: Sequence[str | None]) -> pa.Table:
    """Create an Arrow table of texts with sequential IDs."""
    ids = pa.array(range(len(texts)), pa.int64())
    return pa.table({id_col: ids, "text": pa.array(texts, pa.string())})


def run_reference_query(sql: str, **tables: pa.Table) -> list[tuple]:
    """Run ``sql`` against the given tables in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).fetchall()
