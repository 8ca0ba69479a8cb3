"""Helpers for locating and reading the inputs of corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from order_insights.sources.storage import Path, require_input
from order_insights.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus(spark: SparkSession, data_dir: Path, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory using its stored schema."""
    return spark.read.parquet(require_input(spark, table_path(data_dir, table_name)))


def get_default_tokenizer_path() -> str:
    """Return the path of the tokenizer file used for packing, under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
