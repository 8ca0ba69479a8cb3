"""Read a table of unknown format and schema from its path."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from order_insights.errors import MalformedFileError
from order_insights.sources.csv_files import read_csv_text
from order_insights.sources.storage import (
    Path,
    read_first_bytes,
    materialize,
    require_input,
)

_PARQUET_MAGIC = b"PAR1"


def read_any_table(spark: SparkSession, path: Path) -> DataFrame:
    """Read a file or directory as Parquet if its extension or magic bytes match, else as CSV text.

    CSV is parsed once into a scratch table, so that later scans benefit from column pruning.
    """
    path = require_input(spark, path)
    has_parquet_ext = path.rstrip("/").endswith(".parquet")
    if (
        not has_parquet_ext
        and read_first_bytes(spark, path, len(_PARQUET_MAGIC)) != _PARQUET_MAGIC
    ):
        return materialize(read_csv_text(spark, path))
    try:
        return spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as exc:
        raise MalformedFileError(
            f"{path} is empty or not a readable Parquet table"
        ) from exc
