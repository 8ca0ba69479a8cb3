"""Model persistence, so that a model can be trained once and applied to many corpora.

A model is stored as a single-row Parquet table with its parameters serialized as JSON. This works
on any file system that Spark supports, and loading a model never executes code from the file.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import SparkSession

from order_insights.errors import DataError
from order_insights.llm.language_id import LanguageModel
from order_insights.llm.quality import Gaussian, QualityModel
from order_insights.llm.recurrent import GatedUnit, MemoryUnit, Tagger
from order_insights.operators.shaping import create_literal_df
from order_insights.sources.storage import Path, require_input
from order_insights.sources.tables import write_table

Model = LanguageModel | QualityModel | Tagger

_MODEL_SCHEMA = "kind string, content string"
_UNITS_BY_NAME = {unit.__name__: unit for unit in (GatedUnit, MemoryUnit)}


def save_model(spark: SparkSession, model: Model, path: Path) -> None:
    """Save a language model, quality model or block labeller, overwriting any existing model."""
    row = type(model).__name__, json.dumps(model, default=_plain)
    write_table(create_literal_df(spark, _MODEL_SCHEMA, [row]), path)


def load_model(spark: SparkSession, path: Path) -> Model:
    """Load a model written by ``save_model``. Raises ``DataError`` for any other table."""
    deserializers = {
        "LanguageModel": _language_model,
        "QualityModel": _quality_model,
        "Tagger": _tagger,
    }
    row = spark.read.schema(_MODEL_SCHEMA).parquet(require_input(spark, path)).first()
    if row is None or row.kind not in deserializers:
        raise DataError(f"{path} holds no model")
    return deserializers[row.kind](**json.loads(row.content))


def _plain(value: object) -> object:
    if isinstance(value, np.ndarray):
        return value.tolist()
    return value.__name__ if isinstance(value, type) else vars(value)


def _tagger(unit: str, entry: list, feedback: list, readout: list) -> Tagger:
    tagger = Tagger(
        _UNITS_BY_NAME[unit], *np.shape(entry)[2:], np.shape(readout)[2], seed=0
    )
    for weight, saved_weight in zip(tagger.weights, (entry, feedback, readout)):
        weight[:] = saved_weight
    return tagger


def _language_model(languages: list[str], tagger: dict) -> LanguageModel:
    return LanguageModel(tuple(languages), _tagger(**tagger))


def _quality_model(good_share: float, classes: list[dict]) -> QualityModel:
    def deserialize_gaussian(
        mean: list, whitening: list, log_weight: float
    ) -> Gaussian:
        return Gaussian(np.array(mean), np.array(whitening), log_weight)

    return QualityModel(
        good_share, tuple(deserialize_gaussian(**params) for params in classes)
    )
