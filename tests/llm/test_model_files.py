"""Test that models are unchanged by a save/load round trip."""

import numpy as np
import pyarrow as pa
import pytest

from order_insights.errors import DataError
from order_insights.llm.language_id import LanguageModel
from order_insights.llm.model_files import load_model, save_model
from order_insights.llm.quality import Gaussian, QualityModel
from order_insights.llm.recurrent import GatedUnit, MemoryUnit, Tagger


@pytest.fixture
def reloaded(spark, tmp_path):
    def round_trip(model):
        save_model(spark, model, tmp_path)
        return load_model(spark, tmp_path)

    return round_trip


def random_tagger(unit, n_inputs, n_labels):
    tagger = Tagger(unit, n_inputs, 8, n_labels, seed=1)
    tagger.entry[:] = np.random.default_rng(2).normal(size=tagger.entry.shape)
    return tagger


def test_round_trip_preserves_network_predictions(reloaded):
    model = LanguageModel(("de", "fr"), random_tagger(GatedUnit, 256, 2))
    texts = pa.array(["été"])
    loaded_model = reloaded(model)
    assert loaded_model.languages == model.languages
    assert (loaded_model.probabilities(texts) == model.probabilities(texts)).all()
    assert reloaded(LanguageModel((), random_tagger(GatedUnit, 256, 0))).languages == ()

    labeller = random_tagger(MemoryUnit, 3, 2)
    page = (np.eye(3, dtype="f4"), np.array([0, 3]))
    assert (
        reloaded(labeller).probabilities(*page) == labeller.probabilities(*page)
    ).all()


def test_round_trip_preserves_quality_model_scores(reloaded):
    classes = tuple(
        Gaussian.of(0.5, np.full(2, mean), np.eye(2) + mean) for mean in (0.1, 0.7)
    )
    for model in (QualityModel(0.5, classes), QualityModel(0.75)):
        assert (reloaded(model).score(np.eye(2)) == model.score(np.eye(2))).all()


def test_load_model_rejects_non_model_table(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "table"))
    with pytest.raises(DataError, match="no model"):
        load_model(spark, tmp_path / "table")
