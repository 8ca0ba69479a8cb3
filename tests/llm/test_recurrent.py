"""Tests for the recurrent network's gradients and receptive field."""

import numpy as np
import pytest

from order_insights.llm.recurrent import GatedUnit, MemoryUnit, Tagger

SEQUENCE_OFFSETS = np.array([0, 2, 2, 7, 10])


def random_tagger(unit):
    rng = np.random.default_rng(0)
    tagger = Tagger(unit, n_inputs=4, hidden=3, n_labels=3, seed=0)
    tagger.entry, tagger.feedback, tagger.readout = (
        rng.normal(size=weight.shape) for weight in tagger.weights
    )
    inputs = rng.integers(4, size=10) if unit is GatedUnit else rng.normal(size=(10, 4))
    return tagger, inputs, rng.integers(3, size=10)


@pytest.mark.parametrize("unit", [GatedUnit, MemoryUnit])
def test_gradients_match_finite_differences(unit):
    tagger, inputs, labels = random_tagger(unit)

    def compute_perturbed_loss(weight, index, delta):
        weight[index] += delta
        loss = -np.log(
            tagger.probabilities(inputs, SEQUENCE_OFFSETS)[labels, np.arange(10)]
        ).mean()
        weight[index] -= delta
        return loss

    for weight, gradient in zip(
        tagger.weights, tagger.gradients(inputs, SEQUENCE_OFFSETS, labels)
    ):
        for index in np.ndindex(weight.shape):
            numerical_grad = (
                compute_perturbed_loss(weight, index, 1e-5)
                - compute_perturbed_loss(weight, index, -1e-5)
            ) / 2e-5
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-7)


@pytest.mark.parametrize("unit", [GatedUnit, MemoryUnit])
def test_input_affects_all_positions_in_its_own_sequence_only(unit):
    tagger, inputs, _ = random_tagger(unit)
    baseline = tagger.probabilities(inputs, SEQUENCE_OFFSETS)
    inputs[4] = (inputs[4] + 1) % 4
    changed = (
        np.abs(tagger.probabilities(inputs, SEQUENCE_OFFSETS) - baseline).max(axis=0)
        > 1e-12
    )
    assert np.flatnonzero(changed).tolist() == [2, 3, 4, 5, 6]
