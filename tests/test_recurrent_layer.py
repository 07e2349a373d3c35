"""Tests that the GRU layer processes time steps in chunks and matches a step-by-step reference."""

import numpy as np
import pytest

from wardlab.networks import layers
from wardlab.networks.architectures import RNN, _pack_sequences

WEIGHTS = {
    name: tensor + np.random.default_rng(0).normal(0, 0.1, tensor.shape)
    for name, tensor in RNN.fresh_weights(1, 0).items()
}


def reference_hidden_states(weights, x, state):
    for row in x:
        input_proj, state_proj = (
            (
                weights[f"gru2.{source}.weight"] @ vector
                + weights[f"gru2.{source}.bias"]
            ).reshape(3, -1)
            for source, vector in (("input", row), ("state", state))
        )
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        ) + update * state
        yield state


@pytest.mark.parametrize("stretch_rows", [1, 7, 512])
def test_states_and_gradients_match_reference_for_any_chunk_size(
    monkeypatch, stretch_rows
):
    monkeypatch.setattr(layers, "STRETCH_ROWS", stretch_rows)
    rng = np.random.default_rng(1)
    lengths = np.array([19, 9, 9, 4, 1])
    (packed_indices, steps), initial_states = _pack_sequences(lengths), rng.normal(
        size=(len(lengths), 32)
    )
    x, grad_output = rng.normal(size=(2, lengths.sum(), 32))
    inputs = WEIGHTS | {"x": x}

    def reference_forward(tensors):
        sequences = zip(np.split(tensors["x"], lengths.cumsum()[:-1]), initial_states)
        return np.array(
            [
                state
                for sequence in sequences
                for state in reference_hidden_states(tensors, *sequence)
            ]
        )[packed_indices]

    network = layers.Layers(WEIGHTS, training=True)
    network._record(x, lambda grad_input, gradients: gradients.update(x=grad_input))
    np.testing.assert_allclose(
        network.gru(network.take(x, packed_indices), steps, "gru2", initial_states),
        reference_forward(inputs),
        atol=1e-12,
    )
    gradients = network.backward(grad_output)
    assert len(gradients) == 5
    for name, gradient in gradients.items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        output_diff = reference_forward(
            inputs | {name: inputs[name] + delta}
        ) - reference_forward(inputs | {name: inputs[name] - delta})
        assert (output_diff * grad_output).sum() / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        ), name


def test_input_projection_is_batched_across_time_steps():
    input_reads = []

    class SpyArray(np.ndarray):
        def __getitem__(self, index):
            input_reads.append(self is x)
            return np.asarray(self)[index]

    x = np.ones((178 * 32, 32)).view(SpyArray)
    network = layers.Layers(WEIGHTS, training=True)
    network.backward(
        network.gru(x, _pack_sequences(np.full(32, 178))[1], "gru2").copy()
    )
    assert sum(input_reads) < 178 / 4
