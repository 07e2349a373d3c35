"""Classifier architectures: an MLP, a CNN and an RNN for signal segments, and an RNN for visit sequences."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlab.functions.batches import SparseRows, list_sizes, to_matrix
from wardlab.networks.layers import NORM_EPSILON, Layers
from wardlab.sources.weights import Weights

Shapes = dict[str, tuple[int, ...]]


@dataclass(frozen=True)
class Network:
    """A network architecture. `scores` maps a batch of `input_column` to one row of logits per input.

    `shapes` returns each layer's weight shape for a given input size, starting with the input layer.
    """

    name: str
    input_column: str
    scores: Callable[[Layers, pa.Array], np.ndarray]
    shapes: Callable[[int], Shapes]
    batch_size: int
    learning_rate: float

    def fresh_weights(self, input_size: int, seed: int) -> Weights:
        """Initialize LeCun normal weights, zero biases and identity batch norm layers."""
        rng, weights = np.random.default_rng(seed), {}
        for layer, shape in self.shapes(input_size).items():
            if layer.startswith("norm"):
                weights |= {
                    f"{layer}.mean": np.zeros(shape),
                    f"{layer}.var": np.ones(shape),
                }
                weights[f"{layer}.weight"] = np.ones(shape)
            else:
                weights[f"{layer}.weight"] = rng.standard_normal(shape) / np.sqrt(
                    max(np.prod(shape[1:]), 1)
                )
            weights[f"{layer}.bias"] = np.zeros(shape[0])
        return {name: tensor.astype(np.float32) for name, tensor in weights.items()}

    def for_raw_inputs(self, weights: Weights, scale: float) -> Weights:
        """Rescale weights trained on inputs divided by `scale` so they produce the same logits on unscaled inputs."""
        layer = next(iter(self.shapes(0)))
        weight = weights[f"{layer}.weight"].astype(float)
        if not layer.startswith("norm"):
            return weights | {f"{layer}.weight": weight / scale}
        mean, var = (
            weights[f"{layer}.{stat}"].astype(float) for stat in ("mean", "var")
        )
        # The batch norm epsilon does not scale with the inputs, so adjust the weight to compensate.
        weight *= np.sqrt((var + NORM_EPSILON / scale**2) / (var + NORM_EPSILON))
        return weights | {
            f"{layer}.mean": mean * scale,
            f"{layer}.var": var * scale**2,
            f"{layer}.weight": weight,
        }


def _to_sample_matrix(layers: Layers, segments: pa.Array) -> np.ndarray:
    """Return a matrix with one row per segment, cast to the dtype of the weights."""
    return to_matrix(segments).astype(layers.weights["dense1.bias"].dtype)


def _feed_forward(layers: Layers, segments: pa.Array) -> np.ndarray:
    x = _to_sample_matrix(layers, segments)
    x = layers.dropout(
        layers.relu(layers.dense(layers.norm(x, "norm1"), "dense1")), 0.25
    )
    x = layers.dropout(
        layers.relu(layers.dense(layers.norm(x, "norm2"), "dense2")), 0.25
    )
    return layers.dense(x, "dense3")


def _convolutional(layers: Layers, segments: pa.Array) -> np.ndarray:
    x = np.ascontiguousarray(_to_sample_matrix(layers, segments).T)[None]
    for name in ("conv1", "conv2"):
        x = layers.dropout(layers.relu(layers.conv_pool(x, name)), 0.3)
    x = layers.flatten(x)
    for name in ("dense1", "dense2"):
        x = layers.dropout(layers.relu(layers.dense(x, name)), 0.3)
    return layers.dense(x, "dense3")


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return indices that sort concatenated sequences by time step, longest first, and a slice for each step."""
    time_index = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    step_slices = [
        slice(*bounds)
        for bounds in pairwise([0, *np.cumsum(np.bincount(time_index)).tolist()])
    ]
    return np.lexsort((-np.repeat(lengths, lengths), time_index)), step_slices


def _final_hidden_states(
    layers: Layers, x: np.ndarray, lengths: np.ndarray, *layer_names: str
) -> np.ndarray:
    """Run stacked GRU layers over the concatenated sequences in `x` and return each sequence's final hidden state."""
    ends, (order, step_slices) = np.cumsum(lengths), _pack_sequences(lengths)
    x = layers.gru(layers.take(x, order), step_slices, layer_names[0])
    for name in layer_names[1:]:
        x = layers.gru(layers.dropout(x, 0.4), step_slices, name)
    return layers.take(x, np.argsort(order)[ends - 1])


def _recurrent(layers: Layers, segments: pa.Array) -> np.ndarray:
    x = _to_sample_matrix(layers, segments).reshape(-1, 1)
    return layers.dense(
        layers.tanh(
            _final_hidden_states(
                layers, x, list_sizes(segments), "gru1", "gru2", "gru3"
            )
        ),
        "dense1",
    )


def _visit_recurrent(layers: Layers, sequences: pa.Array) -> np.ndarray:
    x = layers.tanh(layers.dense(SparseRows(pc.list_flatten(sequences)), "dense1"))
    return layers.dense(
        layers.tanh(_final_hidden_states(layers, x, list_sizes(sequences), "gru1")),
        "dense2",
    )


def visit_trajectories(
    layers: Layers, counts: SparseRows, lengths: np.ndarray, h0: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mortality network's hidden state and logits after each visit, starting from initial states `h0`."""
    (order, step_slices), x = _pack_sequences(lengths), layers.tanh(
        layers.dense(counts, "dense1")
    )
    states = layers.gru(
        x[order], step_slices, "gru1", h0[np.argsort(-lengths, stable=True)]
    )[np.argsort(order)]
    return states, layers.dense(layers.tanh(states), "dense2")


def _gru_shapes(name: str, input_size: int, hidden_size: int) -> Shapes:
    return {
        f"{name}.input": (3 * hidden_size, input_size),
        f"{name}.state": (3 * hidden_size, hidden_size),
    }


MLP = Network(
    "mlp",
    "samples",
    _feed_forward,
    lambda input_size: {
        "norm1": (input_size,),
        "dense1": (512, input_size),
        "norm2": (512,),
        "dense2": (256, 512),
        "dense3": (5, 256),
    },
    batch_size=32,
    learning_rate=0.002,
)
CNN = Network(
    "cnn",
    "samples",
    _convolutional,
    lambda input_size: {
        "conv1": (6, 1, 5),
        "conv2": (16, 6, 5),
        "dense1": (128, 16 * (((input_size - 4) // 2 - 4) // 2)),
        "dense2": (64, 128),
        "dense3": (5, 64),
    },
    batch_size=32,
    learning_rate=0.003,
)
RNN = Network(
    "rnn",
    "samples",
    _recurrent,
    lambda _: {
        **_gru_shapes("gru1", 1, 32),
        **_gru_shapes("gru2", 32, 32),
        **_gru_shapes("gru3", 32, 32),
        "dense1": (5, 32),
    },
    batch_size=64,
    learning_rate=0.01,
)
VISIT = Network(
    "visit",
    "visits",
    _visit_recurrent,
    lambda input_size: {
        "dense1": (32, input_size),
        **_gru_shapes("gru1", 32, 16),
        "dense2": (2, 16),
    },
    batch_size=32,
    learning_rate=0.01,
)

SIGNAL_NETWORKS = {network.name: network for network in (MLP, CNN, RNN)}


def get_signal_network(name: str) -> Network:
    """Return the signal classifier named 'mlp', 'cnn' or 'rnn' (case-insensitive)."""
    if name.lower() not in SIGNAL_NETWORKS:
        raise ValueError(
            f"unknown network type {name!r}; choose one of {', '.join(SIGNAL_NETWORKS)}"
        )
    return SIGNAL_NETWORKS[name.lower()]
