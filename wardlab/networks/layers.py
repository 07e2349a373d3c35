"""NumPy forward and backward passes for a mini-batch in a task. Spark ML has no convolutional or recurrent layers."""

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np

from wardlab.functions.batches import SparseRows

NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1

# Recurrent layers process time steps in chunks of about this many rows, so that the data stays in the CPU cache.
STRETCH_ROWS = 512


def _stretches(steps: list[slice]) -> Iterator[tuple[slice, int]]:
    """Yield (row slice, sequence count) for each chunk of consecutive time steps with the same active sequences."""
    for n, group in groupby(steps, lambda step: step.stop - step.start):
        group = list(group)
        n_rows = n * max(STRETCH_ROWS // n, 1)
        for start in range(group[0].start, group[-1].stop, n_rows):
            yield slice(start, min(start + n_rows, group[-1].stop)), n


class Layers:
    """Applies named weights to a batch. `training` enables `backward`; passing `rng` enables both that and dropout.

    The input may be `n_batches` concatenated batches of equal size, which batch normalization treats independently.
    If `targets` gives an output buffer per weight, gradients are written to those buffers, large ones without a copy.
    """

    def __init__(
        self,
        weights: dict[str, np.ndarray],
        rng: np.random.Generator | None = None,
        training: bool = False,
        n_batches: int = 1,
        targets: dict[str, np.ndarray] | None = None,
    ):
        self.weights = weights
        self.rng = rng
        self.training = training or rng is not None
        self.n_batches = n_batches
        self.targets = targets or {}
        self._way_back: list[Callable[[np.ndarray, dict], np.ndarray | None]] = []

    def _record(
        self,
        output: np.ndarray,
        grad_fn: Callable[[np.ndarray, dict], np.ndarray | None],
    ) -> np.ndarray:
        if self.training:
            self._way_back.append(grad_fn)
        return output

    def backward(self, grad: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagate the gradient of the last layer's output and return the loss gradient of every weight."""
        gradients = {}
        while self._way_back:
            grad = self._way_back.pop()(grad, gradients)
        for name, target in self.targets.items():
            if gradients.get(name, target) is not target:
                target[...] = gradients[name]
        return gradients

    def relu(self, x: np.ndarray) -> np.ndarray:
        return self._record(np.maximum(x, 0), lambda grad, _: grad * (x > 0))

    def dropout(self, x: np.ndarray, rate: float) -> np.ndarray:
        if self.rng is None:
            return x
        mask = (self.rng.random(x.shape, np.float32) >= rate) * np.float32(
            1 / (1 - rate)
        )
        return self._record(x * mask, lambda grad, _: grad * mask)

    def tanh(self, x: np.ndarray) -> np.ndarray:
        y = np.tanh(x)
        return self._record(y, lambda grad, _: grad * (1 - y * y))

    def dense(self, x: np.ndarray | SparseRows, name: str) -> np.ndarray:
        weight = self.weights[f"{name}.weight"]
        is_sparse = isinstance(x, SparseRows)

        def grad_fn(grad: np.ndarray, gradients: dict) -> np.ndarray | None:
            target = self.targets.get(f"{name}.weight")
            d_weight = (
                x.transposed_times(grad, weight.shape[1]).T
                if is_sparse
                else np.matmul(grad.T, x, target)
            )
            gradients[f"{name}.weight"], gradients[f"{name}.bias"] = d_weight, grad.sum(
                axis=0
            )
            return None if is_sparse else grad @ weight

        return self._record(
            (x.times(weight.T) if is_sparse else x @ weight.T)
            + self.weights[f"{name}.bias"],
            grad_fn,
        )

    def norm(self, x: np.ndarray, name: str) -> np.ndarray:
        """Apply batch normalization, using batch statistics when training on multiple rows and running ones otherwise.

        Gradients flow through the batch statistics, and the batch mean and sample variance update the running ones.
        """
        mean, var, weight, bias = (
            self.weights[f"{name}.{param}"]
            for param in ("mean", "var", "weight", "bias")
        )
        batches = x.reshape(self.n_batches, -1, x.shape[1])
        use_batch_stats = self.training and batches.shape[1] > 1
        norm_mean = batches.mean(axis=1, keepdims=True) if use_batch_stats else mean
        centered = batches - norm_mean
        norm_var = (
            np.square(centered).mean(axis=1, keepdims=True) if use_batch_stats else var
        )
        if use_batch_stats:
            for batch_mean, batch_var in zip(norm_mean[:, 0], norm_var[:, 0]):
                mean += NORM_MOMENTUM * (batch_mean - mean)
                var += NORM_MOMENTUM * (
                    batch_var * (batches.shape[1] / (batches.shape[1] - 1)) - var
                )
        std = np.sqrt(norm_var + NORM_EPSILON)
        normalized = centered / std

        def grad_fn(grad: np.ndarray, gradients: dict) -> np.ndarray:
            grad = grad.reshape(batches.shape)
            d_weight = (grad * normalized).sum(axis=1, keepdims=True)
            d_bias = grad.sum(axis=1, keepdims=True)
            gradients[f"{name}.weight"], gradients[f"{name}.bias"] = d_weight.sum(
                (0, 1)
            ), d_bias.sum((0, 1))
            stats_correction = (
                (d_bias + normalized * d_weight) / batches.shape[1]
                if use_batch_stats
                else 0
            )
            return ((grad - stats_correction) * (weight / std)).reshape(x.shape)

        return self._record((normalized * weight + bias).reshape(x.shape), grad_fn)

    def conv_pool(self, x: np.ndarray, name: str) -> np.ndarray:
        """Apply an unpadded 1D convolution to (channel, position, row) input, followed by max pooling of size 2."""
        weight = self.weights[f"{name}.weight"]
        n_out, n_in, kernel_size = weight.shape
        length = (x.shape[1] - kernel_size + 1) // 2 * 2
        windows = np.stack(
            [x[:, k : k + length] for k in range(kernel_size)], axis=1
        ).reshape(n_in * kernel_size, -1)
        pairs = (weight.reshape(n_out, -1) @ windows).reshape(n_out, length // 2, 2, -1)

        def grad_fn(grad: np.ndarray, gradients: dict) -> np.ndarray:
            d_first = grad * (pairs[:, :, 0] >= pairs[:, :, 1])
            d_conv = np.stack([d_first, grad - d_first], axis=2).reshape(n_out, -1)
            gradients[f"{name}.weight"] = (d_conv @ windows.T).reshape(weight.shape)
            gradients[f"{name}.bias"] = grad.sum(axis=(1, 2))
            d_windows = (weight.reshape(n_out, -1).T @ d_conv).reshape(
                n_in, kernel_size, length, -1
            )
            d_x = np.zeros_like(x)
            for k in range(kernel_size):
                d_x[:, k : k + length] += d_windows[:, k]
            return d_x

        pooled = (
            np.maximum(pairs[:, :, 0], pairs[:, :, 1])
            + self.weights[f"{name}.bias"][:, None, None]
        )
        return self._record(pooled, grad_fn)

    def flatten(self, x: np.ndarray) -> np.ndarray:
        """Flatten (channel, position, row) input to one vector per row, in channel-major order."""
        return self._record(
            x.reshape(-1, x.shape[2]).T, lambda grad, _: grad.T.reshape(x.shape)
        )

    def take(self, x: np.ndarray, rows: np.ndarray) -> np.ndarray:
        def grad_fn(grad: np.ndarray, _: dict) -> np.ndarray:
            d_x = np.zeros_like(x)
            d_x[rows] = grad
            return d_x

        return self._record(x[rows], grad_fn)

    def gru(
        self,
        x: np.ndarray,
        steps: list[slice],
        name: str,
        start: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the GRU hidden states for packed sequences (time-major, longest first, no padding).

        `x[steps[t]]` holds step `t` of every active sequence. A sequence's initial state is its row of `start`, or 0.
        """
        names = [
            f"{name}.{source}.{param}"
            for source in ("input", "state")
            for param in ("weight", "bias")
        ]
        w_in, b_in, w_state, b_state = (self.weights[key] for key in names)
        size = w_state.shape[1]
        n_sequences = steps[0].stop
        one = np.array(1, x.dtype)
        half = np.array(0.5, x.dtype)
        # Gates use sigmoid(z) = (1 + tanh(z / 2)) / 2. Halving is exact, so fold it into the weights once for all
        # steps. The biases form the last column of the augmented weights and are multiplied by a constant 1.
        w_in_aug = np.column_stack([w_in, b_in])
        w_state_aug = np.column_stack([w_state, b_state])
        w_in_aug[: 2 * size] *= half
        w_state_aug[: 2 * size] *= half
        x_aug = np.column_stack([x, np.ones(len(x), x.dtype)])
        # Use one column per sequence within a step, so that each gate is contiguous in memory.
        state_aug = np.ones((size + 1, n_sequences), x.dtype)
        state_aug[:size] = 0 if start is None else start.T
        states = np.empty((len(x), size), x.dtype)
        tape = []
        # Keep the activations for the backward pass in one buffer, which allocates much faster than many small ones.
        buffer = np.empty(
            (len(x) if self.training else max(STRETCH_ROWS, n_sequences), 5 * size),
            x.dtype,
        )
        for rows, n in _stretches(steps):
            state_aug = np.ascontiguousarray(state_aug[:, :n])
            state = state_aug[:size]
            state_proj = np.empty((3 * size, n), x.dtype)
            proj_for_gates = state_proj[: 2 * size]
            proj_for_candidate = state_proj[2 * size :]
            outputs = states[rows].reshape(-1, n, size)
            blocks = buffer[rows if self.training else slice(len(outputs) * n)].reshape(
                5, -1, size, n
            )
            activations, gated_projs, deltas = (
                blocks[:3].reshape(-1, 3 * size, n),
                blocks[3],
                blocks[4],
            )
            np.matmul(
                w_in_aug, x_aug[rows].reshape(len(outputs), n, -1).mT, activations
            )
            resets, updates, candidates = activations.reshape(-1, 3, size, n).swapaxes(
                0, 1
            )
            if self.training:
                tape.append(
                    (
                        rows,
                        state.T.copy(),
                        outputs,
                        resets,
                        updates,
                        candidates,
                        gated_projs,
                        deltas,
                    )
                )
            for gates, reset, update, candidate, gated_proj, delta, output in zip(
                activations[:, : 2 * size],
                resets,
                updates,
                candidates,
                gated_projs,
                deltas,
                outputs.mT,
            ):
                np.matmul(w_state_aug, state_aug, state_proj)
                gates += proj_for_gates
                np.tanh(gates, gates)
                gates += one
                gates *= half
                candidate += np.multiply(reset, proj_for_candidate, gated_proj)
                np.subtract(state, np.tanh(candidate, candidate), delta)
                np.multiply(update, delta, state)
                state += candidate
                output[...] = state

        def grad_fn(grad: np.ndarray, gradients: dict) -> np.ndarray:
            d_w_in = np.zeros_like(w_in)
            d_w_state = np.zeros_like(w_state)
            # The input and state biases have the same gradients for both gates and differ only for the candidate.
            d_biases = np.zeros((4, size, n_sequences), x.dtype)
            d_x = np.empty_like(x)
            d_state = np.zeros((size, 0), x.dtype)
            for (
                rows,
                initial_state,
                outputs,
                resets,
                updates,
                candidates,
                gated_projs,
                deltas,
            ) in reversed(tape):
                n = len(initial_state)
                if n > d_state.shape[1]:
                    d_state = np.hstack(
                        [d_state, np.zeros((size, n - d_state.shape[1]), x.dtype)]
                    )
                d_gates = np.empty((len(outputs), 3 * size, n), x.dtype)
                d_candidates = np.square(candidates)
                d_resets, d_updates, d_candidate_projs = d_gates.reshape(
                    -1, 3, size, n
                ).swapaxes(0, 1)
                np.subtract(one, resets, d_resets)
                np.subtract(one, updates, d_updates)
                np.subtract(one, d_candidates, d_candidates)
                d_state_direct, scratch = np.empty((2, size, n), x.dtype)
                d_state_bias = d_biases[:3].reshape(-1, n_sequences)[:, :n]
                d_input_bias = d_biases[3, :, :n]
                step_inputs = zip(
                    grad[rows].reshape(outputs.shape).mT,
                    resets,
                    updates,
                    gated_projs,
                    deltas,
                )
                step_grads = zip(
                    d_gates, d_resets, d_updates, d_candidate_projs, d_candidates
                )
                for (d_output, reset, update, gated_proj, delta), grads in reversed(
                    [*zip(step_inputs, step_grads)]
                ):
                    d_state_proj, d_reset, d_update, d_candidate_proj, d_candidate = (
                        grads
                    )
                    scratch[...] = d_output
                    d_state += scratch
                    d_state -= np.multiply(d_state, update, d_state_direct)
                    d_candidate *= d_state
                    d_update *= d_state_direct
                    d_update *= delta
                    d_reset *= np.multiply(d_candidate, gated_proj, scratch)
                    np.multiply(d_candidate, reset, d_candidate_proj)
                    d_state_bias += d_state_proj
                    d_input_bias += d_candidate
                    np.matmul(w_state.T, d_state_proj, d_state)
                    d_state += d_state_direct
                for d_w_step in (
                    d_gates @ np.concatenate([initial_state[None], outputs[:-1]])
                )[::-1]:
                    d_w_state += d_w_step
                d_candidate_projs[...] = d_candidates
                for d_w_step in (d_gates @ x[rows].reshape(len(outputs), n, -1))[::-1]:
                    d_w_in += d_w_step
                np.matmul(d_gates.mT, w_in, d_x[rows].reshape(len(outputs), n, -1))
            d_biases = d_biases.sum(axis=2)
            gradients.update(
                zip(
                    names,
                    (
                        d_w_in,
                        d_biases[[0, 1, 3]].ravel(),
                        d_w_state,
                        d_biases[:3].ravel(),
                    ),
                )
            )
            return d_x

        return self._record(states, grad_fn)
