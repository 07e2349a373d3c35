"""Tests for the model averaging schedule and for training with per-batch logging, against a sequential reference."""

import logging
from collections import Counter
from dataclasses import replace
from itertools import batched

import numpy as np
import pytest

from tests.brute_force import ReferenceNetwork, loss_and_accuracy
from tests.comparison import assert_rows_equal
from tests.tables import make_wave_segments
from tests.test_jobs import write_signals
from wardlab.jobs import signal_training_progress
from wardlab.networks.architectures import MLP
from wardlab.networks.layers import Layers
from wardlab.plans.parallel import create_literal_df
from wardlab.sources.weights import read_weights, write_weights

WIDTH = 4


def make_examples_df(spark, n_train, sample=None):
    features = np.random.default_rng(0).normal(size=(n_train + 10, WIDTH)).tolist()
    rows = [
        (n, "train" if n < n_train else "validation", int(x[0] > 0), sample or x)
        for n, x in enumerate(features)
    ]
    return create_literal_df(
        spark,
        "example_id bigint, split_name string, label int, samples array<float>",
        rows,
    )


def reference_train_batch(tensors, x, labels, n_train):
    """Return the MLP's probabilities and gradients for one training batch, updating batch norm statistics in place."""
    cache, gradients = {}, {}
    for layer in ("norm1", "dense1", "norm2", "dense2", "dense3"):
        if layer.startswith("norm"):
            tensors[f"{layer}.mean"] += 0.1 * (
                x.mean(axis=0) - tensors[f"{layer}.mean"]
            )
            tensors[f"{layer}.var"] += 0.1 * (
                x.var(axis=0, ddof=1) - tensors[f"{layer}.var"]
            )
            y = (
                (x - x.mean(axis=0))
                / np.sqrt(x.var(axis=0) + 1e-5)
                * tensors[f"{layer}.weight"]
            )
        else:
            y = x @ tensors[f"{layer}.weight"].T
        cache[layer] = x, y + tensors[f"{layer}.bias"]
        x = (
            cache[layer][1].clip(0)
            if layer in ("dense1", "dense2")
            else cache[layer][1]
        )
    probabilities = np.exp(x) / np.exp(x).sum(axis=1, keepdims=True)
    grad = (probabilities - np.eye(5)[labels]) / n_train
    for layer, (x, y) in reversed(cache.items()):
        grad = grad * (y > 0) if layer in ("dense1", "dense2") else grad
        gradients[f"{layer}.bias"] = grad.sum(axis=0)
        if layer.startswith("dense"):
            gradients[f"{layer}.weight"], grad = (
                grad.T @ x,
                grad @ tensors[f"{layer}.weight"],
            )
            continue
        centered = x - x.mean(axis=0)
        var = x.var(axis=0) + 1e-5
        grad_x_hat = grad * tensors[f"{layer}.weight"]
        gradients[f"{layer}.weight"] = (grad * centered / var**0.5).sum(axis=0)
        grad_var = -0.5 * (grad_x_hat * centered).sum(axis=0) / var**1.5
        grad_mean = -grad_x_hat.sum(axis=0) / var**0.5
        grad = grad_x_hat / var**0.5 + (2 * grad_var * centered + grad_mean) / len(x)
    return probabilities, gradients


def reference_training(segments, model_path, n_epochs):
    """Train sequentially on (id, split, samples, label) segments.

    Return the per-batch log and the weights from each epoch that reached a new best validation accuracy.
    """
    network = ReferenceNetwork(model_path, "mlp")
    log = []
    best_weights = {0: None}
    tensors = {
        name.removeprefix("mlp."): tensor
        for name, tensor in network.tensors.items()
        if name.startswith("mlp.")
    }
    train, validation = (
        [row[2:] for row in sorted(segments) if row[1] == split]
        for split in ("train", "validation")
    )
    batches = list(batched(train, 32))
    adam_m = Counter()
    adam_v = Counter()
    if len(batches[-1]) == 1:
        batches[-2:] = [batches[-2] + batches[-1]]
    for epoch in range(n_epochs):
        gradient_sums = Counter()
        predictions = {"train": []}
        for batch in batches:
            samples, labels = map(np.array, zip(*batch))
            probabilities, gradients = reference_train_batch(
                tensors, samples, labels, len(train)
            )
            gradient_sums.update(gradients)
            predictions["train"].append(list(zip(labels, probabilities)))
        for name, gradient in gradient_sums.items():
            adam_m[name], adam_v[name] = (
                0.9 * adam_m[name] + 0.1 * gradient,
                0.999 * adam_v[name] + 0.001 * gradient**2,
            )
            m_hat = adam_m[name] / (1 - 0.9 ** (epoch + 1))
            v_hat = adam_v[name] / (1 - 0.999 ** (epoch + 1))
            tensors[name] -= 0.001 * m_hat / (np.sqrt(v_hat) + 1e-8)
        predictions["validation"] = list(
            map(
                list,
                batched(((y, network.probabilities(x)) for x, y in validation), 32),
            )
        )
        for split, split_batches in predictions.items():
            for batch_index, batch in enumerate(split_batches):
                metrics = *loss_and_accuracy(batch), *loss_and_accuracy(
                    sum(split_batches[: batch_index + 1], [])
                )
                log.append((epoch, split, batch_index, len(batch), *metrics))
        if validation and log[-1][-1] > max(best_weights):
            best_weights[log[-1][-1]] = {
                name: tensor.copy() for name, tensor in tensors.items()
            }
    return log, list(best_weights.values())[1:]


def make_wave_splits(n_train, n_validation):
    splits = ["train"] * n_train + ["validation"] * n_validation
    return [
        (row[0], split, *row[2:])
        for row, split in zip(make_wave_segments(len(splits)), splits)
    ][::-1]


@pytest.mark.parametrize(
    "n_train, n_validation", [(32 * 18 + 1, 70), (2, 300), (40, 0)]
)
def test_batch_log_and_best_models_match_sequential_training(
    spark, awkward_dir, tmp_path, caplog, n_train, n_validation
):
    waves = make_wave_splits(n_train, n_validation)
    model_path = f"{awkward_dir}/network_weights.parquet"
    segments = [
        (row[0], row[1], np.float32(row[2:-1]).tolist(), row[-1] - 1) for row in waves
    ]
    expected_log, best_weights = reference_training(segments, model_path, n_epochs=3)
    with caplog.at_level(logging.INFO, "wardlab"):
        log_df = signal_training_progress.run(
            spark, write_signals(tmp_path, waves), model_path, str(tmp_path), epochs=3
        )
    assert_rows_equal(log_df, expected_log, tolerance=1e-7)
    logged_batches = {
        message.split(":")[0] for message in caplog.messages if " batch " in message
    }
    assert logged_batches == {
        f"epoch {epoch}, {split} batch {batch}"
        for epoch, split, batch, *_ in expected_log
        if batch % 10 == 0
    }
    assert len(list(tmp_path.glob("model/*"))) == len(best_weights)
    for name, tensor in (
        read_weights(spark, f"{tmp_path}/model", "mlp").items() if best_weights else ()
    ):
        np.testing.assert_allclose(tensor, best_weights[-1][name], rtol=1e-6, atol=1e-8)


def test_single_training_segment_produces_empty_log(spark, awkward_dir, tmp_path):
    data_dir = write_signals(tmp_path, make_wave_splits(1, 5))
    model_path = f"{awkward_dir}/network_weights.parquet"
    assert_rows_equal(
        signal_training_progress.run(spark, data_dir, model_path, data_dir), []
    )


def test_job_fails_on_first_nan_loss(spark, tmp_path):
    data_dir = write_signals(tmp_path, make_wave_splits(40, 5))
    write_weights(
        spark,
        f"{data_dir}/broken",
        "mlp",
        MLP.fresh_weights(178, 0) | {"dense3.bias": np.full(5, np.nan)},
    )
    with pytest.raises(FloatingPointError, match="after 0 epochs"):
        signal_training_progress.run(spark, data_dir, f"{data_dir}/broken", data_dir)
