"""Test network scores against reference formulas, gradients against finite differences and training on held-out rows."""

from itertools import batched

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import ReferenceNetwork, area_under_curve, loss_and_accuracy
from tests.comparison import assert_rows_equal, collect_sorted_rows, sql_rows
from wardlab.networks.architectures import CNN, MLP, RNN, SIGNAL_NETWORKS, VISIT
from wardlab.networks.layers import Layers
from wardlab.queries import mortality, mortality_sql, signals, signals_sql
from wardlab.sources.signals import CLASS_NAMES
from wardlab.sources.tables import SPLITS
from wardlab.sources.weights import read_weights, write_weights

SCORING_QUERIES = {
    "mlp": signals.mlp_signal_scores,
    "cnn": signals.cnn_signal_scores,
    "rnn": signals.rnn_signal_scores,
}


def reference_scores(folder, name):
    network = ReferenceNetwork(f"{folder}/network_weights.parquet", name)
    segments = sorted(sql_rows(signals_sql.COMPLETE_SEGMENTS, folder))
    return [
        (segment_id, split, label, network.probabilities(samples))
        for segment_id, split, samples, label in segments
    ]


def filter_labelled(scored, split):
    return [
        (label, probs)
        for _, row_split, label, probs in scored
        if row_split == split and label is not None
    ]


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def scored(folder):
    return {name: reference_scores(folder, name) for name in SIGNAL_NETWORKS}


@pytest.mark.parametrize("name", SIGNAL_NETWORKS)
def test_signal_scores_match_reference(spark, folder, scored, name):
    expected = [
        (segment_id, np.argmax(probs), probs)
        for segment_id, _, _, probs in scored[name]
    ]
    assert_rows_equal(SCORING_QUERIES[name](spark, folder), expected)


def test_evaluation_matches_reference_for_every_network_and_split(
    spark, folder, scored
):
    groups = {
        (name, split): filter_labelled(scored[name], split)
        for name in scored
        for split in SPLITS
    }
    expected = [
        (*key, len(rows), *loss_and_accuracy(rows)) for key, rows in groups.items()
    ]
    assert_rows_equal(signals.network_evaluation(spark, folder), expected)


def test_best_network_confusion_matrix_matches_reference(spark, folder, scored):
    best_network = max(
        scored,
        key=lambda name: loss_and_accuracy(filter_labelled(scored[name], "validation"))[
            1
        ],
    )
    counts = np.zeros((5, 5), int)
    for label, probs in filter_labelled(scored[best_network], "test"):
        counts[label, np.argmax(probs)] += 1
    expected = [
        (
            best_network,
            i,
            j,
            CLASS_NAMES[i],
            CLASS_NAMES[j],
            n,
            n / counts[i].sum() if counts[i].any() else None,
        )
        for (i, j), n in np.ndenumerate(counts)
    ]
    assert_rows_equal(signals.best_network_confusion_matrix(spark, folder), expected)


def test_running_means_are_weighted_by_batch_size(spark, medium_dir, as_if_large):
    expected = []
    scored = reference_scores(medium_dir, "mlp")
    for split in SPLITS:
        rows = filter_labelled(scored, split)
        for index, batch in enumerate(batched(rows, 32)):
            expected.append(
                (
                    split,
                    index,
                    len(batch),
                    *loss_and_accuracy(batch),
                    *loss_and_accuracy(rows[: 32 * (index + 1)]),
                )
            )
    assert_rows_equal(signals.running_batch_metrics(spark, medium_dir), expected)


def test_mortality_scores_match_reference(spark, folder):
    network = ReferenceNetwork(f"{folder}/network_weights.parquet", "visit")
    sequences = sql_rows(mortality_sql.VISIT_SEQUENCES, folder)
    expected = [
        (subject, network.probabilities(visits)[1])
        for split, subject, _, _, visits in sequences
        if split == "test"
    ]
    assert_rows_equal(mortality.mortality_submission(spark, folder), expected)


@pytest.mark.parametrize(
    "network", [MLP, CNN, RNN, VISIT], ids=lambda network: network.name
)
def test_gradients_match_finite_differences(network, monkeypatch):
    monkeypatch.setattr("wardlab.networks.layers.NORM_MOMENTUM", 0)
    rng, input_size = np.random.default_rng(0), 27
    inputs = pa.array(
        [[[1, 1, 5]], [[], [2], [26, 0]], [[3], []]]
        if network is VISIT
        else rng.normal(size=(3, input_size)).tolist()
    )
    weights = {
        name: tensor + rng.normal(0, 0.1, tensor.shape)
        for name, tensor in network.fresh_weights(input_size, 0).items()
    }

    def forward(weight_overrides):
        layers = Layers(weights | weight_overrides, np.random.default_rng(1))
        return layers, network.scores(layers, inputs)

    layers, scores = forward({})
    grad_output = rng.normal(size=scores.shape)
    gradients = layers.backward(grad_output.copy())
    assert set(gradients) == {
        name for name in weights if not name.endswith((".mean", ".var"))
    }
    for name, gradient in gradients.items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        delta = (
            forward({name: weights[name] + perturbation})[1]
            - forward({name: weights[name] - perturbation})[1]
        )
        assert (delta * grad_output).sum() / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        ), name


@pytest.mark.parametrize("network", SIGNAL_NETWORKS.values(), ids=SIGNAL_NETWORKS)
@pytest.mark.parametrize("variance, scale", [(1.0, 80.0), (1e-6, 80.0), (1e-6, 0.01)])
def test_input_scaling_folds_into_weights(network, variance, scale):
    samples = np.random.default_rng(0).normal(scale=variance**0.5, size=(2, 178))
    weights = {
        name: tensor.astype(float)
        for name, tensor in network.fresh_weights(178, 0).items()
    }
    weights["norm1.var"] = np.full(178, variance)
    folded_scores = network.scores(
        Layers(network.for_raw_inputs(weights, scale)),
        pa.array((scale * samples).tolist()),
    )
    np.testing.assert_allclose(
        folded_scores,
        network.scores(Layers(weights), pa.array(samples.tolist())),
        atol=1e-12,
    )


def test_previous_model_is_loadable_after_interrupted_write(spark, tmp_path):
    for value in (1.0, 2.0):
        write_weights(spark, str(tmp_path), "net", {"dense1.bias": np.array([value])})
    (tmp_path / "1" / "_SUCCESS").unlink()
    assert read_weights(spark, str(tmp_path), "net")["dense1.bias"] == [1.0]
    write_weights(spark, str(tmp_path), "net", {"dense1.bias": np.array([3.0])})
    assert read_weights(spark, str(tmp_path), "net")["dense1.bias"] == [3.0]


@pytest.mark.parametrize(
    "query, n_epochs",
    [(signals.seizure_learning_curves, 50), (mortality.mortality_learning_curves, 3)],
)
def test_training_loss_decreases_and_new_best_epochs_are_flagged(
    spark, medium_dir, query, n_epochs
):
    curves = collect_sorted_rows(query(spark, medium_dir))
    train, validation = curves[::2], curves[1::2]
    accuracies = [row[4] for row in validation]
    assert [row[:2] for row in curves] == [
        (epoch, split) for epoch in range(n_epochs) for split in SPLITS[:2]
    ]
    assert train[-1][3] < train[0][3] and max(accuracies) >= 60
    is_new_best = [
        accuracy > max(accuracies[:epoch], default=0)
        for epoch, accuracy in enumerate(accuracies)
    ]
    assert [row[5] for row in train] == [row[5] for row in validation] == is_new_best


@pytest.mark.parametrize(
    "query", [mortality.mortality_prediction_job, mortality.mortality_count_classifier]
)
def test_mortality_models_reach_min_auc_on_held_out_subjects(spark, medium_dir, query):
    labels = {
        row[1]: row[2]
        for row in sql_rows(mortality_sql.VISIT_SEQUENCES, medium_dir)
        if row[0] == "test"
    }
    scores = dict(
        collect_sorted_rows(query(spark, medium_dir).select("subject_id", "mortality"))
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        area_under_curve([scores[subject] for subject in labels], list(labels.values()))
        >= 0.65
    )
