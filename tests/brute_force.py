"""Brute-force, single-machine reference implementations for validating the library's results."""

from itertools import combinations

import numpy as np
import pyarrow.parquet as pq


def build_feature_matrix(features, feature_names=None):
    """Pivot long-format feature rows and return the patients, (domain, feature) names and dense matrix."""
    patients = sorted({row[0] for row in features})
    feature_names = feature_names or sorted({row[1:3] for row in features})
    values = {
        (patient, (domain, feature)): value
        for patient, domain, feature, value in features
    }
    return (
        patients,
        feature_names,
        np.array(
            [
                [values.get((patient, name), 0.0) for name in feature_names]
                for patient in patients
            ]
        ),
    )


def standardize(matrix, train_matrix=None):
    train_matrix = matrix if train_matrix is None else train_matrix
    std = train_matrix.std(axis=0, ddof=1)
    return (matrix - train_matrix.mean(axis=0)) / np.where(std > 0, std, np.inf)


def principal_components(scaled, k=10):
    _, singular_values, components = np.linalg.svd(scaled, full_matrices=False)
    return singular_values[:k] ** 2 / (len(scaled) - 1), components[:k].T


def mixture_log_likelihood(points, responsibilities):
    """Return the log-likelihood, up to a constant, of the Gaussian mixture implied by the responsibilities."""
    terms = []
    for weights in responsibilities.T:
        centered = points - np.average(points, axis=0, weights=weights)
        covariance = np.cov(points.T, aweights=weights, ddof=0) + 1e-9 * np.eye(
            points.shape[1]
        )
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        terms.append(
            np.log(weights.mean()) - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
    return np.logaddexp.reduce(terms).sum()


def nearest_center(points, centers):
    return np.square(points[:, None] - centers).sum(axis=2).argmin(axis=1)


def streaming_kmeans_update(centers, weights, points):
    """Run one streaming k-means update without decay."""
    members = [
        points[nearest_center(points, centers) == cluster]
        for cluster in range(len(centers))
    ]
    new_weights = weights + [len(group) for group in members]
    return (
        centers * weights[:, None] + [group.sum(axis=0) for group in members]
    ) / new_weights[:, None], new_weights


def similarities(sets):
    return {
        (a, b): len(sets[a] & sets[b]) / max(len(sets[a] | sets[b]), 1)
        for a, b in combinations(sorted(sets), 2)
    }


def nearest_patients(sets, k):
    neighbors = {patient: [] for patient in sets}
    for (a, b), similarity in similarities(sets).items():
        if similarity > 0:
            neighbors[a].append((-similarity, b))
            neighbors[b].append((-similarity, a))
    return [
        (patient, rank, neighbor, -neg_similarity)
        for patient, candidates in neighbors.items()
        for rank, (neg_similarity, neighbor) in enumerate(sorted(candidates)[:k], 1)
    ]


def random_walk_with_restart(sets, source, restart=0.15, iterations=100):
    """Return scores and degrees by vertex id. Concepts are numbered in sorted order after the largest subject id."""
    concept_ids = {
        name: max(sets) + offset
        for offset, name in enumerate(sorted(set().union(*sets.values())), 1)
    }
    adjacency = {
        subject: [concept_ids[name] for name in names]
        for subject, names in sets.items()
    }
    adjacency |= {
        concept_ids[name]: [subject for subject in sets if name in sets[subject]]
        for name in concept_ids
    }
    initial_scores = {
        vertex: float(vertex == source and source in sets) for vertex in adjacency
    }
    scores = initial_scores
    for _ in range(iterations):
        scores = {
            vertex: restart * initial_scores[vertex]
            + (1 - restart)
            * sum(scores[neighbor] / len(adjacency[neighbor]) for neighbor in neighbors)
            for vertex, neighbors in adjacency.items()
        }
    return scores, {vertex: len(neighbors) for vertex, neighbors in adjacency.items()}


def area_under_curve(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


class ReferenceNetwork:
    """Reference forward pass that applies the layer formulas directly to one input at a time."""

    def __init__(self, path, name):
        self.name = name
        self.tensors = {
            row["tensor_name"]: np.reshape(row["weights"], row["dims"])
            for row in pq.read_table(path).to_pylist()
        }

    def tensor(self, name):
        return self.tensors[f"{self.name}.{name}"]

    def dense(self, layer, x):
        return self.tensor(f"{layer}.weight") @ x + self.tensor(f"{layer}.bias")

    def norm(self, layer, x):
        mean, var, weight, bias = (
            self.tensor(f"{layer}.{param}")
            for param in ("mean", "var", "weight", "bias")
        )
        return (x - mean) / np.sqrt(var + 0.00001) * weight + bias

    def conv(self, layer, channels):
        outputs = []
        for kernels, bias in zip(
            self.tensor(f"{layer}.weight"), self.tensor(f"{layer}.bias")
        ):
            x = np.maximum(
                bias
                + sum(
                    np.correlate(channel, kernel)
                    for channel, kernel in zip(channels, kernels)
                ),
                0,
            )
            outputs.append([max(pair) for pair in zip(x[::2], x[1::2])])
        return np.array(outputs)

    def gru(self, layer, inputs):
        states = [np.zeros(self.tensor(f"{layer}.state.weight").shape[1])]
        for x in inputs:
            input_proj = self.dense(f"{layer}.input", x).reshape(3, -1)
            state_proj = self.dense(f"{layer}.state", states[-1]).reshape(3, -1)
            reset, update = 1 / (1 + np.exp(-(input_proj + state_proj)[:2]))
            states.append(
                (1 - update) * np.tanh(input_proj[2] + reset * state_proj[2])
                + update * states[-1]
            )
        return states[1:]

    def mlp(self, samples):
        x = self.dense("dense1", self.norm("norm1", np.array(samples))).clip(0)
        return self.dense("dense3", self.dense("dense2", self.norm("norm2", x)).clip(0))

    def cnn(self, samples):
        x = self.conv("conv2", self.conv("conv1", [samples])).ravel()
        return self.dense(
            "dense3", self.dense("dense2", self.dense("dense1", x).clip(0)).clip(0)
        )

    def rnn(self, samples):
        states = self.gru(
            "gru3", self.gru("gru2", self.gru("gru1", np.array(samples)[:, None]))
        )
        return self.dense("dense1", np.tanh(states[-1]))

    def visit(self, visits):
        n_features = self.tensor("dense1.weight").shape[1]
        inputs = [
            np.tanh(
                self.dense(
                    "dense1", [ids.count(feature) for feature in range(n_features)]
                )
            )
            for ids in visits
        ]
        return self.dense("dense2", np.tanh(self.gru("gru1", inputs)[-1]))

    def probabilities(self, value):
        exp_logits = np.exp(getattr(self, self.name)(value))
        return (exp_logits / exp_logits.sum()).tolist()


def loss_and_accuracy(predictions):
    """Return the mean cross-entropy loss and percent accuracy of (label, probabilities) pairs."""
    losses, correct = zip(
        *(
            (-np.log(probs[label]), np.argmax(probs) == label)
            for label, probs in predictions
        )
    )
    return float(np.mean(losses)), 100 * float(np.mean(correct))


def nearest_neighbor_pairs(sets, patients, k):
    """Return the top `k` (patient, neighbor) pairs for each given patient, by Jaccard similarity of concept id sets."""
    ids = np.array(list(sets))
    sizes = np.array([len(concept_set) for concept_set in sets.values()])
    patient_indices = np.repeat(np.arange(len(ids)), sizes)
    concepts = np.array([c for concept_set in sets.values() for c in concept_set])
    inverted_index = np.split(
        patient_indices[np.argsort(concepts)], np.cumsum(np.bincount(concepts))
    )
    pairs = set()
    for patient in patients:
        overlap = np.bincount(
            np.concatenate([inverted_index[concept] for concept in sets[patient]]),
            minlength=len(ids),
        )
        scores = overlap / (sizes + len(sets[patient]) - overlap) * (ids != patient)
        top_indices = np.flatnonzero(
            (scores > 0) & (scores >= np.partition(scores, -k)[-k])
        )
        pairs |= {
            (patient, neighbor)
            for _, neighbor in sorted(
                zip(-scores[top_indices], ids[top_indices].tolist())
            )[:k]
        }
    return pairs


def visit_risks(network, visits):
    """Return the predicted mortality probability after each of a subject's visits."""
    n_features = network.tensor("dense1.weight").shape[1]
    count_vectors = (
        np.bincount(np.array(ids, int), minlength=n_features)[:n_features]
        for ids in visits
    )
    states = network.gru(
        "gru1", [np.tanh(network.dense("dense1", counts)) for counts in count_vectors]
    )
    return [
        1 / (1 + np.exp(-np.diff(network.dense("dense2", np.tanh(state)))[0]))
        for state in states
    ]
