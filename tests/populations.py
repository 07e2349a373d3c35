"""Synthetic populations for the graph tests, each mapping subject IDs to sets of concept names."""

import numpy as np
import pyarrow as pa

from wardlab.operators.graph import PatientGraph
from wardlab.plans.parallel import create_literal_df
from wardlab.plans.storage import measure


def make_patient_graph(spark, population, unlisted=()):
    patients = (
        (subject, None, None, "") for subject in population if subject not in unlisted
    )
    edges = (
        (subject, "dx", name) for subject, names in population.items() for name in names
    )
    return PatientGraph.build(
        create_literal_df(
            spark, "patient_id bigint, sex string, dob string, dod string", patients
        ),
        create_literal_df(
            spark, "subject_id bigint, kind string, event_name string", edges
        ),
    )


def make_mixed_population(n_base=150, n_copies=40, seed=5):
    """Generate a population of skewed concept sets with a hub concept.

    Includes near-duplicates, two groups of exact duplicates, one very large set, one disjoint set and empty sets.
    """
    rng = np.random.default_rng(seed)
    sets = [
        {
            "hub",
            *(f"c{int(200 * sample**2)}" for sample in rng.random(rng.integers(1, 25))),
        }
        for _ in range(n_base)
    ]
    sets += [
        {name for name in sorted(names) if rng.random() < 0.8}
        for names in sets[: n_base // 2]
    ]
    sets += [{"hub", "c1", "c2"}] * n_copies + [{"hub", "c1", "c2", "c3"}] * (
        n_copies // 2
    )
    sets += [{f"c{i}" for i in range(200)}, {"alone"}, set(), set()]
    return dict(zip((rng.permutation(len(sets)) * 50_000_000 - 100).tolist(), sets))


def make_patient_sets_df(spark, population):
    """Build `patient_sets` rows directly from sets of concept IDs."""
    concepts = pa.array(
        [sorted(concept_ids) for concept_ids in population.values()],
        pa.list_(pa.int64()),
    )
    df = spark.createDataFrame(
        pa.table(
            {"patient_id": pa.array(list(population), pa.int64()), "concepts": concepts}
        )
    )
    return measure(df.repartition(min(len(population) // 1000 + 1, 8), "patient_id"))


def scale_up_population(edges, n_copies):
    """Replicate the population given by (subject, kind, name) edges, assigning concept IDs by ascending frequency.

    Each additional copy permutes concepts of similar frequency, so the vocabulary stays fixed and the copies are
    unrelated. As the population grows, more of a patient's nearest neighbours are chance matches, which is the hard
    case for similarity search.
    """
    subjects = np.unique([edge[0] for edge in edges], return_inverse=True)[1]
    _, concept_indices, counts = np.unique(
        [f"{edge[1]} {edge[2]}" for edge in edges],
        return_inverse=True,
        return_counts=True,
    )
    ranks = np.argsort(np.argsort(-counts, stable=True))[concept_indices]
    rng = np.random.default_rng(0)
    population = {}
    for copy_index in range(n_copies):
        frequency_buckets = np.log2(np.arange(len(counts)) + 4).astype(int)
        permutation = np.lexsort(
            (rng.random(len(counts)) * bool(copy_index), frequency_buckets)
        )
        for subject, concept in zip(
            (subjects * n_copies + copy_index).tolist(),
            (len(counts) - permutation[ranks]).tolist(),
        ):
            population.setdefault(subject, set()).add(concept)
    return population
