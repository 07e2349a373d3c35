"""Per-patient top-k neighbour lists and the operations shared by all nearest-neighbour searches.

A search maintains a table of *neighbour lists*: the rows of `patient_sets` plus `neighbor_ids` and `similarities`,
ordered by descending similarity, then ascending id. It generates *candidates* and merges them in. The last entry of a
full list is the patient's *cutoff* (`bar`): candidates that do not beat it can be pruned, often before being scored.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    size,
    sort_array,
)

from wardlab.functions.batches import list_sizes, flatten_lists
from wardlab.functions.text import with_pushdown_barrier
from wardlab.functions.vectors import jaccard
from wardlab.plans.ordering import get_top_k_per_group
from wardlab.plans.parallel import choose_task_count, union_all
from wardlab.plans.passes import Batches
from wardlab.plans.storage import (
    Measured,
    materialize,
    materialize_with_metrics,
    measure,
)

CANDIDATES_SCHEMA = (
    "patient_id bigint, neighbor_ids array<bigint>, similarities array<double>"
)

# A task prunes its buffer once the new candidates outnumber both this limit and those retained by the last pruning.
WAITING_OFFERS = 1 << 18

# Target number of neighbour list entries per merge task.
LIST_ENTRIES_PER_TASK = 500_000


class NeighborCandidates(NamedTuple):
    """Candidate neighbours as parallel arrays, with one element per (patient, neighbour) pair."""

    patient_ids: np.ndarray
    neighbor_ids: np.ndarray
    similarities: np.ndarray

    @classmethod
    def of(cls, lists: pa.RecordBatch | pa.Table) -> Self:
        patient_ids = np.repeat(
            lists["patient_id"].to_numpy(), list_sizes(lists["neighbor_ids"])
        )
        return cls(
            patient_ids,
            flatten_lists(lists["neighbor_ids"]),
            flatten_lists(lists["similarities"]),
        )

    @classmethod
    def joined(cls, parts: Iterable[Self]) -> Self:
        empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def take(self, indices: np.ndarray) -> Self:
        return type(self)(*(column[indices] for column in self))

    def best_places(self, length: int) -> np.ndarray:
        """Return the indices of each patient's top `length` neighbours by rank, keeping the first of any duplicates."""
        order = np.lexsort((self.neighbor_ids, -self.similarities, self.patient_ids))
        patients = self.patient_ids[order]
        neighbors = self.neighbor_ids[order]
        is_first = np.ones(len(order), bool)
        is_first[1:] = (patients[1:] != patients[:-1]) | (
            neighbors[1:] != neighbors[:-1]
        )
        order = order[is_first]
        patients = patients[is_first]
        in_top_k = np.ones(len(order), bool)
        in_top_k[length:] = patients[length:] != patients[:-length]
        return order[in_top_k]

    def as_lists(self) -> pa.Table:
        """Convert to rows of `CANDIDATES_SCHEMA`. The candidates must already be grouped by patient."""
        runs = pc.run_end_encode(self.patient_ids)
        offsets = np.append(0, runs.run_ends).astype(np.int32)
        lists = {
            name: pa.ListArray.from_arrays(offsets, getattr(self, name))
            for name in self._fields[1:]
        }
        return pa.table({"patient_id": runs.values, **lists})


def select_top_candidates(
    stream: Iterable[NeighborCandidates], length: int
) -> NeighborCandidates:
    """Select each patient's top `length` candidates, using memory independent of the length of the stream."""
    buffer, n_new, n_retained = [], 0, 0
    for candidates in stream:
        buffer.append(candidates)
        if (n_new := n_new + len(candidates.patient_ids)) > max(
            WAITING_OFFERS, n_retained
        ):
            combined = NeighborCandidates.joined(buffer)
            buffer = [combined.take(combined.best_places(length))]
            n_new = 0
            n_retained = len(buffer[0].patient_ids)
    combined = NeighborCandidates.joined(buffer)
    return combined.take(combined.best_places(length))


def nearest_in_matrix(
    queries: pa.Table, other: pa.Table, matrix: np.ndarray, k: int
) -> NeighborCandidates:
    """Return each query patient's top `k` neighbours with positive similarity.

    `other` must be sorted by ascending id, so that ties go to the smaller id.
    """
    # The k-th largest of a few column stripes' maxima is a cheap lower bound on the row's k-th largest similarity.
    stripes = np.array_split(matrix, 3 * k, axis=1)
    cutoffs = np.sort(
        [stripe.max(axis=1, initial=np.finfo(float).tiny) for stripe in stripes], axis=0
    )[-k]
    rows, columns = np.divmod(
        np.flatnonzero(matrix >= cutoffs[:, None]), matrix.shape[1]
    )
    columns = columns[np.lexsort((-matrix[rows, columns], rows))]
    in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    rows, columns = rows[in_top_k], columns[in_top_k]
    return NeighborCandidates(
        queries["patient_id"].to_numpy()[rows],
        other["patient_id"].to_numpy()[columns],
        matrix[rows, columns],
    )


def bars(length: int) -> list[Column]:
    """Return the cutoff columns `bar` and `bar_id`: the similarity and neighbour id at rank `length`.

    If the list is shorter than that, any positive similarity beats the cutoff.
    """
    return [
        expr(f"coalesce(get(similarities, {length - 1}), 0D) AS bar"),
        expr(
            f"coalesce(get(neighbor_ids, {length - 1}), {np.iinfo(np.int64).min}L) AS bar_id"
        ),
    ]


def beats_cutoff(
    similarity: np.ndarray,
    neighbor_id: np.ndarray | int,
    bar: np.ndarray,
    bar_id: np.ndarray,
) -> np.ndarray:
    return (similarity > bar) | ((similarity == bar) & (neighbor_id < bar_id))


def empty_lists(sets: Measured) -> Measured:
    element_types = {
        "neighbor_ids": "bigint",
        "similarities": "double",
        "is_new": "boolean",
    }
    columns = {
        name: array().cast(f"array<{element_type}>")
        for name, element_type in element_types.items()
    }
    return replace(sets, rows=sets.rows.withColumns(columns))


def _rebatch_by_patient(batches: Batches) -> Batches:
    """Rebatch input sorted by `patient_id` so that no patient's rows span multiple batches."""
    remainder = None
    for batch in batches:
        if batch.num_rows:
            rows = batch if remainder is None else pa.concat_batches([remainder, batch])
            ids = rows["patient_id"].to_numpy()
            split_index = int(np.searchsorted(ids, ids[-1]))
            remainder = rows[split_index:]
            if split_index:
                yield rows[:split_index]
    if remainder is not None:
        yield remainder


def merge_candidates(lists: Measured, candidates: DataFrame, length: int) -> DataFrame:
    """Merge candidates into the neighbour lists, keeping the top `length` entries. `is_new` flags the added ones.

    Spark sorts both inputs by patient, so a task holds only one batch of patients in memory at a time.
    """

    def merge_partition(batches: Batches) -> Batches:
        for rows in _rebatch_by_patient(batches):
            patients = rows.filter(rows["concepts"].is_valid())
            existing = NeighborCandidates.of(patients)
            combined = NeighborCandidates.joined(
                [
                    existing,
                    NeighborCandidates.of(rows.filter(rows["concepts"].is_null())),
                ]
            )
            top_indices = combined.best_places(length)
            patient_ids, neighbor_ids, similarities = combined.take(top_indices)
            offsets = np.append(
                np.searchsorted(patient_ids, patients["patient_id"].to_numpy()),
                len(patient_ids),
            ).astype(np.int32)
            is_new = top_indices >= len(existing.patient_ids)
            for name, values in {
                "neighbor_ids": neighbor_ids,
                "similarities": similarities,
                "is_new": is_new,
            }.items():
                column = pa.ListArray.from_arrays(offsets, values)
                patients = patients.set_column(
                    patients.column_names.index(name), name, column
                )
            yield patients

    n_tasks = choose_task_count(
        candidates.sparkSession,
        lists.n_rows * length,
        LIST_ENTRIES_PER_TASK // 32,
        LIST_ENTRIES_PER_TASK,
    )
    by_patient = (
        union_all([lists.rows, candidates])
        .repartition(n_tasks, "patient_id")
        .sortWithinPartitions("patient_id")
    )
    return by_patient.mapInArrow(merge_partition, lists.rows.schema.toNullable())


def explode_neighbors(lists: DataFrame, k: int) -> DataFrame:
    """Explode the first `k` entries of each list into rows of `patient_id`, `neighbor_id` and `similarity`."""
    entries = F.slice(arrays_zip("neighbor_ids", "similarities"), 1, k)
    return lists.select(
        "patient_id", inline(entries).alias("neighbor_id", "similarity")
    )


class PreviousNeighborLists(NamedTuple):
    """The neighbour `lists` stored by a previous run, and the `patient_id`s whose concept sets have since `changed`."""

    lists: DataFrame
    changed: DataFrame

    def longest(self) -> int:
        return self.lists.agg(F.max(size("neighbor_ids"))).first()[0] or 0

    def _doubted(self, sets: Measured) -> DataFrame:
        """Return the stale (`patient_id`, `neighbor_id`) pairs, where either patient has changed or been removed."""
        removed_ids = self.lists.select("patient_id").join(
            sets.lookup("patient_id"), "patient_id", "left_anti"
        )
        stale_ids = measure(removed_ids.union(self.changed.select("patient_id")))
        pairs = self.lists.select(
            "patient_id", explode("neighbor_ids").alias("neighbor_id")
        )
        matches = (
            pairs.join(stale_ids.lookup(col("patient_id").alias(key)), key, "left_semi")
            for key in pairs.columns
        )
        return materialize(union_all(matches).distinct())

    def carried_over(self, sets: Measured) -> tuple[Measured, DataFrame]:
        """Return lists for `sets` with the entries that are still valid, and the stale pairs rescored as candidates.

        An entry is dropped if either patient has been removed, or if the two no longer share a concept.
        """
        stale_pairs = self._doubted(sets)
        candidates = (
            stale_pairs.join(
                sets.lookup(
                    expr("patient_id AS neighbor_id"), expr("concepts AS others")
                ),
                "neighbor_id",
            )
            .join(sets.lookup("patient_id", "concepts"), "patient_id")
            .withColumn(
                "similarity", with_pushdown_barrier(jaccard("concepts", "others"))
            )
            .filter("similarity > 0")
            .selectExpr(
                "patient_id",
                "array(neighbor_id) AS neighbor_ids",
                "array(similarity) AS similarities",
            )
        )
        is_valid = "entry -> doubted IS NULL OR NOT array_contains(doubted, entry.neighbor_ids)"
        lists = (
            sets.rows.join(
                self.lists.select("patient_id", "neighbor_ids", "similarities"),
                "patient_id",
                "left",
            )
            .join(
                stale_pairs.groupBy("patient_id").agg(
                    expr("array_agg(neighbor_id) AS doubted")
                ),
                "patient_id",
                "left",
            )
            .withColumn(
                "held",
                expr(
                    f"coalesce(filter(arrays_zip(neighbor_ids, similarities), {is_valid}), array())"
                ),
            )
            .select(*sets.rows.columns, "held.neighbor_ids", "held.similarities")
            .withColumn("is_new", expr("array_repeat(false, size(neighbor_ids))"))
        )
        return replace(sets, rows=lists), candidates


def top_k_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    """Return each patient's top `k` candidates, ranked (`place`) by similarity, then id. The input must be distinct."""
    top_k = get_top_k_per_group(
        candidates, "patient_id", [desc("similarity"), "neighbor_id"], k
    )
    return top_k.select("patient_id", "place", "neighbor_id", "similarity")


@dataclass(frozen=True)
class EligiblePatients:
    """The patients who can appear in a top-`k` list: the `k + 1` smallest ids for each distinct concept set."""

    everyone: Measured
    sets: Measured
    k: int
    has_crowds: bool

    @classmethod
    def among(cls, population: Measured, k: int) -> Self:
        if k < 1:
            raise ValueError(f"a list needs at least one place, not {k}")
        top_per_set = get_top_k_per_group(
            population.rows.filter("size(concepts) > 0"),
            "concepts",
            ["patient_id"],
            k + 1,
        )
        eligible, metrics = materialize_with_metrics(
            top_per_set, n_rows=count("*"), n_crowds=count_if(col("place") > k)
        )
        sets = replace(
            population, rows=eligible.drop("place"), n_rows=metrics["n_rows"]
        )
        return cls(population, sets, k, metrics["n_crowds"] > 0)

    def ranked(self, candidates: DataFrame) -> DataFrame:
        """Return `top_k_neighbors` for all patients, given the candidates of the eligible ones.

        Patients excluded as duplicates get the `k` smallest ids with the same concept set.
        """
        if not self.has_crowds:
            return top_k_neighbors(candidates, self.k)
        by_set = self.sets.rows.groupBy("concepts").agg(
            sort_array(collect_list("patient_id")).alias("first_ids")
        )
        duplicate_set_neighbors = (
            self.everyone.rows.join(
                measure(by_set.filter(size("first_ids") > self.k)).lookup("*"),
                "concepts",
            )
            .filter(col("patient_id") > array_max("first_ids"))
            .selectExpr(
                "patient_id",
                f"explode(slice(first_ids, 1, {self.k})) AS neighbor_id",
                "1D AS similarity",
            )
        )
        return top_k_neighbors(candidates.union(duplicate_set_neighbors), self.k)
