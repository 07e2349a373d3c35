"""Deterministic training: batches ordered by ID, no dropout, and one Adam step per epoch.

Weights are fixed within an epoch, so all batches can run in parallel. Each task processes a partition of consecutive
batches and returns their summed gradient and one metrics row per batch. Batch norm running statistics are a weighted
sum over the batches, with coefficients known in advance, so they can also be summed across tasks. All computation uses
double precision.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, AccumulatorParam, Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlab.functions.batches import split_batch
from wardlab.networks.architectures import Network, Shapes
from wardlab.networks.layers import NORM_MOMENTUM, Layers
from wardlab.networks.optimizer import (
    DIVERGED,
    Rates,
    TrainingState,
    adam_step,
    named_tensors,
    score_and_backpropagate,
    tally,
)
from wardlab.networks.scoring import log_probabilities
from wardlab.operators.visits import assign_batch_ids
from wardlab.plans.passes import (
    Batches,
    map_with_broadcast,
    serialize_totals,
    broadcast_model,
    tree_sum,
)
from wardlab.plans.storage import cached
from wardlab.sources.weights import Weights

REPORT_EVERY = 10

# Bounds on batches per task. The count depends only on data size, so the summation order is the same on any cluster.
FEWEST_BATCHES, MOST_BATCHES = 8, 2048

# Number of batches stacked together to share matrix multiplications and a single gradient sum.
BATCHES_PER_STACK = 8

BATCH_METRICS_SCHEMA = "epoch int, split_name string, batch_id bigint, size bigint, losses double, hits bigint"

_PASS_SCHEMA = f"{BATCH_METRICS_SCHEMA}, slot long, totals binary"
_log = logging.getLogger(__name__)


class _ProgressReports(AccumulatorParam):
    """Accumulates a task's progress reports. The driver logs and discards them as soon as the task finishes."""

    def zero(self, _: list) -> list:
        return []

    def addInPlace(self, acc: list, new_reports: list) -> list:
        if TaskContext.get():
            return acc + new_reports
        for epoch, split, batch_id, *metrics in new_reports:
            _log.info(
                "epoch %d, %s batch %d: %s",
                epoch,
                split,
                batch_id,
                Rates.of(np.array(metrics)),
            )
        return acc


@dataclass(frozen=True)
class OrderedBatches:
    """Cached examples, with each partition holding a range of consecutive batches from both splits."""

    rows: DataFrame
    n_stretches: int
    n_train: int
    n_train_batches: int


@contextmanager
def ordered_batches(
    examples: DataFrame, network: Network, n_train: int, n_validation: int
) -> Iterator[OrderedBatches]:
    """Batch materialized examples by `example_id`, merging a final training batch of size 1 into the previous batch.

    Expects at least two training examples. The examples need a `split_name` ('train' or 'validation'), a `label` and
    the network's input column.
    """
    n_train_batches = ceil((n_train - 1) / network.batch_size)
    n_batches = max(n_train_batches, ceil(n_validation / network.batch_size))
    batches_per_partition = min(max(isqrt(4 * n_batches), FEWEST_BATCHES), MOST_BATCHES)
    batch_id = expr(
        f"if(split_name = 'train', least(batch_id, {n_train_batches - 1}), batch_id)"
    )
    partitioned_df = (
        assign_batch_ids(examples, "example_id", network.batch_size)
        .withColumn("batch_id", batch_id)
        .repartitionById(
            ceil(n_batches / batches_per_partition),
            expr(f"int(batch_id div {batches_per_partition})"),
        )
        .sortWithinPartitions("split_name", "example_id")
        .select(
            expr("split_name = 'train' AS is_train"),
            "batch_id",
            "label",
            network.input_column,
        )
    )
    with cached(partitioned_df) as cached_df:
        yield OrderedBatches(
            cached_df, ceil(n_batches / batches_per_partition), n_train, n_train_batches
        )


def _norm_statistics_mask(shapes: Shapes) -> np.ndarray:
    """Return a mask selecting the batch norm running means and variances in the flattened weights."""
    return np.concatenate(
        [
            np.full(np.prod(shape), name.endswith((".mean", ".var")))
            for name, shape in shapes.items()
        ]
    )


def _iter_batch_stacks(
    partition: pa.RecordBatch,
) -> Iterator[tuple[bool, int, pa.RecordBatch]]:
    """Yield `(is_train, batch_size, rows)` for each stack of consecutive batches with the same split and size."""
    is_train = np.asarray(partition["is_train"])
    starts = np.flatnonzero(
        np.diff(2 * partition["batch_id"].to_numpy() + is_train, prepend=-1)
    )
    offset = 0
    for (is_train_group, size), group in groupby(
        zip(is_train[starts], np.diff(starts, append=len(partition)).tolist())
    ):
        rows = partition.slice(offset, size * len(list(group)))
        offset += rows.num_rows
        yield from (
            (is_train_group, size, stack)
            for stack in split_batch(rows, size * BATCHES_PER_STACK)
        )


@dataclass(frozen=True)
class _TrainingPass:
    """A single pass that trains `epoch` and validates the previous epoch, since both use the same weights."""

    network: Network
    shapes: Shapes
    epoch: int
    n_train: int
    n_train_batches: int
    reports: Accumulator

    def run(self, flat: np.ndarray, batches: Batches) -> Batches:
        """Process a partition and emit one metrics row per batch.

        The first row also holds the partition's partial sums: gradient, batch norm statistics and validation metrics.
        """
        if not (batches := list(batches)):
            return
        partition = pa.concat_batches(batches)
        is_norm_stat = _norm_statistics_mask(self.shapes)
        metric_rows = []
        local_flat = np.where(is_norm_stat, 0, flat)
        gradient = np.zeros_like(flat)
        eval_weights, train_weights, gradients = (
            named_tensors(v, self.shapes) for v in (flat, local_flat, gradient)
        )
        for is_train, batch_size, stack in _iter_batch_stacks(partition):
            if is_train:
                layers = Layers(
                    train_weights, training=True, n_batches=stack.num_rows // batch_size
                )
                scores, stack_gradients = score_and_backpropagate(
                    self.network, layers, stack, self.n_train
                )
                for name, values in stack_gradients.items():
                    gradients[name] += values
            else:
                scores = log_probabilities(self.network, eval_weights, stack)
            epoch_and_split = (
                (self.epoch, "train") if is_train else (self.epoch - 1, "validation")
            )
            for batch_scores, batch in zip(
                np.split(scores, stack.num_rows // batch_size),
                split_batch(stack, batch_size),
            ):
                metrics = tally(batch_scores, batch)
                if not np.isfinite(metrics).all():
                    raise FloatingPointError(DIVERGED)
                metric_rows.append(
                    (
                        *epoch_and_split,
                        batch["batch_id"][0].as_py(),
                        int(metrics[0]),
                        float(metrics[1]),
                        int(metrics[2]),
                    )
                )

        self.reports.add([row for row in metric_rows if row[2] % REPORT_EVERY == 0])
        n_remaining = (
            self.n_train_batches
            - 1
            - max((row[2] for row in metric_rows if row[1] == "train"), default=0)
        )
        val_totals = sum(
            (np.array(row[3:]) for row in metric_rows if row[1] == "validation"),
            np.zeros(3),
        )
        totals = serialize_totals(
            (
                gradient,
                local_flat[is_norm_stat] * (1 - NORM_MOMENTUM) ** n_remaining,
                val_totals,
            )
        )
        epochs, *columns = zip(*metric_rows)
        partition_ids = [TaskContext.get().partitionId()] * len(metric_rows)
        partials = [totals] + [None] * (len(metric_rows) - 1)
        names = [
            "epoch",
            "split_name",
            "batch_id",
            "size",
            "losses",
            "hits",
            "slot",
            "totals",
        ]
        yield pa.record_batch(
            [
                pa.array(epochs, pa.int32()),
                *map(pa.array, [*columns, partition_ids, partials]),
            ],
            names,
        )


class PassResult(NamedTuple):
    """The `state` after `n_epochs`, its validation metrics, and the cached batch metrics of the pass that used it."""

    n_epochs: int
    state: TrainingState
    on_validation: Rates
    tallies: DataFrame
    shared_weights: Broadcast

    def release(self) -> None:
        """Unpersist the batch metrics and destroy the broadcast weights. `tallies` cannot be read afterwards."""
        self.tallies.unpersist()
        self.shared_weights.destroy()


def run_passes(
    batches: OrderedBatches, network: Network, weights: Weights, n_epochs: int
) -> Iterator[PassResult]:
    """Train for `n_epochs` in `n_epochs + 1` passes. The caller must save each result's `tallies`, then release it.

    Every tenth batch is logged while its pass is running. The first batch with a non-finite loss fails its task, which
    fails the whole pass.
    """
    state = TrainingState.starting_at(weights, np.float64)
    sc = batches.rows.sparkSession.sparkContext
    is_norm_stat = _norm_statistics_mask(state.shapes)
    reports = sc.accumulator([], _ProgressReports())
    for epoch in range(n_epochs + 1):
        training_pass = _TrainingPass(
            network,
            state.shapes,
            epoch,
            batches.n_train,
            batches.n_train_batches,
            reports,
        )
        input_df = batches.rows.filter(
            "is_train"
            if epoch == 0
            else "NOT is_train" if epoch == n_epochs else "true"
        )
        broadcast_weights = broadcast_model(input_df.sparkSession, state.values[0])
        metrics_df = map_with_broadcast(
            input_df, broadcast_weights, training_pass.run, _PASS_SCHEMA
        ).persist()
        partials = metrics_df.filter("totals IS NOT NULL").select("slot", "totals")
        try:
            metrics_df.select("slot").write.format("noop").mode("overwrite").save()
            totals = tree_sum(partials, batches.n_stretches, to_root=True)
        except Exception as error:
            metrics_df.unpersist()
            broadcast_weights.destroy()
            if DIVERGED in str(error):
                raise FloatingPointError(
                    f"{DIVERGED}, in the pass after {epoch} epochs"
                ) from error
            raise
        gradient, norm_stats, val_totals = totals or (None, None, np.zeros(3))
        yield PassResult(
            epoch, state, Rates.of(val_totals), metrics_df, broadcast_weights
        )

        if epoch < n_epochs:
            values = state.values.copy()
            adam_step(values, gradient, epoch + 1, network.learning_rate)
            decayed_stats = (
                values[0, is_norm_stat] * (1 - NORM_MOMENTUM) ** batches.n_train_batches
            )
            values[0, is_norm_stat] = decayed_stats + norm_stats
            state = TrainingState(state.shapes, values, epoch + 1)
