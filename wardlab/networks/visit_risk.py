"""Predict mortality after every visit without collecting a subject's visits into a single row.

A secondary sort streams each subject's visits through a task in order, carrying the hidden state across batches.
Very long sequences are split into *chunks* that are scored in parallel in two passes: first from a zero state, then
from the previous chunk's final state. If the final states match between passes, the second pass is equivalent to
scoring sequentially. This requires the initial state's effect to decay within a chunk; otherwise the chunk size grows.
"""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, lead, row_number

from wardlab.functions.batches import (
    SparseRows,
    from_matrix,
    log_softmax,
    rebatch,
    to_matrix,
)
from wardlab.networks.architectures import visit_trajectories
from wardlab.networks.layers import Layers
from wardlab.operators.visits import SUBJECT_COLUMNS, SUBJECT_KEY, visit_order
from wardlab.plans.ordering import with_row_number
from wardlab.plans.parallel import choose_task_count
from wardlab.plans.passes import Batches, map_with_model
from wardlab.plans.storage import Measured, measure, store_columns
from wardlab.sources.weights import Weights

CHUNK_VISITS = 4096
CHUNK_GROWTH = 16

# Number of visits a task holds in memory at a time.
SCORED_VISITS = 32_768

# Hidden states lie in [-1, 1] and have converged when no element changes by more than this.
STATE_TOLERANCE = 1e-14

_PASSTHROUGH_COLUMNS = [*SUBJECT_COLUMNS, "visit_index", "hadm_id", "is_latest"]
_VISIT_KEY = [*SUBJECT_KEY, "visit_index"]
_SCORED_SCHEMA = (
    "split_name string, subject_id bigint, visit_index int, hadm_id bigint, is_latest boolean, "
    "mortality double, state array<double>"
)


def _score_in_order(weights: Weights, batches: Batches, chunk_visits: int) -> Batches:
    """Score whole chunks in order, reading `start` from each chunk's first row and emitting `state` at its boundary."""
    last_state = np.zeros(weights["gru1.state.weight"].shape[1])
    for batch in rebatch(batches, SCORED_VISITS):
        offsets = batch["visit_index"].to_numpy() % chunk_visits
        first_rows = np.union1d(0, np.flatnonzero(offsets == 0))
        provided_states = batch["start"].take(first_rows)
        initial_states = np.zeros((len(first_rows), len(last_state)))
        if provided_states.null_count < len(provided_states):
            initial_states[np.asarray(provided_states.is_valid())] = to_matrix(
                provided_states.drop_null()
            )
        if offsets[0]:
            initial_states[0] = last_state
        counts = SparseRows(batch["feature_ids"], batch["n_codes"])
        lengths = np.diff(first_rows, append=len(offsets))
        states, logits = visit_trajectories(
            Layers(weights), counts, lengths, initial_states
        )
        last_state = states[-1]
        chunk_ends = pa.array(np.arange(len(offsets)), mask=offsets < chunk_visits - 1)
        scored = batch.select(_PASSTHROUGH_COLUMNS).append_column(
            "mortality", pa.array(np.exp(log_softmax(logits)[:, 1]))
        )
        yield scored.append_column("state", from_matrix(states).take(chunk_ends))


def _score_visits(
    sorted_visits: DataFrame, weights: Weights, chunk_visits: int
) -> DataFrame:
    inputs = sorted_visits.select(
        *_PASSTHROUGH_COLUMNS, "feature_ids", "n_codes", "start"
    )
    return map_with_model(
        inputs,
        weights,
        partial(_score_in_order, chunk_visits=chunk_visits),
        _SCORED_SCHEMA,
    )


def _score_chunks(
    visits: Measured, weights: Weights, chunk_visits: int, states: Measured | None
) -> tuple[DataFrame, Measured]:
    """Score numbered visits in chunks from the initial `states`, or 0. Return the scores and updated initial states."""
    df = (
        visits.rows.drop("start").join(states.lookup("*"), _VISIT_KEY, "left")
        if states
        else visits.rows
    )
    n_tasks = choose_task_count(
        df.sparkSession, visits.n_rows, SCORED_VISITS, 32 * SCORED_VISITS
    )
    chunk_id = expr(f"visit_index div {chunk_visits}")
    sorted_visits = df.repartition(
        n_tasks, *SUBJECT_KEY, chunk_id
    ).sortWithinPartitions(chunk_id, *_VISIT_KEY)
    scored = store_columns(
        _score_visits(sorted_visits, weights, chunk_visits), "visit-risks"
    )
    chunk_ends = scored.filter("state IS NOT NULL AND NOT is_latest")
    return scored, measure(
        chunk_ends.selectExpr(
            *SUBJECT_KEY, "visit_index + 1 AS visit_index", "state AS start"
        )
    )


def _score_long_sequences(
    visits: DataFrame, weights: Weights, chunk_visits: int
) -> DataFrame:
    """Score subjects whose visits span multiple chunks. Each row must include its subject's `n_visits`."""
    numbered = with_row_number(visits, visit_order(), "visit_index", within=SUBJECT_KEY)
    order_cols = {
        "visit_index": expr("int(visit_index)"),
        "is_latest": expr("visit_index = n_visits - 1"),
    }
    indexed = replace(numbered, rows=numbered.rows.withColumns(order_cols))
    state_changed = f"exists(zip_with(used.start, found.start, (a, b) -> abs(a - b)), gap -> gap > {STATE_TOLERANCE})"
    while True:
        scored, states = _score_chunks(indexed, weights, chunk_visits, None)
        if not states.n_rows:
            return scored
        scored, new_states = _score_chunks(indexed, weights, chunk_visits, states)
        if (
            states.rows.alias("used")
            .join(new_states.rows.alias("found"), _VISIT_KEY)
            .filter(state_changed)
            .isEmpty()
        ):
            return scored
        chunk_visits *= CHUNK_GROWTH


def risk_after_each_visit(
    visits: DataFrame, weights: Weights, chunk_visits: int = CHUNK_VISITS
) -> DataFrame:
    """Return subject, `visit_index`, `hadm_id`, `is_latest` and `mortality` per stored `count_codes_per_visit` row.

    `mortality` is the predicted probability given the subject's visits up to and including this one. Feature IDs
    outside the network's input dimension are ignored. `chunk_visits` affects only partitioning, not the results.
    """
    input_dim = weights["dense1.weight"].shape[1]
    weights_f64 = {name: tensor.astype(np.float64) for name, tensor in weights.items()}
    valid_counts = expr(
        f"filter(counts, entry -> entry.feature_id BETWEEN 0 AND {input_dim - 1})"
    )
    df = visits.withColumn("counts", valid_counts).selectExpr(
        *SUBJECT_KEY,
        "hadm_id",
        "admittime",
        "counts.feature_id AS feature_ids",
        "counts.n_codes AS n_codes",
        "CAST(NULL AS array<double>) AS start",
    )
    hot_keys = measure(
        visits.groupBy(*SUBJECT_KEY)
        .agg(count("*").alias("n_visits"))
        .filter(f"n_visits > {chunk_visits}")
    )
    short_sequences = (
        df.join(hot_keys.lookup(*SUBJECT_KEY), SUBJECT_KEY, "left_anti")
        if hot_keys.n_rows
        else df
    )
    window = Window.partitionBy(*SUBJECT_KEY).orderBy(*visit_order())
    order_cols = {
        "visit_index": row_number().over(window) - 1,
        "is_latest": lead("hadm_id").over(window).isNull(),
    }
    sorted_visits = short_sequences.withColumns(order_cols).sortWithinPartitions(
        *SUBJECT_KEY, *visit_order()
    )
    scored = _score_visits(sorted_visits, weights_f64, chunk_visits)
    if hot_keys.n_rows:
        scored = scored.union(
            _score_long_sequences(
                df.join(hot_keys.lookup("*"), SUBJECT_KEY), weights_f64, chunk_visits
            )
        )
    return scored.drop("state")
