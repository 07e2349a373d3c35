"""Distributed inference with saved networks: broadcast the weights and map over partitions."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, transform
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from wardlab.functions.batches import from_matrix, log_softmax, split_batch
from wardlab.functions.vectors import array_argmax
from wardlab.networks.architectures import VISIT, Network
from wardlab.networks.layers import Layers
from wardlab.plans.passes import apply_model
from wardlab.sources.weights import Weights

# Rows per forward pass: large enough for efficient matrix multiplication, small enough to fit in the CPU cache.
SCORING_BATCH_SIZE = 64


def log_probabilities(
    network: Network, weights: Weights, batch: pa.RecordBatch
) -> np.ndarray:
    chunks = split_batch(batch, SCORING_BATCH_SIZE)
    return log_softmax(
        np.vstack(
            [
                network.scores(Layers(weights), chunk[network.input_column])
                for chunk in chunks
            ]
        )
    )


def classify_with_networks(
    df: DataFrame, models: Mapping[Network, Weights], keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols`, the `predicted` class and double-precision `probabilities` for each row and `network`.

    Adds `loss` if `keep_cols` includes `label`. The input is read once for all networks and may be a stream.
    """
    networks = list(models)

    def score_batch(
        network_weights: tuple[Weights, ...], batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        scored = batch.select(list(keep_cols))
        for network, weights in zip(networks, network_weights):
            scored = scored.append_column(
                network.name, from_matrix(log_probabilities(network, weights, batch))
            )
        return scored

    names = [network.name for network in networks]
    input_cols = {network.input_column for network in networks}
    schema = StructType(
        [
            *df.select(*keep_cols).schema,
            *(StructField(col, ArrayType(DoubleType())) for col in names),
        ]
    )
    weights_f64 = tuple(
        {name: w.astype(np.float64) for name, w in weights.items()}
        for weights in models.values()
    )
    scored = apply_model(
        df.select(*keep_cols, *input_cols), weights_f64, score_batch, schema
    )
    output_cols = {
        "predicted": array_argmax(F.col("log_probabilities")),
        "probabilities": transform("log_probabilities", lambda value: exp(value)),
    }
    if "label" in keep_cols:
        output_cols["loss"] = expr("-log_probabilities[label]")
    by_network = scored.unpivot(list(keep_cols), names, "network", "log_probabilities")
    return by_network.withColumns(output_cols).drop("log_probabilities")


def classify(
    df: DataFrame, network: Network, weights: Weights, keep_cols: Sequence[str]
) -> DataFrame:
    """Classify rows with a single network. See `classify_with_networks`."""
    return classify_with_networks(df, {network: weights}, keep_cols).drop("network")


def classify_visits(
    sequences: DataFrame, weights: Weights, keep_cols: Sequence[str]
) -> DataFrame:
    """Classify visit sequences with the mortality network, ignoring feature IDs beyond its input dimension."""
    input_dim = weights["dense1.weight"].shape[1]
    filtered = sequences.withColumn(
        "visits", expr(f"transform(visits, ids -> filter(ids, id -> id < {input_dim}))")
    )
    return classify(filtered, VISIT, weights, keep_cols)


def score_mortality(
    df: DataFrame, weights: Weights, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` and `mortality`, the predicted probability of death, for each visit sequence."""
    return classify_visits(df, weights, keep_cols).select(
        *keep_cols, F.col("probabilities")[1].alias("mortality")
    )
