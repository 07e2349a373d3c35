"""Evaluate a saved mortality network on all stored dataset splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from wardlab.jobs.mortality_etl import read_sequences
from wardlab.networks.architectures import VISIT
from wardlab.networks.scoring import classify_visits
from wardlab.operators.metrics import area_under_curve, loss_and_accuracy
from wardlab.plans.storage import materialize
from wardlab.sources.tables import store_table
from wardlab.sources.weights import read_weights

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {
    "true_negatives": (0, 0),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_positives": (1, 1),
}

# Round probabilities to this many decimal places before ranking, so floating-point noise cannot break ties.
RANKING_DECIMALS = 9


def _confusion_matrices(metrics: DataFrame) -> DataFrame:
    """Unpivot each split's confusion matrix into four rows, with `share` normalized by true label."""
    label_totals = (
        "true_negatives + false_positives",
        "false_negatives + true_positives",
    )
    stack_args = ", ".join(
        f"{y_true}, {y_pred}, {name}, try_divide({name}, {label_totals[y_true]})"
        for name, (y_true, y_pred) in CONFUSION_CELLS.items()
    )
    return metrics.selectExpr(
        "split_name",
        f"stack({len(CONFUSION_CELLS)}, {stack_args}) AS (label, predicted, n_subjects, share)",
    )


def run(
    spark: SparkSession, input_dir: str, model_path: str, output_dir: str
) -> DataFrame:
    """Evaluate the model on subjects labelled 0 or 1 from the `mortality_etl` output in `input_dir`.

    Overwrites `metrics` and `confusion_matrix` in `output_dir`. Returns the metrics per split: confusion matrix
    counts, mean cross-entropy `loss`, `accuracy` as a percentage, and `auc` (null unless both classes are present).
    """
    labelled_sequences = read_sequences(spark, input_dir).filter("label IN (0, 1)")
    predictions = classify_visits(
        labelled_sequences,
        read_weights(spark, model_path, VISIT.name),
        ["split_name", "label"],
    )
    mortality = col("probabilities")[1]
    prediction_cols = {
        "predicted": (mortality > 0.5).cast("int"),
        "score": F.round(mortality, RANKING_DECIMALS),
    }
    predictions = materialize(
        predictions.withColumns(prediction_cols).drop("probabilities")
    )

    count_exprs = (
        expr(f"count_if(label = {y_true} AND predicted = {y_pred}) AS {name}")
        for name, (y_true, y_pred) in CONFUSION_CELLS.items()
    )
    metrics = predictions.groupBy("split_name").agg(
        count("*").alias("n_subjects"), *count_exprs, *loss_and_accuracy()
    )
    metrics = store_table(
        metrics.join(area_under_curve(predictions, "split_name"), "split_name"),
        f"{output_dir}/metrics",
    )
    store_table(_confusion_matrices(metrics), f"{output_dir}/confusion_matrix")
    return metrics
