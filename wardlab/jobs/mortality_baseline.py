"""Fit a logistic regression mortality model on diagnosis and visit counts as a baseline for the recurrent network."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from wardlab.functions.vectors import sparse_ml_vector
from wardlab.jobs.mortality_etl import write_code_map
from wardlab.operators.metrics import evaluate
from wardlab.operators.visits import (
    SUBJECT_COLUMNS,
    build_code_map,
    count_codes_per_subject,
    with_labels,
)
from wardlab.plans.parallel import run_concurrently
from wardlab.plans.storage import materialize_with_metrics
from wardlab.sources.stays import StayExtract
from wardlab.sources.tables import store_table

# L2 penalty on the summed loss. It is divided by the training set size, so regularization weakens as the data grows.
REGULARIZATION_STRENGTH = 20.0


def _score(features_df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    predictions = model.transform(features_df).select(
        *SUBJECT_COLUMNS,
        "label",
        vector_to_array("probability")[1].alias("mortality"),
        (
            vector_to_array("rawPrediction")[1]
            * expr("CASE label WHEN 0 THEN 1 WHEN 1 THEN -1 END")
        ).alias("error"),
    )
    loss_expr = "greatest(error, 0) + log1p(exp(-abs(error))) AS loss"
    return predictions.selectExpr(
        *SUBJECT_COLUMNS,
        "label",
        "mortality",
        "int(mortality > 0.5) AS predicted",
        loss_expr,
    )


def fit_and_score(extract: StayExtract, output_dir: str) -> DataFrame:
    """Fit the model and score all subjects with its saved copy.

    Overwrites `model`, `code_map` and `metrics` in `output_dir`.
    """
    spark = extract.admissions.sparkSession
    model_path = f"{output_dir}/model"
    code_map = build_code_map(extract.diagnoses_icd)
    code_counts = with_labels(
        count_codes_per_subject(extract.admissions, extract.diagnoses_icd, code_map),
        extract.mortality_labels,
    )
    feature_vector = sparse_ml_vector(
        size=expr("n_features + 1"),
        indices=expr("array_append(feature_ids, n_features)"),
        values=expr("array_append(code_counts, n_visits)"),
    )
    is_training_example = expr("split_name = 'train' AND label IN (0, 1)")
    features_df, observed_metrics = materialize_with_metrics(
        code_counts.select(*SUBJECT_COLUMNS, "label", feature_vector.alias("features")),
        n=count_if(is_training_example),
    )
    if not observed_metrics["n"]:
        raise ValueError("need labelled examples, but train has none")

    estimator = LogisticRegression(
        family="binomial",
        regParam=REGULARIZATION_STRENGTH / observed_metrics["n"],
        standardization=False,
        tol=1e-4,
    )
    run_concurrently(
        spark,
        lambda: estimator.fit(features_df.filter(is_training_example))
        .write()
        .overwrite()
        .save(model_path),
        lambda: write_code_map(code_map, output_dir),
    )
    predictions = _score(features_df, LogisticRegressionModel.load(model_path))
    metrics = evaluate(
        predictions.filter("split_name <> 'test' AND label IN (0, 1)"), "split_name"
    )
    for row in store_table(metrics, f"{output_dir}/metrics").collect():
        print(f"{row.split_name}: loss {row.loss:.4f}, accuracy {row.accuracy:.2f}%")
    return predictions.drop("loss")


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read the splits in `input_dir`, fit the model, and return each subject's `mortality` and `predicted` outcome."""
    return fit_and_score(StayExtract.from_csv(spark, input_dir), output_dir)
