"""Score every hospital visit in an extract with a saved network, with no limit on visits per patient."""

from pyspark.sql import DataFrame, SparkSession

from wardlab.jobs.mortality_etl import read_code_map
from wardlab.jobs.mortality_submission import write_predictions
from wardlab.networks.architectures import VISIT
from wardlab.networks.visit_risk import risk_after_each_visit
from wardlab.operators.visits import count_codes_per_visit
from wardlab.plans.storage import materialize, measure
from wardlab.sources.stays import StayExtract
from wardlab.sources.tables import store_table
from wardlab.sources.weights import read_weights


def run(
    spark: SparkSession,
    input_dir: str,
    datasets_dir: str,
    model_path: str,
    output_dir: str,
) -> DataFrame:
    """Encode the stays in `input_dir` with the code map in `datasets_dir` and apply the network at `model_path`.

    Overwrites and returns `risks` in `output_dir`, which holds the mortality probability after each visit. Also
    writes each test subject's latest probability to `predictions.csv` in the same directory.
    """
    admissions, diagnoses, _ = StayExtract.from_csv(spark, input_dir)
    visits = materialize(
        count_codes_per_visit(
            admissions, diagnoses, measure(read_code_map(spark, datasets_dir))
        )
    )
    scored_visits = risk_after_each_visit(
        visits, read_weights(spark, model_path, VISIT.name)
    )
    risks = store_table(scored_visits, f"{output_dir}/risks")
    write_predictions(risks.filter("split_name = 'test' AND is_latest"), output_dir)
    return risks
