"""Command-line entry point: run `python -m wardlab <command> ...` or pass this file to `spark-submit`.

Each job is exposed as a subcommand whose arguments are derived from its `run` function's signature.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from types import ModuleType

from wardlab import analyze
from wardlab.jobs import (
    cohort_assignment,
    cohort_clustering,
    cohort_fit,
    extract_validation,
    mortality_baseline,
    mortality_etl,
    mortality_evaluation,
    mortality_prediction,
    mortality_risk,
    mortality_submission,
    nearest_patients,
    patient_graph,
    patient_similarity,
    phenotype_export,
    seizure_classification,
    signal_scoring,
    signal_training,
    signal_training_progress,
    visit_merge,
)
from wardlab.session import build_session
from wardlab.streaming import follow

COMMANDS = (
    extract_validation,
    phenotype_export,
    cohort_clustering,
    cohort_fit,
    cohort_assignment,
    patient_graph,
    patient_similarity,
    nearest_patients,
    mortality_etl,
    mortality_prediction,
    mortality_submission,
    mortality_risk,
    mortality_evaluation,
    mortality_baseline,
    visit_merge,
    seizure_classification,
    signal_training,
    signal_training_progress,
    signal_scoring,
    follow,
    analyze,
)
PREVIEW_ROWS = 20


def _add_arguments(subparser: argparse.ArgumentParser, job: ModuleType) -> None:
    _, *parameters = inspect.signature(job.run).parameters.values()
    for parameter in parameters:
        if parameter.default is inspect.Parameter.empty:
            subparser.add_argument(parameter.name)
        else:
            option = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                option,
                type=type(parameter.default),
                default=parameter.default,
                help="default: %(default)r",
            )
    subparser.set_defaults(run=job.run)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlab", description="Clinical cohort analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job in COMMANDS:
        name = job.__name__.rpartition(".")[2].replace("_", "-")
        _add_arguments(
            subparsers.add_parser(name, help=job.__doc__, description=job.run.__doc__),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardlab").setLevel(logging.INFO)
    spark = build_session(f"wardlab {args.pop('command')}")
    run = args.pop("run")
    run(spark, **args).show(PREVIEW_ROWS)


if __name__ == "__main__":
    main()
