"""Command-line entry point for corpus reports: `python -m wardlab.llm <report> <data_dir> <output_dir>`."""

import argparse
import inspect
from collections.abc import Sequence

from wardlab.llm import queries
from wardlab.session import build_session
from wardlab.sources.tables import store_table

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report, overwrite `<output_dir>/<report>` with the result, and show the first rows."""
    parser = argparse.ArgumentParser(prog="wardlab.llm", description=queries.__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    report_df = REPORTS[args.report](
        build_session(f"wardlab {args.report}"), args.data_dir
    )
    store_table(report_df, f"{args.output_dir}/{args.report}").show()


if __name__ == "__main__":
    main()
