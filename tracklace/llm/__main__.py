"""Run text reports over a directory of tables and write each result to a workspace table."""

import argparse
from collections.abc import Sequence

from tracklace.llm.queries import REPORTS
from tracklace.session import create_session, create_local_session
from tracklace.sources.store import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Run the reports named on the command line sequentially."""
    parser = argparse.ArgumentParser(
        prog="python -m tracklace.llm", description=__doc__
    )
    parser.add_argument(
        "reports", nargs="+", choices=REPORTS, metavar="REPORT", help=", ".join(REPORTS)
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the workspace, which gets one table for each report",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with that many cores",
    )
    options = parser.parse_args(argv)
    spark = create_local_session(options.local) if options.local else create_session()
    workspace = Workspace(spark, options.output)
    for name in options.reports:
        workspace.save(name, REPORTS[name](spark, options.data))


if __name__ == "__main__":
    main()
