"""``python -m flockwise.llm REPORT CORPUS OUTPUT``: run a built-in report and write it as a Parquet table."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from flockwise.llm.queries import REPORTS
from flockwise.session import build_session
from flockwise.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report and show its first rows."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="flockwise.llm",
        description="Reports with one row per document of a corpus.",
    )
    parser.add_argument(
        "report", choices=sorted(reports), metavar="REPORT", help="one of %(choices)s"
    )
    parser.add_argument(
        "corpus", metavar="CORPUS", help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "output", metavar="OUTPUT", help="where to write the report; it must not exist"
    )
    args = parser.parse_args(argv)
    write_table(
        reports[args.report](build_session("flockwise"), args.corpus), args.output
    ).show()


if __name__ == "__main__":
    main()
