"""Run a corpus job by name over a directory of Parquet tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from aerotally.cli import add_options
from aerotally.jobs import summary
from aerotally.llm.jobs import JOBS
from aerotally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="python -m aerotally.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=summary(job), description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("corpus", help="the folder of tables")
        subparser.add_argument(
            "--output", help="a new Parquet folder (default: show a preview)"
        )
        add_options(subparser, job)

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
