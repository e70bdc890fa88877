"""Run any job by name, or a SQL query over the registered tables and views.

Pass "clock" for any date or time option to use the current time, e.g. --now clock or --today clock.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from aerotally.functions.temporal import SNAPSHOT_TIME, Moment
from aerotally.jobs import Job, discover_jobs, summary
from aerotally.operators.encryption import decrypted
from aerotally.plans.loading.tables import create_store
from aerotally.plans.sql_api.register import register_all
from aerotally.session import build_session
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.schema import LOAD_LINES, TYPED_INPUTS
from aerotally.sources.store import Store

# Sentinel for date and time options; resolves to the wall-clock time when the command starts.
CURRENT_TIME_ARG = "clock"


def _read_time(text: str) -> datetime:
    return datetime.now() if text == CURRENT_TIME_ARG else datetime.fromisoformat(text)


def _read_date(text: str) -> date:
    return date.today() if text == CURRENT_TIME_ARG else date.fromisoformat(text)


# Option parsers by parameter annotation. Other types, except bytes, are not exposed on the CLI.
_OPTION_PARSERS = {
    "str": str,
    "str | DataFrame": str,
    "int": int,
    "date": _read_date,
    "datetime": _read_time,
    "Moment": _read_time,
}


def sql(
    spark: SparkSession, source: Source, *, query: str, now: Moment = SNAPSHOT_TIME
) -> DataFrame:
    """Run a Spark SQL query over the carrier's tables, functions and views."""
    register_all(spark, source, now=now)
    return spark.sql(query)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="aerotally", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(func: Callable, handler: Callable) -> argparse.ArgumentParser:
        help_kwargs = {
            "help": summary(func).replace("%", "%%"),
            "description": func.__doc__,
        }
        subparser = subparsers.add_parser(func.__name__, **help_kwargs)
        subparser.set_defaults(run=handler)
        add_options(subparser, func)
        return subparser

    add_command(create_store, create_store).add_argument("store_root")
    for job in (sql, *discover_jobs().values()):
        add_arg = add_command(job, partial(_run_job, job)).add_argument
        add_arg(
            "path", metavar="source", help="an extract folder or the root of a store"
        )
        add_arg(
            "--output",
            help="a new Parquet folder for the result (default: show a preview)",
        )
        add_arg(
            "--source-key-file",
            dest="source_key",
            type=_read_key,
            help="decrypts the source",
        )

    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("aerotally").setLevel(logging.INFO)
    options.pop("run")(build_session(), **options)


def _run_job(
    job: Job,
    spark: SparkSession,
    path: str,
    source_key: bytes | None,
    output: str | None,
    **options: object,
) -> None:
    source = (
        decrypted(Store(spark, path), source_key)
        if source_key
        else open_dataset(spark, path)
    )
    source.verify([*TYPED_INPUTS, LOAD_LINES])
    result_df = job(spark, source, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    """Add a CLI option for each parameter of ``func`` after the first two, if its type is supported."""
    add_arg = parser.add_argument
    for param in list(inspect.signature(func).parameters.values())[2:]:
        flag = "--" + param.name.replace("_", "-")
        default = param.default
        type_name = param.annotation.removesuffix(" | None")
        required = default is inspect.Parameter.empty
        common_kwargs = {
            "dest": param.name,
            "default": argparse.SUPPRESS,
            "required": required,
        }
        if type_name == "bytes":
            add_arg(
                f"{flag}-file",
                type=_read_key,
                help="holds 32 raw bytes",
                **common_kwargs,
            )
        elif type_name in _OPTION_PARSERS:
            help_text = None if required or default is None else f"default: {default}"
            add_arg(
                flag, type=_OPTION_PARSERS[type_name], help=help_text, **common_kwargs
            )


def _read_key(path: str) -> bytes:
    """Read a key from a file, since a CLI argument would leak to process lists and shell history."""
    return Path(path).read_bytes()
