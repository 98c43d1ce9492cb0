"""Command-line interface for running any job or report by name."""

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence

from wattledger.errors import ConflictError, DataQualityError
from wattledger.queries import (
    closes,
    cutoff,
    energy,
    finance,
    ingestion,
    loads,
    payouts,
    profiles,
    settlement,
    streams,
)
from wattledger.session import create_session

_QUERY_MODULES = (
    ingestion,
    loads,
    settlement,
    payouts,
    closes,
    cutoff,
    profiles,
    energy,
    finance,
    streams,
)
_DATE_OPTION = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS_BY_TYPE = {
    bool: {"action": "store_true"},
    str: {},
    str | None: {},
    int | None: {"type": int},
    dt.date: _DATE_OPTION,
    dt.date | None: _DATE_OPTION,
}


def available_jobs() -> dict[str, Callable]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each optional parameter of a supported type."""
    parser = argparse.ArgumentParser(
        prog="wattledger", description="Run a billing, settlement or payout job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in available_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder that holds the input tables as <table>.parquet"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="save the result as Parquet instead of showing it",
        )
        subparser.add_argument(
            "--save-table",
            metavar="NAME",
            help="keep the result as a new table of the catalog",
        )
        for parameter in inspect.signature(job).parameters.values():
            if (
                parameter.default is not parameter.empty
                and parameter.annotation in _OPTIONS_BY_TYPE
            ):
                flag = f"--{parameter.name.replace('_', '-')}"
                options = _OPTIONS_BY_TYPE[parameter.annotation]
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **options,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show or save its result."""
    args = vars(build_parser().parse_args(argv))
    job, output_path, table_name = (
        args.pop(name) for name in ("job", "save", "save_table")
    )
    try:
        result_df = job(create_session(f"wattledger {job.__name__}"), **args)
    except (ConflictError, DataQualityError) as error:
        raise SystemExit(f"{job.__name__} stopped: {error}") from error
    if table_name:
        result_df.write.saveAsTable(
            table_name, "parquet", **({"path": output_path} if output_path else {})
        )
    elif output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)
