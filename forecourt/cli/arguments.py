"""The arguments of each command."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from pathlib import Path

from forecourt.axes import AXES, LoyaltyForm
from forecourt.cli import commands
from forecourt.errors import InputError
from forecourt.functions.draws import DEFAULT_SEED
from forecourt.functions.labels import CUTOFF
from forecourt.months import Month
from forecourt.operators.eligibility import DEFAULT_ELIGIBILITY_RULE
from forecourt.queries.catalog import discover_queries
from forecourt.sources.database import STATION_CODE_COLUMNS

_DESCRIPTION = (
    "Segment the customers of fuel stations and profile each station by their mix."
)
_LOCATION_HELP = (
    "A LOCATION is PATH, csv:PATH, table:NAME, db:NAME[@COLUMN] or sql:STATEMENT."
)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="forecourt", description=_DESCRIPTION)
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *locations: str, month: str = "", folder: str = ""
    ) -> ArgumentParser:
        """Add a command with its required locations; ``month`` and ``folder`` are help texts."""
        sub = choices.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            epilog=_LOCATION_HELP,
        )
        sub.set_defaults(run=run)
        if month:
            sub.add_argument("month", type=_month, metavar="YYYYMM", help=month)
        if folder:
            sub.add_argument("--folder", required=True, help=folder)
        for name in locations:
            sub.add_argument(f"--{name}", required=True, metavar="LOCATION")
        _add_database_options(sub)
        return sub

    train = command(
        commands.train, "usage", month="the version under which forests are stored"
    )
    train.add_argument(
        "--models", required=True, metavar="FOLDER", help="the model store"
    )
    train.add_argument(
        "--axis", action="append", default=[], choices=[a.name for a in AXES]
    )
    train.add_argument(
        "--loyalty-form", type=LoyaltyForm, choices=LoyaltyForm, default="member"
    )
    train.add_argument(
        "--start", choices=("anchor", "random"), default="anchor", help="of k-means"
    )
    train.add_argument(
        "--starts", type=int, default=10, help="random starts; the tightest is kept"
    )
    train.add_argument("--seed", type=int, default=DEFAULT_SEED)
    _add_eligibility_options(train)

    report = command(
        commands.report, "usage", "stations", "output", month="the report's label"
    )
    report.add_argument(
        "--train-missing", action="store_true", help="train what --models lacks"
    )
    _add_forest_options(report)
    _add_eligibility_options(report)

    _add_forest_options(command(commands.score, "usage", "output"))
    command(commands.validate, "usage", "clean", "quarantine")
    command(commands.archive, "approvals", folder="the archive")

    usage = command(
        commands.usage, "stations", "output", month="the last of the six months"
    )
    payments = usage.add_mutually_exclusive_group(required=True)
    payments.add_argument("--approvals", metavar="LOCATION")
    payments.add_argument(
        "--archive", metavar="FOLDER", help="read just six of its folders"
    )

    roll = command(
        commands.roll,
        "approvals",
        "output",
        month="the new last month",
        folder="its state",
    )
    roll.add_argument(
        "--any-order", action="store_true", help="seek late payments in all six months"
    )

    master = command(
        commands.master, "changes", "output", folder="the stored master and its log"
    )
    master.add_argument("--stations", metavar="LOCATION")

    history = command(
        commands.history, "approvals", "stations", folder="the history table"
    )
    history.add_argument("months", nargs="+", type=_month, metavar="YYYYMM")
    _add_forest_options(history)

    _add_stream_options(
        command(commands.stream, folder="the job's tables and checkpoint")
    )
    _add_query_options(command(commands.query))
    return parser


def _month(text: str) -> str:
    try:
        return str(Month.parse(text))
    except InputError as error:
        raise ArgumentTypeError(str(error)) from error


def _add_database_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("for db: locations")
    group.add_argument("--jdbc-url")
    group.add_argument(
        "--jdbc-options", type=Path, metavar="FILE", help="JSON with user, password"
    )
    group.add_argument(
        "--split-by", metavar="COLUMN", help="numeric; reads usage in parallel"
    )
    group.add_argument(
        "--station-columns",
        nargs=2,
        default=STATION_CODE_COLUMNS,
        metavar=("STATION", "AREA"),
    )


def _add_forest_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--models", metavar="FOLDER", help="the model store")
    source.add_argument(
        "--trees", metavar="LOCATION", help="a table with one row per tree"
    )
    parser.add_argument(
        "--version", type=_month, metavar="YYYYMM", help="which forests to use"
    )


def _add_eligibility_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--min-visits", type=int, default=DEFAULT_ELIGIBILITY_RULE.min_visits
    )
    parser.add_argument(
        "--min-fill",
        type=float,
        default=DEFAULT_ELIGIBILITY_RULE.min_fill,
        metavar="LITRES",
    )
    parser.add_argument(
        "--max-fill",
        type=float,
        default=DEFAULT_ELIGIBILITY_RULE.max_fill,
        metavar="LITRES",
    )
    parser.add_argument(
        "--cutoff", type=float, default=CUTOFF, help="probability needed for class 1"
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=commands.STREAMS)
    parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="where files arrive"
    )
    parser.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and stop"
    )
    parser.add_argument("--files-per-batch", type=int, default=1000)
    parser.add_argument("--stations", metavar="LOCATION")
    _add_forest_options(parser)


def _add_query_options(parser: ArgumentParser) -> None:
    queries = discover_queries()
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those below"
    )
    parser.add_argument("data_dir", metavar="FOLDER")
    parser.add_argument(
        "--output", metavar="LOCATION", help="without it, show the first rows"
    )
