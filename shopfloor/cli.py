"""Command-line interface. Each command and job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from shopfloor.commands import COMMANDS
from shopfloor.jobs import all_jobs
from shopfloor.session import build_session
from shopfloor.sources.files import FORMATS, write_dataset
from shopfloor.sources.metastore import save_as_table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 40


def main(
    argv: Sequence[str] | None = None, actions: Sequence[Callable] | None = None
) -> int:
    """Run a subcommand and return the exit code: 0 on success, 1 on failure."""
    args = build_parser(actions).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shopfloor").setLevel(logging.INFO)
    try:
        result = args.action(build_session(), **_build_kwargs(args.action, args))
        if result is not None:
            _output_result(result, args)
    except Exception:
        log.exception("%s failed", args.action.__name__)
        return 1
    return 0


def build_parser(actions: Sequence[Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per action, defaulting to all commands and jobs."""
    parser = argparse.ArgumentParser(
        prog="shopfloor", description="Factory analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for action in actions or (*COMMANDS, *all_jobs().values()):
        description = inspect.getdoc(action)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            action.__name__, help=summary, description=description
        )
        _add_arguments(subparser, action)
        if inspect.signature(action).return_annotation is not None:
            _add_output_arguments(subparser)
        subparser.set_defaults(action=action)
    return parser


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    destination = parser.add_mutually_exclusive_group()
    destination.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its start",
    )
    destination.add_argument(
        "--table", help="store the result as this table of the session's catalogue"
    )
    parser.add_argument(
        "--format",
        choices=FORMATS,
        default="parquet",
        help="of the files under --output",
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        write_dataset(result, args.output, args.format)
    elif args.table:
        save_as_table(result, args.table)
    else:
        result.show(PREVIEW_ROWS, truncate=False)


def _get_cli_parameters(action: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(action).parameters.values()
        if parameter.name != "spark"
    ]


def _add_arguments(parser: argparse.ArgumentParser, action: Callable) -> None:
    for parameter in _get_cli_parameters(action):
        if is_dataclass(parameter.annotation):
            _add_arguments(parser, parameter.annotation)
        elif parameter.default is parameter.empty:
            parser.add_argument(
                parameter.name, **_get_argument_options(parameter.annotation)
            )
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            options = _get_argument_options(parameter.annotation)
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )


def _build_kwargs(action: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        parameter.name: (
            parameter.annotation(**_build_kwargs(parameter.annotation, args))
            if is_dataclass(parameter.annotation)
            else getattr(args, parameter.name)
        )
        for parameter in _get_cli_parameters(action)
    }


def _get_argument_options(annotation: type) -> dict[str, object]:
    if get_origin(annotation) is UnionType:
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is tuple:
        return {"nargs": "+"}
    if annotation is bool:
        return {"action": "store_true"}
    return {
        "type": {datetime: _instant, date: date.fromisoformat}.get(
            annotation, annotation
        )
    }


def _instant(text: str) -> datetime:
    """Parse 'now' or an ISO 8601 timestamp, assuming UTC if no time zone is given."""
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
