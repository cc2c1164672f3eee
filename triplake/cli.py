"""Command-line interface: ``python -m triplake COMMAND --option value``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import SparkSession

import triplake
from triplake.commands import COMMANDS
from triplake.session import build_session
from triplake.sources.feeds import FEEDS_BY_NAME, Feed
from triplake.streaming.runner import StreamOptions


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. A caller-provided SparkSession is left running."""
    kwargs = vars(build_parser().parse_args(argv))
    name = kwargs.pop("command")
    spark_conf = dict(kwargs.pop("conf"))
    if "checkpoint" in kwargs:
        kwargs["options"] = StreamOptions(
            *[kwargs.pop(key) for key in ("checkpoint", "interval", "files_per_batch")]
        )
    if spark is not None:
        return COMMANDS[name](spark, **kwargs) or 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(triplake.__name__).setLevel(logging.INFO)
    with build_session(f"triplake {name}", spark_conf) as session:
        return COMMANDS[name](session, **kwargs) or 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="triplake", description=triplake.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            ),
            handler,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, handler: Callable) -> None:
    for name, param in inspect.signature(handler, eval_str=True).parameters.items():
        if param.annotation is StreamOptions:
            parser.add_argument(
                "--checkpoint",
                required=True,
                help="folder in which the stream saves its progress",
            )
            parser.add_argument(
                "--interval", help="such as '1 minute'; without it, catch up and stop"
            )
            parser.add_argument("--files-per-batch", type=int)
        elif param.annotation is not SparkSession:
            kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                **kwargs,
                **_get_argparse_kwargs(param.annotation),
            )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to ``add_argument`` keyword arguments."""
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(get_args(annotation)[0])}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    return {"type": _feed if annotation is Feed else annotation}


def _feed(name: str) -> Feed:
    if name not in FEEDS_BY_NAME:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(FEEDS_BY_NAME)}")
    return FEEDS_BY_NAME[name]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("write a setting as KEY=VALUE")
    return key, value
