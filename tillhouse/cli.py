"""Command-line interface: `python -m tillhouse JOB --data DIR [options]`.

Options are generated from each job's keyword-only parameters, so the two stay in sync.
"""

import argparse
import inspect
import logging
import pkgutil
import re
import typing
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from types import UnionType

from tillhouse import scratch
from tillhouse.plans.reviews.flags import FlagRule
from tillhouse.registry import all_jobs
from tillhouse.session import build_session
from tillhouse.sinks.warehouse import Warehouse

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as `90s`, `30m`, `18h` or `7d`."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text} is not a duration such as 90s, 30m, 18h or 7d"
        )
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


_ARGPARSE_KWARGS_BY_TYPE = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    timedelta: {"type": duration, "metavar": "DURATION"},
    FlagRule: {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
    bool: {"action": argparse.BooleanOptionalAction},
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is Warehouse:
        parser.add_argument(
            "--warehouse", metavar="DIR", help="where to keep the job's tables"
        )
        parser.add_argument(
            "--namespace", default="shop", help="their catalog namespace"
        )
        return
    is_sequence = typing.get_origin(param_type) is Sequence
    if is_sequence:
        param_type = typing.get_args(param_type)[0]
    default = parameter.default
    required = default is parameter.empty
    default_label = getattr(default, "__name__", default)
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=default,
        help=None if required or default is None else f"default: {default_label}",
        **({"nargs": "+"} if is_sequence else {}),
        **_ARGPARSE_KWARGS_BY_TYPE.get(param_type, {"type": param_type}),
    )


def build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, function in jobs.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, metavar="DIR", help="the input tables"
        )
        subparser.add_argument(
            "--output", metavar="DIR", help="a new folder for the whole result"
        )
        subparser.add_argument(
            "--master", help="for example local[8]; not needed with spark-submit"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="KEY=VALUE"
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Run the job, then write its result to `--output` or show the first rows."""
    jobs = jobs or all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name, data_dir, output = (options.pop(key) for key in ("job", "data", "output"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = build_session(options.pop("master"), spark_conf)
    namespace = options.pop("namespace", None)
    if options.get("warehouse"):
        options["warehouse"] = Warehouse(spark, options["warehouse"], namespace)
    with scratch.scope():
        scratch.use_scoped_checkpoint_dir(spark)
        result_df = jobs[name](spark, data_dir, **options)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show(truncate=40)
