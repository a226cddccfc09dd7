"""Run any job from the command line: ``python -m payglass <job> --input-dir <folder> ...``.

Each job's options are generated from its function signature, so the two always stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from payglass.cluster import build_session
from payglass.plans import (
    agencies,
    discovery,
    downloads,
    history,
    landing,
    legislature,
    lookups,
    meetings,
    models,
    onboarding,
    payrolls,
    reports,
    store,
)
from payglass.streaming import lookups as lookup_streams
from payglass.streaming import meetings as meeting_streams
from payglass.streaming import pay_lines as pay_line_streams
from payglass.streaming import releases as release_streams
from payglass.streaming.runner import Pace

_PAYROLL_MODULES = (lookups, store, downloads, payrolls, onboarding, agencies, meetings)
_ANALYSIS_MODULES = (landing, discovery, legislature, history, reports, models)
_STREAMING_MODULES = (
    release_streams,
    lookup_streams,
    meeting_streams,
    pay_line_streams,
)
_MODULES = (*_PAYROLL_MODULES, *_ANALYSIS_MODULES, *_STREAMING_MODULES)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


# argparse options by type annotation. Parameters of other types are not exposed and keep their defaults.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "datetime": {"type": _instant, "metavar": "TIME"},
    "Collection[str]": {"nargs": "+"},
    "DataFrame": {"metavar": "PARQUET"},
    "Pace": {
        "type": lambda interval: Pace(every=interval),
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '1 minute'",
    },
}


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that require only ``spark`` and ``input_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and [p.name for p in _get_parameters(function) if p.default is p.empty]
        == ["spark", "input_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run one job and show the first rows of its result, or write the full result to Parquet with ``--save``."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    output_path = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session(f"payglass {job.__name__}")
    for parameter in _get_parameters(job):
        if parameter.name == "as_of":
            options.setdefault("as_of", datetime.now(timezone.utc))
        elif _get_type_name(parameter) == "DataFrame" and parameter.name in options:
            options[parameter.name] = spark.read.parquet(options[parameter.name])
    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="payglass", description="Jobs on public payroll data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in _get_parameters(job):
            if _get_type_name(parameter) in _ARGPARSE_OPTIONS_BY_TYPE:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    required=parameter.default is parameter.empty,
                    **_ARGPARSE_OPTIONS_BY_TYPE[_get_type_name(parameter)],
                )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
    return parser


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())


def _get_type_name(parameter: inspect.Parameter) -> str:
    return parameter.annotation.removesuffix(" | None")
