"""Run any job from the command line."""

import argparse
import dataclasses
import importlib
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType

from tabwright import plans, streaming
from tabwright.errors import UnfitData
from tabwright.functions.frames import column
from tabwright.models.forest import ForestSettings
from tabwright.session import build_session
from tabwright.sources.outputs import publish
from tabwright.streaming.runtime import Pace

_JOB_SIGNATURES = (["spark", "data_dir"], ["spark", "input_dir"])
_FOREST_OPTIONS = dataclasses.asdict(ForestSettings())
_RANKING_COLUMNS = (
    "report",
    "table_name",
    "model",
    "column_no",
    "column_name",
    "place",
    "row_no",
)


def find_jobs(*sources: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions that take a Spark session and an input directory.

    Searches the given modules, or the ``plans`` and ``streaming`` packages by default.
    """
    modules = sources or (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
        if not module_info.name.endswith("_sql")
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _required_arguments(function) in _JOB_SIGNATURES
    }


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> int:
    """Run the job named on the command line and return the exit code."""
    jobs = jobs or find_jobs()
    args = _build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    options = {"output_dir": args.output} if "output_dir" in job_params else {}
    options |= {name: getattr(args, name) for name in _get_cli_options(job)}
    if "pace" in job_params:
        options["pace"] = Pace(args.files_per_batch, args.interval)
    if "forest" in job_params:
        options["forest"] = ForestSettings(
            *(getattr(args, name) for name in _FOREST_OPTIONS)
        )

    spark = build_session()
    try:
        result = job(spark, args.input, **options)
    except UnfitData as error:
        print(f"{args.job} refused the data: {error}", file=sys.stderr)
        return 1
    is_ordered = result.isLocal()
    if args.output and "output_dir" not in job_params:
        with publish(spark, args.output) as output:
            result = output.write(args.job, result)
    if args.show:
        (result if is_ordered else _sort_for_display(result)).show(
            args.show, truncate=40
        )
    return 0


def _sort_for_display(df: DataFrame) -> DataFrame:
    """Sort by any ranking columns, then by all atomic columns from left to right."""
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    ranking_cols = [name for name in _RANKING_COLUMNS if name in atomic_cols]
    return (
        df.orderBy(*map(column, [*ranking_cols, *atomic_cols])) if atomic_cols else df
    )


def _required_arguments(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _get_cli_options(job: Callable) -> dict[str, Any]:
    """Return the job's numeric, string and tuple defaults, keyed by parameter name."""
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    return {
        name: x
        for name, x in defaults.items()
        if isinstance(x, (int, float, str, tuple))
    }


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabwright", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        job_params = inspect.signature(job).parameters
        input_format = "CSV files" if "input_dir" in job_params else "Parquet tables"
        command.add_argument("input", help=f"the folder of {input_format}")
        command.add_argument(
            "output", nargs="?", help="the folder to publish results in"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        if "pace" in job_params:
            command.add_argument("--interval", help="keep running, at e.g. '1 minute'")
            command.add_argument(
                "--files-per-batch", type=int, default=Pace.files_per_batch
            )
        options = _get_cli_options(job) | (
            _FOREST_OPTIONS if "forest" in job_params else {}
        )
        for option, default in options.items():
            is_list = isinstance(default, tuple)
            command.add_argument(
                f"--{option.replace('_', '-')}",
                type=json.loads if is_list else type(default),
                nargs="+" if is_list else None,
                default=default,
                help="default: %(default)s",
            )
    return parser
