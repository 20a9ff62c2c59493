"""Command-line entry point: ``python -m panelcast JOB --source FOLDER [--output FOLDER] [job options]``."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from panelcast.plans import (
    evaluation,
    features,
    loading,
    panel,
    regimes,
    regression,
    research,
    risk,
    saved,
    stages,
    training,
)
from panelcast.session import start_session
from panelcast.sources.sinks import write_table
from panelcast.streaming import jobs as live_jobs

JOB_MODULES = (
    *(panel, loading, features, risk, regimes),
    *(regression, stages, training, research, saved, evaluation, live_jobs),
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name.

    A job is a public function defined in one of ``modules`` whose first two parameters are ``spark`` and ``source``.
    """
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "panelcast", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source",
            required=True,
            help="folder with the input tables, each as NAME.parquet",
        )
        subparser.add_argument(
            "--output",
            help="folder for what the job stores, and for its result as result.parquet",
        )
        for param in inspect.signature(job).parameters.values():
            if param.name not in ("spark", "source", "output"):
                value_type = (typing.get_args(param.annotation) or [param.annotation])[
                    0
                ]
                flag = "--" + param.name.replace("_", "-")
                kwargs = (
                    {"action": argparse.BooleanOptionalAction}
                    if value_type is bool
                    else {"type": value_type}
                )
                subparser.add_argument(
                    flag, **kwargs, default=param.default, help="default: %(default)s"
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the selected job from ``modules`` and show the first rows of its result."""
    args = _build_parser(modules).parse_args(argv)
    job_params = inspect.signature(args.job).parameters
    spark = start_session(f"panelcast {args.job.__name__}")
    result = args.job(
        spark,
        **{name: value for name, value in vars(args).items() if name in job_params},
    )
    if args.output:
        result = write_table(result, args.output, "result")
    result.show()


if __name__ == "__main__":
    main()
