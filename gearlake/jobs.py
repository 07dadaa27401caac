"""Discover and configure built-in jobs: functions that require only ``spark`` and ``data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = ["plans", "quality", "analytics", "models", "streaming"]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [p.name for p in signature.parameters.values() if p.default is p.empty]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            local_functions = [
                (name, job)
                for name, job in functions
                if job.__module__ == module_info.name
            ]
            jobs |= {
                name: job
                for name, job in local_functions
                if name[0] != "_" and _is_job(job)
            }
    return jobs


def takes_lake(job: Callable) -> bool:
    """Return whether a job accepts a ``lake`` for its tables; such jobs default to a scratch lake."""
    return "lake" in inspect.signature(job).parameters


def _moment(text: str) -> datetime:
    """Parse an ISO date or datetime, defaulting to UTC if no time zone is given."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# Parser for each setting type. Durations are given in hours and lists are comma-separated.
_PARSERS = {
    int: int,
    float: float,
    str: str,
    datetime: _moment,
    timedelta: lambda text: timedelta(hours=float(text)),
    Sequence[int]: lambda text: [int(number) for number in text.split(",")],
}


def get_job_settings(job: Callable) -> dict[str, Callable[[str], object]]:
    """Map each optional job parameter that can be parsed from a string to its parser."""
    optional = [
        p
        for p in inspect.signature(job).parameters.values()
        if p.default is not p.empty
    ]
    return {
        parameter.name: parser
        for parameter in optional
        for setting_type, parser in _PARSERS.items()
        if parameter.annotation in (setting_type, setting_type | None)
    }


def parse_settings(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse assignments such as ``k=10`` into keyword arguments for ``job``."""
    parsers, kwargs = get_job_settings(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parsers:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it has {list(parsers)}"
            )
        kwargs[name] = parsers[name](raw_value)
    return kwargs
