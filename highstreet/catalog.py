"""Job discovery and lookup by name.

A job is a public function whose first parameters are ``(spark, data_dir)`` and that returns a
DataFrame. Jobs that persist output also take ``output_dir``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame

from highstreet.streaming.job import StreamJob

Job = Callable[..., DataFrame]

JOB_PACKAGES = "plans features quality feed insights network models streaming".split()


def find_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        member.__name__: member for member in _iter_public_members() if _is_job(member)
    }


def find_stream_jobs() -> dict[str, type[StreamJob]]:
    """Return all streaming job classes, keyed by job name."""
    classes = filter(inspect.isclass, _iter_public_members())
    return {job.name: job for job in classes if StreamJob in job.__bases__}


def requires_output_dir(job: Job) -> bool:
    """Return whether a job takes an ``output_dir`` for persisting tables, models or files."""
    return "output_dir" in inspect.signature(job).parameters


def get_reference_sql(job: Job) -> str | None:
    """Return the reference DuckDB query stored next to a job's module, or None if there is none."""
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _iter_public_members() -> Iterator[Any]:
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"highstreet.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if getattr(
                    member, "__module__", None
                ) == module.name and not name.startswith("_"):
                    yield member


def _is_job(member: Any) -> bool:
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
