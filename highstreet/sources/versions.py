"""Versioned output directories, so that rerunning a job never overwrites earlier output."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from highstreet.sources.files import exists, list_names, write_text
from highstreet.sources.leases import sole_writer
from highstreet.sources.scratch import make_scratch_path

_COMPLETE = "_COMPLETE"


@contextmanager
def new_version(
    spark: SparkSession, output_dir: str | None, name: str
) -> Iterator[str]:
    """Yield the next version path under ``<output_dir>/<name>`` and mark it complete on success.

    Without an ``output_dir``, the version is stored in the shared scratch directory.
    """
    base_dir = f"{output_dir or make_scratch_path(spark, 'output')}/{name}"
    with sole_writer(spark, base_dir):
        path = f"{base_dir}/{max(map(int, _list_versions(spark, base_dir)), default=0) + 1:06d}"
        yield path
        write_text(spark, f"{path}/{_COMPLETE}", "")


def get_latest_version_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the path of the latest complete version."""
    base_dir = f"{output_dir}/{name}"
    for version in reversed(_list_versions(spark, base_dir)):
        if exists(spark, f"{base_dir}/{version}/{_COMPLETE}"):
            return f"{base_dir}/{version}"
    raise FileNotFoundError(f"{base_dir} holds no complete version")


def _list_versions(spark: SparkSession, base_dir: str) -> list[str]:
    return [name for name in list_names(spark, base_dir) if name.isdigit()]
