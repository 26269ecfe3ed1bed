"""Scheduled version of the daily job, which never exposes reports from an incomplete run."""

import logging
import time
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import SparkSession

from highstreet.plans.daily import stage_inputs, write_report
from highstreet.plans.reports import REPORTS, Report
from highstreet.sources.files import exists, list_entries, move
from highstreet.sources.json_lines import JsonExport
from highstreet.sources.leases import sole_writer
from highstreet.sources.scratch import make_unique_name

RETRIES = 1
RETRY_DELAY_SECONDS = 300
ARCHIVE = "_archive"

logger = logging.getLogger(__name__)


def publish_daily_reports(
    spark: SparkSession,
    landing: JsonExport | str,
    working_root: str,
    publishing_root: str,
    retries: int = RETRIES,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    on_report_written: Callable[[Report], None] | None = None,
) -> None:
    """Build all reports in ``working_root`` before replacing those in ``publishing_root``.

    The landing directory is never modified. A failed step skips the remaining steps. Each step
    overwrites its own output, so retries and reruns publish the same result as a clean run.
    A retry reuses the reports completed in this run, unless their files have since changed.
    ``on_report_written`` is called for each completed report and can fail the attempt by raising.
    A concurrent run on either root raises without making changes.
    """
    if working_root.rstrip("/") == publishing_root.rstrip("/"):
        raise ValueError("the working folder must not be the publishing folder")
    inputs, completed_file_stats = None, {}
    with sole_writer(spark, publishing_root), sole_writer(spark, working_root):
        for retries_left in range(retries, -1, -1):
            try:
                inputs = inputs or stage_inputs(spark, landing)
                for report in REPORTS:
                    folder = f"{working_root}/{report.folder}"
                    if completed_file_stats.get(folder) != _get_file_stats(
                        spark, folder
                    ):
                        write_report(report, inputs, working_root)
                        completed_file_stats[folder] = _get_file_stats(spark, folder)
                    if on_report_written:
                        on_report_written(report)
                publish_reports(spark, working_root, publishing_root)
                return
            except Exception as exc:
                if not retries_left:
                    raise
                logger.warning(
                    "retrying in %s seconds after: %s", retry_delay_seconds, exc
                )
                time.sleep(retry_delay_seconds)


def _get_file_stats(spark: SparkSession, folder: str) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of each file in ``folder``, keyed by file name."""
    entries = list_entries(spark, folder)
    return {
        name: (status.getLen(), status.getModificationTime())
        for name, status in entries.items()
    }


def publish_reports(
    spark: SparkSession, working_root: str, publishing_root: str
) -> None:
    """Replace the three published reports with the completed ones, all or nothing.

    Copies are staged under the publishing root and then swapped in by renaming. If a rename
    fails, the earlier renames are rolled back. Replaced reports are retained under ``ARCHIVE``.
    """
    run_dir = f"{publishing_root}/{ARCHIVE}/{make_unique_name(time.strftime('%Y%m%d-%H%M%S'))}"
    staging_dir = f"{run_dir}/incoming"
    backup_dir = f"{run_dir}/replaced"
    for report in REPORTS:
        report.write(report.read(spark, working_root), staging_dir)

    folders = [report.folder for report in REPORTS]
    existing_folders = [
        folder for folder in folders if exists(spark, f"{publishing_root}/{folder}")
    ]
    moves = [
        (f"{publishing_root}/{folder}", f"{backup_dir}/{folder}")
        for folder in existing_folders
    ]
    moves += [
        (f"{staging_dir}/{folder}", f"{publishing_root}/{folder}") for folder in folders
    ]
    with ExitStack() as rollback:
        for source, target in moves:
            move(spark, source, target)
            rollback.callback(move, spark, target, source)
        rollback.pop_all()
