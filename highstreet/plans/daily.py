"""Daily job that builds three ranked CSV reports from the site's JSON Lines export."""

import logging

from pyspark.sql import DataFrame, SparkSession

from highstreet.features.reviews import MEASURES
from highstreet.plans.reports import REPORTS, Report
from highstreet.quality.fields import warn_on_all_null_fields
from highstreet.quality.keys import profile_key
from highstreet.session import run_concurrently
from highstreet.sources.json_lines import JsonExport
from highstreet.sources.schemas import BUSINESS, CHECKIN, REVIEW, USER
from highstreet.sources.scratch import materialize

DEFAULT_INPUT_ROOT = "/review-data"
DEFAULT_OUTPUT_ROOT = "/output"

REPORTED_BUSINESS_COLUMNS = (
    "business_id name state city is_open attributes categories hours"
)

_REPORT_DATASETS = (BUSINESS, USER, REVIEW, CHECKIN)
_BUSINESS_VIEW = "exported_businesses"

logger = logging.getLogger(__name__)


def run_daily_job(
    spark: SparkSession,
    export: JsonExport | str = DEFAULT_INPUT_ROOT,
    output_root: str = DEFAULT_OUTPUT_ROOT,
) -> None:
    """Build the three reports from an export, overwriting those under ``output_root``.

    Both roots may be local paths or any URI that Spark can access.
    """
    write_reports(spark, stage_inputs(spark, export), output_root)


def stage_inputs(spark: SparkSession, export: JsonExport | str) -> dict[str, DataFrame]:
    """Load the report inputs, keyed by table name.

    Also logs the business table's counts and schema, and warns about all-null fields.

    JSON parsing dominates the runtime, so each file is parsed once: businesses and reviews are
    reused, so they are staged as Parquet with only the required columns. No report uses tips;
    jobs that need them can load them with ``JsonExport.read``.
    """
    if not isinstance(export, JsonExport):
        export = JsonExport(export)
    tables = {
        dataset.table: export.read(spark, dataset) for dataset in _REPORT_DATASETS
    }
    run_concurrently(
        spark,
        lambda dataset: warn_on_all_null_fields(tables[dataset.table], dataset),
        _REPORT_DATASETS,
    )
    businesses = tables[BUSINESS.table]
    dfs_to_stage = [
        businesses.select(*REPORTED_BUSINESS_COLUMNS.split()),
        export.read(spark, REVIEW, only=[*REVIEW.ids, *MEASURES]),
    ]
    staged_businesses, staged_reviews = run_concurrently(
        spark, materialize, dfs_to_stage
    )
    staged_businesses.createOrReplaceTempView(_BUSINESS_VIEW)
    row_count, distinct_id_count = profile_key(
        spark, _BUSINESS_VIEW, "business_id"
    ).first()
    logger.info(
        "businesses: %d rows, %d distinct ids\n%s",
        row_count,
        distinct_id_count,
        businesses.schema.treeString(),
    )
    return tables | {BUSINESS.table: staged_businesses, REVIEW.table: staged_reviews}


def write_reports(spark: SparkSession, inputs: dict[str, DataFrame], root: str) -> None:
    """Write all three reports under ``root`` concurrently."""
    run_concurrently(spark, lambda report: write_report(report, inputs, root), REPORTS)


def write_report(report: Report, inputs: dict[str, DataFrame], root: str) -> None:
    """Rank the staged inputs for one report and write it under ``root``."""
    report.write(report.rank(*(inputs[table] for table in report.tables)), root)
    logger.info("wrote %s/%s", root, report.folder)
