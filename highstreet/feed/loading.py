"""Load raw lines by staging them as JSON-lines files, using a declared or inferred schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from highstreet.functions.json_values import is_blank
from highstreet.session import run_concurrently
from highstreet.sources.json_lines import (
    JsonExport,
    infer_json_schemas,
    read_json_lines,
)
from highstreet.sources.schemas import BUSINESS, CHECKIN, REVIEW, TIP, USER, Dataset
from highstreet.sources.tables import read_table
from highstreet.sources.versions import new_version

# Union of the review, check-in and tip fields.
ACTIVITY_COLUMNS = {
    "review_id": "string",
    "user_id": "string",
    "business_id": "string",
    "stars": "double",
    "useful": "bigint",
    "funny": "bigint",
    "cool": "bigint",
    "compliment_count": "bigint",
    "text": "string",
    "date": "string",
}


def export_raw_lines(
    feed_lines: DataFrame, dataset: Dataset, export: JsonExport
) -> None:
    """Write a dataset's non-blank lines, unchanged, to its JSON-lines path in ``export``."""
    lines = feed_lines.filter(
        (F.col("dataset") == dataset.name) & ~is_blank(F.col("line"))
    )
    lines.select("line").write.text(export.path(dataset))


def load_with_declared_schema(
    feed_lines: DataFrame, dataset: Dataset, export: JsonExport
) -> DataFrame:
    """Stage a dataset's lines in ``export`` and read them back with the declared schema."""
    export_raw_lines(feed_lines, dataset, export)
    return export.read(feed_lines.sparkSession, dataset)


def read_json_columns(
    spark: SparkSession,
    path: str,
    inferred_schema: StructType,
    column_types: dict[str, str],
) -> DataFrame:
    """Read JSON lines with the inferred schema and cast to ``column_types``.

    Missing fields are null.
    """
    read_schema = StructType(
        [field for field in inferred_schema if field.name in column_types]
    )

    def get_column(name: str) -> Column:
        if name not in read_schema.names:
            return F.lit(None)
        is_numeric = isinstance(read_schema[name].dataType, NumericType)
        return F.col(name) if is_numeric else F.col(name).cast("string")

    projection = [
        get_column(name).try_cast(dtype).alias(name)
        for name, dtype in column_types.items()
    ]
    return read_json_lines(spark, path, read_schema).select(*projection)


def load_activity(feed_lines: DataFrame, export: JsonExport) -> DataFrame:
    """Stage reviews, check-ins and tips, infer each schema, and union the results."""
    spark = feed_lines.sparkSession
    datasets = [REVIEW, CHECKIN, TIP]
    run_concurrently(
        spark, lambda dataset: export_raw_lines(feed_lines, dataset, export), datasets
    )
    schemas = infer_json_schemas(spark, [export.path(dataset) for dataset in datasets])
    dfs = []
    for dataset, schema in zip(datasets, schemas):
        df = read_json_columns(spark, export.path(dataset), schema, ACTIVITY_COLUMNS)
        dfs.append(df.select(F.lit(dataset.name).alias("dataset"), "*"))
    return reduce(DataFrame.unionByName, dfs)


def _map_to_string(map_col: str) -> Column:
    pairs = F.transform(
        F.map_entries(map_col), lambda kv: F.concat_ws("=", kv["key"], kv["value"])
    )
    return F.array_join(F.sort_array(pairs), "|")


def load_business_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered business lines, formatting each map as sorted ``key=value`` entries."""
    lines = read_table(spark, data_dir, "feed_lines")
    with new_version(spark, output_dir, "business_lines") as root:
        businesses = load_with_declared_schema(lines, BUSINESS, JsonExport(root))
    return businesses.withColumns(
        {name: _map_to_string(name) for name in ("attributes", "hours")}
    )


def load_user_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered user lines with the declared schema."""
    with new_version(spark, output_dir, "user_lines") as root:
        return load_with_declared_schema(
            read_table(spark, data_dir, "feed_lines"), USER, JsonExport(root)
        )


def load_inferred_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered review, check-in and tip lines with inferred schemas."""
    with new_version(spark, output_dir, "activity_lines") as root:
        return load_activity(
            read_table(spark, data_dir, "feed_lines"), JsonExport(root)
        )
