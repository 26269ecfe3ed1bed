"""Validate raw feed lines against the schemas, which are declared but not enforced on read."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.feed.records import has_required_ids, is_record, with_json_fields
from highstreet.functions import json_values as kinds
from highstreet.functions.json_values import is_blank, json_kind, json_object_values
from highstreet.sources.schemas import BUSINESS, DATASETS
from highstreet.sources.tables import read_for_parsing
from highstreet.sources.versions import new_version

OPTIONAL_BUSINESS_FIELDS = ("state",)
QUARANTINE = "quarantine"

_COLUMN_TYPES = {
    dataset.name: {
        field.name: field.dataType.typeName() for field in dataset.json_schema
    }
    for dataset in DATASETS
}


def profile_fields(feed_lines: DataFrame) -> DataFrame:
    """Profile each dataset's fields: inferred type, non-null count and presence in the schema."""
    kind = F.col("kind")

    def all_kinds_in(*allowed: str) -> Column:
        return F.bool_and(F.when(kind != kinds.NULL, kind.isin(*allowed)))

    inferred_type = (
        F.when(all_kinds_in(kinds.INTEGER), "bigint")
        .when(all_kinds_in(*kinds.NUMBERS), "double")
        .when(all_kinds_in(kinds.BOOLEAN), "boolean")
        .when(all_kinds_in(kinds.OBJECT), "struct")
        .when(all_kinds_in(kinds.ARRAY), "array")
        .otherwise("string")
    )
    return (
        with_json_fields(feed_lines)
        .select("dataset", F.explode("fields").alias("field", "value"))
        .withColumn("kind", json_kind(F.col("value")))
        .groupBy("dataset", "field")
        .agg(
            inferred_type.alias("inferred_type"),
            F.count_if(kind != kinds.NULL).alias("filled_lines"),
        )
        .withColumn("is_known", _declared_type(F.col("field")).isNotNull())
    )


def with_validation_status(feed_lines: DataFrame) -> DataFrame:
    """Add a ``status`` column with the first validation rule each line fails, or ``ok``."""
    has_wrong_type = F.exists(
        F.map_entries("fields"),
        lambda kv: ~_matches_declared_type(kv["key"], kv["value"]),
    )
    status = (
        F.when(is_blank(F.col("line")), "blank")
        .when(~is_record(), "malformed")
        .when(~has_required_ids(), "missing_id")
        .when(has_wrong_type, "wrong_type")
        .when(
            (F.col("dataset") == BUSINESS.name) & _is_missing_business_field(),
            "missing_field",
        )
        .otherwise("ok")
    )
    return with_json_fields(feed_lines).withColumn("status", status).drop("fields")


def route_lines(feed_lines: DataFrame, root: str) -> DataFrame:
    """Write all lines with their validation status to ``root`` in one pass and read them back.

    Valid lines go to partition ``destination=<dataset>``, the rest to ``destination=quarantine``.
    """
    destination = F.when(F.col("status") == "ok", F.col("dataset")).otherwise(
        QUARANTINE
    )
    validated = with_validation_status(feed_lines).withColumn(
        "destination", destination
    )
    validated.write.parquet(root, partitionBy="destination")
    return feed_lines.sparkSession.read.schema(validated.schema).parquet(root)


def _declared_type(field: Column) -> Column:
    """Look up a field's type in the schema of the line's dataset; null if it is not declared."""
    by_dataset = F.from_json(
        F.lit(json.dumps(_COLUMN_TYPES)), "map<string, map<string, string>>"
    )
    return by_dataset[F.col("dataset")][field]


def _matches_declared_type(field: Column, value: Column) -> Column:
    declared = _declared_type(field)
    kind = json_kind(value)
    has_string_values = F.forall(
        json_object_values(value),
        lambda member: json_kind(member).isin(kinds.TEXT, kinds.NULL),
    )
    return (
        F.when(F.is_variant_null(value), True)
        .when(declared == "string", kind == kinds.TEXT)
        .when(declared == "long", kind == kinds.INTEGER)
        .when(
            declared == "integer",
            (kind == kinds.INTEGER) & value.try_cast("int").isNotNull(),
        )
        .when(declared.isin("float", "double"), kind.isin(*kinds.NUMBERS))
        .when(declared == "map", (kind == kinds.OBJECT) & has_string_values)
        .otherwise(True)
    )


def _is_missing_business_field() -> Column:
    fields = F.col("fields")
    required = [
        name for name in BUSINESS.schema.names if name not in OPTIONAL_BUSINESS_FIELDS
    ]
    non_null_fields = F.map_keys(
        F.map_filter(fields, lambda _, value: ~F.is_variant_null(value))
    )
    map_values = F.concat(
        json_object_values(fields["attributes"]), json_object_values(fields["hours"])
    )
    has_missing_field = F.size(F.array_except(F.lit(required), non_null_fields)) > 0
    return has_missing_field | F.exists(map_values, F.is_variant_null)


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each delivered dataset and flag undeclared fields."""
    return profile_fields(read_for_parsing(spark, data_dir, "feed_lines"))


def validate_feed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every feed line, partitioning valid lines by dataset and quarantining the rest."""
    with new_version(spark, output_dir, "lines") as root:
        routed = route_lines(read_for_parsing(spark, data_dir, "feed_lines"), root)
    return routed.select("line_id", "dataset", "status")
