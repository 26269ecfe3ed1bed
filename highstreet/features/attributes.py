"""Value counts and tags derived from business attribute maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.listings import filter_categorized
from highstreet.functions.literals import (
    is_present,
    needs_parsing,
    parse_true_keys,
    extract_simple_true_keys,
    unquote,
)
from highstreet.sources.tables import read_table


def explode_attributes(businesses: DataFrame) -> DataFrame:
    """Explode each categorized listing into one row per attribute."""
    entry = F.explode("attributes").alias("attribute_key", "attribute_value")
    return filter_categorized(businesses).select("business_id", entry)


def get_present_attributes(businesses: DataFrame) -> DataFrame:
    """Return one row per business and lowercased ``attribute`` present in any of its listings."""
    return (
        businesses.select("business_id", F.explode("attributes"))
        .filter(is_present(F.col("value")))
        .select("business_id", F.lower("key").alias("attribute"))
        .distinct()
    )


def count_attribute_values(businesses: DataFrame) -> DataFrame:
    """Count distinct businesses per attribute key and unquoted value."""
    value = F.col("attribute_value")
    return (
        explode_attributes(businesses)
        .groupBy("attribute_key", unquote(value).alias("attribute_value"))
        .agg(F.count_distinct("business_id").alias("business_count"))
        .withColumn("counts_as_present", value.isNotNull() & (value != "False"))
    )


def with_true_keys(entries: DataFrame) -> DataFrame:
    """Add ``true_keys`` for attribute entries whose value is a dictionary literal.

    Only the few entries with complex literals are parsed in Python.
    """
    value = F.col("attribute_value")
    simple_df = entries.filter(~needs_parsing(value)).withColumn(
        "true_keys", extract_simple_true_keys(value)
    )
    complex_df = entries.filter(needs_parsing(value)).withColumn(
        "true_keys", parse_true_keys(value)
    )
    return simple_df.union(complex_df)


def build_tag_lists(businesses: DataFrame) -> DataFrame:
    """Build a sorted array of tags, such as ``wifi`` or ``parking:garage,lot``, per business.

    Duplicate tags are pre-aggregated to counts before shuffling, so a hot key collects only its
    distinct tags. The counts are expanded back into duplicates in the final array.
    """
    present_df = explode_attributes(businesses).filter(
        is_present(F.col("attribute_value"))
    )
    tag = F.lower(F.concat_ws(":", "attribute_key", F.nullif("true_keys", F.lit(""))))
    tag_counts = F.sort_array(F.collect_list(F.struct("tag", "copies")))
    tags = F.flatten(
        F.transform(tag_counts, lambda x: F.array_repeat(x["tag"], x["copies"]))
    )
    return (
        with_true_keys(present_df)
        .groupBy("business_id", tag.alias("tag"))
        .agg(F.count("*").cast("int").alias("copies"))
        .groupBy("business_id")
        .agg(tags.alias("overall_attributes"))
    )


def attribute_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses for each attribute key and value in use."""
    return count_attribute_values(read_table(spark, data_dir, "businesses"))


def attribute_true_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all attribute entries, with the keys set to true for dictionary values."""
    return with_true_keys(explode_attributes(read_table(spark, data_dir, "businesses")))


def attribute_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's attribute tags as a sorted, ``|``-delimited string."""
    return build_tag_lists(read_table(spark, data_dir, "businesses")).select(
        "business_id",
        F.size("overall_attributes").alias("tag_count"),
        F.array_join("overall_attributes", "|").alias("overall_attributes"),
    )
