"""Detect duplicate business listings by fuzzy name matching and geographic proximity.

IDs with an identical name and location are first collapsed into one weighted node. Candidate pairs
are then blocked by adjacent grid cells and by name chunk: a name that allows n edits yields n + 1
disjoint chunks, at least one of which must appear unchanged in any matching name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.listings import has_valid_location
from highstreet.functions import geo
from highstreet.operators.components import connected_components
from highstreet.operators.edges import add_reverse_edges
from highstreet.operators.joins import (
    chunked_join,
    group_sizes,
    skew_join,
    filter_not_null,
)
from highstreet.sources.scratch import materialize
from highstreet.sources.tables import read_table
from highstreet.sources.versions import new_version

MATCH_RADIUS_METRES = 500
LETTERS_PER_EDIT = 5

_MAX_CHUNK_LENGTH = 4
_BLOCKING_KEYS = [*geo.AXES, "chunk"]


def find_duplicates(
    businesses: DataFrame, radius_metres: float = MATCH_RADIUS_METRES
) -> DataFrame:
    """Return each ID's ``match_count`` and its group's ``canonical_id`` and ``group_size``."""
    name = F.regexp_replace(F.lower("name"), r"[^\p{L}\p{Nd}]", "").alias("name")
    coords = (
        F.col(axis).cast("double").alias(axis) for axis in ("latitude", "longitude")
    )
    valid_listing = F.when(
        has_valid_location() & (name != ""), F.struct(name, *coords)
    ).alias("listing")
    listings = filter_not_null(businesses, "business_id").select(
        "business_id", valid_listing
    )

    has_single_listing = F.min("listing") == F.max("listing")
    fallback_label = F.concat(F.lit("#"), "business_id")
    label = F.when(has_single_listing, F.to_json(F.min("listing"))).otherwise(
        fallback_label
    )
    labels = materialize(listings.groupBy("business_id").agg(label.alias("label")))
    nodes = materialize(
        labels.groupBy("label")
        .agg(F.min("business_id").alias("least_id"), F.count("*").alias("weight"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    id_to_node = skew_join(labels, nodes, "label").select("business_id", "node")
    entries = skew_join(
        filter_not_null(listings, "listing").distinct(), id_to_node, "business_id"
    )
    edges = materialize(
        _find_matches(entries.select("node", "listing.*").distinct(), radius_metres)
    )

    weighted_edges = skew_join(edges, nodes.selectExpr("node AS dst", "weight"), "dst")
    node_components = materialize(
        nodes.join(connected_components(edges), "node", "left")
        .join(
            weighted_edges.groupBy("src").sum("weight").toDF("node", "others"),
            "node",
            "left",
        )
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = node_components.groupBy("component").agg(
        F.min("least_id").alias("canonical_id"), F.sum("weight").alias("group_size")
    )
    match_count = (F.col("weight") - 1 + F.zeroifnull("others")).alias("match_count")
    return skew_join(
        id_to_node, skew_join(node_components, groups, "component"), "node"
    ).select("business_id", "canonical_id", "group_size", match_count)


def _find_matches(entries: DataFrame, radius_metres: float) -> DataFrame:
    """Return distinct bidirectional edges between nodes with nearby, similarly named listings."""
    entries = materialize(
        entries.select(F.struct("*").alias("entry"), geo.position().alias("at"))
    )
    name = F.col("entry.name")
    length = F.length(name)

    def cell_index(axis: str, offset: float = 0) -> Column:
        return F.floor((F.col("at")[axis] + offset) / (2 * radius_metres))

    def max_edits(num_chars: Column) -> Column:
        return F.floor(num_chars / LETTERS_PER_EDIT).cast("int")

    def chunk_size(num_chars: Column) -> Column:
        return F.least(
            F.floor(num_chars / (max_edits(num_chars) + 1)).cast("int"),
            F.lit(_MAX_CHUNK_LENGTH),
        )

    def extract_ngrams(size: Column, max_offset: Column, step: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), max_offset, step), lambda i: name.substr(i + 1, size)
        )

    chunks = extract_ngrams(
        chunk_size(length), max_edits(length) * chunk_size(length), chunk_size(length)
    )
    longer = entries.withColumn("chunk", F.explode(F.array_distinct(chunks)))
    for axis in geo.AXES:
        nearby_cells = F.sequence(
            cell_index(axis, -radius_metres), cell_index(axis, radius_metres)
        )
        longer = longer.withColumn(axis, F.explode(nearby_cells))

    max_match_length = F.floor(length * LETTERS_PER_EDIT / (LETTERS_PER_EDIT - 1)).cast(
        "int"
    )
    chunk_sizes = F.array_distinct(
        F.transform(F.sequence(length, max_match_length), chunk_size)
    )
    ngrams = F.flatten(
        F.transform(
            chunk_sizes, lambda size: extract_ngrams(size, length - size, F.lit(1))
        )
    )
    shorter = entries.select(
        F.col("entry").alias("other"),
        F.explode(F.array_distinct(ngrams)).alias("chunk"),
        *(cell_index(axis).alias(axis) for axis in geo.AXES),
    )

    block_sizes = group_sizes(longer, *_BLOCKING_KEYS)
    join_sides = (
        skew_join(side, block_sizes, _BLOCKING_KEYS)
        for side in (shorter, longer.drop("at"))
    )
    coords = (
        (F.col(side)["latitude"], F.col(side)["longitude"])
        for side in ("entry", "other")
    )
    matches = (
        chunked_join(*join_sides, _BLOCKING_KEYS, salt_by=["entry"])
        .filter("entry.node != other.node")
        .filter((length - F.length("other.name")).between(0, max_edits(length)))
        .filter(geo.great_circle_metres(*coords) <= radius_metres)
        .filter(F.levenshtein(name, "other.name") <= max_edits(length))
    )
    return add_reverse_edges(
        matches.selectExpr("entry.node AS src", "other.node AS dst")
    ).distinct()


def duplicate_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find duplicate listings and write the mapping from each business ID to its canonical ID."""
    mapping = find_duplicates(read_table(spark, data_dir, "businesses"))
    with new_version(spark, output_dir, "canonical_ids") as path:
        mapping.write.parquet(path)
    return spark.read.schema(mapping.schema).parquet(path)
