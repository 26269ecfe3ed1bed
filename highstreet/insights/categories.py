"""Category analytics: top businesses, attribute ratings, co-occurrence and reviewer reach."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highstreet.features.attributes import get_present_attributes
from highstreet.features.checkins import summarize_checkins
from highstreet.features.listings import get_business_categories, get_open_business_ids
from highstreet.features.reviews import has_valid_rating
from highstreet.functions.sketches import distinct_sketch
from highstreet.operators.joins import chunked_join, group_sizes, filter_not_null
from highstreet.operators.ranking import top_k_per_group
from highstreet.operators.sizing import estimated_bytes
from highstreet.sources.scratch import materialize
from highstreet.sources.tables import read_table, read_tables
from highstreet.sources.versions import new_version

TOP_PER_CATEGORY = 20
MAX_BROADCAST_LISTING_BYTES = 2**20

SKETCH_SCHEMA = "category string, review_year int, authors binary"


def rank_within_categories(
    businesses: DataFrame, checkins: DataFrame, k: int = TOP_PER_CATEGORY
) -> DataFrame:
    """Return the top ``k`` open businesses per category by check-ins, with their check-in share."""
    checkin_counts = summarize_checkins(checkins).select(
        "business_id", "check_in_count"
    )
    open_counts = checkin_counts.join(get_open_business_ids(businesses), "business_id")
    categorized = materialize(
        open_counts.join(get_business_categories(businesses), "business_id")
    )
    category_totals = categorized.groupBy("category").agg(
        F.sum("check_in_count").alias("total")
    )
    top_k = top_k_per_group(
        categorized, ["category"], [F.desc("check_in_count"), "business_id"], k
    )
    share = F.col("check_in_count") / F.col("total")
    return top_k.join(category_totals, "category").select(
        "category", "position", "business_id", "check_in_count", share.alias("share")
    )


def compare_attribute_ratings(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the mean rating of businesses with and without each attribute, per category.

    Totals for businesses without an attribute are derived by subtracting from the category total,
    so absent combinations are never generated. Spark estimates the size of exploded rows from the
    source listings and would broadcast them, so all but very small tables use a sort-merge join.
    """
    can_broadcast = estimated_bytes(businesses) <= MAX_BROADCAST_LISTING_BYTES

    def join_on_business_id(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right if can_broadcast else right.hint("merge"), "business_id")

    ratings = (
        reviews.filter(has_valid_rating())
        .groupBy("business_id")
        .agg(F.avg("stars").alias("rating"))
    )
    rated_businesses = materialize(
        join_on_business_id(get_business_categories(businesses), ratings)
    )
    category_totals = rated_businesses.groupBy("category").agg(
        F.count("*").alias("all_count"), F.sum("rating").alias("all_sum")
    )
    attribute_totals = (
        join_on_business_id(rated_businesses, get_present_attributes(businesses))
        .groupBy("category", "attribute")
        .agg(F.count("*").alias("with_count"), F.sum("rating").alias("with_sum"))
    )
    return attribute_totals.join(category_totals, "category").selectExpr(
        "category",
        "attribute",
        "with_count",
        "all_count - with_count AS without_count",
        "with_sum / with_count AS mean_with",
        "try_divide(all_sum - with_sum, all_count - with_count) AS mean_without",
    )


def compute_category_cooccurrence(businesses: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift of each pair of categories that share a business.

    The output requires every pair, so a business with many categories is split across tasks.
    """
    categories = materialize(get_business_categories(businesses))
    counts_per_business = group_sizes(categories, "business_id")
    multi_category = categories.join(
        counts_per_business.filter("group_size > 1"), "business_id"
    )
    pairs = (
        chunked_join(
            multi_category.withColumnRenamed("category", "category_a"),
            multi_category.withColumnRenamed("category", "category_b"),
            ["business_id"],
            salt_by=["category_b"],
        )
        .filter("category_a < category_b")
        .groupBy("category_a", "category_b")
        .agg(F.count("*").alias("pair_count"))
    )
    category_counts = group_sizes(categories, "category")
    for side in ("a", "b"):
        pairs = pairs.join(
            category_counts.toDF(f"category_{side}", f"count_{side}"),
            f"category_{side}",
        )
    business_count = counts_per_business.agg(F.count("*")).scalar()
    lift = F.col("pair_count") / F.col("count_a") * business_count / F.col("count_b")
    return pairs.select(
        "category_a",
        "category_b",
        "pair_count",
        "count_a",
        "count_b",
        lift.alias("lift"),
    )


def sketch_authors(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build a fixed-size HyperLogLog sketch of distinct ``authors`` per category and year.

    Pre-aggregating by business reduces a hot key to one row per year before the join.
    """
    business_sketches = (
        filter_not_null(reviews, "user_id", "business_id", "date")
        .groupBy("business_id", F.year("date").alias("review_year"))
        .agg(distinct_sketch(F.col("user_id")).alias("authors"))
    )
    return (
        business_sketches.join(get_business_categories(businesses), "business_id")
        .groupBy("category", "review_year")
        .agg(F.hll_union_agg("authors").alias("authors"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct reviewers from :func:`sketch_authors` output."""
    cumulative = F.hll_union_agg("authors").over(
        Window.partitionBy("category").orderBy("review_year")
    )
    return sketches.select(
        "category",
        "review_year",
        F.hll_sketch_estimate("authors").alias("approx_reviewers"),
        F.hll_sketch_estimate(cumulative).alias("approx_reviewers_to_date"),
    )


def top_checkins_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 open businesses in each category by check-in count."""
    return rank_within_categories(
        *read_tables(spark, data_dir, "businesses", "checkins")
    )


def attribute_rating_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ratings of businesses with and without each attribute, per category."""
    return compare_attribute_ratings(
        *read_tables(spark, data_dir, "businesses", "reviews")
    )


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring category pairs and compute their lift."""
    return compute_category_cooccurrence(read_table(spark, data_dir, "businesses"))


def approx_reviewer_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reviewer sketches per category and year, and estimate distinct counts from them."""
    sketches = sketch_authors(*read_tables(spark, data_dir, "businesses", "reviews"))
    with new_version(spark, output_dir, "authors_by_category_and_year") as path:
        sketches.write.parquet(path)
    return estimate_reach(spark.read.schema(SKETCH_SCHEMA).parquet(path))
