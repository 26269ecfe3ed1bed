"""Suggest categories from names, attributes and text, to classify uncategorized businesses.

A feature (the ``clue`` column) is a name term, an attribute key, or a review or tip term. For each
feature, the model stores the significantly overrepresented categories and their excess frequency.
A business's score for a category is the category's prior plus the contributions of its features.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.listings import get_business_categories
from highstreet.functions.text import terms
from highstreet.operators.joins import skew_join, filter_not_null
from highstreet.operators.ranking import top_k_per_group
from highstreet.operators.sizing import limit_task_size
from highstreet.sources.scratch import materialize
from highstreet.sources.tables import read_tables
from highstreet.sources.versions import new_version

NUM_SUGGESTIONS = 3
NUM_FOLDS = 5

_MIN_EXAMPLES = 3
# Minimum z-score of a feature-category co-occurrence count, relative to chance.
_MIN_SIGNIFICANCE = 4


def extract_business_features(
    businesses: DataFrame, reviews: DataFrame, tips: DataFrame
) -> DataFrame:
    """Return the distinct features of each business, hashed together with their source.

    Texts and features are both partitioned by business, so each aggregation task only holds state
    for its own businesses. The rebalance hint lets Spark split skewed partitions.
    """

    def hash_features(df: DataFrame, source: str, values: Column) -> DataFrame:
        exploded = df.select("business_id", F.explode(values).alias("value"))
        return exploded.select(
            "business_id", F.xxhash64(F.lit(source), "value").alias("clue")
        )

    texts = reviews.select("business_id", "text").union(
        tips.select("business_id", "text")
    )
    return (
        hash_features(businesses, "name", terms("name"))
        .union(hash_features(businesses, "attribute", F.map_keys("attributes")))
        .union(
            hash_features(texts.hint("rebalance", "business_id"), "text", terms("text"))
        )
        .distinct()
        .hint("rebalance", "business_id")
        .sortWithinPartitions("business_id")
    )


@dataclass(frozen=True)
class CategoryModel:
    """Category classifier with one model per fold of business IDs, trained on the other folds.

    Stored as two tables under ``path``; use ``CategoryModel(spark, path)`` to open a saved model.
    """

    spark: SparkSession
    path: str

    def train(self, features: DataFrame, categories: DataFrame) -> None:
        """Train on the businesses that have categories and save the model."""
        labelled_ids = categories.select("business_id").distinct()
        priors = (
            _count_out_of_fold(categories, "category")
            .join(
                F.broadcast(_count_out_of_fold(labelled_ids).toDF("fold", "total")),
                "fold",
            )
            .selectExpr("fold", "category", "count / (total + 1) AS share")
        )
        priors.write.parquet(f"{self.path}/shares")

        support = _count_out_of_fold(
            skew_join(features, labelled_ids, "business_id"), "clue"
        )
        cooccurrences = _count_out_of_fold(
            skew_join(features, categories, "business_id"), "clue", "category"
        )
        frequent = cooccurrences.filter(F.col("count") >= _MIN_EXAMPLES)
        pair_stats = skew_join(
            frequent, support.toDF("clue", "fold", "holders"), ["clue", "fold"]
        )
        expected = F.col("holders") * F.col("share")
        (
            skew_join(pair_stats, self._shares(), ["fold", "category"])
            .filter(F.col("count") >= expected + _MIN_SIGNIFICANCE * F.sqrt(expected))
            .selectExpr(
                "fold", "clue", "category", "count / (holders + 1) - share AS share"
            )
            .write.parquet(f"{self.path}/clues")
        )

    def suggest(
        self, ids: DataFrame, features: DataFrame, k: int = NUM_SUGGESTIONS
    ) -> DataFrame:
        """Return the top ``k`` categories and their ``score`` for each distinct ``business_id``."""
        top_priors = top_k_per_group(
            self._shares(), ["fold"], [F.desc("share"), "category"], k
        )
        reader = self.spark.read.schema(
            "fold int, clue bigint, category string, share double"
        )
        input_features = skew_join(
            features, ids, "business_id", "left_semi"
        ).withColumn("fold", _assign_fold())
        fallbacks = ids.withColumn("fold", _assign_fold()).join(
            F.broadcast(top_priors), "fold"
        )
        contributions = (
            skew_join(
                input_features, reader.parquet(f"{self.path}/clues"), ["fold", "clue"]
            )
            .unionByName(
                fallbacks.withColumn("share", F.lit(0.0)), allowMissingColumns=True
            )
            .groupBy("business_id", "fold", "category")
            .agg(F.sum("share").alias("added"))
        )
        scored = skew_join(
            contributions, self._shares(), ["fold", "category"]
        ).selectExpr("business_id", "category", "round(share + added, 9) AS score")
        return top_k_per_group(
            scored, ["business_id"], [F.desc("score"), "category"], k
        )

    def _shares(self) -> DataFrame:
        reader = self.spark.read.schema("fold int, category string, share double")
        return reader.parquet(f"{self.path}/shares")


def _assign_fold() -> Column:
    return F.pmod(F.hash("business_id"), F.lit(NUM_FOLDS))


def _count_out_of_fold(df: DataFrame, *keys: str) -> DataFrame:
    """For each key and ``fold``, count the rows whose business belongs to a different fold."""
    counts = F.array(
        *(F.count_if(F.col("own_fold") != fold) for fold in range(NUM_FOLDS))
    )
    grouped = (
        df.withColumn("own_fold", _assign_fold())
        .groupBy(*keys)
        .agg(counts.alias("counts"))
    )
    return grouped.select(*keys, F.posexplode("counts").alias("fold", "count"))


def category_suggestion_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest three categories for every business, using out-of-fold predictions."""
    businesses, reviews, tips = read_tables(
        spark, data_dir, "businesses", "reviews", "tips"
    )
    ids = filter_not_null(businesses, "business_id").select("business_id").distinct()
    with limit_task_size(businesses, reviews, tips):
        features = materialize(extract_business_features(businesses, reviews, tips))
        categories = materialize(get_business_categories(businesses))
        with new_version(spark, output_dir, "categories") as path:
            model = CategoryModel(spark, path)
            model.train(features, categories)
        suggestions = materialize(model.suggest(ids, features))
    listed_categories = categories.withColumn("found", F.lit(True))
    return (
        suggestions.join(listed_categories, ["business_id", "category"], "left")
        .withColumn("is_listed", F.isnotnull("found"))
        .select("business_id", "position", "category", "score", "is_listed")
    )
