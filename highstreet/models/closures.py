"""Predict business closures from declining activity to detect stale ``is_open`` flags."""

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.checkins import checkin_events
from highstreet.features.reviews import has_valid_rating
from highstreet.functions.numbers import log_count
from highstreet.functions.times import epoch_days
from highstreet.models import training
from highstreet.operators.joins import filter_not_null
from highstreet.session import run_concurrently
from highstreet.sources.scratch import materialize
from highstreet.sources.tables import read_for_parsing, read_tables
from highstreet.sources.versions import new_version

NUM_FOLDS = 3

# The reference date is this quantile of the businesses' last activity dates, which makes it
# robust to a few future-dated records.
_REFERENCE_DATE_QUANTILE = 0.99
_REG_PARAM = 0.01


@dataclass(frozen=True)
class ClosureModel:
    """One classifier per fold of business ids, each trained on the other folds.

    Predictions are out-of-fold, so an incorrect ``is_open`` flag cannot leak into the score of
    the same business.
    """

    classifiers: list[LogisticRegressionModel]

    @classmethod
    def train(cls, profiles: DataFrame, path: str) -> "ClosureModel":
        """Train on the output of :func:`build_business_profiles` and save the model."""
        examples = _with_features(
            training.add_smoothing_examples(profiles.withColumn("fold", _assign_fold()))
        )

        def train_fold(fold: int) -> LogisticRegressionModel:
            train_df = examples.filter(~F.col("fold").eqNullSafe(fold))
            return training.fit_classifier(train_df, _REG_PARAM, f"{path}/fold_{fold}")

        return cls(
            run_concurrently(profiles.sparkSession, train_fold, range(NUM_FOLDS))
        )

    @classmethod
    def load(cls, path: str) -> "ClosureModel":
        """Load a saved model."""
        return cls(
            [
                LogisticRegressionModel.load(f"{path}/fold_{fold}")
                for fold in range(NUM_FOLDS)
            ]
        )

    def score(self, profiles: DataFrame) -> DataFrame:
        """Add a ``closed_probability`` column to the profiles."""
        features_df = _with_features(profiles)
        scored_folds = [
            training.with_probability(
                model, features_df.filter(_assign_fold() == fold), "closed_probability"
            )
            for fold, model in enumerate(self.classifiers)
        ]
        return reduce(DataFrame.unionByName, scored_folds)


def build_business_profiles(
    businesses: DataFrame, reviews: DataFrame, checkins: DataFrame, tips: DataFrame
) -> DataFrame:
    """Aggregate activity per business with a valid open flag. ``label`` is 1 if any row is closed."""
    listings = (
        filter_not_null(businesses, "business_id")
        .groupBy("business_id")
        .agg(
            F.expr("max(CASE is_open WHEN 0 THEN 1 WHEN 1 THEN 0 END)").alias("label"),
            F.max("review_count").alias("shown_reviews"),
            F.max(F.size("hours")).alias("listed_days"),
            F.max(F.size("attributes")).alias("listed_attributes"),
        )
    )
    rating = F.when(has_valid_rating(), F.col("stars")).alias("rating")
    visits = checkin_events(checkins).withColumnRenamed("checked_in_at", "date")
    day = epoch_days(F.col("date"))
    activity = (
        reviews.select("business_id", "date", rating)
        .unionByName(
            tips.select("business_id", "date").union(visits), allowMissingColumns=True
        )
        .groupBy("business_id")
        .agg(
            F.count("date").alias("events"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.avg("rating").alias("rating"),
        )
    )
    profiles = materialize(listings.join(activity, "business_id", "left"))
    reference_day = (
        profiles.agg(F.percentile("last_day", _REFERENCE_DATE_QUANTILE)).first()[0] or 0
    )
    inactive_days = F.greatest(reference_day - F.col("last_day"), F.lit(0))
    return filter_not_null(profiles, "label").withColumn("silent_days", inactive_days)


def _assign_fold() -> Column:
    return F.pmod(F.xxhash64("business_id"), F.lit(NUM_FOLDS))


def _with_features(profiles: DataFrame) -> DataFrame:
    missed_events = F.expr("silent_days * events / (last_day - first_day + 365)")
    count_cols = ["silent_days", missed_events, "events", "shown_reviews"]
    count_cols += ["listed_days", "listed_attributes"]
    features = [*map(log_count, count_cols), F.col("rating") - 3, F.isnull("last_day")]
    return profiles.withColumn("features", training.feature_vector(features))


def closed_business_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the out-of-fold closure probability of each business."""
    businesses, reviews, tips = read_tables(
        spark, data_dir, "businesses", "reviews", "tips"
    )
    checkins = read_for_parsing(spark, data_dir, "checkins")
    profiles = build_business_profiles(businesses, reviews, checkins, tips)
    with new_version(spark, output_dir, "closures") as path:
        model = ClosureModel.train(profiles, path)
    return model.score(profiles).select("business_id", "label", "closed_probability")
