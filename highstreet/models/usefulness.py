"""Predict which new reviews will be voted useful, so they can be ranked before receiving votes."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.reviews import MAX_RATING, MIN_RATING
from highstreet.functions.numbers import log_count
from highstreet.models import training
from highstreet.operators.joins import compute_salt_counts, salted_join, filter_not_null
from highstreet.sources.scratch import materialize, temporary_table
from highstreet.sources.tables import read_table
from highstreet.sources.versions import new_version

_HISTORY_KEYS = ("user_id", "business_id")
# Pseudo-count added to both the useful and non-useful counts to smooth the historical log odds.
_PRIOR_REVIEWS = 3
_REG_PARAM = 0.001


@dataclass(frozen=True)
class UsefulnessModel:
    """Logistic regression on text length, stars, and the user's and business's vote history.

    The history grows with the data, so it is stored in tables beside the classifier under ``path``.
    """

    path: str
    classifier: LogisticRegressionModel

    @classmethod
    def train(cls, examples: DataFrame, path: str) -> "UsefulnessModel":
        """Train on reviews with a ``label`` column and save the model to ``path``."""
        for key in _HISTORY_KEYS:
            history = filter_not_null(examples, key).groupBy(key)
            history = history.agg(
                F.count("*").alias("reviews"), F.sum("label").alias("hits")
            )
            history.write.parquet(f"{path}/by_{key}")
        features_df = _with_features(
            training.add_smoothing_examples(examples), path, F.col("label")
        )
        with temporary_table(features_df.select("features", "label")) as train_df:
            return cls(
                path,
                training.fit_classifier(train_df, _REG_PARAM, f"{path}/classifier"),
            )

    @classmethod
    def load(cls, path: str) -> "UsefulnessModel":
        """Load a saved model."""
        return cls(path, LogisticRegressionModel.load(f"{path}/classifier"))

    def score(self, reviews: DataFrame) -> DataFrame:
        """Replace each review's ``text`` with ``useful_probability``, without using its votes."""
        features_df = _with_features(
            reviews, self.path, own_label=F.lit(None).cast("int")
        )
        return training.with_probability(
            self.classifier, features_df, "useful_probability"
        )


def _with_features(reviews: DataFrame, path: str, own_label: Column) -> DataFrame:
    """Build ``features``, using leave-one-out history for training rows to avoid target leakage."""
    df = base_df = materialize(
        reviews.withColumn("length", F.length("text")).drop("text")
    )
    features = [log_count("length")]
    features += [F.col("stars") == stars for stars in range(MIN_RATING, MAX_RATING + 1)]
    for key in _HISTORY_KEYS:
        reader = reviews.sparkSession.read.schema(
            f"{key} string, reviews bigint, hits bigint"
        )
        history = reader.parquet(f"{path}/by_{key}").toDF(
            key, f"{key}_reviews", f"{key}_hits"
        )
        df = salted_join(df, history, key, compute_salt_counts(base_df, key), "left")
        positives = F.col(f"{key}_hits") - F.zeroifnull(own_label)
        negatives = (
            F.col(f"{key}_reviews") - F.col(f"{key}_hits") - F.zeroifnull(1 - own_label)
        )
        features += [
            F.log((positives + _PRIOR_REVIEWS) / (negatives + _PRIOR_REVIEWS)),
            log_count(positives + negatives),
        ]
    passthrough_cols = reviews.drop("text").columns
    return df.select(
        *passthrough_cols, training.feature_vector(features).alias("features")
    )


def score_usefulness(
    reviews: DataFrame,
    model_path: str,
    holdout_start: date = training.HOLDOUT_START_DATE,
) -> DataFrame:
    """Train on pre-holdout reviews, save the model, and score the holdout reviews."""
    labelled = (
        filter_not_null(reviews, "review_id", "date")
        .filter("useful >= 0")
        .withColumn("label", (F.col("useful") > 0).cast("int"))
    )
    is_train = training.dated_before(holdout_start)
    model = UsefulnessModel.train(labelled.filter(is_train), model_path)
    return model.score(labelled.filter(~is_train)).select(
        "review_id", F.col("date").alias("reviewed_at"), "label", "useful_probability"
    )


def useful_review_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a usefulness classifier on reviews before 2023 and score later reviews."""
    with new_version(spark, output_dir, "usefulness") as path:
        return score_usefulness(read_table(spark, data_dir, "reviews"), path)
