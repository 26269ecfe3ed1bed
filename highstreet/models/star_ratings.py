"""Predict the star rating that a user will give a business."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.reviews import MAX_RATING, MIN_RATING, has_valid_rating
from highstreet.models.training import HOLDOUT_START_DATE, dated_before
from highstreet.operators.joins import skew_join, filter_not_null
from highstreet.sources.scratch import MaterializedTable
from highstreet.sources.tables import read_table
from highstreet.sources.versions import new_version

# Training converges when no business bias changes by more than this many stars.
TOLERANCE = 0.01

# Pseudo-counts of average ratings that shrink each bias towards zero.
_PRIOR_RATINGS = {"business_id": 3, "user_id": 5}


@dataclass(frozen=True)
class RatingModel:
    """Baseline rating predictor: the global mean plus a bias (offset) per business and per user.

    Most users have too few ratings to learn individual preferences from. The model is stored as
    three tables under ``path``; use ``RatingModel(spark, path)`` to open a saved model.
    """

    spark: SparkSession
    path: str

    def train(self, ratings: DataFrame, tolerance: float = TOLERANCE) -> None:
        """Fit the biases by alternating ridge regression until convergence, then save them."""
        pairs = MaterializedTable(
            ratings.groupBy("user_id", "business_id").agg(
                F.count("*").alias("ratings"), F.sum("stars").alias("stars")
            ),
            mean=F.sum("stars") / F.sum("ratings"),
        )
        mean = pairs.figures["mean"] or (MIN_RATING + MAX_RATING) / 2
        self._save(self.spark.sql("SELECT :mean AS stars", args={"mean": mean}), "mean")
        residuals = pairs.rows.withColumn(
            "residual", F.col("stars") - mean * F.col("ratings")
        )

        business_bias = MaterializedTable(
            _offsets(residuals, "business_id"), moved=F.max(F.abs("shift"))
        )
        while (business_bias.figures["moved"] or 0) > tolerance:
            old_bias = business_bias.rows.select("business_id", "shift")
            user_bias = _offsets(
                _subtract_offsets(residuals, old_bias, "business_id"), "user_id"
            )
            new_bias = _offsets(
                _subtract_offsets(residuals, user_bias, "user_id"), "business_id"
            )
            business_bias.advance(
                new_bias.join(old_bias.toDF("business_id", "earlier"), "business_id"),
                moved=F.max(F.abs(F.col("shift") - F.col("earlier"))),
            )
        self._save(business_bias.rows.select("business_id", "shift"), "by_business_id")
        user_residuals = _subtract_offsets(
            residuals, self._saved_offsets("business_id"), "business_id"
        )
        self._save(_offsets(user_residuals, "user_id"), "by_user_id")
        pairs.discard()

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_stars`` and ``is_cold``, which flags a cold-start user or business."""
        df = pairs
        for key, bias_col in (("business_id", "quality"), ("user_id", "generosity")):
            df = skew_join(
                df, self._saved_offsets(key).toDF(key, bias_col), key, "left"
            )
        stars = self._mean() + F.zeroifnull("quality") + F.zeroifnull("generosity")
        clipped_stars = F.greatest(F.least(stars, F.lit(MAX_RATING)), F.lit(MIN_RATING))
        is_cold_start = F.isnull("quality") | F.isnull("generosity")
        return df.select(
            *pairs.columns,
            is_cold_start.alias("is_cold"),
            clipped_stars.alias("predicted_stars"),
        )

    def _save(self, df: DataFrame, name: str) -> None:
        df.write.parquet(f"{self.path}/{name}")

    def _mean(self) -> float:
        return (
            self.spark.read.schema("stars double")
            .parquet(f"{self.path}/mean")
            .first()["stars"]
        )

    def _saved_offsets(self, key: str) -> DataFrame:
        reader = self.spark.read.schema(f"{key} string, shift double")
        return reader.parquet(f"{self.path}/by_{key}")


def _offsets(residuals: DataFrame, key: str) -> DataFrame:
    bias = F.sum("residual") / (F.sum("ratings") + _PRIOR_RATINGS[key])
    return residuals.groupBy(key).agg(bias.alias("shift"))


def _subtract_offsets(residuals: DataFrame, offsets: DataFrame, key: str) -> DataFrame:
    joined = skew_join(residuals, offsets, key)
    return joined.withColumn("residual", F.expr("residual - ratings * shift")).drop(
        "shift"
    )


def predict_holdout_ratings(
    reviews: DataFrame, model_path: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on pre-holdout ratings, save the model, and score each holdout user-business pair."""
    ratings = filter_not_null(
        reviews.filter(has_valid_rating()), "user_id", "business_id"
    )
    is_train = dated_before(holdout_start)
    model = RatingModel(reviews.sparkSession, model_path)
    model.train(ratings.filter(is_train))
    holdout_pairs = ratings.filter(~is_train).groupBy("user_id", "business_id")
    return model.predict(holdout_pairs.agg(F.avg("stars").alias("actual_stars")))


def rating_prediction_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on ratings before 2023 and predict ratings from 2023 onwards."""
    with new_version(spark, output_dir, "ratings") as path:
        return predict_holdout_ratings(read_table(spark, data_dir, "reviews"), path)
