"""Binary sentiment classification, trained on the text of high- and low-rated reviews."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.numbers import array_literal
from highstreet.functions.text import terms
from highstreet.models import training
from highstreet.operators.joins import filter_not_null
from highstreet.sources.tables import read_for_parsing, read_table
from highstreet.sources.versions import new_version

_TERM_BUCKETS = 2**15
# Extra bucket that holds the document count.
_TEXT_BUCKET = _TERM_BUCKETS
_COUNTS_SCHEMA = "bucket int, label int, count bigint"
# Pseudo-count of neutral occurrences that shrinks each term's weight towards zero.
_PRIOR_MENTIONS = 20


@dataclass(frozen=True)
class SentimentModel:
    """Naive Bayes on hashed terms, so the model's size does not grow with the vocabulary.

    Training counts terms in a single pass, and the model is saved as a table of those counts.
    """

    base_log_odds: float
    weights: list[float]

    @classmethod
    def train(cls, examples: DataFrame, path: str) -> "SentimentModel":
        """Train on the ``text`` and ``label`` columns and save the model to ``path``."""
        terms_with_sentinel = F.array_append(terms("text"), F.lit(None).cast("string"))
        bucket = F.when(F.isnull("term"), _TEXT_BUCKET).otherwise(
            _hash_term(F.col("term"))
        )
        counts = (
            examples.select("label", F.explode(terms_with_sentinel).alias("term"))
            .groupBy(bucket.alias("bucket"), "label")
            .count()
        )
        counts.write.parquet(path)
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> "SentimentModel":
        """Load a saved model onto the driver. The table has at most two rows per bucket."""
        table = (
            SparkSession.active().read.schema(_COUNTS_SCHEMA).parquet(path).toArrow()
        )
        counts = np.zeros((2, _TERM_BUCKETS + 1))
        counts[table["label"].to_numpy(), table["bucket"].to_numpy()] = table[
            "count"
        ].to_numpy()

        neg_docs, pos_docs = counts[:, _TEXT_BUCKET] + 1
        term_counts = counts[:, :_TERM_BUCKETS]
        totals = term_counts.sum(axis=1, keepdims=True) + 1
        neg_freqs, pos_freqs = term_counts / totals + _PRIOR_MENTIONS / totals.sum()
        return cls(
            np.log(pos_docs / neg_docs).item(), np.log(pos_freqs / neg_freqs).tolist()
        )

    def evidence(self, terms_col: Column | str) -> Column:
        """Return the contribution of an array of terms to the log odds of positive sentiment."""
        weights = array_literal(self.weights)
        return F.aggregate(
            terms_col, F.lit(0.0), lambda acc, term: acc + weights[_hash_term(term)]
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``positive_probability`` of each row's ``text``, without a shuffle."""
        log_odds = self.base_log_odds + self.evidence(terms("text"))
        return df.withColumn("positive_probability", 1 / (1 + F.exp(-log_odds)))


def _hash_term(term: Column) -> Column:
    return F.pmod(F.hash(term), _TERM_BUCKETS)


def label_reviews(reviews: DataFrame) -> DataFrame:
    """Add ``label`` (1 for 4-5 stars, 0 for 1-2 stars), dropping other ratings and null text."""
    non_neutral = filter_not_null(reviews, "text").filter("stars IN (1, 2, 4, 5)")
    return non_neutral.withColumn("label", (F.col("stars") > 3).cast("int"))


def score_sentiment(
    reviews: DataFrame,
    tips: DataFrame,
    model_path: str,
    holdout_start: date = training.HOLDOUT_START_DATE,
) -> DataFrame:
    """Train on pre-holdout reviews, save the model, and score holdout reviews and all tips."""
    labelled = label_reviews(filter_not_null(reviews, "review_id", "date"))
    is_train = training.dated_before(holdout_start)
    model = SentimentModel.train(labelled.filter(is_train), model_path)
    texts = (
        labelled.filter(~is_train)
        .withColumn("source_table", F.lit("reviews"))
        .unionByName(
            filter_not_null(tips, "text").withColumn("source_table", F.lit("tips")),
            allowMissingColumns=True,
        )
        .select(
            "source_table",
            "review_id",
            "user_id",
            "business_id",
            "date",
            "label",
            "text",
        )
    )
    return model.score(texts).drop("text")


def review_sentiment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a sentiment model on reviews before 2023 and score later reviews and unrated tips."""
    reviews = read_for_parsing(spark, data_dir, "reviews")
    with new_version(spark, output_dir, "sentiment") as path:
        return score_sentiment(reviews, read_table(spark, data_dir, "tips"), path)
