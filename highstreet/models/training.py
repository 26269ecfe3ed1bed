"""Shared training utilities: the date-based holdout split and logistic regression helpers."""

from collections.abc import Iterable
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_START_DATE = date(2023, 1, 1)


def dated_before(cutoff: date) -> Column:
    """Return whether ``date`` is before the start of ``cutoff``, or null if ``date`` is null."""
    return F.expr(f"date < TIMESTAMP_NTZ '{cutoff.isoformat()}'")


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble the columns into a numeric feature vector, replacing nulls with 0."""
    return array_to_vector(
        F.array(*(F.zeroifnull(col.cast("double")) for col in features))
    )


def add_smoothing_examples(examples: DataFrame) -> DataFrame:
    """Apply add-one smoothing by appending one otherwise null row for each ``label``.

    This yields a valid, low-confidence classifier even when one or both classes are missing.
    """
    prior = examples.sparkSession.sql("SELECT explode(array(0, 1)) AS label")
    return examples.unionByName(prior, allowMissingColumns=True)


def fit_classifier(
    examples: DataFrame, reg_param: float, path: str
) -> LogisticRegressionModel:
    """Fit an L2-regularized logistic regression of ``label`` on ``features``; save it to ``path``.

    Return the reloaded model, because a freshly fitted one references its training data and
    session, which cannot always be serialized to the executors.
    """
    estimator = LogisticRegression(regParam=reg_param, tol=1e-4)
    estimator.fit(examples.select("features", "label")).save(path)
    return LogisticRegressionModel.load(path)


def with_probability(
    classifier: LogisticRegressionModel, df: DataFrame, output_col: str
) -> DataFrame:
    """Replace ``features`` with ``output_col``, the predicted probability of label 1."""
    scored = classifier.transform(df).withColumn(
        output_col, vector_to_array(F.col("probability"))[1]
    )
    return scored.select(*df.drop("features").columns, output_col)
