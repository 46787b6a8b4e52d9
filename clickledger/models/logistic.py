"""Logistic regression on named feature columns, for a boolean ``outcome``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.skew import hash_bucket
from clickledger.session import run_concurrently
from clickledger.sources.scratch import materialize

# Floating-point sums across partitions vary slightly between runs, so round for reproducibility.
DECIMALS = 8


def fit_probability(
    examples: DataFrame, features: Sequence[str], penalty: float = 0.01
) -> Column:
    """Fit a model on materialized examples and return the predicted probability as an expression.

    If the examples do not contain both classes, no classifier can be trained, so return their
    smoothed base rate.
    """
    total, positives = examples.agg(F.count("*"), F.count_if("outcome")).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    training = vectors.select(
        "features", F.col("outcome").cast("double").alias("label")
    )
    model = LogisticRegression(regParam=penalty, maxIter=50, tol=1e-4).fit(training)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return F.round(1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))), DECIMALS)


def cross_val_predict(
    examples: DataFrame, features: Sequence[str], folds: int = 4
) -> DataFrame:
    """Add an out-of-fold predicted ``probability`` to each example.

    Folds are assigned by hashing the features, so user and company names do not affect the split.
    """
    examples = materialize(examples.withColumn("fold", hash_bucket(folds, *features)))
    fold = F.col("fold")
    tasks = (
        partial(fit_probability, examples.filter(fold != k), features)
        for k in range(folds)
    )
    predictions = run_concurrently(examples.sparkSession, tasks)
    out_of_fold = [
        F.when(fold == k, prediction) for k, prediction in enumerate(predictions)
    ]
    return examples.withColumn("probability", F.coalesce(*out_of_fold)).drop("fold")
