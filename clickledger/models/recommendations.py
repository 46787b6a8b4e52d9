"""Recommend the unused modules that a company is most likely to adopt next.

The model is a ridge regression of each module's usage on that of all others (Steck, "Embarrassingly
Shallow Autoencoders for Sparse Data", 2019). Unlike plain co-occurrence, it downweights universally
used modules. It needs only the module co-occurrence matrix, so training takes one distributed
matrix multiplication.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.models.logistic import DECIMALS
from clickledger.operators.adoption import COMPANY_MODULE_KEYS
from clickledger.operators.frames import rank_within
from clickledger.operators.matrices import SparseMatrix
from clickledger.operators.periods import last_day
from clickledger.sources.scratch import materialize

# The ridge penalty, as a multiple of the square root of the number of companies.
PENALTY = 5.0
# Large negative diagonal weight, so that modules already in use can be filtered out by score.
_USED_MODULE_SCORE = -1e30


def _fit_module_weights(usage: SparseMatrix) -> SparseMatrix:
    """Fit the module-to-module weight matrix from the co-occurrence of all modules."""
    # Count exactly: the matrix shape is only an estimate, and scores must not depend on it.
    num_companies = usage.entries.select("row").distinct().count()
    modules = usage.entries.select("column").distinct()
    identity = modules.select("column", "column", F.lit(1.0)).toDF(
        *usage.entries.columns
    )
    ridge = identity.withColumn("value", F.lit(PENALTY * math.sqrt(num_companies)))
    gram_matrix = (usage.transposed() @ usage).plus(ridge)
    precision = materialize(
        gram_matrix.solve(replace(gram_matrix, entries=identity)).entries
    )
    diagonal = precision.filter("`row` = `column`").select(
        "column", F.col("value").alias("own")
    )
    weight = (-F.col("value") / F.col("own")).alias("value")
    weights = precision.join(diagonal, "column").select("row", "column", weight)
    return SparseMatrix(weights, usage.columns, usage.columns)


def _score_unused_modules(usage: SparseMatrix) -> DataFrame:
    """Score every unused module for each company with a single matrix multiplication.

    The sparse product omits zeros, so a bias feature adds 1 to every score to preserve them.
    The offset is subtracted afterwards.
    """
    weights = _fit_module_weights(usage).with_diagonal(_USED_MODULE_SCORE).entries
    bias_key, bias = F.lit(""), F.lit(1.0)
    features = usage.entries.withColumn(
        "column", F.concat(F.lit("uses "), "column")
    ).union(usage.entries.select("row", bias_key, bias).distinct())
    coefs = weights.withColumn("row", F.concat(F.lit("uses "), "row")).union(
        weights.filter("`row` = `column`").select(bias_key, "column", bias)
    )
    num_modules = usage.columns
    product = SparseMatrix(features, usage.rows, num_modules) @ SparseMatrix(
        coefs, num_modules, num_modules
    )
    score = F.round(F.col("value") - bias, DECIMALS)
    unused = product.entries.filter(F.col("value") > _USED_MODULE_SCORE / 2)
    return unused.select("row", "column", score).toDF(*COMPANY_MODULE_KEYS, "score")


def recommend_modules(
    counts: DataFrame, top_n: int = 10, test_days: int = 14
) -> DataFrame:
    """Return each company's top recommendations as of ``test_days`` ago, flagging later adoptions.

    ``counts`` holds the company event counts; ``first_used`` determines the train/test split.
    """
    counts = materialize(counts)
    is_test = F.datediff(last_day(counts, "last_used"), "first_used") < test_days
    pairs = counts.filter(F.col("company").isNotNull())
    train_pairs = pairs.filter(~is_test).select(COMPANY_MODULE_KEYS)
    test_pairs = pairs.filter(is_test).select(
        *COMPANY_MODULE_KEYS, F.lit(True).alias("hit")
    )

    candidates = _score_unused_modules(
        SparseMatrix.of(train_pairs, "company", "event_name")
    )
    return (
        rank_within(candidates, "company", "score", "event_name", top_n)
        .join(test_pairs, COMPANY_MODULE_KEYS, "left")
        .fillna({"hit": False})
        .select("company", "position", "event_name", "score", "hit")
    )
