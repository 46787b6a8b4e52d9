import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.llm import outliers, queries
from clickledger.llm.quality_rules import apply_quality_rules
from clickledger.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_texts,
)


def reference_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        failed,
    )


def test_chi_square_quantiles_match_published_values():
    assert outliers.chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)
    assert outliers.chi_square_quantile(0.75, 2) == pytest.approx(2.7726, abs=1e-3)


def test_estimates_are_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400, 380], [380, 400]])
    points = rng.multivariate_normal([50, -20], covariance, 5000)
    points[:1000] = rng.normal([80, -50], 1, (1000, 2))
    records = [(1, point) for point in points.tolist()]
    features_df = spark.createDataFrame(records, "group int, features array<double>")
    estimates = outliers.robust_estimates(features_df, 2)
    fit = estimates.first()
    assert (fit.mean0, fit.mean1) == pytest.approx((50, -20), abs=1.5)
    cholesky_factor = np.array([[fit.l0_0, 0], [fit.l1_0, fit.l1_1]])
    scored = outliers.with_distance(features_df, estimates, 2).collect()
    residuals = np.array([row.features for row in scored]) - (fit.mean0, fit.mean1)
    distances = np.array([row.distance for row in scored])
    assert distances == pytest.approx(
        (np.linalg.solve(cholesky_factor, residuals.T) ** 2).sum(axis=0)
    )
    assert 1000 <= (distances > outliers.chi_square_quantile(0.999, 2)).sum() < 1020


def test_selects_subset_with_minimum_covariance_determinant(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    points = np.random.default_rng(4).normal(0, 10, (12, 2))
    points[:2] += 90
    consistency_factor = 0.75 / outliers.chi_square_cdf(
        outliers.chi_square_quantile(0.75, 2), 4
    )

    def compute_determinant(subset):
        return np.linalg.det(
            consistency_factor * np.cov(subset, rowvar=False, bias=True) + np.eye(2)
        )

    records = [(1, point) for point in points.tolist()]
    features_df = spark.createDataFrame(records, "group int, features array<double>")
    fit = outliers.robust_estimates(features_df, 2).first()
    best_subset = min(combinations(points, 9), key=compute_determinant)
    assert [fit.mean0, fit.mean1] == pytest.approx(np.mean(best_subset, axis=0))


def test_statistics_match_reference_and_low_quality_documents_are_rejected(
    spark, sample
):
    verdicts = queries.quality_verdicts(spark, sample)
    expected = [
        (i, *reference_statistics(text)) for i, text in read_texts(sample).items()
    ]
    assert sorted(row[:7] for row in verdicts.collect()) == sorted(expected)
    labels = queries.read_table(spark, sample, "labels")
    labelled = verdicts.filter("NOT base_failed").join(labels, "doc_id")
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_handles_edge_case_rows_and_detects_outliers_per_source(spark):
    def generate_table_text(seed):
        return generate_text(seed, 80).replace(" ", " | ")

    rows = [(100 + n, generate_text(n, 80), "en", "essays") for n in range(300)]
    rows += [(500 + n, generate_table_text(n), "en", None) for n in range(60)]
    rows += [
        (600, generate_table_text(0), "en", "essays"),
        (601, generate_table_text(0), "en", "rare"),
    ]
    rows += [
        (602, generate_text(0, 80), "en", "rare"),
        (603, "a a a a b\n \n \nx y\nx y\nx y\r"),
    ]
    rows += EDGE_CASE_ROWS
    actual = apply_quality_rules(make_documents_df(spark, rows)).collect()
    assert Counter(r[:7] for r in actual) == Counter(
        (r[0], *reference_statistics(r[1])) for r in rows
    )
    assert {r.doc_id for r in actual if r.kept is not (not r.base_failed)} == {600, 601}
