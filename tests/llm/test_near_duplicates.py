import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from clickledger.llm import near_duplicates, queries
from clickledger.llm.minhash import BandKeys
from clickledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from clickledger.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    make_documents_df,
    generate_text,
    read_texts,
    reference_connected_components,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def reference_near_duplicates(texts, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def is_jaccard_similar(a, b):
        passes_size_filter = a and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        return passes_size_filter and 100 * len(a & b) >= 80 * len(a | b)

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_jaccard_similar(shingle_sets[a], shingle_sets[b])
    ]
    roots = reference_connected_components(shingle_sets, edges)
    return sorted(
        (i, len(shingle_sets[i]), root, i == root) for i, root in roots.items()
    )


@pytest.mark.parametrize("size", [10, 100, 5000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    band_keys = BandKeys(48, 7)
    estimates = []
    for _ in range(50):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        first = np.sort(union[size // 10 :])
        second = np.sort(union[: -size // 10])
        estimates.append(
            np.mean(band_keys.signature(first) == band_keys.signature(second))
        )
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.02)


def test_near_duplicate_groups_match_brute_force(spark, sample):
    actual = queries.near_copy_groups(spark, sample).collect()
    assert sorted(actual) == reference_near_duplicates(read_texts(sample), 2)


def test_large_cluster_with_outliers_matches_reference_with_small_tiles_and_salted_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 5000)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "SLICE_ROWS", 50)
    base = generate_text("crowd", 150)
    texts = [apply_random_edits(base, n, n % 9) for n in range(150)]
    texts += [apply_random_edits(text, "again", 2) for text in texts[::2]]
    words = generate_text("border", 54).split(" ")
    texts += [" ".join(words), " ".join(words[:44]), " ".join(words[11:]).upper()]
    texts = dict(enumerate(reversed(texts)))
    actual = near_duplicate_groups(
        make_documents_df(spark, list(texts.items()))
    ).collect()
    assert sorted(actual) == reference_near_duplicates(texts, 5)


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    def spy_confirmed(stars, *args):
        side_counts = Counter(map(tuple, stars.select("star", "is_centre").collect()))
        pair_counts.extend(
            n * side_counts[star, False]
            for (star, is_centre), n in side_counts.items()
            if is_centre
        )
        return original_confirmed(stars, *args)

    pair_counts = []
    original_confirmed = near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    texts = [
        f"{generate_text('template', 170)} {generate_text(n, 24 + n % 9)}"
        for n in range(500)
    ]
    texts += [apply_random_edits(text, "copy", 1) for text in texts[::25]]
    texts = dict(
        enumerate(
            [*texts, f"{generate_text('template', 170)} {generate_text('short', 16)}"]
        )
    )
    actual = near_duplicate_groups(
        make_documents_df(spark, list(texts.items()))
    ).collect()
    assert sorted(actual) == reference_near_duplicates(texts, 5)
    assert sum(pair_counts) < 4 * len(texts)


def test_handles_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + [
        (60, "TWICE\n"),
        (61, "No id"),
        (62, "É"),
        (63, "é"),
        (64, ""),
    ]
    docs = make_documents_df(spark, rows)
    expected = [
        (i, len(shingles(text, 5)), 50 if i == 60 else i, i != 60) for i, text in rows
    ]
    assert Counter(near_duplicate_groups(docs).collect()) == Counter(expected)
    deduplicated = drop_near_duplicates(docs)
    assert (
        deduplicated.columns == docs.columns and deduplicated.count() == len(rows) - 1
    )
