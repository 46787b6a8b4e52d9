import math
import zlib
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from clickledger.llm import language, queries
from clickledger.llm.language import fit_language_model, identify_languages
from clickledger.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    write_source,
)

# Three synthetic languages, derived from the same vocabulary by character substitution.
CHAR_TRANSLATIONS = {
    "xa": {},
    "xb": str.maketrans("aeio", "äéiø"),
    "xc": str.maketrans("lnrst", "лнrsт"),
}
LABELLED = [
    (n, generate_text(n, 30 + 9 * lang_index, 400).translate(char_map).title(), lang)
    for lang_index, (lang, char_map) in enumerate(CHAR_TRANSLATIONS.items())
    for n in range(100 + 20 * lang_index, 112 + 20 * lang_index)
]


def extract_words(text):
    return regex.findall(
        r"\p{L}[\p{L}\p{M}]*", "".join(c.lower()[0] for c in text or "")
    )


def features(word, n):
    """Return the word's character n-grams, or the whole word if ``n`` is 0."""
    ngrams = (f" {word} "[start : start + n] for start in range(len(word) + 3 - n))
    return [ngram for ngram in ngrams if ngram != " "] if n else [word]


def build_reference_identifier(labelled_rows):
    counts = defaultdict(lambda: defaultdict(Counter))
    for _, text, lang in labelled_rows:
        for word in extract_words(text):
            for n in range(5):
                counts[n][lang].update(features(word, n))
    totals = {
        n: {lang: counter.total() for lang, counter in counts[n].items()}
        for n in counts
    }
    langs = sorted(totals[0], key=lambda lang: (-totals[0][lang], lang))

    def score_word(word, lang):
        for n in (0, 4, 3, 2, 1):
            known_features = [
                f
                for f in features(word, n)
                if any(f in counter for counter in counts[n].values())
            ]
            if known_features:
                min_prob = 0.1 / max(totals[n].values())
                probs = (
                    counts[n][lang][f] / totals[n][lang] or min_prob
                    for f in known_features
                )
                return sum(map(math.log, probs)) / len(known_features)
        return 0

    def identify(text):
        word_counts = Counter(extract_words(text))
        if not word_counts:
            return "und", 0
        sums = [
            sum(n * score_word(word, lang) for word, n in word_counts.items())
            for lang in langs
        ]
        means = [total / word_counts.total() for total in sums]
        return langs[means.index(max(means))], 1 / sum(
            math.exp(m - max(means)) for m in means
        )

    return identify


@pytest.mark.parametrize("broadcast", [True, False])
def test_languages_and_scores_match_reference(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(language, "BROADCAST_GAINS", 30)
        monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    texts = [
        generate_text(n, n % 7, 10**6).translate(char_map)
        for n in range(15)
        for char_map in CHAR_TRANSLATIONS.values()
    ]
    texts += [
        "12 + 3 — ½",
        "中文",
        "ø中",
        "«ääé»—лнт",
        LABELLED[0][1] + " " + LABELLED[-1][1],
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 200))
    model = fit_language_model(
        make_documents_df(spark, [*LABELLED, (1, "no label", None), (2, "123", "xd")])
    )
    assert model.languages == ("xc", "xb", "xa")

    def sort_results(results):
        return sorted(results, key=lambda row: (str(row[0]), row[2]))

    identify = build_reference_identifier(LABELLED)
    expected = sort_results((doc_id, *identify(text)) for doc_id, text in rows)
    actual = sort_results(
        identify_languages(make_documents_df(spark, rows), model).collect()
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-5
    )


def test_held_out_accuracy_exceeds_threshold(spark, sample):
    docs = queries.read_table(spark, sample, "documents")
    predictions = queries.predicted_languages(spark, sample).filter(
        "held_out AND lang_pred != 'und'"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    assert predictions.join(docs, "doc_id").agg(F.avg(is_correct)).first()[0] > 0.98


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(40) if zlib.crc32(str(n).encode()) % 4 == 2]
    source = write_source(
        tmp_path, [(n, generate_text(n, 9), "xa") for n in held_out_ids]
    )
    actual = queries.predicted_languages(spark, source).collect()
    assert sorted(row[:4] for row in actual) == [
        (n, True, "und", 0) for n in held_out_ids
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.predicted_languages(spark, write_source(tmp_path, [])).collect() == []
    )
