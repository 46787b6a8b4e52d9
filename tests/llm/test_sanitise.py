"""Tests for PII redaction. All addresses, numbers and names are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from clickledger.llm import queries
from clickledger.llm import sanitise as sanitiser
from clickledger.llm.sanitise import RedactionPolicy, sanitise
from clickledger.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_texts,
    write_source,
)


def digits(value):
    return [int(c) for c in value if c.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda phone: 10 <= len(digits(phone)) <= 15),
}


def reference_spans(text):
    return sorted(
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_pii_spans_match_reference_patterns(spark, sample, tmp_path):
    fragments = [
        *" .-+@_(é😀\n1",
        "a@b.example",
        "10.0.0.1",
        "256",
        "007",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (202) 555-0100", "x.y", "1.2"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    texts += [None, "", *read_texts(sample).values()]
    rows = queries.personal_data(
        spark, write_source(tmp_path, list(enumerate(texts)))
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        expected = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert [
            span for span in row.spans.split(",") if span[:4] not in ("", "term")
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(s[3] == kind for s in spans) for kind in REFERENCE_PATTERNS
        )


def test_quasi_identifiers_are_generalised_or_redacted_in_all_documents(spark):
    texts = [
        f"{generate_text(n, 8)} write to the Quillfeather at Marrowby: q@x.example"
        for n in range(12)
    ]
    texts += [f"write to the market at {generate_text(n, 8)}" for n in range(400)]
    texts += ["😀 Ask QUILLFEATHER.", "Zebrawood is z@x.example"] + [
        "Copied k@x.example"
    ] * 5
    docs = make_documents_df(spark, list(enumerate(texts)))
    actual = dict(sanitise(docs).select("doc_id", "text").collect())
    assert actual[0] == f"{generate_text(0, 8)} write to the [TERM] at mar*: [EMAIL]"
    assert [actual[n] for n in (412, 413, 414)] == [
        "😀 Ask [TERM].",
        "Zebrawood is [EMAIL]",
        "Copied [EMAIL]",
    ]
    assert all(actual[n] == texts[n] for n in range(12, 412))


def test_quasi_identifier_is_redacted_regardless_of_distance_from_entity(spark):
    body = generate_text("body", 200)
    texts = [
        f"Quillfeather\n{body} {generate_text(n, 8)} q@x.example" for n in range(4)
    ]
    # These differ only far from the email address, so they count as one context, which is too few to flag the term.
    texts += [f"Zebrawood {n}\n{body} z@y.example" for n in range(4)]
    texts += [f"{body} {n}" for n in range(100)]
    docs = make_documents_df(spark, list(enumerate(texts)))
    actual = dict(sanitise(docs).select("doc_id", "text").collect())
    for n, text in enumerate(texts):
        assert actual[n] == re.sub(r"\S+@\S+", "[EMAIL]", text).replace(
            "Quillfeather", "[TERM]"
        )


def test_redacted_terms_match_brute_force_pmi(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    rng, texts = random.Random(3), []
    for n in range(300):
        correlated_terms = [
            f"hint{k}"
            for k in range(8)
            if rng.random() < (0.8 if n % 50 == k else k / 200)
        ]
        address = f" u{n % 50}@x.example" if n % 50 < 8 else ""
        texts.append(" ".join([generate_text(n, 12, 60), *correlated_terms]) + address)
    postings = defaultdict(set)
    for n, text in enumerate(texts):
        for token in re.findall(r"\w+", text) + re.findall(r"\S+@\S+", text):
            postings[token].add(n)

    def discloses_entity(term, entity):
        n_cooccurrences = len(postings[term] & postings[entity])
        entity_prior = len(postings[entity]) / len(texts)
        pmi_threshold = -0.8 * math.log(entity_prior)
        return (
            n_cooccurrences >= 3
            and math.log(n_cooccurrences / len(postings[term]) / entity_prior)
            >= pmi_threshold
        )

    entities = [token for token in postings if "@" in token]
    expected = {
        term
        for term in postings
        for entity in entities
        if discloses_entity(term, entity)
    }
    docs = make_documents_df(spark, list(enumerate(texts))).selectExpr(
        "*", "'extra' AS spans"
    )
    spans = (
        sanitise(docs, RedactionPolicy(max_disclosure=0.8))
        .selectExpr("inline(spans)")
        .collect()
    )
    assert {span.value for span in spans} == expected
    assert 0 < sum(term.startswith("hint") for term in expected) < 8


def test_duplicated_address_list_avoids_quadratic_self_join(spark, monkeypatch):
    def spy_cooccurrences(*tables):
        row_counts.append(original_cooccurrences(*tables).count())
        return original_cooccurrences(*tables)

    row_counts = []
    original_cooccurrences = sanitiser._meetings
    monkeypatch.setattr(sanitiser, "_meetings", spy_cooccurrences)
    addresses = [f"name{n}@x.example" for n in range(500)]
    texts = [" ".join(random.Random(n).sample(addresses, 500)) for n in range(3)]
    docs = make_documents_df(spark, list(enumerate([*texts, "no address"])))
    assert sanitise(docs).filter("doc_id = 0").first().text == " ".join(
        ["[EMAIL]"] * 500
    )
    assert row_counts == [3 * 500]


def test_handles_edge_case_rows_overlapping_spans_and_named_entities(spark):
    expected_by_input = {
        "\ufeffme@10.0.0.1\ufeff or +4111 1111 1111 1111 é": "\ufeff[EMAIL]\ufeff or +[CARD] é",
        "Ann O. Nym and ann o. nymph": "[NAME] and ann o. nymph",
        "a@b.example " * 5000: "[EMAIL] " * 5000,
    }
    pathological_texts = [
        "1" * 100_000,
        "a" * 100_000 + "@",
        "+1" + " " * 100_000,
        "1-" * 50_000,
    ]
    rows = EDGE_CASE_ROWS + [
        (None, text)
        for text in [*expected_by_input, *expected_by_input, *pathological_texts]
    ]
    docs = make_documents_df(spark, rows)
    result = sanitise(docs, RedactionPolicy(names=("Ann O. Nym",)))
    assert result.columns == [*docs.columns, "spans"]
    actual = result.select("doc_id", "text", "found").collect()
    assert Counter(actual) == Counter(
        (i, expected_by_input.get(text, text), "extra") for i, text in rows
    )
