"""Redact PII and the terms that disclose it, in native Spark functions.

Disclosure is measured as in C-sanitisation (Sanchez and Batet, 2016). A protected entity ``c`` has
information content ``IC(c) = -log p(c)``, of which a term ``t`` discloses
``PMI(c; t) = log(p(c, t) / (p(c) p(t)))``. Probabilities are fractions of all documents, and
``c`` and ``t`` co-occur if a document contains both, at any distance.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.expressions import (
    TERM,
    TERM_CHARACTER,
    row_key,
    unique_column_name,
)
from clickledger.llm.spans import (
    SPANS_SCHEMA,
    find_spans,
    find_pii_spans,
    replace_spans,
    with_excerpts,
)
from clickledger.operators.skew import (
    materialize_lookup,
    broadcast_if_small,
    join_lookup,
)
from clickledger.sources.scratch import Store, materialize, scratch_tables


@dataclass(frozen=True)
class RedactionPolicy:
    """Protected entities and the disclosure thresholds for redacting related terms."""

    # Names to protect in addition to the addresses and numbers matched by the PII patterns.
    names: tuple[str, ...] = ()
    # Redact a term if it discloses at least this fraction of an entity's information content.
    max_disclosure: float = 0.95
    # Minimum distinct contexts, since a single co-occurrence gives any rare word a high PMI.
    min_contexts: int = 3
    # Context size in characters on each side of an entity, used to detect duplicates.
    window: int = 100
    # Generalise a term to a prefix of this length, if the prefix is below the disclosure threshold.
    stem_length: int = 3


def _distinct_terms(text: Column) -> Column:
    """Extract distinct terms, lower-cased after extraction to match the replacement lookup."""
    raw_terms = F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), 0))
    lowercased = F.split(F.lower(F.array_join(raw_terms, " ")), " ")
    return F.array_except(lowercased, F.array(F.lit("")))


def _entity_spans(text: Column, policy: RedactionPolicy) -> Column:
    if not policy.names:
        return find_pii_spans(text)
    names = "|".join(map(re.escape, sorted(policy.names, key=len, reverse=True)))
    pattern = f"(?iu)(?<!{TERM_CHARACTER})(?:{names})(?!{TERM_CHARACTER})"
    return F.concat(
        find_pii_spans(text), find_spans(text, "name", pattern, lambda _: F.lit(True))
    )


def _find_entity_mentions(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return ``doc``, ``spans`` and per-span ``contexts`` for documents that mention an entity."""
    spans = F.col("spans")

    def extract_contexts(get_excerpt) -> Column:
        def build_context(span: Column) -> Column:
            start = F.greatest(span["start"] - policy.window - 1, F.lit(0))
            before = get_excerpt(start, span["start"])
            after = get_excerpt(span["end"], span["end"] + policy.window + 1)
            # Drop a term that crosses the window boundary instead of truncating it.
            sides = [
                F.when(
                    F.length(side) > policy.window,
                    F.regexp_replace(side, edge_pattern, ""),
                ).otherwise(side)
                for side, edge_pattern in ((before, f"^{TERM}"), (after, rf"{TERM}\z"))
            ]
            entity = F.xxhash64(span["kind"], F.lower(span["value"])).alias("entity")
            return F.struct(
                entity, _distinct_terms(F.concat_ws(" ", *sides)).alias("terms")
            )

        return F.transform(spans, build_context)

    # Drop rows without entities via explode, because a row filter would scan every text twice.
    matches = F.filter(
        F.array(_entity_spans(F.col("text"), policy)), lambda s: F.size(s) > 0
    )
    return docs.select("doc", "text", F.explode(matches).alias("spans")).select(
        "doc", "spans", with_excerpts(F.col("text"), extract_contexts).alias("contexts")
    )


def _explode_terms(docs: DataFrame) -> DataFrame:
    return docs.select("doc", F.explode(_distinct_terms(F.col("text"))).alias("term"))


def _find_eligible_entities(mentions: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return ``doc``, ``entity``, ``witness`` and ``entity_docs`` for eligible entities.

    An entity is eligible if it has enough distinct contexts. Contexts are only used to count
    independent mentions: documents with the same terms around the entity share a ``witness`` hash
    and count once.
    """
    terms = F.array_distinct(F.flatten(F.collect_set("context.terms")))
    doc_entities = materialize(
        mentions.select("doc", F.posexplode("contexts").alias("place", "context"))
        .groupBy("doc", "context.entity")
        .agg(
            F.xxhash64(F.sort_array(terms)).alias("witness"),
            (F.count("*") / F.size(F.collect_set("place"))).alias("rows"),
        )
    )
    n_contexts = F.count_distinct("witness").alias("contexts")
    entities = doc_entities.groupBy("entity").agg(
        F.sum("rows").alias("entity_docs"), n_contexts
    )
    eligible = entities.filter(F.col("contexts") >= policy.min_contexts).drop(
        "contexts"
    )
    return join_lookup(doc_entities.drop("rows"), eligible, ["entity"])


def _build_term_classes(
    near: DataFrame, counts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``term``, ``term_docs`` and ``class`` for terms with enough entity co-occurrences.

    Terms with equal document frequency that occur in the same documents of ``near`` have the same
    PMI, so they form an equivalence class that is counted once. A word list duplicated across
    documents becomes a single class.
    """
    doc_set_hash = F.sum(F.xxhash64("doc").cast("decimal(20)")).alias("places")
    return (
        near.groupBy("term")
        .agg(doc_set_hash, F.count("*").alias("near"))
        .filter(F.col("near") >= policy.min_contexts)
        .join(counts, "term")
        .select("term", "term_docs", F.xxhash64("places", "term_docs").alias("class"))
    )


def _meetings(near: DataFrame, classes: DataFrame, judged: DataFrame) -> DataFrame:
    """Return each document's (entity, term class) co-occurrences, repartitioned to avoid skew."""
    class_reps = classes.groupBy("class", "term_docs").agg(F.min("term").alias("term"))
    doc_classes = (
        join_lookup(near, class_reps, ["term"]).drop("term").repartition("doc", "class")
    )
    return join_lookup(doc_classes, judged, ["doc"])


def _find_disclosive_terms(
    docs: DataFrame,
    mentions: DataFrame,
    counts: DataFrame,
    policy: RedactionPolicy,
    store: Store,
) -> DataFrame:
    """Return each ``term`` whose document-level PMI reaches the threshold, and its ``stand_in``."""
    total_docs = F.lit(max(docs.count(), 1))
    entity_docs = F.col("entity_docs")
    threshold = policy.max_disclosure * F.log(total_docs / entity_docs)

    def is_disclosive(cooccurrences: Column) -> Column:
        pmi = F.log(cooccurrences / F.col("term_docs") * total_docs / entity_docs)
        return (pmi >= threshold) & (pmi > 0)

    eligible = materialize_lookup(_find_eligible_entities(mentions, policy))
    doc_terms = store(
        _explode_terms(docs.join(broadcast_if_small(eligible), "doc", "left_semi"))
    )
    classes = store(_build_term_classes(doc_terms, counts, policy))
    class_thresholds = (
        _meetings(doc_terms, classes, eligible)
        .filter(is_disclosive(F.least(entity_docs, "term_docs")))
        .groupBy("entity", "entity_docs", "class", "term_docs")
        .agg(
            F.count("*").alias("together"),
            F.count_distinct("witness").alias("contexts"),
        )
        .filter(
            (F.col("contexts") >= policy.min_contexts)
            & is_disclosive(F.col("together"))
        )
        .groupBy("class")
        .agg(F.min(threshold).alias("limit"))
    )
    stem = F.substring("term", 1, policy.stem_length).alias("stem")
    disclosive = join_lookup(classes, class_thresholds, ["class"]).select(
        "term", stem, "limit"
    )
    # A stem is at least as frequent as its most frequent term, and PMI cannot exceed information
    # content, so this is an upper bound on what the stem discloses.
    stems = counts.groupBy(stem).agg(
        F.log(total_docs / F.max("term_docs")).alias("information")
    )
    generalised = F.when(
        F.col("information") < F.col("limit"), F.concat("stem", F.lit("*"))
    )
    replacement = generalised.otherwise("[TERM]").alias("stand_in")
    return disclosive.join(stems, "stem").select("term", replacement)


def _find_redactions(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return entity ``spans`` and term replacements (``stand_ins``) for each affected ``doc``."""
    docs = docs.select(row_key().alias("doc"), "text")
    with scratch_tables(docs.sparkSession) as store:
        mentions = store(_find_entity_mentions(docs, policy))
        counts = store(
            _explode_terms(docs).groupBy("term").agg(F.count("*").alias("term_docs"))
        )
        disclosive = store(
            _find_disclosive_terms(docs, mentions, counts, policy, store)
        )
        replacements = F.map_from_entries(F.collect_set(F.struct("term", "stand_in")))
        matched_terms = join_lookup(_explode_terms(docs), disclosive, ["term"])
        matched_terms = matched_terms.groupBy("doc").agg(
            replacements.alias("stand_ins")
        )
        entity_spans = mentions.select("doc", "spans").distinct()
        return materialize(entity_spans.join(matched_terms, "doc", "full"))


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact ``text`` in every row and add the sorted ``spans``, relative to the original text.

    An entity is replaced by its kind, such as ``[EMAIL]``. A disclosive term is redacted in every
    document, even where the entity is absent: it is replaced by its stem, such as ``ell*``, or
    else by ``[TERM]``. The spans contain the removed values, so drop that column before publishing.

    A null or empty text is unchanged and has no spans. Rows with null or duplicate ids are each
    redacted based on their own text, and duplicate rows count as separate documents but as one
    context. Other columns pass through, unless one is named ``spans``. Texts are never truncated,
    and empty input returns no rows.
    """
    temp_col = unique_column_name(docs.columns, "found")
    redactions = broadcast_if_small(_find_redactions(docs, policy)).select(
        F.struct("*").alias(temp_col)
    )
    text = F.col("text")
    replacements = F.col(temp_col)["stand_ins"]

    def lookup_term(term: Column) -> Column:
        return F.try_element_at(replacements, F.lower(term))

    def get_replacement(span: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(span["kind"] == "term", lookup_term(span["value"])).otherwise(
            label
        )

    text_to_scan = F.when(replacements.isNotNull(), text)
    term_spans = find_spans(
        text_to_scan, "term", TERM, lambda term: lookup_term(term).isNotNull()
    )
    entity_spans = F.coalesce(F.col(temp_col)["spans"], F.array().cast(SPANS_SCHEMA))
    return (
        docs.join(redactions, row_key() == F.col(temp_col)["doc"], "left")
        .withColumn("spans", F.sort_array(F.concat(entity_spans, term_spans)))
        .withColumn("text", replace_spans(text, F.col("spans"), get_replacement))
        .drop(temp_col)
    )
