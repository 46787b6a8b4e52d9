"""Queries that run the corpus operators on full tables with production settings.

``source`` is a directory with the Parquet tables ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id,
url). Large outputs are reduced to digests, which can be used to compare runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm import search, sharding, url_filter
from clickledger.llm.bpe import encode_documents
from clickledger.llm.divergence import audit_sources
from clickledger.llm.language import fit_language_model, identify_languages
from clickledger.llm.line_dedup import dedup_lines
from clickledger.llm.near_duplicates import near_duplicate_groups
from clickledger.llm.packing import pack_documents
from clickledger.llm.quality_model import fit_quality_network, quality_score
from clickledger.llm.quality_rules import apply_quality_rules
from clickledger.llm.sanitise import sanitise
from clickledger.llm.url_filter import ALLOW, BLOCK, ListedRule
from clickledger.sources.scratch import materialize, resolve_output_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MIN_QUALITY = 0.3
SHARDS = 8
URL_LIST = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learned_quality(spark: SparkSession, docs: DataFrame, source: str) -> Column:
    """Fit the quality network on the training split and return its score for ``text``."""
    train_labels = read_table(spark, source, "labels").filter(~is_held_out())
    return quality_score(F.col("text"), fit_quality_network(docs, train_labels))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for every hundredth embedding."""
    vectors = search.quantize(
        read_table(spark, source, "embeddings"), "vec_id", "embedding"
    )
    return search.top_k(
        vectors.filter(F.col("id") % 100 == 0), vectors
    ).withColumnRenamed("id", "vec_id")


def token_digests(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, source, "documents")
    return encode_documents(docs, WORD_TOKENIZER, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, source, "documents")
    score = learned_quality(spark, docs, source).alias("score")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate group, based on 80% word bigram overlap."""
    return near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words=2
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's spans of PII and of terms that disclose PII."""
    pii_kinds = ("email", "ip", "card", "phone")
    spans = F.col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected: Column) -> Column:
        labels = F.transform(
            selected, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    return sanitise(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_kinds
        ),
        F.sha2(format_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("sanitised_sha256"),
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position."""
    return pack_documents(
        read_table(spark, source, "documents"), BYTE_TOKENIZER
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def balanced_shards(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Assign files round-robin to eight shards, rebalance by bytes, and return row locations."""
    docs = read_table(spark, source, "documents")
    files = sorted(docs.inputFiles())
    files_by_shard = [files[shard::SHARDS] for shard in range(SHARDS)]
    output_dir = resolve_output_folder(spark, destination)
    manifest = sharding.reshard(
        spark, files_by_shard, docs.schema, [1] * SHARDS, output_dir
    )
    return sharding.read_shards(manifest, docs.schema).select(
        "doc_id",
        sharding.document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's statistics and flag outliers within its language and source."""
    return apply_quality_rules(read_table(spark, source, "documents"))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using the curated list, falling back to rules mined from labels.

    A page is a labelled example if its path ends in the id of a labelled document, and should be
    blocked if that document is low quality or toxic. Mined rules only apply to pages the list
    does not match, so they are mined from those pages alone. Each rule's precision is measured on
    a 20% holdout of those examples.
    """
    pages = read_table(spark, source, "pages")
    should_block = ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked")
    labels = read_table(spark, source, "labels").select("doc_id", should_block)
    list_results = url_filter.apply_listed_rules(pages, URL_LIST)
    doc_id = F.regexp_extract("path", r"/([0-9]++)(?:/|\.html)?$", 1).try_cast("long")
    unmatched = list_results.filter(F.col("rule").isNull()).select(
        "url", doc_id.alias("doc_id")
    )
    examples = materialize(unmatched.join(labels, "doc_id"))
    rules = materialize(url_filter.mine_block_rules(examples.filter(~is_held_out())))
    evaluated_rules = url_filter.with_precision(rules, examples.filter(is_held_out()))
    return url_filter.classify_urls(pages, URL_LIST, evaluated_rules)


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    deduplicated = dedup_lines(read_table(spark, source, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding 25% of the documents out of training."""
    docs = read_table(spark, source, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_words"
    )


def source_divergences(spark: SparkSession, source: str) -> DataFrame:
    """Return each source's divergence from others in its language, and overrepresented terms."""
    return audit_sources(read_table(spark, source, "documents"))
