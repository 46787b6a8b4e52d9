from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickledger.llm import line_crowds, queries
from clickledger.llm.bpe import decode_documents
from tests.helpers import run_with_injected_failure, get_file_mtimes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    make_documents_df,
    generate_text,
    generate_permuted_pairs,
    write_source,
)


def test_resumed_run_applies_every_stage(spark, tmp_path, monkeypatch):
    high_quality = {n: generate_text(n, 100) for n in range(40)}
    low_quality = {
        100 + n: generate_text(n, 60).replace(" ", "### ") for n in range(20)
    }
    article = "\n".join(generate_text(f"line{n}", 30) for n in range(20))
    high_quality[40] = article
    duplicates_and_pii = {
        200: high_quality[0],
        201: high_quality[1].replace(" ", "\n", 60),
        202: f"{high_quality[2]}\n{generate_text(202, 100)}",
        # The email address is synthetic test data.
        203: f"{generate_text(203, 100)} ann@mail.example",
        204: f"{article}\n{generate_text(204, 30)}",
    }
    labels = [(n, int(n in high_quality), 0) for n in high_quality | low_quality]
    source = write_source(
        tmp_path,
        list((high_quality | low_quality | duplicates_and_pii).items()),
        labels,
    )
    (tmp_path / "out" / "pii" / "_temporary").mkdir(parents=True)
    run = partial(corpus_pipeline.run, spark, source, f"{tmp_path}/out")
    run_with_injected_failure(monkeypatch, corpus_pipeline, "sanitise", run)
    mtimes_before_resume = get_file_mtimes(tmp_path / "out")
    pieces = run()
    assert mtimes_before_resume.items() <= get_file_mtimes(tmp_path / "out").items()

    def read_doc_ids(stage):
        return {
            row.doc_id
            for row in spark.read.parquet(f"{tmp_path}/out/{stage}").collect()
        }

    assert read_doc_ids("quality_classifier") == {*high_quality, *duplicates_and_pii}
    assert read_doc_ids("line_dedup") == {*high_quality, 201, 202, 203, 204}
    assert read_doc_ids("near_dedup") == {*high_quality, 202, 203}
    token_chunks = F.sort_array(F.collect_list(F.struct("start", "ids")))["ids"]
    token_ids = F.aggregate(token_chunks, F.lit(b""), lambda acc, x: F.concat(acc, x))
    texts = decode_documents(
        pieces.groupBy("doc_id").agg(token_ids.alias("ids")), queries.BYTE_TOKENIZER
    )
    expected = high_quality | {
        202: generate_text(202, 100),
        203: f"{generate_text(203, 100)} [EMAIL]",
    }
    assert {doc_id: text[:-1] for doc_id, text in texts.collect()} == expected


def test_edge_case_rows_pass_through_all_stages(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, write_source(tmp_path, EDGE_CASE_ROWS)).filter(
        "start = 0"
    )
    assert Counter(row.doc_id for row in pieces.collect()) == Counter(
        i for i, _ in set(EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.balanced_shards,
        queries.deduplicated_lines,
        queries.near_copy_groups,
        queries.packed_pieces,
        queries.personal_data,
        queries.quality_scores,
        queries.quality_verdicts,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_source(tmp_path, [])).collect() == []


def test_empty_pages_table_returns_no_url_verdicts(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert queries.url_verdicts(spark, write_source(tmp_path, [])).collect() == []


def test_removes_near_duplicates_among_many_permuted_lines(spark):
    docs = make_documents_df(
        spark, list(enumerate(generate_permuted_pairs("stage", 100)))
    )
    retained = corpus_pipeline.remove_repeated_lines(spark, docs, "unused").collect()
    assert sorted(row.doc_id for row in retained) == list(range(100))


def test_ngrams_are_generated_once_for_common_words_and_cluster_with_outlier(
    spark, monkeypatch
):
    original_grams = line_crowds._grams
    ngram_counts = []

    def spy_grams(encoded_lines, width):
        ngram_counts.append(original_grams(encoded_lines, width).count())
        return original_grams(encoded_lines, width)

    monkeypatch.setattr(line_crowds, "_grams", spy_grams)
    base = generate_text("crowd", 20)
    unique_lines = [generate_text(n, 18, 40) for n in range(3000)]
    unique_lines += [base, " ".join(base.split(" ")[:12])]
    near_duplicates = [apply_random_edits(base, n, 1) for n in range(400)] + [
        apply_random_edits(unique_lines[0], 0, 1)
    ]
    docs = make_documents_df(spark, list(enumerate(unique_lines + near_duplicates)))
    retained = corpus_pipeline.remove_repeated_lines(spark, docs, "unused").collect()
    assert sorted(row.doc_id for row in retained) == list(range(len(unique_lines)))
    assert sum(ngram_counts) <= sum(
        len(line.split(" ")) for line in unique_lines + near_duplicates
    )
