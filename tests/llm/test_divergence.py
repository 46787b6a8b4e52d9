import duckdb

from clickledger.llm import divergence, queries, queries_sql
from clickledger.operators import skew
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, write_source


def reference_divergence(source):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source}/documents.parquet").create_view("documents")
        return sorted(connection.sql(queries_sql.SOURCE_DIVERGENCES_SQL).fetchall())


def test_source_divergences_match_reference_sql(spark, sample):
    actual = queries.source_divergences(spark, sample)
    assert [dtype for _, dtype in actual.dtypes] == ["string"] * 4 + ["bigint", "int"]
    assert sorted(actual.collect()) == reference_divergence(sample)


def test_edge_case_rows_with_small_blocks_and_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    rows = [
        (n, generate_text(n, 60, 40 + n % 9).title(), "xa", f"é{n % 9}")
        for n in range(70)
    ]
    rows += [
        (i, text, None, name)
        for i, text in EDGE_CASE_ROWS * 4
        for name in (None, "", "b")
    ]
    rows += [
        (1, None, "xa", "silent"),
        (1, "", "xa", "😀"),
        (1, "rare", "xa", "\uffff"),
    ]
    rows += [(1, "few", "xb", "a"), (1, "words", "xb", "b"), (1, "alone", "xc", "a")]
    source = write_source(tmp_path, rows)
    docs = queries.read_table(spark, source, "documents")
    actual = sorted(
        divergence.audit_sources(docs, groups_per_block=2, terms_per_block=16).collect()
    )
    assert (
        actual == reference_divergence(source)
        and ("xb", "a", "pair", "b", 0, 1) in actual
    )


def test_smoothed_share_is_exact_beyond_64_bits(spark):
    count, total = 7 * 10**12 + 1, 9 * 10**13 + 7
    df = spark.range(1).selectExpr(
        f"{count} AS count", f"{total} AS total", "5 AS n_terms"
    )
    actual = df.select(divergence._smoothed_share("count", "total")).first()[0]
    assert actual == 1 + 10**9 * (count + 2) // (total + 10)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.source_divergences(spark, write_source(tmp_path, [])).collect() == []
