import random
import re
from collections import Counter, defaultdict
from itertools import combinations, count, islice, pairwise
from pathlib import Path

import pytest
import regex
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from clickledger.llm import line_crowds, line_dedup, queries
from clickledger.llm.line_dedup import dedup_lines
from clickledger.llm.simhash import NUM_BLOCKS, NO_VOTES, line_fingerprints
from clickledger.operators import skew
from clickledger.sources.scratch import materialize, scratch_tables
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    make_documents_df,
    generate_text,
    read_texts,
    generate_permuted_pairs,
    reference_connected_components,
)


def extract_terms(line):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower())


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def is_similar(first, second):
    max_edits = max(len(first), len(second)) // 5
    n_shared = (Counter(first) & Counter(second)).total()
    has_enough_overlap = n_shared >= max(len(first), len(second)) - max_edits
    return has_enough_overlap and edit_distance(first, second) <= max_edits


@pytest.mark.parametrize("n_words", [7, 250, 20_000])
def test_simhash_block_is_bitwise_majority_of_term_hashes(spark, n_words):
    words = set(extract_terms(generate_text("vote", n_words, 10**6)))
    docs = make_documents_df(
        spark, [(0, "\n".join(words)), *((n, " ".join(words)) for n in (1, 1, 1, 2))]
    )
    *single_term_lines, full_line = sorted(
        line_fingerprints(docs).collect(), key=lambda line: line.n_terms
    )
    assert len(single_term_lines) == len(words) and full_line.copies == 2
    for block, actual in enumerate(full_line.blocks):
        votes = [
            line.blocks[block]
            for line in single_term_lines
            if line.blocks[block] != NO_VOTES
        ]
        majority = (
            2 * sum(vote >> bit & 1 for vote in votes) > len(votes) for bit in range(17)
        )
        assert actual == (
            sum(is_set << bit for bit, is_set in enumerate(majority))
            if votes
            else NO_VOTES
        )


def test_dedup_lines_matches_brute_force(spark):
    base = generate_text("line", 60)
    reordered = " ".join(sorted(base.split(" ")))
    lines = [
        apply_random_edits(original, n, n % 5)
        for n in range(60)
        for original in (base, reordered)
    ]
    lines += [apply_random_edits(line, "again", 1) for line in lines[::3]] + [
        generate_text(n, 9) for n in range(20)
    ]
    rows = [(n, "\n".join(lines[n::30])) for n in range(30)]
    docs = make_documents_df(spark, rows)
    line_by_pos = {
        (i, n): line for i, text in rows for n, line in enumerate(text.split("\n"))
    }
    terms = {pos: extract_terms(line) for pos, line in line_by_pos.items()}
    edges = [
        (a, b) for a, b in combinations(terms, 2) if is_similar(terms[a], terms[b])
    ]
    roots = sorted(set(reference_connected_components(line_by_pos, edges).values()))
    assert 22 <= len(roots) < len(set(lines)) - 20
    expected = {
        i: "\n".join(line_by_pos[pos] for pos in roots if pos[0] == i) for i, _ in rows
    }
    assert dict(dedup_lines(docs).select("doc_id", "text").collect()) == expected


def test_removes_90_percent_of_near_duplicates_without_false_positives(spark, sample):
    texts = sorted(read_texts(sample).items())
    lines = dict.fromkeys(
        tuple(extract_terms(line)) for _, text in texts for line in text.split("\n")
    )
    lines = [line for line in lines if line]
    # With at most one edit per five terms, similar lines always share a bigram.
    bigram_index, edges = defaultdict(list), []
    for line_id, line in enumerate(lines):
        overlap_counts = Counter(
            other for bigram in pairwise(line) for other in bigram_index[bigram]
        )
        candidates = (
            other
            for other, n_shared in overlap_counts.items()
            if 2 * (n_shared + 1) >= len(line)
        )
        edges += [
            (other, line_id) for other in candidates if is_similar(lines[other], line)
        ]
        for bigram in set(pairwise(line)):
            bigram_index[bigram].append(line_id)
    expected = {
        lines[root]
        for root in reference_connected_components(range(len(lines)), edges).values()
    }

    result = queries.deduplicated_lines(spark, sample).collect()
    retained = [
        tuple(extract_terms(line))
        for row in result
        for line in row.text.split("\n")
        if extract_terms(line)
    ]
    assert len(retained) == len(set(retained)) and expected <= set(retained)
    assert len(lines) - len(retained) >= 0.9 * (len(lines) - len(expected)) > 100


SKEWED_LINE_GENERATORS = {
    "near copies": lambda n: apply_random_edits(generate_text("crowd", 40), n, 2),
    "one passage": lambda n: f"{generate_text('passage', 20)} {generate_text(n, 15)}",
}


@pytest.mark.parametrize("kind", SKEWED_LINE_GENERATORS)
def test_comparisons_scale_linearly_with_line_count(spark, kind):
    def count_comparisons(n_lines):
        docs = make_documents_df(
            spark, [(n, SKEWED_LINE_GENERATORS[kind](n)) for n in range(n_lines)]
        )
        return line_dedup.generate_comparisons(
            materialize(line_fingerprints(docs))
        ).count()

    assert count_comparisons(8000) < min(
        2.5 * count_comparisons(4000), 8000 * NUM_BLOCKS * (line_dedup.NEIGHBOURS + 1)
    )


def test_splitting_hot_buckets_keeps_near_duplicates_in_one_group(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_SAMPLE_ONE_IN", 1)
    monkeypatch.setattr(line_dedup, "_HOT_IN_SAMPLE", 40)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    lines = [
        generate_line(n)
        for generate_line in SKEWED_LINE_GENERATORS.values()
        for n in range(300)
    ]
    docs = make_documents_df(spark, list(enumerate(lines))).selectExpr(
        "*", "1 n_lines", "'x' n_removed"
    )
    retained = dedup_lines(docs).filter("n_removed = 0").collect()
    assert sorted(row.doc_id for row in retained) == [0, *range(300, 600)]


def test_handles_edge_case_rows_and_formatting_variants(spark):
    long_line = " ".join(f"w{n}" for n in range(200_000))
    expected_by_input = {
        "Read more!\n\n---\nread   MORE\n---\nOwn words\n": "Read more!\n\n---\n---\nOwn words\n",
        "read, more\r\nmore read\nNO ID": "more read",
        "Twice.": "",
        long_line: long_line,
        long_line + " and more": "",
    }
    rows = EDGE_CASE_ROWS + list(enumerate(expected_by_input, 70))
    docs = make_documents_df(spark, rows)
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "n_removed"]
    actual = result.filter(F.col("first") == "extra").collect()
    assert Counter(r[:2] for r in actual) == Counter(
        (i, expected_by_input.get(t, t)) for i, t in rows
    )
    counts = {r.doc_id: (r.n_lines, r.n_removed) for r in actual}
    assert [counts[i] for i in (0, 1, 70, 71, 72)] == [
        (0, 0),
        (1, 0),
        (7, 1),
        (3, 2),
        (1, 1),
    ]


def test_finds_all_matches_in_large_dense_and_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_SAMPLE_ONE_IN", 1)
    monkeypatch.setattr(line_dedup, "_HOT_IN_SAMPLE", 200)
    doc_lines = [generate_permuted_pairs(n_pairs, n_pairs) for n_pairs in (20, 80, 250)]
    rows = [(n, "\n".join(lines)) for n, lines in enumerate(doc_lines)] * 2
    expected = [
        (n, "\n".join(lines[: len(lines) // 2])) for n, lines in enumerate(doc_lines)
    ] * 2
    actual = (
        dedup_lines(make_documents_df(spark, rows)).select("doc_id", "text").collect()
    )
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("percent", [60, 75, 80])
def test_prefix_filter_keeps_every_similar_pair(spark, monkeypatch, percent):
    monkeypatch.setattr(line_crowds, "TILE_LINES", 4)
    rng = random.Random(percent)
    letters = [chr(2**16 + n) for n in range(9)]
    lines = ["".join(rng.choices(letters, k=1 + n % 16)) for n in range(32)]
    for _ in range(200):
        line = rng.choice(lines)
        pos = rng.randrange(len(line))
        inserted = rng.choice([*letters, *[""] * 5])
        lines.append(line[:pos] + inserted + line[pos + rng.randrange(2) :] or line)
    lines = list(enumerate(sorted(set(lines))))
    similar_pairs = {
        (i, j)
        for (i, a), (j, b) in combinations(lines, 2)
        if 100 * edit_distance(a, b) <= (100 - percent) * max(len(a), len(b))
    }
    encoded_lines = spark.createDataFrame(lines, "key long, line string")
    with scratch_tables(spark) as store:
        encoded_lines = store(encoded_lines)
        index = line_crowds.index_by_rarest_ngrams(encoded_lines, percent, store)
        index, keys = store(
            index.withColumn("group", F.col("key"))
        ), encoded_lines.drop("line")
        keys = keys.withColumn("line", F.col("key"))
        candidate_pairs = line_crowds.across_groups(
            index, keys, F.lit(True), store
        ).collect()
    assert len(similar_pairs) > 100 and similar_pairs <= {
        tuple(sorted(pair)) for pair in candidate_pairs
    }


@pytest.mark.parametrize("percent", [50, 67, 75, 80, 90])
def test_prunes_only_lines_without_cross_group_matches(spark, percent):
    rng, letters, lines = random.Random(percent), map(chr, count(2**16)), []
    for n in range(600):
        line = edited = "".join(islice(letters, 1 + n % 30))
        for _ in range(len(line) * (100 - percent) // 100 + rng.randrange(3)):
            pos = rng.randrange(len(edited) + 1)
            inserted = next(letters) * (rng.random() < 0.8)
            edited = (
                edited[:pos] + inserted + edited[pos + rng.randrange(2) :] or edited
            )
        lines += [line, edited]
    similar_keys = {
        key
        for n, (a, b) in enumerate(zip(lines[::2], lines[1::2]))
        for key in (2 * n, 2 * n + 1)
        if 100 * edit_distance(a, b) <= (100 - percent) * max(len(a), len(b))
    }
    shared_prefix = "".join(islice(letters, 600))
    same_group_rows = [(-n, shared_prefix + next(letters), -1) for n in (1, 2, 3)]
    rows = [(key, line, key) for key, line in enumerate(lines)] + same_group_rows
    encoded_lines = spark.createDataFrame(rows, "key long, line string, group long")
    with scratch_tables(spark) as store:
        candidates = line_crowds.find_match_candidates(
            store(encoded_lines), percent, store
        )
        candidates = {row.key for row in candidates.collect()}
    assert len(similar_keys) > 300 and similar_keys <= candidates
    assert (min(candidates) >= 0) == (percent >= 67)


def test_lines_sharing_only_common_words_are_not_indexed(spark, monkeypatch):
    index_sizes = []

    def spy_across_groups(index, *args):
        index_sizes.append(index.count())
        return line_crowds.across_groups(index, *args)

    monkeypatch.setattr(line_dedup, "across_groups", spy_across_groups)
    lines = [generate_text(n, 18, 100) for n in range(3000)]
    docs = make_documents_df(
        spark,
        list(
            enumerate(lines + [apply_random_edits(line, 0, 1) for line in lines[:20]])
        ),
    )
    removed = dedup_lines(docs).filter("n_removed > 0").collect()
    assert sorted(row.doc_id for row in removed) == list(range(3000, 3020))
    assert sum(index_sizes) < len(lines)


def build_candidate_index(spark, lines, percent, store):
    rows = [(key, line, key) for key, line in enumerate(lines)]
    encoded_lines = store(
        spark.createDataFrame(rows, "key long, line string, group long")
    )
    candidates = store(line_crowds.find_match_candidates(encoded_lines, percent, store))
    index = line_crowds.index_match_candidates(candidates, percent, store)
    return store(index.withColumn("group", F.col("key")))


@pytest.mark.parametrize(
    ("percent", "tile_lines"), [(50, 256), (67, 256), (80, 256), (80, 4)]
)
def test_candidate_index_keeps_every_similar_pair(
    spark, monkeypatch, percent, tile_lines
):
    monkeypatch.setattr(line_crowds, "TILE_LINES", tile_lines)
    rng = random.Random(percent)
    letters = [chr(2**16 + n) for n in range(1, 7)]
    lines = ["".join(rng.choices(letters, k=1 + n % 20)) for n in range(40)]
    lines += [letters[n] * 9 + letters[0] * 6 for n in range(6)]
    for _ in range(250):
        line = rng.choice(lines)
        pos = rng.randrange(len(line))
        inserted = rng.choice([*letters, *[""] * 3])
        lines.append(line[:pos] + inserted + line[pos + rng.randrange(2) :] or line)
    lines = sorted(set(lines))
    similar_pairs = {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(lines), 2)
        if 100 * edit_distance(a, b) <= (100 - percent) * max(len(a), len(b))
    }
    keys = spark.range(len(lines)).selectExpr("id key", "id line")
    with scratch_tables(spark) as store:
        index = build_candidate_index(spark, lines, percent, store)
        candidate_pairs = line_crowds.across_groups(
            index, keys, F.lit(True), store
        ).collect()
    assert len(similar_pairs) > 100 and similar_pairs <= {
        tuple(sorted(pair)) for pair in candidate_pairs
    }


def test_lines_sharing_only_boilerplate_are_not_indexed(spark):
    letters = map(chr, count(2**16 + 1))
    boilerplate = "".join(islice(letters, 20))
    lines = [boilerplate + "".join(islice(letters, 18)) for _ in range(600)]
    lines.append(lines[0][:-1] + next(letters))
    with scratch_tables(spark) as store:
        assert {
            row.key for row in build_candidate_index(spark, lines, 80, store).collect()
        } == {0, 600}


def test_small_corpus_does_not_write_one_file_per_shuffle_partition(spark, monkeypatch):
    session = spark.newSession()
    n_partitions = 8 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    lines = [generate_text(n, 18) for n in range(10 * n_partitions)]
    docs = make_documents_df(
        session,
        list(enumerate(lines + [apply_random_edits(line, 0, 1) for line in lines])),
    )
    original_parquet = DataFrameWriter.parquet
    original_checkpoint = type(docs).checkpoint
    file_counts = []

    def spy_parquet(writer, path):
        original_parquet(writer, path)
        file_counts.append(len(list(Path(path).glob("*.parquet"))))

    def spy_checkpoint(df):
        df = original_checkpoint(df)
        file_counts.append(df.rdd.getNumPartitions())
        return df

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(type(docs), "checkpoint", spy_checkpoint)
    retained = dedup_lines(docs).filter("n_removed = 0").collect()
    assert sorted(row.doc_id for row in retained) == list(range(len(lines)))
    # Partition counts scale with the number of distinct lines, except for fingerprints and the two duplicate ID tables.
    assert len(file_counts) > 20 and sum(n > n_partitions / 2 for n in file_counts) <= 3


def test_only_final_fingerprints_are_shuffled(spark):
    fingerprints = line_fingerprints(
        make_documents_df(spark, [(0, generate_text("once", 30))])
    )
    plan = fingerprints._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(.*\bkey#", plan)) == 1


def test_small_bucket_without_similar_fingerprints_yields_no_comparisons(spark):
    lines = [" ".join([generate_text("bucket", 30)] * 2**n) for n in range(6)]
    lines = materialize(
        line_fingerprints(make_documents_df(spark, list(enumerate(lines))))
    )
    assert lines.count() == 6 and lines.select("blocks").distinct().count() == 1
    assert line_dedup.generate_comparisons(lines).count() == 0


def test_each_part_shuffles_only_its_own_buckets(spark):
    docs = make_documents_df(
        spark, [(n, SKEWED_LINE_GENERATORS["near copies"](n)) for n in range(30)]
    )
    comparisons = line_dedup.generate_comparisons(
        materialize(line_fingerprints(docs)), parts=3
    )
    assert {row.part for row in comparisons.collect()} == {0, 1, 2}

    def assert_filter_pushed_down(part_df):
        plan = part_df._jdf.queryExecution().optimizedPlan().toString()
        assert "pmod(xxhash64" in plan.rpartition("Window")[2]
        return part_df

    assert (
        line_crowds.materialize_in_parts(
            comparisons, 3, assert_filter_pushed_down
        ).count()
        == comparisons.count()
    )


def test_multi_part_search_without_broadcast_finds_all_matches(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_LINES_PER_PART", 100)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    short_lines = [generate_text(n, 10) for n in range(20)]
    doc_lines = [generate_permuted_pairs(n_pairs, n_pairs) for n_pairs in (20, 80)]
    doc_lines.append(
        short_lines + [f"{line} {line.split(' ')[0]}" for line in short_lines]
    )
    rows = [(n, "\n".join(lines)) for n, lines in enumerate(doc_lines)]
    expected = {
        n: "\n".join(lines[: len(lines) // 2]) for n, lines in enumerate(doc_lines)
    }
    assert (
        dict(
            dedup_lines(make_documents_df(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )


def test_ungrouped_lines_match_each_other_and_existing_groups(spark):
    letters = map(chr, count(2**16 + 1))
    a, b, c, d = ("".join(islice(letters, 30)) for _ in range(4))
    prefix_groups = [
        (a, None),
        (a, None),
        (b, None),
        (b, 3),
        (b, 3),
        (c, None),
        (d, 6),
        (d, 6),
    ]
    rows = [
        (key, prefix + next(letters), group)
        for key, (prefix, group) in enumerate(prefix_groups)
    ]
    encoded_lines = spark.createDataFrame(rows, "key long, line string, group long")
    with scratch_tables(spark) as store:
        candidates = line_crowds.find_match_candidates(store(encoded_lines), 80, store)
        assert dict(candidates.select("key", "group").collect()) == {
            0: 0,
            1: 1,
            2: 2,
            3: 3,
            4: 3,
        }
